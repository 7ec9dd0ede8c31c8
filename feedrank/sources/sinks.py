"""Writers for result tables.

Results are written to new folders; a folder that is being read is never
overwritten in place.  Spark's file committer makes each write visible only
when the whole job has committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_clustered(df: DataFrame, path: str, sort_by: Sequence[str],
                    partition_by: Sequence[str] = ()) -> str:
    """Lay a table out for lookups: range-partitioned and sorted on ``sort_by``.

    Each file covers a narrow key range, so Parquet min/max statistics let a
    filter on the leading key (or an id) skip most files and row groups.
    """
    out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    return path


def export_json_docs(docs: DataFrame, path: str, key: str = "item_id") -> str:
    """Write one JSON document per key: the ``doc`` column as text lines."""
    docs.select(F.col("doc").alias("value")).write.mode("overwrite").text(path)
    return path
