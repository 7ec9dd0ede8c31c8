"""Ranking: per-key top-k, distributed global positions, list packing and slicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import materialize


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_key(scored: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                  k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows within each key by ``order`` (a total order) and keep ranks <= k.

    ``k=None`` keeps every row.  With a small ``k`` Spark plans a partial
    ``WindowGroupLimit`` before the shuffle, so only k rows per key and
    partition travel.
    """
    w = Window.partitionBy(*key).orderBy(*_cols(order))
    ranked = scored.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def global_rank(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
                rank_col: str = "rank") -> DataFrame:
    """Position (1, 2, ...) of every row in ``order`` within ``group``, computed in parallel.

    A window without ``partitionBy`` would move every row to one task.  Instead
    the rows are range-partitioned and sorted on (group, order), so a large
    group spans many partitions; each row's index inside its partition comes
    from ``monotonically_increasing_id``; and per-partition counts (one row per
    partition and group, a table bounded by the number of partitions plus the
    number of groups) give each partition's starting offset.  ``order`` must be
    a total order (end it with a unique key) for positions to be reproducible.
    The tagged rows are written once, so both passes read the same tags.
    """
    keys = [*_cols(group), *_cols(order)]
    tagged = materialize(df.repartitionByRange(*keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    tallies = tagged.groupBy("_pid", *group).agg(F.min("_mid").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select("_pid", *group, "_first",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = tagged.join(offsets, ["_pid", *group])
    ranked = ranked.withColumn(rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_pid", "_mid", "_first", "_before")


def nest_recs(recs: DataFrame, key: str = "item_id", keys: DataFrame | None = None,
              fields: Sequence[str] = ("rank", "rec_id", "score")) -> DataFrame:
    """Pack ranked rows into one list per key, ordered by rank.

    With ``keys`` (a frame holding ``key``), keys without rows get an empty
    list.  Lists are bounded by the ranking that produced them.
    """
    packed = recs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("recs"))
    if keys is None:
        return packed
    element = packed.schema["recs"].dataType
    return (keys.select(key).distinct().join(packed, key, "left")
            .select(key, F.coalesce("recs", F.array().cast(element)).alias("recs")))


def flatten_recs(nested: DataFrame, key: str = "item_id") -> DataFrame:
    """Unpack lists made by :func:`nest_recs` into flat ranked rows."""
    return nested.select(key, F.explode("recs").alias("r")).select(key, "r.*")


def page_recs(recs: DataFrame, keys: DataFrame, key: str = "item_id",
              offset: int = 0, n: int | None = None) -> DataFrame:
    """Rows of the requested keys with ``offset < rank <= offset + n``."""
    sliced = recs.filter(F.col("rank") > offset)
    if n is not None:
        sliced = sliced.filter(F.col("rank") <= offset + n)
    return sliced.join(keys.select(key).distinct(), key, "left_semi")
