"""Typed scans of stored collections (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedrank import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Scan a stored collection with a declared schema.

    Only the declared columns are read, so Parquet prunes the rest; filters
    placed on the result are pushed to the scan by Catalyst.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet`` with the table's fixed schema."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.TABLES.get(name))
