"""Spark session construction and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedrank",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects.

    The session time zone is pinned to UTC because all stored times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` from the session when set.  Otherwise the
    context's checkpoint folder, and failing that a ``_feedrank`` folder in the
    warehouse, which on a cluster is shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_feedrank"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique output folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to a new Parquet folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, survives the loss of
    executors (the files are on shared storage) and, unlike an eager RDD
    checkpoint of an unpersisted frame, computes the input only once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, f"stages/{purpose}")
    df.write.parquet(path)
    return spark.read.parquet(path)
