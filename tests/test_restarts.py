"""Stream jobs that are stopped, called again after more rows have arrived, and go on."""

import os

import pytest
from pyspark.sql import functions as F

from feedrank.plans import ingest, ratings


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """A table folder in which half of the messages and actions has arrived, and a function that lets the rest arrive.

    One message of the second half is two hours late.
    """
    source, folder = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("tables"))
    for name in ("articles", "ratings"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    halves = {}
    for name, key in (("rating_messages", "msg_offset"), ("actions", "event_id")):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        middle = rows.selectExpr(f"percentile({key}, 0.5)").first()[0]
        rows.where(F.col(key) <= middle).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        halves[name] = rows.where(F.col(key) > middle)
    first = spark.read.parquet(f"{folder}/rating_messages.parquet").selectExpr("max(msg_offset)", "max(arrived)").first()
    late = halves["rating_messages"].limit(1).select(
        F.lit(first[0] + 10**9).alias("msg_offset"),
        F.concat(F.lit("77|5000001|4.5|"), (F.unix_timestamp(F.lit(first[1])) - 7200).cast("string")).alias("value"), F.lit(first[1]).alias("arrived"))
    halves["rating_messages"] = halves["rating_messages"].unionByName(late)
    return folder, lambda: [rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet") for name, rows in halves.items()]


def test_results_do_not_depend_on_the_time_zone(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")

    def results():
        months = ratings.monthly_rating_counts(spark, tables).collect()
        times = ingest.load_articles(spark, tables).select("item_id", "timeline", F.unix_micros("ts")).collect()
        return sorted(months), sorted(times)

    utc = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
