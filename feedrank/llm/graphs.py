"""Connected components of links between ids, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import materialize

#: Tables of at most this many rows are broadcast; larger ones are joined by shuffling.
MAX_BROADCAST_ROWS = 500_000


def sized(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it has few enough rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component), from links (a, b) in any order.

    Every round points all larger neighbours of an id, then the id and its
    smaller neighbours, at the smallest id among them, until nothing changes.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = smallest(both).withColumn("low", F.least("low", "a"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(smaller.union(low).distinct(), "links")
