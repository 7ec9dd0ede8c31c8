"""Reader accounts: bulk lookup, registration and preference updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.text import java_string_hash

READER_COLUMNS = ["user_id", "username", "age", "first", "ts", "pref_genres"]
# Profile given to a newly registered reader.
NEW_READER_AGE = 18
NEW_READER_FIRST = True


def lookup_users(readers: DataFrame, keys: DataFrame, by: str = "name") -> DataFrame:
    """Readers whose username (``by="name"``, key column ``username``) or id
    (``by="id"``, key column ``user_id``) equals a key; all matches returned."""
    column = "username" if by == "name" else "user_id"
    matches = readers.join(keys.select(column).filter(F.col(column).isNotNull()).distinct(), column, "left_semi")
    return matches.select(*readers.columns)


def registration_decisions(readers: DataFrame, signups: DataFrame) -> DataFrame:
    """Every sign-up request with its hashed id and ``reason`` (null when accepted).

    Requests are taken in (ts, request_id) order.  A request is a candidate
    when its name is non-empty, unused by readers, and its id is not a reader
    id; of candidates sharing an id (a repeated name or a hash collision) only
    the earliest can be accepted, because any later one finds the name or the
    id taken.  That makes the sequential rule one anti-join pair and one
    aggregate per id, with no ordering across the whole table.
    """
    req = signups.withColumn("new_id", java_string_hash(F.col("username")))
    names = readers.select("username").distinct()
    ids = readers.select(F.col("user_id").alias("new_id")).distinct()
    valid = F.col("username").isNotNull() & (F.col("username") != "")
    named = req.filter(valid)
    free_name = named.join(names, "username", "left_anti")
    candidates = free_name.join(ids, "new_id", "left_anti")
    first = (candidates.groupBy("new_id").agg(F.min(F.struct("ts", "request_id")).alias("_f"))
             .select(F.col("_f.request_id").alias("request_id"), F.lit(True).alias("_accepted")))
    taken_name = named.join(names, "username", "left_semi").select("request_id", F.lit("name taken").alias("_r1"))
    taken_id = free_name.join(ids, "new_id", "left_semi").select("request_id", F.lit("id taken").alias("_r2"))
    out = (req.join(first, "request_id", "left").join(taken_name, "request_id", "left")
           .join(taken_id, "request_id", "left"))
    reason = (F.when(~valid | F.col("username").isNull(), F.lit("empty name"))
              .when(F.col("_r1").isNotNull(), F.col("_r1"))
              .when(F.col("_r2").isNotNull(), F.col("_r2"))
              .when(F.col("_accepted").isNull(), F.lit("name or id taken by an earlier request")))
    return out.select("request_id", "username", "ts", "new_id", reason.alias("reason"))


def add_users(readers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Readers plus one new row per accepted request."""
    new = decisions.filter(F.col("reason").isNull()).select(
        F.col("new_id").alias("user_id"), "username", F.lit(NEW_READER_AGE).cast("int").alias("age"),
        F.lit(NEW_READER_FIRST).alias("first"), "ts", F.array().cast("array<string>").alias("pref_genres"))
    return readers.select(*READER_COLUMNS).unionByName(new)


def update_preferences(readers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each reader's latest change by (ts, change_id) to ``first`` and ``pref_genres``.

    Null fields in the change keep the stored value; changes for unknown
    readers are ignored; every reader row is kept.
    """
    latest = (changes.groupBy("user_id")
              .agg(F.max(F.struct("ts", "change_id", "first", "pref_genres")).alias("_c"))
              .select("user_id", F.col("_c.first").alias("_first"), F.col("_c.pref_genres").alias("_genres")))
    joined = readers.join(latest, "user_id", "left")
    return joined.select("user_id", "username", "age",
                         F.coalesce("_first", "first").alias("first"), "ts",
                         F.when(F.col("_genres").isNotNull(), F.col("_genres"))
                         .otherwise(F.col("pref_genres")).alias("pref_genres"))
