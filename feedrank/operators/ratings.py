"""Rating tables: upserts, the combined rating set and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators.engagement import implicit_ratings
from feedrank.operators.ranking import global_rank

def known_ts(ts: str = "ts"):
    """A stored time of 1970-01-01 00:00:00 marks an unknown rating time."""
    return F.col(ts).isNotNull() & (F.col(ts) != F.timestamp_seconds(F.lit(0)))


def rating_partials(ratings: DataFrame) -> DataFrame:
    """Mergeable per-pair summary: the latest (known, time, score) and the earliest known time.

    Merging summaries with :func:`merge_rating_partials` gives the same result
    as summarising all rows at once, so batches can be summarised separately.
    """
    rows = ratings.select("user_id", "item_id", "score", "ts").withColumn("_known", known_ts())
    return (rows.groupBy("user_id", "item_id")
            .agg(F.max(F.struct("_known", F.when(F.col("_known"), F.col("ts")).alias("t"), "score")).alias("latest"),
                 F.min(F.when(F.col("_known"), F.col("ts"))).alias("first_ts")))


def merge_rating_partials(partials: DataFrame) -> DataFrame:
    """Combine summaries of the same pairs (associative, commutative, idempotent)."""
    return partials.groupBy("user_id", "item_id").agg(F.max("latest").alias("latest"),
                                                      F.min("first_ts").alias("first_ts"))


def finish_rating_partials(partials: DataFrame) -> DataFrame:
    return partials.select("user_id", "item_id", F.col("latest.score").alias("score"), F.col("first_ts").alias("ts"))


def upsert_ratings(ratings: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """One rating per (user_id, item_id): the latest score with the original time.

    The score is that of the row with the latest known time (unknown times are
    older than all others, ties by higher score); ``ts`` is the earliest known
    time, null when none.  A single aggregate with partial aggregation, so the
    result depends on no row order and re-applying it changes nothing.
    """
    rows = ratings if updates is None else ratings.unionByName(updates)
    return finish_rating_partials(rating_partials(rows))


def combined_ratings(ratings: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored ratings and implicit ratings from the action log, one row per pair."""
    return upsert_ratings(ratings, implicit_ratings(actions))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Readers per item (each pair once)."""
    return (ratings.select("user_id", "item_id").distinct()
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))


DAY_MICROS = 86_400_000_000


def most_rated(ratings: DataFrame) -> DataFrame:
    """Readers per item, ranked by count descending then item_id."""
    counts = rating_counts(upsert_ratings(ratings))
    return global_rank(counts, [F.col("n").desc(), F.col("item_id").asc()]).select("item_id", "n", "rank")


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per item and UTC calendar month (yyyyMM), ranked within each month.

    A month is one huge group, so the ranking is the parallel global rank
    grouped by month, not a window over a month.
    """
    micros = F.unix_micros("ts")
    day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))  # UTC in any session
    rows = ratings.filter(known_ts()).distinct().withColumn("yearmonth", (F.year(day) * 100 + F.month(day)).cast("int"))
    counts = rows.groupBy("yearmonth", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, [F.col("n").desc(), F.col("item_id").asc()], group=["yearmonth"]).select(
        "yearmonth", "item_id", "n", "rank")


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Mean score per item over one score per pair, ranked highest first."""
    means = (upsert_ratings(ratings).groupBy("item_id")
             .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n")))
    return global_rank(means, [F.col("avg_score").desc(), F.col("n").desc(), F.col("item_id").asc()]).select(
        "item_id", "avg_score", "n", "rank")


def rated_entities(ratings: DataFrame) -> DataFrame:
    """Distinct readers and items that have ratings, with their number of rated pairs."""
    pairs = ratings.select("user_id", "item_id").distinct()
    users = pairs.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    items = pairs.groupBy(F.col("item_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return (users.select(F.lit("user").alias("kind"), "id", "n")
            .unionByName(items.select(F.lit("item").alias("kind"), "id", "n")))


def with_item_counts(ratings: DataFrame) -> DataFrame:
    """Each rating with the number of distinct readers of its item."""
    return ratings.select("user_id", "item_id", "score").join(rating_counts(ratings), "item_id").select(
        "user_id", "item_id", "score", "n")
