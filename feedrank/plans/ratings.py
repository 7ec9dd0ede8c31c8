"""Jobs over the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.operators import itemcf as C
from feedrank.operators import ratings as R
from feedrank.plans.engagement import IMPLICIT_RATINGS_SQL
from feedrank.sources.store import result_store
from feedrank.sources.tables import table


def combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plus implicit ratings, one row per pair: the offline jobs' input."""
    return R.combined_ratings(table(spark, tables_dir, "ratings"), table(spark, tables_dir, "actions"))


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ratings collapsed to the latest score and original time per pair."""
    return R.upsert_ratings(table(spark, tables_dir, "ratings"))


def combined_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per pair from stored and implicit ratings together."""
    return combined(spark, tables_dir)


def most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per article, most-rated first."""
    return R.most_rated(table(spark, tables_dir, "ratings"))


def monthly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per article per calendar month, ranked within the month."""
    return R.monthly_rating_counts(table(spark, tables_dir, "ratings"))


def average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per article, highest first."""
    return R.average_ratings(table(spark, tables_dir, "ratings"))


def rated_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rated readers and articles with their pair counts."""
    return R.rated_entities(combined(spark, tables_dir))


def with_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combined rating with its article's number of readers."""
    return R.with_item_counts(combined(spark, tables_dir))


def co_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different articles rated by the same reader."""
    return C.co_rated_pairs(combined(spark, tables_dir))


def cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rater counts and similarity of every co-rated article pair."""
    return C.cooccurrence(combined(spark, tables_dir))


def itemcf_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most co-rated other articles per article, stored as table ``itemcf_neighbours`` for lookups by article."""
    return result_store(spark, tables_dir).replace("itemcf_neighbours", C.itemcf_neighbours(combined(spark, tables_dir)), ["item_id"])


# Expected-result SQL (DuckDB dialect) for tests.

def _upsert_sql(rows: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT user_id, item_id, score, ts,
                  ts <> TIMESTAMPTZ '1970-01-01 00:00:00+00' AS known FROM ({rows})),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                   ORDER BY known DESC, CASE WHEN known THEN ts END DESC NULLS LAST, score DESC) AS pos
      FROM r)
SELECT user_id, item_id, max(score) FILTER (WHERE pos = 1) AS score, min(ts) FILTER (WHERE known) AS ts
FROM o GROUP BY user_id, item_id
"""


UPSERT_RATINGS_SQL = _upsert_sql("SELECT user_id, item_id, score, ts FROM ratings")

COMBINED_RATINGS_SQL = _upsert_sql(
    f"SELECT user_id, item_id, score, ts FROM ratings UNION ALL SELECT user_id, item_id, score, ts FROM ({IMPLICIT_RATINGS_SQL})")

MOST_RATED_SQL = f"""
WITH u AS ({UPSERT_RATINGS_SQL}), c AS (SELECT item_id, count(*) AS n FROM u GROUP BY item_id)
SELECT item_id, n, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM c
"""

MONTHLY_RATING_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id, score, ts FROM ratings
           WHERE ts <> TIMESTAMPTZ '1970-01-01 00:00:00+00'),
c AS (SELECT CAST(year(ts) * 100 + month(ts) AS INTEGER) AS yearmonth, item_id, count(*) AS n FROM r GROUP BY ALL)
SELECT yearmonth, item_id, n,
       CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM c
"""

AVERAGE_RATINGS_SQL = f"""
WITH u AS ({UPSERT_RATINGS_SQL}), a AS (SELECT item_id, avg(score) AS avg_score, count(*) AS n FROM u GROUP BY item_id)
SELECT item_id, avg_score, n,
       CAST(row_number() OVER (ORDER BY avg_score DESC, n DESC, item_id) AS INTEGER) AS rank FROM a
"""

RATED_ENTITIES_SQL = f"""
WITH c AS ({COMBINED_RATINGS_SQL})
SELECT 'user' AS kind, user_id AS id, count(*) AS n FROM c GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS id, count(*) AS n FROM c GROUP BY item_id
"""

WITH_ITEM_COUNTS_SQL = f"""
WITH c AS ({COMBINED_RATINGS_SQL})
SELECT user_id, item_id, score, count(*) OVER (PARTITION BY item_id) AS n FROM c
"""

CO_RATED_PAIRS_SQL = f"""
WITH c AS ({COMBINED_RATINGS_SQL})
SELECT a.user_id, a.item_id, b.item_id AS rec_id FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id
"""


def _cooccurrence_sql(pairs: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT user_id, item_id FROM ({pairs})),
n AS (SELECT item_id, count(*) AS n FROM p GROUP BY item_id),
co AS (SELECT a.item_id, b.item_id AS rec_id, count(*) AS co FROM p a JOIN p b
       ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT co.item_id, co.rec_id, co.co, n1.n AS n1, n2.n AS n2, co.co / sqrt(n1.n * n2.n) AS score
FROM co JOIN n n1 ON n1.item_id = co.item_id JOIN n n2 ON n2.item_id = co.rec_id
"""


def _top_neighbours_sql(scored: str, k: int) -> str:
    return f"""
WITH s AS (SELECT item_id, rec_id, round(score, 6) AS score FROM ({scored})),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, rec_id) AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, rec_id, score FROM r WHERE rank <= {k}
"""


COOCCURRENCE_SQL = _cooccurrence_sql(COMBINED_RATINGS_SQL)
ITEMCF_RECS_SQL = _top_neighbours_sql(COOCCURRENCE_SQL, 10)
