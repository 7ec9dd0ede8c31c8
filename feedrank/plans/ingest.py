"""Ingestion jobs: article, rating and catalogue files into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedrank.operators import content as C
from feedrank.operators import serving as S
from feedrank.session import materialize
from feedrank.sources import feeds as FD
from feedrank.sources.store import Store, result_store
from feedrank.sources.tables import table

# Pinned evergreen article ids of the news store: the default lookup keys.
EVERGREEN_IDS = tuple(range(5000001, 5000021))
# Default title search of the search page.
DEFAULT_TITLE_PATTERN = "Ka[a-z]*ra"


def store_articles(store: Store, articles: DataFrame, parsed: DataFrame) -> DataFrame:
    """Replace the article table (laid out by category and id), its categories and the rejected lines, all at once."""
    articles = materialize(articles, "articles")
    store.publish({"articles": articles, "article_rejects": FD.rejected_lines(parsed), "categories": C.categories(articles)},
                  {"articles": ["category", "item_id"]})
    return store.read("articles")


def load_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the article feed into the typed article table, quarantining bad lines."""
    parsed = FD.parse_article_lines(table(spark, tables_dir, "article_feed"))
    return store_articles(result_store(spark, tables_dir), FD.accepted_articles(parsed), parsed)


def article_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected article line with the first failing reason."""
    return FD.rejected_lines(FD.parse_article_lines(table(spark, tables_dir, "article_feed")))


def upsert_article_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the article feed into the stored table: new ids added, revised ids replaced.

    The merged table becomes the new version of table ``articles``.
    """
    parsed = FD.parse_article_lines(table(spark, tables_dir, "article_feed"))
    merged = FD.upsert_articles(table(spark, tables_dir, "articles"), FD.accepted_articles(parsed))
    return store_articles(result_store(spark, tables_dir), merged, parsed)


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest imported rating lines, quarantining malformed ones."""
    store = result_store(spark, tables_dir)
    parsed = FD.parse_rating_lines(table(spark, tables_dir, "rating_feed"))
    rejects = parsed.filter("reason IS NOT NULL").select("file_name", "line_no", "reason")
    store.publish({"imported_ratings": FD.accepted_ratings(parsed), "rating_rejects": rejects})
    return store.read("imported_ratings")


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the caret-separated product catalogue."""
    store = result_store(spark, tables_dir)
    parsed = FD.parse_catalog_lines(table(spark, tables_dir, "catalog_feed"))
    store.publish({"catalog": FD.accepted_catalog(parsed), "catalog_rejects": FD.rejected_lines(parsed)})
    return store.read("catalog")


def lookup_article(spark: SparkSession, tables_dir: str, ids: Sequence[int] = EVERGREEN_IDS) -> DataFrame:
    """Articles by id."""
    return S.lookup_articles(table(spark, tables_dir, "articles"), ids)


def search_titles(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TITLE_PATTERN) -> DataFrame:
    """Articles whose title matches a Java regular expression."""
    return S.search_titles(table(spark, tables_dir, "articles"), pattern)


# Expected-result SQL (DuckDB dialect) for tests.

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PARSED_ARTICLE_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM article_feed),
p AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM l),
f AS (SELECT file_name, line_no, len(parts) AS nf,
             {_TRIM.format(x="parts[1]")} AS f1, {_TRIM.format(x="parts[2]")} AS f2,
             {_TRIM.format(x="parts[3]")} AS f3, {_TRIM.format(x="parts[4]")} AS f4,
             {_TRIM.format(x="parts[5]")} AS f5, {_TRIM.format(x="parts[6]")} AS f6,
             {_TRIM.format(x="array_to_string(parts[7:], ',')")} AS f7 FROM p),
t AS (SELECT *, CASE WHEN regexp_full_match(f3, '([0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}|[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}) [0-9]{{1,2}}:[0-9]{{1,2}}')
                   THEN try_strptime(replace(f3, '/', '-'), '%Y-%m-%d %H:%M') END AS t FROM f)
SELECT file_name, line_no,
       CASE WHEN f1 = 'id' THEN 'header' WHEN nf < 7 THEN 'fields'
            WHEN NOT regexp_full_match(f1, '[+-]?[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL THEN 'id'
            WHEN f7 = '' THEN 'content' WHEN t IS NULL THEN 'time' END AS reason,
       TRY_CAST(f1 AS BIGINT) AS item_id, f2 AS category, strftime(t, '%Y-%m-%d %H:%M') AS timeline, f4 AS origin,
       CASE WHEN regexp_replace(f5, '\\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(f5, '\\|+$', ''), '|') END AS keywords,
       f6 AS title, f7 AS content, timezone('UTC', t) AS ts
FROM t
"""

ARTICLE_FEED_REJECTS_SQL = f"""
SELECT file_name, line_no, reason FROM ({PARSED_ARTICLE_LINES_SQL}) WHERE reason IS NOT NULL
"""

LOAD_ARTICLES_SQL = f"""
SELECT item_id, category, timeline, origin, keywords, title, content, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) AS pos
  FROM ({PARSED_ARTICLE_LINES_SQL}) WHERE reason IS NULL) WHERE pos = 1
"""

UPSERT_ARTICLE_FEED_SQL = f"""
WITH f AS ({LOAD_ARTICLES_SQL})
SELECT * FROM f
UNION ALL
SELECT item_id, category, timeline, origin, keywords, title, content, ts FROM articles
WHERE item_id NOT IN (SELECT item_id FROM f)
"""

LOAD_RATINGS_SQL = """
WITH p AS (SELECT list_transform(string_split(line, ','),
                                 lambda x: regexp_replace(x, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS f
           FROM rating_feed),
q AS (SELECT f, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS sec,
             CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(f[3] AS DOUBLE) END AS score FROM p WHERE len(f) = 4)
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, score, to_timestamp(sec) AS ts FROM q
WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND score IS NOT NULL AND isfinite(score) AND sec >= 946684800 AND sec < 4102444800
"""

LOAD_CATALOG_SQL = """
WITH p AS (SELECT file_name, line_no, string_split(line, '^') AS f FROM catalog_feed),
a AS (SELECT *, row_number() OVER (PARTITION BY TRY_CAST(f[1] AS BIGINT) ORDER BY file_name DESC, line_no DESC) AS pos
      FROM p WHERE len(f) >= 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT CAST(f[1] AS BIGINT) AS item_id, f[2] AS name,
       list_filter(string_split(f[6], '|'), lambda x: x <> '') AS categories,
       nullif(f[5], '') AS image_url, list_filter(string_split(f[7], '|'), lambda x: x <> '') AS tags
FROM a WHERE pos = 1
"""

LOOKUP_ARTICLE_SQL = """
SELECT * FROM articles WHERE item_id BETWEEN 5000001 AND 5000020
"""

SEARCH_TITLES_SQL = """
SELECT item_id, title FROM articles WHERE regexp_matches(title, 'Ka[a-z]*ra')
"""
