"""Jobs for popularity boards and their served forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.operators import engagement as E
from feedrank.operators import popularity as P
from feedrank.operators import serving as S
from feedrank.plans.engagement import ITEM_COUNTERS_SQL
from feedrank.sources.store import result_store
from feedrank.sources.tables import table


def hot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot score of every stored counter row."""
    return P.hot_scores(table(spark, tables_dir, "article_stats"))


def hot_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored counter rows ranked by hot score."""
    return P.hot_ranking(table(spark, tables_dir, "article_stats"))


def popularity_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot board of 20 and the liked, viewed and collected boards of 10 from stored counters.

    They are stored together as tables ``hot_board`` and ``action_boards``.
    """
    store, boards = result_store(spark, tables_dir), P.popularity_boards(table(spark, tables_dir, "article_stats"))
    store.publish({"hot_board": boards.where("board = 'hot'"), "action_boards": boards.where("board != 'hot'")})
    return store.read("hot_board").union(store.read("action_boards"))


def hot_recent_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 hottest articles of the last 30 days, stored as table ``hot_recent_board``."""
    return result_store(spark, tables_dir).replace("hot_recent_board", P.recent_hot_board(table(spark, tables_dir, "article_stats")))


def live_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same boards from counters recomputed from the action log."""
    counters = E.item_counters(table(spark, tables_dir, "articles"), table(spark, tables_dir, "actions"))
    return P.popularity_boards(counters)


def hot_board_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot board with article details, keeping entries whose article is missing."""
    board = P.hot_board(table(spark, tables_dir, "article_stats"))
    return S.hydrate_board(board, table(spark, tables_dir, "articles"), "item_id",
                           ("category", "title", "origin", "timeline", "keywords")).select(
        "rank", "item_id", "hot", "category", "title", "origin", "timeline", "keywords")


def action_boards_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The liked, viewed and collected boards with title and category of stored articles."""
    boards = P.action_boards(table(spark, tables_dir, "article_stats"))
    return S.hydrate(boards, table(spark, tables_dir, "articles"), "item_id", ("title", "category")).select(
        "board", "rank", "item_id", "views", "likes", "collects", "title", "category")


# Expected-result SQL (DuckDB dialect) for tests.

HOT_SCORES_SQL = """
SELECT item_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(collects, 0) AS collects,
       CAST(round(coalesce(views, 0) + 1.5 * coalesce(likes, 0) + 3.6 * coalesce(collects, 0), 3) AS DOUBLE) AS hot,
       ts
FROM article_stats
"""

HOT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hot DESC, ts DESC, item_id) AS INTEGER) AS rank, item_id, hot, ts
FROM ({HOT_SCORES_SQL})
"""


HOT_RECENT_BOARD_SQL = f"""
WITH h AS (SELECT * FROM ({HOT_SCORES_SQL}) WHERE ts > (SELECT max(ts) FROM article_stats) - INTERVAL 720 HOURS),
r AS (SELECT CAST(row_number() OVER (ORDER BY hot DESC, ts DESC, item_id) AS INTEGER) AS rank, item_id, hot, ts FROM h)
SELECT * FROM r WHERE rank <= 20
"""


def _boards_sql(counters: str) -> str:
    return f"""
WITH s AS ({counters}),
h AS (SELECT *, CAST(round(views + 1.5 * likes + 3.6 * collects, 3) AS DOUBLE) AS hot FROM s),
b AS (SELECT 'hot' AS board, row_number() OVER (ORDER BY hot DESC, ts DESC, item_id) AS rank, * FROM h
      UNION ALL SELECT 'liked', row_number() OVER (ORDER BY likes DESC, item_id), * FROM h
      UNION ALL SELECT 'viewed', row_number() OVER (ORDER BY views DESC, item_id), * FROM h
      UNION ALL SELECT 'collected', row_number() OVER (ORDER BY collects DESC, item_id), * FROM h)
SELECT board, CAST(rank AS INTEGER) AS rank, item_id, views, likes, collects, hot, ts FROM b
WHERE rank <= CASE WHEN board = 'hot' THEN 20 ELSE 10 END
"""


POPULARITY_BOARDS_SQL = _boards_sql(
    "SELECT item_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, "
    "coalesce(collects, 0) AS collects, ts FROM article_stats")

LIVE_BOARDS_SQL = _boards_sql(ITEM_COUNTERS_SQL)

HOT_BOARD_SERVED_SQL = f"""
SELECT b.rank, b.item_id, b.hot, a.category, a.title, a.origin, a.timeline, a.keywords
FROM ({POPULARITY_BOARDS_SQL}) b LEFT JOIN articles a USING (item_id) WHERE b.board = 'hot'
"""

ACTION_BOARDS_SERVED_SQL = f"""
SELECT b.board, b.rank, b.item_id, b.views, b.likes, b.collects, a.title, a.category
FROM ({POPULARITY_BOARDS_SQL}) b JOIN articles a USING (item_id) WHERE b.board <> 'hot'
"""


def category_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest stored articles of each category."""
    return P.category_boards(table(spark, tables_dir, "article_stats"), table(spark, tables_dir, "articles"))


CATEGORY_BOARDS_SQL = f"""
WITH h AS ({HOT_SCORES_SQL}),
c AS (SELECT DISTINCT item_id, c AS category FROM (SELECT item_id, unnest(string_split(category, ' ')) AS c FROM articles)
      WHERE c <> ''),
r AS (SELECT c.category, h.*, row_number() OVER (PARTITION BY c.category ORDER BY h.hot DESC, h.ts DESC, h.item_id) AS rank
      FROM h JOIN c USING (item_id))
SELECT category, CAST(rank AS INTEGER) AS rank, item_id, hot, views, likes, collects, ts FROM r WHERE rank <= 10
"""
