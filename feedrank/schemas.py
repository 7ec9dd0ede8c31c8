"""Fixed schemas of the stored tables; every scan declares one."""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("timeline", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ARTICLE_STATS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("collects", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

ACTIONS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

RATING_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

READERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("first", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pref_genres", T.ArrayType(T.StringType())),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

PREFERENCE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("first", T.BooleanType()),
    T.StructField("pref_genres", T.ArrayType(T.StringType())),
    T.StructField("ts", T.TimestampType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

CATALOG = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("image_url", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

NEIGHBOURS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rec_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

USER_RECS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rec_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

TABLES = {
    "articles": ARTICLES,
    "article_stats": ARTICLE_STATS,
    "actions": ACTIONS,
    "ratings": RATINGS,
    "rating_messages": RATING_MESSAGES,
    "article_feed": FEED_LINES,
    "rating_feed": FEED_LINES,
    "catalog_feed": FEED_LINES,
    "readers": READERS,
    "signups": SIGNUPS,
    "preference_changes": PREFERENCE_CHANGES,
    "embeddings": EMBEDDINGS,
}
