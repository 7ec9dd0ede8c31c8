"""Ingestion of raw text feeds: article files, rating files and the product catalogue.

Each parser returns every distinct input line with either its typed row or a
reject ``reason``, so accepted rows and quarantined lines come from one scan.
Lines are held as ``(file_name, line_no, line)``; :func:`read_lines` makes that
shape from text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.text import split_nonempty, trim_control, trim_whitespace

ARTICLE_FIELDS = 7
CATALOG_FIELDS = 7
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Article times: yyyy/M/d H:m or yyyy-M-d H:m, nothing after the minutes.
ARTICLE_TIME = r"^[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
# Accepted epoch seconds: [2000-01-01, 2100-01-01); millisecond values fall outside.
EPOCH_SECONDS_RANGE = (946684800, 4102444800)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, line), line numbers from 1 per file.

    Each file is read whole by one task (``wholetext``), which is what gives
    reliable line numbers; feed files are small, many files spread the work.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), "value")
    # A final newline ends the last line; it does not start another one.
    text = F.regexp_replace("value", "\n$", "")
    return files.select("file_name", F.posexplode(F.split(text, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _field(i: int) -> Column:
    """The i-th field (from 0), null when the line has fewer fields."""
    return F.get(F.col("_f"), F.lit(i))


def _to_long(field: Column) -> Column:
    return F.when(field.rlike(INTEGER), field.try_cast("bigint"))


def _first_reason(*checks: tuple[str, Column]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def parse_article_lines(lines: DataFrame, truncate_content: bool = False) -> DataFrame:
    """Validate and type article lines ``id,category,time,origin,kw1|kw2,title,content``.

    One trailing CR is dropped; the line splits into at most 7 comma fields,
    the last keeping further commas (``truncate_content=True`` cuts content at
    its first comma instead); fields are trimmed of U+0000-U+0020.  Reasons,
    first failing wins: header, fields, id, content, time.
    """
    distinct = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    raw = F.split(F.regexp_replace("line", "\r$", ""), ",", ARTICLE_FIELDS)
    x = distinct.withColumn("_f", F.transform(raw, lambda f: trim_control(f)))
    content = _field(6)
    if truncate_content:
        content = trim_control(F.split(content, ",")[0])
    time_text = F.regexp_replace(_field(2), "/", "-")
    ts = F.when(_field(2).rlike(ARTICLE_TIME), F.try_to_timestamp(F.concat(time_text, F.lit("Z")), F.lit("yyyy-M-d H:mXXX")))  # UTC in any session
    x = x.withColumn("_ts", ts).withColumn("_content", content)
    reason = _first_reason(
        ("header", _field(0) == "id"),
        ("fields", F.size("_f") < ARTICLE_FIELDS),
        ("id", ~_field(0).rlike(INTEGER) | _to_long(_field(0)).isNull()),
        ("content", F.col("_content") == ""),
        ("time", F.col("_ts").isNull()),
    )
    keywords = F.regexp_replace(_field(4), r"\|+$", "")
    return x.select(
        "file_name", "line_no", reason.alias("reason"),
        _to_long(_field(0)).alias("item_id"), _field(1).alias("category"),
        F.when(F.col("_ts").isNotNull(), F.regexp_replace(time_text, r"\b(\d)\b", "0$1")).alias("timeline"), _field(3).alias("origin"),
        F.when(keywords == "", F.array().cast("array<string>")).otherwise(F.split(keywords, r"\|")).alias("keywords"),
        _field(5).alias("title"), F.col("_content").alias("content"), F.col("_ts").alias("ts"))


ARTICLE_COLUMNS = ["item_id", "category", "timeline", "origin", "keywords", "title", "content", "ts"]


def latest_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest (file_name, line_no); one aggregate, no window."""
    return (rows.groupBy(key).agg(F.max(F.struct("file_name", "line_no", *[c for c in columns if c != key]))
                                  .alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in columns if c != key]))


def accepted_articles(parsed: DataFrame) -> DataFrame:
    """One article per item_id from accepted lines; the greatest (file_name, line_no) wins."""
    return latest_per_key(parsed.filter(F.col("reason").isNull()), "item_id", ARTICLE_COLUMNS).select(
        *ARTICLE_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) of every rejected line."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def upsert_articles(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored articles with ids from ``updates`` replaced and new ids added.

    The stored table is only anti-joined against the (usually small) set of
    updated ids, which AQE broadcasts when it is small.
    """
    kept = articles.join(updates.select("item_id"), "item_id", "left_anti")
    return kept.select(*ARTICLE_COLUMNS).unionByName(updates.select(*ARTICLE_COLUMNS))


def parse_rating_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Validate and type ``user,item,score,epoch_seconds`` lines.

    Fields are trimmed of white space; exactly 4 fields; integer ids; a finite
    decimal score; integer epoch seconds within :data:`EPOCH_SECONDS_RANGE`.
    """
    parts = F.split(F.col("line"), "\\" + sep if sep in "|^." else sep, -1)
    x = lines.withColumn("_f", F.transform(parts, lambda f: trim_whitespace(f)))
    seconds = _to_long(_field(3))
    score = F.when(_field(2).rlike(DECIMAL), _field(2).try_cast("double"))
    lo, hi = EPOCH_SECONDS_RANGE
    reason = _first_reason(
        ("blank", trim_whitespace(F.col("line")) == ""),
        ("fields", F.size("_f") != 4),
        ("user", _to_long(_field(0)).isNull()),
        ("item", _to_long(_field(1)).isNull()),
        ("score", score.isNull() | F.isnan(score) | (F.abs(score) == F.lit(float("inf")))),
        ("time", seconds.isNull() | (seconds < lo) | (seconds >= hi)),
    )
    return x.select("*", reason.alias("reason"), _to_long(_field(0)).alias("user_id"),
                    _to_long(_field(1)).alias("item_id"), score.alias("score"),
                    F.timestamp_seconds(seconds).alias("ts")).drop("_f")


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Validate and type ``id^name^category_ids^sku^image_url^categories^tags`` lines.

    No quoting and no trimming; fields after the 7th are ignored; lists split
    on ``|`` with empty pieces dropped.
    """
    x = lines.withColumn("_f", F.split(F.col("line"), r"\^", -1))
    reason = _first_reason(("fields", F.size("_f") < CATALOG_FIELDS),
                           ("id", _to_long(_field(0)).isNull()))
    return x.select("file_name", "line_no", reason.alias("reason"),
                    _to_long(_field(0)).alias("item_id"), _field(1).alias("name"),
                    split_nonempty(_field(5), r"\|").alias("categories"),
                    F.when(_field(4) != "", _field(4)).alias("image_url"),
                    split_nonempty(_field(6), r"\|").alias("tags"))


CATALOG_COLUMNS = ["item_id", "name", "categories", "image_url", "tags"]


def accepted_catalog(parsed: DataFrame) -> DataFrame:
    """One product per item_id; the greatest (file_name, line_no) wins."""
    return latest_per_key(parsed.filter(F.col("reason").isNull()), "item_id", CATALOG_COLUMNS).select(
        *CATALOG_COLUMNS)


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("user_id", "item_id", "score", "ts")



def read_articles(spark: SparkSession, path: str, truncate_content: bool = False) -> tuple[DataFrame, DataFrame]:
    """Article text files at ``path`` into (articles, rejected lines)."""
    parsed = parse_article_lines(read_lines(spark, path), truncate_content)
    return accepted_articles(parsed), rejected_lines(parsed)


def read_ratings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rating text files at ``path`` into (ratings, rejected lines)."""
    parsed = parse_rating_lines(read_lines(spark, path))
    return accepted_ratings(parsed), parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def read_catalog(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Caret-separated catalogue files at ``path`` into (catalogue, rejected lines)."""
    parsed = parse_catalog_lines(read_lines(spark, path))
    return accepted_catalog(parsed), rejected_lines(parsed)
