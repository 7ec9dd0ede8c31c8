"""Preparation of a training corpus: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns they were given.  Rows without a ``doc_id`` are
judged by their language only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.graphs import sized
from feedrank.llm.language import UNKNOWN, fit_languages, predict_language
from feedrank.llm.leaked_items import find_leaked_items
from feedrank.llm.packing import pack_documents
from feedrank.llm.repeated_text import remove_repeated_text
from feedrank.llm.similar_texts import similar_groups
from feedrank.session import fresh_folder, materialize


#: Least certainty about the languages of a text's words: texts in learned languages have 0.7 and more, also several
#: languages in one text; random letters and other scripts have up to 0.48.
LEAST_CERTAINTY = 0.55
#: Ids from here on name further rows of a document.
FURTHER_ROWS = 1 << 62


def _nested(docs: DataFrame) -> DataFrame:
    """Put all columns but ``text`` into ``others`` as well, where no operator's columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))


def _flat(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo `_nested`."""
    return docs.select(*(c if c == "text" else F.col("others")[c].alias(c) for c in columns))


def _rows_apart(docs: DataFrame) -> DataFrame:
    """Nest the documents and give rows that share a ``doc_id`` one each; the first of them keeps it."""
    nested = _nested(docs)
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    shared = materialize(shared, "shared_ids")
    if shared.isEmpty():
        return nested
    shared = sized(shared)
    rows = materialize(nested.join(shared, "doc_id", "left_semi").withColumn("place", F.monotonically_increasing_id()), "shared_id_rows")
    first = sized(materialize(rows.groupBy("doc_id").agg(F.min("place").alias("first")), "first_rows"))
    own = F.when(F.col("place") == F.col("first"), F.col("doc_id").cast("long")).otherwise(F.col("place") + FURTHER_ROWS)
    rows = rows.join(first, "doc_id").select(own.alias("doc_id"), "text", "others")
    return nested.join(shared, "doc_id", "left_anti").union(rows)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: no letters, or words that fit none of the learned languages."""
    judged = predict_language(_nested(docs), fit_languages(docs))
    return _flat(judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY)), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id."""
    rows = _rows_apart(docs)
    others = materialize(similar_groups(rows).where("component_id < doc_id").select("doc_id").distinct(), "near_copies")
    return _flat(rows.join(sized(others), "doc_id", "left_anti"), docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out 200-byte strings that occur elsewhere; documents of which nothing is left go."""
    left = remove_repeated_text(_rows_apart(docs))
    # a cut inside a character leaves a broken byte, which becomes U+FFFD and goes as well
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = F.size("spans") > 0
    left = left.where(~cut | (F.trim(text) != "")).withColumn("text", F.when(cut, text).otherwise(F.col("text")))
    left = _flat(left.withColumn("others", F.col("others").withField("cut", cut)), [*docs.columns, "cut"])
    if "n_chars" in docs.columns:
        size = F.when(F.col("cut"), F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    leaks = find_leaked_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = materialize(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(sized(leaks), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, "corpus/" + name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
