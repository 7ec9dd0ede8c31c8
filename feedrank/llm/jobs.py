"""Jobs on the corpus tables: each takes (spark, tables_dir) and returns one DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.bin_packing import pack_tightly
from feedrank.llm.language import fit_languages, predict_language
from feedrank.llm.leaked_items import find_leaked_items
from feedrank.llm.packing import pack_documents
from feedrank.llm.repeated_text import remove_repeated_text
from feedrank.llm.repetition import judge_repetition
from feedrank.llm.similar_texts import similar_groups
from feedrank.llm.token_counts import count_tokens
from feedrank.llm.token_files import file_starts, read_token_files, write_token_files
from feedrank.llm.toxicity import fit_toxicity, score_toxicity
from feedrank.llm.url_templates import judge_urls
from feedrank.llm.vector_codes import compress_vectors
from feedrank.llm.word_runs import find_word_runs
from feedrank.session import fresh_folder

#: Rules of the URL filter: host and path start, and what happens to urls that fit.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"), keep=["doc_id"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row for each piece of a document."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tightly_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 2048 tokens as can be found: one row for each piece of a document."""
    pieces = pack_tightly(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: place, size and checksum of each document."""
    path = fresh_folder(spark, "token_files")
    write_token_files(_table(spark, tables_dir, "documents"), path, _vocabulary("word_bpe_49k.json"))
    docs = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    files = F.broadcast(file_starts(spark, path))  # one row for each file
    return docs.join(files, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (score at least 0.7), n_toxic_spans.

    Rows of fold 1 of 3 are held out: their labels are never learned from.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(_fold(3) != 1)
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         F.size("toxic_spans").alias("n_toxic_spans"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, base_failed, and whether the quality rules keep it."""
    judged = judge_repetition(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    Rows of fold 2 of 4 are held out: their languages are never learned from.
    """
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    return (predict_language(docs, model, keep=["doc_id"])
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every crawled page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "purity")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each document and item."""
    return find_leaked_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of five-word shingles of every document and the group of near copies it belongs to."""
    return similar_groups(_table(spark, tables_dir, "documents"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere: sizes and checksum."""
    left = remove_repeated_text(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words of every document: their number, the longest one, and checksums of all runs and of the collapsed text."""
    found = find_word_runs(docs.select("doc_id", "text"), keep=["doc_id"])
    by_length = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("order"), (-r["period"]).alias("then"), r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(by_length)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable stored vector, the error of all vectors with its label, and a checksum of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
