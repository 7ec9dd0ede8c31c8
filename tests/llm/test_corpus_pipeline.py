"""Stages of the corpus pipeline.  All texts are made up for the tests."""

import os
import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_text, drop_benchmark_leaks, keep_known_languages, keep_one_of_near_copies, run


def words(seed, letters, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(n))


def test_one_of_repeated_rows_stays(spark):
    a, b, c = (words(k, "abcdefghij") for k in range(3))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, a), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, left.where("doc_id is not null").collect())) == sorted([(1, a), (2, b), (2, c)])
    left = cut_repeated_text(spark, left, "")
    assert sorted(map(tuple, left.where("doc_id is not null").collect())) == sorted([(1, a), (2, b), (2, c)])


def test_texts_in_no_learned_language_go(spark):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    rows = [(k, words(k, letters[lang]), lang) for k, lang in enumerate([*letters] * 20)]
    mixed = words(900, "abcde", 40) + ". " + words(901, "fghij", 40)
    three = ". ".join(words(903 + k, x, 30) for k, x in enumerate(("abcde", "fghij", "klmno")))
    rows += [(900, mixed, None), (903, three, None), (901, words(902, "uvwxyz"), None), (902, "12 - 34", None)]
    left = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in left.collect()} == {*range(80), 900, 903}


@pytest.fixture()
def tables(spark, scratch_dir):
    """Documents in two made-up languages, with two copies and a benchmark item, and columns named like those of the operators."""
    schema = "doc_id long, text string, lang string, source string, n_chars int, component_id string, spans long, score string"
    item = "Anna drives 120 km in 2 hours and then walks back home along the old river for 3 km"
    texts = [words(k, ("abcdefgh", "mnopqrst")[k % 2], 150) for k in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2] + ". " + item, None, "", "12 - 34"]
    rows = [(k, t, ("aa", "bb")[k % 2], "own", len(t or ""), "x", k, None) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/full/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    for name in ("full", "empty"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/{name}/benchmark.parquet")
    return scratch_dir


def test_documents_with_benchmark_items_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/full/documents.parquet")
    left = drop_benchmark_leaks(spark, docs, f"{tables}/full")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(66)} - {62}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_whole_run_packs_the_clean_documents(spark, tables):
    sequences = run(spark, f"{tables}/full").collect()
    assert {r.doc_id for r in sequences} == {*range(60)}
    assert len(STAGES) == 5 and run(spark, f"{tables}/empty").count() == 0
