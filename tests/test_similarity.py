"""Cosine joins and rankings against brute force, and independence from partitioning."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedrank.operators import content as C
from feedrank.operators.ranking import global_rank
from feedrank.operators.similarity import (_best_by_terms, _dense_edges, _packed_edges, _ranked_lists, _term_edges,
                                           dense_cosine_join, sparse_cosine_join)


def brute_dense(vectors, min_score):
    ok = {k: np.array(v, dtype=float) for k, v in vectors.items()
          if v and all(x is not None and math.isfinite(x) for x in v) and any(x != 0 for x in v)}
    out = {}
    for a, va in ok.items():
        for b, vb in ok.items():
            if a != b and len(va) == len(vb):
                s = round(float(va @ vb / (np.linalg.norm(va) * np.linalg.norm(vb))), 6)
                if s > min_score:
                    out[(a, b)] = s
    return out


def ranked_ok(rows):
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item_id"], []).append((r["rank"], -r["score"], r["rec_id"]))
    for lst in by_item.values():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))
        assert [x[1:] for x in lst] == sorted(x[1:] for x in lst)


def test_dense_worked_case(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])],
                               "item_id long, features array<double>")
    got = {(r["item_id"], r["rec_id"]): r["score"] for r in dense_cosine_join(df).collect()}
    assert got == {(1, 2): 0.6, (2, 1): 0.6, (2, 3): 0.8, (3, 2): 0.8}
    got = {(r["item_id"], r["rec_id"]) for r in dense_cosine_join(df, min_score=0.6).collect()}
    assert got == {(2, 3), (3, 2)}


@pytest.mark.parametrize("block_size", [3, 16, 1000])
def test_dense_matches_brute_force(spark, block_size):
    rnd = random.Random(5)
    vectors = {i: [rnd.gauss(0, 1) for _ in range(4)] for i in range(60)}
    vectors[60] = None  # made-up invalid rows: null, empty, non-finite, zero, other length
    vectors[61] = []
    vectors[62] = [1.0, float("nan"), 0.0, 0.0]
    vectors[63] = [0.0, 0.0, 0.0, 0.0]
    vectors[64] = [1.0, 2.0]
    vectors[65] = [2.0, 4.0]
    df = spark.createDataFrame(list(vectors.items()), "item_id long, features array<double>").repartition(7)
    rows = dense_cosine_join(df, block_size=block_size).collect()
    assert {(r["item_id"], r["rec_id"]): r["score"] for r in rows} == pytest.approx(brute_dense(vectors, 0.4))
    ranked_ok(rows)


@pytest.mark.parametrize("prefix_filter", [True, False])
def test_sparse_matches_brute_force(spark, prefix_filter):
    rnd = random.Random(7)
    # a skewed vocabulary: a few terms in most vectors, a long tail of rare ones
    postings = [(i, f"t{min(int(rnd.expovariate(0.3)), 30)}", rnd.random()) for i in range(60) for _ in range(4)]
    postings += [(100, "t1", 0.0)]  # a zero vector never appears
    df = spark.createDataFrame(postings, "item_id long, term string, weight double")
    vecs = {}
    for i, t, w in postings:
        vecs.setdefault(i, {}).setdefault(t, 0.0)
        vecs[i][t] += w
    terms = sorted({t for _, t, _ in postings})
    dense = {i: [v.get(t, 0.0) for t in terms] for i, v in vecs.items()}
    summed = df.groupBy("item_id", "term").agg(F.sum("weight").alias("weight"))
    rows = sparse_cosine_join(summed, prefix_filter=prefix_filter).collect()
    assert {(r["item_id"], r["rec_id"]): r["score"] for r in rows} == pytest.approx(brute_dense(dense, 0.4))
    ranked_ok(rows)


def test_hashed_content_neighbours_match_brute_force(spark, data_root):
    articles = spark.read.parquet(f"{data_root}/sf0.001/articles.parquet")
    tokens = C.keyword_tokens(articles).withColumn("bucket", C.term_bucket(F.col("token"), 800)).collect()
    n_docs = articles.count()
    tf = {}
    for r in tokens:
        tf.setdefault(r["item_id"], {}).setdefault(r["bucket"], 0)
        tf[r["item_id"]][r["bucket"]] += 1
    df = {}
    for buckets in tf.values():
        for b in buckets:
            df[b] = df.get(b, 0) + 1
    dense = {i: [c * math.log((n_docs + 1) / (df[b] + 1)) if b in v else 0.0
                 for b, c in [(b, v.get(b, 0)) for b in range(800)]] for i, v in tf.items()}
    want = brute_dense(dense, 0.4)
    rows = C.content_neighbours(articles, num_features=800).collect()
    assert {(r["item_id"], r["rec_id"]): r["score"] for r in rows} == pytest.approx(want)
    ranked_ok(rows)


def test_golden_buckets(spark):
    words = ["书", "少儿图书", "不错", "童书", "教育类", "孩子很喜欢"]
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = [r[0] for r in df.select(C.term_bucket(F.col("token"), 800)).collect()]
    assert sorted(got) == [67, 259, 267, 350, 579, 652]


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_global_rank_is_exact_and_partition_free(spark, parts):
    rnd = random.Random(parts)
    rows = [(i, rnd.randrange(5), rnd.randrange(3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long, g long").repartition(parts)
    got = {(r["g"], r["id"]): r["rank"] for r in
           global_rank(df, [F.col("v").desc(), F.col("id").asc()], group=["g"]).collect()}
    want = {}
    for g in range(3):
        ordered = sorted((r for r in rows if r[2] == g), key=lambda r: (-r[1], r[0]))
        want.update({(g, r[0]): k + 1 for k, r in enumerate(ordered)})
    assert got == want
    flat = {r["id"]: r["rank"] for r in global_rank(df, [F.col("id").asc()]).collect()}
    assert flat == {i: i + 1 for i in range(500)}


@pytest.mark.parametrize("block_size", [4, 1000])
def test_dense_top_k_is_exact(spark, block_size):
    rnd = random.Random(9)
    vectors = {i: [rnd.gauss(0, 1) for _ in range(3)] for i in range(50)}
    vectors[50] = list(vectors[3])  # an exact duplicate makes ties
    df = spark.createDataFrame(list(vectors.items()), "item_id long, features array<double>")
    full = dense_cosine_join(df, block_size=block_size).filter("rank <= 3").collect()
    capped = dense_cosine_join(df, block_size=block_size, top_k=3).collect()
    assert sorted(full) == sorted(capped)


def test_sparse_join_deals_vectors_into_blocks(spark):
    rnd = random.Random(11)
    postings = [(i, t, rnd.random()) for i in range(80) for t in {min(int(rnd.expovariate(0.3)), 12) for _ in range(4)}]
    df = spark.createDataFrame(postings, "item_id long, term int, weight double")
    vectors = {i: [0.0] * 13 for i in range(80)}
    for i, t, w in postings:
        vectors[i][t] = w
    rows = sparse_cosine_join(df, block_size=16).collect()
    assert {(r["item_id"], r["rec_id"]): r["score"] for r in rows} == pytest.approx(brute_dense(vectors, 0.4))
    ranked_ok(rows)


def test_looked_up_edges_stay_few_among_equal_articles():
    """300 articles with the same keywords have 89,700 edges; each asking article hands on only its best ones."""
    block = pd.DataFrame({"item_id": np.arange(300), "term": 1, "u": 1.0})
    got = _best_by_terms(0.4)((), block.assign(depth=5), block)
    assert got.groupby("item_id").size().eq(5).all() and len(got) == 1500
    assert got[got.item_id == 2].rec_id.tolist() == [0, 1, 3, 4, 5]


def test_edges_of_similar_vectors_leave_a_task_in_pieces():
    """A block of 300 equal vectors, made up for the test, has 44,850 edges, which are never held all at once."""
    block = pd.DataFrame({"item_id": range(300), "term": 1, "u": 1.0, "block": 0, "lo": 0, "hi": 0})
    pieces = list(_term_edges(0.4, True, at_once=1000)(iter([block[:100], block[100:]])))
    assert max(map(len, pieces)) < 1300
    edges = pd.concat(pieces)
    assert set(zip(edges["i"], edges["j"])) == {(i, j) for i in range(300) for j in range(i + 1, 300)} and len(edges) == 44_850


def test_neighbours_travel_packed_by_item():
    """300 equal vectors, made up for the test, have 89,700 ordered edges, which leave their task as one row for each item."""
    block = pd.DataFrame({"item_id": range(300), "term": 1, "u": 1.0, "block": 0, "lo": 0, "hi": 0})
    packed = pd.concat(_packed_edges(_term_edges(0.4, True), 0.4, np.array([100.0, 200.0]))(iter([block])))
    assert len(packed) == 300 and packed["recs"].map(len).eq(299).all()
    assert packed.groupby("part")["item_id"].agg(["min", "max"]).values.tolist() == [[0, 99], [100, 199], [200, 299]]


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_lists_are_ranked_across_batches(size):
    rows = [(1, [5, 3], [500000, 500000]), (1, [4], [900000]), (1, [9], [400001]), (2, [1], [700000]), (3, [8], [1]), (3, [7], [2])]
    table = pa.table({"item_id": [r[0] for r in rows], "recs": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                      "steps": pa.array([r[2] for r in rows], pa.list_(pa.int32()))})
    got = [tuple(r.values()) for b in _ranked_lists(iter(table.to_batches(max_chunksize=size))) for r in b.to_pylist()]
    assert got == [(1, 1, 4, 0.9), (1, 2, 3, 0.5), (1, 3, 5, 0.5), (1, 4, 9, 0.400001), (2, 1, 1, 0.7), (3, 1, 7, 0.000002), (3, 2, 8, 0.000001)]


def test_dense_edges_leave_a_task_in_pieces():
    """A block of 300 equal vectors, made up for the test, has 44,850 edges, which are never held all at once."""
    block = pd.DataFrame({"item_id": range(300), "features": [np.ones(3)] * 300, "block": 0, "lo": 0, "hi": 0})
    pieces = list(_dense_edges(0.4, at_once=3000)(iter([block[:100], block[100:]])))
    assert max(map(len, pieces)) <= 3000
    edges = pd.concat(pieces)
    assert set(zip(edges["i"], edges["j"])) == {(i, j) for i in range(300) for j in range(i + 1, 300)} and len(edges) == 44_850
