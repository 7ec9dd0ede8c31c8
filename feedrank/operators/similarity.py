"""All-pairs cosine similarity above a threshold, for sparse and dense vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.operators.ranking import global_rank, top_k_per_key
from feedrank.session import materialize

SCORE_PLACES = 6
# Items whose neighbour lists are ranked, and stored, together.
ITEMS_PER_FILE = 1024
_EDGE_SCHEMA = T.StructType([
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _rank_edges(edges: DataFrame, min_score: float, top_k: int | None, ranked: bool = True) -> DataFrame:
    """Round, threshold on the rounded score, and rank per item, best first, ties by rec_id.

    With ``ranked=False`` (and no ``top_k``) the edges come back as
    (item_id, rec_id, score) without the per-item sort, for callers that only
    look edges up.
    """
    scored = (edges.withColumn("score", F.round("score", SCORE_PLACES))
              .filter(F.col("score") > min_score))
    if not ranked and top_k is None:
        return scored.select("item_id", "rec_id", "score")
    return top_k_per_key(scored, ["item_id"], [F.col("score").desc(), F.col("rec_id").asc()], top_k).select("item_id", "rank", "rec_id", "score")


def _mirror(half: DataFrame) -> DataFrame:
    """(i, j, s) with i < j into both (i, j, s) and (j, i, s)."""
    return half.select(F.explode(F.array(
        F.struct(F.col("i").alias("item_id"), F.col("j").alias("rec_id")),
        F.struct(F.col("j").alias("item_id"), F.col("i").alias("rec_id")))).alias("e"), "score").select(
        "e.item_id", "e.rec_id", "score")


def unit_postings(postings: DataFrame) -> DataFrame:
    """(item_id, term, u): weights divided by their item's norm; zero weights and zero vectors drop out."""
    w = postings.filter(F.col("weight") != 0)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("item_id")))
    return w.withColumn("u", F.col("weight") / norm).select("item_id", "term", "u")


def rare_terms_first(unit: DataFrame) -> DataFrame:
    """(item_id, term int, u): ``unit`` written with its terms numbered from the rarest to the most frequent."""
    unit = materialize(unit, "unit_postings")
    codes = global_rank(unit.groupBy("term").agg(F.count(F.lit(1)).alias("_df")), [F.col("_df").asc(), F.col("term").asc()])
    coded = unit.join(codes.select("term", "rank"), "term").select("item_id", F.col("rank").alias("term"), "u")
    return materialize(coded, "coded_postings")


def _scorer(block: pd.DataFrame, floor: float, prefix_filter: bool = True):
    """The ids in ``block``, and a function that finds the places and cosines of those near a vector.

    If the first term two vectors share, rarest first, comes after the point
    where the remaining squared norm of one of them falls below ``floor``^2,
    their cosine is below it too (Cauchy-Schwarz on the remaining terms).  So
    only earlier terms are looked up in the block; the frequent ones, with the
    longest lists, mostly just add to the vectors found by then.
    """
    block = block.sort_values("term")
    ids, rows = np.unique(block["item_id"].to_numpy(), return_inverse=True)
    terms, first = np.unique(block["term"].to_numpy(), return_index=True)
    lists = dict(zip(terms.tolist(), zip(np.split(rows, first[1:]), np.split(block["u"].to_numpy(), first[1:]))))
    bound, columns = max(floor, 0.0) ** 2 if prefix_filter else 0.0, {}

    def near(own: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores, met = np.zeros(len(ids)), np.zeros(len(ids), bool)
        n = np.count_nonzero(np.cumsum((u * u)[::-1]) >= bound)
        found = None
        for k, (term, weight) in enumerate(zip(own.tolist(), u.tolist())):
            if term not in lists:
                continue
            at, weights = lists[term]
            if k < n:
                met[at] = True
            elif len(at) * 8 > len(ids):  # few terms are that frequent, so their columns fit in memory
                found = np.flatnonzero(met) if found is None else found
                if term not in columns:
                    columns[term] = np.zeros(len(ids))
                    columns[term][at] = weights
                scores[found] += weight * columns[term][found]
                continue
            scores[at] += weight * weights
        found = np.flatnonzero(met) if found is None else found
        found = found[scores[found] > floor]
        return found, scores[found]
    return ids, near


def _vectors(postings: pd.DataFrame, *keys: str):
    """Each vector of ``postings``: its keys, terms and weights, rarest term first."""
    postings = postings.sort_values([*keys, "term"])
    columns = [postings[k].to_numpy() for k in keys]
    borders = np.flatnonzero(np.diff(columns[0])) + 1
    terms, u = postings["term"].to_numpy(), postings["u"].to_numpy()
    for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(u)]):
        yield *(c[a] for c in columns), terms[a:b], u[a:b]


def _term_edges(floor: float, prefix_filter: bool, at_once: int = 1 << 18):
    """All edges between the two blocks of a group, each once, handed on about ``at_once`` at a time."""
    def frame(edges: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        items, others, scores = zip(*edges)
        return pd.DataFrame({"i": np.repeat(np.array(items, np.int64), [len(x) for x in others]), "j": np.concatenate(others),
                             "score": np.concatenate(scores)})

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches)
        lo, hi = pdf["lo"].iloc[0], pdf["hi"].iloc[0]
        left, right = pdf[pdf["block"] == lo], pdf[pdf["block"] == hi]
        if len(left) and len(right):
            ids, near = _scorer(right, floor, prefix_filter)
            edges, waiting = [], 0
            for item, terms, u in _vectors(left, "item_id"):
                found, scores = near(terms, u)
                others = ids[found]
                if lo == hi:
                    later = others > item
                    others, scores = others[later], scores[later]
                edges.append((item, others, scores))
                waiting += len(others)
                if waiting >= at_once:
                    yield frame(edges)
                    edges, waiting = [], 0
            if edges:
                yield frame(edges)
    return compute


def _whole_steps(scores: np.ndarray) -> np.ndarray:
    """Scores in steps of the last place that is kept, halves rounded up in decimal, as Spark's round does."""
    scaled = scores * 10 ** SCORE_PLACES + 0.5
    steps = np.floor(scaled).astype(np.int32)
    for at in np.flatnonzero(np.abs(scaled - np.rint(scaled)) < 1e-6):
        steps[at] = int(Decimal(repr(float(scores[at]))).scaleb(SCORE_PLACES).to_integral_value(ROUND_HALF_UP))
    return steps


def _packed_edges(edges: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], min_score: float, bounds: np.ndarray):
    """The ``edges`` between two blocks in both directions, those of an item together in one row for each piece."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in edges(batches):
            steps = _whole_steps(piece["score"].to_numpy())
            keep = steps / 10 ** SCORE_PLACES > min_score
            i, j, steps = piece["i"].to_numpy()[keep], piece["j"].to_numpy()[keep], steps[keep]
            items = np.concatenate([i, j])
            order = np.argsort(items, kind="stable")
            ids, first = np.unique(items[order], return_index=True)
            if len(ids):
                yield pd.DataFrame({"part": np.searchsorted(bounds, ids, side="right"), "item_id": ids,
                                    "recs": np.split(np.concatenate([j, i])[order], first[1:]),
                                    "steps": np.split(np.concatenate([steps, steps])[order], first[1:])})
    return compute


def _ranked_lists(batches: Iterator[pa.RecordBatch], at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`_packed_edges`, sorted by item, as ranked neighbours, best first, ties by rec_id."""
    def ranked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        column = lambda name: np.concatenate([r[name].flatten().to_numpy() for r in rows])
        items = np.concatenate([np.repeat(r["item_id"].to_numpy(), r["recs"].value_lengths().to_numpy()) for r in rows])
        recs, steps = column("recs"), column("steps")
        order = np.lexsort((recs, -steps, items))
        rank = np.arange(len(items)) - np.searchsorted(items, items) + 1
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (items, rank.astype(np.int32), recs[order], steps[order] / 10 ** SCORE_PLACES)],
                                          ["item_id", "rank", "rec_id", "score"])

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = max(1, batch.num_rows * at_once // len(batch["recs"].flatten()))
                yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))

    waiting = []
    for batch in pieces():
        ids = batch["item_id"].to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if waiting and (last or waiting[-1]["item_id"][-1].as_py() != ids[0]):
            yield ranked([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield ranked([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield ranked(waiting)


def _neighbour_lists(groups: GroupedData, edges: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], min_score: float,
                     items: DataFrame, n_items: int) -> DataFrame:
    """(item_id, rank, rec_id, score) of the ``edges`` of all ``groups``, in ranges of ``item_id`` and sorted.

    Edges are shuffled once, packed by item, and the lists can be stored for lookups as they are.
    """
    parts = max(1, math.ceil(n_items / ITEMS_PER_FILE))
    bounds = items.approxQuantile("item_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    packed = groups.applyInPandas(_packed_edges(edges, min_score, np.array(bounds)), "part int, item_id long, recs array<long>, steps array<int>")
    return packed.repartitionById(parts, "part").sortWithinPartitions("item_id").drop("part").mapInArrow(
        _ranked_lists, "item_id long, rank int, rec_id long, score double")


def sparse_cosine_join(postings: DataFrame, min_score: float = 0.4, top_k: int | None = None,
                       prefix_filter: bool = True, ranked: bool = True, block_size: int = 4096) -> DataFrame:
    """Neighbours (item_id, rank, rec_id, score) by cosine of sparse vectors, one (item_id, term, weight) for each term.

    Vectors are hashed into blocks of about ``block_size``, and each pair of
    blocks is one group.  Candidates and products stay inside its task, which
    hands on nothing but the edges above the threshold.  ``prefix_filter`` (exact,
    see :func:`_scorer`) spares most of the work for frequent terms.
    Whole ranked lists come sorted by ``item_id`` (see :func:`_neighbour_lists`).
    """
    unit = rare_terms_first(unit_postings(postings))
    items = unit.select("item_id").distinct()
    n_items = items.count()
    blocks = max(1, math.ceil(n_items / block_size))
    copies = unit.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        "item_id", "term", "u", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    edges = _term_edges(min_score - 10.0 ** -SCORE_PLACES, prefix_filter)
    if ranked and top_k is None:
        return _neighbour_lists(copies.groupBy("lo", "hi"), edges, min_score, items, n_items)
    half = copies.groupBy("lo", "hi").applyInPandas(edges, _EDGE_SCHEMA)
    return _rank_edges(_mirror(half), min_score, top_k, ranked)


def _best_by_terms(floor: float):
    """For each asking vector, its ``depth`` best partners in one block, by rounded cosine and smaller id."""
    steps = 10 ** SCORE_PLACES

    def compute(key: tuple, asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        items, depths, partners, cosines = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asking) and len(block):
            ids, near = _scorer(block, floor)
            for item, depth, terms, u in (x for _, same in asking.groupby("depth") for x in _vectors(same, "item_id", "depth")):
                found, scores = near(terms, u)
                other = ids[found] != item
                found, scores = found[other], scores[other]
                if len(found) > depth:
                    scaled = scores * steps + 0.5
                    # halves may be rounded either way later, so they stay and take no other's place
                    unsure = np.abs(scaled - np.rint(scaled)) < 1e-6
                    order = np.where(unsure, np.iinfo(np.int64).max, found - np.floor(scaled).astype(np.int64) * len(ids))
                    keep = unsure.copy()
                    keep[np.argpartition(order, depth - 1)[:depth]] = True
                    found, scores = found[keep], scores[keep]
                items.append(np.full(len(found), item))
                depths.append(np.full(len(found), depth))
                partners.append(ids[found])
                cosines.append(scores)
        return pd.DataFrame({"item_id": np.concatenate(items), "depth": np.concatenate(depths), "rec_id": np.concatenate(partners),
                             "score": np.concatenate(cosines)})
    return compute


@dataclass
class TermGraph:
    """The cosine graph of sparse vectors, of which only the edges that are looked up are computed.

    ``unit`` comes from :func:`rare_terms_first`.  The edges are those of
    :func:`sparse_cosine_join`, whose number grows with the square of the items.
    """
    unit: DataFrame
    min_score: float = 0.4

    def nearest(self, wanted: DataFrame, block_size: int = 1 << 18) -> DataFrame:
        """The ``depth`` best neighbours of each ``wanted`` (item_id, depth): (item_id, depth, rank, rec_id, score).

        Both sides are dealt into parts, and each pair of parts is one group,
        which hands on about ``depth`` neighbours of an item, however many it has.
        """
        n_wanted = wanted.count()
        n_parts = max(1, math.ceil(n_wanted / min(max(n_wanted / 64, 1 << 11), 1 << 15)))
        n_blocks = max(1, math.ceil(self.unit.select("item_id").distinct().count() / block_size))
        deal = lambda n: F.pmod(F.xxhash64("item_id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        asking = wanted.join(self.unit, "item_id").withColumn("part", deal(n_parts)).withColumn("block", every(n_blocks))
        partners = self.unit.select(*(F.col(c).alias(c) for c in self.unit.columns), deal(n_blocks).alias("block"), every(n_parts).alias("part"))
        found = asking.groupBy("part", "block").cogroup(partners.groupBy("part", "block")).applyInPandas(
            _best_by_terms(self.min_score - 10.0 ** -SCORE_PLACES), "item_id long, depth int, rec_id long, score double")
        found = found.withColumn("score", F.round("score", SCORE_PLACES)).filter(F.col("score") > self.min_score)
        best = top_k_per_key(found, ["item_id", "depth"], [F.col("score").desc(), F.col("rec_id").asc()], None)
        return best.filter(F.col("rank") <= F.col("depth"))

    def similar(self, left: DataFrame, right: DataFrame, on: str, a: str, b: str) -> DataFrame:
        """Pairs of rows equal in ``on`` whose items ``a`` and ``b`` share an edge, with its score as ``sim``.

        Each row takes its vector along before the rows are paired, so the pairs
        themselves are not shuffled.
        """
        vectors = self.unit.groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "u"))).alias("_v"))
        side = lambda rows, item, to: rows.join(vectors.select(F.col("item_id").alias(item), F.col("_v").alias(to)), item)
        dot = F.aggregate(F.map_entries("_a"), F.lit(0.0),
                          lambda total, x: total + x["value"] * F.coalesce(F.try_element_at("_b", x["key"]), F.lit(0.0)))
        return (side(left, a, "_a").join(side(right, b, "_b"), on).filter(F.col(a) != F.col(b))
                .withColumn("sim", F.round(dot, SCORE_PLACES)).filter(F.col("sim") > self.min_score).drop("_a", "_b"))


def valid_vectors(vectors: DataFrame, features: str = "features") -> DataFrame:
    """Non-empty vectors of finite doubles with non-zero norm, with their length ``dim``."""
    v = F.col(features)
    ok = (v.isNotNull() & (F.size(v) > 0)
          & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
          & F.exists(v, lambda x: x != 0))
    return vectors.filter(ok).select("item_id", F.col(features).cast("array<double>").alias("features"),
                                     F.size(v).alias("dim"))


def _dense_edges(floor: float, at_once: int = 1 << 20):
    """All edges between the two blocks of a group, each once, from about ``at_once`` cosines at a time."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches)
        lo, hi = pdf["lo"].iloc[0], pdf["hi"].iloc[0]
        left, right = pdf[pdf["block"] == lo], pdf[pdf["block"] == hi]
        if len(left) and len(right):
            a, b = (np.vstack(side["features"].to_numpy()).astype(np.float64) for side in (left, right))
            a /= np.linalg.norm(a, axis=1, keepdims=True)
            b /= np.linalg.norm(b, axis=1, keepdims=True)
            ia, ib = left["item_id"].to_numpy(), right["item_id"].to_numpy()
            rows = max(1, at_once // len(b))
            for at in range(0, len(a), rows):
                sims = a[at: at + rows] @ b.T
                keep = sims > floor
                if lo == hi:
                    keep &= ia[at: at + rows, None] < ib
                r, c = np.nonzero(keep)
                yield pd.DataFrame({"i": ia[r + at], "j": ib[c], "score": sims[r, c]})
    return compute


def _block_pair_edges(floor: float, top_k: int):
    """The edges of a group that may be among the ``top_k`` of one of their ends."""
    margin = 10.0 ** -SCORE_PLACES

    def kth_largest(values: np.ndarray, k: int, axis: int) -> np.ndarray:
        # The k-th largest value along an axis, or -inf where there are fewer than k values.
        if values.shape[axis] < k:
            return np.full(values.shape[1 - axis], -np.inf)
        return -np.partition(-values, k - 1, axis=axis).take(k - 1, axis=axis)

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        lo_block = pdf["lo"].iloc[0]
        hi_block = pdf["hi"].iloc[0]
        left = pdf[pdf["block"] == lo_block]
        right = left if lo_block == hi_block else pdf[pdf["block"] == hi_block]
        if left.empty or right.empty:
            return pd.DataFrame({"i": [], "j": [], "score": []})
        a = np.vstack(left["features"].to_numpy())
        b = np.vstack(right["features"].to_numpy())
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b /= np.linalg.norm(b, axis=1, keepdims=True)
        sims = a @ b.T
        ia = left["item_id"].to_numpy()
        ib = right["item_id"].to_numpy()
        keep = sims > floor
        if lo_block == hi_block:
            np.fill_diagonal(keep, False)
        # An edge can only be in the final top k of one of its ends if it is in
        # that end's top k within this block; the margin keeps rounding ties.
        masked = np.where(keep, sims, -np.inf)
        row_cut = kth_largest(masked, top_k, axis=1)
        col_cut = kth_largest(masked, top_k, axis=0)
        keep &= (sims >= row_cut[:, None] - margin) | (sims >= col_cut[None, :] - margin)
        if lo_block == hi_block:
            keep &= ia[:, None] < ib[None, :]
        r, c = np.nonzero(keep)
        i, j = ia[r], ib[c]
        return pd.DataFrame({"i": np.minimum(i, j), "j": np.maximum(i, j), "score": sims[r, c]})
    return compute


def dense_cosine_join(vectors: DataFrame, features: str = "features", min_score: float = 0.4,
                      top_k: int | None = None, block_size: int = 1024, ranked: bool = True,
                      max_blocks: int = 16) -> DataFrame:
    """Neighbours by cosine of dense vectors; vectors of different lengths are never compared.

    Vectors are hashed into blocks of about ``block_size``; each vector is
    sent to every (lower, upper) block pair it belongs to, and each block pair
    is one group whose cosines are a single matrix product in Arrow batches.
    Groups hold at most two blocks, whatever the data, and only pairs above
    the threshold leave the task.  The threshold is applied again in Spark
    after rounding, so ranking and cut-off are exact.  With ``top_k`` each
    block pair emits only edges in the top k of one of their ends within
    the block (exact, since an item's overall top k is drawn from its
    per-block top k), so the shuffle no longer grows with the square of the
    catalogue.  Without it there are at most ``max_blocks`` blocks, larger ones
    if need be, so each vector is copied that often at most.
    """
    v = valid_vectors(vectors, features)
    n = v.count()
    blocks = max(1, math.ceil(n / block_size))
    if top_k is None:
        blocks = min(blocks, max_blocks)
        if vectors.schema[features].dataType.elementType == T.FloatType():
            v = v.withColumn("features", F.col("features").cast("array<float>"))  # nothing is lost, and copies take half the room
    v = v.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    copies = v.select("*", F.explode(others).alias("other")).select(
        "item_id", "features", "dim", "block",
        F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    floor = min_score - 10.0 ** -SCORE_PLACES
    groups = copies.groupBy("dim", "lo", "hi")
    if ranked and top_k is None:
        return _neighbour_lists(groups, _dense_edges(floor), min_score, v.select("item_id"), n)
    half = groups.applyInPandas(_dense_edges(floor) if top_k is None else _block_pair_edges(floor, top_k), _EDGE_SCHEMA)
    return _rank_edges(_mirror(half), min_score, top_k, ranked)


def depth_for(needed: Column) -> Column:
    """``needed`` rounded up to a power of two, so that rows with similar needs share one pass."""
    return F.pow(F.lit(2), F.ceil(F.log2(needed))).cast("int")


def _unit_vectors(vectors: DataFrame, features: str) -> DataFrame:
    """(item_id, dim, unit): valid vectors divided by their norm."""
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    return (valid_vectors(vectors, features).withColumn("_norm", norm)
            .select("item_id", "dim", F.transform("features", lambda x: x / F.col("_norm")).alias("unit")))


def _best_in_block(floor: float, rows_at_once: int = 256, first: int = 4096, step: int = 1 << 14):
    """For each asking vector, its ``depth`` best partners in one block that it does not leave out; ties at the cut stay.

    The longest partners come first.  The ``depth``-th best of the first ones
    is a score that later partners must reach, so those are only compared with
    it, and not at all once they are too short to reach it.
    """
    below = lambda scores: scores - 10.0 ** -SCORE_PLACES * np.maximum(1.0, np.abs(scores))  # what rounding may make equal

    def best(own: pd.DataFrame, depth: int, partners: np.ndarray, lengths: np.ndarray, ids: np.ndarray, by_id: np.ndarray) -> pd.DataFrame:
        vectors, n = np.vstack(own["vector"].to_numpy()), len(ids)
        left_out = np.concatenate([np.zeros(0, ids.dtype), *own["without"]]).astype(ids.dtype)
        row = np.repeat(np.arange(len(own)), own["without"].map(len))
        column = by_id[np.minimum(np.searchsorted(ids, left_out, sorter=by_id), n - 1)]
        row, column = row[ids[column] == left_out], column[ids[column] == left_out]
        hidden = row * n + column

        head = max(first, 2 * depth)
        scores = vectors @ partners[:, :head]
        scores[row[column < head], column[column < head]] = -np.inf
        cut = np.full(len(own), floor)
        if depth < scores.shape[1]:
            best_of_first = np.partition(scores, -depth, axis=1)[:, -depth]
            cut = np.maximum(cut, below(np.maximum(best_of_first, floor)))
        places, values = [], []
        reach = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
        asking = np.arange(len(own))
        for at in [0, *range(head, n, step)]:
            if at:
                asking = asking[reach[asking] * lengths[at] >= cut[asking]]
                if not len(asking):
                    break
                scores = vectors[asking] @ partners[:, at: at + step]
            hit = np.flatnonzero((scores > floor) & (scores >= cut[asking, None]))
            places.append(asking[hit // scores.shape[1]] * n + hit % scores.shape[1] + at)
            values.append(scores.ravel()[hit])
        places, values = np.concatenate(places), np.concatenate(values)
        seen = np.isin(places, hidden)
        places, values = places[~seen], values[~seen]

        order = np.lexsort((-values, places // n))
        places, values = places[order], values[order]
        row = places // n
        starts, ends = (np.searchsorted(row, np.arange(len(own)), side) for side in ("left", "right"))
        last = np.full(len(own), -np.inf)
        more = ends - starts > depth
        last[more] = below(values[starts[more] + depth - 1])
        keep = values >= last[row]
        return pd.DataFrame({"id": own["id"].to_numpy()[row[keep]], "depth": depth, "partner": ids[places[keep] % n], "score": values[keep]})

    def compute(key: tuple, asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(block):
            partners, ids = np.vstack(block["vector"].to_numpy()), block["id"].to_numpy()
            lengths = np.linalg.norm(partners, axis=1)
            order = np.argsort(-lengths, kind="stable")
            partners, lengths, ids = np.ascontiguousarray(partners[order].T), lengths[order], ids[order]
            by_id = np.argsort(ids, kind="stable")
            for depth, same in asking.groupby("depth"):
                found += [best(same.iloc[at: at + rows_at_once], int(depth), partners, lengths, ids, by_id)
                          for at in range(0, len(same), rows_at_once)]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "depth": [], "partner": [], "score": []})
    return compute


def best_partners(asking: DataFrame, partners: DataFrame, floor: float, block_size: int = 1 << 17) -> DataFrame:
    """The partners with the highest dot product above ``floor``: (id, depth, partner, score).

    ``asking`` holds (id, depth, vector) and ``partners`` (id, vector); each
    asking row gets at least its ``depth`` best partners, other than those in
    its array ``without``, if there is such a column.  Both sides are dealt
    into blocks.  Each pair of blocks is one group, scored a few rows at a time,
    that hands on about ``depth`` partners of each row, however many there are.
    """
    if "without" not in asking.columns:
        asking = asking.withColumn("without", F.array().cast("array<long>"))
    asking, partners = materialize(asking, "asking_vectors"), materialize(partners, "partner_vectors")
    n_asking = asking.count()
    n_parts = max(1, math.ceil(n_asking / min(max(n_asking / 64, 1 << 10), 1 << 15, block_size)))
    n_blocks = max(1, math.ceil(partners.count() / block_size))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dim = F.size("vector").alias("dim")
    left = asking.withColumn("part", deal(n_parts)).withColumn("block", every(n_blocks)).groupBy(dim, "part", "block")
    right = partners.withColumn("block", deal(n_blocks)).withColumn("part", every(n_parts)).groupBy(dim, "part", "block")
    return left.cogroup(right).applyInPandas(_best_in_block(floor), "id long, depth int, partner long, score double")


def nearest_vectors(vectors: DataFrame, wanted: DataFrame, features: str = "features", min_score: float = 0.4,
                    block_size: int = 1 << 17) -> DataFrame:
    """The best neighbours, by cosine above ``min_score``, of the ``wanted`` vectors alone.

    ``wanted`` holds distinct (item_id, depth); each gets its ``depth`` best
    neighbours as (item_id, depth, rec_id, score), rounded, ties by smaller rec_id.
    """
    units = _unit_vectors(vectors, features).select(F.col("item_id").alias("id"), F.col("unit").alias("vector"))
    asking = wanted.select(F.col("item_id").alias("id"), (F.col("depth") + 1).alias("depth")).join(units, "id")  # one more: itself
    found = (best_partners(asking, units, min_score - 10.0 ** -SCORE_PLACES, block_size).filter("id != partner")
             .select(F.col("id").alias("item_id"), (F.col("depth") - 1).alias("depth"), F.col("partner").alias("rec_id"),
                     F.round("score", SCORE_PLACES).alias("score")).filter(F.col("score") > min_score))
    best = Window.partitionBy("item_id", "depth").orderBy(F.col("score").desc(), F.col("rec_id").asc())
    return found.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= F.col("depth")).drop("_place")


def pair_cosines(pairs: DataFrame, vectors: DataFrame, a: str, b: str, features: str = "features") -> DataFrame:
    """``pairs`` with ``sim``, the rounded cosine of the vectors of items ``a`` and ``b``; pairs without one drop out."""
    units = _unit_vectors(vectors, features)
    side = lambda name, to: units.select(F.col("item_id").alias(name), F.col("unit").alias(to), F.col("dim").alias(f"{to}_dim"))
    dot = F.aggregate(F.zip_with("_a", "_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return (pairs.join(side(a, "_a"), a).join(side(b, "_b"), b).filter("_a_dim = _b_dim")
            .withColumn("sim", F.round(dot, SCORE_PLACES)).drop("_a", "_b", "_a_dim", "_b_dim"))
