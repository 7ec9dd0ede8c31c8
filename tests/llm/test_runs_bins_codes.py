"""Periodic runs, tight packing and vector codes against brute force.  All texts and vectors are made up for the tests."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedrank.llm.bin_packing import best_fit, cross, evolve, pack_tightly
from feedrank.llm.vector_codes import CoverTrees, compress_vectors
from feedrank.llm.word_runs import find_word_runs, periodic_runs

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def runs_by_hand(words, least=12):
    """Every run of one text: for each period, the longest stretches of words that equal those one period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            n, of = rng.choice([0, 1, 13, 40, 120]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(of) for _ in range(n)]
            a, p = rng.randrange(n + 1), rng.randrange(1, 20)
            texts += [words[:a] + (words[a: a + p] * n)[: n - a]] * rng.randrange(1, 3)
        ids = np.array([w for t in texts for w in t], np.int64)
        owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        start, end, period = periodic_runs(ids, owners, 12)
        before = np.cumsum([0, *map(len, texts)])
        assert list(zip(start, end - start, period, strict=True)) == [
            (s + b, n, p) for t, b in zip(texts, before, strict=False) for s, n, p in runs_by_hand(t)]


def test_word_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "a " * 30, "x y z " * 5 + "x y end", "one two", "é ü\n" * 7, "w " * 11, " ".join(map(str, range(50)))]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate([*texts, texts[3]])], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in find_word_runs(docs.repartition(2)).collect()}
    for k, text in enumerate([*texts, texts[3]]):
        words = (text or "").split()
        runs = runs_by_hand(words)
        later = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in found[k].runs] == runs and found[k].n_words == len(words)
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in later)
    assert found[3].collapsed == "a" and found[4].collapsed == "x y z end"
    assert find_word_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_word_runs(docs, least=5)


def test_children_hold_every_piece_once():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 100, 300)
    one, other = (best_fit(sizes, np.full(300, -1), rng.permutation(300), 100) for _ in range(2))
    for share in (0.05, 0.5, 1.0):
        child = cross(sizes, one, other, 100, share)
        assert child.min() >= 0 and np.bincount(child, sizes).max() <= 100
    fullest = np.bincount(other, sizes).argmax()
    assert len(set(cross(sizes, one, other, 100, 0.05)[other == fullest].tolist())) == 1


def test_evolution_reaches_the_fewest_bins():
    """Bins that are full by construction: no packing needs fewer."""
    rng = np.random.default_rng(4)
    sizes = np.concatenate([np.diff(np.sort([0, 1000, *rng.choice(np.arange(1, 1000), 3, replace=False)])) for _ in range(30)])
    bins = evolve(rng.permutation(sizes), 1000, 7)
    assert 30 <= len(set(bins.tolist())) <= 31
    assert len(set(evolve(np.array([6, 6, 6, 4, 4, 4]), 10, 1).tolist())) == 3


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_tight_packing_holds_every_token_once(spark):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    rng = random.Random(8)
    texts = [None, "", "one", *(" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(1, 90))) for _ in range(60)), "long text " * 300]
    docs = spark.createDataFrame([(k % 50, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, room int").repartition(3)
    rows = pack_tightly(docs, path, capacity=128).collect()
    tokenizer, want = Tokenizer.from_file(path), Counter()
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((k % 50, i // 128, i, tuple(ids[i: i + 128])) for i in range(0, len(ids), 128))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 128) + 4
    assert pack_tightly(docs.limit(0), path).count() == 0


def nearest(points, codebook):
    return np.square(points[:, None] - codebook).sum(2).argmin(1)


def test_trees_assign_like_exact_comparison():
    rng = np.random.default_rng(5)
    for spread in (1, 3, 400):
        vectors = rng.integers(-spread, spread + 1, (700, 12))
        vectors[:200] = vectors[0]
        trees = CoverTrees.build(vectors, 4)
        codebooks = vectors[rng.choice(700, 16)].reshape(16, 4, 3).swapaxes(0, 1)
        codes, sums, counts = trees.assign(codebooks)
        flat = np.empty_like(codes)
        flat[trees.order] = codes
        for part in range(4):
            points = vectors.reshape(700, 4, 3)[:, part]
            want = nearest(points, codebooks[part])
            assert (flat[part * 700: (part + 1) * 700] == want).all()
            assert (counts[part] == np.bincount(want, minlength=16)).all()
            assert all((sums[part, k] == points[want == k].sum(0)).all() for k in range(16))


def test_trees_have_their_properties():
    """Children lie within half their parent's scale of it and farther than that from each other."""
    trees = CoverTrees.build(np.random.default_rng(6).integers(-99, 99, (300, 4)), 2)
    for k in np.flatnonzero(trees.children):
        scale = 2.0 ** (math.ceil(math.log2(trees.radius[k])) - 1)
        below = slice(trees.child[k], trees.child[k] + trees.children[k])
        centres = trees.points[trees.centre[below]].astype(float)
        assert trees.start[below][0] == trees.start[k] and trees.end[below][-1] == trees.end[k]
        assert (trees.start[below][1:] == trees.end[below][:-1]).all()
        assert (trees.radius[below] <= scale).all()
        apart = np.sqrt(np.square(centres[:, None] - centres).sum(2)) + np.eye(len(centres)) * 1e9
        assert len(centres) == 1 or apart.min() > scale


def test_vector_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(7)
    good = [(int(k), [float(x) for x in rng.normal(size=8)], "a") for k in rng.permutation(120)]
    good += [(200, good[0][1], None), (200, good[0][1], None)]
    odd = [(300, None, "b"), (301, [1.0, None, *[0.0] * 6], "b"), (302, [float("nan")] * 8, "b"), (303, [float("inf")] * 8, "b"), (304, [], "b")]
    rows = spark.createDataFrame(good + odd, "id long, vector array<float>, error string").repartition(4)
    codes, codebooks = compress_vectors(rows, "id", "vector", parts=4, entries=8, rounds=2)
    points = np.floor(np.array([v for _, v, _ in good], np.float32).astype(float) * 256).astype(int).reshape(-1, 4, 2)
    want = points[np.argsort([k for k, _, _ in good])[:8]].swapaxes(0, 1).copy()
    for _ in range(2):
        for part in range(4):
            found = nearest(points[:, part], want[part])
            for k in set(found.tolist()):
                want[part, k] = points[found == k, part].sum(0) // (found == k).sum()
    assert (codebooks == want).all()
    found = np.stack([nearest(points[:, p], want[p]) for p in range(4)], 1)
    away = np.square(points - want[np.arange(4), found]).sum((1, 2))
    assert Counter(map(tuple, codes.collect())) == Counter(
        (k, "".join(f"{c:02x}" for c in f), int(e)) for (k, _, _), f, e in zip(good, found, away, strict=True))
    assert compress_vectors(rows.limit(0), "id", "vector").codes.count() == 0
    with pytest.raises(ValueError):
        compress_vectors(rows, "id", "vector", parts=3)
