"""Jaccard join of texts by word n-grams: partitioned hash universe, exact verification.

Two sets of sizes up to n with a similarity of t or more differ in at most
H = 2 n (1 - t) / (1 + t) hashes.  If the universe of hashes is split into more
segments than H, such sets agree in a whole segment; if a segment may also be
matched after deleting one hash, it counts for two.  So sets are indexed by the
content of their segments, and sets that share an entry are candidates.

Each set also has a sketch: for every remainder of its hashes, whether an odd
number of them has it.  Sketches differ in no more places than the sets do, so
candidates whose sketches differ too much are no partners.  Only the texts of
the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.graphs import connected_components, sized
from feedrank.llm.text_arrays import LOWER, mix, returns_memory, rolling_prefix, row_runs, spans, substring_hashes, text_bytes, window_hashes
from feedrank.session import materialize

WORDS, PERCENT = 5, 80
#: N-grams that are counted at once, and common ones that the index leaves out.
COUNTED, MOST_COMMON = 1 << 21, 100_000
#: Ratio of the largest set sizes of neighbouring bands.
BAND = 1.6
#: Index entries and documents that a task gathers before it hands them on.
FLUSH_ENTRIES, FLUSH_DOCS = 1 << 20, 1 << 16
#: Candidates and n-grams in half a comparison, and hashes counted at once.
BLOCK, BLOCK_SHINGLES, COLUMNS = 1000, 1 << 20, 2048
#: Bytes of text whose n-grams are hashed at once.
HASH_BYTES = 1 << 18
#: Bytes of text whose index entries make one bucket.
BUCKET_BYTES = 32 << 20
#: Candidates whose sketches are compared in one group of rows.
SKETCHES = 1 << 17


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text; a shorter text is one n-gram, no words give none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends = spans(data, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    keys = substring_hashes(rolling_prefix(data), starts, ends)
    hashes, at = window_hashes(keys, rows, words)
    borders = np.searchsorted(rows[at], np.arange(len(column) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:], strict=False)]
    firsts = np.searchsorted(rows, np.arange(len(column) + 1))
    for k in np.flatnonzero((np.diff(borders) == 0) & (np.diff(firsts) > 0)):
        few = np.zeros(1, np.uint64)
        for at in range(firsts[k], firsts[k + 1]):
            few = mix((few + np.uint64(1)) * np.uint64(31) ^ keys[at: at + 1])
        sets[k] = few
    return sets


@lru_cache(maxsize=None)
def allocation(largest: int, percent: int) -> tuple[int, int, int]:
    """(H, exact segments, one-deletion segments) of the band of sets up to ``largest``.

    The cheapest split by the entries it makes and the chance that small
    segments agree by accident.
    """
    most = 2 * largest * (100 - percent) // (100 + percent)
    need = most + 2 + most // 24  # a few more than needed, as some segments are empty

    def cost(pairs: int) -> float:
        share = largest / need
        return (need - 2 * pairs) * (1 + 40 * exp(-share)) + pairs * (1 + 2 * share) * (1 + 40 * exp(-2 * share))

    pairs = min(range(need // 2 + 1), key=cost)
    return most, need - 2 * pairs, pairs


def _bands(size: int, percent: int) -> Iterator[int]:
    """Largest sizes of the bands in which a set meets its partners: its own, and the next if a partner may lie there."""
    largest = 1
    while largest < size:
        largest = max(largest + 1, int(largest * max(BAND, 110 / percent)))
    yield largest
    if 100 * size >= percent * (largest + 1):
        yield max(largest + 1, int(largest * max(BAND, 110 / percent)))


def index_entries(hashes: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Entries of a sorted set of hashes: sets that are similar enough share one at least.

    ``common`` (sorted) are hashes that segments leave out.  Sets differ no more
    without them, so any choice is right; frequent ones make the entries telling.
    """
    found, whole = [], hashes
    if len(common):
        hashes = hashes[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes]
    for largest in _bands(len(whole), percent):
        most, exact, pairs = allocation(largest, percent)
        salt = mix(np.array([largest], np.uint64))
        # segments are ranges of hashes; those that may lose a hash are twice as wide
        place = ((hashes >> np.uint64(32)) * np.uint64(exact + 2 * pairs)) >> np.uint64(32)
        segment = np.where(place < exact, place, exact + (place - np.minimum(place, exact)) // 2).astype(np.uint64)
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(hashes)])
        size = np.diff(first, append=len(hashes))
        total = np.add.reduceat(hashes, first) if len(first) else hashes
        names = segment[first]
        found.append(mix(total + names * np.uint64(0x632BE59BD9B4E019) + salt))
        double = (names >= exact) & (size > 1)
        if double.any():
            own = np.repeat(np.arange(len(first)), size)
            own, less = own[double[own]], hashes[double[own]]
            found.append(mix(total[own] - less + names[own] * np.uint64(0x632BE59BD9B4E019) + salt))
        if len(first) + double.sum() <= min(most, len(whole) * (100 - percent) // percent):
            # too many empty segments: partners that have them as well are found by their lowest hashes
            prefix = len(whole) - (percent * len(whole) + 99) // 100 + 1
            found.append(mix(whole[:prefix] ^ mix(salt)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> bytes:
    """One bit for each remainder of the hashes: whether an odd number has it.  There are two to four times as many bits as hashes."""
    size = 1 << max(6, int(2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def near_sets(sketches: list[bytes], sizes: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs that join all sets which may be similar by their sketches, directly or through others."""
    width = min(len(s) for s in sketches)
    # a longer sketch becomes a shorter one when its parts are laid over each other
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
    pairs, left, reached = [], np.arange(len(sketches)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        differ = np.bitwise_count(bits[left] ^ bits[at]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (sizes[left] + sizes[at])
        pairs += [(at, k) for k in left[near]]
        reached += list(left[near])
        left = left[~near]
    return pairs


def common_shingles(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """Hashes of the n-grams that occur most often, ``MOST_COMMON`` at most.

    All documents are counted, a run of them at a time; n-grams that occur
    once or twice in a run are left out of its counts.
    """
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def frequent() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            counts = np.diff(first, append=len(hashes))
            shingles = hashes[first[counts > 2]].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts[counts > 2])], names=["shingle", "count"])

        for batch in batches:
            for part in row_runs(batch, run_bytes=HASH_BYTES):
                found.append(np.concatenate(shingle_sets(part.column("text"), words)).astype(np.uint64))
                size += len(found[-1])
                if size >= COUNTED:
                    yield frequent()
                    found, size = [], 0
        if found:
            yield frequent()

    counts = docs.select("text").mapInArrow(run, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toArrow().column("shingle").to_numpy()
    return np.sort(found.view(np.uint64))


def _index(docs: DataFrame, words: int, percent: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Index all documents.  Two kinds of rows, told apart by ``bucket``:

    from 0 on, entries of one bucket (``keys``, 5 bytes each, and the ``rows``
    of their sets); -1, the documents themselves.  A set's name is ``flush`` *
    2^16 + its row.  Of equal sets in a flush, the first has entries and a sketch.
    """
    schema = ("flush long, bucket int, keys binary, rows binary, doc_ids array<long>, sizes array<int>, sets array<long>, "
              "sketches array<binary>")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flush, ids, sizes, sets, sketches, entries, count = TaskContext.get().partitionId() << 20, [], [], [], [], [], 0
        known = set()

        def rows() -> pa.RecordBatch:
            keys = np.concatenate(entries)
            owner = np.repeat(np.arange(len(entries)), [len(e) for e in entries])
            order = np.lexsort((keys, keys % np.uint64(buckets)))
            keys, owner = keys[order], owner[order]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(keys)]
            short = (keys >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            out = [{"bucket": -1, "doc_ids": ids, "sizes": sizes, "sets": sets, "sketches": sketches}]
            out += [{"bucket": int(bucket[a]), "keys": short[a:b].tobytes(), "rows": owner[a:b].astype("<u2").tobytes()}
                    for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]
            return pa.RecordBatch.from_pylist([{"flush": flush, **x} for x in out], schema=arrow)

        arrow = pa.schema([("flush", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("rows", pa.binary()),
                           ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("sets", pa.list_(pa.int64())),
                           ("sketches", pa.list_(pa.binary()))])
        for batch in batches:
            for part in row_runs(batch, run_bytes=HASH_BYTES):
                for doc_id, hashes in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), words), strict=True):
                    ids.append(doc_id)
                    sizes.append(len(hashes))
                    sets.append(int(mix(hashes).sum().astype(np.int64)) if len(hashes) else None)
                    new = len(hashes) > 0 and (sets[-1], len(hashes)) not in known
                    known.add((sets[-1], len(hashes)))
                    sketches.append(sketch(hashes) if new else None)
                    entries.append(np.unique(index_entries(hashes, common, percent)) if new else np.zeros(0, np.uint64))
                    count += len(entries[-1])
                    if count >= FLUSH_ENTRIES or len(ids) == FLUSH_DOCS:
                        yield rows()
                        flush, ids, sizes, sets, sketches, entries, count = flush + 1, [], [], [], [], [], 0
                        known.clear()
        if ids:
            yield rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a.astype(np.int64)), "b": pa.array(b.astype(np.int64))})


def _names(table: pa.Table, column: str) -> np.ndarray:
    rows = [np.frombuffer(x, "<u2").astype(np.int64) for x in table.column(column).to_pylist()]
    return np.concatenate([(f << 16) + r for f, r in zip(table.column("flush").to_pylist(), rows, strict=True)])


def _shared_entries(table: pa.Table) -> pa.Table:
    """The sets of a bucket that share an entry: (entry, name).  Entries with the same sets count as one."""
    short = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, 5)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :5] = short
    keys, names = keys.view("<u8")[:, 0], _names(table, "rows")
    order = np.argsort(keys)
    keys, names = keys[order], names[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(first, append=len(keys))
    names, sizes = names[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    if not len(sizes):
        return pa.table({"entry": pa.array([], pa.int64()), "name": pa.array([], pa.int64())})
    entries = np.add.reduceat(mix(names.astype(np.uint64)), np.cumsum(sizes) - sizes)
    new = np.zeros(len(sizes), bool)
    new[np.unique(entries, return_index=True)[1]] = True
    return pa.table({"entry": np.repeat(entries[new], sizes[new]).view(np.int64), "name": names[np.repeat(new, sizes)]})


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the smallest index that it reaches by links among these sets."""
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    hashes = hashes[order]
    del order
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    counts = np.diff(first, append=len(hashes))
    del hashes, first
    owner = owner[np.repeat(counts > 1, counts)]  # only shared n-grams make an intersection
    counts = counts[counts > 1]
    column = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        present = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - at + 1)), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        common += present @ present.T
    links = np.empty(common.shape, bool)
    for k, row in enumerate(common):
        links[k] = 100 * row >= percent * (sizes[k] + sizes - row)
    np.fill_diagonal(links, True)
    label, last = np.arange(len(sets)), None
    while last is None or (label != last).any():
        last = label
        label = np.array([label[row].min() for row in links])
        label = np.minimum(label, label[label])
    return label


def _cells(candidates: DataFrame, percent: int) -> DataFrame:
    """Say which candidates are compared together: (id, component, i, j), where i and j are blocks of a group.

    ``candidates`` are ids, their group (``component``) and set size ``n``.
    Groups of bounded size are one cell.  In larger ones, sets of about the same
    size form blocks, and each block meets those of sizes that can be similar.
    """
    band = F.floor(F.log("n") / log(100.1 / percent))  # similar sets lie in the same band or in neighbouring ones
    candidates = candidates.withColumn("band", band)
    group = Window.partitionBy("component")
    blocks = lambda count, n: F.greatest(F.ceil(count / BLOCK), F.ceil(n / BLOCK_SHINGLES))
    beside = lambda near, step: F.when(near("band").over(group.orderBy("band")) == F.col("band") + step,
                                       near("blocks").over(group.orderBy("band"))).otherwise(0)
    large = (candidates.groupBy("component", "band").agg(F.count("*").alias("count"), F.sum("n").alias("n"))
             .withColumn("all", blocks(F.sum("count").over(group), F.sum("n").over(group))).where("all > 1")
             .withColumn("blocks", blocks(F.col("count"), F.col("n")))
             .withColumn("first", F.sum("blocks").over(group.orderBy("band")) - F.col("blocks"))
             .select("component", "band", "blocks", "first", (F.col("first") - beside(F.lag, -1)).alias("low"),
                     (F.col("first") + F.col("blocks") + beside(F.lead, 1)).alias("high")))
    large = sized(materialize(large, "large_groups"))
    own = F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))
    # a cell of two blocks compares each of them within itself as well, so only single blocks need a cell of their own
    return (candidates.join(large, ["component", "band"], "left").fillna({"blocks": 1, "first": 0, "low": 0, "high": 1})
            .select("id", "component", own.alias("own"), "low", "high", F.explode(F.expr("sequence(low, high - 1)")).alias("other"))
            .where("own != other or high - low = 1")
            .select("id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` or more of their word n-grams.

    Returns ``doc_id`` (long), ``n_shingles`` and ``component_id``, the
    smallest id that a document reaches by links.  Words are runs of anything
    but ASCII white space, with A-Z in lower case.  Texts of fewer words than
    an n-gram count as one; null texts and texts without words link with
    nothing.  Equal sets are indexed and compared as one.
    """
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + n_bytes // BUCKET_BYTES
    index = materialize(_index(docs, words, percent, buckets, common_shingles(docs, words)), "shingle_index")
    sets = (index.where("bucket = -1").select("flush", F.posexplode(F.arrays_zip("doc_ids", "sizes", "sets", "sketches")).alias("row", "doc"))
            .select((F.col("flush") * FLUSH_DOCS + F.col("row")).alias("name"), F.col("doc.doc_ids").alias("doc_id"),
                    F.col("doc.sizes").cast("long").alias("n_shingles"), F.col("doc.sets").alias("set"), F.col("doc.sketches").alias("sketch")))
    # equal sets are known by the smallest id among them, and by the name of one that has a sketch
    first = sets.where("set is not null").groupBy("set", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.min(F.when(F.col("sketch").isNotNull(), F.col("name"))).alias("one"))
    sketches = sets.where("sketch is not null").select(F.col("name").alias("one"), "sketch")
    sets = materialize(sets.drop("sketch").join(first, ["set", "n_shingles"], "left"), "shingle_sets")

    across = index.where("bucket >= 0").select("bucket", "flush", "keys", "rows").groupBy("bucket").applyInArrow(
        _shared_entries, "entry long, name long")
    names = sized(sets.where("first is not null").select("name", "first", "one", "n_shingles"))
    members = materialize(across.distinct().join(names, "name").select("entry", "first", "one", "n_shingles").distinct(), "candidates")

    def compare_sketches(table: pa.Table) -> pa.Table:
        table = table.sort_by("entry")
        entries, ids, sizes = (table.column(c).to_numpy() for c in ("entry", "first", "n_shingles"))
        cuts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        bits, pairs = table.column("sketch").to_pylist(), set()
        for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True):
            if b - a > 1:
                pairs.update((ids[a + i], ids[a + j]) for i, j in near_sets(bits[a:b], sizes[a:b], percent))
        return _pairs(*np.array(sorted(pairs), np.int64).reshape(-1, 2).T)

    deal = F.pmod("entry", F.lit(1 + members.count() // SKETCHES)).alias("deal")
    near = members.join(sketches, "one").groupBy(deal).applyInArrow(compare_sketches, "a long, b long")
    found = materialize(connected_components(near), "near_sets")

    sizes = sets.where("doc_id = first").groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n"))
    cells = sized(materialize(_cells(found.join(sizes, "id"), percent), "cells"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def compare(table: pa.Table) -> pa.Table:
        ids, sets = table.column("id").to_numpy(), []
        for batch in table.select(["text"]).to_batches():
            for part in row_runs(batch, run_bytes=HASH_BYTES):
                sets += shingle_sets(part.column("text"), words)
        return _pairs(ids, ids[linked(sets, percent)])

    links = texts.join(cells, "id").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    return (sets.join(groups, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
