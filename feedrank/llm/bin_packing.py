"""Packing of documents into few training sequences by a grouping genetic algorithm on islands."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm.text_arrays import row_runs
from feedrank.llm.tokens import encoder
from feedrank.session import fresh_folder

#: Pieces that an island packs at once; with their ids, these are up to 32 MB for sequences of 2048 tokens.
ISLAND = 4096
#: Solutions on an island, and generations without a better one after which it gives up.
POPULATION, PATIENCE = 4, 8
#: Shares of a parent's bins that may go into a child.
SHARES = (0.05, 0.2, 0.5)
#: Most common full bins that migrate to all islands, as lists of lengths (a bound on what is sent, not on what is packed).
ELITES = 2000


def best_fit(sizes: np.ndarray, bins: np.ndarray, waiting: np.ndarray, capacity: int) -> np.ndarray:
    """Put each piece of ``waiting``, in that order, into the bin with the least sufficient room, or a new one.

    ``bins`` has the bin of every piece, or -1; returns a completed copy.
    """
    bins = bins.copy()
    placed = bins >= 0
    fills = np.bincount(bins[placed], sizes[placed]).astype(np.int64)
    used = int(bins.max(initial=-1)) + 1
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0  # bit r: some bin has room for r
    for b in np.flatnonzero((fills > 0) & (fills < capacity)).tolist():
        r = capacity - int(fills[b])
        rooms[r].append(b)
        mask |= 1 << r
    found = []
    for size in sizes[waiting].tolist():
        fitting = mask >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            b = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        found.append(b)
        if room > size:
            rooms[room - size].append(b)
            mask |= 1 << (room - size)
    bins[waiting] = found
    return bins


def _quality(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among as few, those with some very full and some nearly empty bins."""
    fills = np.bincount(bins, sizes)
    fills = fills[fills > 0]
    return -len(fills), float(np.square(fills / capacity).sum())


def cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, share: float = 0.5) -> np.ndarray:
    """Inject the fullest bins of ``other``, a ``share`` of them, into ``one``.

    Bins of ``one`` that hold a piece of them go, which removes all duplicates;
    so do its emptiest bins.  The pieces left over are put back by best fit,
    longest first.
    """
    fills, own = np.bincount(other, sizes), np.bincount(one, sizes)
    injected = (fills >= np.quantile(fills[fills > 0], 1 - share))[other]
    broken = (np.bincount(one, injected) > 0) | (own <= np.quantile(own[own > 0], 0.05))
    displaced = broken[one] & ~injected
    child = np.where(injected, other + len(own), np.where(displaced, -1, one))
    child = np.unique(child, return_inverse=True)[1] - int(displaced.any())
    waiting = np.flatnonzero(displaced)
    return best_fit(sizes, child, waiting[np.argsort(-sizes[waiting], kind="stable")], capacity)


def evolve(sizes: np.ndarray, capacity: int, seed: int, members: list[np.ndarray] | None = None) -> np.ndarray:
    """Bin of every piece, in as few bins as the island finds.

    ``members`` are solutions to begin with; random ones join them.  Evolution
    ends when no solution can have fewer bins.
    """
    random = np.random.default_rng(seed)

    def newcomer() -> np.ndarray:
        """Best fit in random order, in which longer pieces tend to come earlier."""
        order = np.argsort(-sizes * random.uniform(0.5, 1, len(sizes)))
        return best_fit(sizes, np.full(len(sizes), -1), order, capacity)

    members = [*(members or [])]
    members += [newcomer() for _ in range(POPULATION - len(members))]
    ranked = sorted(((_quality(sizes, m, capacity), k, m) for k, m in enumerate(members)), reverse=True)
    least, waited, born = -(-int(sizes.sum()) // capacity), 0, len(ranked)
    while -ranked[0][0][0] > least and waited < PATIENCE:
        best = ranked[0][0]
        a, b = random.permutation(len(ranked))[:2]
        for one, other in ((a, b), (b, a)):
            child = cross(sizes, ranked[one][2], ranked[other][2], capacity, random.choice(SHARES))
            ranked.append((_quality(sizes, child, capacity), born, child))
            born += 1
        ranked = sorted({q: (q, k, m) for q, k, m in ranked}.values(), reverse=True)[:POPULATION]
        while len(ranked) < 2:
            member = newcomer()
            ranked.append((_quality(sizes, member, capacity), born, member))
            born += 1
        waited = 0 if ranked[0][0] > best else waited + 1
    return ranked[0][2]


def _migrant(sizes: np.ndarray, elites: list[list[int]], capacity: int) -> np.ndarray:
    """A solution from the full bins of other islands, as far as this island has pieces of their lengths."""
    left, bins, used = defaultdict(list), np.full(len(sizes), -1), 0
    for k, size in enumerate(sizes.tolist()):
        left[size].append(k)
    for lengths in elites:
        taken = []
        for size in lengths:
            if not left.get(size):
                break
            taken.append(left[size].pop())
        if len(taken) == len(lengths):
            bins[taken] = used
            used += 1
        else:
            for k in taken:
                left[int(sizes[k])].append(k)
    waiting = np.flatnonzero(bins < 0)
    return best_fit(sizes, bins, waiting[np.argsort(-sizes[waiting], kind="stable")], capacity)


def _placed(pieces: pa.Table, bins: np.ndarray, first: int, capacity: int) -> pa.Table:
    """The pieces by sequence, with sequence ids from ``first`` on, offsets and the room that is left."""
    order = np.argsort(bins, kind="stable")
    pieces, bins = pieces.take(pa.array(order)), np.unique(bins[order], return_inverse=True)[1]
    sizes = pieces.column("length").to_numpy()
    fills = np.bincount(bins, sizes).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes - (np.cumsum(fills) - fills)[bins]
    for name, values in (("sequence_id", first + bins), ("offset", offsets), ("room", capacity - fills[bins])):
        pieces = pieces.append_column(name, pa.array(values.astype(np.int64)))
    return pieces


def _pieces(docs: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.Table:
    """Cut documents longer than a sequence; ``ids`` are those of all documents in a row, ``sizes`` their numbers."""
    counts = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    length = np.minimum(sizes[doc] - start, capacity)
    borders = np.append(0, np.cumsum(length) * 4)
    content = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids.astype("<u4"))])
    return pa.table({"doc_id": docs.take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start, "length": length,
                     "ids": content.cast(pa.binary())})


def pack_tightly(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    A document's tokens are the ids of its ``text`` by the vocabulary file
    ``tokenizer`` and ``end_id``; a null text is empty.  Only longer documents
    are cut, into pieces of ``capacity`` tokens.  Returns one row for each
    piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` within the
    document's tokens, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit).

    Each task is an island that packs its own documents in groups of bounded
    size, and the pieces are stored.  Then the most common full bins migrate, as
    lists of lengths, to all islands, which pack their unfilled sequences anew.
    """
    spark = docs.sparkSession
    kept = [docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    stored = T.StructType([*kept, T.StructField("room", T.LongType())])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, partition = encoder(tokenizer, end_id), TaskContext.get().partitionId()
        sequence, waiting, n_waiting = partition << 36, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting, n_waiting
            pieces = pa.concat_tables(waiting)
            sizes = pieces.column("length").to_numpy()
            bins, some = np.arange(len(sizes)), np.flatnonzero(sizes < capacity)
            bins[some] = len(sizes) + evolve(sizes[some], capacity, sequence)
            placed = _placed(pieces, bins, sequence, capacity)
            sequence, waiting, n_waiting = sequence + len(sizes), [], 0
            yield from placed.combine_chunks().to_batches(max_chunksize=2000)

        for batch in batches:
            for rows in row_runs(batch):
                ids, sizes = coder.encode(rows.column("text").to_pylist())
                waiting.append(_pieces(rows.column("doc_id"), ids, sizes, capacity))
                n_waiting += len(waiting[-1])
                if n_waiting >= ISLAND:
                    yield from packed()
        if waiting:
            yield from packed()

    path = fresh_folder(spark, "stages/pieces")
    docs.select("doc_id", "text").mapInArrow(settle, stored).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(stored).parquet(path)
    full = pieces.where((F.col("room") == 0) & (F.col("length") < capacity)).groupBy("sequence_id")
    full = full.agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))  # at most `capacity` pieces
    common = full.groupBy("lengths").count().orderBy(F.desc("count"), "lengths").limit(ELITES)
    elites = [list(r["lengths"]) for r in common.collect()]

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, n_waiting = 1 << 62 | TaskContext.get().partitionId() << 36, [], 0
        names = [f.name for f in kept]

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting, n_waiting
            rows = pa.Table.from_batches(waiting)
            sizes = rows.column("length").to_numpy()
            own = np.unique(rows.column("sequence_id").to_numpy(), return_inverse=True)[1]
            bins = evolve(sizes, capacity, sequence, [own, _migrant(sizes, elites, capacity)])
            placed = _placed(rows.select(names[:-2]), bins, sequence, capacity)
            sequence, waiting, n_waiting = sequence + len(sizes), [], 0
            yield from placed.select(names).combine_chunks().to_batches()

        for batch in batches:
            unfilled = batch.column("room").to_numpy() > 0
            yield batch.filter(pa.array(~unfilled)).select(names)
            if unfilled.any():
                waiting.append(batch.filter(pa.array(unfilled)))
                n_waiting += len(waiting[-1])
                if n_waiting >= ISLAND:
                    yield from packed()
        if waiting:
            yield from packed()

    packed = pieces.mapInArrow(improve, T.StructType(kept))
    return packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")
