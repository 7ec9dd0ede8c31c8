"""Packing of documents into training sequences by order-preserving dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedrank.llm.text_arrays import returns_memory, row_runs
from feedrank.llm.tokens import encoder

#: Penalties, in tokens of padding, for a cut between the sentences of a document and for one inside a sentence.
SENTENCE_CUT, HARD_CUT = 4, 48
#: A sequence whose length is a power of two needs no padding; these fractions of the longest length are considered.
FRACTIONS = (1, 2, 4)
#: Tokens planned at once.
PLAN_TOKENS = 1 << 19


@dataclass
class _Stream:
    """Tokens still to be packed, as stretches of documents."""

    ids: np.ndarray
    docs: pa.Array
    starts: np.ndarray
    sizes: np.ndarray
    doc_tokens: np.ndarray

    def then(self, other: _Stream) -> _Stream:
        return _Stream(np.concatenate([self.ids, other.ids]), pa.concat_arrays([self.docs, other.docs]),
                       *(np.concatenate([getattr(self, k), getattr(other, k)]) for k in ("starts", "sizes", "doc_tokens")))

    def after(self, at: int) -> _Stream:
        """What is left from token ``at`` on."""
        ends = np.cumsum(self.sizes)
        k = int(np.searchsorted(ends, at, "right"))
        cut = at - (ends[k] - self.sizes[k]) if k < len(ends) else 0
        starts, sizes = self.starts[k:].copy(), self.sizes[k:].copy()
        starts[:1] += cut
        sizes[:1] -= cut
        return _Stream(self.ids[at:], self.docs.slice(k), starts, sizes, self.doc_tokens[k:])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, longest: int) -> list[int]:
    """Choose the ends of sequences among ``places``, with the least padding and cutting penalties.

    ``places`` ascend from above 0 to the end of the stream, no two of them
    more than ``longest`` apart.  A sequence pays for its padding to
    ``longest``, or nothing if its length is one of the powers of two, and the
    penalty of its end.  The best start of a padded sequence comes from a queue
    kept in ascending order of cost.
    """
    exact = [longest // k for k in FRACTIONS if longest & (longest - 1) == 0]
    cost, before = {0: 0.0}, {}
    queue = deque([(0.0, 0)])  # (cost up to a start + the start, start)
    for at, penalty in zip(places.tolist(), penalties.tolist(), strict=True):
        while at - queue[0][1] > longest:
            queue.popleft()
        best, start = queue[0][0] + longest - at, queue[0][1]
        for size in exact:
            other = cost.get(at - size)
            if other is not None and other < best:
                best, start = other, at - size
        best += penalty
        cost[at], before[at] = best, start
        while queue and queue[-1][0] >= best + at:
            queue.pop()
        queue.append((best + at, at))
    cuts = [int(places[-1])]
    while before[cuts[-1]]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def _places(stream: _Stream, ends_sentence: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end: after documents and sentences, and inside sentences longer than a sequence."""
    doc_ends = np.cumsum(stream.sizes)
    sentences = np.flatnonzero(ends_sentence[np.minimum(stream.ids, len(ends_sentence) - 1)]) + 1
    places = np.union1d(doc_ends, sentences)
    gaps = np.diff(places, prepend=0)
    inside = [np.arange(places[k] - gaps[k] + longest, places[k], longest) for k in np.flatnonzero(gaps > longest)]
    hard = np.concatenate(inside) if inside else np.zeros(0, np.int64)
    penalties = np.concatenate([np.where(np.isin(places, doc_ends), 0, SENTENCE_CUT), np.full(len(hard), HARD_CUT)])
    places = np.concatenate([places, hard])
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``longest`` tokens, in the order they are read.

    A document's tokens are the ids of its ``text`` by the vocabulary file
    ``tokenizer`` and ``end_id``; a null text is empty.  Returns one row for
    each piece of a document that lies in one sequence: ``doc_id``, ``start``
    and ``length`` of the piece within the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit).  Each task packs the rows of its own partition, so only
    the last sequence of a partition can be much shorter than the rest.
    """
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, T.LongType()) for n in (
        "start", "length", "doc_tokens", "sequence_id", "offset")] + [T.StructField("ids", T.BinaryType())])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, end_id)
        sequence, waiting = TaskContext.get().partitionId() << 36, None

        def packed(stream: _Stream, last: bool) -> tuple[pa.RecordBatch, _Stream]:
            nonlocal sequence
            cuts = np.array([0, *choose_cuts(*_places(stream, coder.ends_sentence, longest), longest)])
            cuts = cuts if last or len(cuts) < 3 else cuts[:-1]
            doc_starts = np.cumsum(stream.sizes) - stream.sizes
            a = np.union1d(doc_starts[doc_starts < cuts[-1]], cuts[:-1])
            sizes = np.diff(a, append=cuts[-1])
            doc, window = (np.searchsorted(x, a, "right") - 1 for x in (doc_starts, cuts))
            ids = pa.Array.from_buffers(pa.binary(), len(a), [None, pa.py_buffer(np.append(a, cuts[-1]).astype(np.int32) * 4),
                                                              pa.py_buffer(stream.ids.astype("<u4"))])
            columns = [stream.starts[doc] + a - doc_starts[doc], sizes, stream.doc_tokens[doc], sequence + window, a - cuts[window]]
            sequence += len(cuts) - 1
            return (pa.RecordBatch.from_arrays([stream.docs.take(pa.array(doc)), *map(pa.array, columns), ids], names=schema.names),
                    stream.after(int(cuts[-1])))

        for batch in batches:
            for rows in row_runs(batch):
                ids, sizes = coder.encode(rows.column("text").to_pylist())
                new = _Stream(ids, rows.column("doc_id"), np.zeros(len(sizes), np.int64), sizes, sizes)
                waiting = waiting.then(new) if waiting else new
                if len(waiting.ids) >= PLAN_TOKENS:
                    out, waiting = packed(waiting, False)
                    yield out
        if waiting and len(waiting.ids):
            yield packed(waiting, True)[0]

    return docs.select("doc_id", "text").mapInArrow(run, schema)
