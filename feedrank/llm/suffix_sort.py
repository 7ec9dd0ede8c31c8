"""Induced sorting of suffixes in external memory, with the lengths of common prefixes.

The suffixes of many stretches of text are sorted together, from right to left:
the order of the suffixes that start one byte further left follows from the
order before by queueing them by that byte.  The queue's entries carry the
stretch and the length of the prefix that it shares with the entry before it.
Stretches are aligned at an anchor, so equal strings are queued in the same
step.  Large inputs keep text and queues in files and pass them in chunks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np

#: Entries in memory at once, and the number of entries from which queues are files.
CHUNK, ON_DISK = 1 << 19, 1 << 21
#: Fills the places before and after a stretch; it occurs in no UTF-8 text.
PAD = 0xFF
#: Common prefixes are counted up to this length.
LONGEST = 254


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` from each first to each last index."""
    levels = [values]
    while 1 << len(levels) <= len(values):
        reach = 1 << (len(levels) - 1)
        level = levels[-1].copy()
        np.minimum(level[:-reach], level[reach:], out=level[:-reach])
        levels.append(level)
    level = np.frexp((last - first + 1).astype(np.float32))[1] - 1
    table = np.concatenate(levels)
    at = level.astype(np.int64) * len(values)
    return np.minimum(table[at + first], table[at + last + 1 - (1 << level.astype(np.int64))])


class SuffixQueue:
    """The suffixes at one distance from the anchors, in sorted order, each with its common prefix with the one before."""

    def __init__(self, size: int, new: Callable[[str, int], np.ndarray]) -> None:
        self.entries, self.common = new("<i8", size), new("u1", size)
        self.size = size

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, self.size, CHUNK):
            yield self.entries[at: min(at + CHUNK, self.size)], self.common[at: min(at + CHUNK, self.size)]

    def extend_left(self, before: np.ndarray, into: SuffixQueue) -> None:
        """Queue every suffix with the byte ``before`` it: by that byte, then in the order so far."""
        heads = np.zeros(257, np.int64)
        for entries, _ in self.chunks():
            heads[1:] += np.bincount(before[entries], minlength=256)
        heads, empty = np.cumsum(heads)[:-1], np.ones(256, bool)
        since = np.full(256, LONGEST, np.uint8)  # least common prefix since the last entry with each byte
        for entries, common in self.chunks():
            byte = before[entries]
            order = np.argsort(byte, kind="stable")
            byte = byte[order]
            first = np.flatnonzero(np.append(True, byte[1:] != byte[:-1]))
            present, size = byte[first], np.diff(first, append=len(byte))
            shared = np.empty(len(byte), np.uint8)
            again = np.ones(len(byte), bool)
            again[first] = False
            again = np.flatnonzero(again)
            shared[again] = _range_minima(common, order[again - 1] + 1, order[again])
            shared[first] = np.minimum(since[present], np.minimum.accumulate(common)[order[first]])
            shared = np.minimum(shared, LONGEST - 1) + np.uint8(1)
            shared[first[empty[present]]] = 0
            place = np.repeat(heads[present] - first, size) + np.arange(len(byte))
            into.entries[place], into.common[place] = entries[order], shared
            rest = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(LONGEST))
            since = np.minimum(since, rest[0])
            since[present] = rest[order[first + size - 1] + 1]
            heads[present] += size
            empty[present] = False
        into.size = self.size

    def keep(self, wanted: np.ndarray) -> None:
        """Take the other stretches out of the queue."""
        at, least = 0, LONGEST
        for entries, common in self.chunks():
            stay = np.flatnonzero(wanted[entries])
            if not len(stay):
                least = min(least, int(common.min()))
                continue
            shared = np.minimum.reduceat(common[: stay[-1] + 1], np.append(0, stay[:-1] + 1))
            shared[0] = min(least, shared[0])
            rest = common[stay[-1] + 1:]
            least = int(rest.min()) if len(rest) else LONGEST
            self.entries[at: at + len(stay)], self.common[at: at + len(stay)] = entries[stay], shared
            at += len(stay)
        self.size = at


class FileColumn:
    """Numbers that are written to a file as they arrive and then read as one array."""

    def __init__(self, folder: str, kind: str) -> None:
        self._file, self._kind = tempfile.TemporaryFile(dir=folder), kind

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._kind).tobytes())

    def array(self) -> np.ndarray:
        self._file.flush()
        return np.memmap(self._file, self._kind, "r") if self._file.tell() else np.zeros(0, self._kind)


def repeated_strings(text: np.ndarray, sizes: np.ndarray, ahead: np.ndarray, several: np.ndarray,
                     length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the strings of ``length`` bytes in anchored stretches that occur more than once.

    ``text`` holds the bytes of all stretches in a row and ``sizes`` their
    lengths.  ``ahead`` is the distance of each stretch's anchor from its start,
    which is less than ``length``, and ``several`` marks stretches that stand
    for more than one occurrence.  The arrays may be files.  Yields runs of
    repeated strings: the stretches, first starts and ends of the starts.
    """
    n = len(sizes)
    if not n:
        return
    left, begin = int(ahead.max()), 0
    with tempfile.TemporaryDirectory() as folder:
        def new(kind: str, *shape: int) -> np.ndarray:
            if n < ON_DISK:
                return np.zeros(shape, kind)
            return np.memmap(tempfile.TemporaryFile(dir=folder), kind, "w+", shape=shape)

        columns = new("u1", left + length, n)  # one row for each distance from the anchors
        for at in range(0, n, CHUNK // 8):
            own = slice(at, min(at + CHUNK // 8, n))
            end = begin + int(sizes[own].sum(dtype=np.int64))
            flat, begin = text[begin:end], end
            block = np.full((len(sizes[own]), left + length), PAD, np.uint8)
            start = np.cumsum(sizes[own], dtype=np.int64) - sizes[own]
            shift = np.arange(len(block)) * block.shape[1] + left - ahead[own] - start
            block.reshape(-1)[np.arange(len(flat)) + np.repeat(shift, sizes[own])] = flat
            columns[:, own] = block.T
        marks = new("?", left + 1, n)
        queue, other = SuffixQueue(n, new), SuffixQueue(n, new)
        for at in range(0, n, CHUNK):
            queue.entries[at: at + CHUNK] = np.arange(at, min(at + CHUNK, n))
        for row in range(left + length - 1, -1, -1):
            queue.extend_left(columns[row], other)
            queue, other = other, queue
            if row > left:
                continue
            last = None
            for entries, common in queue.chunks():
                same = common >= length
                marks[row, entries] = same
                marks[row, entries[:-1][same[1:]]] = True
                if last is not None and same[0]:
                    marks[row, last] = True
                last = entries[-1]
            if row and row % 16 == 0:
                queue.keep(left - ahead < row)
                if not queue.size:
                    break
        for at in range(0, n, CHUNK // 8):
            own = slice(at, min(at + CHUNK // 8, n))
            start = np.arange(left + 1)[None, :] - (left - ahead[own])[:, None]
            hit = (marks[:, own].T | several[own, None]) & (start >= 0) & (start < sizes[own, None] - length + 1)
            edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (which, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            shift = (left - ahead[own])[which]
            yield which + at, first - shift, end - shift
