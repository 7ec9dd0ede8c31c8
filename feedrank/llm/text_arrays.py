"""Texts of an Arrow column as flat byte arrays: word spans, substring hashes and repeated keys.

Text operators work on whole batches at once with NumPy.  A batch is cut into
runs of rows of a bounded number of bytes, so memory does not depend on the
batch size; only a single text longer than the bound makes a larger run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once inside a task.
RUN_BYTES = 1 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes outside letters: all ASCII but A-Z and a-z.  Bytes of other scripts count as letters.
NO_LETTER = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])
#: ASCII lower-casing of bytes.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry at the end).  Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def row_runs(batch: pa.RecordBatch, column: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of at most ``run_bytes`` of text; a longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def returns_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Hand freed memory back to the system when a task ends: Spark keeps its Python worker for the stages that follow."""
    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
            if trim:
                trim(0)
    return task


def add_text_columns(docs: DataFrame, compute: Callable[[pa.Array], list], fields: StructType,
                     keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` derives from runs of the ``text`` column.

    ``keep`` names the input columns to return, all by default.  Input columns
    with the name of an added one are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields.names]
    schema = StructType([docs.schema[c] for c in kept] + list(fields))
    read = list(dict.fromkeys([*kept, "text"]))

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_runs(batch):
                added = [pa.array(x) if not isinstance(x, pa.Array) else x for x in compute(rows.column("text"))]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *added], names=schema.names)

    return docs.select(*read).mapInArrow(run, schema)


def spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of non-separator bytes; no run crosses a text's border."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _power(sign: int, size: int) -> np.ndarray:
    """Powers 0 .. size-1 of the hash base, or of its inverse, modulo 2^64."""
    if len(_powers[sign]) < size:
        factor = _BASE if sign > 0 else pow(_BASE, -1, 1 << 64)
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:size]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all bits (the splitmix64 finaliser)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def rolling_prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which `substring_hashes` takes the hash of any substring."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(1, len(data)), out=prefix[1:]) if len(data) else None
    return prefix


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes that depend only on the bytes from each start to each end."""
    return mix((prefix[ends] - prefix[starts]) * _power(-1, len(prefix))[starts])


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within a text, and the index of each window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.zeros(n, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(_BASE) + words[k: k + n]
    whole = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(keys[whole]), whole


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.append(True, twice[1:] != twice[:-1])]
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def count_between(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` from each start to each end."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[ends] - total[starts]
