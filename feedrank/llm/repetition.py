"""Quality rules on repetition: how much of a text lies inside repeated word windows and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedrank.llm.text_arrays import (SPACE, add_text_columns, count_between, mix, repeated, rolling_prefix, spans,
                                      substring_hashes, text_bytes, window_hashes)

#: Window lengths in words and the largest share of a text's word characters that repeated windows may cover.
MAX_WINDOW_SHARE = {5: 0.3, 8: 0.25, 12: 0.2}
#: The largest share of word characters inside lines that repeat an earlier line.
MAX_LINE_SHARE = 0.3
#: The largest number of symbols for each word of a text.
MAX_SYMBOLS = 0.1
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]


def _measure(column: pa.Array, sizes: tuple[int, ...]) -> list[np.ndarray]:
    data, offsets = text_bytes(column)
    head, tail = offsets[:-1], offsets[1:]
    starts, ends = spans(data, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    first, last = np.searchsorted(starts, head), np.searchsorted(starts, tail)
    letters = ((data & 0xC0) != 0x80) & ~SPACE[data]
    letters_before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(letters, out=letters_before[1:])
    prefix = rolling_prefix(data)
    words, chars = substring_hashes(prefix, starts, ends), letters_before[ends] - letters_before[starts]

    line_starts = np.unique(np.concatenate([head, np.flatnonzero(data == 10) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_chars = letters_before[line_ends] - letters_before[line_starts]
    full = line_chars > 0
    line_starts, line_ends, line_chars = line_starts[full], line_ends[full], line_chars[full]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    keys = mix(substring_hashes(prefix, line_starts, line_ends) + line_rows.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False

    def covered(size: int) -> np.ndarray:
        """Words inside windows that occur more than once in their text."""
        hashes, at = window_hashes(words, rows, size)
        at = at[repeated(mix(hashes + rows[at].astype(np.uint64)))]
        edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
        return np.cumsum(edges)[: len(words)] > 0

    per_row = lambda of, weights: np.bincount(of, weights, minlength=len(column)).astype(np.int64)
    counts = [last - first, letters_before[tail] - letters_before[head], count_between(SYMBOLS[data], head, tail),
              per_row(line_rows, again), count_between(covered(3), first, last), per_row(line_rows, again * line_chars)]
    return counts + [count_between(covered(n) * chars, first, last) for n in sizes]


def repetition_coverage(docs: DataFrame, sizes: tuple[int, ...] = tuple(MAX_WINDOW_SHARE),
                        keep: list[str] | None = None) -> DataFrame:
    """Measure the repetition in every text.

    Words are runs of anything but ASCII white space.  Added columns, all long:
    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal
    an earlier line of the text) and ``dup_line_chars`` (word characters in
    them); ``n_repeat_words`` (words inside three-word windows that occur twice
    or more); and for each window length n ``dup_chars_n``, the word characters
    inside repeated windows of n words.  A null or empty text has zeros.
    Windows and lines are compared by 64-bit rolling hashes.
    """
    names = _COUNTS + [f"dup_chars_{n}" for n in sizes]
    fields = StructType([StructField(n, LongType()) for n in names])
    return add_text_columns(docs, lambda column: _measure(column, sizes), fields, keep)


def judge_repetition(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the repetition counts and a verdict to every document.

    ``base_failed``: fewer than 50 words, or more than half of the words inside
    repeated three-word windows.  ``kept``: the text passes the base rules, the
    shares of its characters inside repeated lines and longer repeated windows
    are at most ``MAX_LINE_SHARE`` and ``MAX_WINDOW_SHARE``, and it has at most
    ``MAX_SYMBOLS`` symbols a word.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = ((F.col("dup_line_chars") <= MAX_LINE_SHARE * F.col("word_chars"))
            & (F.col("n_symbols") <= MAX_SYMBOLS * F.col("n_words")))
    for size, share in MAX_WINDOW_SHARE.items():
        fine &= F.col(f"dup_chars_{size}") <= share * F.col("word_chars")
    return (repetition_coverage(docs, keep=keep)
            .withColumn("base_failed", base).withColumn("kept", ~base & fine))
