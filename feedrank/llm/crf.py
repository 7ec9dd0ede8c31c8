"""A linear-chain conditional random field over the words of texts, in NumPy.

Words are runs of letters.  A word's features are hashes of the lower-cased
word, its prefixes and suffixes and its first inner n-grams; a label's score is
the sum of the feature weights and of the learned transition from the label
before.  Texts are labelled in stretches of ``STRETCH`` words, all stretches of
a batch side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedrank.llm.text_arrays import LOWER, NO_LETTER, rolling_prefix, spans, substring_hashes

STRETCH = 64
BUCKETS = 1 << 17
#: Features: (from start, length) counts from the word's start, negative lengths from its end; (0, 0) is the whole word.
FEATURES = [(0, 0), (0, 2), (0, 3), (0, 4), (0, 5), (0, -1), (0, -2), (0, -3), (0, -4), (1, 3), (2, 3), (3, 3)]


@dataclass
class Words:
    """Words of a run of texts: feature buckets of each, the text it belongs to, and where it lies in the bytes."""

    features: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of texts and hash their features; a feature that a short word lacks is bucket 0."""
    starts, ends = spans(data, offsets, NO_LETTER)
    prefix = rolling_prefix(LOWER[data])
    found = np.zeros((len(starts), len(FEATURES)), np.int32)
    for k, (skip, size) in enumerate(FEATURES):
        a = starts + skip if size >= 0 else ends + size
        b = a + size if size > 0 else ends
        fits = (a >= starts) & (b <= ends)
        keys = substring_hashes(prefix, a[fits], b[fits]) + np.uint64(k * 0x51ED270B)
        found[fits, k] = 1 + (keys % np.uint64(BUCKETS - 1)).astype(np.int32)
    return Words(found, np.searchsorted(offsets, starts, "right") - 1, starts, ends)


def stretches(rows: np.ndarray) -> np.ndarray:
    """Word indices by (step, stretch), -1 beyond a stretch's end; a stretch never leaves its text."""
    if not len(rows):
        return np.zeros((0, 0), np.int64)
    at = np.arange(len(rows))
    new = np.append(True, rows[1:] != rows[:-1])
    place = at - np.maximum.accumulate(np.where(new, at, 0))
    first = np.flatnonzero(place % STRETCH == 0)
    grid = first[None, :] + np.arange(STRETCH)[:, None]
    return np.where(grid < np.append(first[1:], len(rows))[None, :], grid, -1)


@dataclass
class Tagger:
    """Feature weights (bucket, label) and transition scores (label before, label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each label for each word, by forward-backward."""
        return self._pass(words, stretches(words.rows))[0]

    def _pass(self, words: Words, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals by word, and the expected number of each transition."""
        labels = len(self.transitions)
        scores = np.zeros((len(words.rows) + 1, labels), np.float32)  # the last row pads the stretches
        for k in range(words.features.shape[1]):
            scores[:-1] += self.weights[words.features[:, k]]
        seen = np.exp(scores - scores.max(1, keepdims=True))[grid]
        move = np.exp(self.transitions).astype(np.float32)
        real = (grid >= 0)[:, :, None]
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        for t in range(len(grid)):
            forward[t] = seen[t] * (forward[t - 1] @ move if t else 1)
            forward[t] /= forward[t].sum(1, keepdims=True)
        expected = np.zeros_like(move)
        for t in range(len(grid) - 2, -1, -1):
            ahead = seen[t + 1] * backward[t + 1]
            back = ahead @ move.T
            total = (forward[t] * back).sum(1, keepdims=True)
            expected += move * ((forward[t] * real[t + 1] / total).T @ ahead)
            backward[t] = np.where(real[t + 1], back / back.sum(1, keepdims=True), 1)
        both = forward * backward
        both /= both.sum(2, keepdims=True)
        out = np.empty((len(words.rows), labels), np.float32)
        out[grid[grid >= 0]] = both[grid >= 0]
        return out, expected


def train(words: Words, gold: np.ndarray, labels: int, rounds: int = 30, rate: float = 0.3,
          penalty: float = 1e-4) -> Tagger:
    """Fit a tagger to labelled words by maximum likelihood, with AdaGrad steps over all words."""
    model = Tagger(np.zeros((BUCKETS, labels), np.float32), np.zeros((labels, labels), np.float32))
    if not len(gold):
        return model
    grid = stretches(words.rows)
    a, b = grid[:-1], grid[1:]
    moves = np.zeros((labels, labels))
    np.add.at(moves, (gold[a[b >= 0]], gold[b[b >= 0]]), 1)
    target = np.eye(labels, dtype=np.float32)[gold]
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)]
    for _ in range(rounds):
        found, expected = model._pass(words, grid)
        miss, slope = (target - found) / len(gold), np.zeros_like(model.weights)
        for k in range(words.features.shape[1]):
            for y in range(labels):
                slope[:, y] += np.bincount(words.features[:, k], miss[:, y], minlength=BUCKETS)
        slope[0] = 0
        slope -= penalty / 10 * model.weights / len(FEATURES)
        for value, step, square in ((model.weights, slope, squares[0]),
                                    (model.transitions, (moves - expected) / len(gold) - penalty * model.transitions,
                                     squares[1])):
            square += step * step
            value += (rate * step / np.sqrt(square)).astype(np.float32)
    return model


def label_runs(words: Words, labels: np.ndarray, data: np.ndarray, offsets: np.ndarray,
               chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring words of one text with the same label, of ``chosen`` words if given.

    Returns the first word of each run, its start and end in characters of the
    text, and the borders of each text's runs.
    """
    rows = words.rows
    new = np.append(True, (rows[1:] != rows[:-1]) | (labels[1:] != labels[:-1]))[: len(rows)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[: len(first)] - 1
    if chosen is not None:
        first, last = first[chosen[first]], last[chosen[first]]
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    before = chars[offsets[rows[first]]]
    start, end = chars[words.starts[first]] - before, chars[words.ends[last]] - before
    return first, start, end, np.searchsorted(rows[first], np.arange(len(offsets)))


def span_lists(borders: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Array:
    """One list of spans for each text, from flat columns; whole numbers become 32-bit integers."""
    values = [x if isinstance(x, pa.Array) else pa.array(x.astype(np.int32)) for x in columns.values()]
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.StructArray.from_arrays(values, list(columns)))
