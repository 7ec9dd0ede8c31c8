"""Periodic runs of words, such as a line or a list that a text repeats over and over, found on a grammar.

The texts of a batch are compressed by recursive pairing of their word ids.  A
run lies in a smallest part of the grammar's derivation, and there it crosses
the border between the two halves.  So each rule of the grammar is searched
once, at its border only, and what it holds is carried to all its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedrank.llm.text_arrays import SPACE, add_text_columns, mix, spans, text_bytes

#: A run holds a repeated stretch of this many words on one side of its border, given `LEAST_LENGTH`.
_ANCHOR = 3
#: Runs shorter than this could be missed.
LEAST_LENGTH = 9
#: Pairs of places compared at once.
_BLOCK = 1 << 20
#: Moduli and bases of the hashes that compare stretches of words.
_HASHES = ((2147483647, 1664525013), (2147483629, 1103515245))

RUN = T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")])


def _grouping(keys: np.ndarray) -> np.ndarray:
    """Order in which equal keys (none below 0) stand together, by place."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)  # sorts values, which is much faster


def _pair_up(ids: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Derive every text from pairs: rule, place, size of the left half and size of each pair of at least ``least`` words.

    A pass replaces each repeated pair that is more frequent than the pairs it
    overlaps, everywhere at once, until no pair occurs twice.  What is then left
    of a text is halved into a balanced tree.
    """
    symbols, places, owners = ids.astype(np.int64), np.arange(len(ids)), texts
    ends = np.append(places[1:], len(ids))
    fresh = int(symbols.max(initial=0)) + 1
    open_pairs = np.ones(max(len(ids) - 1, 0), bool)  # pairs that may occur twice
    found = []

    def join(chosen: np.ndarray, rules: np.ndarray) -> np.ndarray:
        """Replace the pairs that start at ``chosen``; returns which symbols stay."""
        nonlocal symbols, places, owners, ends
        found.append((rules, places[chosen], places[chosen + 1] - places[chosen], ends[chosen + 1] - places[chosen]))
        symbols[chosen], ends[chosen] = rules, ends[chosen + 1]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, places, owners, ends = symbols[stay], places[stay], owners[stay], ends[stay]
        return stay

    while True:
        at = np.flatnonzero(open_pairs & (owners[1:] == owners[:-1]))
        keys = symbols[at] * fresh + symbols[at + 1]
        order = _grouping(keys)
        keys, at = keys[order], at[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        counts = np.diff(first, append=len(keys))
        twice = np.repeat(counts > 1, counts)
        keys, at = keys[twice], at[twice]
        if not len(at):
            break
        counts = np.repeat(counts[counts > 1], counts[counts > 1])
        rank = np.zeros(len(symbols) + 1, np.uint64)  # of the pair at each place, between two zeros
        rank[at + 1] = (counts.astype(np.uint64) << np.uint64(32)) | (mix(keys.astype(np.uint64)) >> np.uint64(32))
        # equal neighbours overlap, as in "a a a a": of those every other one is replaced
        first = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        value = rank[first]
        top = (value > rank[first - 1]) & (value > np.append(value[1:], 0))
        group = np.searchsorted(first, at + 1, "right") - 1
        chosen = top[group] & ((at + 1 - first[group]) % 2 == 0)
        keys = keys[chosen]
        rules = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        open_pairs = np.zeros(len(symbols), bool)
        open_pairs[at] = True
        stay = join(at[chosen], rules + fresh)
        new = symbols >= fresh
        open_pairs = (open_pairs[stay] | new)[:-1] | new[1:]
        fresh += int(rules[-1]) + 1

    while len(symbols):
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        number = np.arange(len(symbols)) - np.repeat(first, np.diff(first, append=len(symbols)))
        chosen = np.flatnonzero((number[:-1] % 2 == 0) & (owners[1:] == owners[:-1]))
        if not len(chosen):
            break
        join(chosen, fresh + np.arange(len(chosen)))
        fresh += len(chosen)
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    large = columns[3] >= least
    return tuple(c[large] for c in columns)


class _Stretches:
    """Compares stretches of words that start a given distance apart, by hashes modulo two primes."""

    def __init__(self, ids: np.ndarray) -> None:
        self.powers, self.sums = [], []
        for modulus, base in _HASHES:
            powers = np.ones(len(ids) + 1, np.int64)
            known = 1
            while known < len(powers):  # twice as many powers each time
                step = min(known, len(powers) - known)
                powers[known: known + step] = powers[:step] * pow(base, known, modulus) % modulus
                known += step
            values = (mix(ids.astype(np.uint64) + np.uint64(1)) >> np.uint64(33)).astype(np.int64)
            self.powers.append(powers)
            self.sums.append(np.append(0, np.cumsum(values * powers[:-1] % modulus)))

    def equal(self, a: np.ndarray, distance: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on are those from ``a + distance`` on."""
        same = np.ones(len(a), bool)
        for (modulus, _), powers, sums in zip(_HASHES, self.powers, self.sums, strict=True):
            left = (sums[a + size] - sums[a]) % modulus * powers[distance] % modulus
            same &= left == (sums[a + distance + size] - sums[a + distance]) % modulus
        return same

    def extend(self, a: np.ndarray, distance: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or before it) equal those at ``distance``, at most ``most``."""
        size = np.zeros(len(a), np.int64)
        step = 1 << max(int(most.max(initial=0)).bit_length() - 1, 0)
        while step:
            longer = np.flatnonzero(size + step <= most)
            tried = size[longer] + step
            longer = longer[self.equal(a[longer] - tried if back else a[longer], distance[longer], tried)]
            size[longer] += step
            step >>= 1
        return size


def _runs_at_borders(ids: np.ndarray, starts: np.ndarray, borders: np.ndarray, ends: np.ndarray,
                     least: int) -> tuple[np.ndarray, ...]:
    """Runs within each [start, end) that cross its border: index of the part, start, end and smallest period."""
    n = len(ids)
    stretches = _Stretches(ids)
    words = mix(ids.astype(np.uint64) + np.uint64(1))
    keys = words.copy()
    for k in range(1, _ANCHOR):
        keys[:-k] = mix(keys[:-k] + words[k:])
    keys &= ~np.uint64((1 << n.bit_length()) - 1)
    places = np.sort(keys | np.arange(n, dtype=np.uint64))  # all places by the words that follow them
    found = []
    for anchor in (borders, borders - _ANCHOR):
        part = np.flatnonzero((anchor >= starts) & (anchor + _ANCHOR <= ends))
        a, reach = anchor[part], (ends - starts)[part] // 2
        low = np.searchsorted(places, keys[a] | np.maximum(starts[part], a - reach).astype(np.uint64))
        high = np.searchsorted(places, keys[a] | np.minimum(ends[part] - _ANCHOR, a + reach).astype(np.uint64), "right")
        total = np.cumsum(high - low)
        for block in range(0, int(total[-1]) if len(total) else 0, _BLOCK):
            number = np.arange(block, min(block + _BLOCK, int(total[-1])))
            k = np.searchsorted(total, number, "right")
            other = (places[high[k] - total[k] + number] ^ keys[a[k]]).astype(np.int64)
            k, other = k[other != a[k]], other[other != a[k]]
            own, p = np.minimum(a[k], other), part[k]
            period = np.maximum(a[k], other) - own
            right = stretches.extend(own, period, ends[p] - own - period)
            left = stretches.extend(own, period, own - starts[p], back=True)
            start, end = own - left, own + period + right
            good = (left + right >= period) & (end - start >= least) & (start < borders[p]) & (end > borders[p])
            found.append((p[good], start[good], end[good], period[good]))
    part, start, end, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
    order = np.lexsort((period, end, start, part))
    part, start, end, period = part[order], start[order], end[order], period[order]
    first = np.append(True, (np.diff(part) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0))[: len(part)]
    return part[first], start[first], end[first], period[first]


def periodic_runs(ids: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs of at least ``least`` words and two periods: starts, ends and periods, by start, then period.

    ``ids`` are the words of several texts in a row, and ``texts`` ascending
    numbers of the texts they belong to.
    """
    rules, places, lefts, sizes = _pair_up(ids, texts, least)
    if not len(rules):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(rules, kind="stable")
    rules, places = rules[order], places[order]
    first = np.flatnonzero(np.append(True, np.diff(rules) != 0))
    uses = np.diff(first, append=len(rules))
    starts = places[first]
    part, start, end, period = _runs_at_borders(ids, starts, starts + lefts[order][first], starts + sizes[order][first], least)
    # to all places where the rule is used
    times = uses[part]
    number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    move = places[np.repeat(first[part], times) + number] - np.repeat(starts[part], times)
    start, end, period = np.repeat(start, times) + move, np.repeat(end, times) + move, np.repeat(period, times)
    # a run that ends at the border of a rule may go on outside: then a larger part holds it whole
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(ids) + 1) + end)
    whole = np.append(True, reach[1:] > reach[:-1])[: len(start)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes of all texts, start and end of each word in them, id of each word, and number of its text."""
    data, offsets = text_bytes(column)
    starts, ends = spans(data, offsets)
    sizes = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(data[~SPACE[data]])])
    ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return data, starts, ends, ids, np.searchsorted(offsets, starts, "right") - 1


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, n_texts: int) -> pa.Array:
    """The given words of each text, with one space between them."""
    last = np.append(texts[1:] != texts[:-1], True)[: len(texts)]
    sizes = ends - starts
    after = np.append(0, np.cumsum(sizes + ~last))
    out = np.full(after[-1], 32, np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(after[:-1], sizes) + within] = data[np.repeat(starts, sizes) + within]
    offsets = after[np.searchsorted(texts, np.arange(n_texts + 1))]
    return pa.Array.from_buffers(pa.large_string(), n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def find_word_runs(docs: DataFrame, least: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Find the periodic runs of every ``text`` and cut each down to its first period.

    Words are separated by ASCII white space and compared byte by byte.  A run
    is a stretch of at least ``least`` words and two periods in which words one
    period apart are equal, that neither neighbouring word extends; its period
    is the smallest possible.  Adds ``n_words``, ``runs`` (array of start,
    length and period in words, from 0, by start, then period) and
    ``collapsed``: the words outside the later periods of all runs, joined by
    single spaces.  A null text has no words.  ``keep`` names the input columns
    to return, all by default.
    """
    if least < LEAST_LENGTH:
        raise ValueError(f"runs shorter than {LEAST_LENGTH} words are not searched")

    def compute(column: pa.Array) -> list:
        data, starts, ends, ids, texts = _words(column)
        first = np.searchsorted(texts, np.arange(len(column) + 1))
        start, end, period = periodic_runs(ids, texts, least)
        later = np.zeros(len(ids) + 1, np.int64)
        np.add.at(later, start + period, 1)
        np.add.at(later, end, -1)
        kept = np.cumsum(later)[:-1] == 0
        fields = [start - first[texts[start]], end - start, period]
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)),
                                        pa.StructArray.from_arrays([pa.array(x) for x in fields], names=RUN.names))
        return [np.diff(first), runs, _joined(data, starts[kept], ends[kept], texts[kept], len(column))]

    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN, False)),
                          T.StructField("collapsed", T.StringType())])
    return add_text_columns(docs, compute, added, keep)
