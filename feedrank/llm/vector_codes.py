"""Compression of vectors to short codes: k-means on parts of the vectors, with cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.session import materialize

#: Vectors in one set of trees.
TREE_VECTORS = 4096
#: Parts of vectors below which a node is not divided further.
LEAF = 8
#: Nodes compared with a codebook at once.
_BLOCK = 4096


class VectorCodes(NamedTuple):
    """`codes`: the vectors with ``code`` and ``error``.  `codebooks`: final entries by part, entry and place in the part."""

    codes: DataFrame
    codebooks: np.ndarray


class CoverTrees:
    """One cover tree for each part position of some vectors, in arrays.

    ``points`` holds the parts in such an order that each node has a range of
    them; the nodes of a level follow those above.  The children of a node lie
    within its scale, which halves with each level, and farther from each other
    than theirs.
    """

    NODES = ("start", "end", "centre", "child", "children")

    def __init__(self, order: np.ndarray, points: np.ndarray, nodes: np.ndarray, radius: np.ndarray) -> None:
        self.order, self.points, self.radius = order, points, radius
        self.start, self.end, self.centre, self.child, self.children = nodes

    @classmethod
    def build(cls, vectors: np.ndarray, parts: int) -> CoverTrees:
        n, width = len(vectors), vectors.shape[1] // parts
        points = vectors.reshape(n, parts, width).swapaxes(0, 1).reshape(-1, width)  # all first parts, all second parts, ...
        order = np.arange(n * parts)
        start, end = np.arange(parts) * n, (np.arange(parts) + 1) * n
        centre = order[start]
        levels, radii, made = [], [], parts
        while True:
            sizes = end - start
            node = np.repeat(np.arange(len(start)), sizes)
            at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            far = np.sqrt(np.square(points[order[at]] - points[centre[node]]).sum(1).astype(float))
            radius = np.maximum.reduceat(far, np.cumsum(sizes) - sizes)
            divided = (sizes > LEAF) & (radius > 0)
            levels.append([start, end, centre, np.zeros_like(start), np.zeros_like(start)])
            radii.append(radius)
            if not divided.any():
                break
            inside = divided[node]
            at, node, far = at[inside], node[inside], far[inside]
            scale = np.exp2(np.ceil(np.log2(np.where(divided, radius, 1))) - 1)
            # each node takes its own centre as first child, then the next part that no child covers yet
            child, near, waiting, centres, parents = np.zeros(len(at), np.int64), far, np.arange(len(at)), [centre[divided]], [np.flatnonzero(divided)]
            count = len(centres[0])
            number = np.cumsum(divided) - 1
            while True:
                covered = near <= scale[node[waiting]]
                child[waiting[covered]] = number[node[waiting[covered]]]
                waiting = waiting[~covered]
                if not len(waiting):
                    break
                first = waiting[np.append(True, np.diff(node[waiting]) != 0)]
                centres.append(order[at[first]])
                parents.append(node[first])
                number[node[first]] = count + np.arange(len(first))
                count += len(first)
                near = np.sqrt(np.square(points[order[at[waiting]]] - points[centres[-1][number[node[waiting]] - count + len(first)]]).sum(1).astype(float))
            centres, parents = np.concatenate(centres), np.concatenate(parents)
            # children of a node next to each other, and their parts too
            by_parent = np.argsort(parents, kind="stable")
            place = np.empty(count, np.int64)
            place[by_parent] = np.arange(count)
            child = place[child]
            order[at] = order[at[np.argsort(child, kind="stable")]]
            sizes = np.bincount(child, minlength=count)
            counts = np.bincount(parents, minlength=len(start))
            levels[-1][3][:] = made + np.cumsum(counts) - counts
            levels[-1][4][:] = counts
            own = parents[by_parent]
            before = np.cumsum(sizes) - sizes
            first_of = before[np.searchsorted(own, own)]
            start, end, centre = start[own] + before - first_of, start[own] + before - first_of + sizes, centres[by_parent]
            made += count
        nodes = np.concatenate([np.array(x) for x in levels], axis=1)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        nodes[2] = place[nodes[2]]
        return cls(order, points[order], nodes, np.concatenate(radii))

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign every part to the nearest entry of its codebook, the lowest of several.

        Returns the entries by place in ``points``, and sums and counts by part
        and entry.  A node goes to one entry as a whole if no other entry can be
        nearer to any of its parts; cumulative sums then give its share.  The
        rest is compared part by part in the leaves.
        """
        parts, entries, width = codebooks.shape
        n = len(self.points) // parts
        total = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(self.points, axis=0)])
        codes = np.zeros(len(self.points), np.int64)
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        nodes = np.arange(parts)
        while len(nodes):
            below = []
            for k in range(0, len(nodes), _BLOCK):
                block = nodes[k: k + _BLOCK]
                part = self.start[block] // n
                away = np.square(self.points[self.centre[block], None] - codebooks[part]).sum(2)
                best = away.argmin(1)
                away = np.sqrt(away.astype(float))
                nearest = away[np.arange(len(block)), best]
                away[np.arange(len(block)), best] = np.inf
                # all parts alike, or the second entry farther from each part than the first; the margin covers rounding
                radius = self.radius[block]
                whole = (radius == 0) | (away.min(1) - radius > (nearest + radius) * (1 + 1e-9) + 1e-6)
                start, end, best = self.start[block[whole]], self.end[block[whole]], best[whole]
                codes[_ranges(start, end)] = np.repeat(best, end - start)
                key = part[whole] * entries + best
                np.add.at(sums, key, total[end] - total[start])
                np.add.at(counts, key, end - start)
                rest = block[~whole]
                leaves = rest[self.children[rest] == 0]
                single = _ranges(self.start[leaves], self.end[leaves])
                for j in range(0, len(single), _BLOCK):
                    at = single[j: j + _BLOCK]
                    codes[at] = np.square(self.points[at, None] - codebooks[at // n]).sum(2).argmin(1)
                    key = at // n * entries + codes[at]
                    np.add.at(sums, key, self.points[at])
                    np.add.at(counts, key, 1)
                rest = rest[self.children[rest] > 0]
                below.append(_ranges(self.child[rest], self.child[rest] + self.children[rest]))
            nodes = np.concatenate(below)
        return codes, sums.reshape(parts, entries, width), counts.reshape(parts, entries)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


_TREES = {"order": np.int32, "points": np.int64, "nodes": np.int32, "radius": np.float64}


def _stored(trees: CoverTrees) -> list[bytes]:
    nodes = np.stack([getattr(trees, n) for n in CoverTrees.NODES])
    values = {"order": trees.order, "points": trees.points, "nodes": nodes, "radius": trees.radius}
    return [values[name].astype(kind).tobytes() for name, kind in _TREES.items()]


def _loaded(row: dict, width: int) -> CoverTrees:
    order, points, nodes, radius = (np.frombuffer(row[name], kind) for name, kind in _TREES.items())
    return CoverTrees(order, points.reshape(-1, width), nodes.reshape(len(CoverTrees.NODES), -1), radius)


def compress_vectors(vectors: DataFrame, id_column: str, vector_column: str, parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> VectorCodes:
    """Give every vector a code of ``parts`` entries, each the nearest to one of its equal consecutive parts.

    Works on ``floor(256 * component)``.  Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids; ``rounds`` times, all parts are
    assigned to the nearest entry (squared Euclidean distance, the lowest entry
    in a tie) and each used entry becomes the floor of its parts' mean.

    Vectors that are null, hold null or non-finite components, or are shorter
    than the longest ones are left out.  Distances are exact for components up
    to a million.  The codes keep all columns but the vector and have ``code``,
    two hexadecimal digits for each part, and ``error``, the squared distance to
    the entries.  Cover trees are built once for each few thousand vectors and
    stored; from each set of trees only sums by entry leave a round.
    """
    kept = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(vector_column).isNotNull() & finite)
    size = usable.agg(F.max(F.size(vector_column))).first()[0] or 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    width = size // parts
    row = T.StructType([vectors.schema[c] for c in kept])
    codes_schema = T.StructType([*row, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not width:
        return VectorCodes(vectors.sparkSession.createDataFrame([], codes_schema), np.zeros((parts, 0, 0), np.int64))
    usable = usable.where(F.size(vector_column) == size).select(F.struct(*kept).alias("kept"), whole.alias("vector"))
    first = usable.orderBy(F.asc_nulls_last(f"kept.{id_column}"), "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)

    trees_schema = T.StructType([T.StructField("rows", T.ArrayType(row)), *(T.StructField(n, T.BinaryType()) for n in _TREES)])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0

        def grown() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            found = rows.column("vector").combine_chunks()
            trees = CoverTrees.build(found.flatten().to_numpy(zero_copy_only=False).reshape(-1, size), parts)
            members = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("kept").combine_chunks())
            return pa.RecordBatch.from_arrays([members, *(pa.array([x], pa.binary()) for x in _stored(trees))], names=trees_schema.names)

        for batch in batches:
            for k in range(0, batch.num_rows, TREE_VECTORS):
                waiting.append(batch.slice(k, TREE_VECTORS))
                n_waiting += len(waiting[-1])
                if n_waiting >= TREE_VECTORS:
                    yield grown()
                    waiting, n_waiting = [], 0
        if n_waiting:
            yield grown()

    trees = materialize(usable.mapInArrow(grow, trees_schema), "cover_trees")
    sums_schema = "part int, entry int, n long, " + ", ".join(f"s{k} long" for k in range(width))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                _, sums, counts = _loaded(tree, width).assign(codebooks)
                part, entry = np.nonzero(counts)
                columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry], *sums[part, entry].T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns],
                                                 names=["part", "entry", "n", *(f"s{k}" for k in range(width))])

    for _ in range(rounds):
        sums = trees.drop("rows").mapInArrow(sum_up, sums_schema).groupBy("part", "entry")
        codebooks = codebooks.copy()
        for r in sums.agg(F.sum("n").alias("n"), *(F.sum(f"s{k}").alias(f"s{k}") for k in range(width))).collect():
            codebooks[r["part"], r["entry"]] = [r[f"s{k}"] // r["n"] for k in range(width)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{k:02x}" for k in range(max(256, entries))])
        for batch in batches:
            for k in range(batch.num_rows):
                tree = _loaded({n: batch.column(n)[k].as_py() for n in _TREES}, width)
                found, _, _ = tree.assign(codebooks)
                n = len(found) // parts
                away = np.square(tree.points - codebooks[np.arange(len(found)) // n, found]).sum(1)
                by_row = np.empty((2, len(found)), np.int64)
                by_row[:, tree.order] = found, away
                codes, away = by_row.reshape(2, parts, n)
                text = pa.array(["".join(x) for x in digits[codes.T].tolist()])
                members = batch.column("rows").slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays([*members.flatten(), text, pa.array(away.sum(0))], names=codes_schema.names)

    return VectorCodes(materialize(trees.mapInArrow(encode, codes_schema), "vector_codes"), codebooks)
