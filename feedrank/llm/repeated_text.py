"""Removal of text that occurs more than once in the corpus, found by sorting suffixes.

Strings are brought together by anchors: every string of the wanted length is
assigned to a string inside it that depends on its bytes alone.  Anchors that
occur once settle most of the text.  The stretches around the others are sorted
by their suffixes, equal stretches as one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.anchors import find_anchors
from feedrank.llm.suffix_sort import FileColumn, repeated_strings
from feedrank.llm.text_arrays import repeated, returns_memory, row_runs, text_bytes
from feedrank.session import materialize

#: Anchors gathered by a task before it hands them on, and the bytes of spans that may be broadcast.
FLUSH, MAX_BROADCAST_BYTES = 1 << 19, 48 << 20

#: What is kept of each anchor, as little-endian numbers.
_FIELDS = {"key": "<u8", "stretch": "<u8", "doc": "<i8", "start": "<u4", "count": "u1", "ahead": "u1"}


def _anchor_index(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """All anchors, gathered by bucket: one packed binary column for each field."""
    names = ["bucket", *_FIELDS]

    def rows(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        of = {k: np.concatenate([p[k] for p in parts]) for k in _FIELDS}
        bucket = (of["key"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        packed = [[x.tobytes() for x in np.split(of[k][order].astype(kind), cuts[1:])] for k, kind in _FIELDS.items()]
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), *(pa.array(p, pa.binary()) for p in packed)], names=names)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for batch in batches:
            for part in row_runs(batch):
                data, offsets = text_bytes(part.column("text"))
                found = find_anchors(data, offsets, length)
                if not len(found["start"]):
                    continue
                row = np.searchsorted(offsets, found["start"], "right") - 1
                found |= {"doc": part.column("doc_id").to_numpy(zero_copy_only=False)[row], "start": found["start"] - offsets[row]}
                parts.append(found)
                count += len(row)
                if count >= FLUSH:
                    yield rows(parts)
                    parts, count = [], 0
        if parts:
            yield rows(parts)

    schema = "bucket int, " + ", ".join(f"{k} binary" for k in _FIELDS)
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Occurrences of the anchors of a bucket that occur more than once.

    ``copies`` is the number of equal stretches, given for one of them only.
    """
    of = {k: np.frombuffer(b"".join(table.column(k).to_pylist()), kind) for k, kind in _FIELDS.items()}
    shared = repeated(of["key"])
    of = {k: v[shared] for k, v in of.items()}
    _, first, counts = np.unique(of["stretch"], return_index=True, return_counts=True)
    copies = np.zeros(len(of["key"]), np.int32)
    copies[first] = np.minimum(counts, 2)
    return pa.table({"doc_id": of["doc"], "start": of["start"].astype(np.int64), "count": of["count"].astype(np.int32),
                     "ahead": of["ahead"].astype(np.int32), "key": of["key"].view(np.int64), "stretch": of["stretch"].view(np.int64),
                     "copies": copies})


_PLACE = np.dtype([("start", "<i8"), ("count", "<i4"), ("ahead", "<i4"), ("key", "<i8"), ("stretch", "<i8"), ("copies", "<i4")])


def _pack_places(table: pa.Table) -> pa.Table:
    places = np.zeros(table.num_rows, _PLACE)
    for name in _PLACE.names:
        places[name] = table.column(name).to_numpy()
    return pa.table({"doc_id": table.column("doc_id")[:1], "places": pa.array([places.tobytes()], pa.binary())})


def _cut(length: int):
    """Cut the stretches at the given places out of the texts."""
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_runs(batch):
                places, texts = [], []
                for text, packed in zip(part.column("text").to_pylist(), part.column("places").to_pylist(), strict=True):
                    own, data = np.frombuffer(packed, _PLACE), text.encode()
                    places.append(own)
                    texts += [data[a:b] for a, b in zip(own["start"], own["start"] + own["count"] + length - 1, strict=True)]
                places = np.concatenate(places)
                yield pa.RecordBatch.from_arrays([*(pa.array(places[n].copy()) for n in ("key", "stretch", "ahead", "copies")),
                                                  pa.array(texts, pa.binary())], names=["key", "stretch", "ahead", "copies", "bytes"])
    return run


def _sort(length: int):
    """Sort the suffixes of all stretches of a partition and return the runs of repeated strings.

    What arrives goes straight to files, so a partition may be larger than memory.
    """
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            kinds = {"text": "u1", "size": "<i4", "stretch": "<i8", "ahead": "<i4", "several": "?"}
            columns = {name: FileColumn(folder, kind) for name, kind in kinds.items()}
            for batch in batches:
                texts = batch.column("bytes").to_pylist()
                columns["text"].append(np.frombuffer(b"".join(texts), np.uint8))
                columns["size"].append(np.array([len(t) for t in texts]))
                columns["stretch"].append(batch.column("stretch").to_numpy())
                columns["ahead"].append(batch.column("ahead").to_numpy())
                columns["several"].append(batch.column("copies").to_numpy() > 1)
            text, size, stretch, ahead, several = (column.array() for column in columns.values())
            for which, first, end in repeated_strings(text, size, ahead, several, length):
                yield pa.RecordBatch.from_arrays([pa.array(stretch[which]), pa.array(first), pa.array(end)],
                                                 names=["stretch", "first", "end"])
    return run


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start anywhere else in the corpus as well.

    Returns ``doc_id`` and ``spans``, an array of (from, to) in ascending order
    without overlaps, for documents that have any.  Texts are taken as UTF-8;
    strings never cross documents.  ``doc_id`` must be a whole number that
    names one document; rows without it are ignored.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(_anchor_index(docs, length, buckets).groupBy("bucket").applyInArrow(
        _shared_anchors, "doc_id long, start long, count int, ahead int, key long, stretch long, copies int"), "shared_anchors")
    places = materialize(found.where("copies > 0").groupBy("doc_id").applyInArrow(_pack_places, "doc_id long, places binary"),
                         "stretches")
    stretches = (docs.select(F.col("doc_id").cast("long"), "text").join(places.hint("merge"), "doc_id").select("text", "places")
                 .mapInArrow(_cut(length), "key long, stretch long, ahead int, copies int, bytes binary"))
    runs = (stretches.repartition(F.col("key")).select("stretch", "ahead", "copies", "bytes")
            .mapInArrow(_sort(length), "stretch long, first long, end long"))
    spans = (found.select("doc_id", "start", "stretch").join(runs, "stretch")
             .select("doc_id", (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("end") + length - 1).alias("to")))
    earlier = Window.partitionBy("doc_id").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("doc_id").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("from") > F.max("to").over(earlier), F.lit(True)).cast("int")
    return (spans.withColumn("apart", apart).withColumn("span", F.sum("apart").over(until))
            .groupBy("doc_id", "span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans")))


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs elsewhere in the corpus.

    Adds ``spans`` (see `repeated_spans`; empty if there is none) and ``kept``,
    the bytes that are left.  A null text counts as empty.  Input columns with
    those names are replaced.
    """
    spans = materialize(repeated_spans(docs, length).withColumnRenamed("doc_id", "span_doc"), "repeated_spans")
    if (spans.agg(F.sum(16 * F.size("spans") + 64)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        spans = F.broadcast(spans)
    docs = docs.drop("spans", "kept").join(spans, F.col("doc_id").cast("long") == F.col("span_doc"), "left").drop("span_doc")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    none = F.array().cast("array<struct<from:bigint,to:bigint>>")
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
    piece = lambda at, to: F.substring(F.col("data"), (at + 1).cast("int"), (to - at).cast("int"))
    rest = F.aggregate("spans", state, lambda x, s: F.struct(s["to"].alias("at"), F.concat(x["kept"], piece(x["at"], s["from"])).alias("kept")),
                       lambda x: F.concat(x["kept"], piece(x["at"], F.octet_length("data").cast("long"))))
    return (docs.withColumn("spans", F.coalesce("spans", none)).withColumn("data", data)
            .withColumn("kept", F.when(F.size("spans") == 0, F.col("data")).otherwise(rest)).drop("data"))
