"""Token-id files: fixed-size blocks of ids, stored as compressed byte planes with an index of chunks.

A file is a Parquet file whose rows are chunks.  A chunk holds whole documents:
their ids and numbers of tokens, and their token ids in blocks of
``BLOCK_IDS``.  Each block is turned into byte planes (all lowest bytes, then
all second bytes, and so on, as many as the largest id needs), and each plane
is compressed with Zstandard by itself.  ``plane_ends`` tells where each plane
ends, ``first_token`` how many ids of the file lie before the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm.text_arrays import row_runs
from feedrank.llm.tokens import encoder

BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray) -> tuple[bytes, list[int], int]:
    """Compressed byte planes of blocks of ids, their ends, and the number of planes in a block."""
    width = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    compress, planes = zstandard.ZstdCompressor(level=1).compress, []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at: at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [compress(np.ascontiguousarray(block[:, k])) for k in range(width)]
    return b"".join(planes), np.cumsum([len(p) for p in planes]).tolist(), width


def from_planes(data: bytes, ends: list[int], width: int, n_ids: int) -> np.ndarray:
    """The ids that `to_planes` stored."""
    out, expand = np.zeros((n_ids, 4), np.uint8), zstandard.ZstdDecompressor().decompress
    for k, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
        at = k // width * BLOCK_IDS
        plane = np.frombuffer(expand(data[a:b]), np.uint8)
        out[at: at + len(plane), k % width] = plane
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode all documents and write their ids in ascending order of ``doc_id`` to a new folder.

    A null text is empty; every document ends with ``end_id``.  Files hold
    ranges of ids: file n+1 continues file n.
    """
    schema = T.StructType([
        T.StructField("file", T.LongType()), T.StructField("first_token", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("width", T.IntegerType()), T.StructField("plane_ends", T.ArrayType(T.LongType())),
        T.StructField("planes", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = encoder(tokenizer, end_id), 0
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        for batch in batches:
            for rows in row_runs(batch):
                ids, sizes = coder.encode(rows.column("text").to_pylist())
                data, ends, width = to_planes(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()]), pa.array([first]), pa.array([len(ids)]),
                    whole(rows.column("doc_id")), whole(pa.array(sizes)), pa.array([width], pa.int32()),
                    whole(pa.array(ends, pa.int64())), pa.array([data])], names=schema.names)
                first += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, schema).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token-id files: one row (doc_id, file, start, n_tokens, ids) for each document.

    ``start`` counts the ids before the document in its file; `file_starts`
    has the ids before each file.  ``ids`` is little-endian unsigned 32-bit.
    """
    chunks = spark.read.parquet(path)
    schema = T.StructType([T.StructField("doc_id", chunks.schema["doc_ids"].dataType.elementType),
                           *(T.StructField(n, T.LongType()) for n in ("file", "start", "n_tokens")),
                           T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = {name: batch.column(name)[k] for name in batch.schema.names}
                ids = from_planes(one["planes"].as_py(), one["plane_ends"].as_py(), one["width"].as_py(), one["n_ids"].as_py())
                sizes = one["doc_tokens"].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                borders = pa.py_buffer(np.append(0, ends).astype(np.int32) * 4)
                yield pa.RecordBatch.from_arrays([
                    one["doc_ids"].values, pa.array(np.full(len(sizes), one["file"].as_py())),
                    pa.array(one["first_token"].as_py() + ends - sizes), pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, borders, pa.py_buffer(ids)])], names=schema.names)

    return chunks.mapInArrow(run, schema)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids in the files before each file: one row (file, before) for each file."""
    sizes = spark.read.parquet(path).groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
