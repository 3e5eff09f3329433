"""Token files: ids in short codes, most frequent first, and a reader that looks lengths up in a table.

A file table holds blocks of consecutive documents.  Each block ranks its ids
by frequency and writes every id's rank in one to four bytes, so frequent ids
take one.  The byte counts stand apart in control bytes, four two-bit codes in
each, and a block lists its ids in rank order, so it can be read on its own.
Spark commits the files, so a lost executor leaves no half-written ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorylens.llm.packing import partition_starts
from factorylens.llm.tokens import encoded

BLOCKS = "part int, block int, before long, doc_ids array<long>, lengths array<int>, ranked binary, control binary, data binary"
_DOCUMENTS = "doc_id long, part int, before long, n_tokens long, ids_crc32 long, ids binary"
# The byte counts that each control byte stands for.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids in rank order, the control bytes and the data bytes of one block."""
    distinct, code, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank_of = np.empty(len(order), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank_of[code]
    size = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-len(ids) // 4 * -4, np.uint8)
    codes[: len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` wrote."""
    size = _COUNTS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4").ravel()]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, block_ids: int = 1 << 20) -> None:
    """Write the ids of all documents below ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; null or empty texts are that id alone.  Null ids come first, rows that
    share an id stand in the order of their texts, other columns are ignored, and an empty table gives no blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, block = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [part, block, before, doc_ids, [len(i) for i in held], *encode_ids(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 3]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        waiting = 0
        for doc_id, ids in encoded(batches, tokenizer_path, end_id):
            doc_ids.append(doc_id)
            held.append(ids)
            waiting += len(ids)
            if waiting >= block_ids:
                yield row()
                before, block, waiting, doc_ids, held = before + waiting, block + 1, 0, [], []
        if held:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: its place in the whole stream, its ids and their checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                ids = decode_ids(row["ranked"], row["control"], row["data"], int(ends[-1])).tobytes()
                starts = ends - row["lengths"]
                texts = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                           pa.array(starts + row["before"]), pa.array(ends - starts),
                           pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _DOCUMENTS.split(", ")])

    found = spark.read.schema(BLOCKS).parquet(path).mapInArrow(run, _DOCUMENTS)
    totals = spark.read.schema(BLOCKS).parquet(path).select(
        "part", (F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("to"))
    # One row for each written partition, so this side stays small at any size.
    return found.join(F.broadcast(partition_starts(totals, "max(to)")), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
