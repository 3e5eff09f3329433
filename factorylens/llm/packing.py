"""Packing: concatenate all documents' tokens and cut fixed windows.

Two passes of prefix sums place every token.  The first pass tokenizes and
keeps a running count inside each partition; the totals of the partitions, one
small row each, then give every partition its place in the whole stream.  The
second pass cuts each document at the window borders.  Only the last sequence
is shorter than the window, so that is all the padding there is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.llm.tokens import encoded, encoder
from factorylens.session import materialize

_TOKENS = "doc_id long, part int, before long, n_ids long, ids binary"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "ids binary")
# Rows in one Arrow batch that a task returns, and documents that it cuts at once.
_ROWS = 500


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def token_stream(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Stored tokens of every document with their running position inside the partition that read them.

    Ids take two bytes each where the vocabulary allows it, else four.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        kind = "<u2" if max(encoder(tokenizer_path).vocab_size, end_id + 1) <= 1 << 16 else "<u4"

        def rows():
            before = 0
            for doc_id, ids in encoded(batches, tokenizer_path, end_id):
                yield doc_id, part, before, len(ids), ids.astype(kind).tobytes()
                before += len(ids)

        return _batches(rows(), schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialize(texts.mapInArrow(run, _TOKENS), "tokens")


def partition_starts(rows: DataFrame, total: str) -> DataFrame:
    """The sum of ``total`` over all earlier partitions: one row for each value of ``part``."""
    sums = rows.groupBy("part").agg(F.expr(total).alias("_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("part_start"))


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``window`` tokens.

    Returns one row for each piece of a document: where it starts in the
    document, its length, checksum and ids (little-endian unsigned 32-bit), and
    its sequence and offset there.  Every document ends with ``end_id``; null or
    empty texts are that id alone.  Repeated rows are packed as often as they
    occur, a null ``doc_id`` stays null, other columns are ignored, and an empty
    table gives no pieces.
    """
    tokens = token_stream(docs, tokenizer_path, end_id)
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                  "sequence_id", "offset")] + [("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in (batch.slice(k, _ROWS) for batch in batches for k in range(0, batch.num_rows, _ROWS)):
                for row in part.to_pylist():
                    n, at = row["n_ids"], row["part_start"] + row["before"]
                    ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // n}").astype("<u4").tobytes()
                    start = 0
                    while start < n:
                        offset = (at + start) % window
                        length = min(window - offset, n - start)
                        piece = ids[4 * start:4 * (start + length)]
                        yield (row["doc_id"], start, length, zlib.crc32(piece), n, (at + start) // window, offset,
                               piece)
                        start += length

        return _batches(rows(), schema)

    # One row for each partition of the first pass, so this side stays small at any size.
    starts = F.broadcast(partition_starts(tokens, "max(before + n_ids)"))
    return tokens.join(starts, "part").drop("part").mapInArrow(cut, _PIECES)
