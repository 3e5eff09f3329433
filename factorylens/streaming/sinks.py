"""Arriving extracts and batch-versioned sink tables for streaming jobs.

Each micro-batch writes the whole (small, per-month) result as version
``batch=<id>``.  A batch reads the highest complete version written by an
earlier batch, so replaying a batch after a stop rewrites the same version
from the same input: the sink never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from factorylens.schemas import raw_schema
from factorylens.session import filesystem_of


def read_arriving(spark: SparkSession, table: str, folder: str, files_per_batch: int | None) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive in ``folder``.

    Each batch has a fixed cost for its tasks and state, so by default one
    batch takes all files that have arrived, however many a writer made.
    """
    reader = spark.readStream.schema(raw_schema(table))
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def batch_path(folder: str, batch_id: int) -> str:
    """Where a batch's version of a table lies."""
    return os.path.join(folder, f"batch={batch_id:09d}")


def _complete_batches(sink: str) -> list[int]:
    from pyarrow import fs as pafs

    filesystem, root = filesystem_of(sink)
    out = []
    for info in filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True)):
        leaf = os.path.basename(info.path)
        if info.type == pafs.FileType.Directory and leaf.startswith("batch="):
            if filesystem.get_file_info(info.path + "/_SUCCESS").type == pafs.FileType.File:
                out.append(int(leaf.split("=", 1)[1]))
    return sorted(out)


def read_before(spark: SparkSession, sink: str, batch_id: int, schema: str) -> DataFrame:
    """The sink as left by the last complete batch before ``batch_id`` (empty if none)."""
    earlier = [b for b in _complete_batches(sink) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(sink, earlier[-1]))


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write the sink's new state for ``batch_id`` (overwriting a partial earlier attempt)."""
    df.coalesce(1).write.mode("overwrite").parquet(batch_path(sink, batch_id))


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The current sink: the highest complete batch version."""
    done = _complete_batches(sink)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(sink, done[-1]))
