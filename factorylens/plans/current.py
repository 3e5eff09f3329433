"""Lasting current tables: one row per key, the newest version winning, updated batch by batch.

A table is spread over a fixed number of buckets by a hash of its keys.  A batch
rewrites only the buckets its keys fall in, into a new folder, and one manifest then
switches readers to them.  A run that stops before that has changed nothing, and
merging a batch again gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorylens.operators.latest import latest_by_key
from factorylens.sources import manifests

BUCKETS = 32


def read_current(spark: SparkSession, folder: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The current table stored below ``folder``, or some of its buckets; None before the first batch."""
    table = manifests.latest(spark, folder)
    if table is None:
        return None
    schema = T.StructType.fromJson(table["schema"])
    paths = [f"{part}/_bucket={b}" for b, part in table["parts"].items() if buckets is None or int(b) in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(batch: DataFrame, folder: str, keys: Sequence[str], version: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch of versioned rows into the current table below ``folder`` and return the table.

    ``buckets`` counts for a new table only: choose it so that one bucket of the
    expected table is a few tasks' work.  Superseded folders stay until someone
    removes them, so running readers are not disturbed.
    """
    spark, before = batch.sparkSession, manifests.latest(batch.sparkSession, folder)
    table = before or {"schema": json.loads(batch.schema.json()), "buckets": buckets, "parts": {}, "number": 0}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(table["buckets"])).cast("int")
    touched = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
    if not touched and before:
        return read_current(spark, folder)
    rows = batch
    if before and (stored := [b for b in touched if str(b) in table["parts"]]):
        rows = read_current(spark, folder, stored).unionByName(batch)
    part = manifests.new_folder(folder)
    if touched:
        latest_by_key(rows, keys, version).withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy(
            "_bucket").parquet(part)
    parts = {**table["parts"], **{str(b): part for b in touched}}
    manifests.commit(spark, folder, {"schema": table["schema"], "buckets": table["buckets"], "parts": parts}, table["number"])
    return read_current(spark, folder)
