"""Sharding with near-equal bytes: largest differencing over groups that must stay together."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.session import materialize

# Items that one task balances at once.
_ITEMS = 20_000


def differencing(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for every size, by the Karmarkar-Karp method.

    Each item starts as a partial partition of its own.  The two partitions with
    the largest spread are combined, the fullest part of one with the emptiest
    of the other, until one partition is left.
    """
    n = len(sizes)
    if n == 0:
        return np.zeros(0, np.int32)
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    sums: dict[int, np.ndarray] = {}
    merged: list[tuple[int, int, np.ndarray]] = []

    def parts(i: int) -> np.ndarray:
        if i >= n:
            return sums.pop(i)
        one = np.zeros(shards, np.int64)
        one[0] = sizes[i]
        return one

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = parts(a) + parts(b)[::-1]
        order = np.argsort(-both, kind="stable")
        merged.append((a, b, order.astype(np.int32)))
        node = n + len(merged) - 1
        sums[node] = both = both[order]
        heapq.heappush(heap, (int(both[-1] - both[0]), node))
    # Walk back from the last partition: which shard each part of an earlier one went to.
    shard_of = {heap[0][1]: np.arange(shards, dtype=np.int32)}
    for k in range(len(merged) - 1, -1, -1):
        a, b, order = merged[k]
        mine = shard_of.pop(n + k)
        for child, at in ((a, order), (b, shards - 1 - order)):
            shard_of[child] = np.empty(shards, np.int32)
            shard_of[child][at] = mine
    return np.array([shard_of[i][0] for i in range(n)], np.int32)


def _bundler(step: str, shards: int):
    """A grouped function that balances the items of one bucket into named bundles."""

    def bundle(pdf: pd.DataFrame) -> pd.DataFrame:
        part = differencing(pdf["bytes"].to_numpy(), shards)
        return pdf[["item"]].assign(parent=[f"{step}:{b}:{p}" for b, p in zip(pdf["bucket"], part)])

    return bundle


def balance(items: DataFrame, shards: int) -> DataFrame:
    """A shard for each row of ``items`` (``item``, ``bytes``).

    Tasks balance hashed runs of items into bundles, and bundles are balanced
    again until one task can place the rest.  Items too large to vanish in a
    bundle skip that and are placed last, so the bundles even them out.
    """
    total, count = items.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    large = F.col("bytes") * (shards * shards) > total
    levels, level = [], items
    while count > _ITEMS:
        buckets = -(-count // _ITEMS)
        small = level.filter(~large).withColumn("bucket", F.pmod(F.xxhash64("item"), F.lit(buckets)))
        bundles = materialize(small.groupBy("bucket").applyInPandas(_bundler(f"{len(levels)}", shards), "item string, parent string"), "bundles")
        levels.append(bundles)
        level = materialize(
            level.filter(large).unionByName(small.join(bundles, "item").groupBy(F.col("parent").alias("item")).agg(
                F.sum("bytes").alias("bytes"))), "bundle-sizes")
        count = level.count()

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item")
        return pdf[["item"]].assign(shard=differencing(pdf["bytes"].to_numpy(), shards))

    placed = materialize(level.groupBy().applyInPandas(place, "item string, shard int"), "placed")
    for bundles in reversed(levels):
        inside = bundles.join(placed.withColumnRenamed("item", "parent"), "parent").select("item", "shard")
        placed = materialize(placed.unionByName(inside), "placed")
    return placed


def numbered(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in no particular order and without moving them.

    Every partition counts for itself; its counts then shift the partitions after it.
    """
    kinds = rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            places = []
            for k in batch.column(key).to_pylist():
                places.append(seen.get(k, 0))
                seen[k] = places[-1] + 1
            columns = [*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_part", "_place"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds) + ", _part int, _place long"
    local = materialize(rows.mapInArrow(run, schema), "numbered")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = local.groupBy(key, "_part").count().withColumn("_shift", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    return local.join(shifts.drop("count"), [key, "_part"]).withColumn(out, F.col("_shift") + F.col("_place")).drop(
        "_part", "_place", "_shift")


def shard_by_bytes(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Deal documents into ``shards`` of near-equal bytes; equal texts stay together.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus ``overhead``), ``text_crc32``, ``shard`` and ``slot``, its
    place there.  Null and empty texts are equal, repeated rows count each time,
    other columns are ignored, and an empty table gives no rows.  A group larger
    than an equal share has a shard of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = materialize(docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("item")), "sizes")
    groups = materialize(sized.groupBy("item").agg(F.sum("size").alias("bytes")), "groups")
    return numbered(sized.join(balance(groups, shards), "item").drop("item"), "shard", "slot")
