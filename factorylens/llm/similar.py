"""Near-duplicate documents: an exact join of shingle sets by Jaccard similarity.

Shingles are hashed into groups, and a document is the point of its group
counts.  Two documents share at most the sum of the smaller counts, so a tree
over the points passes over whole boxes of documents that cannot be similar
enough; the pairs left are checked on the sets themselves.

Points of unrelated documents of one length lie close together, so one tree over
a whole corpus would compare nearly all of them.  Documents therefore meet in a
tree only if they share one of their rarest shingles.  Similar sets always do:
of ``n`` shingles at least 80% are shared, so one of the ``n - ceil(0.8 n) + 1``
rarest is.  Which shingles are rare comes from a histogram over all documents; it
decides what is compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorylens.llm.components import connected
from factorylens.llm.shingles import shingle_runs, shingle_sets
from factorylens.session import materialize, release_scratch

GROUPS = 256
# Counters of the histogram, and how they are cut for summing.
_COUNTERS, _BLOCK = 1 << 20, 1 << 12
# Documents of one block that a tree holds, and about how many a task gets.
_MEMBERS, _TASK = 512, 1 << 12
_NODE = 16
# What a member of a task does: search the tree, be held in it, or both.
_ASKS, _HELD, _BOTH = 0, 1, 2


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How often shingles occur, by the first 20 bits of their hash.

    Tasks add up what their documents hold; the sums are joined in two steps, so
    no task meets the counters of all partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for found in shingle_runs(batch.column(0)):
                counts += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
        blocks = counts.reshape(-1, _BLOCK)
        filled = np.flatnonzero(blocks.any(axis=1)).tolist()
        part = TaskContext.get().partitionId() // 64
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(filled), pa.int32()), pa.array(filled, pa.int32()),
             pa.array([blocks[b].tobytes() for b in filled], pa.binary())], ["part", "block", "counts"])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in pdf["counts"])
        return pdf[:1].assign(counts=[total.tobytes()])

    kinds = "part int, block int, counts binary"
    sums = docs.select(F.col("text").cast("string")).mapInArrow(run, kinds).groupBy("part", "block").applyInPandas(add, kinds)
    out = np.zeros((_COUNTERS // _BLOCK, _BLOCK), np.int64)
    for row in sums.groupBy("block").applyInPandas(add, kinds).collect():  # 8 MB at any size of input
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


class CountTree:
    """A packed R-tree over points of group counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:3], sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > _NODE:
            upper, least = self.levels[-1]
            starts = np.arange(0, len(least), _NODE)
            self.levels.append((np.maximum.reduceat(upper, starts), np.minimum.reduceat(least, starts)))

    def search(self, points: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) whose sets may be similar by ``percent`` or more."""
        top = len(self.levels[-1][1])
        query, node = np.repeat(np.arange(len(sizes)), top), np.tile(np.arange(top), len(sizes))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            keep = []
            for s in range(0, len(query), 1 << 13):
                q, m = query[s:s + (1 << 13)], node[s:s + (1 << 13)]
                shared = np.minimum(points[q], upper[m]).sum(axis=1)
                keep.append((100 + percent) * shared >= percent * (sizes[q] + least[m]))
            keep = np.concatenate(keep) if keep else np.zeros(0, bool)
            query, node = query[keep], node[keep]
            if depth:
                below = len(self.levels[depth - 1][1])
                query = np.repeat(query, _NODE)
                node = (node[:, None] * _NODE + np.arange(_NODE)).ravel()
                query, node = query[node < below], node[node < below]
        return query, self.order[node]


def _sets(docs: DataFrame, frequencies: np.ndarray | None, percent: int, only: np.ndarray | None = None) -> DataFrame:
    """Size and shingles of each document's set, and ``node``, a hash of the set.

    With frequencies, only the rarest shingles, and the point of group counts.
    ``only`` marks the hashed ids of the documents to read.
    """
    context = docs.sparkSession.sparkContext
    known = None if frequencies is None else context.broadcast(frequencies.astype(np.uint32))
    wanted = None if only is None else context.broadcast(only)
    names = ["doc_id", "n", "node", "shingles", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(wanted.value[batch.column(2).to_numpy()]))
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                n, nodes, held, counts = [], [], [], []
                for found in shingle_sets(part.column(1)):
                    n.append(len(found))
                    nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                    if known is not None:
                        point = np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                        counts.append(point.astype("u1" if point.max() < 1 << 8 else "<u4").tobytes())
                        rare = np.lexsort((found, known.value[(found >> np.uint64(44)).astype(np.int64)]))
                        found = found[rare[: len(found) + percent * -len(found) // 100 + 1]]
                    held.append(found.view(np.int64))
                offsets = np.concatenate(([0], np.cumsum([len(h) for h in held]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(held))),
                     pa.array(counts or [None] * len(n), pa.binary())], names)

    kinds = "doc_id long, n long, node long, shingles array<long>, counts binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _mark(F.col("doc_id"))).mapInArrow(run, kinds)


def _mark(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(_COUNTERS))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar by ``percent`` or more.

    The sets are made again from the texts.  A bitmap of fixed size tells most
    texts apart that no pair asks for, so few of them are read as sets and moved.
    """
    pairs = materialize(pairs, "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    marks = np.zeros(_COUNTERS, bool)
    # One job and at most 8 MB; an iterator would start a job for each partition.
    found = asked.join(nodes.select("node", "doc_id"), "node").select(_mark(F.col("doc_id")).alias("mark")).distinct().toArrow()
    marks[found["mark"].to_numpy()] = True
    sets = _sets(docs, None, percent, marks).select("node", "n", "shingles").join(asked, "node", "left_semi")
    sets = materialize(sets.dropDuplicates(["node"]), "sets")
    one, other = (sets.toDF(x, f"n_{x}", f"set_{x}") for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    met = pairs.join(one, "a").join(other, "b").filter((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
    links = materialize(met.select("a", "b"), "links")
    release_scratch(docs.sparkSession, sets, pairs)
    return links


def _met_in_trees(members: DataFrame, rows: int, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different roots that may be similar by ``percent`` or more.

    Of the members with one ``place``, ``low`` and ``high``, those held make a
    tree of group counts, and those that ask search it.  Most trees are small, so
    a task gets several; ``rows`` is the number of members.
    """

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["place", "low", "high"])
        points = np.stack([np.frombuffer(c, f"<u{len(c) // GROUPS}") for c in pdf["counts"]]).astype(np.int32)
        n, node, root, role = (pdf[c].to_numpy() for c in ("n", "node", "root", "role"))
        tree = pdf[["place", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (tree[1:] != tree[:-1]).any(axis=1), [True])))
        found = []
        for start, end in zip(starts[:-1], starts[1:]):
            asks, held = (start + np.flatnonzero(role[start:end] != other) for other in (_HELD, _ASKS))
            a, b = CountTree(points[held], n[held]).search(points[asks], n[asks], percent)
            a, b = asks[a], held[b]
            keep = root[a] != root[b]
            found.append(np.stack((node[a[keep]], node[b[keep]])))
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    points = members.join(nodes.select("node", "n", "counts"), "node")
    task = F.pmod(F.xxhash64("place", "low", "high"), F.lit(1 + rows // _TASK))
    return points.groupBy(task).applyInPandas(search, "a long, b long").distinct()


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar by ``percent`` or more, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of its group.  Documents without words are
    alone, as are rows without ``doc_id``, whose ``component_id`` is null; rows
    that share an id are told apart by their sets; other columns are ignored; an
    empty table gives no rows.
    """
    every = materialize(_sets(docs, shingle_frequencies(docs), percent), "shingle-sets")
    # One node for each distinct set: copies meet before anything is compared.
    some = lambda c: F.first(c).alias(c)
    nodes = materialize(
        every.filter("n > 0 AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *map(some, ["n", "shingles", "counts"])), "nodes")
    sizes = materialize(every.select("doc_id", "n", "node"), "set-sizes")
    release_scratch(docs.sparkSession, every)
    meet = Window.partitionBy("shingle")
    shared = materialize(
        nodes.select("node", F.explode("shingles").alias("shingle")).withColumn("members", F.count("*").over(meet))
        .filter("members > 1"), "shared-shingles")

    # First each document meets the most central one around it: edited copies are often similar to the text they
    # come from but not to each other.  That text shares the most, so this links whole families at once.
    central = shared.groupBy("node").agg(F.sum("members").alias("central"))
    around = F.max(F.struct("central", "node")).over(meet)["node"]
    stars = shared.join(central, "node").withColumn("first", around).filter("node != first").groupBy("node", "first").agg(
        F.count("*").alias("count"))
    best = materialize(stars.groupBy("node").agg(F.max(F.struct("count", "first"))["first"].alias("place")), "stars")
    blocks = F.ceil(F.col("held") / _MEMBERS)
    places = best.groupBy("place").agg(F.count("*").alias("held"))
    asking = places.select("place", F.col("place").alias("node"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("low"),
                           F.lit(_ASKS).alias("role"))
    around = best.join(places, "place").select("place", "node", F.pmod(F.xxhash64("node"), blocks).alias("low"), F.lit(_HELD).alias("role"))
    members = asking.unionByName(around).withColumn("high", F.col("low")).withColumn("root", F.col("node"))
    links = _verified(_met_in_trees(members, 2 * best.count(), nodes, percent), docs, nodes, percent)

    # Then trees find all other pairs that may be similar and are not in one group yet.
    rooted = shared.join(connected(links), "node", "left").select("shingle", "node", F.coalesce("root", "node").alias("root"))
    rooted = materialize(rooted, "rooted")
    release_scratch(docs.sparkSession, shared, best)
    mark = F.xxhash64("node").cast("decimal(38,0)")
    apart = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("held"),
                                          F.sum(mark).alias("mark")).filter("low != high")
    # Shingles held by the same documents count once.
    apart = materialize(apart.groupBy("held", "mark").agg(F.min("shingle").alias("shingle")), "apart")
    rows = apart.agg(F.sum(F.col("held") * blocks)).first()[0] or 0
    block = F.pmod(F.xxhash64("node"), blocks)
    members = rooted.join(apart, "shingle").select(
        F.col("shingle").alias("place"), "node", "root", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    role = F.when(F.col("block") == F.col("other"), _BOTH).when(F.col("block") < F.col("other"), _ASKS).otherwise(_HELD)
    members = members.select("place", "node", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                             role.alias("role"))
    links = links.unionByName(_verified(_met_in_trees(members, rows, nodes, percent), docs, nodes, percent))

    grouped = nodes.select("node", "doc_id").join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = materialize(grouped, "grouped")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = materialize(grouped.join(smallest, "root").select("node", "component_id"), "grouped")
    known = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return sizes.join(grouped, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), known.alias("component_id"))
