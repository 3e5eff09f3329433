"""Prefix trees of conversations, from padded matrices of turn ids.

Conversations that begin with the same turns share nodes of one tree.  Distinct turn
sequences are range-partitioned, and a task takes them in blocks: numpy sorts a
block's matrix of turn ids, marks for every depth the rows where a new prefix
starts, and aggregates each depth with ``reduceat``.

Only nodes on the paths of a block's first and last row can go on in another block.
Their sums so far become two rows of the next, far smaller matrix, until one block
holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.session import materialize

# Cells of one block's matrix (rows times longest conversation), which bounds a task's memory.
BLOCK_CELLS = 1 << 18
# Copies of the few shared nodes that their children are joined with, so that no task gets all children of one.
SPREAD = 32

_PAD = np.iinfo(np.int64).min
_NONE = np.iinfo(np.int64).max
_SUMS = ("counts", "least", "kids", "leaves", "saved")
_ROWS = "ids array<long>, chars array<long>, " + ", ".join(f"{c} array<long>" for c in _SUMS)
_NODES = ("conv_id long, depth long, parent_conv_id long, parent_path string, path string, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long")
_NODE_TYPES = [pa.string() if c.endswith("string") else pa.int64() for c in _NODES.split(", ")]
_NODE_NAMES = [c.split(" ")[0] for c in _NODES.split(", ")]
_ROW_NAMES = ["ids", "chars", *_SUMS]


def paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ids and lengths of its turns, and ``path``, which tells the whole sequence."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    # Two hashes make an id of 128 bits.
    ids = F.flatten(F.transform("turns", lambda t: F.array(F.xxhash64(role(t), text(t)), F.xxhash64(F.lit(1), role(t), text(t)))))
    read = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)).alias("turns"))
    return read.select("conv_id", ids.alias("ids"), F.transform("turns", lambda t: F.length(text(t)).cast("long")).alias("chars")
                       ).withColumn("path", F.md5(F.array_join("ids", " ")))


def _prefix_paths(ids: list[int]) -> list[str]:
    """``path`` of every beginning of a turn sequence, the empty one first."""
    h = hashlib.md5()
    found = [h.hexdigest()]
    for k in range(0, len(ids), 2):
        h.update(f"{' ' if k else ''}{ids[k]} {ids[k + 1]}".encode())
        found.append(h.hexdigest())
    return found


def _matrix(rows: list[list[int]], width: int, fill: int) -> np.ndarray:
    """Ragged rows as one padded matrix."""
    length = np.fromiter(map(len, rows), np.int64, len(rows))
    padded = np.full((len(rows), width), fill, np.int64)
    padded[np.arange(width) < length[:, None]] = np.concatenate([np.asarray(r, np.int64) for r in rows])
    return padded


def block_nodes(rows: list[dict], whole: bool) -> tuple[list[list], list[dict]]:
    """Aggregate one block of turn sequences.

    Returns the finished nodes, as columns, and up to two rows for the nodes that
    may go on in other blocks.  ``whole`` says that there are no other blocks.
    """
    size = np.array([len(r["ids"]) // 2 for r in rows])
    width = int(size.max())
    ids = _matrix([r["ids"] for r in rows], 2 * width, _PAD)
    order = np.lexsort(ids.T[::-1]) if width else np.arange(len(rows))
    rows, size, ids = [rows[k] for k in order], size[order], ids[order]
    sums = {c: _matrix([r[c] for r in rows], width + 1, _NONE if c == "least" else 0) for c in _SUMS}
    chars = _matrix([[0, *r["chars"]] for r in rows], width + 1, 0)

    # A prefix is new at every depth behind the first turn that differs from the row before.
    new = np.ones((len(rows), width + 1), bool)
    new[1:, 0] = False
    differs = (ids[1:] != ids[:-1]).reshape(len(rows) - 1, width, 2).any(axis=2)
    new[1:, 1:] = np.logical_or.accumulate(differs, axis=1)

    last = len(rows) - 1
    edge_paths = {} if whole else {r: _prefix_paths(rows[r]["ids"]) for r in {0, last}}
    open_sums = {r: np.zeros((len(_SUMS), size[r] + 1), np.int64) for r in edge_paths}
    leaves, saved = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    nodes, children, below = [], None, {}
    for depth in range(width, -1, -1):
        starts = np.flatnonzero(new[:, depth])
        real = size[starts] >= depth
        part = {c: (np.minimum if c == "least" else np.add).reduceat(sums[c][:, depth], starts) for c in _SUMS}
        kids = part["kids"]
        if depth < width:
            kids = kids + np.add.reduceat((new[:, depth + 1] & (size > depth)).astype(np.int64), starts)
        edges = {r: len(starts) - 1 if r else 0 for r in edge_paths if size[r] >= depth}
        done = real.copy()
        done[list(edges.values())] = False
        leaves += sums["leaves"][:, depth]
        saved += sums["saved"][:, depth]
        leaves[starts[done]] += kids[done] == 0
        saved[starts[done]] += ((part["counts"] - 1) * chars[starts, depth])[done]
        all_leaves, all_saved = np.add.reduceat(leaves, starts), np.add.reduceat(saved, starts)

        # Nodes at the edges keep what is not already counted at the next depth of an edge.
        totals = {k: np.array([kids[k], all_leaves[k], all_saved[k]]) for k in edges.values()}
        for r, k in edges.items():
            if r == 0 or k > 0:
                inner = [t for start, t in below.items() if starts[k] <= start and (k == len(starts) - 1 or start < starts[k + 1])]
                rest = totals[k] - sum(([1, *t] for t in inner), np.zeros(3, np.int64))
                open_sums[r][:, depth] = [part["counts"][k], part["least"][k], *rest]
            else:
                open_sums[r][:, depth] = [0, _NONE, 0, 0, 0]
        below = {int(starts[k]): t[1:] for k, t in totals.items()}

        # The nodes one deeper learn their parents now.
        if children is not None:
            at, columns = children
            up = np.searchsorted(starts, at, side="right") - 1
            shared = {k: edge_paths[r][depth] for r, k in edges.items()}
            columns[2] = [None if k in shared else x for k, x in zip(up.tolist(), part["least"][up].tolist())]
            columns[3] = [shared.get(k) for k in up.tolist()]
            nodes.append(columns)
        ends = [rows[r]["path"] if size[r] == depth else None for r in starts[done].tolist()]
        if ends and "paths" in rows[0]:
            ends = [rows[r]["paths"][depth] for r in starts[done].tolist()]
        children = starts[done], [
            part["least"][done].tolist(), [depth] * int(done.sum()), None, None, ends, part["counts"][done].tolist(),
            kids[done].tolist(), all_leaves[done].tolist(), all_saved[done].tolist()]
    top = children[1]
    top[2] = top[3] = [None] * len(top[0])
    nodes.append(top)
    merged = [[x for part in nodes for x in part[c]] for c in range(len(_NODE_NAMES))]
    return merged, [{"ids": rows[r]["ids"], "chars": rows[r]["chars"], **dict(zip(_SUMS, open_sums[r].tolist()))}
                    for r in sorted(edge_paths)]


def _blocks(rows: DataFrame, whole: bool, cells: int) -> DataFrame:
    """Finished nodes, and rows for the next pass (with ``ids``), of all blocks."""
    def table(block: list[dict]) -> pa.RecordBatch:
        if "path" not in block[0]:
            block = [{**r, "path": None, "paths": _prefix_paths(r["ids"])} for r in block]
        nodes, edges = block_nodes(block, whole)
        arrays = [pa.array([*column, *[None] * len(edges)], kind) for column, kind in zip(nodes, _NODE_TYPES)]
        arrays += [pa.array([*[None] * len(nodes[0]), *[e[c] for e in edges]], pa.list_(pa.int64())) for c in _ROW_NAMES]
        return pa.RecordBatch.from_arrays(arrays, [*_NODE_NAMES, *_ROW_NAMES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, width = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                width = max(width, len(row["chars"]) + 1)
                if not whole and block and (len(block) + 1) * width > cells:
                    yield table(block)
                    block, width = [], len(row["chars"]) + 1
                block.append(row)
        if block:
            yield table(block)

    return rows.mapInArrow(run, f"{_NODES}, {_ROWS}")


def turn_tree(conversations: DataFrame, cells: int = BLOCK_CELLS) -> DataFrame:
    """The tree of all beginnings of conversations, one row per node.

    ``conversations`` holds ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text`` in order.  Returns ``conv_id`` (the smallest that starts
    with the node's turns), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of its subtree, itself included), ``saved_tokens``
    (characters that sharing spares in the subtree: each node's last text, for all
    conversations but one) and ``path``, which matches ``paths`` where conversations
    end at the node.  Null roles and texts count as empty; null or empty ``turns`` end
    at the root; rows that repeat a ``conv_id`` count as conversations of their own;
    rows without one are left out; other columns are ignored; no conversations make no tree.
    """
    distinct = materialize(paths(conversations).groupBy("path").agg(
        F.first("ids").alias("ids"), F.first("chars").alias("chars"), F.min("conv_id").alias("first"), F.count("*").alias("n")),
        "turn-sequences")
    depths, nothing = F.size("chars") + 1, F.lit(0).cast("long")
    columns = ["ids", "chars", F.array_repeat("n", depths).alias("counts"), F.array_repeat("first", depths).alias("least"),
               *[F.array_repeat(nothing, depths).alias(c) for c in _SUMS[2:]]]
    size, finished = F.sum(F.size("chars") + 1), []
    rows, waiting = distinct, distinct.agg(size).first()[0] or 0
    columns.append("path")
    while True:
        whole = waiting <= cells
        placed = rows.coalesce(1) if whole else rows.repartitionByRange(-(-waiting // (4 * cells)), "ids").sortWithinPartitions("ids")
        step = materialize(_blocks(placed.select(*columns), whole, cells), "turn-nodes")
        finished.append(step.filter("ids is null").select(*_NODE_NAMES))
        if whole:
            break
        # Larger blocks each time: long conversations may leave almost as many rows as there were.
        columns, cells = _ROW_NAMES, 2 * cells
        rows = step.filter("ids is not null").select(*columns)
        waiting = rows.agg(size).first()[0] or 0

    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.unionByName(more)
    # Nodes below a shared one learn its smallest conversation; all shared nodes come from later passes.
    shared = [t.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above")) for t in finished[1:]]
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path"]
    if not shared:
        return nodes.select(*result)
    above = shared[0]
    for more in shared[1:]:
        above = above.unionByName(more)
    above = above.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    below = nodes.filter("parent_path is not null").withColumn("spread", F.pmod(F.hash("conv_id"), F.lit(SPREAD)))
    named = below.join(above, ["parent_path", "spread"]).withColumn("parent_conv_id", F.col("above"))
    return nodes.filter("parent_path is null").select(*result).unionByName(named.select(*result))


def end_digests(conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations with each ``path``.

    A task reads the ids of one path in order and keeps only the running digest, however many there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, h = None, None
        for batch in batches:
            ids, found = batch.column("conv_id").to_pylist(), []
            runs = batch.column("path").to_pylist()
            a = 0
            while a < len(ids):
                b = a + 1
                while b < len(ids) and runs[b] == runs[a]:
                    b += 1
                if runs[a] == path:
                    h.update(b",")
                else:
                    found += [(path, h.hexdigest())] if h else []
                    path, h = runs[a], hashlib.sha256()
                h.update(",".join(map(str, ids[a:b])).encode())
                a = b
            yield _digests(found)
        yield _digests([(path, h.hexdigest())] if h else [])

    ends = paths(conversations).select("path", "conv_id")
    return ends.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, "path string, ends_sha256 string")


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["path", "ends_sha256"])
