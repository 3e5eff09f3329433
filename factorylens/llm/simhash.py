"""Near duplicates by SimHash fingerprints, linked through BK-trees.

A document's fingerprint has a bit set where more than half of its shingle hashes
have it set, so similar texts differ in few bits.  Fingerprints are dealt to
shards, each shard grows a BK-tree (children are keyed by their Hamming distance to
the parent), and a search follows only the edges that the radius allows.

Shards follow from the pigeonhole principle: of four bands of bits, two fingerprints
that differ in three bits have at least one in common.  A shard that is too large for
one tree splits by four bands of its remaining bits.  Fingerprints are distinct, so
splitting ends by itself once few bits remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.llm.components import connected
from factorylens.llm.tokens import text_slices
from factorylens.session import materialize

BITS = 64
# Most fingerprints of one tree, which bounds the time of its searches.
TREE_SIZE = 4096
# A fingerprint held by more than one in so many rows is common: there are at most so many of them.
COMMON = 1000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PART = 1 << 20  # bytes of a text whose shingles are hashed at once


def _word_lists(text: bytes, length: int) -> Iterator[list[bytes]]:
    """The words of a text, A-Z in lower case, in parts that overlap by all but one word of a shingle."""
    start, before = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + _PART)
        stop = space.start() if space else len(text)
        words = before + text[start:stop].lower().split()
        yield words
        start, before = stop, words[len(words) - length + 1:] if len(words) >= length else words


def fingerprint(text: bytes, length: int = 3, seed: int = 42) -> int:
    """The SimHash of all shingles of a text, repeats included; 0 without words.

    A text with fewer words than a shingle has one shingle, all of them.
    """
    counts, total, words = np.zeros(BITS, np.int64), 0, []
    for words in _word_lists(text, length):
        joined = b" ".join(words)
        at = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
        shingles = [joined[a:b - 1] for a, b in zip(at, at[length:])]
        counts, total = counts + _bit_counts(shingles, seed), total + len(shingles)
    if not total and words:
        counts, total = _bit_counts([b" ".join(words)], seed), 1
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def _bit_counts(shingles: list[bytes], seed: int) -> np.ndarray:
    """For each bit, how many shingle hashes have it set."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


class BKTree:
    """Fingerprints in a tree whose edges are labelled with Hamming distances."""

    def __init__(self, radius: int):
        self.radius, self.codes, self.edges = radius, [], []

    def add(self, code: int) -> list[int]:
        """Insert a fingerprint; returns the numbers of earlier ones within the radius."""
        near, parent, reach = [], 0, self.radius
        stack = [0] if self.codes else []
        while stack:
            node = stack.pop()
            distance = (self.codes[node] ^ code).bit_count()
            edges = self.edges[node]
            if distance <= reach:
                near.append(node)
            if node == parent:
                parent = edges.setdefault(distance, len(self.codes))
            stack += [child for label, child in edges.items()
                      if distance - reach <= label <= distance + reach and child < len(self.codes)]
        self.codes.append(code)
        self.edges.append({})
        return near


def shard_links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of one shard that the radius connects; none that adds nothing."""
    tree, group = BKTree(radius), list(range(len(codes)))

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for new, code in enumerate(codes):
        for old in tree.add(code):
            a, b = top(old), top(new)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield codes[old], code


def _bands(mask: int, count: int) -> list[int]:
    """``mask`` with one of ``count`` bands of its free bits added, for each band."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, count)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links(codes: DataFrame, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``code`` that connect all those within ``radius`` bits.

    Shards beyond ``tree_size`` split until they fit, or until their free bits
    admit no more fingerprints than that.
    """
    spark, masks = codes.sparkSession, [0]
    waiting = codes.select("code", F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("value"))
    found = []
    while True:
        waiting = materialize(waiting, "fingerprints")
        large = materialize(waiting.groupBy("mask", "value").count().filter(F.col("count") > tree_size).drop("count"), "large-shards")
        if large.isEmpty():
            return _union([*found, _tree_links(waiting, radius)])
        found.append(_tree_links(waiting.join(large, ["mask", "value"], "left_anti"), radius))
        finer = [(_signed(m), _signed(f)) for m in masks for f in _bands(m, radius + 1)]
        masks = sorted({f % (1 << BITS) for _, f in finer})
        finer = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        waiting = waiting.join(large, ["mask", "value"], "left_semi").join(finer, "mask").select(
            "code", F.col("finer").alias("mask"), F.col("code").bitwiseAND(F.col("finer")).alias("value")).distinct()


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for t in tables[1:]:
        whole = whole.unionByName(t)
    return whole


def _tree_links(rows: DataFrame, radius: int) -> DataFrame:
    """Links inside each shard (``mask``, ``value``); a task holds one shard's tree at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, codes = None, []
        for batch in batches:
            code = batch.column("code").to_numpy()
            keys = np.stack([batch.column(c).to_numpy() for c in ("mask", "value")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            pairs = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(code)]):
                if b > a and (key := tuple(keys[:, a].tolist())) != shard:
                    pairs += shard_links(codes, radius) if len(codes) > 1 else []
                    shard, codes = key, []
                codes += code[a:b].view(np.uint64).tolist()
            yield _pairs(pairs)
        yield _pairs(list(shard_links(codes, radius)))

    return rows.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long")


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, k]) for k in (0, 1)], ["a", "b"])


def fingerprint_groups(docs: DataFrame, radius: int = 3, length: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group.  Texts without
    words, null ones too, have fingerprint zero and are linked like any other.  Rows
    that repeat an id or a text each get their row; null ids count only in a group
    without other ids, whose ``component_id`` is null.  Other columns are ignored; an
    empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                codes = [fingerprint(t, length, seed) for t in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"])

    coded = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, code long"), "coded")
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")), "codes")
    roots = connected(links(codes.select("code"), radius))
    rooted = materialize(codes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "least", "rows", F.coalesce("root", "code").alias("root")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(groups, "root").select("code", "rows", "component_id"), "named-codes")

    # Common fingerprints are few, so they are broadcast: no task gets all rows of one.
    total = named.agg(F.sum("rows")).first()[0] or 0
    common = F.broadcast(named.filter(F.col("rows") * COMMON > total))
    rare = coded.join(common, "code", "left_anti").join(named, "code")
    return coded.join(common, "code").unionByName(rare).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), BITS // 4, "0")).alias("fingerprint"), "component_id")
