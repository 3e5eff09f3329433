"""Remove passages that already stand earlier in the corpus, to the byte.

A passage of ``length`` bytes or more is found through its anchors: in every
run of ``length`` bytes the 32-byte string with the smallest hash is marked, so
equal runs are marked at the same place.  Anchors are grouped over the corpus
with a hash of all bytes that a run around them can reach:

* where those bytes are equal too, every occurrence but the first is covered whole;
* where they differ, a passage begins or ends nearby.  The bytes around such
  anchors are put together, and a suffix array of them brings equal runs side by side.

A very common passage puts one anchor into a large part of all texts.  Such a group
is split by content: the runs of each half of the places around the anchor share a
longer string, which is the anchor of a new, smaller group.  Halving ends at single
runs, where all members are equal, so groups of any size come to an end.

About one position in 32 leaves the task that reads it, and texts move only to
meet their results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.llm.shingles import mixed
from factorylens.llm.suffixes import suffix_array
from factorylens.llm.tokens import text_slices
from factorylens.session import materialize

GRAM = 32
_FACTOR = 0x9E3779B97F4A7C15
# Stands between texts; no UTF-8 text holds this byte.
_PAD = 255
# Occurrences of one anchor that are compared at once; larger groups are split first.
_MEMBERS = 4096
# Bytes in a symbol of the suffix array.
_WORD = 16
_MARK = "anchor long, around long, doc_id long, tag int, pos int, until int"


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on (last axis), by doubling."""
    h = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))[raw]
    factor, length = _FACTOR, 1
    while length < GRAM:
        h = h[..., :-length] * np.uint64(factor) + h[..., length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    return mixed(h)


def joined(h: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` bytes from each of ``starts`` on, out of the grams that cover them."""
    out = np.zeros(h.shape[:-1] + (len(starts),), np.uint64)
    for step in (*range(0, length - GRAM, GRAM), length - GRAM):
        out = out * np.uint64(_FACTOR) + h[..., starts + step]
    return mixed(out)


def _extreme(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values."""
    length, out = 1, values
    while 2 * length <= width:
        out = pick(out[:-length], out[length:])
        length *= 2
    rest = width - length
    return pick(out[:-rest], out[rest:]) if rest else out


def padded(texts: list[bytes], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array with ``pad`` bytes around each, and where each begins."""
    gap = bytes([_PAD]) * pad
    first = pad + np.cumsum([0, *(len(t) + pad for t in texts)])
    return np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8), first


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash of the surroundings, text and place of every anchor."""
    raw, first = padded(texts, length)
    h, span = gram_hashes(raw), length - GRAM + 1
    lowest = _extreme(np.minimum, h, span)
    inside = np.zeros(len(lowest) + 1, np.int64)
    for f, t in zip(first.tolist(), texts):
        if len(t) >= length:
            inside[f] += 1
            inside[f + len(t) - length + 1] -= 1
    lowest[np.cumsum(inside[:-1]) == 0] = 0
    edge = np.zeros(span - 1, np.uint64)
    highest = _extreme(np.maximum, np.concatenate((edge, lowest, edge)), span)[: len(h)]
    q = np.flatnonzero((h[: len(highest)] == highest) & (highest > 0))
    doc = np.searchsorted(first, q, side="right") - 1
    return h[q], joined(h, q - span + 1, 2 * length - GRAM), doc, q - first[doc]


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals as maximal runs."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > reach[:-1]))[: len(start)]
    return start[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(start) - 1] if len(start) else [])).astype(int)]


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts; those met before in the same batch are already runs to remove (``until`` is set)."""
    names = [c.split()[0] for c in _MARK.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(2)):
                ids = batch.column(0).slice(start, len(texts))
                tags = batch.column(1).slice(start, len(texts)).to_numpy()
                anchor, around, doc, pos = anchors([t.encode() for t in texts.to_pylist()], length)
                place = pd.DataFrame({"id": ids.to_pandas()}).assign(tag=tags)
                rank = place.sort_values(["id", "tag"], na_position="last", kind="stable").index.argsort()
                same = place.groupby(["id", "tag"], dropna=False, sort=False).ngroup().to_numpy()
                order = np.lexsort((pos, rank[doc], around, anchor))
                a, r, d, p = anchor[order], around[order], doc[order], pos[order]
                again = np.zeros(len(a), bool)
                again[1:] = (a[1:] == a[:-1]) & (r[1:] == r[:-1])
                # A row that repeats id and text is the same document, not an earlier one.
                again[1:] &= (same[d[1:]] != same[d[:-1]]) | (p[1:] != p[:-1])
                wide = int(pos.max(initial=0)) + 4 * length
                s, e = _merged(d[again] * wide + np.maximum(0, p[again] - length + GRAM) , d[again] * wide + p[again] + length)
                n, m = int((~again).sum()), len(s)
                d, p = np.concatenate((d[~again], s // wide)), np.concatenate((p[~again], s % wide))
                until = pa.array(np.concatenate((np.zeros(n, np.int32), (e % wide).astype(np.int32))), mask=np.arange(n + m) < n)
                # Runs need no company; a hash of their place spreads them.
                spread = mixed((s + 1).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((a[~again], spread)).view(np.int64)), pa.array(np.concatenate((r[~again], spread)).view(np.int64)),
                     ids.take(pa.array(d)), pa.array(tags[d]), pa.array(p.astype(np.int32)), until], names)

    return docs.mapInArrow(run, _MARK)


def _surroundings(docs: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The bytes around each anchor in ``asked`` that a run holding it can reach."""
    places = asked.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("anchor", "pos", "members")).alias("places"))
    before = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                raw, _ = padded([(batch.column(2)[row].as_py() or "").encode()], length)
                held, text = batch.column(3)[row].as_py(), raw.tobytes()
                bytes_of = [text[length + x["pos"] - before:2 * length + x["pos"]] for x in held]
                columns = [pa.array([x["anchor"] for x in held], pa.int64()), pa.array([x["members"] for x in held], pa.int64()),
                           pa.array([batch.column(0)[row].as_py()] * len(held), pa.int64()),
                           pa.array([batch.column(1)[row].as_py()] * len(held), pa.int32()),
                           pa.array([x["pos"] for x in held], pa.int32()), pa.array(bytes_of, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "members", "doc_id", "tag", "pos", "bytes"])

    return _met(docs, places, "inner").mapInArrow(run, "anchor long, members long, doc_id long, tag int, pos int, bytes binary")


def _halved(near: DataFrame, length: int) -> DataFrame:
    """Each member once for the first half of its runs, those from ``low`` to ``high``, and once for the second.

    ``anchor`` is now a hash of the bytes that all runs of the half have in common,
    and ``around`` one of all bytes that they reach.  A half without a run inside
    the text is left out.
    """
    names = ["anchor", "around", "low", "high", "doc_id", "tag", "pos", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(s, 2048) for s in range(0, len(batch), 2048)):
                raw = np.frombuffer(b"".join(part.column(5).to_pylist()), np.uint8).reshape(len(part), -1)
                h, pads = gram_hashes(raw), np.cumsum(np.pad(raw == _PAD, ((0, 0), (1, 0))), axis=1)
                real = pads[:, length:] == pads[:, : raw.shape[1] - length + 1]
                low, high = part.column(0).to_numpy(), part.column(1).to_numpy()
                for a, b in sorted(set(zip(low.tolist(), high.tolist()))):
                    middle = (a + b) // 2
                    for first, last in ((a, middle), (middle + 1, b)):
                        rows = np.flatnonzero((low == a) & (high == b) & real[:, first:last + 1].any(axis=1))
                        shared = joined(h[rows], np.array([last]), first + length - last)[:, 0]
                        shared = mixed(shared + np.uint64(first * raw.shape[1] + last + 1))
                        reached = joined(h[rows], np.array([first]), last + length - first)[:, 0]
                        same = [pa.array(np.full(len(rows), x, np.int32)) for x in (first, last)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(shared.view(np.int64)), pa.array(reached.view(np.int64)), *same,
                             *(part.column(c).take(pa.array(rows)) for c in range(2, 6))], names)

    kinds = "anchor long, around long, low int, high int, doc_id long, tag int, pos int, bytes binary"
    return near.select("low", "high", "doc_id", "tag", "pos", "bytes").mapInArrow(run, kinds)


def _weighed(marks: DataFrame) -> DataFrame:
    """Marks with the size of their group.

    ``again`` tells whether their surroundings stand earlier too, ``edge`` whether their anchor has different surroundings.
    """
    group, place = Window.partitionBy("anchor"), F.struct("doc_id", "tag", "pos")
    order = [F.col("doc_id").asc_nulls_last(), "tag", "pos"]
    first = F.first(place).over(Window.partitionBy("anchor", "around").orderBy(*order))
    return marks.withColumn("edge", F.min("around").over(group) != F.max("around").over(group)).withColumn(
        "members", F.count("*").over(group)).withColumn("again", first != place).drop("around")


def _met(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts with what was found about them."""
    x = found.toDF("_id", "_tag", *found.columns[2:])
    return docs.join(x, docs["doc_id"].eqNullSafe(x["_id"]) & (docs["tag"] == x["_tag"]), how).drop("_id", "_tag")


def equal_runs(raw: np.ndarray, length: int) -> np.ndarray:
    """A number for the run of ``length`` bytes at each place of each row of ``raw``, the same for equal runs.

    Rows have their anchor at one place, so equal runs begin at one place too and
    are cut into the same words of 16 bytes.  The suffix array over these words
    gives the order of all whole words in a run; a hash joins it with the few
    bytes before and after them.
    """
    rows, width = raw.shape
    raw = np.pad(raw, ((0, 0), (0, -width % _WORD)))
    halves = np.ascontiguousarray(raw).view(np.uint64).reshape(rows, -1, 2)
    words = mixed(halves[..., 0] * np.uint64(_FACTOR) + halves[..., 1])
    text = np.zeros((rows, words.shape[1] + 1), np.int64)  # a zero ends each row
    text[:, :-1] = np.unique(words, return_inverse=True)[1].reshape(words.shape) + 1
    text, whole = text.ravel(), (length - _WORD + 1) // _WORD
    order = suffix_array(text)
    order = order[order <= len(text) - whole]
    windows = np.lib.stride_tricks.sliding_window_view(text, whole)[order]
    kind = np.zeros(len(text), np.uint64)
    kind[order] = np.cumsum(np.concatenate(([True], (windows[1:] != windows[:-1]).any(axis=1)))[: len(order)])
    kind = kind.reshape(rows, -1)

    out = np.zeros((rows, width - length + 1), np.uint64)
    for at in range(out.shape[1]):
        first = -(-at // _WORD)
        before, after = first * _WORD, (first + whole) * _WORD
        ends = np.zeros((rows, 2 * _WORD), np.uint8)
        ends[:, : before - at] = raw[:, at:before]
        ends[:, before - at:length - whole * _WORD] = raw[:, after:at + length]
        code = kind[:, first] * np.uint64(_WORD) + np.uint64(at % _WORD)
        for part in ends.view(np.uint64).T:
            code = mixed(code) * np.uint64(_FACTOR) + part
        out[:, at] = mixed(code)
    return out


def _compare(length: int):
    """A grouped function: which runs around the anchors of a group stand in an earlier member."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["anchor", "doc_id", "tag", "pos"], na_position="last", kind="stable")
        raw = np.frombuffer(b"".join(pdf["bytes"]), np.uint8).reshape(len(pdf), -1)
        starts = np.arange(length - GRAM + 1)
        pads = np.cumsum(np.pad(raw == _PAD, ((0, 0), (1, 0))), axis=1)
        real = pads[:, length:] == pads[:, : len(starts)]
        real &= (starts >= pdf["low"].to_numpy()[:, None]) & (starts <= pdf["high"].to_numpy()[:, None])
        member, at = np.nonzero(real)
        doc = pdf.groupby(["doc_id", "tag"], dropna=False, sort=True).ngroup().to_numpy()[member]
        start = pdf["pos"].to_numpy()[member] - (length - GRAM) + at
        wide = int(start.max(initial=0)) + 2 * length
        place = doc * wide + start
        _, code = np.unique(equal_runs(raw, length)[member, at], return_inverse=True)
        first = np.full(int(code.max(initial=0)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, code, place)
        again = place > first[code]
        a, b = _merged(place[again], place[again] + length)
        of = np.zeros(int(doc.max(initial=0)) + 1, np.int64)
        of[doc] = member
        return pdf[["doc_id", "tag"]].iloc[of[a // wide]].assign(start=a % wide, until=b % wide)

    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one; strings may overlap and are judged on the texts as they came in.
    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the bytes
    that stay.  Null texts count as empty and null ids come last; rows that
    repeat id and text are one document and treated alike, rows that share only
    the id follow the hash of their texts; other columns are ignored; an empty
    table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("tag"), text.alias("text"))
    marks = materialize(_weighed(_marks(docs, length)).filter("until IS NOT NULL OR again OR edge"), "marks")
    before = length - GRAM
    runs = marks.filter("until IS NOT NULL OR again").select(
        "doc_id", "tag", F.when(F.col("until").isNull(), F.col("pos") - before).otherwise(F.col("pos")).alias("start"),
        F.coalesce("until", F.col("pos") + length).alias("until"))

    edges = marks.filter("until IS NULL AND NOT again").select("doc_id", "tag", "pos", "anchor", "members").distinct()
    near = _surroundings(docs, edges, length).withColumns({"low": F.lit(0), "high": F.lit(before)})
    near = materialize(near, "surroundings")
    small, large = near.filter(F.col("members") <= _MEMBERS), near.filter(F.col("members") > _MEMBERS)
    while not large.isEmpty():  # seven times at most for 100 bytes, as each time halves the places of a run
        near = materialize(_weighed(_halved(large, length)).filter("again OR edge"), "halves")
        runs = runs.unionByName(near.filter("again").select(
            "doc_id", "tag", (F.col("pos") - before + F.col("low")).alias("start"),
            (F.col("pos") - before + F.col("high") + length).alias("until")))
        near = near.filter("NOT again").drop("again", "edge")
        small = small.unionByName(near.filter(F.col("members") <= _MEMBERS))
        large = near.filter(F.col("members") > _MEMBERS)
    buckets = -(-small.count() // _MEMBERS) or 1
    kinds = "doc_id long, tag int, start int, until int"
    runs = runs.unionByName(small.groupBy(F.pmod("anchor", F.lit(buckets))).applyInPandas(_compare(length), kinds))
    runs = runs.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "until")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(start, 256).to_pylist():
                    raw, found = row["text"].encode(), row["runs"] or []
                    a, b = _merged(np.array([max(0, x["start"]) for x in found], np.int64),
                                   np.array([min(len(raw), x["until"]) for x in found], np.int64))
                    kept = b"".join(raw[s:e] for s, e in zip([0, *b.tolist()], [*a.tolist(), len(raw)]))
                    rows.append((row["doc_id"], len(raw), len(raw) - len(kept), len(a), hashlib.sha256(kept).hexdigest(), kept))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _met(docs, runs, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
