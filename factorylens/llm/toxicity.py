"""Toxicity scores for texts whose words may be disguised.

A disguised word is read through a noisy channel: each sign may stand for the
letters it looks like, letters may be repeated, and single letters may be spaced
out.  A letter model of the whole corpus finds the few likeliest readings (Viterbi
with a beam).  A disguised word is then scored by its most telling reading, by
word beginnings that labelled texts show to be signs of toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nlargest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.llm.tokens import text_slices
from factorylens.session import materialize

# The letters a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
              "|": "il", "+": "t", "(": "c", "*": "aeiou"}
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Letters of other kinds share one class, all else ends a word.
_OTHER = len(_LETTERS) + 1
_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_DISGUISED = r"[\pL].*[0-9@$!|+(*]|[0-9@$!|+(*].*[\pL]|\pL[._*-]\pL[._*-]\pL|" + "|".join(c * 3 for c in _LETTERS)
# Beginnings of words that may carry meaning; the whole word counts as well.
_PREFIXES = range(3, 9)
_MIN_EVIDENCE = 12.0
# Letters that the model looks back, and readings it follows while it reads a word.
_BEFORE = 4
_FOLLOWED = 12
# Text whose letters are counted at once; only bounds memory, of which each letter takes many times its size.
_COUNTED_BYTES = 1 << 20
# Readings kept of one word, and how much less likely (as a logarithm) than the best they may be.
_READINGS = 5
_WITHIN = 5.0
# Running hash of a reading.
_BASE, _PRIME = 1_000_003, (1 << 127) - 1


def _class_of(c: str) -> int:
    return _LETTERS.find(c) + 1 or (_OTHER if c.isalpha() else 0)


class LetterModel(NamedTuple):
    """Log probability of each letter after those before it in its word."""

    row: np.ndarray  # the row of ``table`` for each run of letters before
    table: np.ndarray


def letter_model(docs: DataFrame) -> LetterModel:
    """Count every run of letters in all texts; runs never seen count as their last letters do."""
    table = np.array([_OTHER if b > 127 else _class_of(chr(b).lower()) for b in range(256)], np.int32)
    size = _OTHER + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size ** (_BEFORE + 1), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), _COUNTED_BYTES):
                found = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))).flatten().value_counts()
                words, times = found.field(0), found.field(1).to_numpy()
                raw = np.frombuffer("".join(w + " " for w in words.to_pylist()).encode(), np.uint8)
                times = np.repeat(times, pc.binary_length(words).to_numpy() + 1)
                first = raw & 0xC0 != 0x80  # one byte of each character
                raw, times = table[raw[first]], times[first]
                runs, inside = raw.copy(), np.ones(len(raw), bool)
                for k in range(1, _BEFORE + 1):
                    before = np.concatenate((np.zeros(k, np.int32), raw))[:len(raw)]
                    inside &= before > 0
                    runs += np.where(inside, before, 0) * size ** k
                np.add.at(counts, runs, times)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["run", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size ** (_BEFORE + 1), np.float32)
    counts[found["run"].to_numpy()] = found["n"].to_numpy()
    likely = np.full((1, size), 1 / size, np.float32)
    for k in range(_BEFORE + 1):  # each length leans on the next shorter one, the more so the more letters may follow
        shorter, seen = likely, counts.reshape(-1, size ** k, size).sum(axis=0)
        kinds = np.maximum((seen > 0).sum(axis=1, keepdims=True), 1).astype(np.float32)
        likely = (seen + kinds * np.tile(shorter, (len(seen) // len(shorter), 1))) / (seen.sum(axis=1, keepdims=True) + kinds)
    known = seen.any(axis=1)
    row = np.where(known, np.cumsum(known) - 1, known.sum() + np.arange(len(known)) % len(shorter))
    return LetterModel(row.astype(np.int32), np.log(np.concatenate((likely[known], shorter))))


def readings(word: str, model: LetterModel) -> list[str]:
    """The likeliest plain readings of a lower-case word, best first."""
    if len(word) > 4 and all(c in "._*-" for c in word[1::2]):
        spaced = _readings(word[::2], model)
        # Stars may part the letters or hide some.
        return [t for _, t in nlargest(_READINGS, spaced + _readings(word, model))] if "*" in word[1::2] else [t for _, t in spaced]
    return [t for _, t in _readings(word, model)]


def _spelled(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def _readings(word: str, model: LetterModel) -> list[tuple[float, str]]:
    size, row, table = _OTHER + 1, model.row, model.table
    # Readings are known by a running hash and point back letter by letter, so a step costs the same in words of any length.
    best = {0: (0.0, 0, None)}
    for i, c in enumerate(word):
        options = [(x, _class_of(x), x != c) for x in (c if c.isalpha() else LOOKALIKES.get(c, ""))]
        # No letter at all, or one drawn out.
        skip = not options or i > 0 and c == word[i - 1] and c * 3 in word[max(0, i - 2):i + 3]
        reached = {text: (score - 1, before, path) for text, (score, before, path) in best.items()} if skip else {}
        for text, (score, before, path) in best.items():
            after = table[row[before]]
            for letter, to, changed in options:
                longer, value = (text * _BASE + ord(letter)) % _PRIME, score + float(after[to]) - changed
                if longer not in reached or value > reached[longer][0]:
                    reached[longer] = value, (before * size + to) % len(row), (path, letter)
        if len(reached) > _FOLLOWED:
            reached = dict(nlargest(_FOLLOWED, reached.items(), key=lambda r: r[1][0]))
        best = reached
    ends = nlargest(_READINGS, ((score + float(table[row[before], 0]), _spelled(path)) for score, before, path in best.values()))
    return [e for e in ends if e[0] > ends[0][0] - _WITHIN]


def restored(word: str, model: LetterModel) -> str:
    """The likeliest plain reading of a lower-case word."""
    return readings(word, model)[0]


def _words(texts: pa.Array, model: LetterModel) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Readings, the written word each belongs to, and the distinct pairs of written word and text."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    clean = pc.utf8_trim(coded.dictionary, _SIGNS)
    odd = pc.match_substring_regex(coded.dictionary, _DISGUISED)
    code, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    spaced, runs = _spaced(coded.dictionary, code, doc)
    read = [readings(w.strip(".,;:?\"'"), model) for w in coded.dictionary.filter(odd).to_pylist()]
    read += [readings(w, model) for w in spaced]
    # A disguised word counts both as it stands and as it reads.
    written = np.concatenate((np.flatnonzero(odd.to_numpy(zero_copy_only=False)), len(clean) + np.arange(len(spaced))))
    of = np.concatenate((np.arange(len(clean)), np.repeat(written, [len(r) for r in read]))).astype(np.int64)
    order = np.argsort(of, kind="stable")
    all_words = pa.concat_arrays([clean, pa.array([w for r in read for w in r], pa.string())]).take(pa.array(order))
    count = max(len(clean) + len(spaced), 1)
    pairs = np.unique(np.concatenate((doc * count + code, runs * count + len(clean) + np.arange(len(spaced)))))
    return all_words, of[order], pairs % count, pairs // count


def _each_reading(of: np.ndarray, code: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of reading and text from pairs of written word and text."""
    first, last = np.searchsorted(of, code), np.searchsorted(of, code, side="right")
    n = last - first
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(doc, n)


def _spaced(words: pa.Array, code: np.ndarray, doc: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Runs of three or more single letters, joined, and the texts that hold them."""
    single = pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)[code] if len(code) else np.zeros(0, bool)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
    letters = words.to_pylist() if len(edge) else []
    out, at = [], []
    long = np.flatnonzero(edge[1::2] - edge[::2] > 2)
    for a, b in zip(edge[::2][long].tolist(), edge[1::2][long].tolist()):
        for part in np.split(np.arange(a, b), np.flatnonzero(np.diff(doc[a:b])) + 1):
            if len(part) > 2:
                out.append("".join(letters[c] for c in code[part]))
                at.append(doc[part[0]])
    return out, np.array(at, np.int64)


def _features(words: pa.Array) -> Iterator[pa.Array]:
    """The beginnings of each word, null where it is no longer than that, and the word itself, marked by a blank."""
    length = pc.utf8_length(words)
    for k in _PREFIXES:
        yield pc.if_else(pc.greater(length, k), pc.utf8_slice_codeunits(words, 0, k), pa.scalar(None, pa.string()))
    yield pc.if_else(pc.greater(length, 1), pc.binary_join_element_wise(words, " ", ""), pa.scalar(None, pa.string()))


def by_family(labelled: DataFrame) -> DataFrame:
    """Distinct labelled texts with their family and how many texts of the same label it has (``members``).

    Copies of one text prove nothing new, so all that is learned counts families.
    A family shares its smallest hash of three neighbouring words, as near copies mostly do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            family = np.full(batch.num_rows, np.iinfo(np.int64).max)
            for start, texts in text_slices(batch.column(0)):
                words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
                coded = words.flatten().dictionary_encode()
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
                # Two blanks before each text, so that short ones have neighbours too.
                first = words.offsets.to_numpy() - words.offsets[0].as_py()
                at = np.insert(hashes[coded.indices.to_numpy()], np.repeat(first[:-1], 2), 0)
                doc = np.repeat(np.arange(start, start + len(texts)), np.diff(first) + 2)
                mixed = (at[:-2] * np.uint64(0x9E3779B97F4A7C15) + at[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + at[2:]
                mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                inside = doc[2:] == doc[:-2]
                np.minimum.at(family, doc[2:][inside], mixed.view(np.int64)[inside])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(family)], ["text", "toxic", "family"])

    texts = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).distinct()
    texts = materialize(texts.mapInArrow(run, "text string, toxic int, family long"), "families")
    return texts.join(F.broadcast(texts.groupBy("toxic", "family").agg(F.count("*").alias("members"))), ["toxic", "family"]).select(
        "text", "toxic", "family", "members")


def learn(labelled: DataFrame, model: LetterModel, most: int = 50_000) -> dict[str, float]:
    """Word beginnings that tell toxic texts, with the logarithm of how much likelier they are there.

    ``labelled`` comes from ``by_family``; a family holds a beginning if any of
    its texts does.  Beginnings stay whose evidence could not arise by chance
    among all those tried; the ``most`` telling are kept.
    """
    totals = dict(labelled.select((F.col("toxic") == 1).alias("bad"), "family").distinct().groupBy("bad").count().collect())
    if len(totals) < 2:
        return {}
    share = totals[True] / (totals[True] + totals[False])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, family, members = (c.to_numpy() for c in batch.columns[1:])
            for start, texts in text_slices(batch.column(0)):
                words, of, code, doc = _words(texts, model)
                code, doc = _each_reading(of, code, doc)
                part = slice(start, start + len(texts))
                bad, group, alone = toxic[part] == 1, family[part], members[part] == 1
                for found in _features(words):
                    coded = found.dictionary_encode()
                    at = coded.indices.fill_null(-1).to_numpy()[code]
                    pairs = np.unique(doc[at >= 0] * len(words) + at[at >= 0])
                    d, f = pairs // len(words), pairs % len(words)
                    # Families of one text are counted here, the others by Spark.
                    for label in (True, False):
                        mine = bad[d] == label
                        counts = np.bincount(f[mine & alone[d]], minlength=len(coded.dictionary))
                        some, rest = np.flatnonzero(counts), mine & ~alone[d]
                        n = len(some) + rest.sum()
                        yield pa.RecordBatch.from_arrays(
                            [coded.dictionary.take(pa.array(np.concatenate((some, f[rest])))), pa.array(np.full(n, label)),
                             pa.array(np.concatenate((np.zeros(len(some), np.int64), group[d[rest]])), mask=np.arange(n) < len(some)),
                             pa.array(np.concatenate((counts[some], np.ones(rest.sum(), np.int64))))], ["feature", "toxic", "family", "n"])

    rows = labelled.mapInArrow(run, "feature string, toxic boolean, family long, n long")
    families = rows.groupBy("feature", "toxic", "family").agg(F.when(F.col("family").isNull(), F.sum("n")).otherwise(1).alias("n"))
    sums = families.groupBy("feature").agg(*[F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(name)
                                             for kind, name in ((F.col("toxic"), "bad"), (~F.col("toxic"), "fine"))])
    rate = F.col("bad") / (F.col("bad") + F.col("fine"))
    strength = F.col("bad") * F.log(rate / share) + F.when(F.col("fine") > 0, F.col("fine") * F.log((1 - rate) / (1 - share))).otherwise(0)
    weight = F.log((F.col("bad") + 0.5) / totals[True]) - F.log((F.col("fine") + 0.5) / totals[False])
    told = sums.filter("bad > 1").withColumn("weight", weight).withColumn("evidence", strength).filter(
        (rate > share) & (F.col("evidence") >= _MIN_EVIDENCE)).orderBy(F.desc("evidence"), "feature").limit(most)
    return {r.feature: r.weight for r in told.select("feature", "weight").collect()}


def evidence(texts: pa.Array, model: LetterModel, weights: dict[str, float]) -> np.ndarray:
    """The weights of each text's distinct words, summed; a word counts by the most telling beginning of its readings."""
    total = np.zeros(len(texts))
    features, value = pa.array(list(weights), pa.string()), np.array([*weights.values(), 0.0])
    for start, part in text_slices(texts) if weights else ():
        words, of, code, doc = _words(part, model)
        if not len(words):
            continue
        weight = np.maximum.reduce([value[pc.index_in(f, features).fill_null(len(weights)).to_numpy()] for f in _features(words)])
        most = np.zeros(of[-1] + 1)
        np.maximum.at(most, of, weight)
        np.add.at(total, start + doc, most[code])
    return total


def calibrated(total: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn summed evidence into a probability: logistic regression with a slight pull to 0.

    Each text counts by its ``share`` of a family.
    """
    x = np.stack((total, np.ones(len(total))), axis=1)
    at = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (share * (toxic - p)) - 0.1 * at)
        at += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000):
    """Learn from labelled texts; returns a function from a text column to its score column.

    The letter model comes from all of ``docs``.  ``labels`` (``doc_id``,
    ``toxic``) are learned from, except those that ``held_out`` sets aside.  At
    most about ``fit_rows`` labelled rows are read, chosen by a hash of the id.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    known = materialize(known, "labels")
    keep = min(1.0, fit_rows / (known.count() or 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(keep * (1 << 20)))
    model = letter_model(docs)
    # At most about ``fit_rows`` small rows.
    texts = materialize(by_family(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "labelled-texts")
    weights = learn(texts, model)

    @F.arrow_udf("double")
    def total(column: pa.Array) -> pa.Array:
        return pa.array(evidence(column, model, weights))

    seen = texts.select(total(F.col("text").cast("string")).alias("total"), F.col("toxic").cast("double"), (1 / F.col("members")).alias("share")).toPandas()
    slope, offset = calibrated(*(seen[c].to_numpy() for c in ("total", "toxic", "share")))
    return lambda text: 1 / (1 + F.exp(-(total(text.cast("string")) * slope + offset)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: the CRC-32 of its id is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Score every text from 0 to 1; higher is likelier toxic.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``score``,
    ``predicted``.  Nothing but the text enters a score.  Null and empty texts
    have no evidence against them; a null id is not held out; an id labelled
    twice counts by its higher label; without labels of both kinds all texts
    score alike; an empty table gives no rows.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), fit(docs, labels, fit_rows)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
