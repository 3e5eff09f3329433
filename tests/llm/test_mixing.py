"""Mix targets against a loop that fills sources step by step, and the words taken against the targets."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from factorylens.llm.mixing import mix, source_targets
from tests.llm.conftest import ODD_TEXTS


def targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in names if s not in full)
        got = {s: most * sizes[s] if s in full else left * weight[s] / share for s in names}
        over = {s for s in names if got[s] > most * sizes[s] + 1e-9}
        if not over:
            return got
        full |= over


def check(rows, want):
    taken, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    for s, t in want.items():
        assert abs(taken[s] - t) <= longest[s], s


def test_odd_documents(spark, odd_docs):
    sizes = defaultdict(int)
    for _, t, s in ODD_TEXTS:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    rows = mix(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    taken = {r.source: r.target for r in rows}
    want = targets(sizes)
    assert all(abs(taken[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)
    assert mix(odd_docs.limit(0)).count() == 0


def test_taken_words_come_near_the_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.repeat(F.lit("w "), (1 + F.pmod(F.xxhash64("id"), F.lit(40))).cast("int")).alias("text"))
    rows = mix(docs).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
    check(rows, targets(sizes))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix(docs.repartition(5)).collect()))
    whole = mix(docs.withColumn("copies", F.lit("own")), times="times")
    assert whole.columns == [*docs.columns, "copies", "times"]
    assert {(r.doc_id, r.times) for r in whole.collect()} == {(r.doc_id, r.copies) for r in rows}


def test_tied_sources_share_everything(spark):
    """Sources that reach their limits together, by equal sizes or by sizes in proportion to their weights."""
    for sizes in ({"a": 100, "b": 200, "c": 300}, {k: 100 for k in "abcdef"}, {"a": 50, "b": 50, "c": 1, None: 1}, {"a": 5, "b": 0, None: 0}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
        want = targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-9 * max(1, want[s]) and got[s] >= 0 for s in sizes), (sizes, got, want)
        assert abs(sum(got.values()) - sum(sizes.values())) < 1e-6
