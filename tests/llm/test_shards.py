"""Balance, togetherness and numbering of shards."""

from collections import defaultdict

import numpy as np

from factorylens.llm import shards
from factorylens.llm.shards import differencing, shard_by_bytes
from tests.llm.conftest import ODD_TEXTS


def spread(sizes, part, k):
    sums = np.bincount(part, sizes, k)
    return sums.max() - sums.min()


def test_differencing_evens_out_better_than_greedy():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 10_000, 2000)
    greedy, sums = np.zeros(len(sizes), int), np.zeros(8, int)
    for i in np.argsort(-sizes):
        greedy[i] = sums.argmin()
        sums[greedy[i]] += sizes[i]
    assert spread(sizes, differencing(sizes, 8), 8) <= max(1, spread(sizes, greedy, 8))
    assert sorted(differencing(np.array([8, 7, 6, 5, 4]), 5).tolist()) == [0, 1, 2, 3, 4]
    assert len(differencing(np.array([], int), 3)) == 0


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark, odd_docs):
    rows = shard_by_bytes(odd_docs, 4).collect()
    assert sorted(r.size for r in rows) == sorted(len((t or "").encode()) + 16 for _, t, _ in ODD_TEXTS)
    where, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        where[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(odd_docs.limit(0), 4).count() == 0


def test_bundles_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(shards, "_ITEMS", 100)
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat(char(65 + id % 26), cast(10 + id % 997 AS int)) || id AS text")
    rows = shard_by_bytes(docs, 7).collect()
    sums = np.bincount([r.shard for r in rows], [r.size for r in rows], 7)
    assert len(rows) == 3000 and sums.max() - sums.min() < 0.01 * sums.mean()
