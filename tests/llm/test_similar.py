"""Near-duplicate groups against all pairs."""

import random
import re

import numpy as np
import pytest

from factorylens.llm import similar
from factorylens.llm.similar import CountTree, similar_groups
from tests.llm.conftest import ODD_TEXTS


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d)) if d is not None else None
    return sorted((str(d), len(s), str(least[find(i)])) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def edited(words, rate, rng):
    return [rng.choice("abcdefgh") * 3 if rng.random() < rate else w for w in words]


@pytest.mark.parametrize("members", [512, 20])
def test_groups_match_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(similar, "_MEMBERS", members)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=4))
    passage = [word() for _ in range(60)]
    rows = [(i, t) for i, t, _ in ODD_TEXTS]
    for family in range(12):
        words = [word() for _ in range(rng.randint(5, 200))]
        if family % 3 == 0:
            words = words[:70] + passage  # a passage many documents share
        for _ in range(rng.randint(1, 14)):
            rows.append((len(rows) + 100, " ".join(edited(words, rng.choice([0, 0.005, 0.02, 0.04]), rng))))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, node string")
    got = [(str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_groups(df.repartition(4)).collect()]
    assert sorted(got) == brute(rows)


def test_no_documents(spark, odd_docs):
    assert similar_groups(odd_docs.limit(0)).count() == 0


def test_tree_passes_over_no_similar_pair():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 6, (900, 8)) * rng.integers(1, 4, (900, 1))
    sizes = points.sum(axis=1)
    a, b = CountTree(points, sizes).search(points[:50], sizes[:50], 80)
    bound = np.minimum(points[:50, None], points[None]).sum(axis=2)
    want = np.argwhere(180 * bound >= 80 * (sizes[:50, None] + sizes[None]))
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, want.tolist()))


def test_number_of_jobs_does_not_grow_with_partitions(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{i}" for i in range(100 + k))) for k in range(3)], "doc_id long, text string")
    nodes = similar._sets(docs, None, 80).select("node", "doc_id")
    (a, _), (b, _), _ = nodes.orderBy("doc_id").collect()
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    spark.sparkContext.setJobGroup("verify", "compare two texts")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = similar._verified(spark.createDataFrame([(a, b)], "a long, b long"), docs, nodes, 80).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [tuple(r) for r in links] == [(a, b)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("verify")) < 40
