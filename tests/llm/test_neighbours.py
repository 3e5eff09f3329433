"""Trees against all distances."""

import numpy as np
import pytest

from factorylens.llm.neighbours import nearest


def brute(rows, every, k):
    good = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for i, v in good:
        if i % every == 0:
            near = sorted((float(np.sqrt(((np.array(v) - np.array(w)) ** 2).sum())), j) for j, w in good if j != i and len(w) == len(v))
            out[i] = near[:k]
    return out


def made(n=700, dim=6, seed=5):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=dim).round(1).tolist()) for i in range(n)]
    odd = [(n, None), (n + 1, [0.0] * dim), (n + 2, [None] + [1.0] * (dim - 1)), (n + 3, [float("nan")] * dim),
           (n + 4, [float("inf")] * dim), (n + 5, []), (None, [1.0] * dim), rows[0], rows[1], (5000, [1.0, 2.0]), (5010, [2.0, 2.0])]
    return rows + [(n + 10 + i, rows[7][1]) for i in range(60)] + odd


@pytest.mark.parametrize("shard_rows", [100, 8192])
def test_factor_one_finds_the_nearest(spark, shard_rows):
    rows = made()
    df = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, embedding array<float>, shard int, block int")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = {}
    for r in nearest(df, every=10, k=5, shard_rows=shard_rows, query_rows=40).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    want = brute(rows, 10, 5)
    assert {i: [j for _, j in n] for i, n in got.items()} == {i: [j for _, j in n] for i, n in want.items() if n}
    assert all(np.allclose([s for s, _ in got[i]], [s for s, _ in want[i]], rtol=1e-12) for i in got)


def test_larger_factors_keep_most(spark):
    df = spark.createDataFrame(made(1500, 8), "vec_id long, embedding array<double>")
    pairs = lambda f: {(r.query_id, r.vec_id) for r in nearest(df, every=10, factor=f).collect()}
    exact = pairs(1.0)
    assert len(exact & pairs(1.3)) >= 0.9 * len(exact)
    assert nearest(df.limit(0)).count() == 0
