"""Operators against worked examples and brute-force loops on small built rows, odd rows included."""

import random

from pyspark.sql import functions as F

from factorylens.operators.allocation import allocate_largest_remainder, allocate_oldest_first
from factorylens.operators.latest import latest_by_key
from factorylens.operators.prefix import ordered_prefix_sum
from factorylens.operators.ranking import dense_rank_desc
from factorylens.operators.stock import rollforward_lost_sales


def _alloc(spark, total, weights):
    rows = [("g", total, w, i) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "g string, t long, w long, k long")
    out = allocate_largest_remainder(df, ["g"], "t", "w", ["k"], "a").orderBy("k").collect()
    return [r["a"] for r in out]


def test_largest_remainder_worked_examples(spark):
    assert _alloc(spark, 520, [115, 95, 75, 55]) == [176, 145, 115, 84]
    assert _alloc(spark, 1850, [115, 95, 75, 55]) == [626, 517, 408, 299]
    assert _alloc(spark, 300, [127, 75, 1, 1]) == [187, 110, 2, 1]


def test_largest_remainder_sign_zero_and_no_weight(spark):
    assert _alloc(spark, -520, [115, 95, 75, 55]) == [-176, -145, -115, -84]
    assert _alloc(spark, 0, [3, 1]) == [0, 0]
    assert _alloc(spark, 10, [0, 0]) == [None, None]


def _brute_lr(total, weights):
    w_sum = sum(weights)
    floors = [abs(total) * w // w_sum for w in weights]
    rems = [abs(total) * w % w_sum for w in weights]
    spare = abs(total) - sum(floors)
    order = sorted(range(len(weights)), key=lambda i: (-rems[i], i))
    out = floors[:]
    for i in order[:spare]:
        out[i] += 1
    return [-v if total < 0 else v for v in out]


def test_largest_remainder_matches_loop_on_random_groups(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(12):
        n = rng.randint(1, 9)
        total = rng.randint(-500, 5000)
        weights = [rng.randint(1, 40) for _ in range(n)]
        for i, w in enumerate(weights):
            rows.append((f"g{g}" if g else None, total, w, i))
        expected[f"g{g}" if g else None] = _brute_lr(total, weights)
    df = spark.createDataFrame(rows, "g string, t long, w long, k long")
    out = allocate_largest_remainder(df, ["g"], "t", "w", ["k"], "a").collect()
    got = {}
    for r in sorted(out, key=lambda r: r["k"]):
        got.setdefault(r["g"], []).append(r["a"])
    assert got == expected


def test_prefix_sum_sliced_path_matches_loop_on_skewed_group(spark):
    rng = random.Random(3)
    # One group holds most rows, as a hot key would.
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", "b", None]), i, rng.randint(-5, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = ordered_prefix_sum(df, ["g"], ["o"], "v", "p", slices=5).collect()
    running, expected = {}, {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        expected[o] = running.get(g, 0)
        running[g] = running.get(g, 0) + v
    assert {r["o"]: r["p"] for r in out} == expected


def test_rollforward_matches_loop_and_worked_example(spark):
    rows = [("p", 1, 78, 353, 315), ("p", 2, None, 336, 336), ("p", 3, None, 404, 469)]
    rng = random.Random(5)
    for m in range(1, 25):
        rows.append(("q", m, 5 if m == 1 else None, rng.randint(0, 30), rng.randint(0, 40)))
    df = spark.createDataFrame(rows, "k string, m int, o long, r long, d long")
    out = {(r["k"], r["m"]): r for r in rollforward_lost_sales(df, ["k"], "m", "o", "r", "d").collect()}
    assert [out[("p", m)]["ending_qty"] for m in (1, 2, 3)] == [116, 116, 51]
    stock = 5
    for m in range(1, 25):
        _, _, _, r, d = rows[2 + m]
        shipped = min(d, stock + r)
        row = out[("q", m)]
        assert (row["beginning_qty"], row["shipped_qty"], row["stockout_qty"]) == (stock, shipped, d - shipped)
        stock = stock + r - shipped
        assert row["ending_qty"] == stock >= 0


def test_oldest_first_matches_loop(spark):
    rows = [("p", "2021-01-0%d" % (1 + i % 5), f"o{i:03d}", 1 + (i * 7) % 9, 40) for i in range(20)]
    rows += [("x", "2021-01-01", "z1", 5, None)]
    df = spark.createDataFrame(rows, "k string, d string, id string, q long, s long")
    out = {r["id"]: r["a"] for r in allocate_oldest_first(df, ["k"], ["d", "id"], "q", "s", "a").collect()}
    left = 40
    for k, d, i, q, s in sorted(rows[:-1], key=lambda r: (r[1], r[2])):
        give = max(0, min(q, left))
        assert out[i] == give
        left -= q
    assert out["z1"] == 0


def test_latest_by_key_keeps_newest_and_collapses_copies(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only"), ("a", 2, "mid")]
    df = spark.createDataFrame(rows, "k string, ts long, v string")
    out = sorted(tuple(r) for r in latest_by_key(df, ["k"], "ts").collect())
    assert out == [("a", 3, "new"), ("b", 2, "only")]
    twice = latest_by_key(df.unionByName(df), ["k"], "ts").collect()
    assert sorted(tuple(r) for r in twice) == out


def test_dense_rank_desc(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 5.0), (4, None), (5, 1.0)], "k long, v double")
    out = {r["k"]: r["r"] for r in dense_rank_desc(df, "v", "r").collect()}
    assert out == {1: 2, 2: 1, 3: 2, 4: None, 5: 3}


def test_prefix_sum_null_values_count_as_zero(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 2, 4), ("g", 3, None)], "g string, o long, v long")
    out = {r["o"]: r["p"] for r in ordered_prefix_sum(df, ["g"], ["o"], F.col("v"), "p", inclusive=True).collect()}
    assert out == {1: 0, 2: 4, 3: 4}


def test_order_report_positions(spark):
    from factorylens.operators.ordering import order_report

    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", None)], "k string, v double")
    out = {r["k"]: r["position"] for r in order_report(df, [F.col("v").desc_nulls_last(), "k"]).collect()}
    assert out == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_largest_remainder_gives_spare_units_to_the_largest_remainders(spark):
    rows = [("g", 997, 1 + (i * 37) % 23, i) for i in range(40)] + [("h", -55, 3, 0), ("h", -55, 3, 1)]
    df = spark.createDataFrame(rows, "g string, t long, w long, k long")
    want = []
    for g, total in (("g", 997), ("h", -55)):
        part = [(w, k) for x, _, w, k in rows if x == g]
        weight = sum(w for w, _ in part)
        spare = abs(total) - sum(abs(total) * w // weight for w, _ in part)
        first = sorted(part, key=lambda x: (-(abs(total) * x[0] % weight), x[1]))[:spare]
        want += [(g, k, (1 if total > 0 else -1) * (abs(total) * w // weight + ((w, k) in first))) for w, k in part]
    got = allocate_largest_remainder(df, ["g"], "t", "w", ["k"], "a").select("g", "k", "a").collect()
    assert sorted(map(tuple, got)) == sorted(want)
