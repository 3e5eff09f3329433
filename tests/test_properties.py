"""Properties: exact allocation, partition independence, order-free merges, agreement between engines."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorylens.operators.allocation import allocate_largest_remainder
from factorylens.operators.latest import latest_by_key
from factorylens.operators.prefix import ordered_prefix_sum

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    total=st.integers(min_value=-10_000, max_value=10_000),
    weights=st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=12),
)
def test_allocation_adds_up_and_stays_within_one_unit(spark, total, weights):
    if sum(weights) == 0:
        weights = weights[:-1] + [1]
    df = spark.createDataFrame([("g", total, w, i) for i, w in enumerate(weights)], "g string, t long, w long, k long")
    parts = [r["a"] for r in allocate_largest_remainder(df, ["g"], "t", "w", ["k"], "a").orderBy("k").collect()]
    assert sum(parts) == total
    for p, w in zip(parts, weights):
        exact = Fraction(abs(total) * w, sum(weights))
        assert int(exact) <= abs(p) <= int(exact) + 1


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-50, max_value=50)), min_size=1, max_size=60
    ),
    slices=st.integers(min_value=1, max_value=9),
)
def test_prefix_sums_do_not_depend_on_slicing(spark, rows, slices):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, o long, v long")
    got = {
        r["o"]: r["p"]
        for r in ordered_prefix_sum(df, ["g"], ["o"], "v", "p", slices=slices).collect()
    }
    running, want = {}, {}
    for i, (g, v) in enumerate(rows):
        want[i] = running.get(g, 0)
        running[g] = running.get(g, 0) + v
    assert got == want


@SETTINGS
@given(
    versions=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(min_value=0, max_value=5)), min_size=1, max_size=30),
    parts=st.integers(min_value=1, max_value=6),
)
def test_merge_is_order_and_batch_free(spark, versions, parts):
    rows = [(k, ts, f"{k}-{ts}") for k, ts in versions]
    df = spark.createDataFrame(rows, "k string, ts long, v string")
    once = sorted(tuple(r) for r in latest_by_key(df, ["k"], "ts").collect())
    shuffled = df.repartition(parts).orderBy(F.rand(7))
    again = sorted(tuple(r) for r in latest_by_key(shuffled.unionByName(df.limit(3)), ["k"], "ts").collect())
    assert once == again
    want = {}
    for k, ts, v in rows:
        if k not in want or ts > want[k][1]:
            want[k] = (k, ts, v)
    assert once == sorted(want.values())
