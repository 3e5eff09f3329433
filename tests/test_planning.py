"""Planning and approximate statistics against worked examples and brute force."""

import pandas as pd
from pyspark.sql import functions as F

from factorylens.plans import lines, planning
from factorylens.plans.model import Model


def _plant(rows):
    return pd.DataFrame(rows, columns=["product_key", "plant_code", "date_key", "demand", "capacity", "target"])


def test_replenishment_worked_examples_in_memory():
    # Capacity 250, four products, nothing needed: even split, remainder to the last product.
    out = planning.plan_plant_months(_plant([(k, "P", 202101, 0, 250, 0) for k in (1, 2, 3, 4)]))
    assert out.sort_values("product_key")["allocated_capacity"].tolist() == [62, 62, 62, 64]
    # Needs 65, 65, 0, 0: largest remainder on need + 1, output capped by need.
    out = planning.plan_plant_months(
        _plant([(1, "P", 202101, 65, 250, 0), (2, "P", 202101, 65, 250, 0), (3, "P", 202101, 0, 250, 0), (4, "P", 202101, 0, 250, 0)])
    )
    out = out.sort_values("product_key")
    assert out["allocated_capacity"].tolist() == [123, 123, 2, 2]
    assert out["output_qty"].tolist() == [65, 65, 0, 0]


def _plan_by_hand(rows):
    """The same plan with plain integers, one product after the other."""
    stock, out = {}, []
    for plant in sorted({r[1] for r in rows}):
        for mk in sorted({r[2] for r in rows}):
            part = sorted(r for r in rows if r[1] == plant and r[2] == mk)
            need = {r[0]: max(0, r[3] + r[5] - stock.get(r[0], 0)) for r in part}
            cap, n = part[0][4], len(part)
            if max(need.values()) > 0:
                total = sum(v + 1 for v in need.values())
                alloc = {k: cap * (v + 1) // total for k, v in need.items()}
                spare = cap - sum(alloc.values())
                for k in sorted(need, key=lambda k: (-(cap * (need[k] + 1) % total), k))[:spare]:
                    alloc[k] += 1
            else:
                alloc = {r[0]: cap // n + (cap % n if r is part[-1] else 0) for r in part}
            for k, _, _, demand, _, _ in part:
                made = min(need[k], alloc[k])
                shipped = min(demand, stock.get(k, 0) + made)
                stock[k] = stock.get(k, 0) + made - shipped
                out.append((plant, k, mk, need[k], alloc[k], made, shipped, stock[k]))
    return sorted(out)


def test_replenishment_plan_matches_plan_by_hand():
    rows = []
    for i, mk in enumerate([202101, 202102, 202103, 202104]):
        for k in (1, 2, 3):
            rows.append((k, "P", mk, (k * 7 + i * 5) % 40, 60 if i != 2 else 0, 10 * k))
        rows.append((9, "Q", mk, 5 + i, 8, 3))
    got = pd.concat([planning.plan_plant_months(g) for _, g in _plant(rows).groupby("plant_code")])
    cols = ["plant_code", "product_key", "date_key", "need_qty", "allocated_capacity", "output_qty", "shipped_qty", "ending_qty"]
    assert sorted(got[cols].itertuples(index=False, name=None)) == _plan_by_hand(rows)


def test_quantiles_within_rank_error(spark, small_dir):
    m = Model(spark, small_dir)
    got = {r["channel_key"]: r for r in lines.approx_delivery_days_quantiles(m).collect()}
    days = m.sales.filter(F.col("delivery_days").isNotNull()).select("channel_key", "delivery_days").toPandas()
    for ch, grp in days.groupby("channel_key"):
        vals, n = grp["delivery_days"].tolist(), len(grp)
        assert got[ch]["shipped_lines"] == n
        for q, col in [(0.5, "p50_days"), (0.9, "p90_days")]:
            v = got[ch][col]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_distinct_products_within_relative_error(spark, small_dir):
    m = Model(spark, small_dir)
    got = {r["order_date_key"]: r for r in lines.approx_distinct_skus_by_month(m).collect()}
    exact = m.sales.groupBy("order_date_key").agg(F.count_distinct("product_key").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        assert got[r["order_date_key"]]["line_count"] == r["n"]
        assert abs(got[r["order_date_key"]]["distinct_skus_estimate"] - r["d"]) <= 0.05 * r["d"]


def test_base_scenario_worked_example(spark):
    from factorylens.plans.scenarios import PRESET_SCENARIOS, project_baseline

    base = spark.createDataFrame(
        [(7_350_000.0, 2672, 0.2682, 1_971_168.25, 980.0, 353_274.0)],
        "net_sales double, ordered_qty long, gross_margin double, gross_profit double, monthly_capacity double, closing_cash double",
    )
    scen = spark.createDataFrame(PRESET_SCENARIOS, "scenario string, volume_growth double, price_change double, unit_cost_change double")
    row = {r["scenario"]: r for r in project_baseline(base, scen).collect()}["Base"]
    assert round(row["sales"]) == 8_085_000
    assert round(row["margin"], 4) == 0.2755
    assert round(row["monthly_demand"]) == 980
    assert row["monthly_capacity"] == 1100
    assert round(row["closing_cash"]) == 447_969
    assert (row["sales_verdict"], row["margin_verdict"], row["demand_verdict"], row["cash_verdict"]) == (
        "growth", "improved", "covered", "above_floor",
    )


def test_replenishment_plan_on_tables(spark, small_dir):
    m = Model(spark, small_dir, months=6)
    inputs = [(r.product_key, r.plant_code, r.date_key, r.demand, r.capacity, r.target) for r in planning.replenishment_inputs(m).collect()]
    plan = sorted(tuple(r) for r in planning.replenishment_plan(m).collect())
    assert plan == _plan_by_hand(inputs) and len(plan) == m.products.count() * 6
