"""What-if planning: a quarter's baseline and projected scenarios with verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY, ratio_half_up, sum_long, sum_money
from factorylens.operators.scalars import with_totals
from factorylens.plans.kpis import QUARTERLY_CASH_STATEMENT_SQL, quarterly_cash_flows
from factorylens.plans.model import PRODUCTION_FACT_SQL, SALES_FACT_SQL, Model, sql_half_up

# Preset scenarios: (name, volume growth g, price change p, unit-cost change c).
PRESET_SCENARIOS = [
    ("Base", 0.10, 0.0, -0.01),
    ("Growth", 0.25, -0.02, 0.01),
    ("Stress", -0.10, -0.04, 0.04),
]
# Capacity added per month, cash floor and the share of extra sales tied up in stock.
ADDED_CAPACITY = 120
CASH_FLOOR = 300_000
STOCK_INVESTMENT_RATE = 0.22


def scenario_baseline(m: Model, quarter_seq: int = 20, cash_floor: float = CASH_FLOOR) -> DataFrame:
    """Per product family (and a company row with a null family): the quarter's baseline figures."""
    fam = m.products.select("product_key", "product_family")
    lines = m.sales.filter(F.col("quarter_seq") == quarter_seq).join(fam, "product_key")
    prod = m.production.filter(F.col("quarter_seq") == quarter_seq).join(fam, "product_key")
    s_aggs = [
        sum_money("net_sales").alias("net_sales"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_money("gross_profit").alias("gross_profit"),
    ]
    p_aggs = [sum_long("capacity_allocated_units").alias("_capacity")]
    families = m.products.select("product_family").distinct()
    by_family = (
        families.join(lines.groupBy("product_family").agg(*s_aggs), "product_family", "left")
        .join(prod.groupBy("product_family").agg(*p_aggs), "product_family", "left")
        .withColumn("_company", F.lit(False))
    )
    company = (
        with_totals(lines.agg(*s_aggs), prod.agg(*p_aggs))
        .withColumn("product_family", F.lit(None).cast("string"))
        .withColumn("_company", F.lit(True))
    )
    x = by_family.unionByName(company)
    closing = quarterly_cash_flows(m).filter(F.col("quarter_seq") == quarter_seq).select(F.col("closing_cash").alias("_closing"))
    x = with_totals(x, closing)
    sales = F.coalesce(F.col("net_sales"), F.lit(0).cast(MONEY))
    cash = F.when(F.col("_company"), F.col("_closing")).cast(MONEY)
    return x.select(
        "product_family",
        sales.alias("net_sales"),
        F.coalesce(F.col("ordered_qty"), F.lit(0).cast("bigint")).alias("ordered_qty"),
        F.coalesce(ratio_half_up("gross_profit", "net_sales", 4), F.lit(0.0)).alias("gross_margin"),
        F.coalesce(F.col("gross_profit"), F.lit(0).cast(MONEY)).alias("gross_profit"),
        (F.coalesce(F.col("ordered_qty"), F.lit(0)).cast("double") / 3).alias("monthly_demand"),
        (F.coalesce(F.col("_capacity"), F.lit(0)).cast("double") / 3).alias("monthly_capacity"),
        cash.alias("closing_cash"),
        (cash - F.lit(cash_floor)).cast(MONEY).alias("headroom"),
    )


def scenario_table(m: Model, scenarios: Sequence[tuple[str, float, float, float]] = PRESET_SCENARIOS) -> DataFrame:
    """Scenario definitions as a small DataFrame."""
    return m.spark.createDataFrame(
        list(scenarios), "scenario string, volume_growth double, price_change double, unit_cost_change double"
    )


def project_scenarios(
    m: Model,
    scenarios: Sequence[tuple[str, float, float, float]] = PRESET_SCENARIOS,
    quarter_seq: int = 20,
    added_capacity: float = ADDED_CAPACITY,
    cash_floor: float = CASH_FLOOR,
    stock_rate: float = STOCK_INVESTMENT_RATE,
) -> DataFrame:
    """Apply each scenario to the company baseline; projected values with verdicts."""
    base = scenario_baseline(m, quarter_seq, cash_floor).filter(F.col("product_family").isNull())
    return project_baseline(base, scenario_table(m, scenarios), added_capacity, cash_floor, stock_rate)


def project_baseline(
    baseline: DataFrame,
    scenarios: DataFrame,
    added_capacity: float = ADDED_CAPACITY,
    cash_floor: float = CASH_FLOOR,
    stock_rate: float = STOCK_INVESTMENT_RATE,
) -> DataFrame:
    """Project a one-row baseline (net_sales, ordered_qty, gross_margin, gross_profit, monthly_capacity,
    closing_cash) under every scenario (scenario, volume_growth, price_change, unit_cost_change)."""
    base = baseline.select(
        F.col("net_sales").cast("double").alias("s0"),
        F.col("ordered_qty").cast("double").alias("u0"),
        F.col("gross_margin").cast("double").alias("m0"),
        F.col("gross_profit").cast("double").alias("p0"),
        F.col("monthly_capacity").cast("double").alias("c0"),
        F.col("closing_cash").cast("double").alias("cash0"),
    )
    # Scenarios are a handful of parameter rows applied to the one company row.
    x = with_totals(scenarios, base)
    g, p, c = F.col("volume_growth"), F.col("price_change"), F.col("unit_cost_change")
    x = (
        x.withColumn("sales", F.col("s0") * (1 + g) * (1 + p))
        .withColumn("units", F.col("u0") * (1 + g))
        .withColumn("margin", 1 - (1 - F.col("m0")) * (1 + c) / (1 + p))
        .withColumn("profit", F.col("sales") * F.col("margin"))
        .withColumn("monthly_demand", F.col("units") / 3)
        .withColumn("monthly_capacity", F.col("c0") + F.lit(float(added_capacity)))
        .withColumn(
            "closing_cash",
            F.col("cash0") + (F.col("profit") - F.col("p0")) - (F.col("sales") - F.col("s0")) * F.lit(stock_rate),
        )
        .withColumn("headroom", F.col("closing_cash") - F.lit(float(cash_floor)))
    )

    def verdict(cond, yes, no):
        return F.when(cond, F.lit(yes)).otherwise(F.lit(no))

    return x.select(
        "scenario", "sales", "units", "margin", "profit", "monthly_demand", "monthly_capacity", "closing_cash", "headroom",
        verdict(F.col("sales") >= F.col("s0"), "growth", "contraction").alias("sales_verdict"),
        verdict(F.col("units") >= F.col("u0"), "growth", "contraction").alias("units_verdict"),
        verdict(F.col("margin") >= F.col("m0"), "improved", "pressured").alias("margin_verdict"),
        verdict(F.col("profit") >= F.col("p0"), "growth", "decline").alias("profit_verdict"),
        verdict(F.col("monthly_demand") <= F.col("monthly_capacity"), "covered", "gap").alias("demand_verdict"),
        verdict(F.col("monthly_capacity") >= F.col("monthly_demand"), "sufficient", "insufficient").alias("capacity_verdict"),
        verdict(F.col("closing_cash") >= F.lit(float(cash_floor)), "above_floor", "below_floor").alias("cash_verdict"),
        verdict(F.col("headroom") >= 0, "safe", "warning").alias("headroom_verdict"),
    )


# Reference SQL (DuckDB) over the raw tables as views.

SCENARIO_BASELINE_SQL = f"""
WITH s AS (SELECT s.*, p.product_family FROM ({SALES_FACT_SQL}) s JOIN dim_product p ON s.product_key = p.product_key
           WHERE s.quarter_seq = 20),
pr AS (SELECT x.*, p.product_family FROM ({PRODUCTION_FACT_SQL}) x JOIN dim_product p ON x.product_key = p.product_key
       WHERE x.quarter_seq = 20),
fam AS (SELECT DISTINCT product_family FROM dim_product),
sf AS (SELECT product_family, sum(net_sales) AS net, sum(ordered_qty) AS ord, sum(gross_profit) AS profit FROM s GROUP BY 1),
pf AS (SELECT product_family, sum(capacity_allocated_units) AS cap FROM pr GROUP BY 1),
rows AS (
  SELECT fam.product_family, net, ord, profit, cap, false AS company
  FROM fam LEFT JOIN sf ON fam.product_family = sf.product_family LEFT JOIN pf ON fam.product_family = pf.product_family
  UNION ALL
  SELECT NULL, (SELECT sum(net_sales) FROM s), (SELECT sum(ordered_qty) FROM s), (SELECT sum(gross_profit) FROM s),
         (SELECT sum(capacity_allocated_units) FROM pr), true
),
q AS ({QUARTERLY_CASH_STATEMENT_SQL})
SELECT product_family, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net_sales, CAST(coalesce(ord, 0) AS BIGINT) AS ordered_qty,
       coalesce(CAST({sql_half_up("CAST(profit * 100 AS HUGEINT)", "CAST(net * 100 AS HUGEINT)", 4)} AS DOUBLE), 0) AS gross_margin,
       CAST(coalesce(profit, 0) AS DECIMAL(18,2)) AS gross_profit,
       CAST(coalesce(ord, 0) AS DOUBLE) / 3 AS monthly_demand, CAST(coalesce(cap, 0) AS DOUBLE) / 3 AS monthly_capacity,
       CASE WHEN company THEN (SELECT closing_cash FROM q WHERE quarter_seq = 20) END AS closing_cash,
       CAST(CASE WHEN company THEN (SELECT closing_cash FROM q WHERE quarter_seq = 20) - 300000 END AS DECIMAL(18,2)) AS headroom
FROM rows
"""
