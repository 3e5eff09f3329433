"""Monthly and quarterly KPI reports and the stored KPI marts.

Every fact is summed to the month before facts are combined (drill-across),
so facts never multiply each other, and the calendar spine keeps months
without activity.  Windows run only over these per-period rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.functions.labels import cash_risk_band
from factorylens.functions.numeric import MONEY, ratio, ratio_half_up, ratio_or_zero, sum_long, sum_money, zero_money
from factorylens.functions.periods import quarter_spine
from factorylens.operators.stock import running_balance
from factorylens.plans.model import (
    CASH_FACT_SQL,
    INVENTORY_FACT_SQL,
    PRODUCTION_FACT_SQL,
    SALES_FACT_SQL,
    Model,
    sql_half_up,
)


def sales_by_month(m: Model) -> DataFrame:
    """Sales sums per order month."""
    return m.sales.groupBy(F.col("order_date_key").alias("date_key")).agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("gross_profit").alias("gross_profit"),
        sum_money("cogs").alias("cogs"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_long("shipped_qty").alias("shipped_qty"),
        sum_long("on_time_flag").alias("on_time_lines"),
        F.count(F.lit(1)).alias("line_count"),
    )


def production_by_month(m: Model) -> DataFrame:
    """Production sums per month; utilization sum is of the stored 4-place values."""
    return m.production.groupBy(F.col("month_key").alias("date_key")).agg(
        F.sum(F.col("actual_good_units").cast("bigint") + F.col("defect_units").cast("bigint")).alias("produced_units"),
        sum_long("capacity_allocated_units").alias("capacity_units"),
    )


def inventory_by_month(m: Model) -> DataFrame:
    """Stock sums per month."""
    return m.inventory.groupBy(F.col("month_key").alias("date_key")).agg(
        sum_money("inventory_value").alias("inventory_value"),
        sum_long("ending_inventory_qty").alias("inventory_units"),
        sum_long("stockout_qty").alias("stockout_units"),
        sum_long("warehouse_capacity_qty").alias("warehouse_capacity_qty"),
    )


def cash_by_period(m: Model, period: str = "date_key") -> DataFrame:
    """Cash inflow, outflow (positive) and net per period column of the cash fact."""
    return m.cash.groupBy(period).agg(
        sum_money(F.when(F.col("flow_direction") == "Inflow", F.col("amount"))).alias("cash_inflow"),
        sum_money(F.when(F.col("flow_direction") == "Outflow", F.col("amount"))).alias("cash_outflow"),
        sum_money("signed_amount").alias("net_cashflow"),
    )


def monthly_sums(m: Model) -> DataFrame:
    """Calendar months with every fact's monthly sums, 0 where a fact has no rows."""
    cal = m.calendar
    x = (
        cal.join(sales_by_month(m), "date_key", "left")
        .join(production_by_month(m), "date_key", "left")
        .join(inventory_by_month(m), "date_key", "left")
        .join(cash_by_period(m), "date_key", "left")
    )
    money_cols = ["net_sales", "gross_profit", "cogs", "inventory_value", "cash_inflow", "cash_outflow", "net_cashflow"]
    count_cols = [
        "ordered_qty", "shipped_qty", "on_time_lines", "line_count", "produced_units", "capacity_units",
        "inventory_units", "stockout_units", "warehouse_capacity_qty",
    ]
    filled = {c: F.coalesce(F.col(c), zero_money()) for c in money_cols}
    filled.update({c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")) for c in count_cols})
    x = x.withColumns(filled)
    x = running_balance(x, "date_key", "net_cashflow", "closing_cash")
    return x.withColumn("closing_cash", F.col("closing_cash").cast(MONEY))


def management_kpi_monthly(m: Model) -> DataFrame:
    """One row per calendar month of sales, supply, stock and cash KPIs (ratios 0 on zero, unrounded)."""
    x = monthly_sums(m)
    return x.select(
        "date_key",
        "net_sales",
        "gross_profit",
        "ordered_qty",
        "shipped_qty",
        ratio_or_zero("on_time_lines", "line_count").alias("on_time_rate"),
        "produced_units",
        "capacity_units",
        "inventory_value",
        "inventory_units",
        "stockout_units",
        "warehouse_capacity_qty",
        "cash_inflow",
        "cash_outflow",
        "net_cashflow",
        ratio_or_zero("gross_profit", "net_sales").alias("gross_margin"),
        ratio_or_zero("shipped_qty", "ordered_qty").alias("fill_rate"),
        ratio_or_zero("produced_units", "capacity_units").alias("capacity_utilization"),
        ratio_or_zero("inventory_units", "warehouse_capacity_qty").alias("warehouse_utilization"),
        "closing_cash",
    )


def _r4_or_zero(num: str, den: str) -> F.Column:
    return F.coalesce(ratio_half_up(num, den, 4), F.lit(0.0))


def mart_monthly_kpi(m: Model) -> DataFrame:
    """The stored 15-column monthly mart: money to 2 places, ratios half-up to 4 places."""
    return mart_monthly_from_sums(monthly_sums(m))


MART_MONTHLY_COLUMNS = [
    "date_key", "month_label", "quarter_seq", "business_quarter", "net_sales", "gross_profit", "gross_margin",
    "ordered_qty", "shipped_qty", "fill_rate", "on_time_order_rate", "ending_inventory_value", "capacity_utilization",
    "net_cashflow", "closing_cash",
]


def mart_monthly_from_sums(x: DataFrame) -> DataFrame:
    """Mart columns from the monthly sums of ``monthly_sums``."""
    return x.select(
        "date_key",
        "month_label",
        "quarter_seq",
        "business_quarter",
        "net_sales",
        "gross_profit",
        _r4_or_zero("gross_profit", "net_sales").alias("gross_margin"),
        "ordered_qty",
        "shipped_qty",
        _r4_or_zero("shipped_qty", "ordered_qty").alias("fill_rate"),
        _r4_or_zero("on_time_lines", "line_count").alias("on_time_order_rate"),
        F.col("inventory_value").alias("ending_inventory_value"),
        _r4_or_zero("produced_units", "capacity_units").alias("capacity_utilization"),
        "net_cashflow",
        "closing_cash",
    )


def mart_quarterly_kpi(m: Model) -> DataFrame:
    """The stored 18-column quarterly mart, re-aggregated from the monthly sums."""
    mon = monthly_sums(m).withColumn(
        "_util4", F.coalesce(ratio_half_up("produced_units", "capacity_units", 4), F.lit(0.0)).cast("decimal(12,4)")
    )
    q = mon.groupBy("quarter_seq", "business_quarter").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ["net_sales", "gross_profit", "cogs", "cash_inflow", "cash_outflow", "net_cashflow"]],
        *[F.sum(c).cast("bigint").alias(c) for c in ["ordered_qty", "shipped_qty", "on_time_lines", "line_count"]],
        F.sum("inventory_value").alias("_inv_sum"),
        F.sum("_util4").alias("_util_sum"),
        F.count(F.lit(1)).alias("_months"),
    )
    w = Window.orderBy("quarter_seq")
    q = q.withColumn("_prior_sales", F.lag("net_sales").over(w))
    q = running_balance(q, "quarter_seq", "net_cashflow", "closing_cash", "opening_cash")
    avg_inv = F.round(F.col("_inv_sum") / F.col("_months"), 2).cast(MONEY)
    q = q.withColumn("avg_inventory_value", avg_inv)
    growth = F.when(
        F.col("_prior_sales").isNull() | (F.col("_prior_sales") == 0), F.lit(0.0)
    ).otherwise(ratio_half_up(F.col("net_sales") - F.col("_prior_sales"), F.col("_prior_sales"), 4))
    turnover = F.when(F.col("net_sales") == 0, F.lit(0.0)).otherwise(
        ratio_half_up("cogs", F.greatest(F.lit(1).cast(MONEY), F.col("avg_inventory_value")), 2)
    )
    return q.select(
        "quarter_seq",
        "business_quarter",
        "net_sales",
        growth.alias("sales_qoq_growth"),
        "gross_profit",
        _r4_or_zero("gross_profit", "net_sales").alias("gross_margin"),
        "ordered_qty",
        "shipped_qty",
        _r4_or_zero("shipped_qty", "ordered_qty").alias("fill_rate"),
        _r4_or_zero("on_time_lines", "line_count").alias("on_time_order_rate"),
        "avg_inventory_value",
        turnover.alias("inventory_turnover"),
        ratio_half_up("_util_sum", "_months", 4, scale=4).alias("capacity_utilization"),
        F.col("opening_cash").cast(MONEY).alias("opening_cash"),
        "cash_inflow",
        "cash_outflow",
        "net_cashflow",
        F.col("closing_cash").cast(MONEY).alias("closing_cash"),
    )


def quarterly_sales(m: Model) -> DataFrame:
    """Sales sums per business quarter for quarters with lines."""
    return m.sales.groupBy("quarter_seq").agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("gross_profit").alias("gross_profit"),
        sum_money("cogs").alias("cogs"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_long("shipped_qty").alias("shipped_qty"),
        sum_long("on_time_flag").alias("on_time_lines"),
        F.count(F.lit(1)).alias("line_count"),
    )


def quarterly_cash_flows(m: Model) -> DataFrame:
    """Every business quarter with inflow, outflow, net (0 without postings) and running closing cash."""
    spine = quarter_spine(m.spark, m.quarters).select("quarter_seq")
    x = spine.join(cash_by_period(m, "quarter_seq"), "quarter_seq", "left")
    x = x.withColumns({c: F.coalesce(F.col(c), zero_money()) for c in ["cash_inflow", "cash_outflow", "net_cashflow"]})
    x = running_balance(x, "quarter_seq", "net_cashflow", "closing_cash", "opening_cash")
    return x.withColumn("closing_cash", F.col("closing_cash").cast(MONEY)).withColumn(
        "opening_cash", F.col("opening_cash").cast(MONEY)
    )


def quarterly_cash_statement(m: Model, critical: float = 100_000, watch: float = 300_000) -> DataFrame:
    """Per business quarter: inflow, outflow, net, closing balance and risk band."""
    x = quarterly_cash_flows(m)
    return x.select(
        "quarter_seq", "cash_inflow", "cash_outflow", "net_cashflow", "closing_cash",
        cash_risk_band("closing_cash", critical, watch).alias("risk_band"),
    )


def quarterly_trend(m: Model, critical: float = 100_000, watch: float = 300_000) -> DataFrame:
    """Every quarter: sales, margin, fill and on-time rates, growth, net and closing cash, risk band."""
    cash = quarterly_cash_flows(m)
    x = cash.join(quarterly_sales(m), "quarter_seq", "left")
    w = Window.orderBy("quarter_seq")
    sales = F.coalesce(F.col("net_sales"), zero_money())
    x = x.withColumn("_sales", sales).withColumn("_prior", F.lag("_sales").over(w))
    return x.select(
        "quarter_seq",
        F.col("_sales").alias("net_sales"),
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        F.when(F.col("_sales") == 0, F.lit(None).cast("double")).otherwise(ratio("shipped_qty", "ordered_qty")).alias("fill_rate"),
        ratio_or_zero("on_time_lines", "line_count").alias("on_time_rate"),
        ratio(F.col("_sales") - F.col("_prior"), F.col("_prior")).alias("sales_growth"),
        "net_cashflow",
        "closing_cash",
        cash_risk_band("closing_cash", critical, watch).alias("risk_band"),
    )


def lowest_balance_period(m: Model) -> DataFrame:
    """Lowest quarter-end closing cash and the earliest quarter holding it."""
    x = quarterly_cash_flows(m)
    best = F.min(F.struct(F.col("closing_cash"), F.col("quarter_seq")))
    return x.agg(best.alias("_b")).select(
        F.col("_b.closing_cash").alias("lowest_closing_cash"), F.col("_b.quarter_seq").alias("lowest_quarter")
    )


# Reference SQL (DuckDB) over the raw tables as views.

QUARTERLY_CASH_STATEMENT_SQL = f"""
WITH c AS ({CASH_FACT_SQL}),
q AS (SELECT CAST(range + 1 AS INTEGER) AS quarter_seq FROM range(20)),
f AS (SELECT quarter_seq,
             sum(CASE WHEN flow_direction = 'Inflow' THEN amount END) AS i,
             sum(CASE WHEN flow_direction = 'Outflow' THEN amount END) AS o,
             sum(signed_amount) AS n
      FROM c GROUP BY 1),
x AS (SELECT q.quarter_seq, coalesce(i, 0) AS i, coalesce(o, 0) AS o, coalesce(n, 0) AS n
      FROM q LEFT JOIN f ON q.quarter_seq = f.quarter_seq),
y AS (SELECT *, sum(n) OVER (ORDER BY quarter_seq ROWS UNBOUNDED PRECEDING) AS closing FROM x)
SELECT quarter_seq, CAST(i AS DECIMAL(18,2)) AS cash_inflow, CAST(o AS DECIMAL(18,2)) AS cash_outflow,
       CAST(n AS DECIMAL(18,2)) AS net_cashflow, CAST(closing AS DECIMAL(18,2)) AS closing_cash,
       CASE WHEN closing < 100000 THEN 'Critical' WHEN closing < 300000 THEN 'Watch' ELSE 'Stable' END AS risk_band
FROM y
"""

QUARTERLY_TREND_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), c AS ({CASH_FACT_SQL}),
q AS (SELECT CAST(range + 1 AS INTEGER) AS quarter_seq FROM range(20)),
sq AS (SELECT quarter_seq, sum(net_sales) AS net, sum(gross_profit) AS profit, sum(ordered_qty) AS ord,
              sum(shipped_qty) AS shp, sum(on_time_flag) AS ot, count(*) AS n FROM s GROUP BY 1),
cq AS (SELECT quarter_seq, sum(signed_amount) AS net_cash FROM c GROUP BY 1),
x AS (SELECT q.quarter_seq, coalesce(sq.net, 0) AS net_sales, profit, ord, shp, ot, n,
             coalesce(cq.net_cash, 0) AS net_cashflow
      FROM q LEFT JOIN sq ON q.quarter_seq = sq.quarter_seq LEFT JOIN cq ON q.quarter_seq = cq.quarter_seq),
y AS (SELECT *, sum(net_cashflow) OVER (ORDER BY quarter_seq ROWS UNBOUNDED PRECEDING) AS closing,
             lag(CAST(net_sales AS DOUBLE)) OVER (ORDER BY quarter_seq) AS prior FROM x)
SELECT quarter_seq, CAST(net_sales AS DECIMAL(18,2)) AS net_sales,
       CAST(profit AS DOUBLE) / nullif(CAST(net_sales AS DOUBLE), 0) AS gross_margin,
       CAST(shp AS DOUBLE) / nullif(CAST(ord AS DOUBLE), 0) AS fill_rate,
       coalesce(CAST(ot AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0) AS on_time_rate,
       (CAST(net_sales AS DOUBLE) - prior) / nullif(prior, 0) AS sales_growth,
       CAST(net_cashflow AS DECIMAL(18,2)) AS net_cashflow, CAST(closing AS DECIMAL(18,2)) AS closing_cash,
       CASE WHEN closing < 100000 THEN 'Critical' WHEN closing < 300000 THEN 'Watch' ELSE 'Stable' END AS risk_band
FROM y
"""

MONTHLY_SUMS_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), p AS ({PRODUCTION_FACT_SQL}), i AS ({INVENTORY_FACT_SQL}), c AS ({CASH_FACT_SQL}),
cal AS (
  SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, strftime(d, '%Y-%m') AS month_label,
         CAST(n // 3 + 1 AS INTEGER) AS quarter_seq, printf('Q%02d', n // 3 + 1) AS business_quarter
  FROM (SELECT DATE '2021-01-01' + to_months(CAST(range AS INTEGER)) AS d, range AS n FROM range(60))
),
sm AS (SELECT order_date_key AS date_key, sum(net_sales) AS net, sum(gross_profit) AS profit, sum(cogs) AS cogs,
              sum(ordered_qty) AS ord, sum(shipped_qty) AS shp, sum(on_time_flag) AS ot, count(*) AS n
       FROM s GROUP BY 1),
pm AS (SELECT month_key AS date_key, sum(CAST(actual_good_units AS BIGINT) + defect_units) AS prod,
              sum(capacity_allocated_units) AS cap FROM p GROUP BY 1),
im AS (SELECT month_key AS date_key, sum(inventory_value) AS inv, sum(ending_inventory_qty) AS units,
              sum(stockout_qty) AS so, sum(warehouse_capacity_qty) AS wh FROM i GROUP BY 1),
cm AS (SELECT date_key, sum(CASE WHEN flow_direction = 'Inflow' THEN amount END) AS ci,
              sum(CASE WHEN flow_direction = 'Outflow' THEN amount END) AS co, sum(signed_amount) AS cn
       FROM c GROUP BY 1)
SELECT cal.*, coalesce(net, 0) AS net, coalesce(profit, 0) AS profit, coalesce(cogs, 0) AS cogs,
       coalesce(ord, 0) AS ord, coalesce(shp, 0) AS shp, coalesce(ot, 0) AS ot, coalesce(n, 0) AS n,
       coalesce(prod, 0) AS prod, coalesce(cap, 0) AS cap, coalesce(inv, 0) AS inv, coalesce(units, 0) AS units,
       coalesce(so, 0) AS so, coalesce(wh, 0) AS wh, coalesce(ci, 0) AS ci, coalesce(co, 0) AS co,
       coalesce(cn, 0) AS cn,
       sum(coalesce(cn, 0)) OVER (ORDER BY cal.date_key ROWS UNBOUNDED PRECEDING) AS closing
FROM cal LEFT JOIN sm ON cal.date_key = sm.date_key LEFT JOIN pm ON cal.date_key = pm.date_key
LEFT JOIN im ON cal.date_key = im.date_key LEFT JOIN cm ON cal.date_key = cm.date_key
"""


def _r0(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0)"


def _r4(num: str, den: str, cents: bool = False) -> str:
    a, b = (f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)") if cents else (num, den)
    return f"coalesce(CAST({sql_half_up(a, b, 4)} AS DOUBLE), 0)"


MANAGEMENT_KPI_MONTHLY_SQL = f"""
SELECT date_key, CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(profit AS DECIMAL(18,2)) AS gross_profit,
       CAST(ord AS BIGINT) AS ordered_qty, CAST(shp AS BIGINT) AS shipped_qty, {_r0("ot", "n")} AS on_time_rate,
       CAST(prod AS BIGINT) AS produced_units, CAST(cap AS BIGINT) AS capacity_units,
       CAST(inv AS DECIMAL(18,2)) AS inventory_value, CAST(units AS BIGINT) AS inventory_units,
       CAST(so AS BIGINT) AS stockout_units, CAST(wh AS BIGINT) AS warehouse_capacity_qty,
       CAST(ci AS DECIMAL(18,2)) AS cash_inflow, CAST(co AS DECIMAL(18,2)) AS cash_outflow,
       CAST(cn AS DECIMAL(18,2)) AS net_cashflow, {_r0("profit", "net")} AS gross_margin,
       {_r0("shp", "ord")} AS fill_rate, {_r0("prod", "cap")} AS capacity_utilization,
       {_r0("units", "wh")} AS warehouse_utilization, CAST(closing AS DECIMAL(18,2)) AS closing_cash
FROM ({MONTHLY_SUMS_SQL})
"""

MART_MONTHLY_KPI_SQL = f"""
SELECT date_key, month_label, quarter_seq, business_quarter, CAST(net AS DECIMAL(18,2)) AS net_sales,
       CAST(profit AS DECIMAL(18,2)) AS gross_profit, {_r4("profit", "net", True)} AS gross_margin,
       CAST(ord AS BIGINT) AS ordered_qty, CAST(shp AS BIGINT) AS shipped_qty, {_r4("shp", "ord")} AS fill_rate,
       {_r4("ot", "n")} AS on_time_order_rate, CAST(inv AS DECIMAL(18,2)) AS ending_inventory_value,
       {_r4("prod", "cap")} AS capacity_utilization, CAST(cn AS DECIMAL(18,2)) AS net_cashflow,
       CAST(closing AS DECIMAL(18,2)) AS closing_cash
FROM ({MONTHLY_SUMS_SQL})
"""

_GROWTH = sql_half_up("CAST((net - prior) * 100 AS HUGEINT)", "CAST(prior * 100 AS HUGEINT)", 4)
_TURN = sql_half_up("CAST(cogs * 100 AS HUGEINT)", "CAST(greatest(1, avg_inv) * 100 AS HUGEINT)", 2)

MART_QUARTERLY_KPI_SQL = f"""
WITH m AS (SELECT *, CAST(coalesce({sql_half_up("prod", "cap", 4)}, 0) AS DECIMAL(12,4)) AS util4
           FROM ({MONTHLY_SUMS_SQL})),
q AS (SELECT quarter_seq, business_quarter, sum(net) AS net, sum(profit) AS profit, sum(cogs) AS cogs,
             sum(ord) AS ord, sum(shp) AS shp, sum(ot) AS ot, sum(n) AS n, sum(ci) AS ci, sum(co) AS co,
             sum(cn) AS cn, CAST(round(sum(inv) / count(*), 2) AS DECIMAL(18,2)) AS avg_inv,
             sum(util4) AS util_sum, count(*) AS months
      FROM m GROUP BY 1, 2),
r AS (SELECT *, lag(net) OVER (ORDER BY quarter_seq) AS prior,
             sum(cn) OVER (ORDER BY quarter_seq ROWS UNBOUNDED PRECEDING) AS closing FROM q)
SELECT quarter_seq, business_quarter, CAST(net AS DECIMAL(18,2)) AS net_sales,
       CASE WHEN prior IS NULL OR prior = 0 THEN 0 ELSE CAST({_GROWTH} AS DOUBLE) END AS sales_qoq_growth,
       CAST(profit AS DECIMAL(18,2)) AS gross_profit, {_r4("profit", "net", True)} AS gross_margin,
       CAST(ord AS BIGINT) AS ordered_qty, CAST(shp AS BIGINT) AS shipped_qty, {_r4("shp", "ord")} AS fill_rate,
       {_r4("ot", "n")} AS on_time_order_rate, avg_inv AS avg_inventory_value,
       CASE WHEN net = 0 THEN 0 ELSE CAST({_TURN} AS DOUBLE) END AS inventory_turnover,
       CAST({sql_half_up("CAST(util_sum * 10000 AS HUGEINT)", "months * 10000", 4)} AS DOUBLE) AS capacity_utilization,
       CAST(closing - cn AS DECIMAL(18,2)) AS opening_cash, CAST(ci AS DECIMAL(18,2)) AS cash_inflow,
       CAST(co AS DECIMAL(18,2)) AS cash_outflow, CAST(cn AS DECIMAL(18,2)) AS net_cashflow,
       CAST(closing AS DECIMAL(18,2)) AS closing_cash
FROM r
"""

LOWEST_BALANCE_PERIOD_SQL = f"""
SELECT closing_cash AS lowest_closing_cash, quarter_seq AS lowest_quarter
FROM ({QUARTERLY_CASH_STATEMENT_SQL}) ORDER BY closing_cash, quarter_seq LIMIT 1
"""
