"""Sales, fulfilment, stock and summary reports over the built model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.functions.labels import pressure_class, stock_action
from factorylens.functions.numeric import MONEY, ratio, ratio_or_zero, sum_long, sum_money, zero_money
from factorylens.functions.periods import month_keys_of_quarter
from factorylens.operators.ranking import dense_rank_desc
from factorylens.operators.scalars import with_totals
from factorylens.plans.kpis import (
    MART_MONTHLY_KPI_SQL,
    MART_QUARTERLY_KPI_SQL,
    QUARTERLY_CASH_STATEMENT_SQL,
    mart_monthly_kpi,
    mart_quarterly_kpi,
    quarterly_cash_flows,
)
from factorylens.plans.model import (
    INVENTORY_FACT_SQL,
    PRODUCTION_FACT_SQL,
    SALES_FACT_SQL,
    SQL_QUARTER_OF_KEY,
    Model,
)
from factorylens.session import materialize


def fulfillment_efficiency(m: Model) -> DataFrame:
    """Per quarter, channel and region: lines, units, fill and on-time rates, delivery days, open lines."""
    ch = F.broadcast(m.channels.select("channel_key", "channel_name"))
    rg = F.broadcast(m.regions.select("region_key", "region_name"))
    x = m.sales.join(ch, "channel_key").join(rg, "region_key")
    g = x.groupBy("quarter_seq", "channel_name", "region_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_long("shipped_qty").alias("shipped_qty"),
        F.avg(F.col("on_time_flag").cast("double")).alias("on_time_rate"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.count_if(F.col("order_status") != "Completed").alias("not_completed_lines"),
    )
    return g.select(
        "quarter_seq", "channel_name", "region_name", "line_count", "ordered_qty", "shipped_qty",
        ratio("shipped_qty", "ordered_qty").alias("fill_rate"), "on_time_rate", "avg_delivery_days",
        "not_completed_lines",
    )


def inventory_health(m: Model) -> DataFrame:
    """Each month-end stock row in the calendar with product labels and warehouse utilization."""
    cal = F.broadcast(m.calendar.select(F.col("date_key").alias("month_key"), "month_label", "quarter_seq"))
    p = m.products.select("product_key", "sku", "product_name", "product_family")
    x = m.inventory.join(cal, "month_key").join(p, "product_key")
    return x.select(
        "month_key", "month_label", "quarter_seq", "product_key", "sku", "product_name", "product_family",
        "ending_inventory_qty", "stockout_qty", "inventory_value", "days_of_supply", "inventory_status",
        ratio("ending_inventory_qty", "warehouse_capacity_qty").alias("warehouse_utilization"),
    )


def operating_pressure(m: Model) -> DataFrame:
    """Per month with production and stock rows: utilizations, demand, delivery and a pressure class."""
    pi = m.production.select(
        "month_key", "product_key", "actual_good_units", "defect_units", "capacity_allocated_units"
    ).join(
        m.inventory.select(
            "month_key", "product_key", "ending_inventory_qty", "warehouse_capacity_qty", "demand_qty",
            "stockout_qty", "days_of_supply",
        ),
        ["month_key", "product_key"],
    )
    supply = pi.groupBy("month_key").agg(
        F.sum(F.col("actual_good_units").cast("bigint") + F.col("defect_units").cast("bigint")).alias("_produced"),
        sum_long("capacity_allocated_units").alias("_capacity"),
        sum_long("ending_inventory_qty").alias("_ending"),
        sum_long("warehouse_capacity_qty").alias("_wh"),
        sum_long("demand_qty").alias("demand_qty"),
        sum_long("stockout_qty").alias("stockout_qty"),
        F.avg(F.col("days_of_supply").cast("double")).alias("avg_days_of_supply"),
    )
    deliv = m.sales.groupBy(F.col("order_date_key").alias("month_key")).agg(
        sum_long("on_time_flag").alias("_on_time"),
        F.count(F.lit(1)).alias("_lines"),
        F.avg(F.col("delivery_days").cast("double")).alias("_avg_days"),
    )
    x = supply.join(deliv, "month_key", "left")
    cu = ratio_or_zero("_produced", "_capacity")
    return x.select(
        "month_key",
        cu.alias("capacity_utilization"),
        ratio_or_zero("_ending", "_wh").alias("warehouse_utilization"),
        "demand_qty",
        "stockout_qty",
        "avg_days_of_supply",
        ratio_or_zero("_on_time", "_lines").alias("on_time_rate"),
        F.coalesce(F.col("_avg_days"), F.lit(0.0)).alias("avg_delivery_days"),
        pressure_class("demand_qty", cu, "avg_days_of_supply").alias("pressure_class"),
    )


def inventory_alerts(m: Model, quarter_seq: int = 20) -> DataFrame:
    """Per SKU in one quarter: closing stock and status, demand, supply days, stockouts, utilization, action."""
    months = month_keys_of_quarter(quarter_seq, m.first_month_key)
    last = months[-1]
    inv = m.inventory.filter(F.col("month_key").isin(months))
    prod = m.production.filter(F.col("month_key").isin(months))
    inv_q = inv.groupBy("product_key").agg(
        sum_long("demand_qty").alias("demand_qty"),
        sum_long("stockout_qty").alias("stockout_qty"),
        F.avg(F.col("days_of_supply").cast("double")).alias("avg_days_of_supply"),
        F.max(F.when(F.col("month_key") == last, F.struct("ending_inventory_qty", "inventory_status"))).alias("_last"),
    )
    prod_q = prod.groupBy("product_key").agg(
        F.sum(F.col("actual_good_units").cast("bigint") + F.col("defect_units").cast("bigint")).alias("_produced"),
        sum_long("capacity_allocated_units").alias("_capacity"),
    )
    x = inv_q.join(prod_q, "product_key", "full_outer").join(m.products.select("product_key", "sku"), "product_key", "left")
    cu = ratio_or_zero("_produced", "_capacity")
    status = F.col("_last.inventory_status")
    return x.select(
        "product_key",
        "sku",
        F.col("_last.ending_inventory_qty").alias("ending_inventory_qty"),
        "demand_qty",
        "avg_days_of_supply",
        "stockout_qty",
        cu.alias("capacity_utilization"),
        status.alias("inventory_status"),
        stock_action(F.coalesce(F.col("stockout_qty"), F.lit(0)), cu, status).alias("action"),
    )


def exact_ratio_key(num: str, den: str) -> F.Column:
    """A sortable key of ``num / den`` for money, ``den`` above 0: equal exactly when the fractions are.

    It holds 27 decimals of the quotient, nine at a time.  Fractions of amounts below ten
    billion differ before that.
    """
    rest, whole = (F.col(c).cast("decimal(18,2)") * 100 for c in (num, den))
    rest, whole, digits = rest.cast("decimal(19,0)"), whole.cast("decimal(19,0)"), []
    for _ in range(3):
        scaled = (rest * F.lit(10**9)).cast("decimal(38,0)")
        digits.append(F.call_function("div", scaled, whole))
        rest = (scaled % whole).cast("decimal(19,0)")
    return F.array(*digits)


def _line_sums(m: Model, key: str) -> DataFrame:
    return m.sales.groupBy(key).agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("gross_profit").alias("gross_profit"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_long("shipped_qty").alias("shipped_qty"),
        sum_long("on_time_flag").alias("on_time_lines"),
        F.count(F.lit(1)).alias("line_count"),
    )


def sku_summary(m: Model) -> DataFrame:
    """Per product in the catalogue, sold or not: sales, ordered units, profit and margin."""
    x = m.products.select("product_key", "sku", "product_name").join(_line_sums(m, "product_key"), "product_key", "left")
    return x.select(
        "product_key", "sku", "product_name",
        F.coalesce("net_sales", zero_money()).alias("net_sales"),
        F.coalesce("ordered_qty", F.lit(0).cast("bigint")).alias("ordered_qty"),
        F.coalesce("gross_profit", zero_money()).alias("gross_profit"),
        ratio_or_zero("gross_profit", "net_sales").alias("gross_margin"),
    )


def channel_summary(m: Model) -> DataFrame:
    """Per channel: sales, line count and on-time rate."""
    x = F.broadcast(m.channels.select("channel_key", "channel_name")).join(
        _line_sums(m, "channel_key"), "channel_key", "left"
    )
    return x.select(
        "channel_key", "channel_name",
        F.coalesce("net_sales", zero_money()).alias("net_sales"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        ratio_or_zero("on_time_lines", "line_count").alias("on_time_rate"),
    )


def region_summary(m: Model) -> DataFrame:
    """Per region: sales, share of all sales and on-time rate."""
    x = F.broadcast(m.regions.select("region_key", "region_name")).join(_line_sums(m, "region_key"), "region_key", "left")
    sales = F.coalesce("net_sales", zero_money())
    total = F.sum(sales).over(Window.partitionBy())
    return x.select(
        "region_key", "region_name", sales.alias("net_sales"),
        ratio(sales, total).alias("sales_share"),
        ratio_or_zero("on_time_lines", "line_count").alias("on_time_rate"),
    )


def top_contributor(m: Model) -> DataFrame:
    """The channel and the region with the most sales (ties to the smaller key) and their share."""
    total = m.sales.agg(sum_money("net_sales").alias("_total"))

    def best(dim_name: str, key: str, name_col: str, dim: DataFrame) -> DataFrame:
        sums = m.sales.groupBy(key).agg(sum_money("net_sales").alias("net_sales"))
        top = sums.agg(F.max(F.struct(F.col("net_sales"), (-F.col(key)).alias("_neg_key"))).alias("_t"))
        top = top.select((-F.col("_t._neg_key")).alias("member_key"), F.col("_t.net_sales").alias("net_sales"))
        named = top.join(F.broadcast(dim.select(F.col(key).alias("member_key"), F.col(name_col).alias("member_name"))), "member_key", "left")
        return named.select(F.lit(dim_name).alias("dimension"), "member_key", "member_name", "net_sales")

    x = best("channel", "channel_key", "channel_name", m.channels).unionByName(
        best("region", "region_key", "region_name", m.regions)
    )
    return with_totals(x, total).select(
        "dimension", "member_key", "member_name", "net_sales", ratio("net_sales", "_total").alias("sales_share")
    )


def headline_kpis(m: Model, focus_quarter: int = 20) -> DataFrame:
    """One row: sales, margin, fill and on-time rates, focus-quarter utilization, lowest and final cash."""
    tot = m.sales.agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("gross_profit").alias("_profit"),
        sum_long("ordered_qty").alias("_ordered"),
        sum_long("shipped_qty").alias("_shipped"),
        sum_long("on_time_flag").alias("_on_time"),
        F.count(F.lit(1)).alias("_lines"),
    )
    util = mart_monthly_kpi(m).filter(F.col("quarter_seq") == focus_quarter).agg(
        F.avg("capacity_utilization").alias("focus_utilization")
    )
    cash = quarterly_cash_flows(m).agg(
        F.min("closing_cash").alias("lowest_closing_cash"),
        F.max_by("closing_cash", "quarter_seq").alias("final_closing_cash"),
    )
    return with_totals(tot, util, cash).select(
        "net_sales",
        ratio("_profit", "net_sales").alias("gross_margin"),
        ratio("_shipped", "_ordered").alias("fill_rate"),
        ratio("_on_time", "_lines").alias("on_time_rate"),
        "focus_utilization",
        F.col("lowest_closing_cash").cast(MONEY).alias("lowest_closing_cash"),
        F.col("final_closing_cash").cast(MONEY).alias("final_closing_cash"),
    )


def findings_summary(m: Model, family: str = "H", quarters: tuple[int, int] = (19, 20)) -> DataFrame:
    """One row of sixteen management findings."""
    qa, qb = quarters
    s = m.sales.join(m.products.select("product_key", "product_family"), "product_key", "left")
    tot = s.agg(
        sum_money("net_sales").alias("total_sales"),
        sum_money("gross_profit").alias("_profit"),
        sum_long("ordered_qty").alias("_ordered"),
        sum_long("shipped_qty").alias("_shipped"),
        sum_long("on_time_flag").alias("_on_time"),
        F.count(F.lit(1)).alias("_lines"),
        sum_money(F.when(F.col("product_family") == family, F.col("net_sales"))).alias("_family_sales"),
        sum_long(F.when(F.col("quarter_seq") == qa, F.col("ordered_qty"))).alias("_ord_a"),
        sum_long(F.when(F.col("quarter_seq") == qa, F.col("shipped_qty"))).alias("_shp_a"),
        sum_long(F.when(F.col("quarter_seq") == qb, F.col("ordered_qty"))).alias("_ord_b"),
        sum_long(F.when(F.col("quarter_seq") == qb, F.col("shipped_qty"))).alias("_shp_b"),
    )
    tc = top_contributor(m)
    ch = tc.filter(F.col("dimension") == "channel").select(
        F.col("member_name").alias("top_channel"), F.col("sales_share").alias("top_channel_share")
    )
    rg = tc.filter(F.col("dimension") == "region").select(
        F.col("member_name").alias("top_region"), F.col("sales_share").alias("top_region_share")
    )
    mq = mart_quarterly_kpi(m)
    mqa = mq.agg(
        F.max(F.when(F.col("quarter_seq") == qa, F.col("capacity_utilization"))).alias("utilization_q19"),
        F.max(F.when(F.col("quarter_seq") == qb, F.col("capacity_utilization"))).alias("utilization_q20"),
        F.max(F.when(F.col("quarter_seq") == qb, F.col("sales_qoq_growth"))).alias("latest_growth"),
    )
    cash = quarterly_cash_flows(m).agg(F.min(F.struct("closing_cash", "quarter_seq")).alias("_low"))
    # An empty channel or region result must not empty the one-row report.
    one = tot.join(ch, F.lit(True), "left").join(rg, F.lit(True), "left").join(mqa, F.lit(True), "left").join(
        cash, F.lit(True), "left"
    )
    return one.select(
        "total_sales",
        ratio("_profit", "total_sales").alias("gross_margin"),
        ratio("_shipped", "_ordered").alias("fill_rate"),
        ratio("_on_time", "_lines").alias("on_time_rate"),
        "top_channel", "top_channel_share", "top_region", "top_region_share",
        ratio("_family_sales", "total_sales").alias("family_share"),
        ratio("_shp_a", "_ord_a").alias("fill_rate_q19"),
        ratio("_shp_b", "_ord_b").alias("fill_rate_q20"),
        "utilization_q19", "utilization_q20",
        F.col("_low.closing_cash").cast(MONEY).alias("lowest_cash"),
        F.col("_low.quarter_seq").alias("lowest_cash_quarter"),
        "latest_growth",
    )


def sales_mix(m: Model) -> DataFrame:
    """Per quarter, product, channel and region: sales, units, profit, margin and quarter share."""
    g = m.sales.groupBy("quarter_seq", "product_key", "channel_key", "region_key").agg(
        sum_money("net_sales").alias("net_sales"),
        sum_long("ordered_qty").alias("ordered_qty"),
        sum_money("gross_profit").alias("gross_profit"),
    )
    # One total per quarter of the calendar, taken from the grouped rows.
    qt = g.groupBy("quarter_seq").agg(sum_money("net_sales").alias("_q_total"))
    x = g.join(F.broadcast(qt), "quarter_seq")
    return x.select(
        "quarter_seq", "product_key", "channel_key", "region_key", "net_sales", "ordered_qty", "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", "_q_total").alias("quarter_share"),
    )


def product_ranking(m: Model) -> DataFrame:
    """Per sold product: sales, profit, margin, share and dense ranks by sales and by margin.

    Margins are ranked as exact fractions, so only equal ones share a rank.
    Both ranks are computed without gathering the
    catalogue into one task (see ``dense_rank_desc``).
    """
    g = m.sales.groupBy("product_key").agg(
        sum_money("net_sales").alias("net_sales"), sum_money("gross_profit").alias("gross_profit")
    )
    total = m.sales.agg(sum_money("net_sales").alias("_total"))
    x = with_totals(g, total).join(m.products.select("product_key", "sku"), "product_key", "left")
    # One row per sold product; it feeds both ranks and the final join, so it is written once.
    x = materialize(x.withColumn("_margin_key", exact_ratio_key("gross_profit", "net_sales")))
    x = dense_rank_desc(x, "net_sales", "sales_rank")
    x = dense_rank_desc(x, "_margin_key", "margin_rank")
    return x.select(
        "product_key", "sku", "net_sales", "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", "_total").alias("sales_share"),
        F.col("sales_rank").cast("int").alias("sales_rank"),
        F.col("margin_rank").cast("int").alias("margin_rank"),
    )


def channel_region_ranking(m: Model) -> DataFrame:
    """Per channel and region: sales, units, on-time rate, rank and share within the channel."""
    g = m.sales.groupBy("channel_key", "region_key").agg(
        sum_money("net_sales").alias("net_sales"),
        sum_long("ordered_qty").alias("ordered_qty"),
        F.avg(F.col("on_time_flag").cast("double")).alias("on_time_rate"),
    )
    w = Window.partitionBy("channel_key")
    return g.select(
        "channel_key", "region_key", "net_sales", "ordered_qty", "on_time_rate",
        F.rank().over(w.orderBy(F.col("net_sales").desc())).cast("int").alias("region_rank"),
        ratio("net_sales", F.sum("net_sales").over(w)).alias("channel_share"),
    )


# Reference SQL (DuckDB) over the raw tables as views.

SKU_SUMMARY_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT product_key, sum(net_sales) AS net, sum(ordered_qty) AS ord, sum(gross_profit) AS profit
      FROM s GROUP BY 1)
SELECT p.product_key, p.sku, p.product_name, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net_sales,
       CAST(coalesce(ord, 0) AS BIGINT) AS ordered_qty, CAST(coalesce(profit, 0) AS DECIMAL(18,2)) AS gross_profit,
       coalesce(CAST(profit AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0), 0) AS gross_margin
FROM dim_product p LEFT JOIN g ON p.product_key = g.product_key
"""

CHANNEL_SUMMARY_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT channel_key, sum(net_sales) AS net, count(*) AS n, sum(on_time_flag) AS ot FROM s GROUP BY 1)
SELECT c.channel_key, c.channel_name, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net_sales,
       CAST(coalesce(n, 0) AS BIGINT) AS line_count, coalesce(CAST(ot AS DOUBLE) / nullif(n, 0), 0) AS on_time_rate
FROM dim_channel c LEFT JOIN g ON c.channel_key = g.channel_key
"""

REGION_SUMMARY_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT region_key, sum(net_sales) AS net, count(*) AS n, sum(on_time_flag) AS ot FROM s GROUP BY 1),
t AS (SELECT sum(net_sales) AS total FROM s)
SELECT r.region_key, r.region_name, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net_sales,
       CAST(coalesce(net, 0) AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS sales_share,
       coalesce(CAST(ot AS DOUBLE) / nullif(n, 0), 0) AS on_time_rate
FROM dim_region r LEFT JOIN g ON r.region_key = g.region_key CROSS JOIN t
"""

SALES_MIX_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT quarter_seq, product_key, channel_key, region_key, sum(net_sales) AS net, sum(ordered_qty) AS ord,
             sum(gross_profit) AS profit FROM s GROUP BY 1, 2, 3, 4)
SELECT quarter_seq, product_key, channel_key, region_key, CAST(net AS DECIMAL(18,2)) AS net_sales,
       CAST(ord AS BIGINT) AS ordered_qty, CAST(profit AS DECIMAL(18,2)) AS gross_profit,
       CAST(profit AS DOUBLE) / CAST(net AS DOUBLE) AS gross_margin,
       CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY quarter_seq) AS DOUBLE) AS quarter_share
FROM g
"""

CHANNEL_REGION_RANKING_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT channel_key, region_key, sum(net_sales) AS net, sum(ordered_qty) AS ord,
             avg(CAST(on_time_flag AS DOUBLE)) AS ot FROM s GROUP BY 1, 2)
SELECT channel_key, region_key, CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(ord AS BIGINT) AS ordered_qty,
       ot AS on_time_rate, CAST(rank() OVER (PARTITION BY channel_key ORDER BY net DESC) AS INTEGER) AS region_rank,
       CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY channel_key) AS DOUBLE) AS channel_share
FROM g
"""

FULFILLMENT_EFFICIENCY_SQL = f"""
WITH s AS ({SALES_FACT_SQL})
SELECT quarter_seq, c.channel_name, r.region_name, count(*) AS line_count, CAST(sum(ordered_qty) AS BIGINT) AS ordered_qty,
       CAST(sum(shipped_qty) AS BIGINT) AS shipped_qty,
       CAST(sum(shipped_qty) AS DOUBLE) / nullif(CAST(sum(ordered_qty) AS DOUBLE), 0) AS fill_rate,
       avg(CAST(on_time_flag AS DOUBLE)) AS on_time_rate, avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days,
       count(*) FILTER (WHERE order_status <> 'Completed') AS not_completed_lines
FROM s JOIN dim_channel c ON s.channel_key = c.channel_key JOIN dim_region r ON s.region_key = r.region_key
GROUP BY 1, 2, 3
"""

INVENTORY_HEALTH_SQL = f"""
WITH i AS ({INVENTORY_FACT_SQL})
SELECT i.month_key, strftime(make_date(i.month_key // 100, i.month_key % 100, 1), '%Y-%m') AS month_label,
       {SQL_QUARTER_OF_KEY.format(k="i.month_key")} AS quarter_seq, i.product_key, p.sku, p.product_name,
       p.product_family, ending_inventory_qty, stockout_qty, inventory_value, days_of_supply, inventory_status,
       CAST(ending_inventory_qty AS DOUBLE) / nullif(CAST(i.warehouse_capacity_qty AS DOUBLE), 0) AS warehouse_utilization
FROM i JOIN dim_product p ON i.product_key = p.product_key
WHERE i.month_key BETWEEN 202101 AND 202512 AND i.month_key % 100 BETWEEN 1 AND 12
"""

OPERATING_PRESSURE_SQL = f"""
WITH p AS ({PRODUCTION_FACT_SQL}), i AS ({INVENTORY_FACT_SQL}), s AS ({SALES_FACT_SQL}),
j AS (SELECT p.month_key, sum(CAST(p.actual_good_units AS BIGINT) + p.defect_units) AS prod,
             sum(p.capacity_allocated_units) AS cap, sum(i.ending_inventory_qty) AS ending,
             sum(i.warehouse_capacity_qty) AS wh, sum(i.demand_qty) AS demand, sum(i.stockout_qty) AS so,
             avg(CAST(i.days_of_supply AS DOUBLE)) AS dos
      FROM p JOIN i ON p.month_key = i.month_key AND p.product_key = i.product_key GROUP BY 1),
d AS (SELECT order_date_key AS month_key, sum(on_time_flag) AS ot, count(*) AS n,
             avg(CAST(delivery_days AS DOUBLE)) AS days FROM s GROUP BY 1),
x AS (SELECT j.*, coalesce(CAST(prod AS DOUBLE) / nullif(CAST(cap AS DOUBLE), 0), 0) AS cu, d.ot, d.n, d.days
      FROM j LEFT JOIN d ON j.month_key = d.month_key)
SELECT month_key, cu AS capacity_utilization,
       coalesce(CAST(ending AS DOUBLE) / nullif(CAST(wh AS DOUBLE), 0), 0) AS warehouse_utilization,
       CAST(demand AS BIGINT) AS demand_qty, CAST(so AS BIGINT) AS stockout_qty, dos AS avg_days_of_supply,
       coalesce(CAST(ot AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0) AS on_time_rate,
       coalesce(days, 0) AS avg_delivery_days,
       CASE WHEN demand = 0 THEN 'No commercial demand' WHEN cu >= 0.90 OR dos < 8 THEN 'High pressure'
            WHEN cu >= 0.80 OR dos < 15 THEN 'Watch' ELSE 'Normal' END AS pressure_class
FROM x
"""

INVENTORY_ALERTS_SQL = f"""
WITH i AS (SELECT * FROM ({INVENTORY_FACT_SQL}) WHERE month_key IN (202510, 202511, 202512)),
p AS (SELECT * FROM ({PRODUCTION_FACT_SQL}) WHERE month_key IN (202510, 202511, 202512)),
iq AS (SELECT product_key, sum(demand_qty) AS demand, sum(stockout_qty) AS so, avg(CAST(days_of_supply AS DOUBLE)) AS dos,
              max(CASE WHEN month_key = 202512 THEN ending_inventory_qty END) AS ending,
              max(CASE WHEN month_key = 202512 THEN inventory_status END) AS status
       FROM i GROUP BY 1),
pq AS (SELECT product_key, sum(CAST(actual_good_units AS BIGINT) + defect_units) AS prod,
              sum(capacity_allocated_units) AS cap FROM p GROUP BY 1),
x AS (SELECT coalesce(iq.product_key, pq.product_key) AS product_key, iq.*,
             coalesce(CAST(prod AS DOUBLE) / nullif(CAST(cap AS DOUBLE), 0), 0) AS cu
      FROM iq FULL OUTER JOIN pq ON iq.product_key = pq.product_key)
SELECT x.product_key, d.sku, ending AS ending_inventory_qty, CAST(demand AS BIGINT) AS demand_qty,
       dos AS avg_days_of_supply, CAST(so AS BIGINT) AS stockout_qty, cu AS capacity_utilization,
       status AS inventory_status,
       CASE WHEN coalesce(so, 0) > 0 THEN 'replenish_first' WHEN cu >= 0.90 THEN 'overtime_or_outsource'
            WHEN status = 'High' THEN 'cut_replenishment' ELSE 'keep_plan' END AS action
FROM x LEFT JOIN dim_product d ON x.product_key = d.product_key
"""

PRODUCT_RANKING_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
g AS (SELECT product_key, sum(net_sales) AS net, sum(gross_profit) AS profit FROM s GROUP BY 1),
t AS (SELECT sum(net_sales) AS total FROM s)
SELECT g.product_key, p.sku, CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(profit AS DECIMAL(18,2)) AS gross_profit,
       CAST(profit AS DOUBLE) / CAST(net AS DOUBLE) AS gross_margin,
       CAST(net AS DOUBLE) / CAST(total AS DOUBLE) AS sales_share,
       CAST(dense_rank() OVER (ORDER BY net DESC) AS INTEGER) AS sales_rank,
       CAST(dense_rank() OVER (ORDER BY CAST(profit * 100 AS DOUBLE) / CAST(net * 100 AS DOUBLE) DESC) AS INTEGER)
         AS margin_rank
FROM g CROSS JOIN t LEFT JOIN dim_product p ON g.product_key = p.product_key
"""

TOP_CONTRIBUTOR_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), t AS (SELECT sum(net_sales) AS total FROM s),
c AS (SELECT 'channel' AS dimension, s.channel_key AS member_key, sum(net_sales) AS net FROM s GROUP BY 2),
r AS (SELECT 'region' AS dimension, s.region_key AS member_key, sum(net_sales) AS net FROM s GROUP BY 2),
b AS (SELECT * FROM c QUALIFY row_number() OVER (ORDER BY net DESC, member_key) = 1
      UNION ALL SELECT * FROM r QUALIFY row_number() OVER (ORDER BY net DESC, member_key) = 1)
SELECT b.dimension, b.member_key,
       CASE WHEN b.dimension = 'channel' THEN ch.channel_name ELSE rg.region_name END AS member_name,
       CAST(net AS DECIMAL(18,2)) AS net_sales, CAST(net AS DOUBLE) / CAST(total AS DOUBLE) AS sales_share
FROM b CROSS JOIN t
LEFT JOIN dim_channel ch ON b.dimension = 'channel' AND b.member_key = ch.channel_key
LEFT JOIN dim_region rg ON b.dimension = 'region' AND b.member_key = rg.region_key
"""

HEADLINE_KPIS_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), mm AS ({MART_MONTHLY_KPI_SQL}), q AS ({QUARTERLY_CASH_STATEMENT_SQL})
SELECT (SELECT CAST(sum(net_sales) AS DECIMAL(18,2)) FROM s) AS net_sales,
       (SELECT CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_sales) AS DOUBLE), 0) FROM s) AS gross_margin,
       (SELECT CAST(sum(shipped_qty) AS DOUBLE) / nullif(CAST(sum(ordered_qty) AS DOUBLE), 0) FROM s) AS fill_rate,
       (SELECT CAST(sum(on_time_flag) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) FROM s) AS on_time_rate,
       (SELECT avg(capacity_utilization) FROM mm WHERE quarter_seq = 20) AS focus_utilization,
       (SELECT min(closing_cash) FROM q) AS lowest_closing_cash,
       (SELECT closing_cash FROM q WHERE quarter_seq = 20) AS final_closing_cash
"""

FINDINGS_SUMMARY_SQL = f"""
WITH s AS (SELECT s.*, p.product_family FROM ({SALES_FACT_SQL}) s LEFT JOIN dim_product p ON s.product_key = p.product_key),
t AS (SELECT sum(net_sales) AS total FROM s),
tc AS (SELECT channel_key, sum(net_sales) AS net FROM s GROUP BY 1 ORDER BY net DESC, channel_key LIMIT 1),
tr AS (SELECT region_key, sum(net_sales) AS net FROM s GROUP BY 1 ORDER BY net DESC, region_key LIMIT 1),
mq AS ({MART_QUARTERLY_KPI_SQL}), q AS ({QUARTERLY_CASH_STATEMENT_SQL}),
low AS (SELECT closing_cash, quarter_seq FROM q ORDER BY closing_cash, quarter_seq LIMIT 1)
SELECT CAST((SELECT total FROM t) AS DECIMAL(18,2)) AS total_sales,
       (SELECT CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_sales) AS DOUBLE), 0) FROM s) AS gross_margin,
       (SELECT CAST(sum(shipped_qty) AS DOUBLE) / nullif(CAST(sum(ordered_qty) AS DOUBLE), 0) FROM s) AS fill_rate,
       (SELECT CAST(sum(on_time_flag) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) FROM s) AS on_time_rate,
       (SELECT c.channel_name FROM tc JOIN dim_channel c ON tc.channel_key = c.channel_key) AS top_channel,
       (SELECT CAST(net AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) FROM tc) AS top_channel_share,
       (SELECT r.region_name FROM tr JOIN dim_region r ON tr.region_key = r.region_key) AS top_region,
       (SELECT CAST(net AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) FROM tr) AS top_region_share,
       (SELECT CAST(sum(net_sales) AS DOUBLE) FROM s WHERE product_family = 'H')
         / nullif(CAST((SELECT total FROM t) AS DOUBLE), 0) AS family_share,
       (SELECT CAST(sum(shipped_qty) AS DOUBLE) / nullif(CAST(sum(ordered_qty) AS DOUBLE), 0) FROM s WHERE quarter_seq = 19)
         AS fill_rate_q19,
       (SELECT CAST(sum(shipped_qty) AS DOUBLE) / nullif(CAST(sum(ordered_qty) AS DOUBLE), 0) FROM s WHERE quarter_seq = 20)
         AS fill_rate_q20,
       (SELECT capacity_utilization FROM mq WHERE quarter_seq = 19) AS utilization_q19,
       (SELECT capacity_utilization FROM mq WHERE quarter_seq = 20) AS utilization_q20,
       (SELECT closing_cash FROM low) AS lowest_cash, (SELECT quarter_seq FROM low) AS lowest_cash_quarter,
       (SELECT sales_qoq_growth FROM mq WHERE quarter_seq = 20) AS latest_growth
"""
