"""Data quality checks and reconciliation against control totals.

Each check reads its table once: rules and counts of one table are fused
into a single aggregate, then reshaped into one row per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY, sum_money
from factorylens.operators.scalars import with_totals
from factorylens.plans.model import (
    CASH_FACT_SQL,
    CURRENT_INVENTORY_SQL,
    CURRENT_PRODUCTION_SQL,
    CURRENT_SALES_LINES_SQL,
    INVENTORY_FACT_SQL,
    PRODUCTION_FACT_SQL,
    SALES_FACT_SQL,
    SALES_LINE_QUARANTINE_SQL,
    Model,
)

# Checks pass when |actual - expected| is strictly below this tolerance.
CHECK_TOLERANCE = 0.01


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_status(actual: str | Column, expected: str | Column) -> Column:
    """``PASS`` when both are present and differ by less than the tolerance, else ``FAIL``."""
    a = F.col(actual) if isinstance(actual, str) else actual
    e = F.col(expected) if isinstance(expected, str) else expected
    ok = F.coalesce(F.abs(a - e) < F.lit(CHECK_TOLERANCE), F.lit(False))
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def check_control_totals(m: Model) -> DataFrame:
    """Net sales per quarter and family against finance's control totals."""
    sales = (
        m.sales.join(m.products.select("product_key", "product_family"), "product_key")
        .groupBy("quarter_seq", "product_family")
        .agg(sum_money("net_sales").alias("_actual"))
    )
    ctl = m.raw("sales_control").select("quarter_seq", "product_family", F.col("amount").cast(MONEY).alias("control_amount"))
    x = ctl.join(sales, ["quarter_seq", "product_family"], "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0).cast(MONEY))
    return x.select(
        "quarter_seq", "product_family", "control_amount", actual.alias("actual_amount"),
        (actual - F.col("control_amount")).cast(MONEY).alias("difference"),
        check_status(actual, "control_amount").alias("status"),
    )


def check_row_counts(m: Model) -> DataFrame:
    """Rows of each model table against the count its raw source implies."""
    known = m.products.select("product_key")
    raw_sales = m.raw("sales_order_line").agg(F.count_distinct("order_id").alias("e"))
    built_sales = with_totals(
        m.sales.agg(F.count(F.lit(1)).alias("a1")), m.sales_quarantine.agg(F.count_distinct("order_id").alias("a2"))
    )

    def distinct_known(table: str) -> DataFrame:
        return (
            m.raw(table).join(known, "product_key", "left_semi").select("month_key", "product_key").distinct()
            .agg(F.count(F.lit(1)).alias("e"))
        )

    rows = [
        with_totals(raw_sales, built_sales).select(F.lit("sales").alias("table_name"), "e", (F.col("a1") + F.col("a2")).alias("a")),
        with_totals(distinct_known("production_report"), m.production.agg(F.count(F.lit(1)).alias("a"))).select(
            F.lit("production").alias("table_name"), "e", "a"
        ),
        with_totals(distinct_known("inventory_report"), m.inventory.agg(F.count(F.lit(1)).alias("a"))).select(
            F.lit("inventory").alias("table_name"), "e", "a"
        ),
        with_totals(
            m.raw("cash_posting").filter(F.col("signed_amount") != 0).agg(F.count_distinct("cashflow_id").alias("e")),
            m.cash.agg(F.count(F.lit(1)).alias("a")),
        )
        .select(F.lit("cash").alias("table_name"), "e", "a"),
    ]
    for name, table in [("product", "dim_product"), ("channel", "dim_channel"), ("region", "dim_region")]:
        rows.append(m.raw(table).agg(F.count(F.lit(1)).alias("e")).select(F.lit(name).alias("table_name"), "e", F.col("e").alias("a")))
    x = _union(rows)
    return x.select(
        "table_name", F.col("e").cast("bigint").alias("expected_rows"), F.col("a").cast("bigint").alias("actual_rows"),
        F.when(F.col("e") == F.col("a"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


# Keys checked for uniqueness: table and key columns as listed in the report.
UNIQUE_KEYS = [
    ("dim_product", ["product_key"]),
    ("dim_product", ["sku"]),
    ("dim_channel", ["channel_key"]),
    ("dim_region", ["region_key"]),
    ("cash_category", ["flow_category"]),
    ("sales_order_line", ["order_id"]),
    ("production_report", ["month_key", "product_key"]),
    ("inventory_report", ["month_key", "product_key"]),
    ("cash_posting", ["cashflow_id"]),
]


def check_unique_keys(m: Model) -> DataFrame:
    """Rows, distinct keys (a null counts as a value) and repeated keys per checked key."""
    frames = []
    for table, keys in UNIQUE_KEYS:
        distinct = m.raw(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count(F.lit(1)).alias("distinct_keys"), F.sum("_n").alias("row_count")
        )
        frames.append(
            distinct.select(
                F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
            )
        )
    x = _union(frames)
    return x.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_keys"))


def orphan_flags(m: Model) -> dict[str, DataFrame]:
    """Current rows of each raw fact with ``_orphan`` true when any key misses its dimension."""
    prods = m.products.select("product_key", F.lit(True).alias("_p"))
    chans = F.broadcast(m.channels.select("channel_key", F.lit(True).alias("_c")))
    regs = F.broadcast(m.regions.select("region_key", F.lit(True).alias("_r")))
    cats = F.broadcast(m.categories.select("flow_category", F.lit(True).alias("_k")))
    sales = m.current_sales_core.join(prods, "product_key", "left").join(chans, "channel_key", "left").join(regs, "region_key", "left")
    sales = sales.withColumn("_orphan", F.col("_p").isNull() | F.col("_c").isNull() | F.col("_r").isNull())
    prod = m.current_production.join(prods, "product_key", "left").withColumn("_orphan", F.col("_p").isNull())
    inv = m.current_inventory.join(prods, "product_key", "left").withColumn("_orphan", F.col("_p").isNull())
    cash = m.distinct_postings.join(cats, "flow_category", "left").withColumn("_orphan", F.col("_k").isNull())
    return {"sales": sales, "production": prod, "inventory": inv, "cash": cash}


def check_orphan_keys(m: Model) -> DataFrame:
    """Rows checked and rows with at least one missing dimension key, per fact."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if("_orphan").alias("orphan_rows")).select(
            F.lit(name).alias("fact_name"), "rows_checked", "orphan_rows"
        )
        for name, df in orphan_flags(m).items()
    ]
    return _union(frames)


def list_orphan_rows(m: Model) -> DataFrame:
    """The orphan rows themselves: fact name and the row's identifying key."""
    ids = {
        "sales": F.col("order_id"),
        "production": F.format_string("%d/%d", F.col("month_key"), F.col("product_key")),
        "inventory": F.format_string("%d/%d", F.col("month_key"), F.col("product_key")),
        "cash": F.col("cashflow_id"),
    }
    return _union(
        [df.filter("_orphan").select(F.lit(n).alias("fact_name"), ids[n].alias("row_key")) for n, df in orphan_flags(m).items()]
    )


def violations(rule: Column) -> Column:
    """Counts rows where the rule is false or unknown."""
    return F.count_if(~F.coalesce(rule, F.lit(False)))


def sales_rules() -> dict[str, Column]:
    """What must hold for every sales line."""
    c = F.col
    return {
        "sales_ordered_positive": c("ordered_qty") > 0,
        "sales_shipped_range": (c("shipped_qty") >= 0) & (c("shipped_qty") <= c("ordered_qty")),
        "sales_amount_positive": c("net_sales") > 0,
        "sales_ship_after_order": c("shipped_date").isNull() | (c("shipped_date") >= c("order_date")),
    }


def check_row_rules(m: Model) -> DataFrame:
    """Rows breaking each declared row rule, on current raw facts and the product dimension."""
    c = F.col
    prod_rules = {"production_nonnegative": (c("planned_units") >= 0) & (c("actual_good_units") >= 0) & (c("defect_units") >= 0)}
    inv_cols = [
        "beginning_inventory_qty", "production_receipts_qty", "demand_qty", "shipped_qty", "ending_inventory_qty",
        "stockout_qty", "warehouse_capacity_qty",
    ]
    inv_rules = {"inventory_nonnegative": reduce(lambda a, b: a & b, [c(x) >= 0 for x in inv_cols])}
    cash_rules = {"cash_nonzero": c("signed_amount") != 0}
    dim_rules = {
        "product_family_code": c("product_family").isin("L", "H"),
        "product_cost_present": c("standard_unit_cost").isNotNull(),
    }
    frames = []
    for df, rules in [
        (m.current_sales_core, sales_rules()),
        (m.current_production, prod_rules),
        (m.current_inventory, inv_rules),
        (m.distinct_postings, cash_rules),
        (m.products, dim_rules),
    ]:
        names = list(rules)
        one = df.agg(F.count(F.lit(1)).alias("rows_checked"), *[violations(rules[n]).alias(n) for n in names])
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        frames.append(one.selectExpr("rows_checked", f"stack({len(names)}, {stack}) as (rule_name, violations)"))
    return _union(frames).select("rule_name", F.col("rows_checked").cast("bigint"), F.col("violations").cast("bigint"))


def check_inventory_balance(m: Model) -> DataFrame:
    """Current stock rows where opening + receipts - shipments differs from ending stock."""
    inv = m.current_inventory
    diff = (
        F.col("beginning_inventory_qty").cast("bigint") + F.col("production_receipts_qty").cast("bigint")
        - F.col("shipped_qty").cast("bigint") - F.col("ending_inventory_qty").cast("bigint")
    )
    return inv.select("month_key", "product_key", diff.alias("difference")).filter(F.col("difference") != 0)


def run_checks(m: Model) -> DataFrame:
    """The build's named checks stacked as actual, expected and status."""
    prods = m.products.select("product_key", "product_family")
    s = m.sales.join(prods, "product_key", "left").agg(
        sum_money("net_sales").alias("sales_total"),
        sum_money(F.when(F.col("product_family") == "L", F.col("net_sales"))).alias("sales_family_L"),
        sum_money(F.when(F.col("product_family") == "H", F.col("net_sales"))).alias("sales_family_H"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_order_ids"),
    )
    ctl = m.raw("sales_control").agg(
        sum_money("amount").alias("e_sales_total"),
        sum_money(F.when(F.col("product_family") == "L", F.col("amount"))).alias("e_sales_family_L"),
        sum_money(F.when(F.col("product_family") == "H", F.col("amount"))).alias("e_sales_family_H"),
    )
    cash = m.cash.agg(
        sum_money(F.when(F.col("flow_direction") == "Inflow", F.col("amount"))).alias("cash_inflow"),
        sum_money(F.when(F.col("flow_direction") == "Outflow", F.col("amount"))).alias("cash_outflow"),
        sum_money("signed_amount").alias("ending_cash"),
    )
    cctl = m.raw("cash_control").agg(
        sum_money("inflow").alias("e_cash_inflow"),
        sum_money("outflow").alias("e_cash_outflow"),
        F.max_by("closing_balance", "quarter_seq").cast(MONEY).alias("e_ending_cash"),
    )
    orphans = check_orphan_keys(m).filter(F.col("fact_name") == "sales").select(F.col("orphan_rows").alias("orphan_sales_lines"))
    rules = check_row_rules(m).agg(F.sum("violations").alias("rule_violations"))
    balance = check_inventory_balance(m).agg(F.count(F.lit(1)).alias("inventory_balance_breaks"))
    one = with_totals(s, ctl, cash, cctl, orphans, rules, balance)
    specs = [
        ("sales_total", "sales_total", "e_sales_total"),
        ("sales_family_L", "sales_family_L", "e_sales_family_L"),
        ("sales_family_H", "sales_family_H", "e_sales_family_H"),
        ("cash_inflow", "cash_inflow", "e_cash_inflow"),
        ("cash_outflow", "cash_outflow", "e_cash_outflow"),
        ("ending_cash", "ending_cash", "e_ending_cash"),
        ("duplicate_order_ids", "duplicate_order_ids", None),
        ("orphan_sales_lines", "orphan_sales_lines", None),
        ("rule_violations", "rule_violations", None),
        ("inventory_balance_breaks", "inventory_balance_breaks", None),
    ]
    # One reshaping expression over the one-row frame: the combined plan is analysed once.
    pairs = ", ".join(
        f"'{name}', CAST(`{a}` AS DECIMAL(18,2)), CAST({f'`{e}`' if e else '0'} AS DECIMAL(18,2))" for name, a, e in specs
    )
    x = one.selectExpr(f"stack({len(specs)}, {pairs}) AS (check_name, actual_value, expected_value)")
    return x.withColumn("status", check_status("actual_value", "expected_value"))


def quality_summary(m: Model, checks: DataFrame | None = None) -> DataFrame:
    """One row: calendar coverage, number of checks and failures, overall status."""
    checks = (checks if checks is not None else run_checks(m)).agg(
        F.count(F.lit(1)).cast("int").alias("checks_total"),
        F.count_if(F.col("status") == "FAIL").cast("int").alias("checks_failed"),
    )
    cal = m.calendar.agg(
        F.min("date_key").alias("first_month_key"),
        F.max("date_key").alias("last_month_key"),
        F.count(F.lit(1)).cast("int").alias("month_count"),
        F.count_distinct("quarter_seq").cast("int").alias("quarter_count"),
    )
    return with_totals(cal, checks).withColumn(
        "overall_status", F.when(F.col("checks_failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )



# Reference SQL (DuckDB) over the raw tables as views.

CHECK_INVENTORY_BALANCE_SQL = f"""
WITH cur AS ({CURRENT_INVENTORY_SQL})
SELECT month_key, product_key,
       CAST(beginning_inventory_qty + production_receipts_qty - shipped_qty - ending_inventory_qty AS BIGINT) AS difference
FROM cur
WHERE beginning_inventory_qty + production_receipts_qty - shipped_qty - ending_inventory_qty <> 0
"""

CHECK_ORPHAN_KEYS_SQL = f"""
WITH s AS ({CURRENT_SALES_LINES_SQL}), p AS ({CURRENT_PRODUCTION_SQL}), i AS ({CURRENT_INVENTORY_SQL}),
c AS (SELECT DISTINCT ON (cashflow_id) * FROM cash_posting)
SELECT 'sales' AS fact_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product) OR product_key IS NULL
                          OR channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dim_channel)
                          OR region_key IS NULL OR region_key NOT IN (SELECT region_key FROM dim_region)) AS orphan_rows
FROM s
UNION ALL
SELECT 'production', count(*), count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product)) FROM p
UNION ALL
SELECT 'inventory', count(*), count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product)) FROM i
UNION ALL
SELECT 'cash', count(*), count(*) FILTER (WHERE flow_category NOT IN (SELECT flow_category FROM cash_category)) FROM c
"""

CHECK_CONTROL_TOTALS_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
a AS (SELECT quarter_seq, p.product_family, sum(net_sales) AS actual
      FROM s JOIN dim_product p ON s.product_key = p.product_key GROUP BY 1, 2)
SELECT k.quarter_seq, k.product_family, CAST(k.amount AS DECIMAL(18,2)) AS control_amount,
       CAST(coalesce(actual, 0) AS DECIMAL(18,2)) AS actual_amount,
       CAST(coalesce(actual, 0) - k.amount AS DECIMAL(18,2)) AS difference,
       CASE WHEN abs(coalesce(actual, 0) - k.amount) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM sales_control k LEFT JOIN a ON k.quarter_seq = a.quarter_seq AND k.product_family = a.product_family
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'dim_product' AS table_name, 'product_key' AS key_columns, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_key FROM dim_product)) AS distinct_keys FROM dim_product
UNION ALL SELECT 'dim_product', 'sku', count(*), (SELECT count(*) FROM (SELECT DISTINCT sku FROM dim_product)) FROM dim_product
UNION ALL SELECT 'dim_channel', 'channel_key', count(*), (SELECT count(*) FROM (SELECT DISTINCT channel_key FROM dim_channel)) FROM dim_channel
UNION ALL SELECT 'dim_region', 'region_key', count(*), (SELECT count(*) FROM (SELECT DISTINCT region_key FROM dim_region)) FROM dim_region
UNION ALL SELECT 'cash_category', 'flow_category', count(*), (SELECT count(*) FROM (SELECT DISTINCT flow_category FROM cash_category)) FROM cash_category
UNION ALL SELECT 'sales_order_line', 'order_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id FROM sales_order_line)) FROM sales_order_line
UNION ALL SELECT 'production_report', 'month_key,product_key', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT month_key, product_key FROM production_report)) FROM production_report
UNION ALL SELECT 'inventory_report', 'month_key,product_key', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT month_key, product_key FROM inventory_report)) FROM inventory_report
UNION ALL SELECT 'cash_posting', 'cashflow_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT cashflow_id FROM cash_posting)) FROM cash_posting
"""

CHECK_UNIQUE_KEYS_REPORT_SQL = f"""
SELECT table_name, key_columns, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(row_count - distinct_keys AS BIGINT) AS duplicate_rows
FROM ({CHECK_UNIQUE_KEYS_SQL})
"""

CHECK_ROW_RULES_SQL = f"""
WITH s AS ({CURRENT_SALES_LINES_SQL}), p AS ({CURRENT_PRODUCTION_SQL}), i AS ({CURRENT_INVENTORY_SQL}),
c AS (SELECT * FROM cash_posting QUALIFY row_number() OVER (PARTITION BY cashflow_id ORDER BY posted_at) = 1)
SELECT 'sales_ordered_positive' AS rule_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(ordered_qty > 0, false)) AS violations FROM s
UNION ALL SELECT 'sales_shipped_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(shipped_qty >= 0 AND shipped_qty <= ordered_qty, false)) FROM s
UNION ALL SELECT 'sales_amount_positive', count(*), count(*) FILTER (WHERE NOT coalesce(net_sales > 0, false)) FROM s
UNION ALL SELECT 'sales_ship_after_order', count(*),
       count(*) FILTER (WHERE NOT coalesce(shipped_date IS NULL OR shipped_date >= order_date, false)) FROM s
UNION ALL SELECT 'production_nonnegative', count(*),
       count(*) FILTER (WHERE NOT coalesce(planned_units >= 0 AND actual_good_units >= 0 AND defect_units >= 0, false)) FROM p
UNION ALL SELECT 'inventory_nonnegative', count(*),
       count(*) FILTER (WHERE NOT coalesce(beginning_inventory_qty >= 0 AND production_receipts_qty >= 0 AND demand_qty >= 0
                                          AND shipped_qty >= 0 AND ending_inventory_qty >= 0 AND stockout_qty >= 0
                                          AND warehouse_capacity_qty >= 0, false)) FROM i
UNION ALL SELECT 'cash_nonzero', count(*), count(*) FILTER (WHERE NOT coalesce(signed_amount <> 0, false)) FROM c
UNION ALL SELECT 'product_family_code', count(*), count(*) FILTER (WHERE NOT coalesce(product_family IN ('L', 'H'), false))
  FROM dim_product
UNION ALL SELECT 'product_cost_present', count(*), count(*) FILTER (WHERE standard_unit_cost IS NULL) FROM dim_product
"""

CHECK_ROW_COUNTS_SQL = f"""
SELECT 'sales' AS table_name, (SELECT count(DISTINCT order_id) FROM sales_order_line) AS expected_rows,
       (SELECT count(*) FROM ({SALES_FACT_SQL})) + (SELECT count(DISTINCT order_id) FROM ({SALES_LINE_QUARANTINE_SQL}))
         AS actual_rows
UNION ALL SELECT 'production',
       (SELECT count(*) FROM (SELECT DISTINCT month_key, product_key FROM production_report
                              WHERE product_key IN (SELECT product_key FROM dim_product))),
       (SELECT count(*) FROM ({PRODUCTION_FACT_SQL}))
UNION ALL SELECT 'inventory',
       (SELECT count(*) FROM (SELECT DISTINCT month_key, product_key FROM inventory_report
                              WHERE product_key IN (SELECT product_key FROM dim_product))),
       (SELECT count(*) FROM ({INVENTORY_FACT_SQL}))
UNION ALL SELECT 'cash', (SELECT count(DISTINCT cashflow_id) FROM cash_posting WHERE signed_amount <> 0),
       (SELECT count(*) FROM ({CASH_FACT_SQL}))
UNION ALL SELECT 'product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'channel', (SELECT count(*) FROM dim_channel), (SELECT count(*) FROM dim_channel)
UNION ALL SELECT 'region', (SELECT count(*) FROM dim_region), (SELECT count(*) FROM dim_region)
"""

CHECK_ROW_COUNTS_REPORT_SQL = f"""
SELECT table_name, CAST(expected_rows AS BIGINT) AS expected_rows, CAST(actual_rows AS BIGINT) AS actual_rows,
       CASE WHEN expected_rows = actual_rows THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({CHECK_ROW_COUNTS_SQL})
"""

RUN_CHECKS_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), c AS ({CASH_FACT_SQL}),
sp AS (SELECT s.*, p.product_family FROM s LEFT JOIN dim_product p ON s.product_key = p.product_key),
v AS (
  SELECT 'sales_total' AS check_name, (SELECT sum(net_sales) FROM sp) AS a, (SELECT sum(amount) FROM sales_control) AS e
  UNION ALL SELECT 'sales_family_L', (SELECT sum(net_sales) FROM sp WHERE product_family = 'L'),
         (SELECT sum(amount) FROM sales_control WHERE product_family = 'L')
  UNION ALL SELECT 'sales_family_H', (SELECT sum(net_sales) FROM sp WHERE product_family = 'H'),
         (SELECT sum(amount) FROM sales_control WHERE product_family = 'H')
  UNION ALL SELECT 'cash_inflow', (SELECT sum(amount) FROM c WHERE flow_direction = 'Inflow'), (SELECT sum(inflow) FROM cash_control)
  UNION ALL SELECT 'cash_outflow', (SELECT sum(amount) FROM c WHERE flow_direction = 'Outflow'), (SELECT sum(outflow) FROM cash_control)
  UNION ALL SELECT 'ending_cash', (SELECT sum(signed_amount) FROM c),
         (SELECT closing_balance FROM cash_control ORDER BY quarter_seq DESC LIMIT 1)
  UNION ALL SELECT 'duplicate_order_ids', (SELECT count(*) - count(DISTINCT order_id) FROM s), 0
  UNION ALL SELECT 'orphan_sales_lines', (SELECT orphan_rows FROM ({CHECK_ORPHAN_KEYS_SQL}) WHERE fact_name = 'sales'), 0
  UNION ALL SELECT 'rule_violations', (SELECT sum(violations) FROM ({CHECK_ROW_RULES_SQL})), 0
  UNION ALL SELECT 'inventory_balance_breaks', (SELECT count(*) FROM ({CHECK_INVENTORY_BALANCE_SQL})), 0
)
SELECT check_name, CAST(a AS DECIMAL(18,2)) AS actual_value, CAST(e AS DECIMAL(18,2)) AS expected_value,
       CASE WHEN coalesce(abs(a - e) < 0.01, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM v
"""

LIST_ORPHAN_ROWS_SQL = f"""
WITH s AS ({CURRENT_SALES_LINES_SQL}), p AS ({CURRENT_PRODUCTION_SQL}), i AS ({CURRENT_INVENTORY_SQL}),
c AS (SELECT DISTINCT ON (cashflow_id) * FROM cash_posting)
SELECT 'sales' AS fact_name, order_id AS row_key FROM s
WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_product)
   OR channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dim_channel)
   OR region_key IS NULL OR region_key NOT IN (SELECT region_key FROM dim_region)
UNION ALL SELECT 'production', printf('%d/%d', month_key, product_key) FROM p WHERE product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'inventory', printf('%d/%d', month_key, product_key) FROM i WHERE product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'cash', cashflow_id FROM c WHERE flow_category NOT IN (SELECT flow_category FROM cash_category)
"""
