"""The analytic model: current raw rows, the four built facts and the calendar.

``Model`` reads the raw extracts of one data folder and exposes the built
tables as lazy DataFrames.  Building nothing eagerly lets Catalyst prune
columns and push filters from each report down to the Parquet scans; a
fact used twice inside one report plan is computed once through exchange
reuse.

Joins to the fixed, tiny dimensions (channels, regions, cash categories)
are broadcast.  The product dimension grows with the data, so its joins
carry no hint: Spark broadcasts it only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
size at run time) and otherwise uses a sort-merge join with skew splitting.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorylens.functions.labels import UNMAPPED, inventory_status, order_status
from factorylens.functions.numeric import ratio_half_up
from factorylens.functions.periods import (
    FIRST_MONTH_KEY,
    SPAN_MONTHS,
    build_calendar,
    in_span,
    month_key_of,
    quarter_seq_of_date,
    quarter_seq_of_key,
)
from factorylens.operators.latest import latest_by_key
from factorylens.sources.extracts import read_raw

# Quarantine reason codes of the sales fact, in rule order.
SALES_REJECT_REASONS = (
    "bad_ordered_qty",
    "bad_shipped_qty",
    "bad_amount",
    "date_out_of_span",
    "ship_before_order",
    "null_channel",
    "unknown_product",
    "unknown_channel",
    "unknown_region",
    "missing_cost",
)

# Lowest price factor used to gross up net sales.
MIN_PRICE_FACTOR = 0.80
# Overtime starts above this utilization; hours per month of full overtime.
OVERTIME_THRESHOLD = 0.82
OVERTIME_HOURS = 160
# Days of supply reported when there is stock but no demand.
DAYS_OF_SUPPLY_NO_DEMAND = 90


# Tasks that share the lines of one product while its attributes are joined.
PRODUCT_SPREAD = 16


def sales_reject_reasons(
    lines: DataFrame,
    products: DataFrame,
    channels: DataFrame,
    regions: DataFrame,
    first_month_key: int = FIRST_MONTH_KEY,
    months: int = SPAN_MONTHS,
) -> DataFrame:
    """Current lines with their dimension attributes and an array ``reasons`` of failed rules."""
    p = products.select(
        "product_key", F.col("standard_unit_cost").alias("_cost"), F.lit(True).alias("_p_found")
    )
    c = F.broadcast(
        channels.select("channel_key", "price_factor", "payment_term_days", F.lit(True).alias("_c_found"))
    )
    r = F.broadcast(regions.select("region_key", F.lit(True).alias("_r_found")))
    # A product sold in a large share of all lines would meet its attributes in one task: spread its lines.
    p = p.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SPREAD - 1))))
    spread = lines.withColumn("_spread", F.pmod(F.hash("order_id"), F.lit(PRODUCT_SPREAD)))
    x = spread.join(p, ["product_key", "_spread"], "left").drop("_spread").join(c, "channel_key", "left").join(r, "region_key", "left")
    p_found = F.coalesce(F.col("_p_found"), F.lit(False))
    checks: list[tuple[str, Column]] = [
        ("bad_ordered_qty", ~F.coalesce(F.col("ordered_qty") > 0, F.lit(False))),
        (
            "bad_shipped_qty",
            ~F.coalesce((F.col("shipped_qty") >= 0) & (F.col("shipped_qty") <= F.col("ordered_qty")), F.lit(False)),
        ),
        ("bad_amount", ~F.coalesce(F.col("net_sales") > 0, F.lit(False))),
        ("date_out_of_span", ~F.coalesce(in_span("order_date", first_month_key, months), F.lit(False))),
        ("ship_before_order", F.coalesce(F.col("shipped_date") < F.col("order_date"), F.lit(False))),
        ("null_channel", F.col("channel_key").isNull()),
        ("unknown_product", ~p_found),
        ("unknown_channel", F.col("channel_key").isNotNull() & F.col("_c_found").isNull()),
        ("unknown_region", F.col("_r_found").isNull()),
        ("missing_cost", p_found & F.col("_cost").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda v: v.isNotNull()
    )
    return x.withColumn("reasons", reasons)


def sales_fact_from_classified(
    classified: DataFrame, first_month_key: int = FIRST_MONTH_KEY
) -> DataFrame:
    """Typed sales fact from classified lines that passed every rule."""
    kept = classified.filter(F.size("reasons") == 0)
    net = F.col("net_sales")
    full = F.col("shipped_qty") == F.col("ordered_qty")
    on_time = full & F.col("promised_date").isNotNull() & (F.col("shipped_date") <= F.col("promised_date"))
    gross = F.round(net / F.greatest(F.lit(MIN_PRICE_FACTOR).cast("decimal(8,4)"), F.col("price_factor")), 2).cast(
        "decimal(14,2)"
    )
    cogs = F.round(F.col("_cost") * F.col("ordered_qty"), 2).cast("decimal(14,2)")
    return kept.select(
        "order_id",
        month_key_of("order_date").alias("order_date_key"),
        quarter_seq_of_date("order_date", first_month_key).alias("quarter_seq"),
        "order_date",
        "promised_date",
        "shipped_date",
        "product_key",
        "channel_key",
        "region_key",
        "ordered_qty",
        "shipped_qty",
        F.round(net / F.col("ordered_qty"), 2).cast("decimal(12,2)").alias("unit_price"),
        gross.alias("gross_sales"),
        (gross - net).cast("decimal(14,2)").alias("discount_amount"),
        net.cast("decimal(14,2)").alias("net_sales"),
        F.col("_cost").cast("decimal(12,2)").alias("unit_cost"),
        cogs.alias("cogs"),
        (net - cogs).cast("decimal(14,2)").alias("gross_profit"),
        F.datediff("shipped_date", "order_date").cast("int").alias("delivery_days"),
        F.coalesce(on_time, F.lit(False)).cast("int").alias("on_time_flag"),
        F.coalesce(full, F.lit(False)).cast("int").alias("full_fill_flag"),
        order_status("ordered_qty", "shipped_qty").alias("order_status"),
        F.col("payment_term_days").cast("int").alias("payment_term_days"),
    )


def sales_quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """One row per (order_id, reason) of lines that failed a rule."""
    return classified.filter(F.size("reasons") > 0).select(
        "order_id", F.explode("reasons").alias("reason"), "extracted_at"
    )


def production_fact(current: DataFrame, products: DataFrame, first_month_key: int = FIRST_MONTH_KEY) -> DataFrame:
    """Production fact: reported columns, business quarter, utilization and overtime."""
    known = current.join(products.select("product_key"), "product_key", "left_semi")
    produced = F.col("actual_good_units").cast("bigint") + F.col("defect_units").cast("bigint")
    cap = F.col("capacity_allocated_units")
    util = F.when(cap == 0, F.lit(0.0)).otherwise(ratio_half_up(produced, cap, 4, scale=0)).cast("decimal(8,4)")
    overtime = F.round(
        F.greatest(F.lit(0).cast("decimal(8,4)"), F.col("capacity_utilization") - F.lit(OVERTIME_THRESHOLD).cast("decimal(8,4)"))
        * F.lit(OVERTIME_HOURS),
        1,
    ).cast("decimal(10,1)")
    return (
        known.withColumn("capacity_utilization", util)
        .withColumn("overtime_hours", overtime)
        .select(
            "month_key",
            quarter_seq_of_key("month_key", first_month_key).alias("quarter_seq"),
            "product_key",
            "planned_units",
            "actual_good_units",
            "defect_units",
            "capacity_allocated_units",
            "downtime_hours",
            "overtime_hours",
            "capacity_utilization",
        )
    )


def days_of_supply(ending: str | Column, demand: str | Column) -> Column:
    """``ending / demand * 30`` half-up to one place; 90 with stock and no demand, else 0."""
    e = F.col(ending) if isinstance(ending, str) else ending
    d = F.col(demand) if isinstance(demand, str) else demand
    exact = ratio_half_up(e.cast("bigint") * 30, d, 1, scale=0)
    return (
        F.when(d == 0, F.when(e > 0, F.lit(DAYS_OF_SUPPLY_NO_DEMAND)).otherwise(F.lit(0)))
        .otherwise(exact)
        .cast("decimal(10,1)")
    )


def inventory_fact(current: DataFrame, products: DataFrame) -> DataFrame:
    """Month-end stock fact: value, days of supply and stock status."""
    p = products.select("product_key", F.col("standard_unit_cost").alias("_cost"))
    x = current.join(p, "product_key", "inner").withColumn(
        "days_of_supply", days_of_supply("ending_inventory_qty", "demand_qty")
    )
    return x.select(
        "month_key",
        "product_key",
        "beginning_inventory_qty",
        "production_receipts_qty",
        "demand_qty",
        "shipped_qty",
        "ending_inventory_qty",
        "stockout_qty",
        (F.col("ending_inventory_qty") * F.col("_cost")).cast("decimal(14,2)").alias("inventory_value"),
        "warehouse_capacity_qty",
        "days_of_supply",
        inventory_status("stockout_qty", "days_of_supply", "demand_qty").alias("inventory_status"),
    )


def cash_fact(postings: DataFrame, categories: DataFrame, first_month_key: int = FIRST_MONTH_KEY) -> DataFrame:
    """Cash fact from distinct postings: one row per non-zero posting with direction, amount, label and periods."""
    distinct = postings
    cats = F.broadcast(categories.select("flow_category", F.col("category_label").alias("_label")))
    x = distinct.filter(F.col("signed_amount") != 0).join(cats, "flow_category", "left")
    amt = F.col("signed_amount")
    return x.select(
        "cashflow_id",
        month_key_of("transaction_date").alias("date_key"),
        "transaction_date",
        quarter_seq_of_date("transaction_date", first_month_key).alias("quarter_seq"),
        F.when(amt > 0, F.lit("Inflow")).otherwise(F.lit("Outflow")).alias("flow_direction"),
        "flow_category",
        F.coalesce(F.col("_label"), F.lit(UNMAPPED)).alias("flow_category_label"),
        F.abs(amt).cast("decimal(18,2)").alias("amount"),
        amt.cast("decimal(18,2)").alias("signed_amount"),
        "control_source",
    )


# Column stamping when each row of a versioned extract left its source system.
VERSION_STAMPS = {
    "sales_order_line": "extracted_at",
    "production_report": "reported_at",
    "inventory_report": "reported_at",
    "cash_posting": "posted_at",
}


class Model:
    """Raw extracts of one data folder and the model built from them.

    With ``as_of`` only extract rows stamped at or before that time are
    seen, which rebuilds the model as an earlier run saw it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        first_month_key: int = FIRST_MONTH_KEY,
        months: int = SPAN_MONTHS,
        validate: bool = True,
        as_of: str | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self.data_dir = data_dir
        self.first_month_key = first_month_key
        self.months = months
        self._validate = validate
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """A raw table with its declared schema."""
        if table not in self._raw:
            df = read_raw(self.spark, self.data_dir, table, validate=self._validate)
            stamp = VERSION_STAMPS.get(table)
            if self.as_of is not None and stamp:
                df = df.filter(F.col(stamp) <= F.lit(self.as_of).cast("timestamp_ntz"))
            self._raw[table] = df
        return self._raw[table]

    # Current versions of the versioned extracts.
    @cached_property
    def current_sales_lines(self) -> DataFrame:
        """Every column of the current version of each order line, free-text note included."""
        return latest_by_key(self.raw("sales_order_line"), ["order_id"], "extracted_at")

    @cached_property
    def current_sales_core(self) -> DataFrame:
        """Current order lines without the free-text note.

        The merge carries whole rows through its aggregate, where the
        optimizer cannot prune fields, so columns no report reads are
        dropped before it.
        """
        return latest_by_key(self.raw("sales_order_line").drop("order_note"), ["order_id"], "extracted_at")

    @cached_property
    def current_production(self) -> DataFrame:
        return latest_by_key(self.raw("production_report"), ["month_key", "product_key"], "reported_at")

    @cached_property
    def current_inventory(self) -> DataFrame:
        return latest_by_key(self.raw("inventory_report"), ["month_key", "product_key"], "reported_at")

    @cached_property
    def distinct_postings(self) -> DataFrame:
        """One row per posting id (re-sends are copies), without the free-text memo."""
        return latest_by_key(self.raw("cash_posting").drop("memo"), ["cashflow_id"], "posted_at")

    # Dimensions.
    @property
    def products(self) -> DataFrame:
        return self.raw("dim_product")

    @property
    def channels(self) -> DataFrame:
        return self.raw("dim_channel")

    @property
    def regions(self) -> DataFrame:
        return self.raw("dim_region")

    @property
    def categories(self) -> DataFrame:
        return self.raw("cash_category")

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.spark, self.first_month_key, self.months)

    # Built facts.
    @cached_property
    def classified_sales_lines(self) -> DataFrame:
        return sales_reject_reasons(
            self.current_sales_core, self.products, self.channels, self.regions, self.first_month_key, self.months
        )

    @cached_property
    def sales(self) -> DataFrame:
        return sales_fact_from_classified(self.classified_sales_lines, self.first_month_key)

    @cached_property
    def sales_quarantine(self) -> DataFrame:
        return sales_quarantine_from_classified(self.classified_sales_lines)

    @cached_property
    def production(self) -> DataFrame:
        return production_fact(self.current_production, self.products, self.first_month_key)

    @cached_property
    def inventory(self) -> DataFrame:
        return inventory_fact(self.current_inventory, self.products)

    @cached_property
    def cash(self) -> DataFrame:
        return cash_fact(self.distinct_postings, self.categories, self.first_month_key)

    @property
    def last_month_key(self) -> int:
        from factorylens.functions.periods import last_month_key

        return last_month_key(self.first_month_key, self.months)

    @property
    def quarters(self) -> int:
        return (self.months + 2) // 3


# Reference SQL (DuckDB) for the current rows and built facts, over the raw tables as views.
# The span is January 2021 to December 2025.


def sql_half_up(a: str, b: str, places: int) -> str:
    """SQL text: integer ``a / b`` rounded half away from zero to ``places`` decimals (null when b = 0)."""
    unit = 10**places
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE sign({a}) * sign({b}) * "
        f"((2 * {unit} * abs(CAST({a} AS HUGEINT)) + abs({b})) // (2 * abs(CAST({b} AS HUGEINT)))) / {unit}.0 END)"
    )


SQL_QUARTER_OF_DATE = "CAST(((year({d}) - 2021) * 12 + month({d}) - 1) // 3 + 1 AS INTEGER)"
SQL_QUARTER_OF_KEY = "CAST((({k} // 100 - 2021) * 12 + {k} % 100 - 1) // 3 + 1 AS INTEGER)"

CURRENT_SALES_LINES_SQL = """
SELECT * FROM sales_order_line
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
"""

SALES_CLASSIFIED_SQL = f"""
WITH cur AS ({CURRENT_SALES_LINES_SQL})
SELECT c.*, p.standard_unit_cost AS cost, p.product_key IS NOT NULL AS p_found,
       ch.price_factor, ch.payment_term_days, ch.channel_key IS NOT NULL AS c_found,
       r.region_key IS NOT NULL AS r_found,
       list_filter([
         CASE WHEN NOT coalesce(c.ordered_qty > 0, false) THEN 'bad_ordered_qty' END,
         CASE WHEN NOT coalesce(c.shipped_qty >= 0 AND c.shipped_qty <= c.ordered_qty, false) THEN 'bad_shipped_qty' END,
         CASE WHEN NOT coalesce(c.net_sales > 0, false) THEN 'bad_amount' END,
         CASE WHEN NOT coalesce(c.order_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31', false) THEN 'date_out_of_span' END,
         CASE WHEN coalesce(c.shipped_date < c.order_date, false) THEN 'ship_before_order' END,
         CASE WHEN c.channel_key IS NULL THEN 'null_channel' END,
         CASE WHEN p.product_key IS NULL THEN 'unknown_product' END,
         CASE WHEN c.channel_key IS NOT NULL AND ch.channel_key IS NULL THEN 'unknown_channel' END,
         CASE WHEN r.region_key IS NULL THEN 'unknown_region' END,
         CASE WHEN p.product_key IS NOT NULL AND p.standard_unit_cost IS NULL THEN 'missing_cost' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM cur c
LEFT JOIN dim_product p ON c.product_key = p.product_key
LEFT JOIN dim_channel ch ON c.channel_key = ch.channel_key
LEFT JOIN dim_region r ON c.region_key = r.region_key
"""

SALES_LINE_QUARANTINE_SQL = f"""
SELECT order_id, unnest(reasons) AS reason, extracted_at FROM ({SALES_CLASSIFIED_SQL}) WHERE len(reasons) > 0
"""

_UNIT_PRICE = sql_half_up("CAST(net_sales * 100 AS HUGEINT)", "CAST(ordered_qty AS HUGEINT) * 100", 2)
_GROSS = sql_half_up(
    "CAST(net_sales * 1000000 AS HUGEINT)", "CAST(greatest(0.80, price_factor) * 1000000 AS HUGEINT)", 2
)

SALES_FACT_SQL = f"""
SELECT order_id,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_date_key,
       {SQL_QUARTER_OF_DATE.format(d="order_date")} AS quarter_seq,
       order_date, promised_date, shipped_date, product_key, channel_key, region_key, ordered_qty, shipped_qty,
       CAST({_UNIT_PRICE} AS DECIMAL(12,2)) AS unit_price,
       CAST({_GROSS} AS DECIMAL(14,2)) AS gross_sales,
       CAST({_GROSS} - net_sales AS DECIMAL(14,2)) AS discount_amount,
       net_sales, CAST(cost AS DECIMAL(12,2)) AS unit_cost,
       CAST(round(cost * ordered_qty, 2) AS DECIMAL(14,2)) AS cogs,
       CAST(net_sales - round(cost * ordered_qty, 2) AS DECIMAL(14,2)) AS gross_profit,
       CAST(shipped_date - order_date AS INTEGER) AS delivery_days,
       CASE WHEN shipped_qty = ordered_qty AND promised_date IS NOT NULL AND shipped_date <= promised_date
            THEN 1 ELSE 0 END AS on_time_flag,
       CASE WHEN shipped_qty = ordered_qty THEN 1 ELSE 0 END AS full_fill_flag,
       CASE WHEN shipped_qty = ordered_qty THEN 'Completed' WHEN shipped_qty = 0 THEN 'Backorder'
            ELSE 'Partial' END AS order_status,
       payment_term_days
FROM ({SALES_CLASSIFIED_SQL})
WHERE len(reasons) = 0
"""

SALES_LINE_LABELS_SQL = f"""
WITH cur AS ({CURRENT_SALES_LINES_SQL})
SELECT c.order_id, coalesce(p.product_family, 'Unmapped') AS product_family, coalesce(p.sku, 'Unmapped') AS sku,
       coalesce(ch.channel_name, 'Unmapped') AS channel_name, coalesce(r.region_name, 'Unmapped') AS region_name,
       CASE WHEN c.order_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
            THEN {SQL_QUARTER_OF_DATE.format(d="c.order_date")} ELSE 0 END AS quarter_seq
FROM cur c
LEFT JOIN dim_product p ON c.product_key = p.product_key
LEFT JOIN dim_channel ch ON c.channel_key = ch.channel_key
LEFT JOIN dim_region r ON c.region_key = r.region_key
"""

CURRENT_INVENTORY_SQL = """
SELECT * FROM inventory_report
QUALIFY row_number() OVER (PARTITION BY month_key, product_key ORDER BY reported_at DESC) = 1
"""

_DOS = sql_half_up("ending_inventory_qty * 30", "demand_qty", 1)

INVENTORY_FACT_SQL = f"""
WITH cur AS ({CURRENT_INVENTORY_SQL}),
x AS (
  SELECT c.*, p.standard_unit_cost AS cost,
         CAST(CASE WHEN demand_qty = 0 THEN CASE WHEN ending_inventory_qty > 0 THEN 90 ELSE 0 END
                   ELSE {_DOS} END AS DECIMAL(10,1)) AS dos
  FROM cur c JOIN dim_product p ON c.product_key = p.product_key
)
SELECT month_key, product_key, beginning_inventory_qty, production_receipts_qty, demand_qty, shipped_qty,
       ending_inventory_qty, stockout_qty, CAST(ending_inventory_qty * cost AS DECIMAL(14,2)) AS inventory_value,
       warehouse_capacity_qty, dos AS days_of_supply,
       CASE WHEN stockout_qty > 0 THEN 'Stockout' WHEN dos > 45 THEN 'High'
            WHEN demand_qty > 0 AND dos < 8 THEN 'Low' ELSE 'Healthy' END AS inventory_status
FROM x
"""

CURRENT_PRODUCTION_SQL = """
SELECT * FROM production_report
QUALIFY row_number() OVER (PARTITION BY month_key, product_key ORDER BY reported_at DESC) = 1
"""

_UTIL = sql_half_up("CAST(actual_good_units AS BIGINT) + defect_units", "capacity_allocated_units", 4)

PRODUCTION_FACT_SQL = f"""
WITH cur AS ({CURRENT_PRODUCTION_SQL}),
x AS (
  SELECT c.*, CAST(CASE WHEN capacity_allocated_units = 0 THEN 0 ELSE {_UTIL} END AS DECIMAL(8,4)) AS util
  FROM cur c WHERE c.product_key IN (SELECT product_key FROM dim_product)
)
SELECT month_key, {SQL_QUARTER_OF_KEY.format(k="month_key")} AS quarter_seq, product_key, planned_units,
       actual_good_units, defect_units, capacity_allocated_units, downtime_hours,
       CAST(round(greatest(0, util - 0.82) * 160, 1) AS DECIMAL(10,1)) AS overtime_hours,
       util AS capacity_utilization
FROM x
"""

CASH_FACT_SQL = f"""
WITH d AS (SELECT * FROM cash_posting QUALIFY row_number() OVER (PARTITION BY cashflow_id ORDER BY posted_at) = 1)
SELECT cashflow_id,
       CAST(year(transaction_date) * 100 + month(transaction_date) AS INTEGER) AS date_key,
       transaction_date,
       {SQL_QUARTER_OF_DATE.format(d="transaction_date")} AS quarter_seq,
       CASE WHEN signed_amount > 0 THEN 'Inflow' ELSE 'Outflow' END AS flow_direction,
       d.flow_category, coalesce(k.category_label, 'Unmapped') AS flow_category_label,
       abs(signed_amount) AS amount, signed_amount, control_source
FROM d LEFT JOIN cash_category k ON d.flow_category = k.flow_category
WHERE signed_amount <> 0
"""
