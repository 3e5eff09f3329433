"""Management reviews: sales as reported, overloaded plants, late orders, backlog, receivables, and what moved the profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY, ratio, sum_long, sum_money, zero_money
from factorylens.functions.periods import month_index_of_key, month_key_of, span_month_keys
from factorylens.plans.model import CASH_FACT_SQL, INVENTORY_FACT_SQL, PRODUCTION_FACT_SQL, SALES_CLASSIFIED_SQL, SALES_FACT_SQL, Model

# A plant is overloaded above this share of its capacity; service counts as kept from this share of lines on time.
OVERLOAD_PERCENT, SERVICE_FLOOR_PERCENT = 90, 92
RECEIPTS = "customer_receipts"
# Utilisation from which a product's production counts as high, or as worth watching.
HIGH_LOAD, WATCHED_LOAD = "0.90", "0.80"


def sales_as_reported(m: Model) -> DataFrame:
    """Sales of every order month as they were known at the end of each later month.

    A version of an order line is known from the month it was extracted in until the
    next version arrives.  So it adds its figures in the one month and takes them back
    in the other, and running sums of these changes give every month end at once.  An
    order line has at most one version a month left when its versions are put in order.
    """
    stamp = F.greatest(month_key_of("extracted_at"), F.lit(m.first_month_key))
    figures = F.struct(month_key_of("order_date").alias("order_month"), F.lit(1).alias("line_count"),
                       "ordered_qty", "shipped_qty", "net_sales")
    known = m.raw("sales_order_line").groupBy("order_id", stamp.alias("since")).agg(F.max_by(figures, "extracted_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("since"))
    change = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    changes = known.withColumn("before", before).select("since", F.explode(change).alias("c")).filter("c.v is not null")
    names = ["line_count", "ordered_qty", "shipped_qty", "net_sales"]
    sums = changes.groupBy(F.col("c.v.order_month").alias("order_month"), F.col("since").alias("as_of_month")).agg(
        *[F.sum(F.col("c.sign") * F.col(f"c.v.{n}")).alias(n) for n in names])
    months = F.array(*map(F.lit, span_month_keys(m.first_month_key, m.months)))
    grid = m.calendar.select(F.col("date_key").alias("order_month"), F.explode(months).alias("as_of_month"))
    upto = Window.partitionBy("order_month").orderBy("as_of_month")
    x = grid.join(sums, ["order_month", "as_of_month"], "left")
    total = {n: F.coalesce(F.sum(n).over(upto), F.lit(0)).cast(MONEY if n == "net_sales" else "long") for n in names}
    return x.select("order_month", "as_of_month", *[v.alias(n) for n, v in total.items()]).filter("as_of_month >= order_month")


def capacity_overload_alerts(m: Model) -> DataFrame:
    """Runs of two or more months in which a plant was overloaded, with the on-time rate kept meanwhile.

    Facts are summed by product and month before they meet the plants, and a plant has
    one row a month when runs are looked for.
    """
    plants = m.products.select("product_key", "plant_code")
    produced = F.col("actual_good_units").cast("long") + F.col("defect_units").cast("long")
    load = m.production.groupBy("product_key", "month_key").agg(F.sum(produced).alias("units"), sum_long("capacity_allocated_units").alias("capacity"))
    load = load.join(plants, "product_key").groupBy("plant_code", "month_key").agg(F.sum("units").alias("units"), F.sum("capacity").alias("capacity"))
    lines = m.sales.groupBy("product_key", F.col("order_date_key").alias("month_key")).agg(
        sum_long("on_time_flag").alias("on_time"), F.count("*").alias("lines"))
    lines = lines.join(plants, "product_key").groupBy("plant_code", "month_key").agg(F.sum("on_time").alias("on_time"), F.sum("lines").alias("lines"))

    over = load.filter((F.col("capacity") > 0) & (F.col("units") * 100 > F.col("capacity") * OVERLOAD_PERCENT))
    # Months of one run differ from their position by the same number.
    order = Window.partitionBy("plant_code").orderBy("month_key")
    over = over.withColumn("run", month_index_of_key("month_key", m.first_month_key) - F.row_number().over(order))
    runs = over.join(lines, ["plant_code", "month_key"], "left").groupBy("plant_code", "run").agg(
        F.min("month_key").alias("first_month"), F.max("month_key").alias("last_month"), F.count("*").cast("int").alias("month_count"),
        F.max(ratio("units", "capacity")).alias("peak_utilization"), F.sum("on_time").alias("on_time"), F.sum("lines").alias("lines"))
    late = F.col("on_time") * 100 < F.col("lines") * SERVICE_FLOOR_PERCENT
    return runs.filter("month_count > 1").select(
        "plant_code", "first_month", "last_month", "month_count", "peak_utilization", ratio("on_time", "lines").alias("on_time_rate"),
        F.when(late, "below_floor").when(~late, "met").alias("service_status"))


def delivery_by_load(m: Model) -> DataFrame:
    """On-time delivery of order lines by how loaded their product's production was and whether stock ran out.

    Lines are summed by product and month before they meet the production and stock of that month.
    """
    lines = m.sales.groupBy("product_key", F.col("order_date_key").alias("month_key"), "quarter_seq").agg(
        F.count("*").alias("lines"), sum_long("on_time_flag").alias("on_time"), sum_long("delivery_days").alias("days"),
        F.count("delivery_days").alias("delivered"))
    load = F.col("capacity_utilization")
    band = F.when(F.col("capacity_allocated_units") > 0, F.when(load >= F.lit(HIGH_LOAD).cast("decimal(8,4)"), "high").when(
        load >= F.lit(WATCHED_LOAD).cast("decimal(8,4)"), "watch").otherwise("normal"))
    stock = F.when(F.col("stockout_qty") > 0, "stockout").otherwise("in_stock")
    month = ["product_key", "month_key"]
    x = lines.join(m.production.select(*month, band.alias("band")), month, "left").join(
        m.inventory.select(*month, stock.alias("stock")), month, "left")
    x = x.groupBy("quarter_seq", *[F.coalesce(c, F.lit("unknown")).alias(n) for c, n in (("band", "load_band"), ("stock", "stock_state"))])
    return x.agg(F.sum("lines").alias("order_count"), F.sum("on_time").alias("on_time_count"),
                 ratio(F.sum("on_time"), F.sum("lines")).alias("on_time_rate"),
                 ratio(F.sum("days"), F.sum("delivered")).alias("avg_delivery_days"))


def order_backlog(m: Model) -> DataFrame:
    """Units ordered but not shipped at every month end by product, their value, and the part that is overdue.

    A line changes the backlog when it is ordered and when it ships, and the overdue part
    from the first month end after the promised date on.  Running sums of these changes
    give every month end, so no line is repeated for the months it stays open.  What a
    partial shipment leaves stays open.
    """
    ordered, shipped = month_key_of("order_date"), month_key_of("shipped_date")
    # A date lies before a month's last day from the month of the following day on.
    late = month_key_of(F.date_add("promised_date", 1))
    left = F.col("ordered_qty") - F.col("shipped_qty")
    value_left = F.round(F.col("net_sales") * left / F.col("ordered_qty"), 2)
    none, no_money = F.lit(0).cast("long"), zero_money()

    def change(month: Column, lines: Column, units: Column, overdue: Column, value: Column) -> Column:
        return F.struct(month.alias("date_key"), lines.cast("long").alias("open_lines"), units.cast("long").alias("open_qty"),
                        overdue.cast("long").alias("overdue_qty"), value.cast(MONEY).alias("open_value"))

    # Months are null, and their changes dropped, where nothing shipped or nothing was promised.
    both = F.when(shipped.isNotNull() & late.isNotNull(), F.greatest(shipped, late))
    changes = F.array(
        change(ordered, F.lit(1), F.col("ordered_qty"), none, F.col("net_sales")),
        change(shipped, -F.when(left == 0, 1).otherwise(0), -F.col("shipped_qty"), none, value_left - F.col("net_sales")),
        change(F.when(late.isNotNull(), F.greatest(ordered, late)), none, none, F.col("ordered_qty"), no_money),
        change(both, none, none, -F.col("shipped_qty"), no_money))
    names = ["open_lines", "open_qty", "overdue_qty", "open_value"]
    sums = m.sales.select("product_key", F.explode(changes).alias("c")).select("product_key", "c.*").filter("date_key is not null").groupBy(
        "product_key", "date_key").agg(*[F.sum(n).alias(n) for n in names])
    months = F.array(*map(F.lit, span_month_keys(m.first_month_key, m.months)))
    grid = sums.select("product_key").distinct().withColumn("date_key", F.explode(months))
    upto = Window.partitionBy("product_key").orderBy("date_key")
    x = grid.join(sums, ["product_key", "date_key"], "left")
    total = [F.coalesce(F.sum(n).over(upto), F.lit(0)).cast(MONEY if n == "open_value" else "long").alias(n) for n in names]
    return x.select("date_key", "product_key", *total).filter("open_lines > 0")


def receivables_schedule(m: Model) -> DataFrame:
    """What falls due from customers in each month by the payment terms, what they paid, and what stays open.

    Refunds reduce the receipts.  Months behind the calendar are included while anything falls due.
    """
    due = m.sales.groupBy(month_key_of(F.date_add("order_date", F.col("payment_term_days"))).alias("date_key")).agg(
        sum_money("net_sales").alias("due_amount"))
    paid = m.cash.filter(F.col("flow_category") == RECEIPTS).groupBy("date_key").agg(sum_money("signed_amount").alias("received_amount"))
    x = due.join(paid, "date_key", "full_outer").select(
        "date_key", *[F.coalesce(c, zero_money()).alias(c) for c in ("due_amount", "received_amount")])
    # One row per month, so the running balance is short whatever the number of lines.
    balance = F.sum(F.col("due_amount") - F.col("received_amount")).over(Window.orderBy("date_key"))
    return x.withColumn("open_balance", balance.cast(MONEY))


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(19,0)")


def _per(cents: Column, units: Column) -> Column:
    """Whole cents over units as money, rounded half-up from the exact quotient; null without units."""
    half_up = F.call_function("div", F.abs(cents) * 2 + units, units * 2)
    return (F.when(cents < 0, -half_up).otherwise(half_up).cast("decimal(19,0)") / 100).cast(MONEY)


def profit_bridge(m: Model) -> DataFrame:
    """Each channel's change in gross profit from quarter to quarter by volume, price, discount and unit cost.

    Every effect changes one factor of units times (list price - discount - cost) per
    unit, so the four add up to the whole change.  Quarters without lines have no price
    to compare: the effects are null, and the missing profit counts as 0.
    """
    sums = m.sales.groupBy("channel_key", "quarter_seq").agg(
        sum_long("ordered_qty").alias("units"), *[sum_money(c).alias(c) for c in ("gross_sales", "discount_amount", "cogs", "gross_profit")])
    grid = m.channels.select("channel_key", F.explode(F.sequence(F.lit(1), F.lit(m.quarters))).alias("quarter_seq"))
    order = Window.partitionBy("channel_key").orderBy("quarter_seq")
    x = grid.join(sums, ["channel_key", "quarter_seq"], "left")
    x = x.select("*", *[F.lag(c).over(order).alias(f"{c}_0") for c in sums.columns[2:]]).filter("quarter_seq > 1")
    u0, u1 = (F.col(c).cast("decimal(18,0)") for c in ("units_0", "units"))

    def beyond(amount: str) -> Column:
        """How far an amount lies above what this quarter's units had come to at the prior quarter's rate."""
        return _per(_cents(amount) * u0 - _cents(f"{amount}_0") * u1, u0)

    change = F.coalesce("gross_profit", zero_money()) - F.coalesce("gross_profit_0", zero_money())
    return x.select(
        "channel_key", "quarter_seq", change.cast(MONEY).alias("profit_change"),
        _per(_cents("gross_profit_0") * (u1 - u0), u0).alias("volume_effect"), beyond("gross_sales").alias("price_effect"),
        (-beyond("discount_amount")).cast(MONEY).alias("discount_effect"), (-beyond("cogs")).cast(MONEY).alias("cost_effect"))


def sales_quarantine_summary(m: Model) -> DataFrame:
    """Rejected order lines per reason and order month, and their share of the month's lines.

    A line that breaks several rules counts under each.  Lines are checked once: each
    counts for its month, and for every reason it has.
    """
    lines = m.classified_sales_lines.select(month_key_of("order_date").alias("date_key"), "reasons")
    counted = lines.select("date_key", F.explode(F.concat(F.array(F.lit("")), "reasons")).alias("reason")).groupBy(
        "date_key", "reason").agg(F.count("*").alias("rejected_lines"))
    month_lines = F.max(F.when(F.col("reason") == "", F.col("rejected_lines"))).over(Window.partitionBy("date_key"))
    return counted.withColumn("month_lines", month_lines).filter("reason != ''").select(
        "date_key", "reason", "rejected_lines", "month_lines", ratio("rejected_lines", "month_lines").alias("rejected_share"))


# Reference SQL (DuckDB) over the raw tables as views.

SALES_QUARANTINE_SUMMARY_SQL = f"""
WITH l AS (SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS date_key, reasons FROM ({SALES_CLASSIFIED_SQL})),
m AS (SELECT date_key, count(*) AS month_lines FROM l GROUP BY 1),
r AS (SELECT date_key, reason, count(*) AS rejected_lines FROM (SELECT date_key, unnest(reasons) AS reason FROM l) GROUP BY 1, 2)
SELECT r.*, month_lines, CAST(rejected_lines AS DOUBLE) / month_lines AS rejected_share FROM r JOIN m ON r.date_key IS NOT DISTINCT FROM m.date_key
"""

SALES_AS_REPORTED_SQL = """
WITH months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS k, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS ends
                FROM (SELECT DATE '2021-01-01' + to_months(CAST(range AS INTEGER)) AS d FROM range(60))),
known AS (SELECT a.k AS as_of_month, s.* FROM months a JOIN sales_order_line s ON s.extracted_at < a.ends
          QUALIFY row_number() OVER (PARTITION BY a.k, s.order_id ORDER BY s.extracted_at DESC) = 1)
SELECT o.k AS order_month, a.k AS as_of_month, count(order_id) AS line_count, CAST(coalesce(sum(ordered_qty), 0) AS BIGINT) AS ordered_qty,
       CAST(coalesce(sum(shipped_qty), 0) AS BIGINT) AS shipped_qty, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM months o JOIN months a ON a.k >= o.k
LEFT JOIN known ON known.as_of_month = a.k AND year(order_date) * 100 + month(order_date) = o.k
GROUP BY 1, 2
"""

CAPACITY_OVERLOAD_ALERTS_SQL = f"""
WITH load AS (SELECT plant_code, month_key, sum(CAST(actual_good_units AS BIGINT) + defect_units) AS units, sum(capacity_allocated_units) AS capacity
              FROM ({PRODUCTION_FACT_SQL}) f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
over AS (SELECT *, month_key // 100 * 12 + month_key % 100 - row_number() OVER (PARTITION BY plant_code ORDER BY month_key) AS run
         FROM load WHERE capacity > 0 AND units * 10 > capacity * 9),
runs AS (SELECT plant_code, min(month_key) AS first_month, max(month_key) AS last_month, CAST(count(*) AS INTEGER) AS month_count,
                max(CAST(units AS DOUBLE) / capacity) AS peak FROM over GROUP BY plant_code, run HAVING count(*) > 1),
x AS (SELECT r.*, (SELECT avg(CAST(on_time_flag AS DOUBLE)) FROM ({SALES_FACT_SQL}) s JOIN dim_product p ON s.product_key = p.product_key
                   WHERE p.plant_code = r.plant_code AND order_date_key BETWEEN first_month AND last_month) AS rate FROM runs r)
SELECT *, CASE WHEN rate < 0.92 THEN 'below_floor' WHEN rate IS NOT NULL THEN 'met' END AS service_status FROM x
"""

DELIVERY_BY_LOAD_SQL = f"""
WITH x AS (
  SELECT s.*, CASE WHEN coalesce(p.capacity_allocated_units, 0) = 0 THEN 'unknown' WHEN p.capacity_utilization >= 0.90 THEN 'high'
                   WHEN p.capacity_utilization >= 0.80 THEN 'watch' ELSE 'normal' END AS load_band,
         CASE WHEN i.product_key IS NULL THEN 'unknown' WHEN i.stockout_qty > 0 THEN 'stockout' ELSE 'in_stock' END AS stock_state
  FROM ({SALES_FACT_SQL}) s LEFT JOIN ({PRODUCTION_FACT_SQL}) p ON p.product_key = s.product_key AND p.month_key = s.order_date_key
  LEFT JOIN ({INVENTORY_FACT_SQL}) i ON i.product_key = s.product_key AND i.month_key = s.order_date_key)
SELECT quarter_seq, load_band, stock_state, count(*) AS order_count, CAST(sum(on_time_flag) AS BIGINT) AS on_time_count,
       avg(on_time_flag) AS on_time_rate, avg(delivery_days) AS avg_delivery_days
FROM x GROUP BY 1, 2, 3
"""

ORDER_BACKLOG_SQL = f"""
WITH ends AS (SELECT last_day(DATE '2021-01-01' + to_months(CAST(range AS INTEGER))) AS d FROM range(60)),
x AS (SELECT d, s.*, ordered_qty - CASE WHEN shipped_date <= d THEN shipped_qty ELSE 0 END AS units
      FROM ends JOIN ({SALES_FACT_SQL}) s ON order_date <= d),
v AS (SELECT *, abs(CAST(net_sales * 100 AS HUGEINT)) * units AS cents FROM x WHERE units > 0)
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, product_key, count(*) AS open_lines, CAST(sum(units) AS BIGINT) AS open_qty,
       CAST(coalesce(sum(units) FILTER (WHERE promised_date < d), 0) AS BIGINT) AS overdue_qty,
       CAST(sum(CAST(sign(net_sales) * ((2 * cents + ordered_qty) // (2 * ordered_qty)) AS BIGINT)) / 100.0 AS DECIMAL(18,2)) AS open_value
FROM v GROUP BY 1, 2
"""

RECEIVABLES_SCHEDULE_SQL = f"""
WITH moves AS (
  SELECT order_date + payment_term_days AS d, net_sales AS due, 0 AS received FROM ({SALES_FACT_SQL})
  UNION ALL SELECT transaction_date, 0, signed_amount FROM ({CASH_FACT_SQL}) WHERE flow_category = 'customer_receipts'),
months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, sum(due) AS due, sum(received) AS received FROM moves GROUP BY 1)
SELECT date_key, CAST(due AS DECIMAL(18,2)) AS due_amount, CAST(received AS DECIMAL(18,2)) AS received_amount,
       CAST(sum(due - received) OVER (ORDER BY date_key) AS DECIMAL(18,2)) AS open_balance
FROM months
"""
