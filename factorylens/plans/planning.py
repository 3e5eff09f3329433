"""Supply planning: demand grid, policies in force, exact allocations, stock roll-forward.

All allocations are exact: parts add up to their totals in whole units
(or cents), via the largest-remainder operator.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.functions.periods import add_months_to_key, month_index_of_key
from factorylens.operators.allocation import allocate_largest_remainder, allocate_oldest_first
from factorylens.operators.stock import rollforward_lost_sales
from factorylens.plans.model import INVENTORY_FACT_SQL, SALES_FACT_SQL, Model
from factorylens.session import materialize


def _span_months(m: Model) -> F.Column:
    """An array of every month key of the span."""
    return F.transform(F.sequence(F.lit(0), F.lit(m.months - 1)), lambda i: add_months_to_key(F.lit(m.first_month_key), i))


def product_months(m: Model, *cols: str) -> DataFrame:
    """Every product of the catalogue with every month of the span (products x months rows).

    Built with a generator on each product row, so its size is exactly the
    catalogue times the span and no join is involved.
    """
    return m.products.select("product_key", *cols, F.explode(_span_months(m)).alias("date_key"))


def demand_grid(m: Model) -> DataFrame:
    """Ordered units and line count for every product and month, 0 without orders."""
    sold = m.sales.groupBy("product_key", F.col("order_date_key").alias("date_key")).agg(
        F.sum(F.col("ordered_qty").cast("bigint")).alias("ordered_qty"), F.count(F.lit(1)).alias("line_count")
    )
    x = product_months(m).join(sold, ["product_key", "date_key"], "left")
    return x.select(
        "product_key",
        "date_key",
        F.coalesce("ordered_qty", F.lit(0).cast("bigint")).alias("ordered_qty"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
    )


def _policy_by_month(m: Model, policy: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Expand range policies to one row per (key, month) in force; the latest ``valid_from_month`` wins."""
    months = _span_months(m)
    x = policy.select(
        key, "valid_from_month", *values,
        F.explode(F.filter(months, lambda mk: (mk >= F.col("valid_from_month")) & (mk <= F.col("valid_to_month")))).alias("date_key"),
    )
    best = F.max_by(F.struct(*values), F.col("valid_from_month"))
    return x.groupBy(key, "date_key").agg(best.alias("_p")).select(key, "date_key", *[F.col(f"_p.{v}").alias(v) for v in values])


def effective_policy(m: Model) -> DataFrame:
    """Plant capacity, warehouse size and target stock in force for each product and month."""
    cap = _policy_by_month(m, m.raw("capacity_policy"), "plant_code", ["capacity_units", "warehouse_capacity_qty"])
    # The stock policy is a fixed handful of rows per family, so its monthly form is tiny.
    stock = F.broadcast(_policy_by_month(m, m.raw("stock_policy"), "product_family", ["target_qty"]))
    grid = product_months(m, "plant_code", "product_family", "launch_month_key")
    x = grid.join(cap, ["plant_code", "date_key"], "left").join(stock, ["product_family", "date_key"], "left")
    target = F.when(F.col("date_key") < F.col("launch_month_key"), F.lit(0)).otherwise(F.col("target_qty"))
    return x.select(
        "product_key",
        "date_key",
        "plant_code",
        F.col("capacity_units").alias("plant_capacity_units"),
        "warehouse_capacity_qty",
        target.cast("int").alias("target_qty"),
    )


def allocate_plant_capacity(m: Model) -> DataFrame:
    """Split each plant-month's capacity over its launched products by largest remainder on ordered units + 1."""
    pol = effective_policy(m).filter(F.col("plant_capacity_units").isNotNull())
    launched = m.products.select("product_key", "launch_month_key")
    x = (
        pol.join(demand_grid(m), ["product_key", "date_key"])
        .join(launched, "product_key")
        .filter(F.col("launch_month_key") <= F.col("date_key"))
    )
    out = allocate_largest_remainder(
        x, ["plant_code", "date_key"], "plant_capacity_units", F.col("ordered_qty") + 1, ["product_key"], "allocated_units"
    )
    return out.select("plant_code", "date_key", "product_key", "allocated_units")


def disaggregate_sales_controls(m: Model) -> DataFrame:
    """Spread quarter-family sales controls to months, then to order lines, exactly in cents."""
    # Lines feed both the monthly weights and the split to lines, so they are built once.
    lines = materialize(
        m.sales.join(m.products.select("product_key", "product_family"), "product_key").select(
            "order_id", "quarter_seq", "product_family", F.col("order_date_key").alias("date_key"),
            (F.col("net_sales") * 100).cast("bigint").alias("_cents"),
        )
    )
    monthly = lines.groupBy("quarter_seq", "product_family", "date_key").agg(F.sum("_cents").alias("_month_cents"))
    ctl = m.raw("sales_control").select(
        "quarter_seq", "product_family", (F.col("amount") * 100).cast("bigint").alias("_control_cents")
    )
    months = allocate_largest_remainder(
        ctl.join(monthly, ["quarter_seq", "product_family"]),
        ["quarter_seq", "product_family"], "_control_cents", "_month_cents", ["date_key"], "_month_part",
    ).select("quarter_seq", "product_family", "date_key", "_month_part")
    # Three months for each control at most.
    x = lines.join(F.broadcast(months), ["quarter_seq", "product_family", "date_key"])
    out = allocate_largest_remainder(
        x, ["quarter_seq", "product_family", "date_key"], "_month_part", "_cents", ["order_id"], "_alloc_cents", few_groups=True
    )
    return out.select(
        "order_id", "quarter_seq", "product_family",
        (F.col("_alloc_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("allocated_sales"),
    )


def inventory_rollforward(m: Model) -> DataFrame:
    """Recompute month-end stock per product from receipts and demand, unmet demand lost."""
    inv = m.inventory.select("product_key", "month_key", "beginning_inventory_qty", "production_receipts_qty", "demand_qty")
    first = inv.groupBy("product_key").agg(F.min("month_key").alias("_first"))
    last_idx = m.months - 1
    months = first.filter(month_index_of_key("_first", m.first_month_key) <= last_idx).select(
        "product_key",
        F.explode(
            F.transform(
                F.sequence(month_index_of_key("_first", m.first_month_key), F.lit(last_idx)),
                lambda i: add_months_to_key(F.lit(m.first_month_key), i),
            )
        ).alias("month_key"),
    )
    x = months.join(inv, ["product_key", "month_key"], "left")
    out = rollforward_lost_sales(
        x, ["product_key"], "month_key", "beginning_inventory_qty", "production_receipts_qty", "demand_qty"
    )
    return out.select(
        "product_key", "month_key", F.col("beginning_qty").cast("bigint").alias("beginning_qty"),
        F.coalesce(F.col("production_receipts_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("receipts_qty"),
        F.coalesce(F.col("demand_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("demand_qty"),
        F.col("shipped_qty").cast("bigint").alias("shipped_qty"),
        F.col("stockout_qty").cast("bigint").alias("stockout_qty"),
        F.col("ending_qty").cast("bigint").alias("ending_qty"),
    )


def allocate_shipments_fifo(m: Model) -> DataFrame:
    """Give each product-month's shipped stock to its order lines, oldest first."""
    supply = m.inventory.select(
        "product_key", F.col("month_key").alias("order_date_key"), F.col("shipped_qty").alias("_supply")
    )
    lines = m.sales.select("order_id", "product_key", "order_date_key", "order_date", "ordered_qty").join(
        supply, ["product_key", "order_date_key"], "left"
    )
    out = allocate_oldest_first(
        lines, ["product_key", "order_date_key"], ["order_date", "order_id"], "ordered_qty", "_supply", "allocated_qty"
    )
    return out.select("order_id", "product_key", "order_date_key", "allocated_qty")


_PLAN_SCHEMA = (
    "plant_code string, product_key bigint, date_key int, need_qty bigint, allocated_capacity bigint, "
    "output_qty bigint, shipped_qty bigint, ending_qty bigint"
)


def plan_plant_months(pdf: pd.DataFrame) -> pd.DataFrame:
    """Plan every month of one plant in memory (numpy across the plant's products).

    The rules: need, largest-remainder split
    of capacity on ``need + 1`` (ties to the smaller product key) or an even
    split with the remainder to the last product, output, shipments, stock.
    """
    pdf = pdf.sort_values(["date_key", "product_key"])
    products = np.sort(pdf["product_key"].unique())
    months = np.sort(pdf["date_key"].unique())
    n = len(products)
    shape = (len(months), n)
    idx = pdf.set_index(["date_key", "product_key"])
    full = pd.MultiIndex.from_product([months, products], names=["date_key", "product_key"])
    grid = idx.reindex(full)
    demand = grid["demand"].fillna(0).to_numpy(np.int64).reshape(shape)
    target = grid["target"].fillna(0).to_numpy(np.int64).reshape(shape)
    capacity = grid["capacity"].fillna(0).to_numpy(np.int64).reshape(shape)[:, 0]
    opening = np.zeros(n, dtype=np.int64)
    out = {k: np.zeros(shape, dtype=np.int64) for k in ["need", "alloc", "output", "shipped", "ending"]}
    for i in range(len(months)):
        d, t, cap = demand[i], target[i], int(capacity[i])
        need = np.maximum(0, d + t - opening)
        if need.max(initial=0) > 0:
            w = [int(v) + 1 for v in need]
            total_w = sum(w)
            nums = [abs(cap) * v for v in w]
            floors = np.array([v // total_w for v in nums], dtype=np.int64)
            rems = [v % total_w for v in nums]
            spare = abs(cap) - int(floors.sum())
            order = sorted(range(n), key=lambda j: (-rems[j], products[j]))
            extra = np.zeros(n, dtype=np.int64)
            extra[order[:spare]] = 1
            alloc = floors + extra
            if cap < 0:
                alloc = -alloc
        else:
            q = int(cap / n)
            alloc = np.full(n, q, dtype=np.int64)
            alloc[-1] += cap - q * n
        output = np.minimum(need, alloc)
        shipped = np.minimum(d, opening + output)
        ending = opening + output - shipped
        for k, v in zip(["need", "alloc", "output", "shipped", "ending"], [need, alloc, output, shipped, ending]):
            out[k][i] = v
        opening = ending
    return pd.DataFrame(
        {
            "plant_code": pdf["plant_code"].iloc[0],
            "product_key": np.tile(products, len(months)),
            "date_key": np.repeat(months, n).astype(np.int32),
            "need_qty": out["need"].ravel(),
            "allocated_capacity": out["alloc"].ravel(),
            "output_qty": out["output"].ravel(),
            "shipped_qty": out["shipped"].ravel(),
            "ending_qty": out["ending"].ravel(),
        }
    )


def replenishment_inputs(m: Model) -> DataFrame:
    """Demand, plant capacity and target stock (nulls as 0) for every product and month."""
    pol = effective_policy(m).select("product_key", "date_key", "plant_code", "plant_capacity_units", "target_qty")
    return (
        demand_grid(m)
        .join(pol, ["product_key", "date_key"])
        .select(
            "product_key", "plant_code", "date_key",
            F.col("ordered_qty").cast("bigint").alias("demand"),
            F.coalesce(F.col("plant_capacity_units").cast("bigint"), F.lit(0).cast("bigint")).alias("capacity"),
            F.coalesce(F.col("target_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("target"),
        )
    )


def replenishment_plan(m: Model) -> DataFrame:
    """Month by month per plant: plan output to meet demand plus target stock under shared capacity.

    A plant's products are coupled through shared capacity and each month
    depends on the previous month's stock, so a plant is planned whole, one
    grouped function for each plant.  A group holds one row per product and
    month of the plant, however many order lines there are.
    """
    return replenishment_inputs(m).groupBy("plant_code").applyInPandas(plan_plant_months, _PLAN_SCHEMA)


# Reference SQL (DuckDB) over the raw tables as views.

DEMAND_GRID_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
m AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key
      FROM (SELECT DATE '2021-01-01' + to_months(CAST(range AS INTEGER)) AS d FROM range(60))),
g AS (SELECT product_key, order_date_key AS date_key, sum(ordered_qty) AS q, count(*) AS n FROM s GROUP BY 1, 2)
SELECT p.product_key, m.date_key, CAST(coalesce(q, 0) AS BIGINT) AS ordered_qty, CAST(coalesce(n, 0) AS BIGINT) AS line_count
FROM dim_product p CROSS JOIN m LEFT JOIN g ON p.product_key = g.product_key AND m.date_key = g.date_key
"""

_SPAN_MONTHS_SQL = """
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key
FROM (SELECT DATE '2021-01-01' + to_months(CAST(range AS INTEGER)) AS d FROM range(60))
"""

EFFECTIVE_POLICY_SQL = f"""
WITH m AS ({_SPAN_MONTHS_SQL}),
g AS (SELECT p.product_key, p.plant_code, p.product_family, p.launch_month_key, m.date_key FROM dim_product p CROSS JOIN m),
cap AS (SELECT g.product_key, g.date_key, c.capacity_units, c.warehouse_capacity_qty
        FROM g JOIN capacity_policy c ON g.plant_code = c.plant_code AND g.date_key BETWEEN c.valid_from_month AND c.valid_to_month
        QUALIFY row_number() OVER (PARTITION BY g.product_key, g.date_key ORDER BY c.valid_from_month DESC) = 1),
tgt AS (SELECT g.product_key, g.date_key, s.target_qty
        FROM g JOIN stock_policy s ON g.product_family = s.product_family AND g.date_key BETWEEN s.valid_from_month AND s.valid_to_month
        QUALIFY row_number() OVER (PARTITION BY g.product_key, g.date_key ORDER BY s.valid_from_month DESC) = 1)
SELECT g.product_key, g.date_key, g.plant_code, cap.capacity_units AS plant_capacity_units, cap.warehouse_capacity_qty,
       CAST(CASE WHEN g.date_key < g.launch_month_key THEN 0 ELSE tgt.target_qty END AS INTEGER) AS target_qty
FROM g LEFT JOIN cap ON g.product_key = cap.product_key AND g.date_key = cap.date_key
LEFT JOIN tgt ON g.product_key = tgt.product_key AND g.date_key = tgt.date_key
"""

ALLOCATE_SHIPMENTS_FIFO_SQL = f"""
WITH s AS ({SALES_FACT_SQL}), i AS ({INVENTORY_FACT_SQL}),
x AS (SELECT s.order_id, s.product_key, s.order_date_key, s.ordered_qty, coalesce(i.shipped_qty, 0) AS supply,
             coalesce(sum(s.ordered_qty) OVER (PARTITION BY s.product_key, s.order_date_key ORDER BY s.order_date, s.order_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM s LEFT JOIN i ON s.product_key = i.product_key AND s.order_date_key = i.month_key)
SELECT order_id, product_key, order_date_key, CAST(greatest(0, least(ordered_qty, supply - prior)) AS BIGINT) AS allocated_qty
FROM x
"""

INVENTORY_ROLLFORWARD_SQL = f"""
WITH RECURSIVE i AS ({INVENTORY_FACT_SQL}),
m AS (SELECT row_number() OVER (ORDER BY date_key) AS idx, date_key FROM ({_SPAN_MONTHS_SQL})),
first AS (SELECT i.product_key, min(m.idx) AS first_idx FROM i JOIN m ON i.month_key = m.date_key GROUP BY 1),
grid AS (SELECT f.product_key, m.idx, m.date_key, coalesce(i.production_receipts_qty, 0) AS r, coalesce(i.demand_qty, 0) AS d,
                i.beginning_inventory_qty AS b
         FROM first f JOIN m ON m.idx >= f.first_idx
         LEFT JOIN i ON i.product_key = f.product_key AND i.month_key = m.date_key),
roll AS (
  SELECT g.product_key, g.idx, g.date_key, CAST(coalesce(g.b, 0) AS BIGINT) AS opening, g.r, g.d,
         CAST(least(g.d, coalesce(g.b, 0) + g.r) AS BIGINT) AS shipped
  FROM grid g JOIN first f ON g.product_key = f.product_key AND g.idx = f.first_idx
  UNION ALL
  SELECT g.product_key, g.idx, g.date_key, roll.opening + roll.r - roll.shipped, g.r, g.d,
         least(g.d, roll.opening + roll.r - roll.shipped + g.r)
  FROM roll JOIN grid g ON g.product_key = roll.product_key AND g.idx = roll.idx + 1
)
SELECT product_key, date_key AS month_key, opening AS beginning_qty, CAST(r AS BIGINT) AS receipts_qty,
       CAST(d AS BIGINT) AS demand_qty, shipped AS shipped_qty, CAST(d - shipped AS BIGINT) AS stockout_qty,
       opening + r - shipped AS ending_qty
FROM roll
"""

ALLOCATE_PLANT_CAPACITY_SQL = f"""
WITH pol AS ({EFFECTIVE_POLICY_SQL}), dg AS ({DEMAND_GRID_SQL}),
x AS (SELECT pol.plant_code, pol.date_key, pol.product_key, CAST(pol.plant_capacity_units AS HUGEINT) AS t,
             CAST(dg.ordered_qty + 1 AS HUGEINT) AS w
      FROM pol JOIN dg ON pol.product_key = dg.product_key AND pol.date_key = dg.date_key
      JOIN dim_product p ON pol.product_key = p.product_key
      WHERE pol.plant_capacity_units IS NOT NULL AND p.launch_month_key <= pol.date_key),
y AS (SELECT *, sum(w) OVER (PARTITION BY plant_code, date_key) AS ws FROM x),
z AS (SELECT *, abs(t) * w // ws AS fl, abs(t) * w % ws AS rem FROM y),
r AS (SELECT *, abs(t) - sum(fl) OVER (PARTITION BY plant_code, date_key) AS spare,
             row_number() OVER (PARTITION BY plant_code, date_key ORDER BY rem DESC, product_key) AS rk FROM z)
SELECT plant_code, date_key, product_key,
       CAST(sign(t) * (fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END) AS BIGINT) AS allocated_units
FROM r
"""

DISAGGREGATE_SALES_CONTROLS_SQL = f"""
WITH s AS ({SALES_FACT_SQL}),
l AS (SELECT s.order_id, s.quarter_seq, p.product_family, s.order_date_key AS date_key,
             CAST(s.net_sales * 100 AS HUGEINT) AS c
      FROM s JOIN dim_product p ON s.product_key = p.product_key),
mo AS (SELECT quarter_seq, product_family, date_key, sum(c) AS w FROM l GROUP BY 1, 2, 3),
x AS (SELECT k.quarter_seq, k.product_family, mo.date_key, CAST(k.amount * 100 AS HUGEINT) AS t, mo.w
      FROM sales_control k JOIN mo ON k.quarter_seq = mo.quarter_seq AND k.product_family = mo.product_family),
y AS (SELECT *, abs(t) * w // sum(w) OVER (PARTITION BY quarter_seq, product_family) AS fl,
             abs(t) * w % sum(w) OVER (PARTITION BY quarter_seq, product_family) AS rem FROM x),
r AS (SELECT *, abs(t) - sum(fl) OVER (PARTITION BY quarter_seq, product_family) AS spare,
             row_number() OVER (PARTITION BY quarter_seq, product_family ORDER BY rem DESC, date_key) AS rk FROM y),
mp AS (SELECT quarter_seq, product_family, date_key,
              sign(t) * (fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END) AS part FROM r),
lx AS (SELECT l.*, mp.part FROM l JOIN mp ON l.quarter_seq = mp.quarter_seq AND l.product_family = mp.product_family
                                       AND l.date_key = mp.date_key),
ly AS (SELECT *, abs(part) * c // sum(c) OVER (PARTITION BY quarter_seq, product_family, date_key) AS fl,
              abs(part) * c % sum(c) OVER (PARTITION BY quarter_seq, product_family, date_key) AS rem FROM lx),
lr AS (SELECT *, abs(part) - sum(fl) OVER (PARTITION BY quarter_seq, product_family, date_key) AS spare,
              row_number() OVER (PARTITION BY quarter_seq, product_family, date_key ORDER BY rem DESC, order_id) AS rk
       FROM ly)
SELECT order_id, quarter_seq, product_family,
       CAST(CAST(CASE WHEN part < 0 THEN -1 ELSE 1 END * (fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(18,2)) AS allocated_sales
FROM lr
"""
