"""Stock roll-forward with lost sales, and running balances over periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rollforward_lost_sales(
    flows: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    opening_col: str,
    receipts_col: str,
    demand_col: str,
) -> DataFrame:
    """Roll stock forward per key in period order; unmet demand is lost.

    Each period ships ``min(demand, opening + receipts)`` and ends with
    ``opening + receipts - shipped``, which opens the next period.  The
    opening of the first period of a key is ``opening_col`` of that row.

    The recursion ``E_t = max(0, E_{t-1} + r_t - d_t)`` is evaluated in
    closed form: with ``S_t`` the opening plus the running sum of
    ``r - d``, ``E_t = S_t - min(0, min_{k<=t} S_k)``.  That is two running
    window aggregates per key, so there is no per-row loop and each key's
    periods (one row per period) are the only rows a task sorts together.

    Adds ``beginning_qty``, ``shipped_qty``, ``stockout_qty`` and ``ending_qty``.
    """
    key_cols = list(key_cols)
    w = Window.partitionBy(*key_cols).orderBy(period_col)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.coalesce(F.col(receipts_col).cast("bigint"), F.lit(0))
    d = F.coalesce(F.col(demand_col).cast("bigint"), F.lit(0))
    first_opening = F.first(F.col(opening_col).cast("bigint"), ignorenulls=False).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    x = (
        flows.withColumn("_r", r)
        .withColumn("_d", d)
        .withColumn("_o0", F.coalesce(first_opening, F.lit(0)))
        .withColumn("_S", F.col("_o0") + F.sum(F.col("_r") - F.col("_d")).over(w_run))
        .withColumn("_m", F.least(F.lit(0), F.min("_S").over(w_run)))
        .withColumn("ending_qty", F.col("_S") - F.col("_m"))
    )
    x = x.withColumn("beginning_qty", F.coalesce(F.lag("ending_qty").over(w), F.col("_o0")))
    shipped = F.col("beginning_qty") + F.col("_r") - F.col("ending_qty")
    return (
        x.withColumn("shipped_qty", shipped)
        .withColumn("stockout_qty", F.col("_d") - shipped)
        .drop("_r", "_d", "_o0", "_S", "_m")
    )


def running_balance(
    df: DataFrame,
    period_col: str,
    flow_col: str,
    closing_col: str,
    opening_col: str | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Closing balance = running sum of ``flow_col`` through the period; opening = the same up to the prior one.

    Meant for frames already aggregated to one row per period (months,
    quarters), where a window over the whole frame is a few dozen rows.
    """
    w = Window.partitionBy(*partition_cols).orderBy(period_col) if partition_cols else Window.orderBy(period_col)
    out = df.withColumn(closing_col, F.sum(flow_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if opening_col:
        out = out.withColumn(
            opening_col,
            F.coalesce(F.sum(flow_col).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(df.schema[flow_col].dataType)),
        )
    return out
