"""Cash reports: category analysis, Pareto of outflows and reconciliation to treasury statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY, ratio, sum_money
from factorylens.operators.stock import running_balance
from factorylens.plans.kpis import QUARTERLY_CASH_STATEMENT_SQL, quarterly_cash_flows
from factorylens.plans.model import CASH_FACT_SQL, Model


def cashflow_analysis(m: Model) -> DataFrame:
    """Per month, direction and category: amount and signed amount, with the month's closing cash."""
    detail = m.cash.groupBy("date_key", "flow_direction", "flow_category", "flow_category_label").agg(
        sum_money("amount").alias("amount"), sum_money("signed_amount").alias("signed_amount")
    )
    months = m.cash.groupBy("date_key").agg(sum_money("signed_amount").alias("_net"))
    months = running_balance(months, "date_key", "_net", "closing_cash").select(
        "date_key", F.col("closing_cash").cast(MONEY).alias("closing_cash")
    )
    return detail.join(months, "date_key").select(
        "date_key", "flow_direction", "flow_category", "flow_category_label", "amount", "signed_amount", "closing_cash"
    )


def outflow_pareto(m: Model) -> DataFrame:
    """Outflow per posted category, its share, Pareto position and cumulative share.

    Categories are ordered by outflow descending, then by code; the window
    runs over one row per category.
    """
    g = m.cash.filter(F.col("flow_direction") == "Outflow").groupBy("flow_category").agg(
        sum_money("amount").alias("cash_outflow")
    )
    w_all = Window.partitionBy(F.lit(1))
    order = w_all.orderBy(F.col("cash_outflow").desc(), F.col("flow_category").asc())
    x = g.withColumn("_total", F.sum("cash_outflow").over(w_all)).withColumn(
        "pareto_position", F.row_number().over(order).cast("int")
    )
    cum = F.sum("cash_outflow").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return x.select(
        "flow_category",
        "cash_outflow",
        ratio("cash_outflow", "_total").alias("outflow_share"),
        "pareto_position",
        ratio(cum, "_total").alias("cumulative_share"),
    )


def reconcile_cash(m: Model) -> DataFrame:
    """Roll the ledger by quarter and compare each quarter with the treasury statement."""
    ledger = quarterly_cash_flows(m)
    ctl = m.raw("cash_control").select(
        "quarter_seq",
        F.col("opening_balance").alias("control_opening"),
        F.col("inflow").alias("control_inflow"),
        F.col("outflow").alias("control_outflow"),
        F.col("closing_balance").alias("control_closing"),
    )
    x = ledger.join(ctl, "quarter_seq", "left")
    foots = (
        F.col("control_opening") + F.col("control_inflow") - F.col("control_outflow") == F.col("control_closing")
    )
    diff = (F.col("closing_cash") - F.col("control_closing")).cast(MONEY)
    ok = F.coalesce((F.abs(diff) < F.lit(0.01)) & foots, F.lit(False))
    return x.select(
        "quarter_seq", "opening_cash", "cash_inflow", "cash_outflow", "net_cashflow", "closing_cash",
        "control_opening", "control_inflow", "control_outflow", "control_closing",
        F.coalesce(foots, F.lit(False)).cast("int").alias("control_foots"),
        diff.alias("closing_difference"),
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


# Reference SQL (DuckDB) over the raw tables as views.

OUTFLOW_PARETO_SQL = f"""
WITH c AS ({CASH_FACT_SQL}),
g AS (SELECT flow_category, sum(amount) AS o FROM c WHERE flow_direction = 'Outflow' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY o DESC, flow_category) AS pos, sum(o) OVER () AS total FROM g)
SELECT flow_category, CAST(o AS DECIMAL(18,2)) AS cash_outflow, CAST(o AS DOUBLE) / CAST(total AS DOUBLE) AS outflow_share,
       CAST(pos AS INTEGER) AS pareto_position,
       CAST(sum(o) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM r
"""

CASHFLOW_ANALYSIS_SQL = f"""
WITH c AS ({CASH_FACT_SQL}),
d AS (SELECT date_key, flow_direction, flow_category, flow_category_label, sum(amount) AS a, sum(signed_amount) AS s
      FROM c GROUP BY 1, 2, 3, 4),
m AS (SELECT date_key, sum(sum(signed_amount)) OVER (ORDER BY date_key ROWS UNBOUNDED PRECEDING) AS closing
      FROM c GROUP BY 1)
SELECT d.date_key, flow_direction, flow_category, flow_category_label, CAST(a AS DECIMAL(18,2)) AS amount,
       CAST(s AS DECIMAL(18,2)) AS signed_amount, CAST(closing AS DECIMAL(18,2)) AS closing_cash
FROM d JOIN m ON d.date_key = m.date_key
"""

RECONCILE_CASH_SQL = f"""
WITH q AS ({QUARTERLY_CASH_STATEMENT_SQL})
SELECT q.quarter_seq, CAST(closing_cash - net_cashflow AS DECIMAL(18,2)) AS opening_cash, cash_inflow, cash_outflow,
       net_cashflow, closing_cash, k.opening_balance AS control_opening, k.inflow AS control_inflow,
       k.outflow AS control_outflow, k.closing_balance AS control_closing,
       CASE WHEN coalesce(k.opening_balance + k.inflow - k.outflow = k.closing_balance, false) THEN 1 ELSE 0 END
         AS control_foots,
       CAST(closing_cash - k.closing_balance AS DECIMAL(18,2)) AS closing_difference,
       CASE WHEN coalesce(abs(closing_cash - k.closing_balance) < 0.01
                          AND k.opening_balance + k.inflow - k.outflow = k.closing_balance, false)
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM q LEFT JOIN cash_control k ON q.quarter_seq = k.quarter_seq
"""
