"""Cash planning: monthly postings from quarterly controls, and a rolling quarterly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY
from factorylens.operators.allocation import allocate_largest_remainder
from factorylens.operators.scalars import with_totals
from factorylens.plans.kpis import quarterly_cash_flows, quarterly_sales, sales_by_month
from factorylens.plans.model import Model

# Day of the month postings are dated on.
POSTING_DAY = 18
# Category of actual sales receipts; category taking the rest of the treasury inflow.
RECEIPTS_CATEGORY = "customer_receipts"
OTHER_INFLOW_CATEGORY = "equity_injection"
# Receipts beyond what the treasury statement shows as inflow; posted as a deduction.
SHORTFALL_CATEGORY = "receipts_above_control"


def build_cash_postings(m: Model, outflow_group: str = "operating") -> DataFrame:
    """Turn the treasury's quarterly inflow and outflow into dated monthly postings.

    * Receipts: one posting per month equal to that month's actual net sales.
    * The rest of the quarter's treasury inflow (control inflow less the
      quarter's receipts) is spread over the quarter's months exactly (in
      cents, largest remainder, equal weights) as ``equity_injection``.  Where
      receipts exceed that inflow, the difference is deducted as
      ``receipts_above_control``, so it stays visible for reconciliation.
    * The quarter's treasury outflow is spread exactly over the categories
      of ``outflow_group`` (equal weights, ties to the smaller code) and
      then over the quarter's months, as negative postings.

    Postings are dated on the 18th and numbered ``CP000001``... in date and
    category order.  All allocations are in whole cents, so every quarter's
    postings add up to its control inflow and outflow exactly.
    """
    cal = m.calendar.select("date_key", "quarter_seq")
    ctl = m.raw("cash_control").select("quarter_seq", "inflow", "outflow")
    receipts = sales_by_month(m).select("date_key", (F.col("net_sales") * 100).cast("bigint").alias("_cents")).join(
        cal, "date_key"
    )
    q_receipts = receipts.groupBy("quarter_seq").agg(F.sum("_cents").alias("_q_receipts"))
    months = cal.join(ctl, "quarter_seq").join(q_receipts, "quarter_seq", "left")
    other = months.withColumn(
        "_total", (F.col("inflow") * 100).cast("bigint") - F.coalesce(F.col("_q_receipts"), F.lit(0))
    )
    other = allocate_largest_remainder(other, ["quarter_seq"], "_total", F.lit(1), ["date_key"], "_cents").select(
        "date_key", "quarter_seq", F.when(F.col("_total") < 0, F.lit(SHORTFALL_CATEGORY)).otherwise(F.lit(OTHER_INFLOW_CATEGORY)).alias("flow_category"), "_cents",
        F.lit("treasury_control").alias("control_source"),
    )
    cats = m.categories.filter(
        (F.col("category_group") == outflow_group) & (F.col("flow_category") != RECEIPTS_CATEGORY)
    ).select("flow_category")
    q_out = ctl.select("quarter_seq", (F.col("outflow") * 100).cast("bigint").alias("_out")).crossJoin(F.broadcast(cats))
    q_out = allocate_largest_remainder(q_out, ["quarter_seq"], "_out", F.lit(1), ["flow_category"], "_cat_cents")
    out = allocate_largest_remainder(
        q_out.join(cal, "quarter_seq"), ["quarter_seq", "flow_category"], "_cat_cents", F.lit(1), ["date_key"], "_cents"
    ).select(
        "date_key", "quarter_seq", "flow_category", (-F.col("_cents")).alias("_cents"),
        F.lit("treasury_control").alias("control_source"),
    )
    rec = receipts.select(
        "date_key", "quarter_seq", F.lit(RECEIPTS_CATEGORY).alias("flow_category"), "_cents",
        F.lit("sales_actual").alias("control_source"),
    )
    allp = rec.unionByName(other).unionByName(out).filter(F.col("_cents") != 0)
    day = F.make_date((F.col("date_key") / 100).cast("int"), F.pmod(F.col("date_key"), F.lit(100)), F.lit(POSTING_DAY))
    # Postings are one row per month and category, so numbering them in one ordered window is small.
    seq = F.row_number().over(Window.orderBy("date_key", "flow_category"))
    return allp.select(
        F.format_string("CP%06d", seq).alias("cashflow_id"),
        day.alias("transaction_date"),
        "flow_category",
        (F.col("_cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("signed_amount"),
        "control_source",
        "quarter_seq",
    )


def quarterly_cash_forecast(m: Model, horizon: int = 4, window: int = 4) -> DataFrame:
    """Forecast the next ``horizon`` quarters' inflow, outflow and closing cash.

    Inflow is the mean of the last ``window`` quarters' inflow scaled by
    sales momentum (net sales of the last ``window`` quarters over the
    ``window`` before); outflow is the mean of the last ``window`` quarters'
    outflow; closing cash rolls forward from the last actual closing
    balance.  Works on one row per quarter, so every step is small.
    """
    hist = quarterly_cash_flows(m).join(quarterly_sales(m).select("quarter_seq", "net_sales"), "quarter_seq", "left")
    last_q = m.quarters
    recent = F.col("quarter_seq") > last_q - window
    before = (F.col("quarter_seq") > last_q - 2 * window) & ~recent
    stats = hist.agg(
        F.avg(F.when(recent, F.col("cash_inflow").cast("double"))).alias("_in"),
        F.avg(F.when(recent, F.col("cash_outflow").cast("double"))).alias("_out"),
        F.sum(F.when(recent, F.col("net_sales").cast("double"))).alias("_s1"),
        F.sum(F.when(before, F.col("net_sales").cast("double"))).alias("_s0"),
        F.max_by(F.col("closing_cash").cast("double"), "quarter_seq").alias("_closing"),
    )
    momentum = F.coalesce(F.try_divide(F.col("_s1"), F.nullif(F.col("_s0"), F.lit(0.0))), F.lit(1.0))
    steps = m.spark.range(1, horizon + 1, 1, numPartitions=1).select(F.col("id").cast("int").alias("_step"))
    x = with_totals(steps, stats)
    inflow = F.col("_in") * momentum
    net = inflow - F.col("_out")
    return x.select(
        (F.lit(last_q) + F.col("_step")).cast("int").alias("quarter_seq"),
        F.round(inflow, 2).cast(MONEY).alias("cash_inflow"),
        F.round(F.col("_out"), 2).cast(MONEY).alias("cash_outflow"),
        F.round(net, 2).cast(MONEY).alias("net_cashflow"),
        F.round(F.col("_closing") + net * F.col("_step"), 2).cast(MONEY).alias("closing_cash"),
        momentum.alias("sales_momentum"),
    )

