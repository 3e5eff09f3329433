"""Streaming cash balance: ledger postings in, monthly net flow and closing cash out.

Postings arrive in posting order in any batching, late ones included.  A
re-sent posting is dropped by streaming de-duplication on ``cashflow_id``
(checkpointed state, one key per posting), zero amounts are skipped, and
each posting lands in the month of its transaction date.  Every
micro-batch adds its monthly sums to the sink and recomputes the closing
balance of every month, so a late posting moves its own month and every
later closing balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorylens.functions.periods import FIRST_MONTH_KEY, SPAN_MONTHS, build_calendar, month_key_of
from factorylens.streaming.sinks import read_arriving, read_before, read_sink, write_batch

SINK_SCHEMA = (
    "date_key int, cash_inflow decimal(18,2), cash_outflow decimal(18,2), net_cashflow decimal(18,2), "
    "closing_cash decimal(18,2)"
)


def _apply_postings(sink: str, first_month_key: int, months: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flows = batch.groupBy("date_key").agg(
            F.sum(F.when(F.col("signed_amount") > 0, F.col("signed_amount"))).alias("cash_inflow"),
            F.sum(F.when(F.col("signed_amount") < 0, -F.col("signed_amount"))).alias("cash_outflow"),
        )
        prev = read_before(spark, sink, batch_id, SINK_SCHEMA).select("date_key", "cash_inflow", "cash_outflow")
        cal = build_calendar(spark, first_month_key, months).select("date_key")
        both = cal.join(prev.unionByName(flows).groupBy("date_key").agg(
            F.sum("cash_inflow").alias("cash_inflow"), F.sum("cash_outflow").alias("cash_outflow")
        ), "date_key", "left")
        zero = F.lit(0).cast("decimal(18,2)")
        both = both.select(
            "date_key",
            F.coalesce(F.col("cash_inflow"), zero).cast("decimal(18,2)").alias("cash_inflow"),
            F.coalesce(F.col("cash_outflow"), zero).cast("decimal(18,2)").alias("cash_outflow"),
        ).withColumn("net_cashflow", (F.col("cash_inflow") - F.col("cash_outflow")).cast("decimal(18,2)"))
        # One row per calendar month, so the running window is the span length.
        w = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = both.withColumn("closing_cash", F.sum("net_cashflow").over(w).cast("decimal(18,2)"))
        write_batch(out, sink, batch_id)

    return apply


def start_cash_balance_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    first_month_key: int = FIRST_MONTH_KEY,
    months: int = SPAN_MONTHS,
) -> StreamingQuery:
    """Start the stream over Parquet posting files arriving in ``source_dir``.

    A batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    postings = read_arriving(spark, "cash_posting", source_dir, files_per_batch)
    distinct = postings.dropDuplicates(["cashflow_id"]).filter(F.col("signed_amount") != 0)
    placed = distinct.select(month_key_of("transaction_date").alias("date_key"), "signed_amount")
    return placed.writeStream.foreachBatch(_apply_postings(sink, first_month_key, months)).option(
        "checkpointLocation", checkpoint
    ).start()


def closing_balances(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's current monthly flows and closing cash."""
    return read_sink(spark, sink, SINK_SCHEMA)
