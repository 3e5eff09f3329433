"""Streaming monthly sales: order-line extracts in, current monthly totals out.

Extracts arrive in any order and batching, with restatements (a later
``extracted_at``), exact re-sends and late lines.  A line counts only in
its latest version and only when that version passes the sales fact's
rules.  Beside its offsets, the stream's checkpoint holds the latest
version's contribution of every order line.  Each micro-batch compares its
lines with those stored, stores the ones that changed next to what they
replace, and adds the differences to the monthly sink.

No watermark is used: a late line or restatement is counted however late
it arrives, so one small row is kept per order line.  These rows are
stored tables, not memory, and are compared by Spark joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorylens.functions.periods import month_key_of
from factorylens.plans.model import sales_reject_reasons
from factorylens.sources.extracts import read_raw
from factorylens.streaming.sinks import batch_path, read_arriving, read_before, read_sink, write_batch

SINK_SCHEMA = (
    "order_date_key int, line_count bigint, net_sales decimal(18,2), gross_profit decimal(18,2), "
    "ordered_qty bigint, shipped_qty bigint"
)
_LINE = "struct<ts: bigint, month: int, kept: boolean, net: bigint, profit: bigint, ordered: bigint, shipped: bigint>"
_LINES_SCHEMA = f"order_id string, line {_LINE}, replaced {_LINE}"
# Every so many batches, all lines are stored anew, so that no batch reads more tables than this.
FULL_EVERY = 32


def line_contributions(lines: DataFrame, products: DataFrame, channels: DataFrame, regions: DataFrame) -> DataFrame:
    """Each extracted line version with its month, whether the fact keeps it, and its sums in cents."""
    x = sales_reject_reasons(lines, products, channels, regions)
    cogs = F.round(F.col("_cost") * F.col("ordered_qty"), 2)
    return x.select(
        "order_id",
        F.unix_micros(F.col("extracted_at").cast("timestamp")).alias("ts"),
        month_key_of("order_date").alias("month"),
        (F.size("reasons") == 0).alias("kept"),
        F.coalesce((F.col("net_sales") * 100).cast("bigint"), F.lit(0)).alias("net"),
        F.coalesce(((F.col("net_sales") - cogs) * 100).cast("bigint"), F.lit(0)).alias("profit"),
        F.coalesce(F.col("ordered_qty").cast("bigint"), F.lit(0)).alias("ordered"),
        F.coalesce(F.col("shipped_qty").cast("bigint"), F.lit(0)).alias("shipped"),
    )


def _store_changed_lines(batch: DataFrame, lines: str, batch_id: int) -> DataFrame:
    """Store the order lines that ``batch`` changes, each with the version it replaces, and return them."""
    spark, full = batch.sparkSession, batch_id % FULL_EVERY == 0
    line = F.struct("ts", "month", "kept", "net", "profit", "ordered", "shipped")
    versions = batch.select("order_id", line.alias("line"), F.lit(True).alias("new"))
    if batch_id:
        last_full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
        stored = spark.read.schema(_LINES_SCHEMA).parquet(*[batch_path(lines, b) for b in range(last_full, batch_id)])
        if not full:
            arrived = batch.select(F.col("order_id").alias("arrived_id"))
            stored = stored.join(arrived, F.col("order_id").eqNullSafe(F.col("arrived_id")), "left_semi")
        versions = versions.unionByName(stored.select("order_id", "line", F.lit(False).alias("new")))
    latest = versions.groupBy("order_id").agg(
        F.max(F.when(F.col("new"), F.col("line"))).alias("line"), F.max(F.when(~F.col("new"), F.col("line"))).alias("replaced"))
    newer = F.col("replaced").isNull() | F.coalesce(F.col("line.ts") > F.col("replaced.ts"), F.lit(False))
    changed = latest.withColumn("line", F.when(newer, F.col("line")).otherwise(F.col("replaced"))) if full else latest.filter(newer)
    changed.write.mode("overwrite").parquet(batch_path(lines, batch_id))
    return spark.read.schema(_LINES_SCHEMA).parquet(batch_path(lines, batch_id))


def _apply_lines(sink: str, lines: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = _store_changed_lines(batch, lines, batch_id)
        prev = read_before(batch.sparkSession, sink, batch_id, SINK_SCHEMA).select(
            "order_date_key",
            F.col("line_count").alias("d_lines"),
            (F.col("net_sales") * 100).cast("bigint").alias("d_net"),
            (F.col("gross_profit") * 100).cast("bigint").alias("d_profit"),
            F.col("ordered_qty").alias("d_ordered"),
            F.col("shipped_qty").alias("d_shipped"),
        )
        signed = [changed.select(F.lit(sign).alias("sign"), f"{c}.*").filter("kept") for c, sign in (("line", 1), ("replaced", -1))]
        deltas = signed[0].unionByName(signed[1]).select(
            F.col("month").alias("order_date_key"), F.col("sign").cast("bigint").alias("d_lines"),
            *[(F.col("sign") * F.col(c)).alias(f"d_{c}") for c in ["net", "profit", "ordered", "shipped"]],
        )
        total = prev.unionByName(deltas).groupBy("order_date_key").agg(
            *[F.sum(c).alias(c) for c in ["d_lines", "d_net", "d_profit", "d_ordered", "d_shipped"]]
        )
        out = total.filter(F.col("d_lines") > 0).select(
            F.col("order_date_key").cast("int"),
            F.col("d_lines").cast("bigint").alias("line_count"),
            (F.col("d_net").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("net_sales"),
            (F.col("d_profit").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("gross_profit"),
            F.col("d_ordered").cast("bigint").alias("ordered_qty"),
            F.col("d_shipped").cast("bigint").alias("shipped_qty"),
        )
        write_batch(out, sink, batch_id)

    return apply


def start_monthly_sales_stream(
    spark: SparkSession, source_dir: str, dims_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream over Parquet extract files arriving in ``source_dir``.

    ``dims_dir`` holds the product, channel and region tables joined to the
    stream; ``sink`` receives the monthly totals; ``checkpoint`` holds the
    offsets and the latest order lines, so a restarted query resumes without
    double counting.  A batch takes all files that have arrived, or
    ``files_per_batch`` of them.
    """
    lines = read_arriving(spark, "sales_order_line", source_dir, files_per_batch)
    contrib = line_contributions(
        lines, read_raw(spark, dims_dir, "dim_product"), read_raw(spark, dims_dir, "dim_channel"),
        read_raw(spark, dims_dir, "dim_region"),
    )
    apply = _apply_lines(sink, f"{checkpoint.rstrip('/')}/lines")
    return contrib.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's current monthly totals."""
    return read_sink(spark, sink, SINK_SCHEMA)
