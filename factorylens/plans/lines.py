"""Order-line views: labelled current lines and approximate delivery and assortment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.functions.labels import UNMAPPED
from factorylens.functions.periods import in_span, quarter_seq_of_date
from factorylens.plans.model import Model

# Rank error allowed for approximate quantiles, and relative error for distinct counts.
QUANTILE_RANK_ERROR = 0.01
DISTINCT_RELATIVE_ERROR = 0.05


def sales_line_labels(m: Model) -> DataFrame:
    """Every current order line with family, SKU, channel, region and quarter; failed lookups marked."""
    p = m.products.select("product_key", "product_family", "sku")
    c = F.broadcast(m.channels.select("channel_key", "channel_name"))
    r = F.broadcast(m.regions.select("region_key", "region_name"))
    x = (
        m.current_sales_core.select("order_id", "order_date", "product_key", "channel_key", "region_key")
        .join(p, "product_key", "left")
        .join(c, "channel_key", "left")
        .join(r, "region_key", "left")
    )
    un = F.lit(UNMAPPED)
    q = F.when(in_span("order_date", m.first_month_key, m.months), quarter_seq_of_date("order_date", m.first_month_key))
    return x.select(
        "order_id",
        F.coalesce("product_family", un).alias("product_family"),
        F.coalesce("sku", un).alias("sku"),
        F.coalesce("channel_name", un).alias("channel_name"),
        F.coalesce("region_name", un).alias("region_name"),
        F.coalesce(q, F.lit(0)).cast("int").alias("quarter_seq"),
    )


def approx_delivery_days_quantiles(m: Model, rank_error: float = QUANTILE_RANK_ERROR) -> DataFrame:
    """Per channel: shipped lines and approximate median and 90th percentile of delivery days.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with
    partial aggregation, so a channel with most of the lines is summarised
    on every task before the shuffle.  Its accuracy parameter bounds the
    rank error by ``1 / accuracy``.
    """
    accuracy = int(round(1 / rank_error)) * 10
    shipped = m.sales.filter(F.col("delivery_days").isNotNull())
    return shipped.groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def approx_distinct_skus_by_month(m: Model, relative_error: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """Per order month: exact line count and a HyperLogLog++ estimate of distinct products.

    The sketch's relative standard deviation is a fifth of the allowed
    error, so even among many months an estimate outside it is unlikely.
    """
    return m.sales.groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("product_key", rsd=relative_error / 5).cast("double").alias("distinct_skus_estimate"),
    )
