"""The three report pages under one set of slicers: every visual's rows, in report order.

Each fact is read once and summed for all visuals together, by grouping sets.  The
sums of one item (a quarter, a product, a channel, ...) then meet in one row, from
which the measures follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY, ratio, sum_long, sum_money
from factorylens.functions.periods import last_month_key, quarter_seq_of_key, quarter_spine
from factorylens.operators.ordering import order_report
from factorylens.plans.model import Model

# What each visual shows, by the column whose values are its items; cards show one item, all.
VISUALS: dict[str, tuple[str, tuple[str, ...]]] = {
    "overview_cards": ("all", ("total_sales", "gross_margin", "fill_rate", "on_time_order_rate", "capacity_utilization", "closing_cash")),
    "mix_cards": ("all", ("total_sales", "gross_profit", "gross_margin", "average_selling_price", "ordered_units", "on_time_order_rate")),
    "supply_cash_cards": ("all", (
        "on_time_order_rate", "capacity_utilization", "ending_inventory", "days_of_supply", "stockout_units", "closing_cash")),
    "monthly_sales": ("quarter_seq", ("total_sales", "gross_profit")),
    "quarterly_sales": ("quarter_seq", ("total_sales",)),
    "closing_cash": ("quarter_seq", ("closing_cash",)),
    "service_capacity": ("quarter_seq", ("capacity_utilization", "on_time_order_rate")),
    "product_sales": ("product_key", ("total_sales", "gross_profit")),
    "product_detail": ("product_key", ("total_sales", "gross_profit", "gross_margin", "average_selling_price")),
    "inventory_product": ("product_key", ("ending_inventory", "stockout_units")),
    "channel_sales": ("channel_key", ("total_sales",)),
    "region_sales": ("region_key", ("total_sales",)),
    "cash_usage": ("flow_category_label", ("cash_outflow",)),
}

# Each measure over the summed parts of an item.
MEASURES = {
    "total_sales": "net_sales", "gross_profit": "profit", "ordered_units": "ordered", "gross_margin": ("profit", "net_sales"),
    "fill_rate": ("shipped", "ordered"), "on_time_order_rate": ("on_time", "lines"), "average_selling_price": ("net_sales", "shipped"),
    "capacity_utilization": ("produced", "capacity"), "ending_inventory": "stock", "days_of_supply": "supply_days",
    "stockout_units": "stockouts", "closing_cash": "closing", "cash_outflow": "outflow",
}


def _by_items(df: DataFrame, items: Sequence[str], sums: Sequence[Column]) -> DataFrame:
    """``sums`` over all rows and for each value of each item column, in one pass: ``level``, ``item`` and the sums."""
    sets = df.groupingSets([[], *[[c] for c in items]], *items).agg(
        F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in items], F.lit("all")).alias("level"), *sums)
    item = F.coalesce(*[F.when(F.col("level") == c, F.col(c).cast("string")) for c in items], F.when(F.col("level") == "all", "all"))
    return sets.withColumn("item", item).drop(*items)


def _measure(name: str) -> Column:
    parts = MEASURES[name]
    return F.col(parts).cast("double") if isinstance(parts, str) else ratio(*parts)


def report_pages(m: Model, quarters: Sequence[int], family: str, channels: Sequence[int], regions: Sequence[int]) -> DataFrame:
    """Every visual of the report pages with all slicers set.

    A slicer reaches only the facts related to its dimension: all of them sales, the
    quarter and the family production and stock, the quarter alone cash.  Stock is that of
    the last month selected, and closing cash counts everything up to a period's end.
    Returns ``visual``, ``item``, ``measure``, ``value`` and ``position``: quarters in
    their order, other items by the visual's first measure, largest first.
    """
    products = m.products.filter(F.col("product_family") == family).select("product_key")
    chosen = F.col("quarter_seq").isin(list(quarters))
    last = last_month_key(m.first_month_key, 3 * max(quarters))
    sales = m.sales.filter(chosen & F.col("channel_key").isin(list(channels)) & F.col("region_key").isin(list(regions)))
    of_month = m.inventory.withColumn("quarter_seq", quarter_seq_of_key("month_key", m.first_month_key))
    at_end = F.col("month_key") == last
    parts = [
        _by_items(sales.join(products, "product_key", "left_semi"), ["quarter_seq", "product_key", "channel_key", "region_key"], [
            sum_money("net_sales").alias("net_sales"), sum_money("gross_profit").alias("profit"), sum_long("ordered_qty").alias("ordered"),
            sum_long("shipped_qty").alias("shipped"), sum_long("on_time_flag").alias("on_time"), F.count("*").alias("lines")]),
        _by_items(m.production.filter(chosen).join(products, "product_key", "left_semi"), ["quarter_seq"], [
            F.sum(F.col("actual_good_units").cast("long") + F.col("defect_units").cast("long")).alias("produced"),
            sum_long("capacity_allocated_units").alias("capacity")]),
        _by_items(of_month.filter(chosen).join(products, "product_key", "left_semi"), ["product_key"], [
            sum_long(F.when(at_end, F.col("ending_inventory_qty"))).alias("stock"), sum_long("stockout_qty").alias("stockouts"),
            F.avg(F.when(at_end, F.col("days_of_supply").cast("double"))).alias("supply_days")]),
        *_cash_parts(m, chosen, max(quarters)),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for c in together.columns if c not in ("level", "item")]
    items = together.groupBy("level", "item").agg(*[F.max(c).alias(c) for c in names])

    visuals = F.array(*[F.struct(F.lit(name).alias("visual"), F.lit(level).alias("level"), F.array(*[
        F.struct(F.lit(k).alias("measure"), _measure(k).alias("value")) for k in shown]).alias("shown")) for name, (level, shown) in VISUALS.items()])
    rows = items.select("item", F.explode(F.filter(visuals, lambda v: v["level"] == F.col("level"))).alias("v")).select(
        "v.visual", "item", F.col("v.shown").alias("shown"), F.when(F.col("v.level") == "quarter_seq", F.col("item").cast("int")).alias("quarter"))
    rows = rows.filter(F.exists("shown", lambda s: s["value"].isNotNull()))
    # Products may be many, so positions come from ranges of rows instead of one task's sort.
    placed = order_report(rows, [
        "quarter", F.col("shown")[0]["value"].desc_nulls_last(), F.col("item").try_cast("long"), "item"], groups=["visual"])
    return placed.select("visual", "item", F.explode("shown").alias("s"), F.col("position").cast("int")).filter("s.value is not null").select(
        "visual", "item", "s.measure", "s.value", "position")


def _cash_parts(m: Model, chosen: Column, last_quarter: int) -> list[DataFrame]:
    """Outflow by category, and the cash held at the end of each chosen quarter and of them all."""
    flows = m.cash.filter(F.col("quarter_seq") <= last_quarter).groupBy("quarter_seq", "flow_category_label").agg(
        sum_money("signed_amount").alias("net"), sum_money(F.when(F.col("flow_direction") == "Outflow", F.col("amount"))).alias("outflow"))
    usage = flows.filter(chosen).groupBy(F.col("flow_category_label").alias("item")).agg(F.sum("outflow").cast(MONEY).alias("outflow"))
    net = flows.groupBy(F.col("quarter_seq").alias("flow_quarter")).agg(F.sum("net").alias("net"))
    # Quarters against quarters; quarters without postings carry the cash on.
    spine = quarter_spine(m.spark, m.quarters).filter(chosen).select("quarter_seq")
    held = spine.join(F.broadcast(net), F.col("flow_quarter") <= F.col("quarter_seq")).groupBy("quarter_seq").agg(F.sum("net").cast(MONEY).alias("closing"))
    return [
        usage.withColumn("level", F.lit("flow_category_label")),
        held.select(F.lit("quarter_seq").alias("level"), F.col("quarter_seq").cast("string").alias("item"), "closing"),
        held.agg(F.max_by("closing", "quarter_seq").alias("closing")).select(F.lit("all").alias("level"), F.lit("all").alias("item"), "closing"),
    ]
