"""The stored model: every table written once, published together, and read by reports in place of the raw extracts."""

from __future__ import annotations

import json
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorylens.functions.periods import quarter_seq_of_key, quarter_spine
from factorylens.plans import cash, kpis, quality, reports
from factorylens.plans.model import Model
from factorylens.session import materialize
from factorylens.sources import manifests

# Month column by which each stored fact is partitioned.
FACT_MONTHS = {
    "fact_sales_order": "order_date_key",
    "fact_production": "month_key",
    "fact_inventory": "month_key",
    "fact_cashflow": "date_key",
}
DIMENSIONS = ("dim_product", "dim_channel", "dim_region", "cash_category")


class NothingPublishedError(LookupError):
    """The folder holds no published model."""


class Draft:
    """Tables written for the next publication; readers see none of them before ``publish``."""

    def __init__(self, m: Model, target: str):
        self.spark, self.target = m.spark, target
        self.content = {"folder": manifests.new_folder(target), "tables": {}, "first_month_key": m.first_month_key, "months": m.months}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store one table, facts by month, and return the stored copy."""
        month = FACT_MONTHS.get(name)
        if month:
            # Each month lands in few files, while adaptive execution still splits a large one.
            df.hint("rebalance", month).write.partitionBy(month).parquet(f"{self.content['folder']}/{name}")
        else:
            df.write.parquet(f"{self.content['folder']}/{name}")
        self.content["tables"][name] = json.loads(df.schema.json())
        return published_table(self.spark, self.content, name)

    def publish(self) -> None:
        """Switch readers to these tables, all at once."""
        before = manifests.latest(self.spark, self.target)
        manifests.commit(self.spark, self.target, self.content, before["number"] if before else 0)


def published_table(spark: SparkSession, content: dict, name: str) -> DataFrame:
    """A stored table with its stored schema, so no file is opened before the query runs.

    The business quarter of a fact is derived from the month it is partitioned by,
    so a filter on either reads only the months it needs.
    """
    schema = T.StructType.fromJson(content["tables"][name])
    df = spark.read.schema(schema).parquet(f"{content['folder']}/{name}").select(*schema.fieldNames())
    if name in FACT_MONTHS and "quarter_seq" in df.columns:
        df = df.withColumn("quarter_seq", quarter_seq_of_key(FACT_MONTHS[name], content["first_month_key"]))
    return df


class StoredModel(Model):
    """The published model of a folder.  Reports take it like ``Model``, but raw extracts are out of reach."""

    def __init__(self, spark: SparkSession, target: str):
        self.publication = manifests.latest(spark, target)
        if self.publication is None:
            raise NothingPublishedError(f"{target}: no model was published here")
        super().__init__(spark, target, self.publication["first_month_key"], self.publication["months"])

    def table(self, name: str) -> DataFrame:
        """Any published table by its name."""
        return published_table(self.spark, self.publication, name)

    def raw(self, table: str) -> DataFrame:
        """A stored dimension; the model holds no other raw table."""
        if table not in DIMENSIONS:
            raise LookupError(f"{table}: a stored model has no raw extracts")
        return self.table(table)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("fact_sales_order")

    @cached_property
    def production(self) -> DataFrame:
        return self.table("fact_production")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("fact_inventory")

    @cached_property
    def cash(self) -> DataFrame:
        return self.table("fact_cashflow")


def write_model(m: Model, draft: Draft) -> Model:
    """Write calendar, dimensions and facts of ``m``; returns ``m`` with the stored copies in place of the built ones."""
    draft.write("calendar", m.calendar)
    for name in DIMENSIONS:
        draft.write(name, m.raw(name))
    m.sales = draft.write("fact_sales_order", m.sales)
    m.production = draft.write("fact_production", m.production)
    m.inventory = draft.write("fact_inventory", m.inventory)
    m.cash = draft.write("fact_cashflow", m.cash)
    return m


def store_model(m: Model, target: str) -> StoredModel:
    """Build the model, store it below ``target`` and return it as reports read it from then on."""
    draft = Draft(m, target)
    write_model(m, draft)
    draft.publish()
    return StoredModel(m.spark, target)


# Report views of the published model, and the amount that sums up each.
REPORT_VIEWS = {
    "management_kpi_monthly": (kpis.management_kpi_monthly, "net_sales"),
    "sales_mix": (reports.sales_mix, "net_sales"),
    "inventory_health": (reports.inventory_health, "inventory_value"),
    "fulfillment_efficiency": (reports.fulfillment_efficiency, "line_count"),
    "cashflow_analysis": (cash.cashflow_analysis, "signed_amount"),
}


def define_views(stored: StoredModel) -> dict[str, DataFrame]:
    """Define the report views (``v_`` and the report's name) in the session, over the stored tables alone."""
    views = {f"v_{name}": report(stored) for name, (report, _) in REPORT_VIEWS.items()}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def view_totals(stored: StoredModel) -> DataFrame:
    """Rows and amount of each report view in every business quarter, 0 where a view has none."""
    views, frames = define_views(stored), []
    for name, (_, amount) in REPORT_VIEWS.items():
        view = views[f"v_{name}"]
        if "quarter_seq" not in view.columns:
            view = view.withColumn("quarter_seq", quarter_seq_of_key("date_key", stored.first_month_key))
        sums = view.groupBy("quarter_seq").agg(F.count("*").alias("row_count"), F.sum(amount).cast("decimal(20,2)").alias("amount"))
        frames.append(quarter_spine(stored.spark, stored.quarters).join(sums, "quarter_seq", "left").select(
            F.lit(name).alias("view_name"), "quarter_seq", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
            F.coalesce("amount", F.lit(0).cast("decimal(20,2)")).alias("amount")))
    return reduce(DataFrame.unionByName, frames)


# Keys that must be unique in the published model, and dimension keys that must exist.
UNIQUE_KEYS = {
    "calendar": ["date_key"], "dim_product": ["product_key"], "dim_channel": ["channel_key"], "dim_region": ["region_key"],
    "cash_category": ["flow_category"], "fact_sales_order": ["order_id"], "fact_production": ["month_key", "product_key"],
    "fact_inventory": ["month_key", "product_key"], "fact_cashflow": ["cashflow_id"],
}
REFERENCES = [
    ("fact_sales_order", "product_key", "dim_product"), ("fact_sales_order", "channel_key", "dim_channel"),
    ("fact_sales_order", "region_key", "dim_region"), ("fact_production", "product_key", "dim_product"),
    ("fact_inventory", "product_key", "dim_product"),
]


def _count(df: DataFrame) -> int:
    return df.agg(F.count("*")).first()[0]


def publication_faults(m: Model, draft: Draft) -> dict[str, int]:
    """What bars a drafted model from being published: each failed requirement with its number of breaches.

    Every requirement is a query of its own, so the driver plans one at a time.
    """
    def table(name: str) -> DataFrame:
        return published_table(m.spark, draft.content, name)

    faults = {f"row count of {r['table_name']}": abs(r["expected_rows"] - r["actual_rows"]) for r in quality.check_row_counts(m).collect()}
    for name, keys in UNIQUE_KEYS.items():
        faults[f"repeated {', '.join(keys)} in {name}"] = _count(table(name).groupBy(*keys).count().filter("count > 1"))
    for name, key, dimension in REFERENCES:
        # Few distinct keys are left of a fact before they meet the dimension.
        faults[f"unknown {key} in {name}"] = _count(table(name).select(key).distinct().join(table(dimension), key, "left_anti"))
    broken = [quality.violations(rule).alias(name) for name, rule in quality.sales_rules().items()]
    faults.update(table("fact_sales_order").agg(*broken).first().asDict())
    return {fault: n for fault, n in faults.items() if n}


class PublishRefusedError(RuntimeError):
    """The drafted model broke a requirement, so readers keep the one before."""


def publish_model(m: Model, target: str) -> DataFrame:
    """Replace the published model below ``target``, then define its report views.

    All tables are written first.  They are published together, and only if row counts
    match the extracts, keys are unique, facts refer to existing dimension rows and
    sales lines keep their rules; otherwise ``PublishRefusedError`` is raised and the
    earlier publication stays readable.  The results of ``run_checks`` are published
    as they are.  Returns ``object_name``, ``object_kind`` and ``row_count`` of each
    table and view.
    """
    draft = Draft(m, target)
    # Classified lines feed the fact and the count of rejected lines; they are merged and checked once.
    m.classified_sales_lines = materialize(m.classified_sales_lines, "classified")
    write_model(m, draft)
    faults = publication_faults(m, draft)
    if faults:
        raise PublishRefusedError("; ".join(f"{name}: {n}" for name, n in sorted(faults.items())))
    draft.write("qa_checks", quality.run_checks(m))
    draft.publish()
    stored = StoredModel(m.spark, target)
    objects = [(name, "table", _count(stored.table(name))) for name in stored.publication["tables"]]
    objects += [(name, "view", _count(view)) for name, view in define_views(stored).items()]
    return m.spark.createDataFrame(objects, "object_name string, object_kind string, row_count long")
