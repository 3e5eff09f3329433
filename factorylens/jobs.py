"""Runnable jobs: each takes a Spark session and the folder holding the raw extracts.

Every job reads the whole raw tables below ``data_dir`` and returns a
DataFrame.  Jobs that store tables keep them below the folder that
``spark.factorylens.store.dir`` names, where the next run updates them;
without it each run writes its own below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from factorylens.plans import (
    cash, cashplan, current, kpis, lines, measures, model, pages, planning, publish, quality, reports, reviews,
    scenarios, store,
)
from factorylens.plans.model import Model
from factorylens.session import materialize, scratch_path, store_path
from factorylens.sources import extracts, files


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(spark, data_dir)


# Loading, merging and building.

def load_typed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage every raw extract unchanged; one row per staged table."""
    return extracts.stage_extracts(spark, data_dir, scratch_path(spark, "staged"))


def current_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order-line extracts into the stored current table (latest extract per order line)."""
    lines = _model(spark, data_dir).raw("sales_order_line")
    return current.upsert(lines, store_path(spark, "current/sales_order_line"), ["order_id"], "extracted_at")


def current_production_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert production reports into the stored current table (latest report per month and product)."""
    reported = _model(spark, data_dir).raw("production_report")
    return current.upsert(reported, store_path(spark, "current/production_report"), ["month_key", "product_key"], "reported_at")


def current_inventory_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock reports into the stored current table (latest report per month and product)."""
    reported = _model(spark, data_dir).raw("inventory_report")
    return current.upsert(reported, store_path(spark, "current/inventory_report"), ["month_key", "product_key"], "reported_at")


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the sales fact (partitioned by order month) and its quarantine."""
    m = _model(spark, data_dir)
    base = store_path(spark, "model")
    # Classified lines feed both the fact and the quarantine; they are merged and checked once.
    m.classified_sales_lines = materialize(m.classified_sales_lines)
    publish.stored_table(m.sales_quarantine, base, "sales_quarantine")
    return publish.stored_table(m.sales, base, "fact_sales_order")


def sales_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current order lines rejected from the sales fact, one row per reason."""
    return publish.stored_table(_model(spark, data_dir).sales_quarantine, store_path(spark, "model"), "sales_quarantine")


def production_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the production fact, partitioned by month."""
    return publish.stored_table(_model(spark, data_dir).production, store_path(spark, "model"), "fact_production")


def inventory_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the month-end stock fact, partitioned by month."""
    return publish.stored_table(_model(spark, data_dir).inventory, store_path(spark, "model"), "fact_inventory")


def cash_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cash fact, partitioned by month."""
    return publish.stored_table(_model(spark, data_dir).cash, store_path(spark, "model"), "fact_cashflow")


def model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model and its report views together, if it meets the requirements."""
    return store.publish_model(_model(spark, data_dir), store_path(spark, "published"))


def stored_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model once, then run the report views on the stored tables alone: rows and amounts by quarter."""
    return store.view_totals(store.store_model(_model(spark, data_dir), store_path(spark, "stored_model")))


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks, write the JSON report and manifest, and return the run summary."""
    return publish.quality_gate_run(_model(spark, data_dir), scratch_path(spark, "quality"))


def kpi_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store both KPI marts."""
    return publish.kpi_mart_refresh(_model(spark, data_dir), store_path(spark, "marts"))


def write_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cash fact as CSV with a fixed header and read the file back as text."""
    m = _model(spark, data_dir)
    path = os.path.join(scratch_path(spark, "export"), "fact_cashflow_csv")
    files.write_table_csv(m.cash, path, ["cashflow_id", "date_key", "flow_direction", "flow_category_label", "amount"])
    return files.read_csv_text(spark, path)


def write_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report as JSON and return its checks as read back."""
    return publish.write_json_report(_model(spark, data_dir), os.path.join(scratch_path(spark, "quality"), "report"))


# Reports.

def management_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, supply, stock and cash KPIs with running closing cash."""
    return kpis.management_kpi_monthly(_model(spark, data_dir))


def mart_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 15-column monthly KPI mart."""
    return publish.stored_table(kpis.mart_monthly_kpi(_model(spark, data_dir)), store_path(spark, "kpis"), "mart_monthly_kpi")


def mart_quarterly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 18-column quarterly KPI mart."""
    return publish.stored_table(kpis.mart_quarterly_kpi(_model(spark, data_dir)), store_path(spark, "kpis"), "mart_quarterly_kpi")


def quarterly_cash_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly cash flows, closing balance and risk band."""
    return kpis.quarterly_cash_statement(_model(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly sales, margins, growth, cash and risk band."""
    return kpis.quarterly_trend(_model(spark, data_dir))


def lowest_balance_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest quarter-end cash and its quarter."""
    return kpis.lowest_balance_period(_model(spark, data_dir))


def fulfillment_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fulfilment per quarter, channel and region."""
    return reports.fulfillment_efficiency(_model(spark, data_dir))


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end stock rows with labels and warehouse utilization."""
    return reports.inventory_health(_model(spark, data_dir))


def operating_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supply pressure classification."""
    return reports.operating_pressure(_model(spark, data_dir))


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock alerts and actions per product for the last quarter."""
    return reports.inventory_alerts(_model(spark, data_dir))


def sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales summary for every product."""
    return reports.sku_summary(_model(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales summary for every channel."""
    return reports.channel_summary(_model(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales summary and share for every region."""
    return reports.region_summary(_model(spark, data_dir))


def top_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top channel and region by sales."""
    return reports.top_contributor(_model(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures."""
    return reports.headline_kpis(_model(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of sixteen management findings."""
    return reports.findings_summary(_model(spark, data_dir))


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales mix per quarter, product, channel and region."""
    return reports.sales_mix(_model(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by sales and by margin."""
    return reports.product_ranking(_model(spark, data_dir))


def channel_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked within each channel."""
    return reports.channel_region_ranking(_model(spark, data_dir))


def cashflow_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash per month, direction and category with closing cash."""
    return cash.cashflow_analysis(_model(spark, data_dir))


def outflow_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto of cash outflow by category."""
    return cash.outflow_pareto(_model(spark, data_dir))


def reconcile_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly ledger roll compared with the treasury statements."""
    return cash.reconcile_cash(_model(spark, data_dir))


def scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if baseline per family and for the company."""
    return scenarios.scenario_baseline(_model(spark, data_dir))


def project_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected preset scenarios with verdicts."""
    return scenarios.project_scenarios(_model(spark, data_dir))


def sales_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with lookups labelled instead of dropped."""
    return lines.sales_line_labels(_model(spark, data_dir))


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-day quantiles per channel."""
    return lines.approx_delivery_days_quantiles(_model(spark, data_dir))


def approx_distinct_skus_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products sold per month."""
    return lines.approx_distinct_skus_by_month(_model(spark, data_dir))


# Planning.

def demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered units for every product and month."""
    return planning.demand_grid(_model(spark, data_dir))


def effective_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity, warehouse size and target stock in force per product and month."""
    return planning.effective_policy(_model(spark, data_dir))


def allocate_plant_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact split of plant capacity over launched products."""
    return planning.allocate_plant_capacity(_model(spark, data_dir))


def disaggregate_sales_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales controls spread exactly to months and order lines."""
    return planning.disaggregate_sales_controls(_model(spark, data_dir))


def inventory_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed month-end stock with lost sales."""
    return planning.inventory_rollforward(_model(spark, data_dir))


def allocate_shipments_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped stock given to order lines oldest first."""
    return planning.allocate_shipments_fifo(_model(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly production plan under shared plant capacity."""
    return planning.replenishment_plan(_model(spark, data_dir))


def build_cash_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly postings generated from the treasury controls and actual sales."""
    return cashplan.build_cash_postings(_model(spark, data_dir))


def quarterly_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling forecast of the next quarters' cash."""
    return cashplan.quarterly_cash_forecast(_model(spark, data_dir))


# Management reviews.

def sales_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order month's sales as known at every later month end."""
    return reviews.sales_as_reported(_model(spark, data_dir))


def capacity_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants overloaded for two or more months in a row."""
    return reviews.capacity_overload_alerts(_model(spark, data_dir))


def delivery_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery by production load and stock, to see whether overload delays orders."""
    return reviews.delivery_by_load(_model(spark, data_dir))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered but not shipped at every month end, by product."""
    return reviews.order_backlog(_model(spark, data_dir))


def receivables_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers owe by due month, against what they paid."""
    return reviews.receivables_schedule(_model(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly changes of each channel's profit by volume, price, discount and cost."""
    return reviews.profit_bridge(_model(spark, data_dir))


def sales_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines per reason and order month."""
    return reviews.sales_quarantine_summary(_model(spark, data_dir))


# Measures and report pages.

def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered measure by business quarter."""
    return measures.measure_overview(_model(spark, data_dir))


def measure_overview_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered measure by calendar month."""
    return measures.measure_overview_by_month(_model(spark, data_dir))


def report_pages_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report pages for the last four quarters, family L, the first three channels and two regions."""
    return pages.report_pages(_model(spark, data_dir), (17, 18, 19, 20), "L", (1, 2, 3), (1, 2))


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview cards under the channel slicer."""
    return measures.overview_cards(_model(spark, data_dir))


def quarterly_sales_profit_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and closing cash by quarter under the channel slicer."""
    return measures.quarterly_sales_profit_cash(_model(spark, data_dir))


def sku_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product prices under the quarter slicer."""
    return measures.sku_price_table(_model(spark, data_dir))


def stock_by_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product stock measures for one quarter."""
    return measures.stock_by_product_measures(_model(spark, data_dir))


def cash_outflow_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash outflow by category label under the quarter slicer."""
    return measures.cash_outflow_by_category(_model(spark, data_dir))


def utilization_on_time_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization and on-time rate by quarter under the family slicer."""
    return measures.utilization_on_time_by_quarter(_model(spark, data_dir))


def inventory_turnover_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory turnover per channel."""
    return measures.inventory_turnover_by_channel(_model(spark, data_dir))


def sales_qoq_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter sales growth per channel."""
    return measures.sales_qoq_by_channel(_model(spark, data_dir))


def delivery_measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and price measures per region."""
    return measures.delivery_measures_by_region(_model(spark, data_dir))


def product_channel_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and channel cards under the region slicer."""
    return measures.product_channel_cards(_model(spark, data_dir))


def supply_cash_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply and cash cards under the family slicer."""
    return measures.supply_cash_cards(_model(spark, data_dir))


def filtered_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amounts per fact under the report slicers."""
    return measures.filtered_model_counts(_model(spark, data_dir))


# Checks.

def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's named checks."""
    return quality.run_checks(_model(spark, data_dir))


def check_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per quarter and family against the controls."""
    return quality.check_control_totals(_model(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model row counts against their sources."""
    return quality.check_row_counts(_model(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys per raw table."""
    return quality.check_unique_keys(_model(spark, data_dir))


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows missing a dimension."""
    return quality.check_orphan_keys(_model(spark, data_dir))


def list_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orphan rows of every fact."""
    return quality.list_orphan_rows(_model(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-rule violations per rule."""
    return quality.check_row_rules(_model(spark, data_dir))


def check_inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows breaking the stock identity."""
    return quality.check_inventory_balance(_model(spark, data_dir))



# Reference SQL (DuckDB) over the raw tables as views: the cash fact as its CSV export reads back.
WRITE_TABLE_CSV_SQL = f"""
SELECT cashflow_id, CAST(date_key AS VARCHAR) AS date_key, flow_direction, flow_category_label,
       CAST(amount AS VARCHAR) AS amount
FROM ({model.CASH_FACT_SQL})
"""
