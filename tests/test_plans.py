"""Physical plans of the reports stay on the JVM: no Python evaluation nodes."""

import contextlib
import io

import pytest

from factorylens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

REPORTS = [
    "management_kpi_monthly", "mart_quarterly_kpi", "quarterly_trend", "sales_mix", "product_ranking",
    "channel_region_ranking", "fulfillment_efficiency", "inventory_health", "operating_pressure", "inventory_alerts",
    "cashflow_analysis", "outflow_pareto", "reconcile_cash", "run_checks", "check_row_rules", "evaluate_measures",
    "overview_cards", "demand_grid", "effective_policy", "inventory_rollforward", "allocate_shipments_fifo",
    "allocate_plant_capacity", "disaggregate_sales_controls", "sales_line_labels", "approx_delivery_days_quantiles",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "Scan" in plan
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["sales_mix", "allocate_shipments_fifo", "disaggregate_sales_controls", "product_ranking"])
def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
