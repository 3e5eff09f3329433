"""Reference SQL for DuckDB, by query name, gathered from the modules that hold each query."""

from __future__ import annotations

from factorylens import jobs
from factorylens.plans import cash, kpis, model, planning, publish, quality, reports, reviews, scenarios
from factorylens.sources import extracts

# Key columns of each query's result (rows are matched on them; empty for one-row results).
RESULT_KEYS = {
    "current_sales_lines": ('order_id',),
    "current_production_reports": ('month_key', 'product_key'),
    "current_inventory_reports": ('month_key', 'product_key'),
    "sales_fact_build": ('order_id',),
    "sales_line_quarantine": ('order_id', 'reason'),
    "sales_line_labels": ('order_id',),
    "production_fact_build": ('month_key', 'product_key'),
    "inventory_fact_build": ('month_key', 'product_key'),
    "cash_ledger_build": ('cashflow_id',),
    "quarterly_trend": ('quarter_seq',),
    "quarterly_cash_statement": ('quarter_seq',),
    "management_kpi_monthly": ('date_key',),
    "mart_monthly_kpi": ('date_key',),
    "mart_quarterly_kpi": ('quarter_seq',),
    "lowest_balance_period": ('lowest_quarter',),
    "sku_summary": ('product_key',),
    "channel_summary": ('channel_key',),
    "region_summary": ('region_key',),
    "sales_mix": ('quarter_seq', 'product_key', 'channel_key', 'region_key'),
    "channel_region_ranking": ('channel_key', 'region_key'),
    "fulfillment_efficiency": ('quarter_seq', 'channel_name', 'region_name'),
    "inventory_health": ('month_key', 'product_key'),
    "operating_pressure": ('month_key',),
    "inventory_alerts": ('product_key',),
    "product_ranking": ('product_key',),
    "top_contributor": ('dimension',),
    "outflow_pareto": ('flow_category',),
    "cashflow_analysis": ('date_key', 'flow_direction', 'flow_category'),
    "reconcile_cash": ('quarter_seq',),
    "check_inventory_balance": ('month_key', 'product_key'),
    "check_orphan_keys": ('fact_name',),
    "check_control_totals": ('quarter_seq', 'product_family'),
    "check_unique_keys": ('table_name', 'key_columns'),
    "check_row_rules": ('rule_name',),
    "check_row_counts": ('table_name',),
    "run_checks": ('check_name',),
    "demand_grid": ('product_key', 'date_key'),
    "effective_policy": ('product_key', 'date_key'),
    "allocate_shipments_fifo": ('order_id',),
    "inventory_rollforward": ('product_key', 'month_key'),
    "allocate_plant_capacity": ('product_key', 'date_key'),
    "overview_cards": (),
    "quarterly_sales_profit_cash": ('quarter_seq',),
    "sku_price_table": ('product_key',),
    "stock_by_product_measures": ('product_key',),
    "cash_outflow_by_category": ('flow_category_label',),
    "utilization_on_time_by_quarter": ('quarter_seq',),
    "inventory_turnover_by_channel": ('channel_key',),
    "sales_qoq_by_channel": ('channel_key',),
    "delivery_measures_by_region": ('region_key',),
    "product_channel_cards": (),
    "supply_cash_cards": (),
    "filtered_model_counts": ('fact_name',),
    "disaggregate_sales_controls": ('order_id',),
    "headline_kpis": (),
    "findings_summary": (),
    "scenario_baseline": ('product_family',),
    "load_typed_extracts": ('table_name',),
    "kpi_mart_refresh": ('mart_name',),
    "write_json_report": ('check_name',),
    "quality_gate_run": (),
    "list_orphan_rows": ('fact_name', 'row_key'),
    "write_table_csv": ('cashflow_id',),
    "sales_as_reported": ('order_month', 'as_of_month'),
    "capacity_overload_alerts": ('plant_code', 'first_month'),
    "delivery_by_load": ('quarter_seq', 'load_band', 'stock_state'),
    "order_backlog": ('date_key', 'product_key'),
    "receivables_schedule": ('date_key',),
    "sales_quarantine_summary": ('date_key', 'reason'),
}


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the raw tables registered as views under their names."""
    return {
        "current_sales_lines": model.CURRENT_SALES_LINES_SQL,
        "current_production_reports": model.CURRENT_PRODUCTION_SQL,
        "current_inventory_reports": model.CURRENT_INVENTORY_SQL,
        "sales_fact_build": model.SALES_FACT_SQL,
        "sales_line_quarantine": model.SALES_LINE_QUARANTINE_SQL,
        "sales_line_labels": model.SALES_LINE_LABELS_SQL,
        "production_fact_build": model.PRODUCTION_FACT_SQL,
        "inventory_fact_build": model.INVENTORY_FACT_SQL,
        "cash_ledger_build": model.CASH_FACT_SQL,
        "quarterly_trend": kpis.QUARTERLY_TREND_SQL,
        "quarterly_cash_statement": kpis.QUARTERLY_CASH_STATEMENT_SQL,
        "management_kpi_monthly": kpis.MANAGEMENT_KPI_MONTHLY_SQL,
        "mart_monthly_kpi": kpis.MART_MONTHLY_KPI_SQL,
        "mart_quarterly_kpi": kpis.MART_QUARTERLY_KPI_SQL,
        "lowest_balance_period": kpis.LOWEST_BALANCE_PERIOD_SQL,
        "sku_summary": reports.SKU_SUMMARY_SQL,
        "channel_summary": reports.CHANNEL_SUMMARY_SQL,
        "region_summary": reports.REGION_SUMMARY_SQL,
        "sales_mix": reports.SALES_MIX_SQL,
        "channel_region_ranking": reports.CHANNEL_REGION_RANKING_SQL,
        "fulfillment_efficiency": reports.FULFILLMENT_EFFICIENCY_SQL,
        "inventory_health": reports.INVENTORY_HEALTH_SQL,
        "operating_pressure": reports.OPERATING_PRESSURE_SQL,
        "inventory_alerts": reports.INVENTORY_ALERTS_SQL,
        "product_ranking": reports.PRODUCT_RANKING_SQL,
        "top_contributor": reports.TOP_CONTRIBUTOR_SQL,
        "outflow_pareto": cash.OUTFLOW_PARETO_SQL,
        "cashflow_analysis": cash.CASHFLOW_ANALYSIS_SQL,
        "reconcile_cash": cash.RECONCILE_CASH_SQL,
        "check_inventory_balance": quality.CHECK_INVENTORY_BALANCE_SQL,
        "check_orphan_keys": quality.CHECK_ORPHAN_KEYS_SQL,
        "check_control_totals": quality.CHECK_CONTROL_TOTALS_SQL,
        "check_unique_keys": quality.CHECK_UNIQUE_KEYS_REPORT_SQL,
        "check_row_rules": quality.CHECK_ROW_RULES_SQL,
        "check_row_counts": quality.CHECK_ROW_COUNTS_REPORT_SQL,
        "run_checks": quality.RUN_CHECKS_SQL,
        "demand_grid": planning.DEMAND_GRID_SQL,
        "effective_policy": planning.EFFECTIVE_POLICY_SQL,
        "allocate_shipments_fifo": planning.ALLOCATE_SHIPMENTS_FIFO_SQL,
        "inventory_rollforward": planning.INVENTORY_ROLLFORWARD_SQL,
        "allocate_plant_capacity": planning.ALLOCATE_PLANT_CAPACITY_SQL,
        "disaggregate_sales_controls": planning.DISAGGREGATE_SALES_CONTROLS_SQL,
        "headline_kpis": reports.HEADLINE_KPIS_SQL,
        "findings_summary": reports.FINDINGS_SUMMARY_SQL,
        "scenario_baseline": scenarios.SCENARIO_BASELINE_SQL,
        "load_typed_extracts": extracts.LOAD_TYPED_EXTRACTS_SQL,
        "kpi_mart_refresh": publish.KPI_MART_REFRESH_SQL,
        "write_json_report": publish.WRITE_JSON_REPORT_SQL,
        "quality_gate_run": publish.QUALITY_GATE_RUN_SQL,
        "list_orphan_rows": quality.LIST_ORPHAN_ROWS_SQL,
        "write_table_csv": jobs.WRITE_TABLE_CSV_SQL,
        "sales_as_reported": reviews.SALES_AS_REPORTED_SQL,
        "capacity_overload_alerts": reviews.CAPACITY_OVERLOAD_ALERTS_SQL,
        "delivery_by_load": reviews.DELIVERY_BY_LOAD_SQL,
        "order_backlog": reviews.ORDER_BACKLOG_SQL,
        "receivables_schedule": reviews.RECEIVABLES_SCHEDULE_SQL,
        "sales_quarantine_summary": reviews.SALES_QUARANTINE_SUMMARY_SQL,
    }
