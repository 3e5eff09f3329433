"""Declared schemas of the raw extracts the jobs receive.

Every raw table is read with exactly these columns and types.  Timestamps
carry no zone (``timestamp_ntz``); money is decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


RAW_SCHEMAS: dict[str, str] = {
    "dim_product": (
        "product_key bigint, sku string, product_name string, product_family string, positioning string, "
        "list_price decimal(12,2), standard_unit_cost decimal(12,2), launch_month_key int, plant_code string"
    ),
    "dim_channel": (
        "channel_key bigint, channel_name string, channel_type string, price_factor decimal(8,4), "
        "payment_term_days int"
    ),
    "dim_region": "region_key bigint, region_name string, region_tier string",
    "cash_category": "flow_category string, category_label string, category_group string",
    "sales_order_line": (
        "order_id string, order_date date, promised_date date, shipped_date date, product_key bigint, "
        "channel_key bigint, region_key bigint, ordered_qty int, shipped_qty int, net_sales decimal(14,2), "
        "order_note string, extracted_at timestamp_ntz"
    ),
    "production_report": (
        "month_key int, product_key bigint, planned_units int, actual_good_units int, defect_units int, "
        "capacity_allocated_units int, downtime_hours decimal(10,1), reported_at timestamp_ntz"
    ),
    "inventory_report": (
        "month_key int, product_key bigint, beginning_inventory_qty int, production_receipts_qty int, "
        "demand_qty int, shipped_qty int, ending_inventory_qty int, stockout_qty int, "
        "warehouse_capacity_qty int, reported_at timestamp_ntz"
    ),
    "cash_posting": (
        "cashflow_id string, transaction_date date, flow_category string, signed_amount decimal(18,2), "
        "control_source string, memo string, posted_at timestamp_ntz"
    ),
    "capacity_policy": (
        "plant_code string, valid_from_month int, valid_to_month int, capacity_units int, warehouse_capacity_qty int"
    ),
    "stock_policy": "product_family string, valid_from_month int, valid_to_month int, target_qty int",
    "sales_control": "quarter_seq int, product_family string, amount decimal(18,2), received_at timestamp_ntz",
    "cash_control": (
        "quarter_seq int, opening_balance decimal(18,2), inflow decimal(18,2), outflow decimal(18,2), "
        "closing_balance decimal(18,2)"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def raw_schema(table: str) -> T.StructType:
    """Declared ``StructType`` of a raw table."""
    return _schema(RAW_SCHEMAS[table])
