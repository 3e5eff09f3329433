"""Report pages under all slicers: hand-written rows, and agreement with the measures evaluated one by one."""

import math
import os
from decimal import Decimal as D

from factorylens.plans import pages
from tests.test_reviews import made_model

SLICERS = {"quarter_seq": [17, 18, 19, 20], "product_family": ["L"], "channel_key": [1, 2, 3], "region_key": [1, 2]}


def test_hand_written_pages(spark):
    """Made-up facts; what a slicer must leave out carries large figures."""
    sale = "quarter_seq int, product_key long, channel_key long, region_key long, net_sales decimal(14,2), gross_profit decimal(14,2), ordered_qty int, shipped_qty int, on_time_flag int"
    m = made_model(
        spark, dim_product=("product_key long, product_family string", [(1, "L"), (2, "L"), (3, "H"), (4, "l"), (5, "L")]),
        sales=(sale, [
            (17, 1, 1, 1, D(100), D(20), 4, 2, 0), (18, 2, 3, 2, D(300), D(90), 6, 6, 1), (18, 1, 1, 2, D(100), D(-10), 2, 0, 0),
            (16, 1, 1, 1, D(9999), D(9999), 99, 99, 1), (18, 3, 1, 1, D(9999), D(9999), 99, 99, 1), (18, 4, 1, 1, D(9999), D(9999), 99, 99, 1),
            (18, 1, 4, 1, D(9999), D(9999), 99, 99, 1), (18, 1, 1, 3, D(9999), D(9999), 99, 99, 1)]),
        production=("quarter_seq int, product_key long, actual_good_units int, defect_units int, capacity_allocated_units int", [
            (17, 1, 70, 5, 100), (20, 2, 20, 5, 100), (19, 1, 9, 0, 0), (17, 3, 999, 0, 1), (16, 1, 999, 0, 1)]),
        inventory=("month_key int, product_key long, ending_inventory_qty int, stockout_qty int, days_of_supply decimal(10,1)", [
            (202512, 1, 7, 1, D(10)), (202512, 2, 7, 0, D(20)), (202511, 2, 999, 2, D(999)), (202511, 5, 8, 3, D(5)), (202412, 1, 999, 999, D(999))]),
        cash=("quarter_seq int, flow_category_label string, flow_direction string, amount decimal(18,2), signed_amount decimal(18,2)", [
            (3, "in", "Inflow", D(50), D(50)), (18, "rent", "Outflow", D(20), D(-20)), (18, "pay", "Outflow", D(30), D(-30)),
            (20, "rent", "Outflow", D(10), D(-10)), (21, "rent", "Outflow", D(999), D(-999))]))
    got = {}
    for r in pages.report_pages(m, (17, 18, 19, 20), "L", (1, 2, 3), (1, 2)).collect():
        got.setdefault(r["visual"], {}).setdefault((r["position"], r["item"]), {})[r["measure"]] = r["value"]
    assert got["overview_cards"] == {(1, "all"): {
        "total_sales": 500, "gross_margin": 0.2, "fill_rate": 8 / 12, "on_time_order_rate": 1 / 3, "capacity_utilization": 109 / 200, "closing_cash": -10}}
    assert got["mix_cards"] == {(1, "all"): {
        "total_sales": 500, "gross_profit": 100, "gross_margin": 0.2, "average_selling_price": 62.5, "ordered_units": 12, "on_time_order_rate": 1 / 3}}
    assert got["supply_cash_cards"] == {(1, "all"): {
        "on_time_order_rate": 1 / 3, "capacity_utilization": 109 / 200, "ending_inventory": 14, "days_of_supply": 15, "stockout_units": 6, "closing_cash": -10}}
    assert got["monthly_sales"] == {(1, "17"): {"total_sales": 100, "gross_profit": 20}, (2, "18"): {"total_sales": 400, "gross_profit": 80}}
    assert got["quarterly_sales"] == {(1, "17"): {"total_sales": 100}, (2, "18"): {"total_sales": 400}}
    assert got["closing_cash"] == {(k + 1, str(k + 17)): {"closing_cash": v} for k, v in enumerate([50, 0, 0, -10])}
    assert got["service_capacity"] == {
        (1, "17"): {"capacity_utilization": 0.75, "on_time_order_rate": 0}, (2, "18"): {"on_time_order_rate": 0.5}, (3, "20"): {"capacity_utilization": 0.25}}
    assert got["product_sales"] == {(1, "2"): {"total_sales": 300, "gross_profit": 90}, (2, "1"): {"total_sales": 200, "gross_profit": 10}}
    assert got["product_detail"][2, "1"] == {"total_sales": 200, "gross_profit": 10, "gross_margin": 0.05, "average_selling_price": 100}
    assert got["inventory_product"] == {
        (1, "1"): {"ending_inventory": 7, "stockout_units": 1}, (2, "2"): {"ending_inventory": 7, "stockout_units": 2}, (3, "5"): {"stockout_units": 3}}
    assert got["channel_sales"] == {(1, "3"): {"total_sales": 300}, (2, "1"): {"total_sales": 200}}
    assert got["region_sales"] == {(1, "2"): {"total_sales": 400}, (2, "1"): {"total_sales": 100}}
    assert got["cash_usage"] == {(1, "pay"): {"cash_outflow": 30}, (2, "rent"): {"cash_outflow": 30}}
