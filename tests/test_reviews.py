"""Management reviews against hand-written rows (all made up) and the laws their figures must keep."""

import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from factorylens.plans import reviews
from factorylens.plans.model import Model


def made_model(spark, **tables):
    """A model whose named facts and raw tables are the given rows."""
    m = Model(spark, "")
    for name, (schema, rows) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name in ("sales", "production", "inventory", "cash"):
            setattr(m, name, df)
        else:
            m._raw[name] = df
    return m


def test_corrections_lower_reported_sales(spark):
    at = lambda *d: datetime.datetime(*d)
    lines = [
        ("a", datetime.date(2021, 1, 5), 5, 5, D(100), at(2021, 1, 6)), ("a", datetime.date(2021, 1, 5), 5, 5, D(100), at(2021, 1, 6)),
        ("a", datetime.date(2021, 1, 5), 5, 4, D(80), at(2021, 3, 31, 23, 59, 59)),
        ("a", datetime.date(2021, 2, 5), 5, 4, D(70), at(2021, 4, 1)),
        ("b", datetime.date(2021, 1, 9), 1, 0, D(-7), at(2020, 12, 1)), ("c", datetime.date(2019, 1, 9), 1, 0, D(9), at(2021, 1, 1)),
    ]
    m = made_model(spark, sales_order_line=(
        "order_id string, order_date date, ordered_qty int, shipped_qty int, net_sales decimal(14,2), extracted_at timestamp_ntz", lines))
    got = {(r["order_month"], r["as_of_month"]): tuple(r)[2:] for r in reviews.sales_as_reported(m).collect()}
    assert len(got) == 1830
    assert got[202101, 202101] == got[202101, 202102] == (2, 6, 5, D(93))
    assert got[202101, 202103] == (2, 6, 4, D(73))
    assert got[202101, 202104] == got[202101, 202512] == (1, 1, 0, D(-7))
    assert got[202102, 202103] == (0, 0, 0, D(0)) and got[202102, 202104] == (1, 5, 4, D(70))


def test_overload_runs(spark):
    """Runs cross years; exactly 90%, a missing month and zero capacity end one."""
    units = {202111: 95, 202112: 91, 202201: 99, 202202: 90, 202203: 95, 202205: 95, 202206: 91, 202207: 0}
    production = [(k, 1, u - 1, 1, 100 if u else 0) for k, u in units.items()] + [(k, 2, 99, 0, 100) for k in (202101, 202103)]
    sales = [(202112, 1, 1)] * 22 + [(202201, 1, 1), (202201, 1, 0), (202111, 1, 0), (202202, 1, 0)]
    m = made_model(
        spark, dim_product=("product_key long, plant_code string", [(1, "P"), (2, "p")]),
        production=("month_key int, product_key long, actual_good_units int, defect_units int, capacity_allocated_units int", production),
        sales=("order_date_key int, product_key long, on_time_flag int", sales))
    got = sorted(tuple(r) for r in reviews.capacity_overload_alerts(m).collect())
    assert got == [("P", 202111, 202201, 3, 0.99, 0.92, "met"), ("P", 202205, 202206, 2, 0.95, None, None)]


def test_delivery_by_load(spark):
    """Bands begin at exactly 80 and 90%; months without capacity, production or stock rows are unknown."""
    sales = [(202101, 1, 1, 1, 4), (202101, 1, 1, 0, None), (202102, 1, 1, 1, 2), (202103, 1, 1, 0, 9), (202104, 2, 1, 1, None), (202101, 1, 2, 1, 1)]
    m = made_model(
        spark, sales=("order_date_key int, quarter_seq int, product_key long, on_time_flag int, delivery_days int", sales),
        production=("month_key int, product_key long, capacity_allocated_units int, capacity_utilization decimal(8,4)", [
            (202101, 1, 10, D("0.9")), (202102, 1, 10, D("0.8")), (202103, 1, 10, D("0.7999")), (202101, 2, 0, D(0))]),
        inventory=("month_key int, product_key long, stockout_qty int", [(202101, 1, 1), (202102, 1, 0), (202103, 1, None)]))
    assert {tuple(r) for r in reviews.delivery_by_load(m).collect()} == {
        (1, "high", "stockout", 2, 1, 0.5, 4.0), (1, "watch", "in_stock", 1, 1, 1.0, 2.0), (1, "normal", "in_stock", 1, 0, 0.0, 9.0),
        (2, "unknown", "unknown", 1, 1, 1.0, None), (1, "unknown", "unknown", 1, 1, 1.0, 1.0)}


def test_order_backlog(spark):
    day = datetime.date
    lines = [
        (1, day(2021, 1, 5), day(2021, 1, 31), day(2021, 3, 1), 3, 2, D("10.00")),  # due on a month's last day; one unit stays open
        (1, day(2021, 2, 1), None, day(2021, 2, 28), 4, 4, D("8.00")),  # shipped within its month
        (1, day(2021, 3, 31), day(2021, 3, 30), None, 5, 0, D("1.00")),  # never shipped
        (2, day(2021, 1, 1), None, day(2021, 2, 1), 1, 1, D("2.00")),
    ]
    m = made_model(spark, sales=(
        "product_key long, order_date date, promised_date date, shipped_date date, ordered_qty int, shipped_qty int, net_sales decimal(14,2)", lines))
    got = {(r["product_key"], r["date_key"]): tuple(r)[2:] for r in reviews.order_backlog(m).collect()}
    assert got[1, 202101] == (1, 3, 0, D(10)) and got[1, 202102] == (1, 3, 3, D(10))
    assert got[1, 202103] == got[1, 202512] == (2, 6, 6, D("4.33"))
    assert got[2, 202101] == (1, 1, 0, D(2)) and (2, 202102) not in got and len(got) == 61


def test_receivables_balance(spark, small_dir):
    m = made_model(
        spark, sales=("order_date date, payment_term_days int, net_sales decimal(14,2)", [
            (datetime.date(2025, 12, 31), 30, D(50)), (datetime.date(2025, 11, 30), 0, D(20)), (datetime.date(2025, 11, 1), 29, D(5))]),
        cash=("date_key int, flow_category string, signed_amount decimal(18,2)", [
            (202510, "customer_receipts", D(30)), (202511, "customer_receipts", D(-10)), (202511, "Customer_receipts", D(99)),
            (202512, "customer_receipts ", D(99))]))
    assert sorted(tuple(r) for r in reviews.receivables_schedule(m).collect()) == [
        (202510, D(0), D(30), D(-30)), (202511, D(25), D(-10), D(5)), (202601, D(50), D(0), D(55))]
    m = Model(spark, small_dir)
    last = reviews.receivables_schedule(m).orderBy(F.desc("date_key")).first()["open_balance"]
    paid = m.cash.filter("flow_category = 'customer_receipts'").agg(F.sum("signed_amount")).first()[0]
    assert last == m.sales.agg(F.sum("net_sales")).first()[0] - paid


def test_profit_bridge_adds_up(spark, small_dir):
    columns = "channel_key long, quarter_seq int, ordered_qty int, gross_sales decimal(14,2), discount_amount decimal(14,2), cogs decimal(14,2), gross_profit decimal(14,2)"
    m = made_model(spark, dim_channel=("channel_key long", [(1,), (2,)]), sales=(columns, [
        (1, 1, 2, D(100), D(10), D(60), D(30)), (1, 1, 1, D(50), D(5), D(30), D(15)), (1, 2, 4, D(220), D(20), D(100), D(100)),
        (1, 4, 1, D(9), D(1), D(3), D(5))]))
    got = {(r["channel_key"], r["quarter_seq"]): tuple(r)[2:] for r in reviews.profit_bridge(m).collect()}
    assert len(got) == 38 and got[2, 20] == (D(0), None, None, None, None)
    # 3 units at 15 profit each become 4 units of 55 list price, 5 discount and 25 cost.
    assert got[1, 2] == (D(55), D(15), D(20), D(0), D(20))
    assert got[1, 3] == (D(-100), None, None, None, None) and got[1, 4] == (D(5), None, None, None, None)
    for r in reviews.profit_bridge(Model(spark, small_dir)).filter("volume_effect is not null").collect():
        assert abs(r["profit_change"] - sum(tuple(r)[3:])) <= D("0.02")
