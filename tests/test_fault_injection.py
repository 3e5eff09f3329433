"""Each check sees an injected fault: the count it reports moves by exactly the faults added."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest

from factorylens.plans import cash, quality
from factorylens.plans.model import Model
from factorylens.schemas import RAW_TABLES
from factorylens.sources.extracts import read_raw


@pytest.fixture(scope="module")
def clean_and_faulty(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-faults-")
    ts = datetime.datetime(2026, 1, 1)
    for t in RAW_TABLES:
        df = read_raw(spark, small_dir, t)
        schema = df.schema
        extra = []
        if t == "dim_product":
            # Made-up product rows: one repeats an existing SKU, one has a lower-case family and no cost.
            first = df.orderBy("product_key").first()
            extra = [
                (9_000_001, first["sku"], "dup sku", "L", None, Decimal("10.00"), Decimal("5.00"), 202101, first["plant_code"]),
                (9_000_002, "SK-NEW-2", "bad family", "h", None, Decimal("10.00"), None, 202101, first["plant_code"]),
            ]
        if t == "sales_order_line":
            # Made-up order lines: one with two unknown keys (counted once), one with a bad quantity.
            extra = [
                ("FAULT-1", datetime.date(2024, 5, 2), None, None, 123456789, 1, 999, 2, 0, Decimal("50.00"), None, ts),
                ("FAULT-2", datetime.date(2024, 5, 3), None, None, 1001, 1, 1, 0, 0, Decimal("50.00"), None, ts),
            ]
        if t == "inventory_report":
            # A made-up stock row whose identity does not hold (difference 7).
            extra = [(202512, 9_000_001, 10, 5, 0, 3, 5, 0, 100, ts)]
        if t == "cash_posting":
            # A made-up zero posting and one with an unknown category.
            extra = [
                ("CF-FAULT-1", datetime.date(2024, 5, 2), "payroll", Decimal("0.00"), "bank_feed", None, ts),
                ("CF-FAULT-2", datetime.date(2024, 5, 2), "no_such_code", Decimal("-10.00"), "bank_feed", None, ts),
            ]
        if extra:
            df = df.unionByName(spark.createDataFrame(extra, schema))
        df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return Model(spark, small_dir), Model(spark, folder)


def _by(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_unique_keys_sees_repeated_sku(clean_and_faulty):
    clean, bad = clean_and_faulty
    a = {(r["table_name"], r["key_columns"]): r["duplicate_rows"] for r in quality.check_unique_keys(clean).collect()}
    b = {(r["table_name"], r["key_columns"]): r["duplicate_rows"] for r in quality.check_unique_keys(bad).collect()}
    assert b[("dim_product", "sku")] == a[("dim_product", "sku")] + 1
    assert b[("dim_product", "product_key")] == a[("dim_product", "product_key")]


def test_orphans_count_each_row_once(clean_and_faulty):
    clean, bad = clean_and_faulty
    a, b = _by(quality.check_orphan_keys(clean), "fact_name", "orphan_rows"), _by(quality.check_orphan_keys(bad), "fact_name", "orphan_rows")
    assert b["sales"] == a["sales"] + 1
    assert b["cash"] == a["cash"] + 1
    assert "FAULT-1" in {r["row_key"] for r in quality.list_orphan_rows(bad).collect()}


def test_row_rules_see_each_fault(clean_and_faulty):
    clean, bad = clean_and_faulty
    a, b = _by(quality.check_row_rules(clean), "rule_name", "violations"), _by(quality.check_row_rules(bad), "rule_name", "violations")
    assert b["sales_ordered_positive"] == a["sales_ordered_positive"] + 1
    assert b["sales_shipped_range"] == a["sales_shipped_range"]
    assert b["cash_nonzero"] == a["cash_nonzero"] + 1
    assert b["product_family_code"] == a["product_family_code"] + 1
    assert b["product_cost_present"] == a["product_cost_present"] + 1


def test_inventory_balance_lists_the_broken_row(clean_and_faulty):
    _, bad = clean_and_faulty
    rows = {(r["month_key"], r["product_key"]): r["difference"] for r in quality.check_inventory_balance(bad).collect()}
    assert rows[(202512, 9_000_001)] == 7


def test_quarantine_and_checks_report_the_faults(clean_and_faulty):
    clean, bad = clean_and_faulty
    reasons = {(r["order_id"], r["reason"]) for r in bad.sales_quarantine.collect()}
    assert {("FAULT-1", "unknown_product"), ("FAULT-1", "unknown_region"), ("FAULT-2", "bad_ordered_qty")} <= reasons
    a, b = _by(quality.run_checks(clean), "check_name", "actual_value"), _by(quality.run_checks(bad), "check_name", "actual_value")
    assert b["orphan_sales_lines"] == a["orphan_sales_lines"] + 1
    assert b["inventory_balance_breaks"] == a["inventory_balance_breaks"] + 1
    assert b["rule_violations"] == a["rule_violations"] + 4


def test_threshold_is_strict():
    from decimal import Decimal as D

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(D("10.00"), D("10.00")), (D("10.01"), D("10.00")), (D("10.009"), D("10.00")), (None, D("1.00"))],
                               "a decimal(18,3), e decimal(18,2)")
    got = [r[0] for r in df.select(quality.check_status("a", "e")).collect()]
    assert got == ["PASS", "FAIL", "PASS", "FAIL"]


def test_cash_reconciliation_flags_every_unmatched_quarter(clean_and_faulty):
    clean, _ = clean_and_faulty
    rows = cash.reconcile_cash(clean).collect()
    assert len(rows) == 20
    for r in rows:
        ok = r["control_closing"] is not None and abs(r["closing_difference"]) < Decimal("0.01") and r["control_foots"] == 1
        assert r["status"] == ("PASS" if ok else "FAIL")
    assert sum(r["control_foots"] == 0 for r in rows) >= 1
