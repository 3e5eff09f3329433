"""Column rules: rounding, supply days, statuses, bands and the business calendar."""

from decimal import Decimal

from pyspark.sql import functions as F

from factorylens.functions.labels import cash_risk_band, inventory_status, pressure_class
from factorylens.functions.numeric import ratio_half_up
from factorylens.functions.periods import build_calendar, month_keys_of_quarter, quarter_seq_of_key
from factorylens.plans.model import days_of_supply


def test_days_of_supply_and_status_worked_examples(spark):
    df = spark.createDataFrame([(51, 469, 0), (64, 0, 0), (0, 0, 0), (10, 100, 3)], "e int, d int, s int")
    out = df.select(days_of_supply("e", "d").alias("dos"), "s", "d").select(
        "dos", inventory_status("s", "dos", "d").alias("st")
    ).collect()
    assert [(r["dos"], r["st"]) for r in out] == [
        (Decimal("3.3"), "Low"), (Decimal("90.0"), "High"), (Decimal("0.0"), "Healthy"), (Decimal("3.0"), "Stockout"),
    ]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(65, 123), (1, 8), (-1, 8), (5, 0), (1, 3)], "a long, b long")
    out = [r[0] for r in df.select(ratio_half_up("a", "b", 4)).collect()]
    assert out == [0.5285, 0.125, -0.125, None, 0.3333]
    half = spark.createDataFrame([(Decimal("0.00005"), Decimal("1"))], "a decimal(18,5), b decimal(18,2)")
    assert half.select(ratio_half_up("a", "b", 4, scale=5)).first()[0] == 0.0001


def test_risk_band_bounds_are_strict(spark):
    df = spark.createDataFrame([(99999.99,), (100000.0,), (299999.99,), (300000.0,)], "c double")
    assert [r[0] for r in df.select(cash_risk_band("c")).collect()] == ["Critical", "Watch", "Watch", "Stable"]


def test_pressure_class_boundaries(spark):
    df = spark.createDataFrame([(0, 0.95, 3.0), (5, 0.90, 30.0), (5, 0.80, 30.0), (5, 0.5, 14.9), (5, 0.5, 15.0)], "d long, u double, s double")
    got = [r[0] for r in df.select(pressure_class("d", "u", "s")).collect()]
    assert got == ["No commercial demand", "High pressure", "Watch", "Watch", "Normal"]


def test_calendar_and_quarters(spark):
    cal = build_calendar(spark).collect()
    assert len(cal) == 60 and cal[0]["date_key"] == 202101 and cal[-1]["date_key"] == 202512
    assert cal[3]["quarter_seq"] == 2 and cal[3]["business_quarter"] == "Q02" and cal[3]["month_in_quarter"] == 1
    odd = build_calendar(spark, 202211, 5).collect()
    assert [r["date_key"] for r in odd] == [202211, 202212, 202301, 202302, 202303]
    assert [r["quarter_seq"] for r in odd] == [1, 1, 1, 2, 2]
    assert month_keys_of_quarter(20) == [202510, 202511, 202512]
    q = spark.range(1).select(quarter_seq_of_key(F.lit(202512)).alias("q")).first()["q"]
    assert q == 20
