"""Cases that once changed data: blanks in CSV, renamed columns in later files, rounding, stops, skew, failed runs."""

import sys
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factorylens import __main__ as cli
from factorylens.functions.numeric import ratio_half_up
from factorylens.plans import kpis, publish, reports
from factorylens.plans.model import Model
from factorylens.sources.extracts import SchemaMismatchError, read_raw
from factorylens.sources.files import read_csv_text, write_table_csv


def test_csv_keeps_blanks(spark):
    out = tempfile.mkdtemp(prefix="run-csv-") + "/t"
    values = ["  lead", "trail  ", " ", "in side"]
    write_table_csv(spark.createDataFrame([(v,) for v in values], "v string"), out, ["v"])
    assert sorted(r.v for r in read_csv_text(spark, out).collect()) == sorted(values)


def test_every_file_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="run-schema-")
    rows = spark.createDataFrame([(1, "a", "b", 1)], "channel_key long, channel_name string, channel_type string, payment_term_days int")
    rows = rows.select("channel_key", "channel_name", "channel_type", F.lit(1).cast("decimal(8,4)").alias("price_factor"), "payment_term_days")
    path = f"{folder}/dim_channel.parquet"
    rows.write.parquet(path)
    assert read_raw(spark, folder, "dim_channel").count() == 1
    rows.withColumnRenamed("channel_type", "kind").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_raw(spark, folder, "dim_channel")


def test_ratio_is_rounded_from_the_exact_value(spark):
    rows = [(12_344_999_999, 100_000_000_000, 0.1234), (12_345_000_000, 100_000_000_000, 0.1235), (-1, 8, -0.125), (1, 0, None)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b), w) for a, b, w in rows], "a decimal(18,2), b decimal(18,2), want double")
    assert all(r.got == r.want for r in df.withColumn("got", ratio_half_up("a", "b", 4)).collect())


def test_refresh_after_a_stop(spark, small_dir):
    """Some months new, some old, one missing, and the old cut-off: what a stopped run may leave."""
    cutoff, folder = "2025-10-01 00:00:00", tempfile.mkdtemp(prefix="run-mart-")
    publish.store_monthly_mart(Model(spark, small_dir), folder, cutoff)
    old = kpis.mart_monthly_kpi(Model(spark, small_dir, as_of=cutoff)).filter("date_key IN (202507, 202508, 202509)")
    old.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(f"{folder}/data")
    kept = f"{folder}-lost"
    spark.read.parquet(f"{folder}/data").filter("date_key != 202305").write.partitionBy("date_key").parquet(f"{kept}/data")
    publish._write_text(f"{kept}/_cutoff.json", '{"cutoff": "2025-10-01 00:00:00"}')
    publish.incremental_kpi_refresh(spark, small_dir, kept)
    rows = lambda df: sorted(tuple(r) for r in df.select(*kpis.MART_MONTHLY_COLUMNS).collect())
    assert rows(spark.read.parquet(f"{kept}/data")) == rows(kpis.mart_monthly_kpi(Model(spark, small_dir)))


def test_a_popular_product_is_summed_before_it_is_gathered(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.sku_summary(Model(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spread = [line for line in plan.splitlines() if "hashpartitioning(product_key" in line and "_spread" in line]
    alone = [line for line in plan.splitlines() if "hashpartitioning(product_key" in line and "_spread" not in line]
    assert spread and alone


def test_failed_checks_give_a_failing_exit(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["factorylens"])
    monkeypatch.setattr(cli, "release_scratch", lambda spark: None)
    with pytest.raises(SystemExit) as stop:
        cli.main(["quality_gate_run", small_dir, "--master", "local[*]"])
    assert stop.value.code


def test_near_equal_margins_rank_apart(spark):
    """Made-up amounts whose margins agree to 17 digits, which doubles cannot tell apart."""
    rows = [(1, "999999999.98", "333333333.33"), (2, "999999999.95", "333333333.32"), (3, "3.00", "-1.00"), (4, "300.00", "-100.00"), (5, "3.00", "-1.01")]
    rows += [(6, "9999999999.99", "3333333333.33"), (7, "3.00", "1.00"), (8, "9999999999.98", "3333333333.33")]
    df = spark.createDataFrame([(k, Decimal(n), Decimal(p)) for k, n, p in rows], "k int, net decimal(18,2), profit decimal(18,2)")
    key = {r["k"]: r["key"] for r in df.withColumn("key", reports.exact_ratio_key("profit", "net")).collect()}
    from fractions import Fraction

    exact = {k: Fraction(p) / Fraction(n) for k, n, p in rows}
    assert all((key[a] < key[b]) == (exact[a] < exact[b]) and (key[a] == key[b]) == (exact[a] == exact[b]) for a in key for b in key)
