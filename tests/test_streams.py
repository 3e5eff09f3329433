"""Streams over arriving extracts: batches take all files, and any batching gives the same totals."""

import os

from factorylens.plans.kpis import sales_by_month
from factorylens.plans.model import Model
from factorylens.streaming import cash_stream, sales_stream


def test_one_batch_takes_all_files(spark, small_dir, tmp_path):
    source = str(tmp_path / "source")
    Model(spark, small_dir).raw("cash_posting").repartition(5).write.parquet(source)
    q = cash_stream.start_cash_balance_stream(spark, source, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    q.processAllAvailable()
    q.stop()
    assert os.listdir(tmp_path / "sink") == ["batch=000000000"]


def test_sales_in_any_batching(spark, small_dir, tmp_path, monkeypatch):
    """Versions of a line lie in different files, and batches that store all lines alternate with others."""
    monkeypatch.setattr(sales_stream, "FULL_EVERY", 2)
    source, sink, checkpoint = (str(tmp_path / n) for n in ("source", "sink", "checkpoint"))
    Model(spark, small_dir).raw("sales_order_line").repartition(5).write.parquet(source)
    Model(spark, small_dir).raw("sales_order_line").limit(100).write.mode("append").parquet(source)  # sent again
    q = sales_stream.start_monthly_sales_stream(spark, source, small_dir, sink, checkpoint, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in sales_stream.monthly_sales(spark, sink).collect())
    columns = ["date_key", "line_count", "net_sales", "gross_profit", "ordered_qty", "shipped_qty"]
    assert got == sorted(tuple(r) for r in sales_by_month(Model(spark, small_dir)).select(*columns).collect())


def test_order_lines_are_compared_without_python(spark, small_dir, tmp_path):
    source = str(tmp_path / "source")
    Model(spark, small_dir).raw("sales_order_line").limit(10).write.parquet(source)
    q = sales_stream.start_monthly_sales_stream(spark, source, small_dir, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    q.processAllAvailable()
    q.stop()
    assert not q.lastProgress["stateOperators"]
