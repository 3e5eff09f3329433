"""Incremental mart refresh equals a full rebuild, touches only changed months and can be re-run."""

import tempfile

import pytest

from factorylens.plans import kpis, publish
from factorylens.plans.model import Model


@pytest.mark.parametrize("cutoff", ["2025-10-01 00:00:00", "2024-01-15 12:00:00", "2030-01-01 00:00:00"])
def test_refresh_equals_rebuild_and_is_repeatable(spark, small_dir, cutoff):
    mart_dir = tempfile.mkdtemp(prefix="run-mart-")
    publish.store_monthly_mart(Model(spark, small_dir, as_of=cutoff), mart_dir, cutoff)
    before = {r["date_key"]: tuple(r) for r in spark.read.parquet(mart_dir + "/data").select(*kpis.MART_MONTHLY_COLUMNS).collect()}
    out = {r["date_key"]: r for r in publish.incremental_kpi_refresh(spark, small_dir, mart_dir).collect()}
    full = {r["date_key"]: tuple(r) for r in kpis.mart_monthly_kpi(Model(spark, small_dir)).collect()}
    stored = {r["date_key"]: tuple(r) for r in spark.read.parquet(mart_dir + "/data").select(*kpis.MART_MONTHLY_COLUMNS).collect()}
    assert stored == full
    for dk, r in out.items():
        assert r["rewritten"] == (1 if before[dk] != full[dk] else 0)
    again = publish.incremental_kpi_refresh(spark, small_dir, mart_dir).collect()
    assert all(r["rewritten"] == 0 for r in again)
