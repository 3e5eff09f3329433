"""Published and current tables: switched at once, kept from run to run, safe to repeat and to stop."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from factorylens import jobs
from factorylens.operators.latest import latest_by_key
from factorylens.plans import current, reports, store
from factorylens.plans.model import Model
from factorylens.sources import manifests


def rows(df):
    return sorted(map(str, df.collect()))


def test_publication_switches_at_once(spark, small_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "published")
    with pytest.raises(store.NothingPublishedError):
        store.StoredModel(spark, target)
    published = {r["object_name"]: r["row_count"] for r in store.publish_model(Model(spark, small_dir), target).collect()}
    assert len(published) == 15 and published["calendar"] == published["v_management_kpi_monthly"] == 60
    before = store.StoredModel(spark, target)
    assert published["fact_sales_order"] == before.sales.count() == Model(spark, small_dir).sales.count()

    # A draft that repeats an order is refused, and one that stops midway is never seen.
    twice = Model(spark, small_dir)
    twice.sales = twice.sales.unionByName(twice.sales.limit(1))
    with pytest.raises(store.PublishRefusedError, match="repeated order_id in fact_sales_order: 1"):
        store.publish_model(twice, target)
    monkeypatch.setattr(store.quality, "run_checks", lambda m: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish_model(Model(spark, small_dir), target)
    assert manifests.latest(spark, target) == before.publication


def test_reports_read_stored_tables_alone(spark, small_dir, tmp_path):
    stored = store.store_model(Model(spark, small_dir, as_of="2025-06-30 00:00:00"), str(tmp_path))
    # Extracts that arrive later change nothing until the model is stored again.
    assert rows(reports.sales_mix(stored)) == rows(reports.sales_mix(Model(spark, small_dir, as_of="2025-06-30 00:00:00")))
    totals = {(r["view_name"], r["quarter_seq"]): (r["row_count"], r["amount"]) for r in store.view_totals(stored).collect()}
    assert len(totals) == 100
    assert all(totals["management_kpi_monthly", q][1] == totals["sales_mix", q][1] for q in range(1, 21))
    assert sum(totals["inventory_health", q][0] for q in range(1, 21)) == stored.inventory.count()
    with pytest.raises(LookupError):
        stored.raw("sales_order_line")


def test_a_quarter_reads_only_its_months(spark, small_dir, tmp_path):
    stored = store.store_model(Model(spark, small_dir), str(tmp_path))
    wanted = reports.fulfillment_efficiency(stored).filter("quarter_seq = 7")
    months = {f.split("order_date_key=")[1][:6] for f in stored.sales.filter("quarter_seq = 7").select(
        F.col("_metadata.file_path")).distinct().toPandas()["file_path"]} if wanted.count() else set()
    assert months == {"202207", "202208", "202209"}
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    partitions = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "order_date_key" in partitions


def test_batches_update_one_current_table(spark, tmp_path):
    """Made-up versions, merged in batches of any order; a batch rewrites only its own buckets."""
    rng, start = random.Random(2), datetime.datetime(2025, 1, 1)
    versions = [(f"o{k}", v, start + datetime.timedelta(days=v)) for k in range(80) for v in range(rng.randint(1, 4))]
    rng.shuffle(versions)
    given = spark.createDataFrame(versions + versions[:9], "id string, qty int, at timestamp_ntz")
    want = rows(latest_by_key(given, ["id"], "at"))
    batches = [given.filter(F.pmod(F.hash("id", "qty"), F.lit(3)) == k) for k in range(3)]
    for batch in [*batches, batches[0]]:
        table = current.upsert(batch, str(tmp_path), ["id"], "at", 8)
    assert rows(table) == rows(current.read_current(spark, str(tmp_path))) == want

    before = manifests.latest(spark, str(tmp_path))["parts"]
    late = spark.createDataFrame([("o5", 99, start + datetime.timedelta(days=50)), ("o5", 98, start)], given.schema)
    table = current.upsert(late, str(tmp_path), ["id"], "at")
    after = manifests.latest(spark, str(tmp_path))["parts"]
    assert table.filter("id = 'o5'").first()["qty"] == 99 and table.count() == 80
    assert sum(before[b] != after[b] for b in before) == 1


def test_a_stopped_batch_changes_nothing(spark, tmp_path, monkeypatch):
    schema = "id string, at timestamp_ntz"
    first = spark.createDataFrame([("a", datetime.datetime(2025, 1, 1))], schema)
    more = spark.createDataFrame([("b", datetime.datetime(2025, 1, 2))], schema)
    current.upsert(first, str(tmp_path), ["id"], "at")
    with monkeypatch.context() as stop:
        stop.setattr(current.manifests, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current.upsert(more, str(tmp_path), ["id"], "at")
    assert rows(current.read_current(spark, str(tmp_path))) == rows(first)
    assert rows(current.upsert(more, str(tmp_path), ["id"], "at")) == rows(first.unionByName(more))
    # Another writer that built on the same table must not undo this one.
    with pytest.raises(FileExistsError):
        manifests.commit(spark, str(tmp_path), {}, 1)


def test_jobs_keep_their_tables(spark, small_dir, tmp_path):
    spark.conf.set("spark.factorylens.store.dir", str(tmp_path))
    try:
        tables = [jobs.current_production_reports(spark, small_dir) for _ in range(2)]
        jobs.mart_quarterly_kpi(spark, small_dir)
        jobs.sales_line_quarantine(spark, small_dir)
    finally:
        spark.conf.unset("spark.factorylens.store.dir")
    assert rows(tables[0]) == rows(tables[1])
    assert manifests.latest(spark, str(tmp_path / "current/production_report"))["number"] == 2
    assert (tmp_path / "kpis/mart_quarterly_kpi/v=000001/_SUCCESS").exists() and (tmp_path / "model/sales_quarantine").exists()
