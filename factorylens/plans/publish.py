"""Stored outputs: current tables, built facts, KPI marts and the quality report.

Stored tables are written as numbered versions ``<base>/<name>/v=000001``;
a version is complete once Spark's ``_SUCCESS`` marker exists, and readers
take the highest complete version.  Writing a new version never touches
the previous one, so a failed or interrupted run leaves the last good
publication readable, and re-running on the same input writes the same
content again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorylens.functions.numeric import MONEY
from factorylens.functions.periods import month_key_of
from factorylens.operators.latest import latest_by_key
from factorylens.plans.store import FACT_MONTHS
from factorylens.plans import kpis, quality
from factorylens.plans.model import Model
from factorylens.operators.scalars import with_totals
from factorylens.session import filesystem_of, materialize
from factorylens.sources.files import file_manifest, write_json_document


class QualityGateError(RuntimeError):
    """At least one check failed; the report and manifest were written first."""


def _versions(base: str, name: str) -> list[int]:
    from pyarrow import fs as pafs

    folder = os.path.join(base, name)
    filesystem, root = filesystem_of(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    done = []
    for i in infos:
        leaf = os.path.basename(i.path)
        if i.type == pafs.FileType.Directory and leaf.startswith("v="):
            if filesystem.get_file_info(i.path + "/_SUCCESS").type == pafs.FileType.File:
                done.append(int(leaf[2:]))
    return sorted(done)


def latest_version_path(base: str, name: str) -> str | None:
    """Path of the highest complete version of a stored table, or None."""
    v = _versions(base, name)
    return os.path.join(base, name, f"v={v[-1]:06d}") if v else None


def write_version(df: DataFrame, base: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of a stored table and return its path.

    A partitioned table is first rebalanced on its partition columns, so
    each month lands in few files, while adaptive execution still splits a
    month that holds a large share of the rows.
    """
    v = _versions(base, name)
    path = os.path.join(base, name, f"v={(v[-1] + 1) if v else 1:06d}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def stored_table(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write a table as its next version (facts partitioned by month) and return the stored copy."""
    path = write_version(df, base, name, [FACT_MONTHS[name]] if name in FACT_MONTHS else [])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def kpi_mart_refresh(m: Model, target: str) -> DataFrame:
    """Recompute and store both KPI marts (overwriting); report rows and columns of what was stored."""
    out = []
    for name, fn in [("mart_monthly_kpi", kpis.mart_monthly_kpi), ("mart_quarterly_kpi", kpis.mart_quarterly_kpi)]:
        path = os.path.join(target, name)
        fn(m).write.mode("overwrite").parquet(path)
        stored = m.spark.read.parquet(path)
        out.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart_name"), "row_count", F.lit(len(stored.columns)).cast("int").alias("column_count")
            )
        )
    return out[0].unionByName(out[1])


def quality_report_document(m: Model, checks: DataFrame | None = None) -> DataFrame:
    """The quality report as one row: status, period coverage, model row counts and the check list."""
    checks = checks if checks is not None else quality.run_checks(m)
    summary = quality.quality_summary(m, checks)
    counts = quality.check_row_counts(m).agg(F.map_from_entries(F.collect_list(F.struct("table_name", "actual_rows"))).alias("row_counts"))
    listed = checks.agg(F.collect_list(F.struct("check_name", "status", "actual_value", "expected_value")).alias("checks"))
    return with_totals(summary, counts, listed).select(
        "overall_status",
        F.struct("first_month_key", "last_month_key", "month_count", "quarter_count").alias("coverage"),
        "row_counts",
        "checks_total",
        "checks_failed",
        "checks",
    )


_CHECK_SCHEMA = "check_name string, status string, actual_value decimal(18,2), expected_value decimal(18,2)"


def write_json_report(m: Model, path: str) -> DataFrame:
    """Write the quality report as one JSON document and return its checks as read back."""
    write_json_document(quality_report_document(m, materialize(quality.run_checks(m))), path)
    back = m.spark.read.schema(
        f"overall_status string, checks array<struct<{_CHECK_SCHEMA.replace(' string', ':string').replace(' decimal', ':decimal')}>>"
    ).json(path)
    return back.select(F.explode("checks").alias("c")).select("c.*")


def quality_gate_run(m: Model, out_dir: str, raise_on_fail: bool = False) -> DataFrame:
    """Run all checks, write the JSON report and the SHA-256 manifest, then decide the run.

    The checks run once; their results feed both the report and the
    returned summary.  The report and the manifest are always written
    first.  With ``raise_on_fail`` a failing run then raises
    ``QualityGateError``.
    """
    checks = materialize(quality.run_checks(m))
    report_dir = os.path.join(out_dir, "quality_report")
    write_json_document(quality_report_document(m, checks), report_dir)
    manifest = file_manifest(m.spark, report_dir)
    manifest.repartition(1).write.mode("overwrite").json(os.path.join(out_dir, "manifest"))
    summary = quality.quality_summary(m, checks).select(
        "first_month_key", "last_month_key", "month_count", "quarter_count", "checks_total", "checks_failed", "overall_status"
    )
    summary = materialize(summary)
    if raise_on_fail and summary.first()["overall_status"] != "PASS":
        raise QualityGateError(f"quality gate failed; report in {report_dir}")
    return summary


# Columns of the monthly mart compared and reported by the incremental refresh.
INCREMENTAL_COLUMNS = ["net_sales", "gross_profit", "ordered_qty", "shipped_qty", "net_cashflow", "closing_cash"]


def store_monthly_mart(m: Model, mart_dir: str, cutoff: str) -> None:
    """Store the monthly mart (partitioned by month) and the cut-off it covers."""
    kpis.mart_monthly_kpi(m).write.mode("overwrite").partitionBy("date_key").parquet(os.path.join(mart_dir, "data"))
    _write_text(os.path.join(mart_dir, "_cutoff.json"), json.dumps({"cutoff": cutoff}))


def _write_text(path: str, text: str) -> None:
    from pyarrow import fs as pafs

    filesystem, p = filesystem_of(path)
    tmp = p + ".tmp"
    with filesystem.open_output_stream(tmp) as f:
        f.write(text.encode("utf-8"))
    filesystem.move(tmp, p)


def _read_text(path: str) -> str:
    from pyarrow import fs as pafs

    filesystem, p = filesystem_of(path)
    with filesystem.open_input_stream(p) as f:
        return f.read().decode("utf-8")


def touched_months(m: Model, cutoff: str) -> list[int]:
    """Calendar months whose mart values may change because of rows stamped after ``cutoff``.

    A restated order line touches the months of all its versions, since a
    restatement can move a line to another month.  Only month keys reach
    the driver: at most one per calendar month.
    """
    after = F.lit(cutoff).cast("timestamp_ntz")
    sales = m.raw("sales_order_line").select("order_id", "order_date", "extracted_at")
    new_ids = sales.filter(F.col("extracted_at") > after).select("order_id").distinct()
    parts = [
        sales.join(new_ids, "order_id", "left_semi").select(month_key_of("order_date").alias("mk")),
        m.raw("production_report").filter(F.col("reported_at") > after).select(F.col("month_key").alias("mk")),
        m.raw("inventory_report").filter(F.col("reported_at") > after).select(F.col("month_key").alias("mk")),
        m.raw("cash_posting").filter(F.col("posted_at") > after).select(month_key_of("transaction_date").alias("mk")),
    ]
    span = m.calendar.select(F.col("date_key").alias("mk"))
    rows = reduce(lambda a, b: a.unionByName(b), parts).distinct().join(F.broadcast(span), "mk").collect()
    return sorted(r["mk"] for r in rows)


def incremental_kpi_refresh(spark: SparkSession, data_dir: str, mart_dir: str) -> DataFrame:
    """Bring the stored monthly mart up to date, recomputing and rewriting only touched months.

    Reads the previous cut-off and finds the months touched by rows stamped
    after it.  Sums are recomputed for those months only: order lines are
    limited to those with a version in a touched month before their
    versions are merged, and the other facts are filtered on their month.
    Closing cash is the running sum of all months' net cash flow, and months
    missing from the stored mart are recomputed, so what a stopped run left
    behind does not matter.  Months whose values differ from the
    stored mart are overwritten (dynamic partition overwrite); the others
    are not written.  The new cut-off is stored last, so a run stopped
    midway is simply repeated.  The result equals a full rebuild, as long
    as the dimension tables are unchanged since the stored run.
    """
    base = Model(spark, data_dir)
    cutoff = json.loads(_read_text(os.path.join(mart_dir, "_cutoff.json")))["cutoff"]
    stored = materialize(spark.read.parquet(os.path.join(mart_dir, "data")).select(*kpis.MART_MONTHLY_COLUMNS))
    calendar = base.calendar.select("date_key")
    lost = [r["date_key"] for r in calendar.join(stored, "date_key", "left_anti").collect()]
    months = sorted({*touched_months(base, cutoff), *lost})

    part = Model(spark, data_dir)
    raw_sales = part.raw("sales_order_line").drop("order_note")
    ids = raw_sales.filter(month_key_of("order_date").isin(months)).select("order_id").distinct()
    part.current_sales_core = latest_by_key(raw_sales.join(ids, "order_id", "left_semi"), ["order_id"], "extracted_at")
    part.current_production = latest_by_key(
        part.raw("production_report").filter(F.col("month_key").isin(months)), ["month_key", "product_key"], "reported_at"
    )
    part.current_inventory = latest_by_key(
        part.raw("inventory_report").filter(F.col("month_key").isin(months)), ["month_key", "product_key"], "reported_at"
    )
    part.distinct_postings = latest_by_key(
        part.raw("cash_posting").drop("memo").filter(month_key_of("transaction_date").isin(months)), ["cashflow_id"], "posted_at"
    )
    fresh = kpis.mart_monthly_from_sums(kpis.monthly_sums(part).filter(F.col("date_key").isin(months))).drop("closing_cash")

    cols = [c for c in kpis.MART_MONTHLY_COLUMNS if c != "date_key"]
    old = stored.select("date_key", *[F.col(c).alias(f"_old_{c}") for c in cols])
    x = calendar.join(old, "date_key", "left").join(fresh, "date_key", "left")
    flow = F.when(F.col("date_key").isin(months), F.col("net_cashflow")).otherwise(F.col("_old_net_cashflow"))
    # One row per calendar month, so the running window is the span length.
    w = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_closing", F.sum(flow.cast(MONEY)).over(w))
    new_vals = {
        c: F.col("_closing").cast(MONEY) if c == "closing_cash"
        else F.when(F.col("date_key").isin(months), F.col(c)).otherwise(F.col(f"_old_{c}"))
        for c in cols
    }
    x = x.select("date_key", *[v.alias(c) for c, v in new_vals.items()], *[f"_old_{c}" for c in cols])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols])
    # Materialized before the stored mart is overwritten, since both read it.
    x = materialize(x.withColumn("rewritten", F.when(same, F.lit(0)).otherwise(F.lit(1)).cast("int")))
    changed = x.filter(F.col("rewritten") == 1).select(*kpis.MART_MONTHLY_COLUMNS)
    if not changed.isEmpty():
        (
            changed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date_key")
            .parquet(os.path.join(mart_dir, "data"))
        )
    stamps = base.raw("sales_order_line").agg(F.max("extracted_at").alias("t")).unionByName(
        base.raw("production_report").agg(F.max("reported_at").alias("t"))
    ).unionByName(base.raw("inventory_report").agg(F.max("reported_at").alias("t"))).unionByName(
        base.raw("cash_posting").agg(F.max("posted_at").alias("t"))
    )
    latest = stamps.agg(F.max("t")).first()[0]
    _write_text(os.path.join(mart_dir, "_cutoff.json"), json.dumps({"cutoff": str(max(latest, _as_ts(cutoff)))}))
    return x.select("date_key", *INCREMENTAL_COLUMNS, "rewritten")


def _as_ts(text: str):
    import datetime

    return datetime.datetime.fromisoformat(text)


# Reference SQL (DuckDB) over the raw tables as views.

KPI_MART_REFRESH_SQL = f"""
SELECT 'mart_monthly_kpi' AS mart_name, (SELECT count(*) FROM ({kpis.MART_MONTHLY_KPI_SQL})) AS row_count, 15 AS column_count
UNION ALL
SELECT 'mart_quarterly_kpi', (SELECT count(*) FROM ({kpis.MART_QUARTERLY_KPI_SQL})), 18
"""

WRITE_JSON_REPORT_SQL = f"""
SELECT check_name, status, actual_value, expected_value FROM ({quality.RUN_CHECKS_SQL})
"""

QUALITY_GATE_RUN_SQL = f"""
WITH c AS ({quality.RUN_CHECKS_SQL})
SELECT 202101 AS first_month_key, 202512 AS last_month_key, 60 AS month_count, 20 AS quarter_count,
       CAST(count(*) AS INTEGER) AS checks_total, CAST(count(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS checks_failed,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_status
FROM c
"""
