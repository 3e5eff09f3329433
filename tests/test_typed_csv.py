"""Strict CSV loading: splits inside quotes, line ends, nulls, and loads that fail as a whole."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorylens.schemas import raw_schema
from factorylens.sources import typed_csv
from factorylens.sources.extracts import read_raw
from factorylens.sources.files import write_table_csv

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()), T.StructField(
    "at", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(8, 2)), T.StructField("day", T.DateType())])


def write(folder, *files):
    for k, content in enumerate(files):
        with open(os.path.join(folder, f"part{k}.csv"), "wb") as f:
            f.write(content.encode())
    return folder


@pytest.fixture
def small_splits(spark):
    """Splits of 100 bytes in a zone far from UTC."""
    names = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0", "spark.sql.session.timeZone": "America/New_York"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, small_splits, tmp_path, end):
    notes = [None, "", " both ends ", 'a "quoted", comma', f"two{end}lines", "漢字", "x" * 250, f'"{end}' * 90, f"{end}{end}", "\r", "-"]
    when = datetime.datetime(2025, 3, 9, 2, 30, 0, 123456)  # an hour that New York skips
    rows = [(k, notes[k * 7 % len(notes)], when, Decimal("-1.50"), datetime.date(2024, 2, 29)) for k in range(60)]

    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    lines = [f"{i},{field(n)},{t},{a},{d}" for i, n, t, a, d in rows]
    write(tmp_path, end.join(["id,note,at,amount,day", *lines[:40]]) + end, end.join(["ID,Text,Time,Sum,Day", *lines[40:]]))
    got = typed_csv.read_typed_csv(spark, str(tmp_path), SCHEMA)
    assert got.schema == SCHEMA
    assert sorted(tuple(r) for r in got.filter("note is not null").collect()) == sorted(r for r in rows if r[1] is not None)
    assert got.filter("note is null").count() == sum(r[1] is None for r in rows)


@pytest.mark.parametrize("record", [
    "1,a,2025-01-01 00:00:00,1.00", "1,a,2025-01-01 00:00:00,1.00,2025-01-01,", "", "x,a,2025-01-01 00:00:00,1.00,2025-01-01",
    " 1,a,2025-01-01 00:00:00,1.00,2025-01-01", "1,a,2025-01-01,1.00,2025-01-01", "1,a,2025-01-01 00:00:00,1.005,2025-01-01",
    "1,a,2025-01-01 00:00:00,1234567.00,2025-01-01", "1,a,2025-01-01 00:00:00,1.00,2025-02-30", '1,"a,2025-01-01 00:00:00,1.00,2025-01-01',
    "3000000000,a,2025-01-01 00:00:00,1.00,2025-01-01",
])
def test_one_bad_record_fails_the_whole_load(spark, tmp_path, record):
    """Made-up records that each break one rule; tables loaded before stay."""
    target, good = str(tmp_path / "target"), "id,note,at,amount,day\n5,fine,2025-01-01 00:00:00,1.00,2025-01-01\n"
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    exports = {"a": write(str(tmp_path / "a"), good), "b": write(str(tmp_path / "b"), good)}
    schemas = {"a": SCHEMA, "b": SCHEMA}
    typed_csv.load_typed_csv(spark, exports, schemas, target)
    write(exports["a"], good + good.split("\n")[1])
    write(exports["b"], good, f"{good}{record}\n{good}")
    with pytest.raises(Exception):
        typed_csv.load_typed_csv(spark, exports, schemas, target)
    assert [typed_csv.loaded_table(spark, target, t).count() for t in exports] == [1, 1]


def test_exported_tables_come_back(spark, data_root):
    """Order lines hold blanks, long notes and several scripts."""
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), "sales_order_line")
    raw = raw.withColumn("order_note", F.when(F.col("ordered_qty") == 3, "").otherwise(F.col("order_note")))
    out = tempfile.mkdtemp(prefix="run-typed-") + "/lines"
    write_table_csv(raw, out, raw.columns)
    back = typed_csv.read_typed_csv(spark, out, raw_schema("sales_order_line"))
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_each_record_is_cut_once(spark, tmp_path):
    path = write(str(tmp_path), "id,note,at,amount,day\n5,fine,2025-01-01 00:00:00,1.00,2025-01-01\n")
    plan = typed_csv.read_typed_csv(spark, path, SCHEMA)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1
