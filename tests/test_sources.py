"""Readers and writers: schema enforcement, CSV round trips, type inference, file digests."""

import hashlib
import os
import tempfile

import pytest

from factorylens.schemas import RAW_TABLES
from factorylens.sources import extracts, files


def test_schema_mismatch_fails_and_stages_nothing(spark, small_dir):
    bad = tempfile.mkdtemp(prefix="run-bad-")
    for t in RAW_TABLES:
        df = extracts.read_raw(spark, small_dir, t)
        if t == "dim_region":
            # A deliberately retyped column, made up for this test.
            df = df.withColumn("region_key", df["region_key"].cast("string"))
        df.write.parquet(os.path.join(bad, f"{t}.parquet"))
    staging = os.path.join(tempfile.mkdtemp(prefix="run-stage-"), "staged")
    with pytest.raises(extracts.SchemaMismatchError, match="region_key"):
        extracts.stage_extracts(spark, bad, staging)
    assert not os.path.exists(staging)


def test_staging_counts_every_row_and_is_repeatable(spark, small_dir):
    staging = os.path.join(tempfile.mkdtemp(prefix="run-stage-"), "staged")
    first = {r["table_name"]: (r["row_count"], r["column_count"]) for r in extracts.stage_extracts(spark, small_dir, staging).collect()}
    again = {r["table_name"]: (r["row_count"], r["column_count"]) for r in extracts.stage_extracts(spark, small_dir, staging).collect()}
    assert first == again and set(first) == set(RAW_TABLES)
    assert first["sales_order_line"][0] == spark.read.parquet(os.path.join(small_dir, "sales_order_line.parquet")).count()


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with separators, quotes, line breaks and non-ASCII labels.
    rows = [("a,1", "he said \"hi\"", "line1\nline2", "客户收款", "10.50"), ("b", None, "", "Küstenland", "0.00")]
    df = spark.createDataFrame(rows, "k string, q string, n string, label string, amount string")
    out = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "t")
    files.write_table_csv(df, out, ["k", "label", "amount", "q", "n"])
    back = files.read_csv_text(spark, out)
    assert back.columns == ["k", "label", "amount", "q", "n"]
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == ("a,1", "客户收款", "10.50", 'he said "hi"', "line1\nline2")
    assert got[1][:3] == ("b", "Küstenland", "0.00")


def test_type_inference_accepts_crlf_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="run-infer-")
    with open(os.path.join(folder, "part.csv"), "wb") as f:
        f.write(b"num,day,stamp,text\r\n 1.5 ,2024-01-02,2024-01-02 03:04:05,x\r\n-2,,2024-01-03T00:00:00,1\r\n")
    kinds = {r["column_name"]: (r["inferred_type"], r["null_count"]) for r in files.load_inferred_csv(spark, folder).collect()}
    assert kinds == {"num": ("decimal", 0), "day": ("date", 1), "stamp": ("timestamp", 0), "text": ("string", 0)}


def test_manifest_matches_hashlib_including_hidden_files(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    os.makedirs(os.path.join(folder, "sub"))
    blobs = {"a.txt": b"alpha\n", "_SUCCESS": b"", ".hidden.crc": b"\x00\x01", "sub/b.bin": os.urandom(3000)}
    for name, data in blobs.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    got = {r["file_path"]: (r["size_bytes"], r["sha256"]) for r in files.file_manifest(spark, folder).collect()}
    assert got == {k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in blobs.items()}
