"""Text exports and imports: CSV with a fixed header, CSV with inferred types, JSON reports, file digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorylens.session import filesystem_of

# Patterns deciding an inferred column type: every non-empty trimmed value must match.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?$"


def write_table_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite ``path`` with UTF-8 CSV: one header line, the listed columns in order, others dropped.

    Fields holding a comma, quote or line break are quoted; decimals keep
    their scale; non-ASCII text is written as is.
    """
    (
        df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header as all-string columns; LF and CRLF both accepted, multi-line quoted fields kept."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """One row per column: inferred type (decimal, date, timestamp, string) and null count.

    One aggregate over the data decides every column: a column is numeric,
    a date or a date-time when every non-empty trimmed value matches the
    pattern.  Values are stripped of a trailing carriage return first.
    """
    cols = df.columns
    aggs = []
    for c in cols:
        v = F.trim(F.regexp_replace(F.col(f"`{c}`"), "\r$", ""))
        present = v.isNotNull() & (v != "")
        for kind, pat in [("num", PLAIN_NUMBER), ("date", ISO_DATE), ("ts", ISO_DATETIME)]:
            aggs.append(F.bool_and(F.when(present, v.rlike(pat))).alias(f"{c}\u0001{kind}"))
        aggs.append(F.count_if(~present).alias(f"{c}\u0001nulls"))
    one = df.agg(*aggs)
    rows = []
    for c in cols:
        num, date, ts = (F.col(f"`{c}\u0001{k}`") for k in ("num", "date", "ts"))
        kind = (
            F.when(num, F.lit("decimal")).when(date, F.lit("date")).when(ts, F.lit("timestamp")).otherwise(F.lit("string"))
        )
        rows.append(
            one.select(F.lit(c).alias("column_name"), kind.alias("inferred_type"), F.col(f"`{c}\u0001nulls`").cast("bigint").alias("null_count"))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV export with no declared schema and report each column's inferred type and nulls."""
    return infer_column_types(read_csv_text(spark, path))


def load_csv_typed_by_inference(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV export and cast each column to its inferred type (decimal(38,10), date, timestamp, string)."""
    raw = read_csv_text(spark, path)
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(raw).collect()}
    cast = {"decimal": "decimal(38,10)", "date": "date", "timestamp": "timestamp_ntz", "string": "string"}
    return raw.select(
        *[F.trim(F.col(f"`{c}`")).cast(cast[kinds[c]]).alias(c) if kinds[c] != "string" else F.col(f"`{c}`") for c in raw.columns]
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one UTF-8 JSON document (a single line in a single file)."""
    df.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)


def _list_files(folder: str) -> list[tuple[str, str]]:
    """(relative path, full path) of every file below ``folder``, hidden files included (names only)."""
    from pyarrow import fs as pafs

    filesystem, root = filesystem_of(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
    base = root.rstrip("/") + "/"
    return sorted(
        (i.path[len(base):], folder.rstrip("/") + "/" + i.path[len(base):]) for i in infos if i.type == pafs.FileType.File
    )


def _hash_files(batches):
    """Stream each listed file through SHA-256 on the executor that holds its row."""
    import hashlib

    import pandas as pd
    from pyarrow import fs as pafs

    for pdf in batches:
        sizes, digests = [], []
        for full in pdf["_full_path"]:
            filesystem, path = filesystem_of(full)
            h, n = hashlib.sha256(), 0
            with filesystem.open_input_stream(path) as f:
                while chunk := f.read(1 << 20):
                    h.update(chunk)
                    n += len(chunk)
            sizes.append(n)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"file_path": pdf["file_path"], "size_bytes": sizes, "sha256": digests})


def file_manifest(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """SHA-256 and size of every file below ``folder``, hidden marker files included; paths relative to it.

    Only file names are listed on the driver.  The list is spread over
    tasks and every file is streamed through the digest on an executor in
    1 MiB chunks, so no file content passes through the driver or sits in
    memory whole.
    """
    listing = _list_files(folder)
    n = partitions or max(1, min(len(listing), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    paths = spark.createDataFrame(listing or [], "file_path string, _full_path string").repartition(n)
    return paths.mapInPandas(_hash_files, "file_path string, size_bytes bigint, sha256 string")
