"""Typed reading and staging of the raw extracts.

Each raw table is a Parquet dataset ``<data_dir>/<table>.parquet``.  The
schema found in the files is compared with the declared schema before any
data is read; any missing, extra, renamed or retyped column fails the read.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorylens.schemas import RAW_SCHEMAS, RAW_TABLES, raw_schema


class SchemaMismatchError(ValueError):
    """A raw extract does not carry its declared columns and types."""


def table_path(data_dir: str, table: str) -> str:
    """Location of a raw table below a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def _shape(schema) -> list[tuple[str, str]]:
    if isinstance(schema, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return list(schema)


def check_schema(found, declared: T.StructType, table: str) -> None:
    """Raise when ``found`` (a schema or (name, type) pairs) differs from ``declared`` in names or types."""
    got = dict(_shape(found))
    want = dict(_shape(declared))
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    retyped = sorted(c for c in set(want) & set(got) if want[c] != got[c])
    if missing or extra or retyped:
        detail = []
        if missing:
            detail.append(f"missing {missing}")
        if extra:
            detail.append(f"extra {extra}")
        if retyped:
            detail.append("retyped " + ", ".join(f"{c}: {got[c]} (declared {want[c]})" for c in retyped))
        raise SchemaMismatchError(f"{table}: " + "; ".join(detail))


def _arrow_to_spark(t) -> str:
    import pyarrow as pa

    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_boolean(t):
        return "boolean"
    return str(t)


def footer_schemas(spark: SparkSession, path: str) -> list[list[tuple[str, str]]]:
    """The distinct schemas, as (column, Spark type) pairs, stored in the footers of a table's Parquet files.

    Reads file metadata only.  A single file is read here; the footers of
    several are read by tasks, and only distinct schemas come back.
    """
    from pyarrow import fs as pafs

    from factorylens.session import filesystem_of

    filesystem, root = filesystem_of(path)
    if filesystem.get_file_info(root).type != pafs.FileType.Directory:
        return [_footer(path)]
    scheme = path.split("://")[0] + "://" if "://" in path and not path.startswith("file:") else ""
    files = [
        scheme + i.path for i in filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
        if i.type == pafs.FileType.File and i.path.endswith(".parquet")
        and not os.path.basename(i.path).startswith(("_", "."))
    ]
    if not files:
        raise SchemaMismatchError(f"{path}: no data files")

    def read(batches):
        for pdf in batches:
            yield pd.DataFrame({"found": [json.dumps(_footer(f)) for f in pdf["file"]]})

    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    return [[tuple(c) for c in json.loads(r["found"])] for r in names.mapInPandas(read, "found string").distinct().collect()]


def _footer(path: str) -> list[tuple[str, str]]:
    import pyarrow.parquet as pq

    from factorylens.session import filesystem_of

    filesystem, file = filesystem_of(path)
    return [(f.name, _arrow_to_spark(f.type)) for f in pq.read_schema(file, filesystem=filesystem)]


def read_raw(spark: SparkSession, data_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one raw table with its declared schema, columns in declared order.

    With ``validate`` the schema of every stored file is checked first from
    the Parquet footers.
    """
    declared = raw_schema(table)
    path = table_path(data_dir, table)
    if validate:
        for found in footer_schemas(spark, path):
            check_schema(found, declared, table)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def read_all_raw(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Validate every table first, then return them; nothing is read if one fails."""
    for t in tables:
        for found in footer_schemas(spark, table_path(data_dir, t)):
            check_schema(found, raw_schema(t), t)
    return {t: read_raw(spark, data_dir, t, validate=False) for t in tables}


def stage_extracts(spark: SparkSession, data_dir: str, staging_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Stage every raw table unchanged and report what was staged.

    All schemas are validated before anything is written, so a mismatch
    stages nothing.  Each table is written (overwrite) to
    ``<staging_dir>/<table>`` and the report counts the staged copy, so a
    second staging of the same input yields the same tables and counts.
    Returns ``table_name``, ``row_count``, ``column_count``.
    """
    frames = read_all_raw(spark, data_dir, tables)
    rows = []
    for t, df in frames.items():
        out = os.path.join(staging_dir, t)
        df.write.mode("overwrite").parquet(out)
        staged = spark.read.parquet(out)
        rows.append(
            staged.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# Reference SQL (DuckDB) over the raw tables as views: what staging reports for each table.
LOAD_TYPED_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(RAW_SCHEMAS[t].split(', '))} AS column_count FROM {t}"
    for t in RAW_TABLES
)
