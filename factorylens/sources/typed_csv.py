"""CSV exports with declared schemas: all of a load fits, or none of it is stored.

Files are read in splits, like any large text.  A line break may stand inside
quotes, so a split can start in the middle of a record.  Whether it does follows
from the number of quotes before it: a first pass counts them per split, a second
puts lines together to records, and the few records that cross a border are joined
from their pieces.  Fields are then cut and cast with column functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorylens.sources import manifests

# Stands for an unquoted empty field while a record is cut; no text holds this character.
_ABSENT = "\ufdd0"

# Patterns that a value of each type must match besides being castable.
_DATE = r"\d{4}-\d{2}-\d{2}"
_PATTERNS = {"date": _DATE, "timestamp_ntz": _DATE + r"[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"}


class UnclosedQuoteError(ValueError):
    """A file ends inside quotes."""


def _splits_inside_quotes(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """Whether each split, named by file and start, begins inside quotes: one entry for each that Spark schedules."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    order = Window.partitionBy("file").orderBy("start")
    before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    states = counts.select("file", "start", (before % 2 == 1).alias("inside"),
                           (F.lead("start").over(order).isNull() & ((before + F.col("quotes")) % 2 == 1)).alias("unclosed")).collect()
    if unclosed := sorted(r["file"] for r in states if r["unclosed"]):
        raise UnclosedQuoteError(f"quotes are left open at the end of {', '.join(unclosed[:5])}")
    return {(r["file"], r["start"]): r["inside"] for r in states}


def _records(lines: DataFrame, inside: dict[tuple[str, int], bool]) -> DataFrame:
    """Lines put together to ``record``s, without header lines; ``piece`` 0 is a whole one, 1 its first, 2 a middle, 3 its last part.

    A split that the first pass didn't see fails the query: the scan was cut anew, and a repeated load finds its way.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, odd, header = None, [], False, False

        def rows(records: pa.Array, pieces: list[int]) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array(pieces, pa.int32()), records],
                ["file", "start", "piece", "record"])

        def left() -> pa.RecordBatch:
            """What a split ends with: a record that goes on behind it."""
            return rows(pa.array(["\n".join(held)] if held else [], pa.string()), [2 if odd else 1] * bool(held))

        for batch in batches:
            keys = list(zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()))
            cuts = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if keys[a] != split:
                    if split:
                        yield left()
                    # ``odd``: the split has not yet reached the end of the record it starts in.
                    split, held, odd, header = keys[a], [], inside[keys[a]], keys[a][1] == 0
                part = batch.column("value").slice(a, b - a)
                quotes = pc.count_substring(part, '"').to_numpy(zero_copy_only=False)
                opened = (np.cumsum(quotes) + (bool(held) or odd)) % 2 == 1
                ends = np.flatnonzero(~opened) + 1
                if not len(ends):
                    held += part.to_pylist()
                    continue
                offsets = pa.array([0, *ends.tolist()], pa.int32())
                whole = pc.binary_join(pa.ListArray.from_arrays(offsets, part.slice(0, int(ends[-1]))), "\n")
                pieces = [0] * len(ends)
                if held or odd:
                    first = "\n".join([*held, whole[0].as_py()])
                    whole = pa.concat_arrays([pa.array([first], whole.type), whole.slice(1)])
                    pieces[0] = 3 if odd else 0
                yield rows(whole.cast(pa.string()).slice(int(header)), pieces[int(header):])
                header = False
                held, odd = part.slice(int(ends[-1])).to_pylist(), False
        if split:
            yield left()

    return lines.select("file", "start", "value").mapInArrow(run, "file string, start long, piece int, record string")


def _field(name: str, kind: T.DataType) -> tuple[Column, Column]:
    """A text field as a value of its declared type, and whether it doesn't fit."""
    text, target = F.col(name), kind.simpleString()
    if isinstance(kind, T.StringType):
        return text, F.lit(False)
    if isinstance(kind, T.DecimalType):
        pattern = r"[+-]?\d+" + (rf"(\.\d{{1,{kind.scale}}})?" if kind.scale else "")
    else:
        pattern = _PATTERNS.get(target, r"[+-]?\d+")
    value = text.try_cast(target)
    return value, text.isNotNull() & (value.isNull() | ~text.rlike(rf"^{pattern}\z"))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read UTF-8 CSV files, each with one header line, into a declared schema by position.

    Text stays as it is, with blanks and line breaks.  An unquoted empty field is
    null, a quoted one empty text.  Lines end in LF or CRLF.  Time stamps have up to six
    decimals and no zone.  A record with fields missing or left over, or with a value
    that doesn't fit its type, fails the query that reads it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    inside = _splits_inside_quotes(lines)
    records = _records(lines, inside)
    if any(inside.values()):
        # One group for each record that crosses a border; its pieces lie in neighbouring splits.
        order = Window.partitionBy("file").orderBy("start", F.col("piece") != 3)
        numbered = records.filter("piece > 0").withColumn("record_no", F.sum((F.col("piece") == 1).cast("int")).over(order))
        joined = numbered.groupBy("file", "record_no").agg(F.min("start").alias("start"), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("start", "record"))), lambda p: p["record"]), "\n").alias("record"))
        records = records.filter("piece = 0").select("file", "start", "record").unionByName(joined.select("file", "start", "record"))
    return _typed(records.select(F.regexp_replace("record", r"\r\z", "").alias("record")), schema)


def _typed(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Cut records into fields and cast them."""
    names = [f"c{k}" for k in range(len(schema))]
    options = {"mode": "FAILFAST", "multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": _ABSENT}
    # A generator runs once for each record; a plain column would be cut anew wherever a field is named.
    cut = records.select("record", F.inline(F.array(F.from_csv("record", ", ".join(f"{n} string" for n in names), options))))
    values, faults = zip(*[_field(n, f.dataType) for n, f in zip(names, schema)])
    faults = [F.when(fault, F.lit(f.name)) for fault, f in zip(faults, schema)]
    wrong = F.when(F.col("record") == "", F.lit("empty record")).otherwise(F.coalesce(*faults))
    fits = F.when(wrong.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("doesn't fit its declared type: "), wrong, F.lit(" in "), "record")).cast("boolean"))
    return cut.filter(fits).select(*[v.alias(f.name) for v, f in zip(values, schema)])


def load_typed_csv(spark: SparkSession, exports: Mapping[str, str], schemas: Mapping[str, T.StructType], target: str) -> None:
    """Load the exports of several tables (name to path) and store them together below ``target``.

    All tables are read and written before one manifest replaces the earlier load, so a
    single record that doesn't fit leaves every table as it was.
    """
    before, folder = manifests.latest(spark, target), manifests.new_folder(target)
    for name, path in exports.items():
        read_typed_csv(spark, path, schemas[name]).write.parquet(f"{folder}/{name}")
    content = {"folder": folder, "tables": {name: schemas[name].jsonValue() for name in exports}}
    manifests.commit(spark, target, content, before["number"] if before else 0)


def loaded_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the last load below ``target``."""
    load = manifests.latest(spark, target)
    return spark.read.schema(T.StructType.fromJson(load["tables"][name])).parquet(f"{load['folder']}/{name}")
