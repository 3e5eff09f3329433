"""Exact copies: group equal texts by a 128-bit hash, keep the smallest id, and compare the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.session import materialize

SPACES = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5, row: str | None = None) -> DataFrame:
    """Mark which row of each group of equal texts stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id of its group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalized text.  Null and empty texts are equal; null ids come last, so
    such a row stays only in a group without ids.  Of rows that repeat both id
    and text one stays.  Other columns are ignored; an empty table gives no rows.
    ``row`` may name a column that numbers the rows; the result then has it as ``row``.

    Only hashes are grouped.  Texts move just for hashes that several rows share:
    each is compared with the text of the row that stays, and where a hash turns
    out to stand for different texts, the texts themselves are grouped.
    """
    text = normalized(F.col("text"))
    keys = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), digest(text).alias("hash"),
        F.sha2(text, 256).alias("text_sha256")), "text-hashes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    groups = materialize(keys.groupBy("hash").agg(first, F.count("*").alias("group_size")), "copy-groups")
    grouped = materialize(keys.join(groups, "hash"), "copies")

    shared = grouped.filter("group_size > 1").select("doc_id", "hash", F.col("first.doc_id").alias("keep_id")).distinct()
    texts = materialize(
        docs.select(F.col("doc_id").cast("long").alias("_id"), text.alias("norm"))
        .join(shared, F.col("_id").eqNullSafe(F.col("doc_id")))
        .filter(digest(F.col("norm")) == F.col("hash")).drop("_id"), "shared-texts")
    staying = texts.filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("hash", F.col("norm").alias("keep_norm"))
    clashing = materialize(
        texts.join(staying, "hash").filter(F.col("norm") != F.col("keep_norm")).select("hash").distinct(), "clashes")

    result = ["doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
              (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", *["row"] * bool(row)]
    clean = grouped.join(clashing, "hash", "left_anti").select(*result)
    # Rows whose hash stands for several texts: a second, longer hash tells the texts apart.
    apart = keys.join(clashing, "hash", "left_semi")
    regrouped = apart.groupBy("text_sha256").agg(first, F.count("*").alias("group_size"))
    return clean.unionByName(apart.join(regrouped, "text_sha256").select(*result))
