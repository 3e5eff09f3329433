"""Mixing sources to target weights: hash thresholds found from histograms, without sorting documents.

Every document has a fixed hash.  A source takes all documents below a
threshold, so smaller budgets take subsets of what larger ones take.  The
threshold comes from the words in each hash bucket; only the bucket in which the
budget ends is split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorylens.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
# Hash bits that one histogram resolves, and how many histograms follow each other.
_BITS, _LEVELS = 12, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words each source should give: shares of the total by weight, at most ``most`` times what it has.

    ``sizes`` holds one row per source with ``source_size``.  The excess of
    sources at their limit is shared among the others by weight.  Sources are
    ordered by how soon they reach the limit, so one running sum finds who does.
    """
    rank = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(rank) - 1) % len(weights) + 1)
    x = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    x = x.withColumn("level", left / others).withColumn("free", F.col("limit") > F.col("weight") * F.col("level"))
    # The first free source counts, in the order of the running sums: sources may tie.
    place = [F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    level = F.min(F.when(F.col("free"), F.struct(*place, "level"))).over(everything)["level"]
    return x.select("source", "source_size", F.when(F.col("free"), F.col("weight") * level)
                    .otherwise(F.col("limit")).alias("target"))


def _bucket(level: int) -> Column:
    """Which bucket of histogram ``level`` a document's hash falls in."""
    return F.shiftrightunsigned("hash", 64 - _BITS * (level + 1)).bitwiseAND(F.lit((1 << _BITS) - 1))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, times: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words
    of its text), ``source_size``, ``target`` and ``copies``, 0 to ``most``.
    Every document of a source is taken as often as its target holds the source
    whole, and those below the hash threshold once more.  Null texts have no
    words; null sources form one source; rows that repeat id and text are
    decided alike; other columns are ignored; an empty table gives no rows.
    With ``times`` the result is the documents themselves, all columns as they
    are, and ``copies`` under that name.  Texts are then read again, not stored or moved.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measures = [F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("size"),
                F.xxhash64(F.col("doc_id").cast("string"), text).alias("hash")]
    sized = materialize(docs.select("doc_id", *measures), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    # What is still to take below the threshold; ``path`` lists the boundary bucket of each histogram so far.
    budget = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn(
        "path", F.array().cast("array<long>"))
    budget = materialize(budget, "budgets")
    for level in range(_LEVELS):
        inside = sized.join(_named(budget), F.col("source").eqNullSafe(F.col("_source"))).filter(
            F.col("_path") == F.array(*[_bucket(k) for k in range(level)]).cast("array<long>"))
        counts = inside.groupBy("source", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("n"), F.first("_rest").alias("_rest"))
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that the rest does not cover whole; behind the last one if it covers all.
        ends = counts.withColumn("upto", upto).groupBy("source").agg(
            F.min(F.when(F.col("upto") > F.col("_rest"), F.struct("bucket", (F.col("upto") - F.col("n")).alias("below"),
                                                                 "n"))).alias("end"))
        ends = ends.select(F.col("source").alias("_source"), "end")
        budget = materialize(
            budget.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
                "source", "source_size", "target", "whole",
                (F.col("rest") - F.coalesce(F.col("end.below"), F.lit(0))).alias("rest"),
                F.concat("path", F.array(F.coalesce("end.bucket", F.lit(1 << _BITS)).cast("long"))).alias("path"),
                F.coalesce("end.n", F.lit(0)).alias("n")), "budgets")
    # The last bucket is taken too where that comes nearer to the target.
    budget = budget.withColumn("take_last", 2 * F.col("rest") > F.col("n"))
    path = F.array(*[_bucket(k) for k in range(_LEVELS)]).cast("array<long>")
    below = (path < F.col("_path")) | ((path == F.col("_path")) & F.col("_take_last"))
    extra = F.when((F.col("size") > 0) & (F.col("_whole") < most) & below, 1).otherwise(0)
    mixed = docs.select(F.struct("*").alias("doc"), *measures) if times else sized
    result = ["doc.*"] if times else ["doc_id", "source", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target")]
    return mixed.join(_named(budget), F.col("source").eqNullSafe(F.col("_source"))).select(
        *result, (F.col("_whole") + extra).alias(times or "copies"))


def _named(budget: DataFrame) -> DataFrame:
    return budget.toDF(*[f"_{c}" for c in budget.columns])
