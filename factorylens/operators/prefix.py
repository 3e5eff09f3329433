"""Ordered running sums within groups that stay balanced under skew.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to one
task, so a group holding a large share of the rows is sorted and scanned
by a single core.  Here the rows are range-partitioned on
``(group, order)``, so a large group is cut into contiguous slices, each
slice is summed locally, and a small table of per-slice totals gives every
slice its starting offset.  The result is the plain window sum for any data
distribution.

The ordering must be total within a group (end it with a unique key), so
the running sum is well defined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorylens.session import materialize


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value: str | Column,
    out_col: str,
    inclusive: bool = False,
    slices: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group ordered before this row.

    With ``inclusive`` the row's own value is included.  Null values count
    as 0; null group keys form their own group.

    The rows are range-partitioned into ``slices`` (default:
    ``spark.sql.shuffle.partitions``) contiguous slices, summed locally and
    offset by the totals of earlier slices, so no group is held by one task.
    With ``materialize_input`` the input is written once to the shared
    checkpoint folder, so sampling the range bounds does not repeat upstream work.
    """
    group_cols = list(group_cols)
    order_exprs = [_as_col(c) for c in order_by]
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    src = df.withColumn("_pv", F.coalesce(_as_col(value), F.lit(0)))
    if materialize_input:
        src = materialize(src)
    end = Window.currentRow if inclusive else -1
    # Range bounds come from sampling, so slices are fixed once by writing them out:
    # every later branch then sees the same slice of every row.
    ranged = materialize(
        src.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_exprs).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_w = Window.partitionBy(*group_cols, "_slice").orderBy(*order_exprs).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_pv").over(local_w), F.lit(0)))

    totals = ranged.groupBy(*group_cols, "_slice").agg(F.sum("_pv").alias("_slice_total"))
    offset_w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_slice_total").over(offset_w), F.lit(0)).alias("_offset"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols] + [local["_slice"] == offsets["_o_slice"]],
    )
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")).drop(
        "_pv", "_slice", "_local", "_offset", "_o_slice", *[f"_o_{g}" for g in group_cols]
    )


def ordered_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    out_col: str,
    slices: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add a 1-based position of each row within its group under a total order."""
    return ordered_prefix_sum(
        df, group_cols, order_by, F.lit(1).cast("bigint"), out_col, inclusive=True, slices=slices,
        materialize_input=materialize_input,
    )
