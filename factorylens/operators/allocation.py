"""Exact integer allocation (largest remainder) and oldest-first supply allocation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.operators.prefix import ordered_prefix_sum, ordered_row_number
from factorylens.session import materialize

_WIDE = "decimal(38,0)"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]) if keys else F.lit(True)
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def allocate_largest_remainder(
    df: DataFrame,
    group_cols: Sequence[str],
    total: str | Column,
    weight: str | Column,
    tie_order: Sequence[str | Column],
    out_col: str,
    few_groups: bool = False,
) -> DataFrame:
    """Split each group's integer ``total`` over its rows in proportion to ``weight``.

    Every row gets ``floor(|T| * w / W)``; the ``|T| - sum(floors)`` spare
    units go one each to the rows with the largest remainders
    ``|T| * w mod W``, ties going to the row first in ``tie_order``.  The sign
    of ``T`` is restored at the end, so parts add up to ``T`` exactly.
    ``total`` must be constant within a group; weights must be non-negative
    whole numbers.  A group whose weights are all 0 gets null parts.

    All arithmetic is on whole numbers (``decimal(38,0)`` products and
    integral ``div``), so ties never depend on floating point.  Group sums
    come from an aggregate joined back, and the remainder ranking uses the
    skew-safe ordered prefix sum, so a very large group is never handled by
    a single task.  ``few_groups`` says that the number of groups is fixed, as with
    calendar periods: their sums are then broadcast and the rows stay where they are.
    """
    group_cols = list(group_cols)
    reach = F.broadcast if few_groups else (lambda sums: sums)
    base = df.withColumn("_T", _as_col(total).cast("bigint")).withColumn("_w", _as_col(weight).cast(_WIDE))
    sums = base.groupBy(*group_cols).agg(F.sum("_w").cast(_WIDE).alias("_wsum"))
    x = _null_safe_join(base, reach(sums), group_cols)
    scaled = F.abs(F.col("_T")).cast(_WIDE) * F.col("_w")
    x = (
        x.withColumn("_num", scaled.cast(_WIDE))
        .withColumn("_floor", F.when(F.col("_wsum") > 0, F.expr("_num div _wsum")))
        .withColumn("_rem", F.when(F.col("_wsum") > 0, F.expr("_num % _wsum")).cast(_WIDE))
    )
    x = materialize(x)
    floors = x.groupBy(*group_cols).agg(F.sum("_floor").alias("_floor_sum"))
    x = _null_safe_join(x, reach(floors), group_cols)
    x = ordered_row_number(
        x, group_cols, [F.col("_rem").desc(), *[_as_col(c) for c in tie_order]], "_rank", materialize_input=False
    )
    spare = F.abs(F.col("_T")) - F.col("_floor_sum")
    part = F.col("_floor") + F.when(F.col("_rank") <= spare, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(F.col("_T") < 0, -part).otherwise(part)
    return x.withColumn(out_col, F.when(F.col("_wsum") > 0, signed).cast("bigint")).drop(
        "_T", "_w", "_wsum", "_num", "_floor", "_rem", "_floor_sum", "_rank"
    )


def allocate_oldest_first(
    lines: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    demand: str,
    supply: str,
    out_col: str,
) -> DataFrame:
    """Give each group's ``supply`` to its lines in ``order_by`` order.

    ``allocated = max(0, min(demand, supply - demand of earlier lines))``:
    earlier lines are served in full before later ones.  A null supply
    counts as 0.  The running demand comes from the skew-safe ordered
    prefix sum.
    """
    x = ordered_prefix_sum(lines, group_cols, order_by, F.col(demand).cast("bigint"), "_prior")
    s = F.coalesce(F.col(supply).cast("bigint"), F.lit(0))
    alloc = F.greatest(F.lit(0), F.least(F.col(demand).cast("bigint"), s - F.col("_prior")))
    return x.withColumn(out_col, alloc.cast("bigint")).drop("_prior")
