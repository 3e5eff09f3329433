"""Report ordering: a stable position column instead of relying on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorylens.operators.prefix import ordered_row_number


def order_report(
    df: DataFrame, order_by: list[str | Column], position_col: str = "position", groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` following ``order_by`` (append a unique key for a total order), within ``groups`` if given.

    Categories sort ascending by passing column names; measures sort
    descending with ``F.col(name).desc()``.  Month and quarter labels sort
    by their numeric keys, so pass the key, not the label.  The position
    is computed with the range-partitioned row number, so large reports
    are never ordered in one task.
    """
    return ordered_row_number(df, groups, [F.col(c) if isinstance(c, str) else c for c in order_by], position_col)
