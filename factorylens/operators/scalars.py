"""Attach one-row totals (or a small parameter table) to every row of a frame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregate frames to every row of ``df``.

    Each totals frame is a global aggregate (exactly one row), so it is
    broadcast and the join never pairs rows of ``df`` with each other.
    """
    return reduce(lambda acc, t: acc.crossJoin(F.broadcast(t)), totals, df)
