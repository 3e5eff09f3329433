"""Business classification rules expressed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cash risk thresholds: closing cash below CRITICAL is Critical, below WATCH is Watch.
CASH_CRITICAL = 100_000
CASH_WATCH = 300_000

# Unmet-lookup marker used by labelled (non-dropping) lookups.
UNMAPPED = "Unmapped"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cash_risk_band(closing: str | Column, critical: float = CASH_CRITICAL, watch: float = CASH_WATCH) -> Column:
    """``Critical`` below ``critical``, ``Watch`` below ``watch``, else ``Stable`` (strict bounds)."""
    c = _col(closing)
    return (
        F.when(c < F.lit(critical), F.lit("Critical"))
        .when(c < F.lit(watch), F.lit("Watch"))
        .otherwise(F.lit("Stable"))
    )


def order_status(ordered: str | Column, shipped: str | Column) -> Column:
    """``Completed`` when shipped in full, ``Backorder`` when nothing shipped, else ``Partial``."""
    o, s = _col(ordered), _col(shipped)
    return F.when(s == o, F.lit("Completed")).when(s == 0, F.lit("Backorder")).otherwise(F.lit("Partial"))


def inventory_status(stockout: str | Column, days_of_supply: str | Column, demand: str | Column) -> Column:
    """First match: Stockout, High (> 45 days), Low (demand and < 8 days), Healthy."""
    so, dos, d = _col(stockout), _col(days_of_supply), _col(demand)
    return (
        F.when(so > 0, F.lit("Stockout"))
        .when(dos > 45, F.lit("High"))
        .when((d > 0) & (dos < 8), F.lit("Low"))
        .otherwise(F.lit("Healthy"))
    )


def pressure_class(demand: str | Column, utilization: str | Column, days_of_supply: str | Column) -> Column:
    """Monthly supply pressure, first match.

    ``No commercial demand`` without demand; ``High pressure`` at utilization
    of at least 0.90 or under 8 days of supply; ``Watch`` at 0.80 or under 15
    days; else ``Normal``.
    """
    d, u, s = _col(demand), _col(utilization), _col(days_of_supply)
    return (
        F.when(d == 0, F.lit("No commercial demand"))
        .when((u >= 0.90) | (s < 8), F.lit("High pressure"))
        .when((u >= 0.80) | (s < 15), F.lit("Watch"))
        .otherwise(F.lit("Normal"))
    )


def stock_action(stockout: str | Column, utilization: str | Column, status: str | Column) -> Column:
    """Recommended stock action, first match: replenish, add capacity, cut, keep."""
    so, u, st = _col(stockout), _col(utilization), _col(status)
    return (
        F.when(so > 0, F.lit("replenish_first"))
        .when(u >= 0.90, F.lit("overtime_or_outsource"))
        .when(st == "High", F.lit("cut_replenishment"))
        .otherwise(F.lit("keep_plan"))
    )
