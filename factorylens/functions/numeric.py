"""Exact money arithmetic and safe ratios.

Ratios of decimal sums are computed in double only at the end, so that
sums stay exact.  Where a stored ratio is rounded, the rounding is done in
integer arithmetic on the exact decimal operands, so half-up rounding is
decided on the true quotient and never on a binary approximation of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; 0 when the denominator is 0 or null."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def ratio_half_up(num: str | Column, den: str | Column, places: int, scale: int = 2) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``places`` decimals, as double.

    Both operands are decimals (or integers) with at most ``scale`` decimal
    places.  They are scaled to whole numbers and the quotient is rounded
    with ``(2 * 10^places * |a| + |b|) div (2 * |b|)``, so the result is
    the correctly rounded exact quotient.  Null when ``den`` is 0 or null.
    """
    unit = 10**scale
    a = (_col(num).cast("decimal(38,6)") * F.lit(unit)).cast("decimal(38,0)")
    b = (_col(den).cast("decimal(38,6)") * F.lit(unit)).cast("decimal(38,0)")
    abs_a, abs_b = F.abs(a), F.abs(b)
    q = F.call_function("div", abs_a * F.lit(2 * 10**places) + abs_b, F.nullif(abs_b * F.lit(2), F.lit(0)))
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    out = (sign * q).cast("double") / F.lit(float(10**places))
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(out)


def money(c: str | Column) -> Column:
    """Cast to the wide money type used for sums."""
    return _col(c).cast(MONEY)


def round_money(c: str | Column, places: int = 2) -> Column:
    """Half-up decimal rounding (Spark's ``round`` on decimals is half-up)."""
    return F.round(_col(c), places)


def sum_money(c: str | Column) -> Column:
    """Sum of a money column as ``decimal(18,2)``; nulls skipped."""
    return F.sum(_col(c)).cast(MONEY)


def sum_long(c: str | Column) -> Column:
    """Sum of an integer column as bigint; nulls skipped."""
    return F.sum(_col(c).cast("bigint"))


def zero_money() -> Column:
    """A ``decimal(18,2)`` zero."""
    return F.lit(0).cast(MONEY)
