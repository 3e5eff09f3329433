"""Business calendar: month keys, business quarters and the monthly spine.

Months are keyed as ``YYYYMM`` integers.  Business quarters are counted from
the first month of the reporting span: quarter 1 holds months 0..2 of the
span, quarter 2 months 3..5 and so on, whatever calendar month the span
starts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default reporting span: sixty months from January 2021.
FIRST_MONTH_KEY = 202101
SPAN_MONTHS = 60


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key_of(date_col: str | Column) -> Column:
    """``YYYYMM`` integer of a date."""
    d = _col(date_col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_index_of_key(month_key: str | Column, first_month_key: int = FIRST_MONTH_KEY) -> Column:
    """Whole months between ``first_month_key`` and a ``YYYYMM`` key (0 for the first month)."""
    mk = _col(month_key)
    fy, fm = divmod(first_month_key, 100)
    return ((mk.cast("int") / 100).cast("int") * 12 + F.pmod(mk.cast("int"), F.lit(100)) - (fy * 12 + fm)).cast("int")


def quarter_seq_of_key(month_key: str | Column, first_month_key: int = FIRST_MONTH_KEY) -> Column:
    """Business quarter (1-based) of a ``YYYYMM`` key."""
    return (F.floor(month_index_of_key(month_key, first_month_key) / 3) + 1).cast("int")


def quarter_seq_of_date(date_col: str | Column, first_month_key: int = FIRST_MONTH_KEY) -> Column:
    """Business quarter (1-based) of a date."""
    return quarter_seq_of_key(month_key_of(date_col), first_month_key)


def add_months_to_key(month_key: str | Column, months: int | Column) -> Column:
    """Shift a ``YYYYMM`` key by a number of months."""
    mk = _col(month_key).cast("int")
    idx = (mk / 100).cast("int") * 12 + F.pmod(mk, F.lit(100)) - 1 + (months if isinstance(months, Column) else F.lit(months))
    return ((F.floor(idx / 12)) * 100 + F.pmod(idx, F.lit(12)) + 1).cast("int")


def last_month_key(first_month_key: int = FIRST_MONTH_KEY, months: int = SPAN_MONTHS) -> int:
    """Last ``YYYYMM`` key of a span (plain Python, for parameters)."""
    y, m = divmod(first_month_key, 100)
    idx = y * 12 + (m - 1) + months - 1
    return (idx // 12) * 100 + idx % 12 + 1


def month_keys_of_quarter(quarter_seq: int, first_month_key: int = FIRST_MONTH_KEY) -> list[int]:
    """The three ``YYYYMM`` keys of a business quarter (plain Python, for parameters)."""
    y, m = divmod(first_month_key, 100)
    start = y * 12 + (m - 1) + (quarter_seq - 1) * 3
    return [((start + i) // 12) * 100 + (start + i) % 12 + 1 for i in range(3)]


def span_bounds(first_month_key: int = FIRST_MONTH_KEY, months: int = SPAN_MONTHS) -> tuple[str, str]:
    """First and last day of the span as ISO strings."""
    import calendar

    y, m = divmod(first_month_key, 100)
    last = last_month_key(first_month_key, months)
    ly, lm = divmod(last, 100)
    return f"{y:04d}-{m:02d}-01", f"{ly:04d}-{lm:02d}-{calendar.monthrange(ly, lm)[1]:02d}"


def in_span(date_col: str | Column, first_month_key: int = FIRST_MONTH_KEY, months: int = SPAN_MONTHS) -> Column:
    """True when a date lies inside the reporting span."""
    lo, hi = span_bounds(first_month_key, months)
    d = _col(date_col)
    return d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def build_calendar(spark: SparkSession, first_month_key: int = FIRST_MONTH_KEY, months: int = SPAN_MONTHS) -> DataFrame:
    """One row per month of the span.

    ``date_key`` (YYYYMM), ``month_start``, ``year``, ``month_number``,
    ``month_label`` (``YYYY-MM``), ``quarter_seq``, ``business_quarter``
    (``Q01``...), ``year_quarter`` (calendar quarter, ``YYYY-Qn``) and
    ``month_in_quarter``.  The spine is generated, so its size is the
    span length, never the data size.
    """
    y, m = divmod(first_month_key, 100)
    start = F.make_date(F.lit(y), F.lit(m), F.lit(1))
    idx = F.col("id").cast("int")
    month_start = F.add_months(start, idx)
    return (
        spark.range(0, months, 1, numPartitions=1)
        .select(
            month_key_of(month_start).alias("date_key"),
            month_start.alias("month_start"),
            F.year(month_start).alias("year"),
            F.month(month_start).alias("month_number"),
            F.date_format(month_start, "yyyy-MM").alias("month_label"),
            (F.floor(idx / 3) + 1).cast("int").alias("quarter_seq"),
            F.format_string("Q%02d", (F.floor(idx / 3) + 1).cast("int")).alias("business_quarter"),
            F.format_string("%d-Q%d", F.year(month_start), F.quarter(month_start)).alias("year_quarter"),
            (F.pmod(idx, F.lit(3)) + 1).cast("int").alias("month_in_quarter"),
        )
    )


def quarter_spine(spark: SparkSession, quarters: int = SPAN_MONTHS // 3) -> DataFrame:
    """One row per business quarter: ``quarter_seq`` and ``business_quarter``."""
    q = (F.col("id") + 1).cast("int")
    return spark.range(0, quarters, 1, numPartitions=1).select(
        q.alias("quarter_seq"), F.format_string("Q%02d", q).alias("business_quarter")
    )


def span_month_keys(first_month_key: int = FIRST_MONTH_KEY, months: int = SPAN_MONTHS) -> list[int]:
    """Every ``YYYYMM`` key of the span, in order (plain Python, for parameters)."""
    y, m = divmod(first_month_key, 100)
    start = y * 12 + (m - 1)
    return [((start + i) // 12) * 100 + (start + i) % 12 + 1 for i in range(months)]


def assign_business_period(df: DataFrame, date_col: str, first_month_key: int = FIRST_MONTH_KEY) -> DataFrame:
    """Add ``date_key`` (YYYYMM) and ``quarter_seq`` from a date column, without a calendar join."""
    return df.withColumns(
        {"date_key": month_key_of(date_col), "quarter_seq": quarter_seq_of_date(date_col, first_month_key)}
    )
