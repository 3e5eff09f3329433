"""Ranks over large row sets without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.operators.prefix import ordered_row_number


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add the dense rank of ``value_col`` in descending order (equal values share a rank).

    The distinct values are numbered with the range-partitioned ordered row
    number and joined back, so no task ever holds all rows.  Null values get
    a null rank.
    """
    values = df.select(F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    numbered = ordered_row_number(values, [], [F.col("_v").desc()], "_r")
    return df.join(numbered, df[value_col] == numbered["_v"], "left").withColumn(out_col, F.col("_r")).drop("_v", "_r")
