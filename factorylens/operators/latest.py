"""Latest-version merge: one current row per key, the newest version winning.

Extracts arrive repeatedly: restated rows carry a later version stamp and
re-sent rows are exact copies.  The current table holds, per key, the row
with the greatest version stamp.  The merge is a grouped ``max_by`` over
the whole row, so it is order-free, batch-free and idempotent: merging the
same rows again, in any order or split, gives the same table.

At scale this is one shuffle on the key.  The partial (map-side) aggregate
collapses copies and older versions of a hot key before the shuffle, so a
key holding a large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``; columns keep their order.

    Rows equal in ``keys`` and ``version_col`` must be copies of each other.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others]).alias("_row")
    merged = df.groupBy(*keys).agg(F.max_by(packed, F.col(version_col)).alias("_row"))
    return merged.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def merge_latest(current: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Upsert ``batch`` into ``current``; an older version never replaces a newer one."""
    return latest_by_key(current.unionByName(batch), keys, version_col)
