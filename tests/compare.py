"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v), decimal.Decimal(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        if na[2] is not None and nb[2] is not None:
            return na[2] == nb[2]
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-12)
    return na[1:] == nb[1:] if na[0] == nb[0] else a == b


def assert_same_rows(spark_rows, duck_rows, columns: list[str], keys: tuple[str, ...]):
    """Rows match as sets, paired by their key columns."""
    idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
    a = sorted([tuple(r) for r in spark_rows], key=lambda r: _key([r[i] for i in idx]))
    b = sorted([tuple(r) for r in duck_rows], key=lambda r: _key([r[i] for i in idx]))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            assert same_value(x, y), f"{ra} != {rb}"
