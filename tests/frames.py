"""Order-insensitive comparison of a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        x = float(v)
        if math.isnan(x):
            return None
        if abs(x) < 1e-12:
            return 0.0
        return float(f"{x:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(got, expected, digits: int = 9):
    g, e = normalize(got, digits), normalize(expected, digits)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(g.values())} got vs {sum(e.values())} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )
