"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = list((expected - actual).items())[:5]
    extra = list((actual - expected).items())[:5]
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;"
        f" missing {missing}; unexpected {extra}"
    )
