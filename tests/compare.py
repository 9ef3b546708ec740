"""Comparison of a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"{label}: {sum(a.values())} rows vs {sum(e.values())}; missing {missing}; extra {extra}"
