"""Comparing a Spark result with rows from another engine, value by value."""

from __future__ import annotations

import datetime
import math


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(actual, expected, rel: float = 1e-9, exact_key=None):
    """Differences between two row lists as a list of messages (empty when they agree).

    Rows are matched after sorting on their non-float values first; floats are compared with a
    relative tolerance, NaN equals NaN and infinities must agree exactly.
    """
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")

    def order(rows):
        return sorted(rows, key=lambda r: ([x for x in _sort_key(r) if x[0] != 1], _sort_key(r)))

    for x, y in zip(order(a), order(e)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
