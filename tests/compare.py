"""Row comparison between Spark results and expected answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

UTC = dt.timezone.utc


def norm(value):
    """Comparable form: aware UTC times (naive ones are UTC), floats to 10 digits."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=UTC)
        return value.astimezone(UTC)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(result) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in result]


def same_rows(left, right) -> tuple[bool, str]:
    """Multiset equality of two row lists after normalising values."""
    a, b = Counter(rows_of(left)), Counter(rows_of(right))
    if a == b:
        return True, ""
    only_left = list((a - b).elements())[:5]
    only_right = list((b - a).elements())[:5]
    return False, f"only spark: {only_left}\nonly expected: {only_right}"
