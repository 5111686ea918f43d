"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, half to even on ``x * 10**places``.

    This is NumPy's rule (``rint`` of the scaled value); Spark's ``bround``
    rounds the decimal expansion instead and differs on many binary values.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
