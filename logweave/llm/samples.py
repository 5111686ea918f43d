"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, text: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of the text.

    Labels are classes, so their counts are few.  Equal texts are chosen or
    left out together, and a rerun chooses the same rows.
    """
    rates = {
        r[label]: min(1.0, most / r["count"]) for r in rows.groupBy(label).count().collect() if r[label] is not None
    }
    if not rates:
        return rows.where(F.lit(False))
    rate = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col(label)]
    draw = F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.where(draw < rate)
