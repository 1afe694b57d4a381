"""Printable labels and dashboard bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Undefined"

# Dashboard colour thresholds: country peaks and referrer totals.
COUNTRY_THRESHOLDS = (5, 50, 500, 5000)
REFERRER_THRESHOLDS = (80,)


def label_unknown(column: str | Column, label: str = UNDEFINED) -> Column:
    """The value, or the label when it is NULL or the empty string."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(label))


def band(count: str | Column, thresholds: Sequence[int]) -> Column:
    """How many of the thresholds the count reaches (count >= threshold)."""
    c = F.col(count) if isinstance(count, str) else count
    reached = [F.when(c >= t, 1).otherwise(0) for t in thresholds]
    total = reached[0]
    for r in reached[1:]:
        total = total + r
    return total.cast("int")
