"""Exact monetary aggregates. Sums of doubles depend on row order; sums of decimals do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,9)"


def exact_sum(column: str) -> Column:
    """Sum a column after rounding each value half up to nine decimal places."""
    return F.sum(F.col(column).cast(EXACT_DECIMAL))


def exact_mean(column: str) -> Column:
    """Return the mean as a double, computed from an exact sum so that it is deterministic."""
    return F.try_divide(exact_sum(column).cast("double"), F.count(column))
