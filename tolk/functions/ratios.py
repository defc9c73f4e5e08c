"""Guarded ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when either side is 0 or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when((n != 0) & (d != 0), F.try_divide(n, d))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null only when the denominator is 0 or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, F.try_divide(n, d))
