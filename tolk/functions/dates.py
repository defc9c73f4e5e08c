"""Date expressions: reporting months, periods and waits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bucket(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def in_period(d: str | Column, start: str | Column = "period_start",
              end: str | Column = "period_end") -> Column:
    """The date lies in the row's reporting period, both ends included; null is false."""
    return F.coalesce(_col(d).between(_col(start), _col(end)), F.lit(False))


def wait_days(start: str | Column, end: str | Column) -> Column:
    """Days from start to end; negative waits are kept, null if either date is null."""
    return F.datediff(_col(end), _col(start))


def round_days(x: str | Column) -> Column:
    """Round a mean number of days to whole days, halves away from zero, as a double."""
    return F.round(_col(x), 0).cast("double")


def wait_gap(second: str | Column, first: str | Column) -> Column:
    """Second mean wait minus first; null when either is null (may be negative)."""
    return _col(second) - _col(first)
