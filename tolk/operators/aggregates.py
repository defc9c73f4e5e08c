"""Aggregation helpers: flag sums, counts and the outcome rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolk.functions.ratios import guarded_ratio


def sum_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, str]) -> DataFrame:
    """Grouped sums of 0/1 flag columns, as longs: ``flags`` maps output name to column."""
    return df.groupBy(*keys).agg(
        *[F.sum(F.col(src)).cast("long").alias(out) for out, src in flags.items()])


def by_level(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """``measures`` per ``keys`` for the whole country and for every provider, from one pass over ``df``.

    ``level`` is 'National' or the provider's code.
    """
    org = F.col("org_code")
    columns = [F.col(k) for k in keys]
    level = F.when(F.grouping(org) == 1, "National").otherwise(org)
    return df.groupingSets([columns, [*columns, org]], *columns, org).agg(level.alias("level"), *measures).drop("org_code")


def mean_wait(wait: str | Column) -> Column:
    """Mean of a wait in days (nulls skipped), rounded to whole days, halves away from zero."""
    from tolk.functions.dates import round_days
    return round_days(F.avg(F.col(wait) if isinstance(wait, str) else wait))


def latest_period(df: DataFrame, col: str = "period_start"):
    """The largest value of a date column (None for an empty frame): one small aggregate."""
    return df.agg(F.max(col)).first()[0]


def recovery_rate(recovered: str | Column, finished: str | Column,
                  not_caseness: str | Column) -> Column:
    """recovered / (finished - not caseness), null when either side is 0."""
    f = F.col(finished) if isinstance(finished, str) else finished
    nc = F.col(not_caseness) if isinstance(not_caseness, str) else not_caseness
    return guarded_ratio(recovered, f - nc)


def improvement_rate(improved: str | Column, finished: str | Column) -> Column:
    """improved / finished, null when either side is 0."""
    return guarded_ratio(improved, finished)


def reliable_recovery_rate(reliable: str | Column, finished: str | Column) -> Column:
    """(recovered and improved) / finished, null when either side is 0."""
    return guarded_ratio(reliable, finished)
