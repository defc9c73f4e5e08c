"""The reporting window: which reporting months a run recomputes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolk.functions import codes as C


@dataclass(frozen=True)
class ReportWindow:
    """Reporting periods whose start lies in ``[first, anchor]``; ``everything`` keeps all.

    ``anchor`` is None when the control table is empty, and the window then holds nothing.
    """

    anchor: dt.date | None
    first: dt.date | None
    everything: bool = False

    def contains(self, period_start: str | Column = "period_start") -> Column:
        ps = F.col(period_start) if isinstance(period_start, str) else period_start
        if self.everything:
            return F.lit(True)
        if self.anchor is None:
            return F.lit(False)
        return ps.between(F.lit(self.first), F.lit(self.anchor))

    @property
    def months(self) -> list[dt.date]:
        """First days of the window's months, oldest first (empty for an unbounded window)."""
        if self.everything or self.anchor is None:
            return []
        out, m = [], self.first.replace(day=1)
        while m <= self.anchor:
            out.append(m)
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out


def reporting_window_for(submission: DataFrame, offset: int = 0,
                         lookback: int = 1) -> ReportWindow:
    """Resolve the window once: anchor = newest period_start of all rows + offset months.

    ``is_latest`` is ignored, so a superseded newest delivery still sets the anchor. One small
    aggregate over the control table; only two dates reach the driver.
    """
    row = submission.agg(
        F.add_months(F.max("period_start"), offset).alias("anchor"),
        F.add_months(F.max("period_start"), offset - lookback).alias("first")).first()
    return ReportWindow(anchor=row["anchor"], first=row["first"])


def all_months() -> ReportWindow:
    """A window holding every reporting month, for backfills of report history."""
    return ReportWindow(anchor=None, first=None, everything=True)


def window_table(submission: DataFrame, offset: int = 0, lookback: int = 1) -> DataFrame:
    """The window as a table: one row per month with its delivery counts.

    Months of the window without submission rows still appear, with zero counts; an empty
    control table gives no rows.
    """
    bounds = submission.agg(
        F.add_months(F.max("period_start"), offset).alias("anchor"),
        F.add_months(F.max("period_start"), offset - lookback).alias("first"))
    months = (bounds.where(F.col("anchor").isNotNull())
              .select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("anchor", "month"),
                                           F.expr("INTERVAL 1 MONTH"))).alias("month")))
    counts = (submission
              .groupBy(F.trunc("period_start", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("deliveries"),
                   F.count(F.when(C.is_true("is_latest"), 1)).alias("current_deliveries")))
    return (months.join(counts, "month", "left")
            .select("month", F.last_day("month").alias("month_end"),
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
                    F.coalesce("current_deliveries", F.lit(0)).cast("long")
                    .alias("current_deliveries")))


# Reference SQL: the default window's months with their delivery counts.
REPORTING_WINDOW_SQL = """
WITH b AS (SELECT max(period_start) AS anchor FROM submission),
m AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', anchor - INTERVAL 1 MONTH) AS DATE),
                                     CAST(date_trunc('month', anchor) AS DATE), INTERVAL 1 MONTH))
              AS DATE) AS month
  FROM b WHERE anchor IS NOT NULL
)
SELECT m.month, CAST(last_day(m.month) AS DATE) AS month_end,
       count(s.submission_id) AS deliveries,
       count(CASE WHEN s.is_latest THEN 1 END) AS current_deliveries
FROM m LEFT JOIN submission s ON CAST(date_trunc('month', s.period_start) AS DATE) = m.month
GROUP BY m.month
"""
