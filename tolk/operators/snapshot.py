"""Joins of delivered facts to the delivery control table and to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast. Control tables grow with providers
# times months, not with pathways, so they stay far below it; anything larger is joined by
# shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (a distributed count)."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it passes the size check.

    Beyond the bound the frame is returned unmarked and joins fall back to a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def latest_snapshot(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Keep fact rows of current deliveries and attach the delivery's provider and period.

    ``current`` is the (small, broadcast) control table of current deliveries; unused columns
    are pruned by Catalyst.
    """
    return fact.join(current, ["submission_id", "audit_id"], "inner")


def attach_person(fact: DataFrame, person: DataFrame,
                  columns: tuple[str, ...] = ("preferred_code",)) -> DataFrame:
    """Inner join on record_number to the person row of the delivery."""
    return fact.join(person.select("record_number", *columns), "record_number", "inner")


def attach_treatment_contacts(referrals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Appointments of each referral row's pathway in the same delivery (inner join)."""
    return referrals.join(contacts, ["pathway_id", "audit_id"], "inner")


def attach_all_contacts(referrals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every appointment of the pathway's delivery, or one null row when it has none."""
    return referrals.join(contacts, ["pathway_id", "audit_id"], "left")


def lookup_language(df: DataFrame, languages: DataFrame, code_col: str, name_col: str,
                    how: str = "left") -> DataFrame:
    """Attach the language name of a normalised code column (left join by default)."""
    dim = languages.select(F.col("language_code").alias(code_col),
                           F.col("language_name").alias(name_col))
    return df.join(dim, code_col, how)
