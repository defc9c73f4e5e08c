"""Shared bases of the reports: current rows of each input, joined as the reports join them.

The reports do not share one wide join: they reach person through the referral or through the
appointment, and some filter by attendance and some do not. Each base below is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.operators.snapshot import (attach_person, attach_treatment_contacts, latest_snapshot,
                                     lookup_language)
from tolk.operators.window import ReportWindow
from tolk.sources.tables import Sources, normalise_contact, normalise_referral


def current_referrals(src: Sources, window: ReportWindow | None = None,
                      usable: bool = True) -> DataFrame:
    """Referral rows of current deliveries (in the window, if given), normalised.

    With ``usable`` only rows whose use flag is true are kept. Adds org_code, period_start,
    period_end and month of the delivery.
    """
    r = latest_snapshot(normalise_referral(src.delivered("referral", window)),
                        src.current_for(window))
    return usable_pathways(r) if usable else r


def usable_pathways(referrals: DataFrame) -> DataFrame:
    """Referral rows whose use flag is true."""
    return referrals.where(C.is_true("use_pathway"))


def with_level(df: DataFrame, level: str = "National") -> Column:
    """The report's geography column, a constant for national reports."""
    return F.lit(level).alias("level")


def current_contacts(src: Sources, window: ReportWindow | None = None) -> DataFrame:
    """Appointment rows of current deliveries, normalised, with the delivery's period."""
    return latest_snapshot(normalise_contact(src.delivered("contact", window)),
                           src.current_for(window))


def attended_treatment_contacts(src: Sources, window: ReportWindow | None = None) -> DataFrame:
    """Current appointments that were attended treatment appointments."""
    return current_contacts(src, window).where(C.attended_treatment())


def referral_people(src: Sources, window: ReportWindow | None = None) -> DataFrame:
    """Current usable referrals joined to their person row (adds preferred_code).

    When a run has materialised this join for the window (several reports of one refresh
    need it) or for all months, or the inputs are stored joined, that copy is used instead of
    joining again.
    """
    shared = src.shared(("referral_people", window))
    if shared is not None:
        return shared
    every_month = src.shared(("referral_people", None))
    if every_month is not None:
        # The list of months limits the read to their partitions.
        return (every_month if window.everything else
                every_month.where(F.col("month").isin(window.months) & window.contains("period_start")))
    if src.referral_people is not None:
        return usable_pathways(latest_snapshot(src.referral_people, src.current_for(window)))
    return attach_person(current_referrals(src, window), src.person_n)


def with_preferred_name(df: DataFrame, src: Sources, how: str = "left") -> DataFrame:
    """Attach preferred_lang, the language name of preferred_code."""
    return lookup_language(df, src.languages_lookup, "preferred_code", "preferred_lang", how)


def with_treatment_name(df: DataFrame, src: Sources, how: str = "left") -> DataFrame:
    """Attach treatment_lang, the language name of treatment_code."""
    return lookup_language(df, src.languages_lookup, "treatment_code", "treatment_lang", how)


def referral_treatment_contacts(src: Sources, window: ReportWindow | None = None,
                                pathways: DataFrame | None = None) -> DataFrame:
    """Current usable referrals with their person and attended treatment appointments.

    Appointments join on pathway_id and audit_id, so both rows come from the same delivery;
    the contact side is filtered to current deliveries as well. ``pathways`` restricts the
    referrals, and the join then drops the appointments of all other pathways.
    """
    contacts = (attended_treatment_contacts(src, window)
                .select("pathway_id", "audit_id", "contact_id", "contact_date",
                        "treatment_code", "interpreter_code"))
    referrals = referral_people(src, window)
    if pathways is not None:
        referrals = referrals.join(pathways, "pathway_id", "left_semi")
    return attach_treatment_contacts(referrals, contacts)


def as_int(condition: Column) -> Column:
    """A condition as a 0/1 integer; null counts as 0."""
    return F.when(condition, 1).otherwise(0)


def activity_flags(df: DataFrame) -> DataFrame:
    """Add the five 0/1 activity flags of the top-languages report."""
    finished = (D.in_period("discharge_date") & C.is_true("completed")
                & F.coalesce(F.col("treatment_contacts") > 2, F.lit(False)))
    return df.select(
        "*",
        as_int(D.in_period("referral_date")).alias("referrals"),
        as_int(D.in_period("first_session_date")).alias("accessed"),
        as_int(finished).alias("finished"),
        as_int(finished & C.is_true("recovered")).alias("recovery"),
        as_int(finished & C.is_true("not_caseness")).alias("not_caseness_flag"))


def completed_discharges(df: DataFrame) -> DataFrame:
    """Rows discharged within their period with completed treatment."""
    return df.where(D.in_period("discharge_date") & C.is_true("completed"))


def latest_referrals(src: Sources) -> DataFrame:
    """Current usable referral state per pathway and delivery, with its reporting period.

    Flags are booleans (null for spellings that are neither true nor false); exact repeats of
    a row within a delivery collapse to one.
    """
    rows = current_referrals(src).dropDuplicates(["pathway_id", "audit_id"])
    return rows.select("pathway_id", "audit_id", "submission_id", "record_number",
                       "period_start", "period_end", "referral_date", "first_session_date",
                       "discharge_date", "end_code", "treatment_contacts", "completed",
                       "recovered", "improved", "not_caseness")
