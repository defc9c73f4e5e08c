"""Entry points: each job reads the inputs at a location and returns its result DataFrame.

Every job takes ``(spark, location)``, where ``location`` holds one Parquet dataset per input
table (``submission``, ``referral``, ``person``, ``contact``, ``languages`` and, for the
publishing jobs, ``published_top20``). Report jobs use the default monthly window: the newest
reporting month of the control table and the month before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tolk.operators.window import all_months, window_table
from tolk.plans.base import latest_referrals as latest_referrals_of
from tolk.plans import discharges as dis
from tolk.plans import interpreters as interp
from tolk.plans import outcomes as out
from tolk.plans import appointments, episodes, late_appointments, pathways, profiles, release, tiles, wait_certainty
from tolk.plans import top_languages as top
from tolk.plans import waits
from tolk.sinks import refresh, revisions, state, tables
from tolk.sources import bucketed, ingest
from tolk.streaming import streams
from tolk.sources.tables import load_sources


def _window(src, offset: int = 0, lookback: int = 1):
    return src.resolve_window(offset, lookback)


def top_languages(spark: SparkSession, location: str, offset: int = 0,
                     lookback: int = 1) -> DataFrame:
    """Top 20 preferred languages by referrals per window month, with four more counts."""
    src = load_sources(spark, location)
    return top.top_languages(src, _window(src, offset, lookback))


def top_languages_history(spark: SparkSession, location: str) -> DataFrame:
    """The top-languages report for every reporting month in the data."""
    src = load_sources(spark, location)
    return top.top_languages(src, all_months())


def top_languages_by_provider(spark: SparkSession, location: str, offset: int = 0,
                                 lookback: int = 1) -> DataFrame:
    """Top 20 preferred languages per provider and window month."""
    src = load_sources(spark, location)
    return top.top_languages(src, _window(src, offset, lookback), by=("org_code",))


def published_drift(spark: SparkSession, location: str) -> DataFrame:
    """Published top-language rows against the same months recomputed from current deliveries."""
    return top.published_drift(load_sources(spark, location, with_published=True))


def pathway_month_flags(spark: SparkSession, location: str, offset: int = 0,
                           lookback: int = 1) -> DataFrame:
    """Per window month and pathway: preferred language name and five activity flags."""
    src = load_sources(spark, location)
    return top.pathway_month_flags(src, _window(src, offset, lookback))


def language_access_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Referred, accessed, finished and recovered pathways per month and language, all history."""
    src = load_sources(spark, location)
    return top.language_access_funnel(src, all_months())


# Waits ---------------------------------------------------------------------------------------

def treatment_contact_base(spark: SparkSession, location: str) -> DataFrame:
    """Attended treatment appointments of current usable pathways, all history, by cohort."""
    src = load_sources(spark, location)
    return waits.treatment_contact_base(src).select("cohort", *waits.BASE_COLUMNS)


def nth_treatment_contacts(spark: SparkSession, location: str) -> DataFrame:
    """First and second attended treatment appointment per cohort and pathway."""
    return waits.nth_treatment_contacts(load_sources(spark, location))


def average_waits(spark: SparkSession, location: str, offset: int = 0,
                     lookback: int = 1) -> DataFrame:
    """Rounded mean waits to first and second treatment per window month, English vs other."""
    src = load_sources(spark, location)
    return waits.average_waits(src, _window(src, offset, lookback))


def average_waits_history(spark: SparkSession, location: str) -> DataFrame:
    """The average waits report for every reporting month."""
    return waits.average_waits(load_sources(spark, location), all_months())


def average_waits_by_provider(spark: SparkSession, location: str, offset: int = 0,
                                 lookback: int = 1) -> DataFrame:
    """The average waits report per provider and window month."""
    src = load_sources(spark, location)
    return waits.average_waits(src, _window(src, offset, lookback), by=("org_code",))


def waits_by_language(spark: SparkSession, location: str, offset: int = 0,
                         lookback: int = 1) -> DataFrame:
    """Mean waits to first and second treatment per window month and language name."""
    src = load_sources(spark, location)
    return waits.waits_by_language(src, _window(src, offset, lookback))


def waits_by_interpreter_use(spark: SparkSession, location: str, offset: int = 0,
                                lookback: int = 1) -> DataFrame:
    """Other-language cohort: mean wait to first treatment by interpreter code at it."""
    src = load_sources(spark, location)
    return waits.waits_by_interpreter_use(src, _window(src, offset, lookback))


def first_wait_distribution(spark: SparkSession, location: str) -> DataFrame:
    """First treatment appointments per month, cohort and wait band, all history."""
    return waits.first_wait_distribution(load_sources(spark, location), all_months())


def approx_wait_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile wait to first treatment, all history."""
    return waits.approx_wait_quantiles(load_sources(spark, location), all_months())


# Interpreters --------------------------------------------------------------------------------

def interpreter_contact_rows(spark: SparkSession, location: str, offset: int = 0,
                                lookback: int = 1) -> DataFrame:
    """Window appointments held in another language than preferred, with interpreter label."""
    src = load_sources(spark, location)
    return interp.interpreter_contact_rows(src, _window(src, offset, lookback))


def interpreter_presence(spark: SparkSession, location: str, offset: int = 0,
                            lookback: int = 1) -> DataFrame:
    """Interpreter presence at mismatched appointments per window month."""
    src = load_sources(spark, location)
    return interp.interpreter_presence(src, _window(src, offset, lookback))


def interpreter_presence_history(spark: SparkSession, location: str) -> DataFrame:
    """The interpreter presence report for every reporting month."""
    return interp.interpreter_presence(load_sources(spark, location), all_months())


def interpreter_presence_by_provider(spark: SparkSession, location: str, offset: int = 0,
                                        lookback: int = 1) -> DataFrame:
    """Interpreter presence at mismatched appointments per provider and window month."""
    src = load_sources(spark, location)
    return interp.interpreter_presence(src, _window(src, offset, lookback), by=("org_code",))


def interpreter_presence_by_language(spark: SparkSession, location: str, offset: int = 0,
                                        lookback: int = 1) -> DataFrame:
    """Interpreter presence per window month, preferred language name and label."""
    src = load_sources(spark, location)
    return interp.interpreter_presence_by_language(src, _window(src, offset, lookback))


def interpreter_coverage_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly share of mismatched appointments with an interpreter present, all history."""
    return interp.interpreter_coverage_trend(load_sources(spark, location), all_months())


# Discharges ----------------------------------------------------------------------------------

def pathway_language_majority(spark: SparkSession, location: str) -> DataFrame:
    """Per pathway: was most attended treatment in the preferred language?"""
    return dis.pathway_language_majority(load_sources(spark, location))


def discharge_reasons(spark: SparkSession, location: str, offset: int = 0,
                         lookback: int = 1) -> DataFrame:
    """Completed discharges per window month, majority label and end code."""
    src = load_sources(spark, location)
    return dis.discharge_reasons(src, _window(src, offset, lookback))


def discharge_reasons_history(spark: SparkSession, location: str) -> DataFrame:
    """The discharge reasons report for every reporting month."""
    return dis.discharge_reasons(load_sources(spark, location), all_months())


def discharge_reasons_by_provider(spark: SparkSession, location: str, offset: int = 0,
                                     lookback: int = 1) -> DataFrame:
    """Completed discharges per provider, window month, majority label and end code."""
    src = load_sources(spark, location)
    return dis.discharge_reasons(src, _window(src, offset, lookback), by=("org_code",))


def discharge_reasons_by_language(spark: SparkSession, location: str, offset: int = 0,
                                     lookback: int = 1) -> DataFrame:
    """Completed discharges per window month, preferred language name and end code."""
    src = load_sources(spark, location)
    return dis.discharge_reasons_by_language(src, _window(src, offset, lookback))


def discharge_reason_mix_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly share of end codes per majority label, all history."""
    return dis.discharge_reason_mix_trend(load_sources(spark, location), all_months())


def end_code_profile(spark: SparkSession, location: str) -> DataFrame:
    """End codes of discharged pathways per month and whether they are reported, all history."""
    return dis.end_code_profile(load_sources(spark, location), all_months())


# Outcomes ------------------------------------------------------------------------------------

def outcome_rows(spark: SparkSession, location: str, offset: int = 0,
                    lookback: int = 1) -> DataFrame:
    """Finished non-English pathways of the window times their appointments, classified."""
    src = load_sources(spark, location)
    return out.outcome_rows(src, _window(src, offset, lookback)).drop("org_code")


def treatment_outcomes(spark: SparkSession, location: str, offset: int = 0,
                          lookback: int = 1) -> DataFrame:
    """Appointment-weighted outcome counts and rates per window month and support class."""
    src = load_sources(spark, location)
    return out.treatment_outcomes(src, _window(src, offset, lookback))


def treatment_outcomes_by_pathway(spark: SparkSession, location: str, offset: int = 0,
                                     lookback: int = 1) -> DataFrame:
    """Outcome counts and rates with each pathway counted once per month and class."""
    src = load_sources(spark, location)
    return out.treatment_outcomes(src, _window(src, offset, lookback), grain="pathway")


def treatment_outcomes_history(spark: SparkSession, location: str) -> DataFrame:
    """The appointment-weighted treatment outcomes report for every reporting month."""
    return out.treatment_outcomes(load_sources(spark, location), all_months())


def outcomes_by_provider(spark: SparkSession, location: str, offset: int = 0,
                            lookback: int = 1) -> DataFrame:
    """Appointment-weighted outcomes per provider, window month and support class."""
    src = load_sources(spark, location)
    return out.treatment_outcomes(src, _window(src, offset, lookback), by=("org_code",))


def outcomes_by_language(spark: SparkSession, location: str, offset: int = 0,
                            lookback: int = 1) -> DataFrame:
    """Outcome counts and rates per window month and language name, each pathway once."""
    src = load_sources(spark, location)
    return out.outcomes_by_language(src, _window(src, offset, lookback))


def recovery_trend_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Monthly recovery rate, English against other languages, all history."""
    return out.recovery_trend_by_cohort(load_sources(spark, location), all_months())


def interpreter_presence_by_level(spark: SparkSession, location: str, offset: int = 0, lookback: int = 1) -> DataFrame:
    """Interpreter presence per window month, for the country and every provider from one pass."""
    src = load_sources(spark, location)
    return interp.interpreter_presence_by_level(src, _window(src, offset, lookback))


def treatment_outcomes_by_level(spark: SparkSession, location: str, offset: int = 0, lookback: int = 1) -> DataFrame:
    """Treatment outcomes per window month, for the country and every provider from one pass."""
    src = load_sources(spark, location)
    return out.treatment_outcomes_by_level(src, _window(src, offset, lookback))


def interpreter_presence_restated(spark: SparkSession, location: str) -> DataFrame:
    """Store what became of each late appointment; return interpreter presence with those that can be placed."""
    src = load_sources(spark, location)
    late = _stored_run(spark, "interpreter_presence_restated", location, late_appointments.late_appointments(src))
    return late_appointments.restated_presence(src, late)


def care_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Episodes of care per person, split at breaks of more than 90 days, each with its own wait."""
    return episodes.care_episodes(load_sources(spark, location))


def wait_gap_certainty(spark: SparkSession, location: str) -> DataFrame:
    """Per provider, how much longer people preferring another language wait, with a 95 % interval."""
    return wait_certainty.wait_gaps(load_sources(spark, location))


def released_referral_counts(spark: SparkSession, location: str) -> DataFrame:
    """Referrals per month, provider and language with totals, safe for publication."""
    return release.released_referral_counts(load_sources(spark, location), all_months())


# Window and publishing -----------------------------------------------------------------------

def reporting_window(spark: SparkSession, location: str) -> DataFrame:
    """The default window's months with their delivery and current delivery counts."""
    return window_table(load_sources(spark, location).submission)


def _fresh_root(spark: SparkSession, job: str, location: str) -> str:
    """Report tables of one run, for jobs that start from the published rows each time."""
    return f"{refresh.reports_root(spark, job, location)}/run={uuid.uuid4().hex}"


def retract_latest_month(spark: SparkSession, location: str, reports: str | None = None) -> DataFrame:
    """Delete the newest month of the stored top-languages rows; return the stored table.

    This and the following jobs work on the report tables in the folder ``reports``, so that they can
    follow one another on the same tables. Without it each job keeps tables of its own.
    """
    src = load_sources(spark, location, with_published=True)
    table = tables.ReportTable(spark, reports or _fresh_root(spark, "retract_latest_month", location), refresh.TOP_LANGUAGES,
                               src.published_top20.schema)
    table.seed(src.published_top20)
    table.retract_latest_month()
    return table.read()


def retract_all_reports(spark: SparkSession, location: str, reports: str | None = None) -> DataFrame:
    """Delete the newest month of each of the five reports; return what went.

    Without ``reports``, the tables first get the published rows and the history of the others.
    """
    src = load_sources(spark, location, with_published=True)
    stored = (refresh.stored_reports(src, reports) if reports else
              refresh.store_histories(src, _fresh_root(spark, "retract_all_reports", location)))
    return refresh.retract_reports(stored)


def monthly_refresh(spark: SparkSession, location: str, offset: int = 0, lookback: int = 1, reports: str | None = None) -> DataFrame:
    """Run the monthly refresh of all five reports; return the stored top-languages table."""
    src = load_sources(spark, location, with_published=True)
    root = reports or refresh.reports_root(spark, "monthly_refresh", location)
    return refresh.monthly_refresh(src, root, offset, lookback)[refresh.TOP_LANGUAGES].read()


def publish_chosen_window(spark: SparkSession, location: str, offset: int = -2, lookback: int = 2,
                          reports: str | None = None) -> DataFrame:
    """Publish all five reports for an earlier stretch of months; return every stored value."""
    src = load_sources(spark, location, with_published=True)
    root = reports or refresh.reports_root(spark, "publish_chosen_window", location)
    return refresh.report_values(refresh.monthly_refresh(src, root, offset, lookback))


def refresh_prior_window(spark: SparkSession, location: str, reports: str | None = None) -> DataFrame:
    """Re-publish top languages one month back (offset -1); return the stored table."""
    src = load_sources(spark, location, with_published=True)
    root = reports or refresh.reports_root(spark, "refresh_prior_window", location)
    return refresh.monthly_refresh(src, root, offset=-1,
                                   names=[refresh.TOP_LANGUAGES])[refresh.TOP_LANGUAGES].read()


def replay_monthly_refreshes(spark: SparkSession, location: str, reports: str | None = None) -> DataFrame:
    """Rebuild the stored top-languages table by replaying every monthly refresh in order."""
    src = load_sources(spark, location, with_published=True)
    root = reports or refresh.reports_root(spark, "replay_monthly_refreshes", location)
    return refresh.replay_refreshes(src, root)[refresh.TOP_LANGUAGES].read()


def catch_up_all_reports(spark: SparkSession, location: str, reports: str | None = None) -> DataFrame:
    """Fill every report table up to the newest month; return stored months and row counts."""
    src = load_sources(spark, location, with_published=True)
    root = reports or refresh.reports_root(spark, "catch_up_all_reports", location)
    return refresh.stored_months(refresh.catch_up(src, root))


def backfill_all_reports(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the history of all five reports from referrals and appointments that are joined without a shuffle."""
    src = bucketed.write_bucketed(load_sources(spark, location), _fresh_root(spark, "backfill_all_reports", location))
    return refresh.report_values(refresh.histories(src))


def shared_report_tables(spark: SparkSession, location: str) -> DataFrame:
    """The monthly routine on one set of tables: refresh, retract, catch up, refresh; the tables after each step."""
    src = load_sources(spark, location, with_published=True)
    return refresh.monthly_routine(src, _fresh_root(spark, "shared_report_tables", location))


def refresh_after_resubmission(spark: SparkSession, location: str) -> DataFrame:
    """Store the reports as first delivered, follow all resubmissions, and return the figures that changed."""
    src = load_sources(spark, location)
    return revisions.restated_figures(src, _fresh_root(spark, "refresh_after_resubmission", location))


# Data quality --------------------------------------------------------------------------------

def delivery_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries and current deliveries per provider and month, with a status."""
    return profiles.delivery_completeness(load_sources(spark, location))


def orphan_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Current appointments without a referral in the same delivery, per month and provider."""
    return profiles.orphan_contacts(load_sources(spark, location))


def _stored_run(spark: SparkSession, job: str, location: str, df: DataFrame) -> DataFrame:
    """Write ``df`` into a new folder of the job's reports and go on from the written copy."""
    path = f"{refresh.reports_root(spark, job, location)}/run={uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def appointment_exclusion_audit(spark: SparkSession, location: str) -> DataFrame:
    """Store each delivered appointment with the reason why it isn't reported; count the reasons."""
    reasons = appointments.appointment_reasons(load_sources(spark, location))
    return appointments.exclusion_counts(_stored_run(spark, "appointment_exclusion_audit", location, reasons))


def relink_lost_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Store the current appointments with lost pathways put right; return those that had lost theirs."""
    relinked = appointments.relinked_contacts(load_sources(spark, location))
    return appointments.lost_appointments(_stored_run(spark, "relink_lost_appointments", location, relinked))


def time_to_treatment_curve(spark: SparkSession, location: str) -> DataFrame:
    """Share of people still waiting for treatment by days since referral, per cohort."""
    return waits.time_to_treatment_curve(load_sources(spark, location))


def unknown_language_codes(spark: SparkSession, location: str) -> DataFrame:
    """Raw language codes that the lookup does not resolve as written."""
    return profiles.unknown_language_codes(load_sources(spark, location))


def duplicate_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows per delivered table and submission."""
    return profiles.duplicate_row_counts(load_sources(spark, location))


def out_of_period_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Current appointments per delivery month by where their date falls."""
    return profiles.out_of_period_contacts(load_sources(spark, location))


def negative_waits(spark: SparkSession, location: str) -> DataFrame:
    """Current usable pathways with a session or treatment appointment before referral."""
    return profiles.negative_waits(load_sources(spark, location))


def superseded_delivery_diff(spark: SparkSession, location: str) -> DataFrame:
    """Pathways added, dropped and changed by each resubmission."""
    return profiles.superseded_delivery_diff(load_sources(spark, location))


def flag_spelling_profile(spark: SparkSession, location: str) -> DataFrame:
    """Raw spellings of the referral flags and how each normalises."""
    return profiles.flag_spelling_profile(load_sources(spark, location))


def code_spelling_profile(spark: SparkSession, location: str) -> DataFrame:
    """Raw spellings of the appointment codes and whether each counts."""
    return profiles.code_spelling_profile(load_sources(spark, location))


def treatment_count_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Pathway rows whose reported treatment count differs from appointments delivered."""
    return profiles.treatment_count_reconciliation(load_sources(spark, location))


def language_mismatch_by_provider(spark: SparkSession, location: str) -> DataFrame:
    """Share of attended treatment appointments not in the preferred language, all history."""
    return profiles.language_mismatch_by_provider(load_sources(spark, location))


def ingest_sources(spark: SparkSession, location: str) -> DataFrame:
    """Read and normalise the inputs, write typed month-partitioned tables, return counts."""
    src = load_sources(spark, location)
    root = refresh.reports_root(spark, "ingest_sources", location)
    ingest.write_typed_tables(src, f"{root}/run={uuid.uuid4().hex}")
    return ingest.ingest_counts(src)


# Pathway and person state --------------------------------------------------------------------

def pathway_latest_state(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the current deliveries into the stored pathway table; return one row per pathway."""
    root = refresh.reports_root(spark, "pathway_latest_state", location)
    return state.publish_latest_state(load_sources(spark, location), f"{root}/pathway_state")


def pathway_state_history(spark: SparkSession, location: str) -> DataFrame:
    """Append new versions of each pathway's discharge state to the stored history."""
    root = refresh.reports_root(spark, "pathway_state_history", location)
    return state.publish_state_history(load_sources(spark, location), f"{root}/state_history")


def person_latest_language(spark: SparkSession, location: str) -> DataFrame:
    """Each person's current preferred language with its name."""
    return pathways.person_latest_language(load_sources(spark, location))


def preferred_language_changes(spark: SparkSession, location: str) -> DataFrame:
    """Changes of preferred language code between months."""
    return pathways.preferred_language_changes(load_sources(spark, location))


def pathway_appointment_summary(spark: SparkSession, location: str) -> DataFrame:
    """Appointment counts and dates per current pathway and delivery."""
    return pathways.pathway_appointment_summary(load_sources(spark, location))


def open_caseload_by_language(spark: SparkSession, location: str) -> DataFrame:
    """Open and waiting usable pathways per month and language, all history."""
    return pathways.open_caseload_by_language(load_sources(spark, location), all_months())


def provider_language_mix(spark: SparkSession, location: str, offset: int = 0,
                             lookback: int = 1) -> DataFrame:
    """Referred pathways per provider and window month by language group."""
    src = load_sources(spark, location)
    return pathways.provider_language_mix(src, _window(src, offset, lookback))


# Approximate tiles ---------------------------------------------------------------------------

def approx_pathways_per_provider(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct pathways with appointments per provider and month."""
    return tiles.approx_pathways_per_provider(load_sources(spark, location))


def approx_people_by_language(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct people per month and preferred language."""
    return tiles.approx_people_by_language(load_sources(spark, location))


def approx_top_treatment_languages(spark: SparkSession, location: str) -> DataFrame:
    """Most frequent treatment languages of attended appointments per month."""
    return tiles.approx_top_treatment_languages(load_sources(spark, location))


# Streams -------------------------------------------------------------------------------------

def _stream_state(spark: SparkSession, job: str, location: str) -> str:
    return refresh.reports_root(spark, job, location)


def stream_latest_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Live control table: per provider and period, the delivery received last."""
    return streams.stream_latest_delivery(
        spark, location, _stream_state(spark, "stream_latest_delivery", location))


def stream_contact_dedupe(spark: SparkSession, location: str) -> DataFrame:
    """Appointment rows ingested as a stream, each appointment of a delivery written once."""
    return streams.stream_contact_dedupe(
        spark, location, _stream_state(spark, "stream_contact_dedupe", location))


def stream_interpreter_counts(spark: SparkSession, location: str) -> DataFrame:
    """Running attended treatment appointment counts per month and interpreter code."""
    return streams.stream_interpreter_counts(
        spark, location, _stream_state(spark, "stream_interpreter_counts", location))


def stream_first_treatment_contact(spark: SparkSession, location: str) -> DataFrame:
    """Per pathway, the earliest attended treatment appointment seen in the stream."""
    return streams.stream_first_treatment_contact(
        spark, location, _stream_state(spark, "stream_first_treatment_contact", location))


def stream_referral_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Referral rows upserted from a stream into one row per pathway."""
    return streams.stream_referral_upsert(
        spark, location, _stream_state(spark, "stream_referral_upsert", location))


def stream_weekly_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Attended appointments per week and treatment language, late rows included."""
    return streams.stream_weekly_appointments(
        spark, location, _stream_state(spark, "stream_weekly_appointments", location))


def stream_delivery_lag(spark: SparkSession, location: str) -> DataFrame:
    """Per provider: deliveries, resubmissions and lag after the period ends."""
    return streams.stream_delivery_lag(
        spark, location, _stream_state(spark, "stream_delivery_lag", location))


def latest_referrals(spark: SparkSession, location: str) -> DataFrame:
    """Current usable referral state per pathway and delivery, flags normalised."""
    return latest_referrals_of(load_sources(spark, location))
