"""Pathway and person state across monthly deliveries: latest state, change history, caseload.

Latest-row selection is an aggregate (``max`` of a struct ordered by period and delivery), so
it combines map-side and merges incrementally: a stored state table and a new month of rows
give the same result as recomputing from all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.operators.window import ReportWindow
from tolk.plans.base import current_contacts, current_referrals, referral_people, with_preferred_name
from tolk.plans.sql_views import IN_WINDOW, VIEWS
from tolk.sources.tables import FLAG_COLUMNS, Sources

STATE_COLUMNS = ["record_number", "referral_date", "first_session_date", "discharge_date",
                 "end_code", "treatment_contacts", *FLAG_COLUMNS]

LATEST_STATE_COLUMNS = ["pathway_id", "last_month", "first_month", "months_delivered",
                        *STATE_COLUMNS]


def pathway_month_states(src: Sources) -> DataFrame:
    """Per current referral row: pathway, period month, delivery and normalised state."""
    rows = current_referrals(src, usable=False).dropDuplicates(["pathway_id", "audit_id"])
    return rows.select("pathway_id", "period_start", "audit_id", "month", *STATE_COLUMNS)


def state_table(month_states: DataFrame) -> DataFrame:
    """Fold month states into one row per pathway: latest state plus the set of months."""
    best = F.max(F.struct("period_start", "audit_id", *STATE_COLUMNS))
    agg = month_states.groupBy("pathway_id").agg(
        best.alias("s"), F.array_sort(F.collect_set("month")).alias("months"))
    return agg.select("pathway_id", F.col("s.period_start").alias("period_start"),
                      F.col("s.audit_id").alias("audit_id"), "months",
                      *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def upsert_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new month states into a stored state table by pathway_id.

    A newer period (or, within a period, a larger audit id) replaces the stored row; an older
    one never does; reapplying a month already merged changes nothing.
    """
    incoming_states = state_table(incoming)
    both = stored.select(*incoming_states.columns).unionByName(incoming_states)
    best = F.max(F.struct("period_start", "audit_id", *STATE_COLUMNS))
    agg = both.groupBy("pathway_id").agg(
        best.alias("s"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("months"))))
        .alias("months"))
    return agg.select("pathway_id", F.col("s.period_start").alias("period_start"),
                      F.col("s.audit_id").alias("audit_id"), "months",
                      *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def latest_state_view(states: DataFrame) -> DataFrame:
    """The published shape of a state table."""
    return states.select("pathway_id", D.month_bucket("period_start").alias("last_month"),
                         F.element_at("months", 1).alias("first_month"),
                         F.size("months").cast("long").alias("months_delivered"), *STATE_COLUMNS)


def pathway_latest_state(src: Sources) -> DataFrame:
    """One row per pathway: its state in the latest current delivery, with month span."""
    return latest_state_view(state_table(pathway_month_states(src)))


def pathway_state_history(src: Sources) -> DataFrame:
    """Versions of each pathway's discharge state, one row per run of equal states."""
    rows = current_referrals(src, usable=False).dropDuplicates(["pathway_id", "audit_id"])
    per_period = rows.groupBy("pathway_id", "period_start").agg(
        F.max(F.struct("audit_id", "discharge_date", "end_code", "completed")).alias("s"))
    states = per_period.select("pathway_id", "period_start",
                               F.struct(F.col("s.discharge_date").alias("discharge_date"),
                                        F.col("s.end_code").alias("end_code"),
                                        F.col("s.completed").alias("completed")).alias("state"))
    w = Window.partitionBy("pathway_id").orderBy("period_start")
    changes = (states.withColumn("prev", F.lag("state").over(w))
               .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("state"))))
    return (changes.withColumn("next_start", F.lead("period_start").over(w))
            .select("pathway_id", D.month_bucket("period_start").alias("valid_from"),
                    F.add_months(D.month_bucket("next_start"), -1).alias("valid_to"),
                    "state.discharge_date", "state.end_code", "state.completed"))


def _current_people(src: Sources) -> DataFrame:
    people = src.person.join(src.current, ["submission_id", "audit_id"])
    code = C.language_code("preferred_code")
    return people.withColumn("code", F.when(code != "", code))


def person_latest_language(src: Sources) -> DataFrame:
    """Each person's preferred language in their most recent current delivery."""
    people = _current_people(src)
    best = people.groupBy("person_id").agg(
        F.max(F.struct("period_start", "audit_id", "record_number", "code")).alias("b"))
    rows = best.select("person_id", D.month_bucket("b.period_start").alias("last_month"),
                       F.col("b.code").alias("preferred_code"))
    names = src.languages_lookup.select(F.col("language_code").alias("preferred_code"),
                                        "language_name")
    return rows.join(names, "preferred_code", "left").select(
        "person_id", "last_month", "preferred_code", "language_name")


def preferred_language_changes(src: Sources) -> DataFrame:
    """People whose preferred code changed between months, with the month of the change."""
    people = _current_people(src)
    monthly = people.groupBy("person_id", "month").agg(
        F.max(F.col("code").isNull().cast("int")).alias("has_null"), F.min("code").alias("lo"))
    monthly = monthly.select("person_id", "month",
                             F.when(F.col("has_null") == 0, F.col("lo")).alias("code"))
    w = Window.partitionBy("person_id").orderBy("month")
    rows = (monthly.withColumn("from_code", F.lag("code").over(w))
            .withColumn("first", F.row_number().over(w) == 1))
    return (rows.where(~F.col("first") & ~F.col("from_code").eqNullSafe(F.col("code")))
            .select("person_id", "month", "from_code", F.col("code").alias("to_code")))


def pathway_appointment_summary(src: Sources) -> DataFrame:
    """Per current pathway and delivery: appointment counts by kind, first and last dates."""
    c = current_contacts(src).dropDuplicates(["contact_id", "audit_id"])
    attended = C.is_attended("attendance_code")
    return c.groupBy("pathway_id", "audit_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(attended, 1)).alias("attended"),
        F.count(F.when(F.col("attendance_code").isNotNull() & ~attended, 1))
        .alias("did_not_attend"),
        F.count(F.when(C.attended_treatment(), 1)).alias("treatment"),
        F.min("contact_date").alias("first_date"), F.max("contact_date").alias("last_date"))


def open_caseload_by_language(src: Sources, window: ReportWindow) -> DataFrame:
    """Usable pathways open at period end per month and language, and those still waiting."""
    rows = with_preferred_name(referral_people(src, window), src, "inner")
    open_ = F.col("discharge_date").isNull() | (F.col("discharge_date") > F.col("period_end"))
    waiting = (F.col("first_session_date").isNull()
               | (F.col("first_session_date") > F.col("period_end")))
    rows = rows.where(open_).select("month", "preferred_lang", "pathway_id",
                                    waiting.alias("waiting")).distinct()
    return rows.groupBy("month", "preferred_lang").agg(
        F.count_distinct("pathway_id").alias("open_pathways"),
        F.count_distinct(F.when(F.col("waiting"), F.col("pathway_id"))).alias("waiting"))


def provider_language_mix(src: Sources, window: ReportWindow) -> DataFrame:
    """Referred pathways per provider and window month by preferred language group."""
    rows = with_preferred_name(referral_people(src, window), src, "left")
    rows = rows.where(D.in_period("referral_date")).select(
        "org_code", "month", "pathway_id", "preferred_code", "preferred_lang")
    non_english = F.col("preferred_code").isNotNull() & (F.col("preferred_code") != C.ENGLISH)
    unknown = F.col("preferred_lang").isNull()
    return rows.groupBy("org_code", "month").agg(
        F.count_distinct("pathway_id").alias("referrals"),
        F.count_distinct(F.when(non_english, F.col("pathway_id"))).alias("non_english"),
        F.count_distinct(F.when(unknown, F.col("pathway_id"))).alias("unknown_code"),
        F.count_distinct("preferred_lang").alias("languages_seen"))


# Reference SQL -------------------------------------------------------------------------------

_RAW_REF_SQL = VIEWS + """
, rr AS (
  SELECT DISTINCT ON (r.pathway_id, r.audit_id) r.pathway_id, r.audit_id, r.submission_id,
         r.record_number, c.period_start, c.period_end, c.month, r.referral_date,
         r.first_session_date, r.discharge_date, rtrim(r.end_code) AS end_code,
         r.treatment_contacts,
         CASE WHEN lower(trim(r.use_pathway)) IN ('true', '1') THEN true
              WHEN lower(trim(r.use_pathway)) IN ('false', '0') THEN false END AS use_pathway,
         CASE WHEN lower(trim(r.completed)) IN ('true', '1') THEN true
              WHEN lower(trim(r.completed)) IN ('false', '0') THEN false END AS completed,
         CASE WHEN lower(trim(r.recovered)) IN ('true', '1') THEN true
              WHEN lower(trim(r.recovered)) IN ('false', '0') THEN false END AS recovered,
         CASE WHEN lower(trim(r.improved)) IN ('true', '1') THEN true
              WHEN lower(trim(r.improved)) IN ('false', '0') THEN false END AS improved,
         CASE WHEN lower(trim(r.not_caseness)) IN ('true', '1') THEN true
              WHEN lower(trim(r.not_caseness)) IN ('false', '0') THEN false END AS not_caseness
  FROM referral r JOIN cur c USING (submission_id, audit_id)
)
"""

# Reference SQL: current usable referral rows, one per pathway and delivery.
LATEST_REFERRALS_SQL = _RAW_REF_SQL + """
SELECT pathway_id, audit_id, submission_id, record_number, period_start, period_end,
       referral_date, first_session_date, discharge_date, end_code, treatment_contacts,
       completed, recovered, improved, not_caseness
FROM rr WHERE use_pathway
"""

# Reference SQL: the latest current state of every pathway.
PATHWAY_LATEST_STATE_SQL = _RAW_REF_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pathway_id ORDER BY period_start DESC, audit_id DESC) AS rk,
         min(month) OVER (PARTITION BY pathway_id) AS first_month,
         count(DISTINCT month) OVER (PARTITION BY pathway_id) AS months_delivered
  FROM rr
)
SELECT pathway_id, month AS last_month, first_month, months_delivered, record_number,
       referral_date, first_session_date, discharge_date, end_code, treatment_contacts,
       use_pathway, completed, recovered, improved, not_caseness
FROM ranked WHERE rk = 1
"""

# Reference SQL: versions of each pathway's discharge state.
PATHWAY_STATE_HISTORY_SQL = _RAW_REF_SQL + """
, by_period AS (
  SELECT DISTINCT ON (pathway_id, period_start) pathway_id, period_start, month,
         discharge_date, end_code, completed
  FROM rr ORDER BY pathway_id, period_start, audit_id DESC
), lagged AS (
  SELECT *, lag(discharge_date) OVER w AS pd, lag(end_code) OVER w AS pe,
         lag(completed) OVER w AS pc, row_number() OVER w AS rn
  FROM by_period WINDOW w AS (PARTITION BY pathway_id ORDER BY period_start)
), changes AS (
  SELECT * FROM lagged
  WHERE rn = 1 OR pd IS DISTINCT FROM discharge_date OR pe IS DISTINCT FROM end_code
     OR pc IS DISTINCT FROM completed
)
SELECT pathway_id, month AS valid_from,
       CAST(lead(month) OVER (PARTITION BY pathway_id ORDER BY period_start) - INTERVAL 1 MONTH
            AS DATE) AS valid_to,
       discharge_date, end_code, completed
FROM changes
"""

_PEOPLE_SQL = VIEWS + """
, pp AS (
  SELECT p.person_id, p.record_number, p.audit_id, c.period_start, c.month,
         CASE WHEN lower(rtrim(p.preferred_code)) = '' THEN NULL
              ELSE lower(rtrim(p.preferred_code)) END AS code
  FROM person p JOIN cur c USING (submission_id, audit_id)
)
"""

# Reference SQL: each person's latest preferred language.
PERSON_LATEST_LANGUAGE_SQL = _PEOPLE_SQL + """
, best AS (
  SELECT DISTINCT ON (person_id) * FROM pp
  ORDER BY person_id, period_start DESC, audit_id DESC, record_number DESC
)
SELECT b.person_id, b.month AS last_month, b.code AS preferred_code, l.language_name
FROM best b LEFT JOIN lang l ON l.language_code = b.code
"""

# Reference SQL: month-to-month changes of preferred language code.
PREFERRED_LANGUAGE_CHANGES_SQL = _PEOPLE_SQL + """
, m AS (
  SELECT DISTINCT ON (person_id, month) person_id, month, code FROM pp
  ORDER BY person_id, month, code NULLS FIRST
), l AS (
  SELECT *, lag(code) OVER w AS from_code, row_number() OVER w AS rn
  FROM m WINDOW w AS (PARTITION BY person_id ORDER BY month)
)
SELECT person_id, month, from_code, code AS to_code
FROM l WHERE rn > 1 AND from_code IS DISTINCT FROM code
"""

# Reference SQL: appointment summary per current pathway and delivery.
PATHWAY_APPOINTMENT_SUMMARY_SQL = VIEWS + """
, k AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM con)
SELECT pathway_id, audit_id, count(*) AS appointments,
       count(CASE WHEN attendance_code IN ('5', '05', '6', '06') THEN 1 END) AS attended,
       count(CASE WHEN attendance_code IS NOT NULL
                   AND attendance_code NOT IN ('5', '05', '6', '06') THEN 1 END) AS did_not_attend,
       count(CASE WHEN att_treat THEN 1 END) AS treatment,
       min(contact_date) AS first_date, max(contact_date) AS last_date
FROM k GROUP BY pathway_id, audit_id
"""

# Reference SQL: open and waiting pathways per month and language, every month.
OPEN_CASELOAD_BY_LANGUAGE_SQL = VIEWS + """
SELECT r.month, l.language_name AS preferred_lang,
       count(DISTINCT r.pathway_id) AS open_pathways,
       count(DISTINCT CASE WHEN r.first_session_date IS NULL
                            OR r.first_session_date > r.period_end THEN r.pathway_id END) AS waiting
FROM ref r JOIN per p USING (record_number) JOIN lang l ON l.language_code = p.preferred_code
WHERE r.use_pathway AND (r.discharge_date IS NULL OR r.discharge_date > r.period_end)
GROUP BY ALL
"""

# Reference SQL: referred pathways per provider and window month by language group.
PROVIDER_LANGUAGE_MIX_SQL = VIEWS + f"""
SELECT r.org_code, r.month, count(DISTINCT r.pathway_id) AS referrals,
       count(DISTINCT CASE WHEN p.preferred_code <> 'en' THEN r.pathway_id END) AS non_english,
       count(DISTINCT CASE WHEN l.language_name IS NULL THEN r.pathway_id END) AS unknown_code,
       count(DISTINCT l.language_name) AS languages_seen
FROM ref r JOIN per p USING (record_number) LEFT JOIN lang l ON l.language_code = p.preferred_code
WHERE r.use_pathway AND r.period_start {IN_WINDOW}
  AND r.referral_date BETWEEN r.period_start AND r.period_end
GROUP BY ALL
"""
