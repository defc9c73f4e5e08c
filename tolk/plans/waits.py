"""Waits from referral to the first and second attended treatment appointment.

Appointments are numbered over the whole history of a pathway before any date filter, per
language cohort; only then are the first and second kept when they fall in their delivery's
period and the period is in the window. Same-day appointments are ordered by contact id,
then period start, then referral date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.operators.ranking import nth_event
from tolk.operators.window import ReportWindow
from tolk.operators.aggregates import mean_wait
from tolk.plans.base import (attended_treatment_contacts, current_referrals, referral_treatment_contacts,
                             with_level, with_preferred_name)
from tolk.plans.sql_views import ALL_MONTHS, IN_WINDOW, VIEWS
from tolk.sources.tables import Sources

BASE_COLUMNS = ["pathway_id", "contact_id", "referral_date", "contact_date", "period_start",
                "period_end"]

# Appointment order within a pathway: date (null first), then contact id, period start,
# referral date and period end, all ascending with nulls first.
NUMBER_ORDER = ["contact_date", "contact_id", "period_start", "referral_date", "period_end"]

WAIT_BANDS = [("negative", None, 0), ("0-6", 0, 7), ("7-27", 7, 28), ("28-41", 28, 42),
              ("42-89", 42, 90), ("90+", 90, None)]


def window_pathways(src: Sources, window: ReportWindow | None) -> DataFrame | None:
    """Pathways with a current usable referral row in a bounded window (None: all pathways).

    Only these can have a first or second appointment reported in the window, and each keeps its
    whole history, so restricting to them changes no result.
    """
    if window is None or window.everything:
        return None
    return current_referrals(src, window).select("pathway_id")


def treatment_contact_rows(src: Sources, group: str = "cohort", by: Sequence[str] = (),
                           pathways: DataFrame | None = None) -> DataFrame:
    """Attended treatment appointments of current usable pathways, all history, repeats included.

    ``group`` is ``'cohort'`` ('en' or 'other' preferred code; null codes dropped) or
    ``'preferred_lang'`` (language name; unresolved codes dropped). ``by`` adds columns of the
    joined rows (org_code, interpreter_code).
    """
    rows = referral_treatment_contacts(src, pathways=pathways)
    if group == "cohort":
        rows = rows.withColumn("cohort", C.cohort("preferred_code"))
    else:
        rows = with_preferred_name(rows, src, how="inner")
    return rows.where(F.col(group).isNotNull()).select(group, *BASE_COLUMNS, *by)


def treatment_contact_base(src: Sources, group: str = "cohort", by: Sequence[str] = (),
                           pathways: DataFrame | None = None) -> DataFrame:
    """The distinct ``treatment_contact_rows``."""
    return treatment_contact_rows(src, group, by, pathways).distinct()


def numbered_contacts(src: Sources, group: str = "cohort", by: Sequence[str] = (),
                      n: int = 2, window: ReportWindow | None = None) -> DataFrame:
    """The first n appointments per group and pathway, with wait_days since referral.

    Numbering always covers a pathway's whole history; with a bounded ``window`` only the
    pathways that can be reported in it are numbered.
    """
    rows = treatment_contact_rows(src, group, by, window_pathways(src, window))
    order = [F.col(c).asc_nulls_first() for c in [*NUMBER_ORDER, *by]]
    # The order covers all columns, so repeats share a number and are dropped where the window put them.
    ranked = nth_event(rows, [group, "pathway_id"], order, n, repeats=True).distinct()
    return ranked.withColumn("wait_days", D.wait_days("referral_date", "contact_date"))


def nth_treatment_contacts(src: Sources) -> DataFrame:
    """First and second attended treatment appointment per cohort and pathway."""
    return numbered_contacts(src).select(
        "cohort", "pathway_id", "n", "contact_id", "contact_date", "referral_date",
        "period_start", "wait_days")


def _reportable(df: DataFrame, window: ReportWindow) -> DataFrame:
    """Numbered appointments dated in their own period, with the period in the window."""
    return (df.where(D.in_period("contact_date") & window.contains("period_start"))
            .withColumn("month", D.month_bucket("period_start")))


def average_waits(src: Sources, window: ReportWindow, by: Sequence[str] = ()) -> DataFrame:
    """Rounded mean waits to first and second appointment, English against other languages.

    A run that has numbered the appointments of all pathways already lets every window use them.
    """
    numbered = None if by else src.shared("numbered_contacts")
    if numbered is None:
        numbered = numbered_contacts(src, by=by, window=window)
    return mean_waits(numbered, window, by)


def mean_waits(numbered: DataFrame, window: ReportWindow, by: Sequence[str] = ()) -> DataFrame:
    """The average waits report from the pathways' numbered appointments.

    One aggregate computes the four series; a month (per ``by`` keys) appears only when it has
    English first appointments. The second-wait columns are the second mean minus the first,
    each rounded first.
    """
    rows = _reportable(numbered, window)

    def series(cohort: str, n: int):
        return F.when((F.col("cohort") == cohort) & (F.col("n") == n), F.col("wait_days"))

    agg = rows.groupBy(*by, "month").agg(
        mean_wait(series("other", 1)).alias("fo"), mean_wait(series("other", 2)).alias("so"),
        mean_wait(series("en", 1)).alias("fe"), mean_wait(series("en", 2)).alias("se"),
        F.count(F.when((F.col("cohort") == "en") & (F.col("n") == 1), 1)).alias("fe_n"))
    level = [] if by else [with_level(agg)]
    return (agg.where(F.col("fe_n") > 0)
            .select(*by, "month", *level,
                    F.col("fo").alias("avg_wait_to_first_not_eng"),
                    D.wait_gap("so", "fo").alias("avg_wait_to_second_not_eng"),
                    F.col("fe").alias("avg_wait_to_first_eng"),
                    D.wait_gap("se", "fe").alias("avg_wait_to_second_eng")))


def waits_by_language(src: Sources, window: ReportWindow) -> DataFrame:
    """Counts and unrounded mean waits of first and second appointments per language name."""
    rows = _reportable(numbered_contacts(src, group="preferred_lang", window=window), window)
    first, second = F.col("n") == 1, F.col("n") == 2
    return rows.groupBy("month", "preferred_lang").agg(
        F.count(F.when(first, 1)).alias("first_contacts"),
        F.avg(F.when(first, F.col("wait_days"))).alias("avg_wait_to_first"),
        F.count(F.when(second, 1)).alias("second_contacts"),
        F.avg(F.when(second, F.col("wait_days"))).alias("avg_wait_to_second"))


def waits_by_interpreter_use(src: Sources, window: ReportWindow) -> DataFrame:
    """Other-language cohort: first-appointment count and mean wait by its interpreter code."""
    rows = _reportable(numbered_contacts(src, by=["interpreter_code"], n=1, window=window),
                       window)
    return (rows.where(F.col("cohort") == "other")
            .groupBy("month", "interpreter_code")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.avg("wait_days").alias("avg_wait")))


def time_to_treatment_curve(src: Sources) -> DataFrame:
    """Share of people still waiting by days since referral, per cohort, with those never treated.

    A pathway counts once, by its latest current referral row: until its first treatment appointment
    on or after the referral, else until its discharge or the end of its last period. The share is
    the product over the days so far of the shares not treated (the Kaplan-Meier estimate). Windows
    run over one row per cohort and day.
    """
    latest = (current_referrals(src).groupBy("pathway_id")
              .agg(F.max_by(F.struct("record_number", "referral_date", "discharge_date", "period_end"),
                            F.struct("period_start", "audit_id")).alias("r")).select("pathway_id", "r.*"))
    days = attended_treatment_contacts(src).select("pathway_id", "contact_date").distinct()
    treated = (days.join(latest.select("pathway_id", "referral_date"), "pathway_id")
               .where("contact_date >= referral_date").groupBy("pathway_id").agg(F.min("contact_date").alias("treated_on")))
    people = src.person_n.dropDuplicates(["record_number"]).select("record_number", C.cohort("preferred_code").alias("cohort"))
    until = F.coalesce("treated_on", "discharge_date", "period_end")
    per_day = (latest.join(treated, "pathway_id", "left").join(people, "record_number")
               .select("cohort", "treated_on", D.wait_days("referral_date", until).alias("day"))
               .where("cohort IS NOT NULL AND day >= 0")
               .groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("n"), F.count("treated_on").alias("treated")))
    by_day = Window.partitionBy("cohort").orderBy("day")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    waiting = F.product(1 - F.col("treated") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_day.withColumn("at_risk", at_risk).where("treated > 0")
            .select("cohort", "day", "at_risk", "treated", waiting.alias("still_waiting")))


def wait_band(wait: str = "wait_days"):
    """Fixed bands of a wait in days; null waits are 'unknown'."""
    w = F.col(wait)
    expr = None
    for label, lo, hi in WAIT_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (w >= lo)
        if hi is not None:
            cond = cond & (w < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("unknown"))


def first_wait_distribution(src: Sources, window: ReportWindow) -> DataFrame:
    """First appointments per month, cohort and wait band."""
    rows = _reportable(numbered_contacts(src, n=1, window=window), window)
    return (rows.groupBy("month", "cohort", wait_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("appointments")))


def approx_wait_quantiles(src: Sources, window: ReportWindow,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the wait to first appointment.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries map-side; with ``accuracy`` 10000 the rank error is at most 1/10000 of the group.
    """
    rows = (_reportable(numbered_contacts(src, n=1, window=window), window)
            .where(F.col("wait_days").isNotNull()))
    return rows.groupBy("month", "cohort").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.percentile_approx("wait_days", 0.5, accuracy).cast("int").alias("p50_wait"),
        F.percentile_approx("wait_days", 0.9, accuracy).cast("int").alias("p90_wait"))


def _numbered_sql(group: str = "cohort", by: tuple[str, str] | None = None) -> str:
    """Distinct treatment appointments numbered per group and pathway (group: cohort or name).

    ``by`` is an extra (expression, name) pair added to the distinct set and the order.
    """
    extra_select = f", {by[0]} AS {by[1]}" if by else ""
    extra_order = f", {by[1]} NULLS FIRST" if by else ""
    if group == "cohort":
        select = "CASE WHEN p.preferred_code = 'en' THEN 'en' ELSE 'other' END AS cohort"
        join, where = "", "p.preferred_code IS NOT NULL"
    else:
        select = "l.language_name AS preferred_lang"
        join, where = "JOIN lang l ON l.language_code = p.preferred_code", "TRUE"
    return VIEWS + f"""
, base AS (
  SELECT DISTINCT {select}, r.pathway_id, k.contact_id, r.referral_date, k.contact_date,
         r.period_start, r.period_end {extra_select}
  FROM ref r JOIN per p USING (record_number)
  JOIN con k ON k.pathway_id = r.pathway_id AND k.audit_id = r.audit_id
  {join}
  WHERE r.use_pathway AND k.att_treat AND {where}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {group}, pathway_id
            ORDER BY contact_date NULLS FIRST, contact_id NULLS FIRST, period_start NULLS FIRST,
                     referral_date NULLS FIRST, period_end NULLS FIRST {extra_order}) AS n,
         datediff('day', referral_date, contact_date) AS wait_days,
         CAST(date_trunc('month', period_start) AS DATE) AS month
  FROM base
)
"""


def _kept(period: str, n: int = 2) -> str:
    return (f"n <= {n} AND contact_date BETWEEN period_start AND period_end "
            f"AND period_start {period}")


def _average_waits_sql(period: str, by: tuple[str, str] | None = None) -> str:
    keys = f"{by[1]}, month" if by else "month"
    level = "" if by else "'National' AS level,"
    return _numbered_sql(by=by) + f"""
, m AS (
  SELECT {keys},
    round(avg(CASE WHEN cohort = 'other' AND n = 1 THEN wait_days END)) AS fo,
    round(avg(CASE WHEN cohort = 'other' AND n = 2 THEN wait_days END)) AS so,
    round(avg(CASE WHEN cohort = 'en' AND n = 1 THEN wait_days END)) AS fe,
    round(avg(CASE WHEN cohort = 'en' AND n = 2 THEN wait_days END)) AS se,
    count(CASE WHEN cohort = 'en' AND n = 1 THEN 1 END) AS fe_n
  FROM numbered WHERE {_kept(period)} GROUP BY {keys}
)
SELECT {keys}, {level} CAST(fo AS DOUBLE) AS avg_wait_to_first_not_eng,
       CAST(so - fo AS DOUBLE) AS avg_wait_to_second_not_eng,
       CAST(fe AS DOUBLE) AS avg_wait_to_first_eng, CAST(se - fe AS DOUBLE) AS avg_wait_to_second_eng
FROM m WHERE fe_n > 0
"""


# Reference SQL: distinct attended treatment appointments by cohort, all history.
TREATMENT_CONTACT_BASE_SQL = _numbered_sql() + """
SELECT cohort, pathway_id, contact_id, referral_date, contact_date, period_start, period_end
FROM base
"""

# Reference SQL: first and second appointments per cohort and pathway.
NTH_TREATMENT_CONTACTS_SQL = _numbered_sql() + """
SELECT cohort, pathway_id, CAST(n AS INT) AS n, contact_id, contact_date, referral_date,
       period_start, CAST(wait_days AS INT) AS wait_days
FROM numbered WHERE n <= 2
"""

# Reference SQL: the average waits report of the default window.
AVERAGE_WAITS_SQL = _average_waits_sql(IN_WINDOW)

# Reference SQL: the average waits report of every month.
AVERAGE_WAITS_HISTORY_SQL = _average_waits_sql(ALL_MONTHS)

# Reference SQL: the average waits report per provider of the default window.
AVERAGE_WAITS_BY_PROVIDER_SQL = _average_waits_sql(IN_WINDOW, by=("r.org_code", "org_code"))

# Reference SQL: first and second appointment waits per language name, default window.
WAITS_BY_LANGUAGE_SQL = _numbered_sql("preferred_lang") + f"""
SELECT month, preferred_lang, count(CASE WHEN n = 1 THEN 1 END) AS first_contacts,
       avg(CASE WHEN n = 1 THEN wait_days END) AS avg_wait_to_first,
       count(CASE WHEN n = 2 THEN 1 END) AS second_contacts,
       avg(CASE WHEN n = 2 THEN wait_days END) AS avg_wait_to_second
FROM numbered WHERE {_kept(IN_WINDOW)} GROUP BY month, preferred_lang
"""

# Reference SQL: first-appointment waits of the other cohort by interpreter code, default window.
WAITS_BY_INTERPRETER_USE_SQL = _numbered_sql(by=("k.interpreter_code", "interpreter_code")) + f"""
SELECT month, interpreter_code, count(*) AS appointments, avg(wait_days) AS avg_wait
FROM numbered WHERE {_kept(IN_WINDOW, 1)} AND cohort = 'other' GROUP BY month, interpreter_code
"""

# Reference SQL: first appointments per month, cohort and wait band, all history.
FIRST_WAIT_DISTRIBUTION_SQL = _numbered_sql() + f"""
SELECT month, cohort,
       CASE WHEN wait_days IS NULL THEN 'unknown' WHEN wait_days < 0 THEN 'negative'
            WHEN wait_days < 7 THEN '0-6' WHEN wait_days < 28 THEN '7-27'
            WHEN wait_days < 42 THEN '28-41' WHEN wait_days < 90 THEN '42-89' ELSE '90+' END AS band,
       count(*) AS appointments
FROM numbered WHERE {_kept(ALL_MONTHS, 1)} GROUP BY ALL
"""

# Reference SQL: share still waiting for treatment by days since referral, per cohort.
TIME_TO_TREATMENT_CURVE_SQL = VIEWS + """
, r AS (SELECT DISTINCT ON (pathway_id) * FROM ref WHERE use_pathway
        ORDER BY pathway_id, period_start DESC, audit_id DESC),
t AS (SELECT r.pathway_id, min(k.contact_date) AS d FROM r JOIN con k ON k.pathway_id = r.pathway_id
      WHERE k.att_treat AND k.contact_date >= r.referral_date GROUP BY r.pathway_id),
o AS (
  SELECT CASE WHEN p.preferred_code = 'en' THEN 'en' ELSE 'other' END AS cohort, t.d IS NOT NULL AS seen,
         CAST(datediff('day', r.referral_date, coalesce(t.d, r.discharge_date, r.period_end)) AS INT) AS day
  FROM r LEFT JOIN t ON t.pathway_id = r.pathway_id
  JOIN (SELECT DISTINCT record_number, preferred_code FROM per) p ON p.record_number = r.record_number
  WHERE p.preferred_code IS NOT NULL
), c AS (
  SELECT a.cohort, a.day, (SELECT count(*) FROM o WHERE o.cohort = a.cohort AND o.day >= a.day) AS at_risk,
         count(*) AS treated
  FROM o a WHERE a.seen AND a.day >= 0 GROUP BY a.cohort, a.day
)
SELECT cohort, day, at_risk, treated,
       product(1 - treated / at_risk) OVER (PARTITION BY cohort ORDER BY day) AS still_waiting
FROM c
"""
