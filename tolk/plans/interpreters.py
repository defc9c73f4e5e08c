"""Interpreter presence at treatment appointments not held in the preferred language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.functions.ratios import safe_ratio
from tolk.operators.aggregates import by_level
from tolk.operators.window import ReportWindow
from tolk.plans.base import (referral_treatment_contacts, with_level, with_preferred_name,
                             with_treatment_name)
from tolk.plans.sql_views import ALL_MONTHS, IN_WINDOW, INTERPRETER_LABEL_SQL, VIEWS
from tolk.sources.tables import Sources

KEY = ["month", "pathway_id", "contact_id", "contact_date", "interpreter_code"]


def mismatched_contacts(src: Sources, window: ReportWindow) -> DataFrame:
    """Attended treatment appointments dated in period whose language codes both exist and differ.

    Current usable referrals of the window, their person row, and their appointments in the
    same delivery.
    """
    rows = referral_treatment_contacts(src, window)
    return rows.where(D.in_period("contact_date")
                      & C.language_mismatch("preferred_code", "treatment_code"))


def interpreter_contact_rows(src: Sources, window: ReportWindow) -> DataFrame:
    """One row per distinct mismatched appointment, with both language names and the label."""
    rows = with_treatment_name(with_preferred_name(mismatched_contacts(src, window), src), src)
    return (rows.select("month", "pathway_id", "contact_id", "contact_date", "preferred_lang",
                        "treatment_lang", "interpreter_code").distinct()
            .withColumn("label", C.interpreter_label("interpreter_code")))


def interpreter_presence(src: Sources, window: ReportWindow, by: Sequence[str] = (),
                         contacts: DataFrame | None = None) -> DataFrame:
    """Mismatched appointments per month (and ``by`` keys) and interpreter label (codes 1-5).

    ``contacts`` gives the window's mismatched appointments if they are known.
    """
    if contacts is None:
        contacts = mismatched_contacts(src, window)
    rows = (contacts.select(*by, *KEY).distinct()
            .where(C.reportable("interpreter_code", C.REPORTED_INTERPRETER_CODES)))
    counts = (rows.groupBy(*by, "month",
                           C.interpreter_label("interpreter_code").alias("variable"))
              .agg(F.count(F.lit(1)).alias("count")))
    level = [] if by else [with_level(counts)]
    return counts.select(*by, "month", *level, "variable", "count")


def interpreter_presence_by_level(src: Sources, window: ReportWindow) -> DataFrame:
    """The interpreter presence report for the whole country and every provider at once."""
    rows = (mismatched_contacts(src, window).select("org_code", *KEY).distinct()
            .where(C.reportable("interpreter_code", C.REPORTED_INTERPRETER_CODES))
            .withColumn("variable", C.interpreter_label("interpreter_code")))
    # Two providers may hold the same appointment, which counts once for the country.
    appointment = F.struct("pathway_id", "contact_id", "contact_date", "interpreter_code")
    return by_level(rows, ["month", "variable"], F.count_distinct(appointment).alias("count")).select("month", "level", "variable", "count")


def interpreter_presence_by_language(src: Sources, window: ReportWindow) -> DataFrame:
    """Mismatched appointments per month, preferred language name and interpreter label."""
    rows = with_preferred_name(mismatched_contacts(src, window), src)
    rows = (rows.select(*KEY, "preferred_lang").distinct()
            .where(C.reportable("interpreter_code", C.REPORTED_INTERPRETER_CODES)))
    return (rows.groupBy("month", "preferred_lang",
                         C.interpreter_label("interpreter_code").alias("variable"))
            .agg(F.count(F.lit(1)).alias("count")))


def interpreter_coverage_trend(src: Sources, window: ReportWindow) -> DataFrame:
    """Monthly share of mismatched appointments where an interpreter (codes 1-3) was present."""
    rows = mismatched_contacts(src, window).select(*KEY).distinct()
    agg = rows.groupBy("month").agg(
        F.count(F.when(F.col("interpreter_code").isin(C.REPORTED_INTERPRETER_CODES), 1))
        .alias("mismatched"),
        F.count(F.when(F.col("interpreter_code").isin(C.INTERPRETER_PRESENT_CODES), 1))
        .alias("interpreted"))
    return agg.select("month", "mismatched", "interpreted",
                      safe_ratio("interpreted", "mismatched").alias("coverage"))


def _mismatched_sql(period: str, by: str = "") -> str:
    extra = f"r.{by}," if by else ""
    return VIEWS + f"""
, mm AS (
  SELECT {extra} r.month, r.pathway_id, k.contact_id, k.contact_date, k.interpreter_code,
         p.preferred_code, k.treatment_code
  FROM ref r JOIN per p USING (record_number)
  JOIN con k ON k.pathway_id = r.pathway_id AND k.audit_id = r.audit_id
  WHERE r.use_pathway AND k.att_treat AND r.period_start {period}
    AND k.contact_date BETWEEN r.period_start AND r.period_end
    AND p.preferred_code <> k.treatment_code
), rows AS (
  SELECT DISTINCT {by + "," if by else ""} month, pathway_id, contact_id, contact_date,
         interpreter_code FROM mm
)
"""


def _presence_sql(period: str) -> str:
    return _mismatched_sql(period) + f"""
SELECT month, 'National' AS level, {INTERPRETER_LABEL_SQL.format(c="interpreter_code")} AS variable,
       count(*) AS count
FROM rows WHERE interpreter_code IN ('1', '2', '3', '4', '5')
GROUP BY ALL
"""


# Reference SQL: the interpreter presence report of the default window.
INTERPRETER_PRESENCE_SQL = _presence_sql(IN_WINDOW)

# Reference SQL: the interpreter presence report of every month.
INTERPRETER_PRESENCE_HISTORY_SQL = _presence_sql(ALL_MONTHS)

# Reference SQL: interpreter presence per provider, default window.
INTERPRETER_PRESENCE_BY_PROVIDER_SQL = _mismatched_sql(IN_WINDOW, "org_code") + f"""
SELECT org_code, month, {INTERPRETER_LABEL_SQL.format(c="interpreter_code")} AS variable,
       count(*) AS count
FROM rows WHERE interpreter_code IN ('1', '2', '3', '4', '5')
GROUP BY ALL
"""

# Reference SQL: distinct mismatched appointments of the default window with names and label.
INTERPRETER_CONTACT_ROWS_SQL = _mismatched_sql(IN_WINDOW) + f"""
SELECT DISTINCT mm.month, mm.pathway_id, mm.contact_id, mm.contact_date,
       lp.language_name AS preferred_lang, lt.language_name AS treatment_lang, mm.interpreter_code,
       {INTERPRETER_LABEL_SQL.format(c="mm.interpreter_code")} AS label
FROM mm LEFT JOIN lang lp ON lp.language_code = mm.preferred_code
LEFT JOIN lang lt ON lt.language_code = mm.treatment_code
"""

# Reference SQL: interpreter presence per preferred language name, default window.
INTERPRETER_PRESENCE_BY_LANGUAGE_SQL = _mismatched_sql(IN_WINDOW) + f"""
, named AS (
  SELECT DISTINCT mm.month, mm.pathway_id, mm.contact_id, mm.contact_date, mm.interpreter_code,
         lp.language_name AS preferred_lang
  FROM mm LEFT JOIN lang lp ON lp.language_code = mm.preferred_code
  WHERE mm.interpreter_code IN ('1', '2', '3', '4', '5')
)
SELECT month, preferred_lang, {INTERPRETER_LABEL_SQL.format(c="interpreter_code")} AS variable,
       count(*) AS count
FROM named GROUP BY ALL
"""

# Reference SQL: monthly interpreter coverage of mismatched appointments, every month.
INTERPRETER_COVERAGE_TREND_SQL = _mismatched_sql(ALL_MONTHS) + """
SELECT month, count(CASE WHEN interpreter_code IN ('1', '2', '3', '4', '5') THEN 1 END) AS mismatched,
       count(CASE WHEN interpreter_code IN ('1', '2', '3') THEN 1 END) AS interpreted,
       CASE WHEN count(CASE WHEN interpreter_code IN ('1', '2', '3', '4', '5') THEN 1 END) = 0
            THEN NULL
            ELSE count(CASE WHEN interpreter_code IN ('1', '2', '3') THEN 1 END)
                 / count(CASE WHEN interpreter_code IN ('1', '2', '3', '4', '5') THEN 1 END)
       END AS coverage
FROM rows GROUP BY month
"""

# Reference SQL: interpreter presence for the country and every provider, default window.
INTERPRETER_PRESENCE_BY_LEVEL_SQL = f"""
SELECT month, level, variable, count FROM ({INTERPRETER_PRESENCE_SQL})
UNION ALL SELECT month, org_code, variable, count FROM ({INTERPRETER_PRESENCE_BY_PROVIDER_SQL})
"""
