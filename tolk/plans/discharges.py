"""Discharge reasons of completed treatment, by whether treatment was mostly in the preferred
language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions.ratios import safe_ratio
from tolk.operators.ranking import majority_label
from tolk.operators.snapshot import attach_person, lookup_language
from tolk.operators.window import ReportWindow
from tolk.plans.base import (attended_treatment_contacts, completed_discharges,
                             current_referrals, with_level, with_preferred_name)
from tolk.plans.sql_views import ALL_MONTHS, IN_WINDOW, REPORTED_END_CODES_SQL, VIEWS
from tolk.sources.tables import Sources


VOTE = ["pathway_id", "contact_id", "contact_date", "preferred_lang", "treatment_lang"]


def language_votes(src: Sources, pathways: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Both language names of each current attended treatment appointment, repeats included.

    Appointments of any month (the use flag is not consulted), with the person of the appointment
    row; both codes must resolve in the lookup. ``pathways`` limits them to the pathway ids in it, and
    ``by`` adds columns of the appointment rows.
    """
    contacts = attended_treatment_contacts(src)
    if pathways is not None:
        contacts = contacts.join(pathways, "pathway_id", "left_semi")
    rows = attach_person(contacts, src.person_n)
    rows = lookup_language(rows, src.languages_lookup, "preferred_code", "preferred_lang", "inner")
    return lookup_language(rows, src.languages_lookup, "treatment_code", "treatment_lang", "inner").select(*by, *VOTE)


def pathway_language_majority(src: Sources, pathways: DataFrame | None = None) -> DataFrame:
    """Per pathway, whether most attended treatment appointments were in the preferred language.

    The distinct ``language_votes`` count, and names are compared; a tie goes to 'Not Preferred
    Language', the smaller label. ``pathways`` limits the vote to the pathway ids in it; each
    keeps all its appointments, so their labels do not change.
    """
    return majority_of_votes(language_votes(src, pathways))


def majority_of_votes(votes: DataFrame) -> DataFrame:
    """Each pathway's majority label from its ``language_votes``, of which repeats count once."""
    votes = votes.distinct().withColumn("label", C.match_label("preferred_lang", "treatment_lang"))
    return majority_label(votes, "pathway_id", "label", "contacts",
                          labels=[C.PREFERRED_LABEL, C.NOT_PREFERRED_LABEL])


def discharges(src: Sources, window: ReportWindow) -> DataFrame:
    """Current usable completed discharges in period with a reported end code."""
    rows = completed_discharges(current_referrals(src, window))
    return rows.where(C.reportable("end_code", C.REPORTED_END_CODES))


def attach_majority_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each pathway's majority label as ``variable``; unlabelled pathways drop out."""
    return df.join(labels.select("pathway_id", F.col("label").alias("variable")),
                   "pathway_id", "inner")


def labelled_discharges(src: Sources, window: ReportWindow, by: Sequence[str] = (),
                        labels: DataFrame | None = None) -> DataFrame:
    """Distinct (month, pathway, majority label, end code) of reported discharges.

    ``labels`` gives the majority labels if they are known, from the caller or from earlier in a
    run. Otherwise the pathways vote; for a bounded window only the discharged ones.
    """
    found = discharges(src, window)
    if labels is None:
        labels = src.shared("majority_labels")
    if labels is None:
        labels = pathway_language_majority(src, None if window.everything else found.select("pathway_id"))
    labelled = attach_majority_label(found, labels)
    return labelled.select(*by, "month", "pathway_id", "variable", "end_code").distinct()


def discharge_reasons(src: Sources, window: ReportWindow, by: Sequence[str] = (),
                      labels: DataFrame | None = None) -> DataFrame:
    """Completed discharges per month (and ``by`` keys), majority label and end code."""
    counts = (labelled_discharges(src, window, by, labels)
              .groupBy(*by, "month", "variable", "end_code")
              .agg(F.count(F.lit(1)).alias("number_finishing_a_course_of_treatment")))
    level = [] if by else [with_level(counts)]
    return counts.select(*by, "month", *level, "variable", "end_code",
                         C.end_code_definition("end_code").alias("definition"),
                         "number_finishing_a_course_of_treatment")


def discharge_reason_mix_trend(src: Sources, window: ReportWindow) -> DataFrame:
    """Share of each end code among a month's labelled discharges, per label."""
    counts = (labelled_discharges(src, window).groupBy("month", "variable", "end_code")
              .agg(F.count(F.lit(1)).alias("pathways")))
    total = F.sum("pathways").over(Window.partitionBy("month", "variable"))
    return counts.select("month", "variable", "end_code", "pathways",
                         safe_ratio(F.col("pathways"), total).alias("share"))


def discharge_reasons_by_language(src: Sources, window: ReportWindow) -> DataFrame:
    """Completed discharges per month, preferred language name and end code."""
    rows = with_preferred_name(attach_person(discharges(src, window), src.person_n), src, "inner")
    return (rows.select("month", "preferred_lang", "end_code", "pathway_id").distinct()
            .groupBy("month", "preferred_lang", "end_code")
            .agg(F.count(F.lit(1)).alias("pathways")))


def end_code_profile(src: Sources, window: ReportWindow) -> DataFrame:
    """End codes of current usable discharged pathways per month, and whether they are reported."""
    from tolk.functions.dates import in_period
    rows = (current_referrals(src, window).where(in_period("discharge_date"))
            .select("month", "pathway_id", "end_code").distinct())
    return (rows.groupBy("month", "end_code").agg(F.count(F.lit(1)).alias("pathways"))
            .withColumn("reported", C.reportable("end_code", C.REPORTED_END_CODES)))


_LABELS_SQL = VIEWS + """
, votes AS (
  SELECT DISTINCT k.pathway_id, k.contact_id, k.contact_date, lp.language_name AS pn,
         lt.language_name AS tn
  FROM con k JOIN per p USING (record_number)
  JOIN lang lp ON lp.language_code = p.preferred_code
  JOIN lang lt ON lt.language_code = k.treatment_code
  WHERE k.att_treat
), tally AS (
  SELECT pathway_id, count(CASE WHEN pn = tn THEN 1 END) AS same,
         count(CASE WHEN pn <> tn THEN 1 END) AS diff
  FROM votes GROUP BY pathway_id
), labels AS (
  SELECT pathway_id, same, diff, CASE WHEN same > diff THEN 'Preferred Language'
                                      ELSE 'Not Preferred Language' END AS variable
  FROM tally
)
"""

_DISCHARGES_SQL = f"""
  r.use_pathway AND r.completed AND r.discharge_date BETWEEN r.period_start AND r.period_end
  AND r.end_code IN {REPORTED_END_CODES_SQL}"""


def _labelled_sql(period: str, by: str = "") -> str:
    extra = f"r.{by}," if by else ""
    return _LABELS_SQL + f"""
, d AS (
  SELECT DISTINCT {extra} r.month, r.pathway_id, l.variable, r.end_code
  FROM ref r JOIN labels l USING (pathway_id)
  WHERE r.period_start {period} AND {_DISCHARGES_SQL}
)
"""


_DEFINITION_SQL = """CASE end_code WHEN '50' THEN 'Not assessed'
  WHEN '10' THEN 'Not suitable for IAPT service - no action taken or directed back to referrer'
  WHEN '11' THEN 'Not suitable for IAPT service - signposted elsewhere with mutual agreement of patient'
  WHEN '12' THEN 'Discharged by mutual agreement following advice and support'
  WHEN '13' THEN 'Referred to another therapy service by mutual agreement'
  WHEN '14' THEN 'Suitable for IAPT service, but patient declined treatment that was offered'
  WHEN '16' THEN 'Incomplete Assessment (Patient dropped out)'
  WHEN '17' THEN 'Deceased (Seen but not taken on for a course of treatment)'
  WHEN '46' THEN 'Mutually agreed completion of treatment'
  WHEN '47' THEN 'Termination of treatment earlier than Care Professional planned'
  WHEN '48' THEN 'Termination of treatment earlier than patient requested'
  WHEN '49' THEN 'Deceased (Seen and taken on for a course of treatment)'
  WHEN '96' THEN 'Not Known (Seen and taken on for a course of treatment)'
  ELSE 'Other' END"""


def _reasons_sql(period: str) -> str:
    return _labelled_sql(period) + f"""
SELECT month, 'National' AS level, variable, end_code, {_DEFINITION_SQL} AS definition,
       count(*) AS number_finishing_a_course_of_treatment
FROM d GROUP BY ALL
"""


# Reference SQL: the discharge reasons report of the default window.
DISCHARGE_REASONS_SQL = _reasons_sql(IN_WINDOW)

# Reference SQL: the discharge reasons report of every month.
DISCHARGE_REASONS_HISTORY_SQL = _reasons_sql(ALL_MONTHS)

# Reference SQL: the discharge reasons report per provider, default window.
DISCHARGE_REASONS_BY_PROVIDER_SQL = _labelled_sql(IN_WINDOW, "org_code") + f"""
SELECT org_code, month, variable, end_code, {_DEFINITION_SQL} AS definition,
       count(*) AS number_finishing_a_course_of_treatment
FROM d GROUP BY ALL
"""

# Reference SQL: the majority label of every pathway.
PATHWAY_LANGUAGE_MAJORITY_SQL = _LABELS_SQL + """
SELECT pathway_id, variable AS label, greatest(same, diff) AS contacts FROM labels
"""

# Reference SQL: each end code's share of a month's labelled discharges, every month.
DISCHARGE_REASON_MIX_TREND_SQL = _labelled_sql(ALL_MONTHS) + """
, c AS (SELECT month, variable, end_code, count(*) AS pathways FROM d GROUP BY ALL)
SELECT month, variable, end_code, pathways,
       pathways / sum(pathways) OVER (PARTITION BY month, variable) AS share
FROM c
"""

# Reference SQL: discharges per month, preferred language name and end code, default window.
DISCHARGE_REASONS_BY_LANGUAGE_SQL = VIEWS + f"""
SELECT r.month, l.language_name AS preferred_lang, r.end_code,
       count(DISTINCT r.pathway_id) AS pathways
FROM ref r JOIN per p USING (record_number) JOIN lang l ON l.language_code = p.preferred_code
WHERE r.period_start {IN_WINDOW} AND {_DISCHARGES_SQL}
GROUP BY ALL
"""

# Reference SQL: end codes of discharged pathways per month, every month.
END_CODE_PROFILE_SQL = VIEWS + f"""
SELECT month, end_code, count(DISTINCT pathway_id) AS pathways,
       coalesce(end_code IN {REPORTED_END_CODES_SQL}, false) AS reported
FROM ref r
WHERE r.use_pathway AND r.discharge_date BETWEEN r.period_start AND r.period_end
GROUP BY ALL
"""
