"""Most requested preferred languages: referrals, access, completion and recovery per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.functions.ratios import safe_ratio
from tolk.operators.aggregates import sum_flags
from tolk.operators.ranking import top_k_per_group
from tolk.operators.window import ReportWindow, all_months
from tolk.plans.base import activity_flags, referral_people, with_preferred_name
from tolk.plans.sql_views import ALL_MONTHS, IN_WINDOW, VIEWS
from tolk.sources.tables import Sources

FLAG_NAMES = ["referrals", "accessed", "finished", "recovery", "not_caseness"]

REPORT_COLUMNS = ["month", "preferred_lang", "count_referrals", "count_accessed",
                  "count_finished", "count_recovery", "count_not_caseness"]


def pathway_month_flags(src: Sources, window: ReportWindow, by: Sequence[str] = (),
                        idle_pathways: bool = True) -> DataFrame:
    """Distinct (month, pathway, preferred language name, five 0/1 activity flags).

    Current usable referrals of the window joined to their person row; a name is null when
    the lookup does not resolve the code. Without ``idle_pathways``, rows whose flags are all 0 have no
    pathway id.
    """
    flagged = activity_flags(with_preferred_name(referral_people(src, window), src))
    if not idle_pathways:
        active = F.greatest("referrals", "accessed", "finished", "recovery", "not_caseness_flag") > 0
        flagged = flagged.withColumn("pathway_id", F.when(active, F.col("pathway_id")))
    return (flagged.select(*by, "month", "pathway_id", "preferred_lang", "referrals",
                           "accessed", "finished", "recovery",
                           F.col("not_caseness_flag").alias("not_caseness"))
            .distinct())


def top_languages(src: Sources, window: ReportWindow, k: int = 20,
                  by: Sequence[str] = ()) -> DataFrame:
    """Per month (and ``by`` keys), the k named languages with most referrals, ties by name.

    In most months nothing happens to a pathway. Such rows add nothing to the counts and only show that
    the language occurs, so they go without their pathway and few of them are left to shuffle.
    """
    base = pathway_month_flags(src, window, by, idle_pathways=False).where(F.col("preferred_lang").isNotNull())
    sums = sum_flags(base, [*by, "month", "preferred_lang"],
                     {f"count_{f}": f for f in FLAG_NAMES})
    top = top_k_per_group(sums, [*by, "month"], "count_referrals", k, ["preferred_lang"])
    return top.select(*by, *REPORT_COLUMNS)


def language_access_funnel(src: Sources, window: ReportWindow) -> DataFrame:
    """Referred, accessed, finished and recovered pathways per month and language, with ratios.

    Every named language with a row appears (no top cut).
    """
    base = (pathway_month_flags(src, window).where(F.col("preferred_lang").isNotNull())
            .select("month", "pathway_id", "preferred_lang", "referrals", "accessed",
                    "finished", "recovery").distinct())
    sums = sum_flags(base, ["month", "preferred_lang"],
                     {"referred": "referrals", "accessed": "accessed",
                      "finished": "finished", "recovered": "recovery"})
    return sums.select(
        "month", "preferred_lang", "referred", "accessed", "finished", "recovered",
        safe_ratio("accessed", "referred").alias("access_ratio"),
        safe_ratio("finished", "accessed").alias("finish_ratio"),
        safe_ratio("recovered", "finished").alias("recovery_ratio"))


_FLAGS_SQL = """
  r.referred::INT AS referrals, r.seen::INT AS accessed, r.done::INT AS finished,
  (r.done AND coalesce(r.recovered, false))::INT AS recovery,
  (r.done AND coalesce(r.not_caseness, false))::INT AS not_caseness"""

# Referrals with what happened in their period; treatment is done if it was also completed and took
# more than two appointments.
_EVENTS_SQL = """(
    SELECT *, coalesce(referral_date BETWEEN period_start AND period_end, false) AS referred,
           coalesce(first_session_date BETWEEN period_start AND period_end, false) AS seen,
           coalesce(completed AND treatment_contacts > 2
                    AND discharge_date BETWEEN period_start AND period_end, false) AS done
    FROM ref)"""


def _flags_sql(period: str, by: str = "") -> str:
    return VIEWS + f"""
, flags AS (
  SELECT DISTINCT {by} r.month, r.pathway_id, l.language_name AS preferred_lang, {_FLAGS_SQL}
  FROM {_EVENTS_SQL} r JOIN per p USING (record_number)
  LEFT JOIN lang l ON l.language_code = p.preferred_code
  WHERE r.use_pathway AND r.period_start {period}
)
"""


def _top_sql(period: str, by: str = "") -> str:
    part = f"PARTITION BY {by} month" if by else "PARTITION BY month"
    return _flags_sql(period, by) + f"""
, sums AS (
  SELECT {by} month, preferred_lang, CAST(sum(referrals) AS BIGINT) AS count_referrals,
         CAST(sum(accessed) AS BIGINT) AS count_accessed,
         CAST(sum(finished) AS BIGINT) AS count_finished,
         CAST(sum(recovery) AS BIGINT) AS count_recovery,
         CAST(sum(not_caseness) AS BIGINT) AS count_not_caseness
  FROM flags WHERE preferred_lang IS NOT NULL GROUP BY ALL
)
SELECT {by} month, preferred_lang, count_referrals, count_accessed, count_finished,
       count_recovery, count_not_caseness
FROM (SELECT *, row_number() OVER ({part} ORDER BY count_referrals DESC, preferred_lang) AS rk
      FROM sums)
WHERE rk <= 20
"""


# Reference SQL: the top-20 languages of the default window.
TOP_LANGUAGES_SQL = _top_sql(IN_WINDOW)

# Reference SQL: the top-20 languages of every month.
TOP_LANGUAGES_HISTORY_SQL = _top_sql(ALL_MONTHS)

# Reference SQL: the top-20 languages per provider of the default window.
TOP_LANGUAGES_BY_PROVIDER_SQL = _top_sql(IN_WINDOW, by="org_code,")

# Reference SQL: the distinct pathway-month flag rows of the default window.
PATHWAY_MONTH_FLAGS_SQL = _flags_sql(IN_WINDOW) + """
SELECT month, pathway_id, preferred_lang, CAST(referrals AS INT) AS referrals,
       CAST(accessed AS INT) AS accessed, CAST(finished AS INT) AS finished,
       CAST(recovery AS INT) AS recovery, CAST(not_caseness AS INT) AS not_caseness
FROM flags
"""

# Reference SQL: the access funnel of every month and named language.
LANGUAGE_ACCESS_FUNNEL_SQL = _flags_sql(ALL_MONTHS) + """
, d AS (SELECT DISTINCT month, pathway_id, preferred_lang, referrals, accessed, finished, recovery
        FROM flags WHERE preferred_lang IS NOT NULL)
SELECT month, preferred_lang, CAST(sum(referrals) AS BIGINT) AS referred,
       CAST(sum(accessed) AS BIGINT) AS accessed, CAST(sum(finished) AS BIGINT) AS finished,
       CAST(sum(recovery) AS BIGINT) AS recovered,
       CASE WHEN sum(referrals) = 0 THEN NULL ELSE sum(accessed) / sum(referrals) END AS access_ratio,
       CASE WHEN sum(accessed) = 0 THEN NULL ELSE sum(finished) / sum(accessed) END AS finish_ratio,
       CASE WHEN sum(finished) = 0 THEN NULL ELSE sum(recovery) / sum(finished) END AS recovery_ratio
FROM d GROUP BY month, preferred_lang
"""


def published_drift(src: Sources, k: int = 20) -> DataFrame:
    """Published top-language rows against the same months recomputed from current deliveries.

    For every month on the dashboard, each language in either the published or the recomputed
    top k, with both referral and recovery counts and their change; ``status`` says where the
    row appears.
    """
    published = src.published_top20
    months = published.select("month").distinct()
    recomputed = (top_languages(src, all_months(), k)
                  .join(months, "month", "left_semi"))
    p = published.select("month", "preferred_lang",
                         F.col("count_referrals").alias("published_referrals"),
                         F.col("count_recovery").alias("published_recovery"),
                         F.lit(True).alias("_p"))
    r = recomputed.select("month", "preferred_lang",
                          F.col("count_referrals").alias("recomputed_referrals"),
                          F.col("count_recovery").alias("recomputed_recovery"),
                          F.lit(True).alias("_r"))
    both = p.join(r, ["month", "preferred_lang"], "full")
    status = (F.when(F.col("_p").isNull(), "recomputed_only")
              .when(F.col("_r").isNull(), "published_only").otherwise("both"))
    return both.select(
        "month", "preferred_lang", "published_referrals", "recomputed_referrals",
        (F.coalesce("recomputed_referrals", F.lit(0))
         - F.coalesce("published_referrals", F.lit(0))).alias("referral_change"),
        "published_recovery", "recomputed_recovery",
        (F.coalesce("recomputed_recovery", F.lit(0))
         - F.coalesce("published_recovery", F.lit(0))).alias("recovery_change"),
        status.alias("status"))


# Reference SQL: published rows against the same months recomputed.
PUBLISHED_DRIFT_SQL = f"""
WITH hist AS ({TOP_LANGUAGES_HISTORY_SQL}),
r AS (SELECT * FROM hist WHERE month IN (SELECT month FROM published_top20))
SELECT coalesce(p.month, r.month) AS month, coalesce(p.preferred_lang, r.preferred_lang) AS preferred_lang,
       p.count_referrals AS published_referrals, r.count_referrals AS recomputed_referrals,
       coalesce(r.count_referrals, 0) - coalesce(p.count_referrals, 0) AS referral_change,
       p.count_recovery AS published_recovery, r.count_recovery AS recomputed_recovery,
       coalesce(r.count_recovery, 0) - coalesce(p.count_recovery, 0) AS recovery_change,
       CASE WHEN p.month IS NULL THEN 'recomputed_only' WHEN r.month IS NULL THEN 'published_only'
            ELSE 'both' END AS status
FROM published_top20 p FULL JOIN r ON p.month = r.month AND p.preferred_lang = r.preferred_lang
"""
