"""The monthly refresh: recompute the five reports for the window and publish them.

The window is resolved once for all reports. Each report table gets exactly the window's
months replaced (see ``tolk.sinks.tables``), so a rerun, or a run after a skipped month, gives
the same tables. The top-languages table is created on first use from the rows already on
the dashboard.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.operators.window import ReportWindow, all_months, reporting_window_for
from tolk.plans import discharges, interpreters, outcomes, top_languages, waits
from tolk.plans.base import referral_people
from tolk.session import checkpoint_dir
from tolk.operators.aggregates import latest_period
from tolk.sinks.tables import PartitionTable, ReportTable, materialize
from tolk.sources.tables import Sources

# The five published reports, in publishing order.
REPORTS: dict[str, Callable[[Sources, ReportWindow], DataFrame]] = {
    "top_languages": top_languages.top_languages,
    "average_waits": waits.average_waits,
    "interpreter_presence": interpreters.interpreter_presence,
    "discharge_reasons": discharges.discharge_reasons,
    "treatment_outcomes": outcomes.treatment_outcomes,
}

TOP_LANGUAGES = "top_languages"

# Reports that read the window's current usable referrals joined to their person rows.
SHARE_REFERRAL_PEOPLE = {"top_languages", "interpreter_presence", "treatment_outcomes"}


def reports_root(spark: SparkSession, job: str, location: str) -> str:
    """Folder of the report tables a job publishes for the inputs at ``location``.

    ``tolk.reports.root`` names the shared reports folder; without it the tables go under the
    session's checkpoint folder. Each input location gets its own tables.
    """
    base = spark.conf.get("tolk.reports.root", None) or f"{checkpoint_dir(spark)}/tolk-reports"
    key = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{key}"


def report_table(src: Sources, root: str, name: str,
                 schema: T.StructType | None = None) -> ReportTable:
    """The stored table of one report (its schema is that of the report plan)."""
    spark = src.submission.sparkSession
    if schema is None:
        schema = REPORTS[name](src, ReportWindow(anchor=None, first=None)).schema
    return ReportTable(spark, root, name, schema)


def share_people(src: Sources) -> None:
    """Join all current referrals to their person rows once, for every later report from these inputs.

    The copy is stored by month in the shared checkpoint folder, so a report reads only its window's
    months, and a run of many windows doesn't shuffle all person rows for each of them.
    """
    people = referral_people(src)
    spark = people.sparkSession
    path = f"{checkpoint_dir(spark)}/tolk-people/{uuid.uuid4().hex}"
    people.write.partitionBy("month").parquet(path)
    src.share(("referral_people", None), spark.read.schema(people.schema).parquet(path))


def share_history(src: Sources) -> None:
    """Number and label all pathways' appointments once, for every later report from these inputs.

    Waits and discharge reasons look at a pathway's whole history, whatever the window.
    """
    share_people(src)
    numbered = waits.numbered_contacts(src).select("cohort", "n", "contact_date", "period_start", "period_end", "wait_days")
    src.share("numbered_contacts", materialize(numbered))
    src.share("majority_labels", materialize(discharges.pathway_language_majority(src).select("pathway_id", "label")))


def _publish_one(src: Sources, root: str, window: ReportWindow, name: str) -> ReportTable:
    report = REPORTS[name](src, window)
    table = report_table(src, root, name, report.schema)
    if name == TOP_LANGUAGES and src.published_top20 is not None:
        table.seed(src.published_top20)
    table.replace_months(report, window.months)
    return table


def publish(src: Sources, root: str, window: ReportWindow,
            names: list[str] | None = None) -> dict[str, ReportTable]:
    """Replace the window's months of each report table with the recomputed reports.

    The reports are independent Spark jobs over the same inputs, so they are submitted
    together from a small thread pool and share the cluster; each table is replaced on its
    own, and a failed report leaves the others published and is redone by a rerun.
    """
    names = names or list(REPORTS)
    for table in ("referral", "person", "contact"):
        getattr(src, table)  # read each input once, before the threads share them
    src.current_for(window)  # resolve the broadcast size check once, before the threads
    src.languages_lookup
    if len(set(names) & SHARE_REFERRAL_PEOPLE) > 1 and src.shared(("referral_people", None)) is None:
        # The window's referral-person join feeds several reports: join once, write it to the
        # shared checkpoint folder, and let every report read the copy.
        src.share(("referral_people", window), materialize(referral_people(src, window)))
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(_publish_one, src, root, window, name) for name in names}
        return {name: future.result() for name, future in futures.items()}


def monthly_refresh(src: Sources, root: str, offset: int = 0, lookback: int = 1,
                    names: list[str] | None = None) -> dict[str, ReportTable]:
    """Recompute the reports for the window (newest month + offset, and lookback before)."""
    return publish(src, root, src.resolve_window(offset, lookback), names)


def _month_offset(anchor: dt.date, newest: dt.date) -> int:
    return (anchor.year - newest.year) * 12 + anchor.month - newest.month


REPLAY_SCHEMA = T.StructType([T.StructField("replay", T.LongType()), T.StructField("anchor", T.DateType())])


def replay_refreshes(src: Sources, root: str, names: list[str] | None = None,
                     lookback: int = 1) -> dict[str, ReportTable]:
    """Run one refresh for every month with current referrals, oldest first.

    Starts from the published rows of months before the first such month; these are never replaced.
    The months done are noted, so a stopped replay goes on where it stopped. A call after a finished
    one starts anew, from the data as they are then.
    """
    names = names or [TOP_LANGUAGES]
    spark = src.submission.sparkSession
    bounds = (src.referral.join(src.current, ["submission_id", "audit_id"])
              .agg(F.min("period_start").alias("lo")).first())
    newest = latest_period(src.submission)
    tables = {n: report_table(src, root, n) for n in names}
    if bounds["lo"] is None or newest is None:
        return tables
    first = bounds["lo"].replace(day=1)
    notes = PartitionTable(spark, f"{root}/_replay_{lookback}_{'_'.join(sorted(names))}", REPLAY_SCHEMA, "replay")
    done = [r["anchor"] for r in notes.read().collect()]
    anchors = ReportWindow(anchor=newest, first=first).months
    if not done or anchors[-1] in done:
        done = []
        for name, table in tables.items():
            published = src.published_top20 if name == TOP_LANGUAGES else None
            kept = table.read().limit(0) if published is None else published.where(F.col("month") < F.lit(first))
            table.replace_months(kept, sorted({*table.months(), *(r["month"] for r in kept.select("month").distinct().collect())}))
    share_people(src)
    for anchor in anchors:
        if anchor in done:
            continue
        window = reporting_window_for(src.submission, _month_offset(anchor, newest), lookback)
        for name, table in tables.items():
            table.replace_months(REPORTS[name](src, window), [m for m in window.months if m >= first])
        done.append(anchor)
        notes.replace(spark.createDataFrame([(0, a) for a in done], REPLAY_SCHEMA), [0])
    return tables


def catch_up(src: Sources, root: str, names: list[str] | None = None) -> dict[str, ReportTable]:
    """Compute every month that a report table lacks; leave the months it holds untouched.

    Months are looked for from the oldest to the newest reporting month, gaps between stored ones
    included. A month that was computed before and came out empty is not lacking; one that was taken
    back is. Each report reads its inputs once for all of its months, and the independent tables catch
    up side by side.
    """
    names = names or list(REPORTS)
    bounds = src.submission.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi")).first()
    for table in ("referral", "person", "contact"):
        getattr(src, table)  # read each input once, before the threads share them
    src.current, src.languages_lookup
    expected = ReportWindow(anchor=bounds["hi"], first=bounds["lo"]).months

    def fill(name: str) -> ReportTable:
        table = report_table(src, root, name)
        if name == TOP_LANGUAGES and src.published_top20 is not None:
            table.seed(src.published_top20)
        missing = sorted(set(expected) - set(table.settled()))
        if missing:
            window = ReportWindow(anchor=bounds["hi"], first=missing[0])
            table.replace_months(REPORTS[name](src, window), missing)
        return table

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(fill, names)))


def stored_months(tables: dict[str, ReportTable]) -> DataFrame:
    """The stored months of every table with their row counts."""
    counts = [table.read().groupBy("month").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table_name"), "month", "rows") for name, table in tables.items()]
    return functools.reduce(DataFrame.unionByName, counts)


# The column that tells the rows of a month apart in each report.
CATEGORIES = {"top_languages": "preferred_lang", "average_waits": "level", "interpreter_presence": "variable",
              "discharge_reasons": "variable", "treatment_outcomes": "language_treated"}


def histories(src: Sources) -> dict[str, DataFrame]:
    """The five reports over all months."""
    return {name: plan(src, all_months()) for name, plan in REPORTS.items()}


def report_values(tables: dict[str, ReportTable | DataFrame]) -> DataFrame:
    """All reports as one table: a row for each of their rows and number columns."""
    out = []
    for name, table in tables.items():
        rows = table if isinstance(table, DataFrame) else table.read()
        numbers = [f.name for f in rows.schema if isinstance(f.dataType, T.NumericType)]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]))
        code = F.col("end_code") if "end_code" in rows.columns else F.lit("")
        out.append(rows.select(F.lit(name).alias("report"), "month", F.col(CATEGORIES[name]).alias("category"),
                               code.alias("end_code"), values.alias("v")).select("report", "month", "category", "end_code", "v.*"))
    return functools.reduce(DataFrame.unionByName, out)


def store_histories(src: Sources, root: str) -> dict[str, ReportTable]:
    """Report tables with the published top-languages rows and the whole history of the others."""
    tables = {}
    for name, plan in REPORTS.items():
        rows = src.published_top20 if name == TOP_LANGUAGES else materialize(plan(src, all_months()))
        tables[name] = ReportTable(src.submission.sparkSession, root, name, rows.schema)
        tables[name].seed(rows)
    return tables


def stored_reports(src: Sources, root: str) -> dict[str, ReportTable]:
    """The five report tables under ``root`` as they stand; top languages starts from the published rows."""
    tables = {name: report_table(src, root, name) for name in REPORTS}
    if src.published_top20 is not None:
        tables[TOP_LANGUAGES].seed(src.published_top20)
    return tables


def monthly_routine(src: Sources, root: str) -> DataFrame:
    """Refresh, take back the newest months, catch up and refresh again, all on the tables under ``root``.

    Returns what the five tables held after each ``step``, as ``report_values`` does.
    """
    def taken_back() -> dict[str, ReportTable]:
        tables = stored_reports(src, root)
        for table in tables.values():
            table.retract_latest_month()
        return tables

    share_history(src)
    steps = [lambda: monthly_refresh(src, root), taken_back, lambda: catch_up(src, root), lambda: monthly_refresh(src, root)]
    # Each state is written out before the next step replaces its files.
    states = [materialize(report_values(step()).select(F.lit(k).alias("step"), "*")) for k, step in enumerate(steps, 1)]
    return functools.reduce(DataFrame.unionByName, states)


def retract_reports(tables: dict[str, ReportTable]) -> DataFrame:
    """Delete the newest month of each table; return what was removed and what is left."""
    rows = []
    for name, table in tables.items():
        newest = table.read().agg(F.max("month")).first()[0]
        removed = table.read().where(F.col("month") == F.lit(newest)).count() if newest else 0
        table.retract_latest_month()
        left = table.read().agg(F.count("*").alias("n"), F.max("month").alias("newest")).first()
        rows.append((name, newest, removed, left["n"], left["newest"]))
    spark = next(iter(tables.values())).spark
    return spark.createDataFrame(rows, "report string, removed_month date, rows_removed long, rows_left long, newest_month date")


def _stored_after_refresh_sql(offset: int) -> str:
    """Published rows outside the window plus the window's top-languages rows."""
    from tolk.plans.top_languages import TOP_LANGUAGES_SQL
    top = TOP_LANGUAGES_SQL.replace(
        "SELECT max(period_start) AS anchor,\n         CAST(max(period_start) - INTERVAL 1 MONTH AS DATE) AS first",
        f"SELECT CAST(max(period_start) + INTERVAL ({offset}) MONTH AS DATE) AS anchor,\n"
        f"         CAST(max(period_start) + INTERVAL ({offset - 1}) MONTH AS DATE) AS first")
    return f"""
WITH top AS ({top}),
bounds AS (SELECT CAST(max(period_start) + INTERVAL ({offset - 1}) MONTH AS DATE) AS first,
                  CAST(max(period_start) + INTERVAL ({offset}) MONTH AS DATE) AS anchor
           FROM submission)
SELECT * FROM published_top20
WHERE month < (SELECT first FROM bounds) OR month > (SELECT anchor FROM bounds)
UNION ALL SELECT * FROM top
"""


# Reference SQL: the stored top-languages table after the monthly refresh.
MONTHLY_REFRESH_SQL = _stored_after_refresh_sql(0)

# Reference SQL: the stored top-languages table after a refresh one month back.
REFRESH_PRIOR_WINDOW_SQL = _stored_after_refresh_sql(-1)


def _replay_sql() -> str:
    from tolk.plans.top_languages import TOP_LANGUAGES_HISTORY_SQL
    return f"""
WITH hist AS ({TOP_LANGUAGES_HISTORY_SQL}),
first AS (
  SELECT CAST(date_trunc('month', min(s.period_start)) AS DATE) AS m
  FROM referral r JOIN submission s USING (submission_id, audit_id) WHERE s.is_latest
)
SELECT * FROM published_top20 WHERE month < (SELECT m FROM first)
UNION ALL SELECT * FROM hist
"""


# Reference SQL: the stored top-languages table after replaying every monthly refresh.
REPLAY_MONTHLY_REFRESHES_SQL = _replay_sql()


# Number columns of each report, in the order of its table.
MEASURES = {
    "top_languages": ["count_referrals", "count_accessed", "count_finished", "count_recovery", "count_not_caseness"],
    "average_waits": ["avg_wait_to_first_not_eng", "avg_wait_to_second_not_eng", "avg_wait_to_first_eng", "avg_wait_to_second_eng"],
    "interpreter_presence": ["count"],
    "discharge_reasons": ["number_finishing_a_course_of_treatment"],
    "treatment_outcomes": outcomes.OUTCOME_COLUMNS,
}


def history_sql() -> dict[str, str]:
    """SQL of every report over all months."""
    return {"top_languages": top_languages.TOP_LANGUAGES_HISTORY_SQL, "average_waits": waits.AVERAGE_WAITS_HISTORY_SQL,
            "interpreter_presence": interpreters.INTERPRETER_PRESENCE_HISTORY_SQL,
            "discharge_reasons": discharges.DISCHARGE_REASONS_HISTORY_SQL,
            "treatment_outcomes": outcomes.TREATMENT_OUTCOMES_HISTORY_SQL}


def values_sql(reports: dict[str, str]) -> str:
    """SQL of one row per report row and number column, for reports given as SQL."""
    parts = []
    for name, sql in reports.items():
        code = "end_code" if name == "discharge_reasons" else "''"
        numbers = ", ".join(f"CAST({c} AS DOUBLE)" for c in MEASURES[name])
        parts.append(f"SELECT '{name}' AS report, month, {CATEGORIES[name]} AS category, {code} AS end_code, "
                     f"unnest({MEASURES[name]}) AS measure, unnest([{numbers}]) AS value FROM ({sql})")
    return "\nUNION ALL ".join(parts)


def _monthly_routine_sql() -> str:
    """Each step restates the table from the one before, the report's whole history ``h`` and the window ``w``."""
    values = values_sql({**history_sql(), TOP_LANGUAGES: "SELECT * FROM published_top20"})
    return f"""
WITH h AS MATERIALIZED ({values_sql(history_sql())}),
published AS (SELECT * FROM ({values}) WHERE report = 'top_languages'),
w AS (SELECT CAST(max(period_start) - INTERVAL 1 MONTH AS DATE) AS first, max(period_start) AS anchor FROM submission),
recent AS (SELECT h.* FROM h, w WHERE month BETWEEN first AND anchor),
s1 AS MATERIALIZED (SELECT published.* FROM published, w WHERE month NOT BETWEEN first AND anchor UNION ALL FROM recent),
s2 AS MATERIALIZED (SELECT * FROM s1 WHERE month < (SELECT max(month) FROM s1 n WHERE n.report = s1.report)),
s3 AS MATERIALIZED (FROM s2 UNION ALL SELECT * FROM h WHERE (report, month) NOT IN (SELECT (report, month) FROM s2)),
s4 AS (SELECT s3.* FROM s3, w WHERE month NOT BETWEEN first AND anchor UNION ALL FROM recent)
SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4
"""


# Reference SQL: the five reports over all months.
BACKFILL_ALL_REPORTS_SQL = values_sql(history_sql())

# Reference SQL: the five report tables after each step of the monthly routine.
SHARED_REPORT_TABLES_SQL = _monthly_routine_sql()
