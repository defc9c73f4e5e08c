"""Report tables that follow resubmissions without reading all history again.

A provider can resubmit any earlier month, which may change figures of other months too: waits count a
pathway's appointments over all months, and the discharge report labels a pathway by all of them. What
the stored reports take from appointments is therefore kept in tables of its own, delivery by delivery:

* ``votes``: the language votes that the appointments cast;
* ``treatments``: the first appointments of each pathway and cohort in the delivery, of which the first
  ones over all deliveries are found, and the appointments that the interpreter report counts.

A run reads the appointments of the deliveries that came since the last one, drops the rows of those that
went, and recomputes the reports from there. No row has to be found again to withdraw it, as whole
deliveries come and go. The reports that look at no other month are recomputed for the months of those
deliveries. The tables and the note of the deliveries that they hold change together, so a stopped run can
be repeated. Deliveries themselves never change once they are sent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.operators.ranking import nth_event
from tolk.operators.snapshot import attach_person, bounded_broadcast
from tolk.operators.window import all_months
from tolk.plans import discharges, interpreters, waits
from tolk.plans.base import usable_pathways
from tolk.sinks.keyed import COMPRESSION, KeyedTables
from tolk.sinks.refresh import REPORTS, history_sql, report_table, report_values, values_sql
from tolk.sinks.state import DELIVERY, DELIVERY_SCHEMA, changed_deliveries
from tolk.sinks.tables import ReportTable, materialize
from tolk.sources.tables import Sources, normalise_referral

# Appointments numbered per pathway and cohort; the reports need two.
KEPT_CONTACTS = 2
PATHWAY = ["cohort", "pathway_id"]

_STRING, _DATE, _LONG = T.StringType(), T.DateType(), T.LongType()


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([*DELIVERY_SCHEMA, *[T.StructField(name, kind) for name, kind in columns.items()]])


STATE = {
    "deliveries": (DELIVERY_SCHEMA, DELIVERY),
    "votes": (_schema(pathway_id=_STRING, contact_id=_STRING, contact_date=_DATE, preferred_lang=_STRING,
                      treatment_lang=_STRING), DELIVERY),
    "treatments": (_schema(cohort=_STRING, pathway_id=_STRING, contact_id=_STRING, referral_date=_DATE, contact_date=_DATE,
                           period_start=_DATE, period_end=_DATE, interpreter_code=_STRING, first=T.BooleanType(),
                           mismatched=T.BooleanType()), DELIVERY),
}


def _that_came(src: Sources, changed: DataFrame) -> Sources:
    """The inputs with exactly the deliveries that became current as the current ones."""
    came = bounded_broadcast(changed.where("sign = 1").select(*DELIVERY))
    return src.with_submission(src.submission.join(came, DELIVERY, "left_semi").withColumn("is_latest", F.lit(True)))


def _revise_votes(src: Sources, state: KeyedTables, changed: DataFrame) -> None:
    """Add the votes of deliveries that came and drop those of deliveries that went."""
    state.replace("votes", discharges.language_votes(_that_came(src, changed), by=DELIVERY), changed)


def majority_labels(state: KeyedTables) -> DataFrame:
    """``pathway_id`` and ``label`` from the stored votes; one vote in several deliveries counts once."""
    return discharges.majority_of_votes(state.read("votes").select(*discharges.VOTE)).select("pathway_id", "label")


def _in_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in waits.NUMBER_ORDER]


def _revise_first_contacts(src: Sources, state: KeyedTables, changed: DataFrame) -> None:
    """Add the appointments that waits and interpreter presence need of deliveries that came; drop those of others that went.

    The first ones over all deliveries are among the first ones of each.
    """
    codes = ["preferred_code", "treatment_code", "interpreter_code"]
    rows = waits.treatment_contact_rows(_that_came(src, changed), by=[*DELIVERY, *codes])
    mismatched = (D.in_period("contact_date") & C.language_mismatch("preferred_code", "treatment_code")
                  & C.reportable("interpreter_code", C.REPORTED_INTERPRETER_CODES))
    number = F.dense_rank().over(Window.partitionBy(*PATHWAY, *DELIVERY).orderBy(*_in_order()))
    rows = (rows.withColumns({"first": number <= KEPT_CONTACTS, "mismatched": F.coalesce(mismatched, F.lit(False))})
            .where("first OR mismatched").withColumn("interpreter_code", F.when(F.col("mismatched"), F.col("interpreter_code"))))
    state.replace("treatments", rows.select(*STATE["treatments"][0].fieldNames()).distinct(), changed)


def numbered_contacts(state: KeyedTables) -> DataFrame:
    """The stored first and second appointments over all deliveries, numbered, with ``wait_days``."""
    rows = state.read("treatments").where("first").select("cohort", *waits.BASE_COLUMNS)
    return (nth_event(rows, PATHWAY, _in_order(), KEPT_CONTACTS, repeats=True).distinct()
            .withColumn("wait_days", D.wait_days("referral_date", "contact_date")))


def mismatched_contacts(state: KeyedTables) -> DataFrame:
    """The stored appointments that the interpreter presence report counts."""
    return state.read("treatments").where("mismatched").withColumn("month", D.month_bucket("period_start"))


def follow_deliveries(src: Sources, root: str) -> dict[str, ReportTable]:
    """Bring the five report tables under ``root`` up to date with the current deliveries, for all months.

    The first run builds them. A run without changed deliveries changes nothing.
    """
    state = KeyedTables(src.submission.sparkSession, f"{root}/_state", STATE)
    tables = {name: report_table(src, root, name) for name in REPORTS}
    changed = changed_deliveries(src, state)
    if changed.isEmpty():
        return tables
    _revise_votes(src, state, changed)
    _revise_first_contacts(src, state, changed)

    every = all_months()
    month = D.month_bucket("period_start")
    touched = [r[0] for r in src.submission.join(changed, DELIVERY, "left_semi").select(month).distinct().collect() if r[0]]
    months = sorted(r[0] for r in src.submission.select(month).distinct().collect() if r[0])
    of_months = src.with_submission(src.submission.where(month.isin(touched)))
    tables["average_waits"].replace_months(waits.mean_waits(numbered_contacts(state), every), months)
    tables["discharge_reasons"].replace_months(discharges.discharge_reasons(src, every, labels=majority_labels(state)), months)
    tables["interpreter_presence"].replace_months(
        interpreters.interpreter_presence(src, every, contacts=mismatched_contacts(state)), touched)
    for name in ("top_languages", "treatment_outcomes"):
        tables[name].replace_months(REPORTS[name](of_months, every), touched)
    state.commit()
    return tables


def as_first_delivered(src: Sources) -> Sources:
    """The inputs as they were before any resubmission: of each provider and month, the first delivery is current."""
    received = F.struct(F.col("received_at").isNull().alias("late"), "received_at", "submission_id")
    first = src.submission.groupBy("org_code", "period_start").agg(F.min(received).alias("r")).select(
        "org_code", "period_start", F.col("r.submission_id").alias("first_id"))
    same = F.expr("s.org_code <=> f.org_code AND s.period_start <=> f.period_start")
    submission = (src.submission.alias("s").join(first.alias("f"), same)
                  .select("s.*", "first_id").withColumn("is_latest", F.col("submission_id") == F.col("first_id")).drop("first_id"))
    return src.with_submission(submission)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ between two states of the reports, with ``old_value`` and ``new_value``."""
    none = F.lit(None).cast("double")
    both = (before.withColumnsRenamed({"value": "old_value"}).withColumn("new_value", none)
            .unionByName(after.withColumnsRenamed({"value": "new_value"}).withColumn("old_value", none)))
    figures = both.groupBy("report", "month", "category", "end_code", "measure").agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return figures.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _with_people(states: list[Sources], root: str) -> list[Sources]:
    """The same inputs in several states of their deliveries, with usable referrals stored joined to their people."""
    src, path = states[0], f"{root}/_people/{uuid.uuid4().hex}"
    people = attach_person(usable_pathways(normalise_referral(src.referral)), src.person_n).drop("record_number", "end_code")
    people.write.option("compression", COMPRESSION).parquet(path)
    stored, out = people.sparkSession.read.schema(people.schema).parquet(path), []
    for src in states:
        out.append(src.with_submission(src.submission))
        out[-1].referral_people = stored
    return out


def restated_figures(src: Sources, root: str) -> DataFrame:
    """Store the reports as first delivered, bring them up to date, and return the figures that changed."""
    first, now = _with_people([as_first_delivered(src), src], root)
    before = materialize(report_values(follow_deliveries(first, root)))
    return changed_figures(before, report_values(follow_deliveries(now, root)))


def _restated_sql() -> str:
    first = {name: sql.replace("FROM submission WHERE is_latest", "FROM first_delivered") for name, sql in history_sql().items()}
    return f"""
WITH first_delivered AS (
  SELECT * FROM submission
  QUALIFY row_number() OVER (PARTITION BY org_code, period_start ORDER BY received_at NULLS LAST, submission_id) = 1
), old AS ({values_sql(first)}),
new AS ({values_sql(history_sql())})
SELECT report, month, category, end_code, measure, old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new USING (report, month, category, end_code, measure)
WHERE old.value IS DISTINCT FROM new.value
"""


# Reference SQL: report figures that resubmissions changed.
REFRESH_AFTER_RESUBMISSION_SQL = _restated_sql()
