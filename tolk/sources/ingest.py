"""Ingest: read the five inputs with their schemas, normalise them and write typed tables.

The typed tables are partitioned by reporting month (the month of the delivery's period), so
report jobs over a window read only the window's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.functions import codes as C
from tolk.operators.snapshot import bounded_broadcast
from tolk.sources.tables import Sources

# Code columns per table and the normalisation each gets.
CODE_RULES = {
    "referral": {"end_code": C.code},
    "person": {"preferred_code": C.language_code},
    "contact": {"attendance_code": C.code, "appointment_type": C.code,
                "treatment_code": C.language_code, "interpreter_code": C.interpreter_code},
}

COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_current", T.LongType()), T.StructField("rows_changed", T.LongType())])


def _changed(table: str) -> Column:
    rules = CODE_RULES.get(table, {})
    cond = F.lit(False)
    for col, rule in rules.items():
        cond = cond | F.coalesce(rule(col) != F.col(col), F.lit(False))
    return cond


def ingest_counts(src: Sources) -> DataFrame:
    """Rows read, rows in current deliveries and rows whose codes normalisation changed."""
    keys = src.current.select("submission_id", "audit_id", F.lit(True).alias("_cur"))
    out = None
    for name in ("submission", "referral", "person", "contact", "languages"):
        df = getattr(src, name)
        if name == "submission":
            current = C.is_true("is_latest")
        elif name == "languages":
            current = F.lit(True)
        else:
            df = df.join(keys, ["submission_id", "audit_id"], "left")
            current = F.col("_cur").isNotNull()
        counts = df.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count(F.when(current, 1)).alias("rows_current"),
                        F.count(F.when(_changed(name), 1)).alias("rows_changed"))
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def typed_tables(src: Sources) -> dict[str, DataFrame]:
    """Normalised inputs; delivered tables carry the month of their delivery's period."""
    months = src.submission.select("submission_id", "audit_id",
                                   F.trunc("period_start", "month").alias("month"))
    months = bounded_broadcast(months)
    return {
        "submission": src.submission.withColumn("month", F.trunc("period_start", "month")),
        "referral": src.referral_n.join(months, ["submission_id", "audit_id"], "left"),
        "person": src.person_n.join(months, ["submission_id", "audit_id"], "left"),
        "contact": src.contact_n.join(months, ["submission_id", "audit_id"], "left"),
        "languages": src.languages_n,
    }


def write_typed_tables(src: Sources, target: str) -> dict[str, str]:
    """Write the typed tables into the new folder ``target``, partitioned by month.

    Each run writes a folder of its own (the write fails if ``target`` exists), so a rerun
    never removes what an earlier run wrote. ``load_sources(spark, target)`` reads the result
    like raw inputs, and window reports over it read only the window's month partitions.
    Returns the path of each table.
    """
    paths = {}
    for name, df in typed_tables(src).items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        if "month" in df.columns:  # rows of a month meet in as few tasks, and files, as their size allows
            df = df.hint("rebalance", F.col("month"))
        writer = df.write.mode("errorifexists")
        if "month" in df.columns:
            writer = writer.partitionBy("month")
        writer.parquet(path)
        paths[name] = path
    return paths


# Reference SQL: rows read, current and changed by normalisation per input table.
INGEST_SOURCES_SQL = """
WITH cur AS (SELECT submission_id, audit_id FROM submission WHERE is_latest)
SELECT 'submission' AS table_name, count(*) AS rows_read,
       count(CASE WHEN is_latest THEN 1 END) AS rows_current, 0 AS rows_changed
FROM submission
UNION ALL
SELECT 'referral', count(*), count(c.audit_id),
       count(CASE WHEN r.end_code <> rtrim(r.end_code) THEN 1 END)
FROM referral r LEFT JOIN cur c USING (submission_id, audit_id)
UNION ALL
SELECT 'person', count(*), count(c.audit_id),
       count(CASE WHEN p.preferred_code <> lower(rtrim(p.preferred_code)) THEN 1 END)
FROM person p LEFT JOIN cur c USING (submission_id, audit_id)
UNION ALL
SELECT 'contact', count(*), count(c.audit_id),
       count(CASE WHEN k.attendance_code <> rtrim(k.attendance_code)
                    OR k.appointment_type <> rtrim(k.appointment_type)
                    OR k.treatment_code <> lower(rtrim(k.treatment_code))
                    OR k.interpreter_code <> upper(rtrim(k.interpreter_code)) THEN 1 END)
FROM contact k LEFT JOIN cur c USING (submission_id, audit_id)
UNION ALL
SELECT 'languages', count(*), count(*), 0 FROM languages
"""
