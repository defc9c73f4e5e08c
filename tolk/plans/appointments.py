"""Every delivered appointment followed up: why it isn't reported, and where it belongs.

Providers correct their deliveries with these two lists. Both give one row per appointment and
delivery, and both are stored so that the single appointments can be looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.plans.sql_views import VIEWS
from tolk.sources.tables import Sources, normalise_contact

APPOINTMENT = ["contact_id", "audit_id"]


def appointment_reasons(src: Sources) -> DataFrame:
    """Each appointment and delivery with the first reason that keeps it out of the interpreter report.

    ``reason`` is 'counted' for reported ones. An appointment whose delivery is not in the control
    table has no provider and month, and counts as superseded.
    """
    contacts = normalise_contact(src.contact).dropDuplicates(APPOINTMENT)
    deliveries = src.submission.select("submission_id", "audit_id", "org_code", "period_start", "period_end", "is_latest")
    people = src.person_n.dropDuplicates(["record_number"]).select("record_number", "preferred_code", F.lit(True).alias("person"))
    referrals = (src.referral_n.dropDuplicates(["pathway_id", "audit_id"])
                 .select("pathway_id", "audit_id", "record_number", "use_pathway", F.lit(True).alias("referral"))
                 .join(people, "record_number", "left").drop("record_number"))
    rows = (contacts.join(deliveries, ["submission_id", "audit_id"], "left")
            .join(referrals, ["pathway_id", "audit_id"], "left"))
    reason = (F.when(~C.is_true("is_latest"), "superseded delivery")
              .when(F.col("referral").isNull(), "no referral")
              .when(~C.is_true("use_pathway"), "pathway not usable")
              .when(F.col("person").isNull(), "no person")
              .when(~C.attended_treatment(), "not attended treatment")
              .when(~D.in_period("contact_date"), "outside period")
              .when(F.col("preferred_code").isNull() | F.col("treatment_code").isNull(), "language missing")
              .when(~C.language_mismatch("preferred_code", "treatment_code"), "preferred language")
              .when(~C.reportable("interpreter_code", C.REPORTED_INTERPRETER_CODES), "interpreter not recorded")
              .otherwise("counted"))
    return rows.select(*APPOINTMENT, "org_code", D.month_bucket("period_start").alias("month"), reason.alias("reason"))


def exclusion_counts(reasons: DataFrame) -> DataFrame:
    """Appointments per provider, month and reason; they add up to all appointments delivered."""
    return reasons.groupBy("org_code", "month", "reason").agg(F.count(F.lit(1)).alias("appointments"))


def relinked_contacts(src: Sources) -> DataFrame:
    """Current appointment rows, with the pathway put right where it was lost and only one can be meant.

    A link is lost if no delivery has a referral with that pathway. Candidates are the pathways that
    the same person row has in the same delivery. Adds ``lost_pathway_id`` (as delivered) and
    ``candidates``, both null for appointments whose link holds.
    """
    current = src.current.select("submission_id", "audit_id")
    known = src.referral.select("pathway_id").distinct().withColumn("known", F.lit(True))
    candidates = (src.referral.select("record_number", "audit_id", "pathway_id").distinct()
                  .groupBy("record_number", "audit_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("pathway_id").alias("only")))
    rows = (src.contact.join(current, ["submission_id", "audit_id"], "left_semi").join(known, "pathway_id", "left")
            .join(candidates, ["record_number", "audit_id"], "left"))
    lost = F.col("known").isNull()
    repaired = F.when(~lost, F.col("pathway_id")).when(F.col("n") == 1, F.col("only")).otherwise(F.col("pathway_id"))
    return rows.select(*[repaired.alias(c) if c == "pathway_id" else c for c in src.contact.columns],
                       F.when(lost, F.col("pathway_id")).alias("lost_pathway_id"),
                       F.when(lost, F.coalesce("n", F.lit(0))).cast("long").alias("candidates"))


def lost_appointments(relinked: DataFrame) -> DataFrame:
    """The appointments that had lost their link, with the pathway found (null if none or several fit)."""
    return (relinked.where(F.col("candidates").isNotNull()).dropDuplicates(APPOINTMENT)
            .select(*APPOINTMENT, "lost_pathway_id", "candidates",
                    F.when(F.col("candidates") == 1, F.col("pathway_id")).alias("pathway_id")))


# Reference SQL: every delivered appointment by the first reason that keeps it out of the report.
APPOINTMENT_EXCLUSION_AUDIT_SQL = VIEWS + """
, k AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM contact),
n AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM con),
r AS (SELECT DISTINCT ON (pathway_id, audit_id) * FROM ref),
p AS (SELECT DISTINCT ON (record_number) * FROM per)
SELECT s.org_code, CAST(date_trunc('month', s.period_start) AS DATE) AS month,
       CASE WHEN n.contact_id IS NULL THEN 'superseded delivery'
            WHEN r.pathway_id IS NULL THEN 'no referral'
            WHEN NOT r.use_pathway THEN 'pathway not usable'
            WHEN p.record_number IS NULL THEN 'no person'
            WHEN NOT n.att_treat THEN 'not attended treatment'
            WHEN (n.contact_date BETWEEN n.period_start AND n.period_end) IS NOT TRUE THEN 'outside period'
            WHEN p.preferred_code IS NULL OR n.treatment_code IS NULL THEN 'language missing'
            WHEN p.preferred_code = n.treatment_code THEN 'preferred language'
            WHEN (n.interpreter_code IN ('1', '2', '3', '4', '5')) IS NOT TRUE THEN 'interpreter not recorded'
            ELSE 'counted' END AS reason,
       count(*) AS appointments
FROM k LEFT JOIN submission s ON s.submission_id = k.submission_id AND s.audit_id = k.audit_id
LEFT JOIN n ON n.contact_id = k.contact_id AND n.audit_id = k.audit_id
LEFT JOIN r ON r.pathway_id = k.pathway_id AND r.audit_id = k.audit_id
LEFT JOIN p ON p.record_number = r.record_number
GROUP BY ALL
"""

# Reference SQL: appointments of pathways that no delivery knows, with the pathways that may be meant.
RELINK_LOST_APPOINTMENTS_SQL = """
WITH lost AS (
  SELECT DISTINCT k.contact_id, k.audit_id, k.pathway_id, k.record_number
  FROM contact k JOIN submission s ON s.submission_id = k.submission_id AND s.audit_id = k.audit_id AND s.is_latest
  WHERE NOT EXISTS (SELECT 1 FROM referral r WHERE r.pathway_id = k.pathway_id)
)
SELECT l.contact_id, l.audit_id, l.pathway_id AS lost_pathway_id, count(DISTINCT r.pathway_id) AS candidates,
       CASE WHEN count(DISTINCT r.pathway_id) = 1 THEN min(r.pathway_id) END AS pathway_id
FROM lost l LEFT JOIN referral r ON r.record_number = l.record_number AND r.audit_id = l.audit_id
GROUP BY l.contact_id, l.audit_id, l.pathway_id
"""
