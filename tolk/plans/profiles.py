"""Data-quality profiles of the deliveries: completeness, repeats, orphans, spellings, gaps.

They report problems instead of stopping on them, and each aggregates before it joins, so the
work is one or two shuffles of the raw rows however dirty they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.functions import dates as D
from tolk.functions.ratios import safe_ratio
from tolk.operators.snapshot import bounded_broadcast
from tolk.plans.base import attended_treatment_contacts, current_contacts, current_referrals
from tolk.plans.sql_views import VIEWS
from tolk.sinks.tables import materialize
from tolk.sources.tables import FLAG_COLUMNS, Sources

PLACEHOLDER_BEFORE = "1990-01-01"


def delivery_completeness(src: Sources) -> DataFrame:
    """Deliveries and current deliveries per provider and month, with a status.

    Months run from each provider's first period to the newest period of any provider;
    months without rows appear with zero deliveries and status 'missing'.
    """
    sub = src.submission.withColumn("month", D.month_bucket("period_start"))
    newest = sub.select(F.max("month")).scalar()
    spans = (sub.groupBy("org_code").agg(F.min("month").alias("first"))
             .select("org_code", F.explode(F.sequence("first", newest,
                                                      F.expr("INTERVAL 1 MONTH"))).alias("month")))
    counts = sub.groupBy("org_code", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(C.is_true("is_latest"), 1)).alias("current"))
    rows = spans.join(counts, ["org_code", "month"], "left").select(
        "org_code", "month", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.coalesce("current", F.lit(0)).alias("current"))
    status = (F.when(F.col("deliveries") == 0, "missing")
              .when(F.col("current") == 0, "no_current")
              .when(F.col("current") > 1, "several_current").otherwise("ok"))
    return rows.withColumn("status", status)


def _distinct_contacts(src: Sources) -> DataFrame:
    """Current appointments, repeats of one appointment in one delivery collapsed."""
    return current_contacts(src).dropDuplicates(["contact_id", "audit_id"])


def most_frequent_pathway(counts: DataFrame) -> str | None:
    """The pathway id with the largest sum of ``n`` (ties: the smallest id)."""
    best = (counts.groupBy("pathway_id").agg(F.sum("n").alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), "pathway_id")).alias("b"))
            .select("b.pathway_id").first())
    return None if best is None else best[0]


def orphan_contacts(src: Sources) -> DataFrame:
    """Current appointments without a referral row of the same pathway and delivery.

    Appointments are first counted per pathway and delivery (a partial aggregate, so the
    placeholder pathway becomes one row per delivery), and only those counts meet the
    referral keys.
    """
    per_key = materialize(_distinct_contacts(src).groupBy("month", "org_code", "pathway_id", "audit_id")
                          .agg(F.count(F.lit(1)).alias("n")))
    placeholder = most_frequent_pathway(per_key)
    keys = (src.referral.select("pathway_id", "audit_id").dropDuplicates()
            .withColumn("has_referral", F.lit(True)))
    rows = per_key.join(keys, ["pathway_id", "audit_id"], "left")
    orphan = F.col("has_referral").isNull()
    return rows.groupBy("month", "org_code").agg(
        F.sum("n").cast("long").alias("contacts"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphans"),
        F.coalesce(F.sum(F.when(orphan & (F.col("pathway_id") == F.lit(placeholder)),
                                F.col("n"))), F.lit(0)).cast("long")
        .alias("placeholder_orphans"))


def unknown_language_codes(src: Sources) -> DataFrame:
    """Raw language codes of current rows that the lookup does not resolve as written."""
    people = (src.person.join(src.current, ["submission_id", "audit_id"])
              .dropDuplicates(["record_number"])
              .select(F.lit("preferred").alias("role"), F.col("preferred_code").alias("raw_code")))
    contacts = (src.contact.join(src.current, ["submission_id", "audit_id"])
                .dropDuplicates(["contact_id", "audit_id"])
                .select(F.lit("treatment").alias("role"), F.col("treatment_code").alias("raw_code")))
    counts = (people.unionByName(contacts).groupBy("role", "raw_code")
              .agg(F.count(F.lit(1)).alias("rows")))
    exact = bounded_broadcast(src.languages.select(F.col("language_code").alias("raw_code"),
                                                   F.lit(True).alias("exact")))
    normalised = src.languages_lookup.select(F.col("language_code").alias("norm"),
                                             F.lit(True).alias("after"))
    rows = (counts.join(exact, "raw_code", "left")
            .withColumn("norm", C.language_code("raw_code"))
            .join(normalised, "norm", "left"))
    return (rows.where(F.col("exact").isNull())
            .select("role", "raw_code", "rows",
                    F.coalesce("after", F.lit(False)).alias("resolves_after_normalising")))


def duplicate_row_counts(src: Sources) -> DataFrame:
    """Rows, whole-row distinct rows and exact repeats per delivered table and submission."""
    out = None
    for name in ("referral", "person", "contact"):
        df = getattr(src, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = per_row.groupBy("submission_id").agg(
            F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        counts = counts.select(F.lit(name).alias("table_name"), "submission_id", "rows",
                               "distinct_rows",
                               (F.col("rows") - F.col("distinct_rows")).alias("repeated"))
        out = counts if out is None else out.unionByName(counts)
    return out


def out_of_period_contacts(src: Sources) -> DataFrame:
    """Current appointments per delivery month by where their date falls against the period."""
    c = _distinct_contacts(src)
    d = F.col("contact_date")
    return c.groupBy("month").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(D.in_period(d), 1)).alias("in_period"),
        F.count(F.when(d < F.col("period_start"), 1)).alias("before_period"),
        F.count(F.when(d > F.col("period_end"), 1)).alias("after_period"),
        F.count(F.when(d.isNull(), 1)).alias("missing_date"),
        F.count(F.when(d < F.lit(PLACEHOLDER_BEFORE).cast("date"), 1)).alias("before_1990"))


def negative_waits(src: Sources) -> DataFrame:
    """Current usable pathways with a first session or treatment appointment before referral."""
    refs = current_referrals(src).dropDuplicates(["pathway_id", "audit_id"])
    earliest = (attended_treatment_contacts(src).groupBy("pathway_id", "audit_id")
                .agg(F.min("contact_date").alias("earliest")))
    rows = refs.join(earliest, ["pathway_id", "audit_id"], "left")
    early_session = F.coalesce(F.col("first_session_date") < F.col("referral_date"), F.lit(False))
    early_contact = F.coalesce(F.col("earliest") < F.col("referral_date"), F.lit(False))
    return (rows.where(early_session | early_contact)
            .select("pathway_id", "audit_id", "referral_date",
                    D.wait_days("referral_date", "first_session_date").alias("first_gap"),
                    F.when(early_contact, D.wait_days("referral_date", "earliest"))
                    .alias("earliest_contact_gap")))


# Referral columns that identify a delivery rather than describe the pathway.
DELIVERY_KEYS = ["submission_id", "audit_id", "record_number"]


def superseded_delivery_diff(src: Sources) -> DataFrame:
    """Pathways added, dropped and changed between a superseded and the current delivery."""
    newest = F.max(F.struct(F.col("received_at").isNotNull().alias("dated"), "received_at", "submission_id", "audit_id"))
    of = ["org_code", "period_start"]
    prev = src.submission.where(~C.is_true("is_latest")).groupBy(*of).agg(newest.alias("p"))
    cur = src.submission.where(C.is_true("is_latest")).groupBy(*of).agg(newest.alias("c"))
    pairs = prev.join(cur, ["org_code", "period_start"]).select(
        "org_code", "period_start",
        F.col("p.submission_id").alias("previous_submission_id"),
        F.col("p.audit_id").alias("prev_audit"),
        F.col("c.submission_id").alias("current_submission_id"),
        F.col("c.audit_id").alias("cur_audit"))
    state = [c for c in src.referral.columns if c not in ("pathway_id", *DELIVERY_KEYS)]

    def side(sid: str, aud: str, tag: str) -> DataFrame:
        rows = src.referral
        joined = rows.join(pairs, (rows.submission_id == pairs[sid]) & (rows.audit_id == pairs[aud]))
        return joined.select("org_code", "period_start", "previous_submission_id",
                             "current_submission_id", "pathway_id",
                             F.struct(*state).alias(tag)).dropDuplicates(
            ["org_code", "period_start", "previous_submission_id", "current_submission_id",
             "pathway_id"])

    keys = ["org_code", "period_start", "previous_submission_id", "current_submission_id",
            "pathway_id"]
    both = side("previous_submission_id", "prev_audit", "old").join(
        side("current_submission_id", "cur_audit", "new"), keys, "full")
    diff = both.groupBy("org_code", "period_start", "previous_submission_id",
                        "current_submission_id").agg(
        F.count(F.when(F.col("old").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("new").isNull(), 1)).alias("dropped"),
        F.count(F.when(F.col("old").isNotNull() & F.col("new").isNotNull()
                       & ~F.col("old").eqNullSafe(F.col("new")), 1)).alias("changed"))
    all_pairs = pairs.select("org_code", "period_start", "previous_submission_id",
                             "current_submission_id")
    out = all_pairs.join(diff, ["org_code", "period_start", "previous_submission_id",
                                "current_submission_id"], "left")
    return out.select("org_code", D.month_bucket("period_start").alias("month"),
                      "previous_submission_id", "current_submission_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("added", "dropped", "changed")])


def flag_spelling_profile(src: Sources) -> DataFrame:
    """Every raw spelling of each referral flag column, its count and its boolean reading."""
    long = src.referral.select(*FLAG_COLUMNS).unpivot(
        [], FLAG_COLUMNS, "column_name", "raw_value")
    return (long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("normalised", C.flag("raw_value")))


CODE_COLUMNS = ["attendance_code", "appointment_type", "interpreter_code"]


def code_spelling_profile(src: Sources) -> DataFrame:
    """Every raw spelling of the appointment code columns, its count and whether it counts."""
    long = src.contact.select(*CODE_COLUMNS).unpivot([], CODE_COLUMNS, "column_name", "raw_value")
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    v, name = F.col("raw_value"), F.col("column_name")
    accepted = (F.when(name == "attendance_code", C.is_attended(C.code(v)))
                .when(name == "appointment_type", C.is_treatment(C.code(v)))
                .otherwise(F.coalesce(C.interpreter_code(v)
                                      .isin(C.REPORTED_INTERPRETER_CODES), F.lit(False))))
    return counts.withColumn("accepted", accepted)


def treatment_count_reconciliation(src: Sources) -> DataFrame:
    """Pathway rows whose reported treatment count differs from the appointments delivered.

    delivered = distinct attended treatment appointments of the pathway, from current
    deliveries of any month, dated on or before the row's period end. Computed without pairing
    rows and appointments: each appointment counts once at its earliest date, appointments are
    summed per pathway and day (partial aggregates, so even a pathway holding a third of all
    appointments becomes at most one row per day), and a running sum per pathway over days gives
    every referral row its count.
    """
    refs = (current_referrals(src).where(F.col("treatment_contacts").isNotNull())
            .dropDuplicates(["pathway_id", "audit_id"])
            .select("pathway_id", "audit_id", "treatment_contacts", "period_end"))
    firsts = (attended_treatment_contacts(src).where(F.col("contact_date").isNotNull())
              .groupBy("pathway_id", "contact_id").agg(F.min("contact_date").alias("d")))
    per_day = (firsts.groupBy("pathway_id", "d").agg(F.count(F.lit(1)).alias("one"))
               .join(refs.select("pathway_id").distinct(), "pathway_id", "left_semi"))
    events = (per_day.select("pathway_id", F.col("d").alias("at"), F.lit(0).alias("kind"),
                             "one", F.lit(None).cast("long").alias("audit_id"),
                             F.lit(None).cast("int").alias("treatment_contacts"))
              .unionByName(refs.select("pathway_id", F.col("period_end").alias("at"),
                                       F.lit(1).alias("kind"), F.lit(0).cast("long").alias("one"),
                                       "audit_id", "treatment_contacts")))
    w = (Window.partitionBy("pathway_id").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.withColumn("delivered", F.sum("one").over(w)).where(F.col("kind") == 1)
    return (counted.where(F.col("delivered") != F.col("treatment_contacts"))
            .select("pathway_id", "audit_id", "treatment_contacts",
                    F.col("delivered").cast("long").alias("delivered"),
                    (F.col("treatment_contacts") - F.col("delivered")).cast("long")
                    .alias("difference")))


def language_mismatch_by_provider(src: Sources) -> DataFrame:
    """Share of attended treatment appointments not held in the preferred language."""
    contacts = (attended_treatment_contacts(src).dropDuplicates(["contact_id", "audit_id"])
                .where(D.in_period("contact_date")))
    people = src.person_n.dropDuplicates(["record_number"]).select("record_number",
                                                                   "preferred_code")
    rows = contacts.join(people, "record_number", "inner")
    both = F.col("preferred_code").isNotNull() & F.col("treatment_code").isNotNull()
    agg = rows.groupBy("org_code", "month").agg(
        F.count(F.when(both, 1)).alias("appointments"),
        F.count(F.when(both & (F.col("preferred_code") != F.col("treatment_code")), 1))
        .alias("mismatched"))
    return agg.select("org_code", "month", "appointments", "mismatched",
                      safe_ratio("mismatched", "appointments").alias("share"))


# Reference SQL -------------------------------------------------------------------------------

# Reference SQL: deliveries per provider and month, with gaps filled.
DELIVERY_COMPLETENESS_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('month', period_start) AS DATE) AS month FROM submission),
spans AS (
  SELECT org_code, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM s),
                                               INTERVAL 1 MONTH)) AS DATE) AS month
  FROM s GROUP BY org_code
), c AS (
  SELECT org_code, month, count(*) AS deliveries, count(CASE WHEN is_latest THEN 1 END) AS current
  FROM s GROUP BY org_code, month
)
SELECT org_code, month, coalesce(deliveries, 0) AS deliveries, coalesce(current, 0) AS current,
       CASE WHEN coalesce(deliveries, 0) = 0 THEN 'missing'
            WHEN coalesce(current, 0) = 0 THEN 'no_current'
            WHEN current > 1 THEN 'several_current' ELSE 'ok' END AS status
FROM spans LEFT JOIN c USING (org_code, month)
"""

# Reference SQL: orphan appointments per month and provider.
ORPHAN_CONTACTS_SQL = VIEWS + """
, k AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM con),
top AS (SELECT pathway_id FROM k GROUP BY pathway_id ORDER BY count(*) DESC, pathway_id LIMIT 1),
keys AS (SELECT DISTINCT pathway_id, audit_id FROM referral)
SELECT k.month, k.org_code, count(*) AS contacts,
       count(CASE WHEN keys.pathway_id IS NULL THEN 1 END) AS orphans,
       count(CASE WHEN keys.pathway_id IS NULL AND k.pathway_id = (SELECT pathway_id FROM top)
                  THEN 1 END) AS placeholder_orphans
FROM k LEFT JOIN keys ON keys.pathway_id = k.pathway_id AND keys.audit_id = k.audit_id
GROUP BY k.month, k.org_code
"""

# Reference SQL: raw language codes that do not resolve as written.
UNKNOWN_LANGUAGE_CODES_SQL = VIEWS + """
, raw AS (
  SELECT 'preferred' AS role, preferred_code AS raw_code
  FROM (SELECT DISTINCT ON (record_number) p.* FROM person p JOIN cur USING (submission_id, audit_id))
  UNION ALL
  SELECT 'treatment', treatment_code
  FROM (SELECT DISTINCT ON (contact_id, audit_id) k.* FROM contact k
        JOIN cur USING (submission_id, audit_id))
)
SELECT role, raw_code, count(*) AS rows,
       coalesce(lower(rtrim(raw_code)) IN (SELECT language_code FROM lang), false)
         AS resolves_after_normalising
FROM raw
WHERE raw_code IS NULL OR raw_code NOT IN (SELECT language_code FROM languages)
GROUP BY role, raw_code
"""

# Reference SQL: exact repeated rows per table and submission.
DUPLICATE_ROW_COUNTS_SQL = """
WITH r AS (SELECT submission_id, count(*) AS n FROM referral GROUP BY ALL),
p AS (SELECT submission_id, count(*) AS n FROM person GROUP BY ALL),
c AS (SELECT submission_id, count(*) AS n FROM contact GROUP BY ALL),
dr AS (SELECT submission_id, count(*) AS d FROM (SELECT DISTINCT * FROM referral) GROUP BY ALL),
dp AS (SELECT submission_id, count(*) AS d FROM (SELECT DISTINCT * FROM person) GROUP BY ALL),
dc AS (SELECT submission_id, count(*) AS d FROM (SELECT DISTINCT * FROM contact) GROUP BY ALL)
SELECT 'referral' AS table_name, submission_id, n AS rows, d AS distinct_rows, n - d AS repeated
FROM r JOIN dr USING (submission_id)
UNION ALL SELECT 'person', submission_id, n, d, n - d FROM p JOIN dp USING (submission_id)
UNION ALL SELECT 'contact', submission_id, n, d, n - d FROM c JOIN dc USING (submission_id)
"""

# Reference SQL: current appointments by where their date falls against the period.
OUT_OF_PERIOD_CONTACTS_SQL = VIEWS + """
, k AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM con)
SELECT month, count(*) AS contacts,
       count(CASE WHEN contact_date BETWEEN period_start AND period_end THEN 1 END) AS in_period,
       count(CASE WHEN contact_date < period_start THEN 1 END) AS before_period,
       count(CASE WHEN contact_date > period_end THEN 1 END) AS after_period,
       count(CASE WHEN contact_date IS NULL THEN 1 END) AS missing_date,
       count(CASE WHEN contact_date < DATE '1990-01-01' THEN 1 END) AS before_1990
FROM k GROUP BY month
"""

# Reference SQL: pathways with a first session or treatment appointment before referral.
NEGATIVE_WAITS_SQL = VIEWS + """
, r AS (SELECT DISTINCT ON (pathway_id, audit_id) * FROM ref WHERE use_pathway),
early AS (
  SELECT r.pathway_id, r.audit_id, min(k.contact_date) AS earliest
  FROM r JOIN con k ON k.pathway_id = r.pathway_id AND k.audit_id = r.audit_id
  WHERE k.att_treat AND k.contact_date < r.referral_date
  GROUP BY r.pathway_id, r.audit_id
)
SELECT r.pathway_id, r.audit_id, r.referral_date,
       CAST(datediff('day', r.referral_date, r.first_session_date) AS INT) AS first_gap,
       CAST(datediff('day', r.referral_date, e.earliest) AS INT) AS earliest_contact_gap
FROM r LEFT JOIN early e USING (pathway_id, audit_id)
WHERE r.first_session_date < r.referral_date OR e.earliest IS NOT NULL
"""

# Reference SQL: spellings of the referral flags.
FLAG_SPELLING_PROFILE_SQL = """
WITH long AS (
  SELECT 'use_pathway' AS column_name, use_pathway AS raw_value FROM referral
  UNION ALL SELECT 'completed', completed FROM referral
  UNION ALL SELECT 'recovered', recovered FROM referral
  UNION ALL SELECT 'improved', improved FROM referral
  UNION ALL SELECT 'not_caseness', not_caseness FROM referral
)
SELECT column_name, raw_value, count(*) AS rows,
       CASE WHEN lower(trim(raw_value)) IN ('true', '1') THEN true
            WHEN lower(trim(raw_value)) IN ('false', '0') THEN false END AS normalised
FROM long GROUP BY column_name, raw_value
"""

# Reference SQL: spellings of the appointment codes.
CODE_SPELLING_PROFILE_SQL = """
WITH long AS (
  SELECT 'attendance_code' AS column_name, attendance_code AS raw_value FROM contact
  UNION ALL SELECT 'appointment_type', appointment_type FROM contact
  UNION ALL SELECT 'interpreter_code', interpreter_code FROM contact
)
SELECT column_name, raw_value, count(*) AS rows,
       coalesce(CASE column_name
         WHEN 'attendance_code' THEN rtrim(raw_value) IN ('5', '05', '6', '06')
         WHEN 'appointment_type' THEN rtrim(raw_value) IN ('2', '02', ' 2', '3', '03', ' 3', '5', '05', ' 5')
         ELSE upper(rtrim(raw_value)) IN ('1', '2', '3', '4', '5') END, false) AS accepted
FROM long GROUP BY column_name, raw_value
"""

# Reference SQL: reported against delivered treatment appointments, by brute force.
TREATMENT_COUNT_RECONCILIATION_SQL = VIEWS + """
, r AS (SELECT DISTINCT ON (pathway_id, audit_id) * FROM ref
        WHERE use_pathway AND treatment_contacts IS NOT NULL),
d AS (
  SELECT r.pathway_id, r.audit_id, count(DISTINCT k.contact_id) AS delivered
  FROM r LEFT JOIN con k ON k.pathway_id = r.pathway_id AND k.att_treat
                         AND k.contact_date <= r.period_end
  GROUP BY r.pathway_id, r.audit_id
)
SELECT r.pathway_id, r.audit_id, r.treatment_contacts, d.delivered,
       r.treatment_contacts - d.delivered AS difference
FROM r JOIN d USING (pathway_id, audit_id)
WHERE d.delivered <> r.treatment_contacts
"""

# Reference SQL: share of appointments not in the preferred language per provider and month.
LANGUAGE_MISMATCH_BY_PROVIDER_SQL = VIEWS + """
, k AS (SELECT DISTINCT ON (contact_id, audit_id) * FROM con
        WHERE att_treat AND contact_date BETWEEN period_start AND period_end),
p AS (SELECT DISTINCT ON (record_number) * FROM per)
SELECT k.org_code, k.month,
  count(CASE WHEN p.preferred_code IS NOT NULL AND k.treatment_code IS NOT NULL THEN 1 END) AS appointments,
  count(CASE WHEN p.preferred_code <> k.treatment_code THEN 1 END) AS mismatched,
  CASE WHEN count(CASE WHEN p.preferred_code IS NOT NULL AND k.treatment_code IS NOT NULL THEN 1 END) = 0
       THEN NULL
       ELSE count(CASE WHEN p.preferred_code <> k.treatment_code THEN 1 END)
            / count(CASE WHEN p.preferred_code IS NOT NULL AND k.treatment_code IS NOT NULL THEN 1 END)
  END AS share
FROM k JOIN p USING (record_number)
GROUP BY k.org_code, k.month
"""


# Reference SQL: what changed between each superseded delivery and the current one.
SUPERSEDED_DELIVERY_DIFF_SQL = """
WITH newest AS (
  SELECT org_code, period_start, coalesce(is_latest, false) AS current, submission_id, audit_id FROM submission
  QUALIFY row_number() OVER (PARTITION BY org_code, period_start, coalesce(is_latest, false)
                             ORDER BY received_at DESC NULLS LAST, submission_id DESC) = 1
), pairs AS (
  SELECT p.org_code, p.period_start, p.submission_id AS previous_id, p.audit_id AS previous_audit,
         c.submission_id AS current_id, c.audit_id AS current_audit
  FROM newest p JOIN newest c USING (org_code, period_start) WHERE c.current AND NOT p.current
), states AS (
  SELECT DISTINCT submission_id, audit_id, pathway_id,
         row(referral_date, first_session_date, discharge_date, end_code, treatment_contacts, use_pathway, completed,
             recovered, improved, not_caseness) AS state
  FROM referral
), old AS (SELECT p.current_id, s.pathway_id, s.state FROM pairs p JOIN states s ON s.submission_id = p.previous_id AND s.audit_id = p.previous_audit),
new AS (SELECT p.current_id, s.pathway_id, s.state FROM pairs p JOIN states s ON s.submission_id = p.current_id AND s.audit_id = p.current_audit),
diff AS (
  SELECT current_id, count(*) FILTER (old.state IS NULL) AS added, count(*) FILTER (new.state IS NULL) AS dropped,
         count(*) FILTER (old.state IS NOT NULL AND new.state IS NOT NULL AND old.state IS DISTINCT FROM new.state) AS changed
  FROM old FULL JOIN new USING (current_id, pathway_id) GROUP BY current_id
)
SELECT p.org_code, CAST(date_trunc('month', p.period_start) AS DATE) AS month, p.previous_id AS previous_submission_id,
       p.current_id AS current_submission_id, coalesce(d.added, 0) AS added, coalesce(d.dropped, 0) AS dropped, coalesce(d.changed, 0) AS changed
FROM pairs p LEFT JOIN diff d USING (current_id)
"""
