"""Episodes of care: treatment of one person without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolk.functions import dates as D
from tolk.operators.asof import latest_as_of
from tolk.plans.base import attended_treatment_contacts, current_referrals
from tolk.plans.sql_views import VIEWS
from tolk.sources.tables import Sources

# Written by some systems in place of an unknown date.
PLACEHOLDER_DATE = "1900-01-01"


def care_episodes(src: Sources, longest_break: int = 90) -> DataFrame:
    """Each person's appointments over all providers, split where more than ``longest_break`` days lie between two.

    ``wait_days`` runs from the person's latest referral before the episode, if that was made after the
    episode before it; so people who return wait anew. Appointments without a person or date are left out.
    """
    people = src.person_n.where("person_id IS NOT NULL").select("record_number", "person_id").distinct()
    days = (attended_treatment_contacts(src).where(F.col("contact_date") != F.lit(PLACEHOLDER_DATE).cast("date"))
            .join(people, "record_number").select("person_id", "contact_id", "contact_date").distinct())
    in_order = Window.partitionBy("person_id").orderBy("contact_date")
    before = F.lag("contact_date").over(in_order)
    starts = F.coalesce(F.datediff("contact_date", "before") > longest_break, F.lit(False))
    episodes = (days.withColumn("before", before).withColumn("starts", starts)
                .withColumn("episode", (F.sum(F.col("starts").cast("int")).over(in_order) + 1).cast("int"))
                .groupBy("person_id", "episode")
                .agg(F.min("contact_date").alias("first_date"), F.max("contact_date").alias("last_date"),
                     F.count_distinct("contact_id").alias("appointments"), F.max(F.when(F.col("starts"), F.col("before"))).alias("before")))
    referrals = current_referrals(src).join(people, "record_number").select("person_id", "referral_date").distinct()
    known = latest_as_of(episodes, referrals, "person_id", "first_date", "referral_date", ["referral_date"])
    anew = F.col("before").isNull() | (F.col("referral_date") > F.col("before"))
    return known.select("person_id", "episode", "first_date", "last_date", "appointments",
                        D.wait_days("before", "first_date").alias("break_days"),
                        F.when(anew, D.wait_days("referral_date", "first_date")).alias("wait_days"))


# Reference SQL: episodes of care with breaks of more than 90 days between them.
CARE_EPISODES_SQL = VIEWS + """
, days AS (
  SELECT DISTINCT p.person_id, k.contact_id, k.contact_date
  FROM con k JOIN per p USING (record_number)
  WHERE k.att_treat AND k.contact_date <> DATE '1900-01-01' AND p.person_id IS NOT NULL
), starts AS (
  SELECT person_id, contact_date AS first_date, before,
         row_number() OVER (PARTITION BY person_id ORDER BY contact_date) AS episode,
         lead(before) OVER (PARTITION BY person_id ORDER BY contact_date) AS last_date
  FROM (SELECT person_id, contact_date, lag(contact_date) OVER (PARTITION BY person_id ORDER BY contact_date) AS before
        FROM (SELECT DISTINCT person_id, contact_date FROM days))
  WHERE before IS NULL OR contact_date - before > 90
), counted AS (
  SELECT s.person_id, s.episode, s.first_date, max(d.contact_date) AS last_date, count(DISTINCT d.contact_id) AS appointments, s.before
  FROM starts s JOIN days d ON d.person_id = s.person_id AND d.contact_date >= s.first_date
    AND NOT EXISTS (SELECT 1 FROM starts n WHERE n.person_id = s.person_id AND n.first_date > s.first_date AND n.first_date <= d.contact_date)
  GROUP BY ALL
)
SELECT c.person_id, CAST(c.episode AS INT) AS episode, c.first_date, c.last_date, c.appointments,
       CAST(c.first_date - c.before AS INT) AS break_days,
       CAST(c.first_date - (SELECT max(r.referral_date) FROM ref r JOIN per p USING (record_number)
                            WHERE r.use_pathway AND p.person_id = c.person_id AND r.referral_date <= c.first_date
                              AND (c.before IS NULL OR r.referral_date > c.before)) AS INT) AS wait_days
FROM counted c
"""
