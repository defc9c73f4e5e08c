"""Approximate dashboard tiles over raw current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.operators.sketches import approx_distinct, heavy_hitters
from tolk.plans.base import current_contacts
from tolk.sources.tables import Sources


def approx_pathways_per_provider(src: Sources) -> DataFrame:
    """Approximate distinct pathways with appointments per provider and month."""
    return approx_distinct(current_contacts(src), ["org_code", "month"], "pathway_id", "pathways")


def approx_people_by_language(src: Sources) -> DataFrame:
    """Approximate distinct people per month and preferred language name (null a group)."""
    people = src.person_n.join(src.current, ["submission_id", "audit_id"])
    names = src.languages_lookup.select(F.col("language_code").alias("preferred_code"),
                                        F.col("language_name").alias("preferred_lang"))
    rows = people.join(names, "preferred_code", "left")
    return approx_distinct(rows, ["month", "preferred_lang"], "person_id", "people")


def approx_top_treatment_languages(src: Sources, k: int = 10,
                                   min_share: float = 0.005) -> DataFrame:
    """Most frequent treatment languages of attended appointments per month (up to k).

    Shares are taken of all the month's attended appointments, those without a code included.
    """
    rows = current_contacts(src).where(C.is_attended("attendance_code"))
    return heavy_hitters(rows, ["month"], "treatment_code", k, "appointments", min_share)
