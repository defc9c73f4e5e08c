"""Stored state tables: the latest state of every pathway, and the history of its versions.

A run finds the deliveries that became current or ceased to be since the last run, recomputes the
pathways in them from all current deliveries, and puts the result in the place of their stored rows.
So a resubmission that changes, takes back or withdraws something is followed exactly, and all other
pathways stay as they are. The rows and the set of deliveries that they rest on change together: a
stopped run starts over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.plans import pathways
from tolk.sinks.keyed import KeyedTables
from tolk.sinks.tables import materialize
from tolk.sources.tables import Sources

DELIVERY = ["submission_id", "audit_id"]
DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in DELIVERY])


def changed_deliveries(src: Sources, tables: KeyedTables) -> DataFrame:
    """Deliveries that became current (``sign`` 1) or ceased to be (-1) since ``tables`` last changed.

    ``tables`` keep the deliveries that they hold in a table ``deliveries``, which this brings up to date
    with the next commit.
    """
    before, now = tables.read("deliveries"), materialize(src.current.select(*DELIVERY).distinct())
    changed = materialize(now.subtract(before).withColumn("sign", F.lit(1))
                          .unionByName(before.subtract(now).withColumn("sign", F.lit(-1))))
    tables.replace("deliveries", changed.where("sign = 1"), changed)
    return changed


def _publish(src: Sources, path: str, plan: Callable[[Sources], DataFrame]) -> DataFrame:
    schema = plan(Sources(submission=src.submission, referral=src.referral)).schema
    tables = KeyedTables(src.submission.sparkSession, path, {
        "deliveries": (DELIVERY_SCHEMA, DELIVERY), "rows": (schema, ["pathway_id"])})
    changed = changed_deliveries(src, tables)
    affected = materialize(src.referral.join(changed, DELIVERY, "left_semi").select("pathway_id").distinct())
    fresh = plan(Sources(submission=src.submission, referral=src.referral.join(affected, "pathway_id", "left_semi")))
    tables.replace("rows", fresh, affected)
    tables.commit()
    return tables.read("rows")


def publish_latest_state(src: Sources, path: str) -> DataFrame:
    """Bring the stored pathway table up to date with the current deliveries; return it."""
    return _publish(src, path, pathways.pathway_latest_state)


def publish_state_history(src: Sources, path: str) -> DataFrame:
    """Bring the stored state history up to date with the current deliveries; return it."""
    return _publish(src, path, pathways.pathway_state_history)
