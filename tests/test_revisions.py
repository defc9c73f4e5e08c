"""Report tables and state tables that follow deliveries, against full recomputation."""

from __future__ import annotations

import random
import tempfile

import pytest
from conftest import canon
from pyspark.sql import functions as F

from tolk.operators.window import all_months
from tolk.sinks import refresh, revisions
from tolk.sources.tables import Sources, load_sources


def _with_random_deliveries(src: Sources, seed: int) -> Sources:
    """At most one random delivery of each provider and month is current, sometimes none."""
    rng = random.Random(seed)
    months: dict = {}
    for r in src.submission.collect():
        months.setdefault((r.org_code, r.period_start), []).append(r.submission_id)
    chosen = [rng.choice(ids) for _, ids in sorted(months.items()) if rng.random() < 0.8]
    submission = src.submission.withColumn("is_latest", F.col("submission_id").isin(chosen))
    return Sources(submission=submission, referral=src.referral, person=src.person, contact=src.contact, languages=src.languages)


def test_reports_follow_random_resubmissions(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(revisions, "KEPT_CONTACTS", 2)  # so most withdrawals leave too few appointments
    given, root = load_sources(spark, sf_dir), tempfile.mkdtemp(prefix="tolk-test-reports-")
    for seed in (2, 3, 4):
        src = _with_random_deliveries(given, seed)
        tables = revisions.follow_deliveries(src, root)
        for name, table in tables.items():
            assert canon(table.read().collect()) == canon(refresh.REPORTS[name](src, all_months()).collect()), (name, seed)


def test_jobs_share_a_folder_of_report_tables(spark, sf_dir):
    from tolk import jobs
    root = tempfile.mkdtemp(prefix="tolk-test-reports-")
    first = canon(jobs.monthly_refresh(spark, sf_dir, reports=root).collect())
    removed = {r.report: r.removed_month for r in jobs.retract_all_reports(spark, sf_dir, reports=root).collect()}
    assert set(removed.values()) == {max(r[0] for r in first)}
    caught_up = jobs.catch_up_all_reports(spark, sf_dir, reports=root)
    assert {r.table_name for r in caught_up.where(F.col("month") == removed["top_languages"]).collect()} == set(removed)
    assert canon(jobs.monthly_refresh(spark, sf_dir, reports=root).collect()) == first
