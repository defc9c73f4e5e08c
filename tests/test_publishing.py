"""Publishing laws: month replacement, reruns, skipped months, retraction and replay.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import golden
import pytest
from conftest import canon
from golden import d
from pyspark.sql import functions as F

from tolk.sinks import refresh
from tolk.sinks.tables import ReportTable
from tolk.sources.tables import PUBLISHED_SCHEMA

JUL, AUG, SEP = d("2023-07-01"), d("2023-08-01"), d("2023-09-01")
PUBLISHED = [
    (d("2023-06-01"), "English", 9, 9, 9, 9, 9),
    (JUL, "English", 8, 8, 8, 8, 8),
    (AUG, "English", 7, 7, 7, 7, 7),
    (AUG, "Polish", 6, 6, 6, 6, 6),
]


def _root() -> str:
    return tempfile.mkdtemp(prefix="tolk-test-reports-")


def test_refresh_replaces_exactly_the_window_and_reruns_cleanly(spark):
    src = golden.sources(spark, published=PUBLISHED)
    root = _root()
    first = canon(refresh.monthly_refresh(src, root)[refresh.TOP_LANGUAGES].read().collect())
    expected = canon([r for r in PUBLISHED if r[0] < AUG] + golden.TOP_LANGUAGES)
    assert first == expected
    again = canon(refresh.monthly_refresh(src, root)[refresh.TOP_LANGUAGES].read().collect())
    assert again == expected
    tables = refresh.monthly_refresh(src, root)
    assert canon(tables["average_waits"].read().collect()) == canon(golden.AVERAGE_WAITS)
    assert canon(tables["treatment_outcomes"].read().collect()) == canon(golden.TREATMENT_OUTCOMES)


def test_refresh_after_a_skipped_month_loses_nothing(spark):
    root = _root()
    early_sub = [r for r in golden.SUBMISSION if r[3] < SEP]
    early = golden.sources(spark, submission=early_sub, published=PUBLISHED)
    refresh.monthly_refresh(early, root, names=[refresh.TOP_LANGUAGES])
    late = golden.sources(spark, published=PUBLISHED)
    out = refresh.monthly_refresh(late, root, names=[refresh.TOP_LANGUAGES])
    months = {r.month for r in out[refresh.TOP_LANGUAGES].read().collect()}
    assert months == {d("2023-06-01"), JUL, AUG, SEP}


def test_window_month_without_rows_is_removed(spark):
    table = ReportTable(spark, _root(), "t", PUBLISHED_SCHEMA)
    table.seed(spark.createDataFrame(PUBLISHED, PUBLISHED_SCHEMA))
    empty = spark.createDataFrame([], PUBLISHED_SCHEMA)
    table.replace_months(empty, [AUG])
    assert table.months() == [d("2023-06-01"), JUL]
    assert table.read().where(F.col("month") == AUG).count() == 0


def test_failed_publish_leaves_the_table_unchanged(spark):
    table = ReportTable(spark, _root(), "t", PUBLISHED_SCHEMA)
    table.seed(spark.createDataFrame(PUBLISHED, PUBLISHED_SCHEMA))
    before = canon(table.read().collect())
    bad = spark.createDataFrame(PUBLISHED, PUBLISHED_SCHEMA).withColumn(
        "count_referrals", F.raise_error("executor lost"))
    with pytest.raises(Exception):
        table.replace_months(bad, [AUG])
    assert canon(table.read().collect()) == before


def test_retract_removes_one_stored_month_per_application(spark):
    table = ReportTable(spark, _root(), "t", PUBLISHED_SCHEMA)
    assert table.retract_latest_month() is None
    table.seed(spark.createDataFrame(PUBLISHED + [PUBLISHED[-1]], PUBLISHED_SCHEMA))
    assert table.retract_latest_month() == AUG
    assert table.months() == [d("2023-06-01"), JUL]
    assert table.retract_latest_month() == JUL
    assert canon(table.read().collect()) == canon(PUBLISHED[:1])


def test_a_read_error_stops_the_refresh_and_a_rerun_mends_it(spark, monkeypatch):
    src, root = golden.sources(spark, published=PUBLISHED), _root()
    names = [refresh.TOP_LANGUAGES]
    before = canon(refresh.monthly_refresh(src, root, names=names)[refresh.TOP_LANGUAGES].read().collect())
    good = refresh.REPORTS[refresh.TOP_LANGUAGES]
    monkeypatch.setitem(refresh.REPORTS, refresh.TOP_LANGUAGES, lambda s, w: good(s, w).withColumn(
        "count_referrals", F.raise_error("read timed out").cast("long")))
    with pytest.raises(Exception):
        refresh.monthly_refresh(src, root, names=names)
    monkeypatch.undo()
    table = refresh.report_table(src, root, refresh.TOP_LANGUAGES)
    assert canon(table.read().collect()) == before
    assert canon(refresh.monthly_refresh(src, root, names=names)[refresh.TOP_LANGUAGES].read().collect()) == before


def _replayed(src) -> list:
    from tolk.operators.window import all_months
    from tolk.plans.top_languages import top_languages
    history = [tuple(r) for r in top_languages(src, all_months()).collect()]
    return canon([r for r in PUBLISHED if r[0] < JUL] + history)


def test_replay_equals_the_history_and_starts_anew_on_changed_data(spark):
    root, early = _root(), golden.sources(spark, submission=[r for r in golden.SUBMISSION if r[3] < SEP],
                                          published=PUBLISHED)
    assert canon(refresh.replay_refreshes(early, root)[refresh.TOP_LANGUAGES].read().collect()) == _replayed(early)
    full = golden.sources(spark, published=PUBLISHED)
    fewer = golden.sources(spark, published=PUBLISHED, referral=golden.REFERRAL[:-1])
    for src in (full, fewer, full):
        assert canon(refresh.replay_refreshes(src, root)[refresh.TOP_LANGUAGES].read().collect()) == _replayed(src)


def test_a_replay_joins_referrals_to_their_people_once(spark, monkeypatch):
    from tolk.plans import base
    joins, join = [], base.attach_person
    monkeypatch.setattr(base, "attach_person", lambda *args: joins.append(1) or join(*args))
    src = golden.sources(spark, published=PUBLISHED)
    assert canon(refresh.replay_refreshes(src, _root())[refresh.TOP_LANGUAGES].read().collect()) == _replayed(golden.sources(spark))
    assert len(joins) == 3  # besides one for the table's schema and one for the expected rows


def test_a_stopped_replay_resumes_at_the_first_month_not_replayed(spark, monkeypatch):
    src, root, seen = golden.sources(spark, published=PUBLISHED), _root(), []
    good = refresh.REPORTS[refresh.TOP_LANGUAGES]

    def report(s, window):
        if window.anchor is not None:
            seen.append(window.anchor)
            if len(seen) == 3:
                raise RuntimeError("stopped")
        return good(s, window)

    monkeypatch.setitem(refresh.REPORTS, refresh.TOP_LANGUAGES, report)
    with pytest.raises(RuntimeError):
        refresh.replay_refreshes(src, root)
    table = refresh.replay_refreshes(src, root)[refresh.TOP_LANGUAGES]
    assert seen == [JUL, AUG, SEP, SEP]
    assert canon(table.read().collect()) == _replayed(src)


def test_the_monthly_routine_reads_the_history_of_pathways_once(spark, monkeypatch):
    from tolk.plans import discharges, waits
    read = []
    for module, name in ((waits, "treatment_contact_rows"), (discharges, "language_votes")):
        plan = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, _name=name, _plan=plan, **more: read.append(_name) or _plan(*args, **more))
    rows = refresh.monthly_routine(golden.sources(spark, published=PUBLISHED), _root())
    waits_of = {(r.month, r.measure): r.value for r in rows.where("step = 4 AND report = 'average_waits'").collect()}
    assert {(r[0], "avg_wait_to_first_eng"): r[4] for r in golden.AVERAGE_WAITS}.items() <= waits_of.items()
    assert sorted(read) == ["language_votes", "treatment_contact_rows"]


def test_catch_up_fills_gaps_and_leaves_stored_months(spark):
    src, root = golden.sources(spark, published=PUBLISHED), _root()
    mark = (JUL, "English", 1, 2, 3, 4, 5)
    table = ReportTable(spark, root, refresh.TOP_LANGUAGES, PUBLISHED_SCHEMA)
    table.seed(spark.createDataFrame([mark, (SEP, "English", 1, 2, 3, 4, 5)], PUBLISHED_SCHEMA))
    refresh.catch_up(src, root)
    assert table.months() == [JUL, AUG, SEP]
    assert tuple(table.read().where(F.col("month") == F.lit(JUL)).first()) == mark
    for name in refresh.REPORTS:
        stored = refresh.report_table(src, root, name)
        before = canon(stored.read().collect())
        if name != refresh.TOP_LANGUAGES:
            from tolk.operators.window import all_months
            assert before == canon(refresh.REPORTS[name](src, all_months()).collect())


def test_a_chosen_window_replaces_exactly_its_months(spark):
    src, root = golden.sources(spark, published=PUBLISHED), _root()
    tables = refresh.monthly_refresh(src, root, offset=-2, lookback=1)
    kept = {r.month: r.count_referrals for r in tables[refresh.TOP_LANGUAGES].read().collect()
            if r.month == AUG and r.preferred_lang == "English"}
    assert kept == {AUG: 7}
    values = refresh.report_values(tables)
    assert values.select("report", "month", "category", "end_code", "measure").distinct().count() == values.count()
    gone = {r.report: r for r in refresh.retract_reports(tables).collect()}
    assert gone[refresh.TOP_LANGUAGES].removed_month == AUG and gone[refresh.TOP_LANGUAGES].rows_removed == 2


def test_refresh_is_safe_to_rerun_on_the_test_tables(spark, sf_dir):
    from tolk.sources.tables import load_sources
    src = load_sources(spark, sf_dir, with_published=True)
    root = _root()
    one = canon(refresh.monthly_refresh(src, root)[refresh.TOP_LANGUAGES].read().collect())
    two = canon(refresh.monthly_refresh(src, root)[refresh.TOP_LANGUAGES].read().collect())
    assert one == two
    assert dt.date(2024, 4, 1) in {r[0] for r in one}


def test_stored_state_follows_resubmissions(spark):
    from tolk.plans import pathways
    from tolk.sinks import state
    early = golden.sources(spark, submission=[r for r in golden.SUBMISSION if r[3] < SEP])
    full = golden.sources(spark)
    root = _root()
    for src in (early, full, full, early, full):  # deliveries come, stay, and are withdrawn
        for plan, publish in ((pathways.pathway_latest_state, state.publish_latest_state),
                              (pathways.pathway_state_history, state.publish_state_history)):
            assert canon(publish(src, f"{root}/{plan.__name__}").collect()) == canon(plan(src).collect())
