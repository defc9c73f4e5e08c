"""Edge cases of the report semantics, each on a few rows built for the test.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import golden
from golden import d
from pyspark.sql import functions as F

from tolk.operators.window import reporting_window_for
from tolk.plans import  top_languages, waits

SEP = d("2023-09-01")


def _sub(is_latest=True):
    return [(4, 104, "P1", d("2023-09-01"), d("2023-09-30"), dt.datetime(2023, 10, 1), is_latest)]


def _ref(pathway, record, referral, first=None, discharge=None, end=None, contacts=1,
         use="true", completed=None, recovered=None, improved=None, not_caseness=None):
    return (pathway, record, 4, 104, d(referral), d(first), d(discharge), end, contacts, use,
            completed, recovered, improved, not_caseness)


def _con(cid, pathway, record, date, att="5", app="2", treat="en", interp="4"):
    return (cid, pathway, record, 4, 104, d(date), att, app, treat, interp)


def _person(record, code):
    return (record, f"person-{record}", 4, 104, code)


def test_top_k_ties_at_the_cut_are_broken_by_name(spark):
    languages = [(f"l{i:02d}", f"Lang {i:02d}") for i in range(21)]
    people = [_person(100 + i, f"l{i:02d}") for i in range(21)]
    refs = [_ref(f"P{i}", 100 + i, "2023-09-05") for i in range(21)]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=people, contact=[],
                         languages=languages)
    rows = top_languages.top_languages(src, reporting_window_for(src.submission)).collect()
    assert len(rows) == 20
    assert "Lang 20" not in {r.preferred_lang for r in rows}


def test_superseded_newest_delivery_still_sets_the_anchor(spark):
    sub = golden.SUBMISSION + [(5, 105, "P1", d("2023-10-01"), d("2023-10-31"),
                                dt.datetime(2023, 11, 1), False)]
    src = golden.sources(spark, submission=sub)
    window = reporting_window_for(src.submission)
    assert window.anchor == d("2023-10-01") and window.first == SEP
    months = {r.month for r in top_languages.top_languages(src, window).collect()}
    assert months == {SEP}


def test_events_on_period_edges_count(spark):
    refs = [_ref("A", 1, "2023-09-01", first="2023-09-30")]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=[_person(1, "en")],
                         contact=[])
    row = top_languages.top_languages(src, reporting_window_for(src.submission)).first()
    assert (row.count_referrals, row.count_accessed) == (1, 1)


def test_null_contact_date_takes_first_place_then_drops_out(spark):
    refs = [_ref("A", 1, "2023-09-01")]
    contacts = [_con("c0", "A", 1, None), _con("c1", "A", 1, "2023-09-05"),
                _con("c2", "A", 1, "2023-09-11")]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=[_person(1, "en")],
                         contact=contacts)
    nth = {r.n: r.contact_id for r in waits.nth_treatment_contacts(src).collect()}
    assert nth == {1: "c0", 2: "c1"}
    row = waits.average_waits(src, reporting_window_for(src.submission)).collect()
    assert row == []  # the only English first appointment has no date


def test_language_change_gives_a_first_contact_in_each_cohort(spark):
    sub = [(3, 103, "P1", d("2023-08-01"), d("2023-08-31"), dt.datetime(2023, 9, 1), True)] + _sub()
    refs = [("A", 31, 3, 103, d("2023-08-01"), None, None, None, 1, "true", None, None, None, None),
            _ref("A", 41, "2023-08-01")]
    people = [(31, "p31", 3, 103, "pl"), _person(41, "en")]
    contacts = [("a1", "A", 31, 3, 103, d("2023-08-10"), "5", "2", "pl", "4"),
                _con("a2", "A", 41, "2023-09-10")]
    src = golden.sources(spark, submission=sub, referral=refs, person=people, contact=contacts)
    firsts = {(r.cohort, r.n): r.contact_id for r in waits.nth_treatment_contacts(src).collect()}
    assert firsts == {("other", 1): "a1", ("en", 1): "a2"}


def test_code_padding_rules(spark):
    refs = [_ref("A", 1, "2023-09-01")]
    contacts = [_con("c1", "A", 1, "2023-09-02", app="02 "),
                _con("c2", "A", 1, "2023-09-03", app=" 02"),
                _con("c3", "A", 1, "2023-09-04", att=" 5")]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=[_person(1, "EN ")],
                         contact=contacts)
    kept = {r.contact_id for r in waits.treatment_contact_base(src).collect()}
    assert kept == {"c1"}
    assert {r.cohort for r in waits.treatment_contact_base(src).collect()} == {"en"}


def test_flag_spellings(spark):
    spellings = ["True", "TRUE", "1", " true ", "false", "0", "yes", None]
    refs = [_ref(f"P{i}", 1, "2023-09-01", use=s) for i, s in enumerate(spellings)]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=[_person(1, "en")],
                         contact=[])
    row = top_languages.top_languages(src, reporting_window_for(src.submission)).first()
    assert row.count_referrals == 4


def test_month_without_english_first_contact_has_no_waits_row(spark):
    refs = [_ref("A", 1, "2023-09-01")]
    src = golden.sources(spark, submission=_sub(), referral=refs, person=[_person(1, "pl")],
                         contact=[_con("c1", "A", 1, "2023-09-05", treat="pl")])
    assert waits.average_waits(src, reporting_window_for(src.submission)).collect() == []


def test_recovery_never_exceeds_finished(spark, sf_dir):
    from tolk import jobs
    rows = jobs.top_languages(spark, sf_dir).collect()
    assert all(r.count_recovery <= r.count_finished for r in rows)
    per_month = jobs.top_languages(spark, sf_dir).groupBy("month").count().collect()
    assert all(r["count"] <= 20 for r in per_month)


def test_superseded_delivery_for_an_existing_month_changes_nothing(spark):
    base = golden.sources(spark)
    window = reporting_window_for(base.submission)
    before = top_languages.top_languages(base, window).collect()
    extra_sub = golden.SUBMISSION + [(9, 109, "P1", d("2023-09-01"), d("2023-09-30"),
                                      dt.datetime(2023, 9, 15), False)]
    extra_ref = golden.REFERRAL + [("Z", 91, 9, 109, d("2023-09-02"), None, None, None, 1,
                                    "true", None, None, None, None)]
    extra_person = golden.PERSON + [(91, "person-91", 9, 109, "pl")]
    src = golden.sources(spark, submission=extra_sub, referral=extra_ref, person=extra_person)
    assert sorted(top_languages.top_languages(src, window).collect()) == sorted(before)


def test_repartitioned_inputs_give_the_same_report(spark, sf_dir):
    from tolk.sources.tables import load_sources
    src = load_sources(spark, sf_dir)
    window = reporting_window_for(src.submission)
    before = sorted(waits.average_waits(src, window).collect())
    src.contact = src.contact.repartition(7, F.rand(seed=1))
    src.referral = src.referral.repartition(3)
    assert sorted(waits.average_waits(src, window).collect()) == before
