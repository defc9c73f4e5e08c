"""Operators against brute force, sketch accuracy, state merges and plan shapes.

All rows are made up for the tests.
"""

from __future__ import annotations

import golden
from pyspark.sql import functions as F

from tolk import jobs
from tolk.functions import codes as C
from tolk.operators.ranking import majority_label, nth_event, top_k_per_group
from tolk.operators.window import all_months, reporting_window_for
from tolk.plans import appointments, pathways, profiles, waits
from tolk.sources.tables import load_sources


def test_flag_and_code_normalisation(spark):
    df = spark.createDataFrame([(" True ", "02 ", " EN ", "x "), ("0", " 02", "En", None),
                                ("maybe", None, None, "4")], "f string, a string, l string, i string")
    rows = df.select(C.flag("f").alias("f"), C.code("a").alias("a"),
                     C.language_code("l").alias("l"), C.interpreter_code("i").alias("i")).collect()
    assert [tuple(r) for r in rows] == [(True, "02", " en", "X"), (False, " 02", "en", None),
                                        (None, None, None, "4")]


def test_top_k_and_nth_event_match_brute_force(spark):
    data = [(g, f"k{i}", (i * 7 + g) % 5) for g in range(3) for i in range(12)]
    df = spark.createDataFrame(data, "g int, k string, v int")
    got = {(r.g, r.k) for r in top_k_per_group(df, ["g"], "v", 4, ["k"]).collect()}
    expected = set()
    for g in range(3):
        rows = sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        expected |= {(r[0], r[1]) for r in rows}
    assert got == expected
    firsts = {(r.g, r.n): r.k for r in nth_event(df, ["g"], [F.col("v"), F.col("k")], 2).collect()}
    for g in range(3):
        rows = sorted((r for r in data if r[0] == g), key=lambda r: (r[2], r[1]))
        assert firsts[(g, 1)] == rows[0][1] and firsts[(g, 2)] == rows[1][1]


def test_majority_label_ties_go_to_the_smallest_label(spark):
    df = spark.createDataFrame([("p", "b"), ("p", "a"), ("q", "b"), ("q", "b"), ("q", "a"),
                                ("r", None)], "key string, label string")
    for labels in (None, ["a", "b"]):
        got = {r.key: (r.label, r.contacts) for r in
               majority_label(df, "key", "label", labels=labels).collect()}
        assert got == {"p": ("a", 1), "q": ("b", 2)}


def test_pathway_state_upsert_is_idempotent_and_never_goes_back(spark):
    src = golden.sources(spark)
    states = pathways.pathway_month_states(src)
    september = states.where(F.col("period_start") == golden.d("2023-09-01"))
    earlier = states.where(F.col("period_start") < golden.d("2023-09-01"))
    stored = pathways.state_table(september)
    merged = pathways.upsert_state(stored, earlier)
    again = pathways.upsert_state(merged, earlier)
    full = pathways.latest_state_view(pathways.state_table(states))
    assert sorted(pathways.latest_state_view(merged).collect()) == sorted(full.collect())
    assert sorted(pathways.latest_state_view(again).collect()) == sorted(full.collect())


def test_reconciliation_matches_pairwise_count(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    got = {(r.pathway_id, r.audit_id): r.delivered
           for r in profiles.treatment_count_reconciliation(src).collect()}
    refs = (src.referral_n.join(src.current, ["submission_id", "audit_id"])
            .where(C.is_true("use_pathway") & F.col("treatment_contacts").isNotNull())
            .dropDuplicates(["pathway_id", "audit_id"]))
    contacts = (src.contact_n.join(src.current.select("submission_id", "audit_id"),
                                   ["submission_id", "audit_id"])
                .where(C.attended_treatment()).select("pathway_id", "contact_id",
                                                      F.col("contact_date").alias("d")))
    pairs = (refs.join(contacts, "pathway_id", "left")
             .groupBy("pathway_id", "audit_id", "treatment_contacts")
             .agg(F.count_distinct(F.when(F.col("d") <= F.col("period_end"),
                                          F.col("contact_id"))).alias("delivered")))
    expected = {(r.pathway_id, r.audit_id): r.delivered for r in pairs.collect()
                if r.delivered != r.treatment_contacts}
    assert got == expected


def test_approximate_distinct_counts_are_within_bounds(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    approx = {(r.month, r.preferred_lang): r.people
              for r in jobs.approx_people_by_language(spark, sf_dir).collect()}
    people = src.person_n.join(src.current, ["submission_id", "audit_id"])
    names = src.languages_n.select(F.col("language_code").alias("preferred_code"),
                                   F.col("language_name").alias("preferred_lang"))
    exact = {(r.month, r.preferred_lang): r.n for r in
             people.join(names, "preferred_code", "left").groupBy("month", "preferred_lang")
             .agg(F.count_distinct("person_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert all(approx[k] == n for k, n in exact.items() if n <= 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_treatment_languages_cover_the_heavy_hitters(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    rows = (src.contact_n.join(src.current, ["submission_id", "audit_id"])
            .where(C.is_attended("attendance_code") & F.col("treatment_code").isNotNull()))
    exact = rows.groupBy("month", "treatment_code").count().collect()
    totals = {}
    for r in exact:
        totals[r.month] = totals.get(r.month, 0) + r["count"]
    got = {(r.month, r.treatment_code): r.appointments
           for r in jobs.approx_top_treatment_languages(spark, sf_dir).collect()}
    counts = {(r.month, r.treatment_code): r["count"] for r in exact}
    for key, n in counts.items():
        if n >= 0.05 * totals[key[0]]:
            assert key in got
    for key, n in got.items():
        assert abs(n - counts[key]) <= 0.01 * totals[key[0]]
        assert counts[key] >= 0.005 * totals[key[0]]
    assert all(sum(1 for k in got if k[0] == m) <= 10 for m in totals)


def test_wait_quantiles_are_within_rank_error(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    rows = (waits.numbered_contacts(src, n=1)
            .where(F.col("contact_date").between(F.col("period_start"), F.col("period_end"))
                   & F.col("wait_days").isNotNull())
            .withColumn("month", F.trunc("period_start", "month")))
    groups = {}
    for r in rows.select("month", "cohort", "wait_days").collect():
        groups.setdefault((r.month, r.cohort), []).append(r.wait_days)
    for r in waits.approx_wait_quantiles(src, all_months()).collect():
        values = sorted(groups[(r.month, r.cohort)])
        n = len(values)
        assert r.appointments == n
        for q, v in ((0.5, r.p50_wait), (0.9, r.p90_wait)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_limit_windows(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    window = reporting_window_for(src.submission)
    plan = _plan(waits.average_waits(src, window))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Window [") == 1
    assert "WindowGroupLimit" in plan


def test_window_filter_reaches_the_control_table_scan(spark, sf_dir):
    from tolk.plans.top_languages import top_languages
    src = load_sources(spark, sf_dir)
    plan = _plan(top_languages(src, reporting_window_for(src.submission)))
    assert "GreaterThanOrEqual(period_start" in plan


def test_relinking_changes_only_lost_pathways(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    rows = appointments.relinked_contacts(src)
    restored = rows.withColumn("pathway_id", F.coalesce("lost_pathway_id", "pathway_id")).select(src.contact.columns)
    current = src.contact.join(src.current.select("submission_id", "audit_id"), ["submission_id", "audit_id"], "left_semi")
    assert restored.exceptAll(current.select(src.contact.columns)).isEmpty() and restored.count() == current.count()
    assert rows.where("candidates = 1 AND pathway_id = lost_pathway_id").isEmpty()
    assert rows.where("candidates <> 1 AND pathway_id <> lost_pathway_id").isEmpty()
