"""Typed reads of the inputs: declared schemas, failures on missing inputs, lazy loading.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tolk.plans import profiles
from tolk.sources.tables import INPUT_SCHEMAS, MissingInputError, load_sources


def _write(spark, folder, name, rows, schema=None):
    df = spark.createDataFrame(rows, schema or INPUT_SCHEMAS[name])
    df.write.parquet(f"{folder}/{name}.parquet")


def test_missing_table_and_missing_column_fail(spark):
    folder = tempfile.mkdtemp(prefix="tolk-test-inputs-")
    _write(spark, folder, "languages", [("en", "English")])
    _write(spark, folder, "submission", [(1, 2, "P1")],
           "submission_id bigint, audit_id bigint, org_code string")
    src = load_sources(spark, folder)
    assert src.languages.count() == 1
    with pytest.raises(MissingInputError, match="lacks columns"):
        src.submission
    with pytest.raises(MissingInputError, match="not readable"):
        src.contact


def test_columns_are_cast_to_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="tolk-test-inputs-")
    _write(spark, folder, "languages", [(1, "English")], "language_code int, language_name string")
    src = load_sources(spark, folder)
    assert dict(src.languages.dtypes)["language_code"] == "string"


def test_delivery_completeness_flags_gaps_and_duplicates(spark):
    import golden
    rows = [
        (1, 11, "P1", dt.date(2024, 1, 1), dt.date(2024, 1, 31), None, True),
        (2, 12, "P1", dt.date(2024, 3, 1), dt.date(2024, 3, 31), None, False),
        (3, 13, "P2", dt.date(2024, 2, 1), dt.date(2024, 2, 29), None, True),
        (4, 14, "P2", dt.date(2024, 2, 1), dt.date(2024, 2, 29), None, True),
        (5, 15, "P2", dt.date(2024, 3, 1), dt.date(2024, 3, 31), None, True),
    ]
    src = golden.sources(spark, submission=rows)
    got = {(r.org_code, r.month): (r.deliveries, r.current, r.status)
           for r in profiles.delivery_completeness(src).collect()}
    assert got == {
        ("P1", dt.date(2024, 1, 1)): (1, 1, "ok"),
        ("P1", dt.date(2024, 2, 1)): (0, 0, "missing"),
        ("P1", dt.date(2024, 3, 1)): (1, 0, "no_current"),
        ("P2", dt.date(2024, 2, 1)): (2, 2, "several_current"),
        ("P2", dt.date(2024, 3, 1)): (1, 1, "ok"),
    }


def test_reporting_window_lists_months_without_deliveries(spark):
    import golden

    from tolk.operators.window import window_table
    rows = [(1, 11, "P1", dt.date(2024, 3, 1), dt.date(2024, 3, 31), None, True),
            (2, 12, "P1", dt.date(2024, 3, 1), dt.date(2024, 3, 31), None, False)]
    src = golden.sources(spark, submission=rows)
    got = [tuple(r) for r in window_table(src.submission).orderBy("month").collect()]
    assert got == [(dt.date(2024, 2, 1), dt.date(2024, 2, 29), 0, 0),
                   (dt.date(2024, 3, 1), dt.date(2024, 3, 31), 2, 1)]
    shifted = window_table(src.submission, offset=1, lookback=2).orderBy("month").collect()
    assert [r.month for r in shifted] == [dt.date(2024, 2, 1), dt.date(2024, 3, 1),
                                          dt.date(2024, 4, 1)]
    assert window_table(golden.sources(spark, submission=[]).submission).count() == 0


def test_command_line_runs_a_job_and_writes_a_new_folder(spark, sf_dir, capsys):
    from tolk.__main__ import job_names, main
    assert "top_languages" in job_names() and "monthly_refresh" in job_names()
    target = tempfile.mkdtemp(prefix="tolk-test-cli-") + "/out"
    assert main(["top_languages", sf_dir, "--show", "3", "--write", target]) == 0
    assert "preferred_lang" in capsys.readouterr().out
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        main(["top_languages", sf_dir, "--show", "0", "--write", target])


def test_bucketed_tables_join_without_a_shuffle(spark, sf_dir, tmp_path):
    from conftest import canon
    from tolk.operators.window import all_months
    from tolk.plans import base, waits
    from tolk.sources import bucketed
    raw = load_sources(spark, sf_dir)
    written = bucketed.write_bucketed(raw, str(tmp_path), buckets=4)
    again = bucketed.read_bucketed(raw, str(tmp_path), buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both sides were large
    try:
        plan = lambda src: base.referral_treatment_contacts(src)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [pathway_id" in plan(written) and "SortMergeJoin [pathway_id" in plan(again)
        assert "Exchange hashpartitioning" in plan(raw)
        assert "Exchange hashpartitioning" not in plan(written) + plan(again)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = canon(waits.average_waits(raw, all_months()).collect())
    assert canon(waits.average_waits(again, all_months()).collect()) == expected
