"""The five reports on the hand-worked fixture."""

from __future__ import annotations

import golden
from conftest import canon

from tolk.operators.window import reporting_window_for
from tolk.plans import discharges, interpreters, top_languages, waits


def _run(spark, report, **kw):
    src = golden.sources(spark)
    return canon(report(src, reporting_window_for(src.submission), **kw).collect())


def test_top_languages(spark):
    assert _run(spark, top_languages.top_languages) == canon(golden.TOP_LANGUAGES)


def test_average_waits(spark):
    # August English: mean(10, 11) = 10.5 rounds to 11; the second-wait gap is over different
    # people and may be negative.
    assert _run(spark, waits.average_waits) == canon(golden.AVERAGE_WAITS)


def test_interpreter_presence(spark):
    # c1 is dropped for interpreter code X, b5 for not being attended.
    assert _run(spark, interpreters.interpreter_presence) == canon(golden.INTERPRETER_PRESENCE)


def test_discharge_reasons(spark):
    # B ties 2-2 and goes to 'Not Preferred Language'; C is dropped for end code 95.
    assert _run(spark, discharges.discharge_reasons) == canon(golden.DISCHARGE_REASONS)
