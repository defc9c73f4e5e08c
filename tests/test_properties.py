"""Property tests: operators agree with plain-Python versions on generated rows.

All rows are generated for the tests.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tolk.functions import codes as C
from tolk.operators.ranking import majority_label, nth_event

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["p", "q", "r"])
spellings = st.sampled_from(["true", "True", "TRUE", " 1", "1 ", "0", "false", "FALSE ",
                             "yes", "", None])


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.sampled_from(["x", "y"])), min_size=1, max_size=25))
def test_majority_label(spark, rows):
    df = spark.createDataFrame(rows, "key string, label string")
    got = {r.key: (r.label, r.contacts) for r in
           majority_label(df, "key", "label", labels=["x", "y"]).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        x = sum(1 for r in rows if r == (k, "x"))
        y = sum(1 for r in rows if r == (k, "y"))
        expected[k] = ("x", x) if x >= y else ("y", y)
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 5)),
                               st.text("abc", min_size=1, max_size=2)),
                     min_size=1, max_size=25, unique_by=lambda r: (r[0], r[2])))
def test_nth_event_orders_nulls_first(spark, rows):
    df = spark.createDataFrame(rows, "key string, d int, id string")
    order = [F.col("d").asc_nulls_first(), F.col("id")]
    got = {(r.key, r.n): r.id for r in nth_event(df, ["key"], order, 2).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == k),
                        key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for n, r in enumerate(ranked[:2], 1):
            expected[(k, n)] = r[2]
    assert got == expected


@SETTINGS
@given(values=st.lists(spellings, min_size=1, max_size=12))
def test_flag_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(C.flag("v").alias("f")).collect()]
    expected = []
    for v in values:
        t = v.strip().lower() if v is not None else None
        expected.append(True if t in ("true", "1") else False if t in ("false", "0") else None)
    assert got == expected
