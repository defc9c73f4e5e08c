"""A hand-worked fixture: four deliveries of one provider and the reports they must give.

All rows are made up for the tests. The newest period is September 2023, so the window is
August and September; delivery 2 is superseded by delivery 3.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tolk.sources.tables import INPUT_SCHEMAS, PUBLISHED_SCHEMA, Sources


def d(s: str | None) -> dt.date | None:
    return dt.date.fromisoformat(s) if s else None


SUBMISSION = [
    (1, 101, "P1", d("2023-07-01"), d("2023-07-31"), dt.datetime(2023, 8, 10), True),
    (2, 102, "P1", d("2023-08-01"), d("2023-08-31"), dt.datetime(2023, 9, 10), False),
    (3, 103, "P1", d("2023-08-01"), d("2023-08-31"), dt.datetime(2023, 9, 20), True),
    (4, 104, "P1", d("2023-09-01"), d("2023-09-30"), dt.datetime(2023, 10, 10), True),
]

LANGUAGES = [("en", "English"), ("pl", "Polish"), ("ur", "Urdu")]

# (record_number, preferred_code); the delivery is the record number's first digit.
_PEOPLE = [(12, "pl"), (21, "en"), (31, "en"), (32, "pl"), (33, "ur"), (34, "en"), (41, "en"),
           (42, "pl"), (43, "ur"), (45, "en"), (46, None), (47, "pl")]
PERSON = [(rn, f"person-{rn}", rn // 10, 100 + rn // 10, code) for rn, code in _PEOPLE]

REFERRAL = [
    ("B", 12, 1, 101, d("2023-07-20"), d("2023-07-30"), None, None, 1, "true", None, None, None, None),
    ("A", 21, 2, 102, d("2023-08-01"), d("2023-08-02"), None, None, 1, "true", None, None, None, None),
    ("A", 31, 3, 103, d("2023-08-01"), d("2023-08-11"), None, None, 1, "true", None, None, None, None),
    ("B", 32, 3, 103, d("2023-07-20"), d("2023-07-30"), None, None, 2, "true", None, None, None, None),
    ("C", 33, 3, 103, d("2023-08-05"), d("2023-08-26"), None, None, 1, "true", None, None, None, None),
    ("D", 34, 3, 103, d("2023-08-03"), d("2023-08-14"), None, None, 1, "true", None, None, None, None),
    ("A", 41, 4, 104, d("2023-08-01"), d("2023-08-11"), d("2023-09-20"), "46", 2, "true", "true",
     "true", "true", "false"),
    ("B", 42, 4, 104, d("2023-07-20"), d("2023-07-30"), d("2023-09-25"), "47", 4, "true", "true",
     "true", "true", "false"),
    ("C", 43, 4, 104, d("2023-08-05"), d("2023-08-26"), d("2023-09-10"), "95", 3, "true", "true",
     "false", "false", "true"),
    ("E", 45, 4, 104, d("2023-09-01"), d("2023-09-08"), None, None, 1, "true", None, None, None, None),
    ("F", 46, 4, 104, d("2023-09-03"), None, None, None, 0, "true", None, None, None, None),
    ("G", 47, 4, 104, d("2023-09-04"), None, None, None, 0, "false", None, None, None, None),
]

CONTACT = [
    ("b1", "B", 12, 1, 101, d("2023-07-30"), "5", "02", "pl", "4"),
    ("a0", "A", 21, 2, 102, d("2023-08-02"), "5", "02", "en", "4"),
    ("a1", "A", 31, 3, 103, d("2023-08-11"), "05", "2", "en", "4"),
    ("b2", "B", 32, 3, 103, d("2023-08-09"), "6", "03", "en", "1"),
    ("c1", "C", 33, 3, 103, d("2023-08-26"), "5", "05", "en", "X"),
    ("d1", "D", 34, 3, 103, d("2023-08-14"), "5", " 2", "en", "4"),
    ("a2", "A", 41, 4, 104, d("2023-09-05"), "5", "2 ", "en", "4"),
    ("b3", "B", 42, 4, 104, d("2023-09-02"), "5", "02", "en", "1"),
    ("b4", "B", 42, 4, 104, d("2023-09-09"), "06", "02", "pl", "1"),
    ("b5", "B", 42, 4, 104, d("2023-09-16"), "3", "02", "en", "2"),
    ("e1", "E", 45, 4, 104, d("2023-09-08"), "5", "02", "en", "4"),
]

AUG, SEP = d("2023-08-01"), d("2023-09-01")

TOP_LANGUAGES = [
    (AUG, "English", 2, 2, 0, 0, 0), (AUG, "Polish", 0, 0, 0, 0, 0), (AUG, "Urdu", 1, 1, 0, 0, 0),
    (SEP, "English", 1, 1, 0, 0, 0), (SEP, "Polish", 0, 0, 1, 1, 0), (SEP, "Urdu", 0, 0, 1, 0, 1),
]

AVERAGE_WAITS = [
    (AUG, "National", 21.0, -1.0, 11.0, None),
    (SEP, "National", None, None, 7.0, 28.0),
]

INTERPRETER_PRESENCE = [
    (AUG, "National", "Yes - Professional interpreter", 1),
    (SEP, "National", "Yes - Professional interpreter", 1),
]

DISCHARGE_REASONS = [
    (SEP, "National", "Not Preferred Language", "47",
     "Termination of treatment earlier than Care Professional planned", 1),
    (SEP, "National", "Preferred Language", "46", "Mutually agreed completion of treatment", 1),
]

TREATMENT_OUTCOMES = [
    (SEP, "National", "Interpreter - Professional Interpreter", 1, 1, 1, 1.0, 1.0, 1.0),
    (SEP, "National", "Non-Preferred Language", 2, 2, 2, 1.0, 1.0, 1.0),
    (SEP, "National", "Other", 0, 0, 0, None, None, None),
]


def sources(spark: SparkSession, submission=None, referral=None, person=None, contact=None,
            languages=None, published=None) -> Sources:
    """Sources built from rows (the golden fixture by default)."""
    def frame(rows, name):
        return spark.createDataFrame(rows, INPUT_SCHEMAS[name])
    pub = None if published is None else spark.createDataFrame(published, PUBLISHED_SCHEMA)
    return Sources(
        submission=frame(SUBMISSION if submission is None else submission, "submission"),
        referral=frame(REFERRAL if referral is None else referral, "referral"),
        person=frame(PERSON if person is None else person, "person"),
        contact=frame(CONTACT if contact is None else contact, "contact"),
        languages=frame(LANGUAGES if languages is None else languages, "languages"),
        published_top20=pub)
