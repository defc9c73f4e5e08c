"""Column expressions for the coded fields of the monthly deliveries.

Deliveries spell the same code in several ways. Comparisons follow the rules the published
reports were built on: trailing spaces are ignored and leading ones are not (``'2 '`` is
``'2'`` but ``' 02'`` is not ``'02'``), language codes ignore case, and text flags are true
when they read ``true`` in any case or ``1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attendance codes of an attended appointment (after trailing spaces are removed).
ATTENDED_CODES = ["5", "05", "6", "06"]

# Appointment types that are treatment appointments (after trailing spaces are removed).
TREATMENT_APPOINTMENT_TYPES = ["2", "02", " 2", "3", "03", " 3", "5", "05", " 5"]

# Interpreter-present codes and their labels in the interpreter presence report.
INTERPRETER_LABELS = {
    "1": "Yes - Professional interpreter",
    "2": "Yes - Family member or friend",
    "3": "Yes - Another Person",
    "4": "No - Interpreter not required",
    "5": "No - Interpreter was required but did not attend",
    "X": "Not Known (Not Recorded)",
}

# Interpreter codes the interpreter presence report counts (X is labelled but not reported).
REPORTED_INTERPRETER_CODES = ["1", "2", "3", "4", "5"]

# Interpreter codes that mean an interpreter was present.
INTERPRETER_PRESENT_CODES = ["1", "2", "3"]

# Discharge end codes and their definitions in the discharge reasons report.
END_CODE_DEFINITIONS = {
    "50": "Not assessed",
    "10": "Not suitable for IAPT service - no action taken or directed back to referrer",
    "11": "Not suitable for IAPT service - signposted elsewhere with mutual agreement of patient",
    "12": "Discharged by mutual agreement following advice and support",
    "13": "Referred to another therapy service by mutual agreement",
    "14": "Suitable for IAPT service, but patient declined treatment that was offered",
    "16": "Incomplete Assessment (Patient dropped out)",
    "17": "Deceased (Seen but not taken on for a course of treatment)",
    "95": "Not Known (Seen but not taken on for a course of treatment)",
    "46": "Mutually agreed completion of treatment",
    "47": "Termination of treatment earlier than Care Professional planned",
    "48": "Termination of treatment earlier than patient requested",
    "49": "Deceased (Seen and taken on for a course of treatment)",
    "96": "Not Known (Seen and taken on for a course of treatment)",
    "40": "Other",
    "42": "Other",
    "43": "Other",
    "44": "Other",
}

# End codes the discharge reasons report counts (95 has a definition but is not reported).
REPORTED_END_CODES = ["10", "11", "12", "13", "14", "16", "17", "40", "42", "43", "44",
                      "46", "47", "48", "49", "50", "96"]

# Language-support classes of the treatment outcomes report, by interpreter code, for
# appointments held in the preferred language.
SUPPORT_CLASS_BY_INTERPRETER = {
    "4": "Interpreter not required",
    "3": "Interpreter - Another Person",
    "2": "Interpreter - Family member or friend",
    "1": "Interpreter - Professional Interpreter",
}
NON_PREFERRED = "Non-Preferred Language"
OTHER_SUPPORT = "Other"

# Labels of the majority-language vote of the discharge reasons report.
PREFERRED_LABEL = "Preferred Language"
NOT_PREFERRED_LABEL = "Not Preferred Language"

# The language code of the English cohort.
ENGLISH = "en"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c: str | Column) -> Column:
    """Text flag to boolean: 'true'/'1' true, 'false'/'0' false (trimmed, any case), else null."""
    text = F.lower(F.trim(_col(c)))
    return (F.when(text.isin("true", "1"), F.lit(True))
            .when(text.isin("false", "0"), F.lit(False)))


def is_true(c: str | Column) -> Column:
    """True only when the boolean is true; null counts as false."""
    return F.coalesce(_col(c), F.lit(False))


def code(c: str | Column) -> Column:
    """A code compared as the reports compare it: trailing spaces dropped, leading kept."""
    return F.rtrim(_col(c))


def language_code(c: str | Column) -> Column:
    """A language code: lower-cased, trailing spaces dropped."""
    return F.lower(F.rtrim(_col(c)))


def interpreter_code(c: str | Column) -> Column:
    """An interpreter-present code: upper-cased, trailing spaces dropped."""
    return F.upper(F.rtrim(_col(c)))


def language_name(c: str | Column) -> Column:
    """A language name with trailing spaces dropped."""
    return F.rtrim(_col(c))


def is_attended(attendance: str | Column) -> Column:
    """The appointment was attended (expects a normalised attendance code)."""
    return F.coalesce(_col(attendance).isin(ATTENDED_CODES), F.lit(False))


def is_treatment(appointment_type: str | Column) -> Column:
    """The appointment is a treatment appointment (expects a normalised type)."""
    return F.coalesce(_col(appointment_type).isin(TREATMENT_APPOINTMENT_TYPES), F.lit(False))


def attended_treatment(attendance: str | Column = "attendance_code",
                       appointment_type: str | Column = "appointment_type") -> Column:
    """Attended treatment appointment (expects normalised codes)."""
    return is_attended(attendance) & is_treatment(appointment_type)


def reportable(c: str | Column, codes: list[str]) -> Column:
    """The normalised code is one of the reported ``codes``; null is not."""
    return F.coalesce(_col(c).isin(codes), F.lit(False))


def language_mismatch(preferred: str | Column, treated: str | Column) -> Column:
    """Both language codes are present and differ (a null on either side is no mismatch)."""
    return F.coalesce(_col(preferred) != _col(treated), F.lit(False))


def decode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Look a code up in a fixed code list; unknown codes give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.element_at(F.create_map(*pairs), _col(c))


def interpreter_label(c: str | Column) -> Column:
    """Label of a normalised interpreter code, or null."""
    return decode(c, INTERPRETER_LABELS)


def end_code_definition(c: str | Column) -> Column:
    """Definition of a normalised end code, or null."""
    return decode(c, END_CODE_DEFINITIONS)


def cohort(preferred: str | Column, base: str = ENGLISH) -> Column:
    """'en' for the base language, 'other' for any other present code, null for no code."""
    p = _col(preferred)
    return F.when(p == F.lit(base), F.lit("en")).when(p.isNotNull(), F.lit("other"))


def match_label(preferred_name: str | Column, treatment_name: str | Column) -> Column:
    """'Preferred Language' when the two language names match, else 'Not Preferred Language'."""
    return (F.when(_col(preferred_name) == _col(treatment_name), F.lit(PREFERRED_LABEL))
            .when(_col(preferred_name) != _col(treatment_name), F.lit(NOT_PREFERRED_LABEL)))


def support_class(preferred: str | Column, treated: str | Column,
                  interpreter: str | Column) -> Column:
    """Language-support class of one appointment row, first match wins.

    Codes that differ give 'Non-Preferred Language'; equal codes are classed by the
    interpreter code; anything else (no appointment, a null code, interpreter 5 or X) is
    'Other'.
    """
    p, t, i = _col(preferred), _col(treated), _col(interpreter)
    expr = F.when(t != p, F.lit(NON_PREFERRED))
    for key, label in SUPPORT_CLASS_BY_INTERPRETER.items():
        expr = expr.when((t == p) & (i == F.lit(key)), F.lit(label))
    return expr.otherwise(F.lit(OTHER_SUPPORT))
