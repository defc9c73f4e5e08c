"""Reading the monthly delivery tables with fixed schemas.

A location holds one Parquet dataset per table, named ``<table>.parquet``. Every table is read
with its declared schema: a missing table or column fails the read instead of turning into
nulls, and each column is cast to its declared type (a no-op for well-typed files, so filters
and column pruning still reach the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.functions import codes as C
from tolk.functions import dates as D

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "submission": _schema(
        ("submission_id", _L), ("audit_id", _L), ("org_code", _S), ("period_start", _D),
        ("period_end", _D), ("received_at", T.TimestampType()), ("is_latest", T.BooleanType())),
    "referral": _schema(
        ("pathway_id", _S), ("record_number", _L), ("submission_id", _L), ("audit_id", _L),
        ("referral_date", _D), ("first_session_date", _D), ("discharge_date", _D),
        ("end_code", _S), ("treatment_contacts", _I), ("use_pathway", _S), ("completed", _S),
        ("recovered", _S), ("improved", _S), ("not_caseness", _S)),
    "person": _schema(
        ("record_number", _L), ("person_id", _S), ("submission_id", _L), ("audit_id", _L),
        ("preferred_code", _S)),
    "contact": _schema(
        ("contact_id", _S), ("pathway_id", _S), ("record_number", _L), ("submission_id", _L),
        ("audit_id", _L), ("contact_date", _D), ("attendance_code", _S),
        ("appointment_type", _S), ("treatment_code", _S), ("interpreter_code", _S)),
    "languages": _schema(("language_code", _S), ("language_name", _S)),
}

PUBLISHED_SCHEMA = _schema(
    ("month", _D), ("preferred_lang", _S), ("count_referrals", _L), ("count_accessed", _L),
    ("count_finished", _L), ("count_recovery", _L), ("count_not_caseness", _L))

FLAG_COLUMNS = ["use_pathway", "completed", "recovered", "improved", "not_caseness"]


class MissingInputError(ValueError):
    """An input table or one of its declared columns is absent."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


# Delivered tables that ingest partitions by the month of their delivery's period.
DELIVERED_TABLES = ("referral", "person", "contact")

# Name of that partition column once read back.
DELIVERY_MONTH = "delivery_month"


def read_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Read one table and project it onto its declared schema.

    A delivered table written by ingest keeps its ``month`` partition column, renamed
    ``delivery_month``, so that window reports prune to the window's partitions.
    """
    path = table_path(location, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the analysis error names the path
        raise MissingInputError(f"input table {name!r} not readable at {path}") from exc
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingInputError(f"input table {name!r} lacks columns {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f.name) if types[f.name] == f.dataType else
            F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name in DELIVERED_TABLES and "month" in present:
        cols.append(F.col("month").cast("date").alias(DELIVERY_MONTH))
    return df.select(cols)


def normalise_referral(r: DataFrame) -> DataFrame:
    """Referral rows with boolean flags and right-trimmed end codes."""
    return r.select(
        "pathway_id", "record_number", "submission_id", "audit_id", "referral_date",
        "first_session_date", "discharge_date", C.code("end_code").alias("end_code"),
        "treatment_contacts", *[C.flag(c).alias(c) for c in FLAG_COLUMNS])


def normalise_person(p: DataFrame) -> DataFrame:
    """Person rows with normalised preferred language codes."""
    return p.select("record_number", "person_id", "submission_id", "audit_id",
                    C.language_code("preferred_code").alias("preferred_code"))


def normalise_contact(c: DataFrame) -> DataFrame:
    """Appointment rows with normalised codes."""
    return c.select(
        "contact_id", "pathway_id", "record_number", "submission_id", "audit_id",
        "contact_date", C.code("attendance_code").alias("attendance_code"),
        C.code("appointment_type").alias("appointment_type"),
        C.language_code("treatment_code").alias("treatment_code"),
        C.interpreter_code("interpreter_code").alias("interpreter_code"))


class Sources:
    """The five monthly inputs (as delivered) and, when present, the published top-20 table.

    Built from DataFrames, or from a location by ``load_sources``; a table given by location
    is read on first use, so a job touches only the tables it needs.
    """

    TABLES = ("submission", "referral", "person", "contact", "languages", "published_top20")

    def __init__(self, submission: DataFrame | None = None, referral: DataFrame | None = None,
                 person: DataFrame | None = None, contact: DataFrame | None = None,
                 languages: DataFrame | None = None, published_top20: DataFrame | None = None,
                 reader=None):
        given = dict(submission=submission, referral=referral, person=person, contact=contact,
                     languages=languages, published_top20=published_top20)
        self._tables = {k: v for k, v in given.items() if v is not None}
        self._reader = reader
        self._memo: dict = {}
        # All normalised referral rows with their person's preferred_code, where these are stored joined.
        self.referral_people: DataFrame | None = None

    def _table(self, name: str) -> DataFrame | None:
        if name not in self._tables and self._reader is not None:
            self._tables[name] = self._reader(name)
        return self._tables.get(name)

    def _set(self, name: str, df: DataFrame) -> None:
        self._tables[name] = df

    submission = property(lambda self: self._table("submission"),
                          lambda self, df: self._set("submission", df))
    referral = property(lambda self: self._table("referral"),
                        lambda self, df: self._set("referral", df))
    person = property(lambda self: self._table("person"),
                      lambda self, df: self._set("person", df))
    contact = property(lambda self: self._table("contact"),
                       lambda self, df: self._set("contact", df))
    languages = property(lambda self: self._table("languages"),
                         lambda self, df: self._set("languages", df))
    published_top20 = property(lambda self: self._table("published_top20"),
                               lambda self, df: self._set("published_top20", df))

    # Normalised projections. They are plain lazy selects, fused into every plan by Catalyst.

    @property
    def referral_n(self) -> DataFrame:
        """Referral rows with boolean flags and right-trimmed end codes."""
        return normalise_referral(self.referral)

    @property
    def person_n(self) -> DataFrame:
        """Person rows with normalised preferred language codes."""
        return normalise_person(self.person)

    @property
    def contact_n(self) -> DataFrame:
        """Appointment rows with normalised codes."""
        return normalise_contact(self.contact)

    def delivered(self, name: str, window=None) -> DataFrame:
        """A delivered table, pruned to the window's month partitions when it has them.

        Raw deliveries carry no partition column and are returned whole; the join to the
        window's current deliveries does the filtering then.
        """
        df = getattr(self, name)
        if (window is not None and DELIVERY_MONTH in df.columns and not window.everything
                and window.anchor is not None):
            df = df.where(F.col(DELIVERY_MONTH).between(F.lit(window.first.replace(day=1)),
                                                        F.lit(window.anchor.replace(day=1))))
        return df

    @property
    def languages_n(self) -> DataFrame:
        """The language lookup with normalised codes and names."""
        return self.languages.select(
            C.language_code("language_code").alias("language_code"),
            C.language_name("language_name").alias("language_name"))

    def _checked(self, name: str, df: DataFrame) -> bool:
        """Whether ``df`` passed the broadcast size check (checked once per Sources)."""
        if name not in self._memo:
            from tolk.operators.snapshot import fits_broadcast
            self._memo[name] = fits_broadcast(df)
        return self._memo[name]

    def with_submission(self, submission: DataFrame) -> Sources:
        """The same inputs with another control table, which says what deliveries are current."""
        out = Sources(submission=submission, referral=self.referral, person=self.person, contact=self.contact, languages=self.languages)
        out.referral_people = self.referral_people
        return out

    def share(self, key, df: DataFrame) -> None:
        """Offer a materialised intermediate result to every later plan built from these inputs."""
        self._memo[("shared", key)] = df

    def shared(self, key) -> DataFrame | None:
        return self._memo.get(("shared", key))

    def resolve_window(self, offset: int = 0, lookback: int = 1):
        """The reporting window, resolved in the same small job as the broadcast size check.

        One aggregate over the control table gives the anchor, the first month and the number
        of current deliveries; only those three values reach the driver.
        """
        from tolk.operators.snapshot import MAX_BROADCAST_ROWS
        from tolk.operators.window import ReportWindow
        row = self.submission.agg(
            F.add_months(F.max("period_start"), offset).alias("anchor"),
            F.add_months(F.max("period_start"), offset - lookback).alias("first"),
            F.count(F.when(C.is_true("is_latest"), 1)).alias("current")).first()
        self._memo.setdefault("current", row["current"] <= MAX_BROADCAST_ROWS)
        return ReportWindow(anchor=row["anchor"], first=row["first"])

    def current_for(self, window=None) -> DataFrame:
        """Current deliveries (is_latest submission rows) with their month and provider.

        Restricted to the reporting window when one is given; the filter is on literals, so it
        reaches the scan of the control table. Broadcast when the size check passes.
        """
        cur = (self.submission.where(C.is_true("is_latest"))
               .select("submission_id", "audit_id", "org_code", "period_start",
                       "period_end", D.month_bucket("period_start").alias("month")))
        small = self._checked("current", cur)
        if window is not None:
            cur = cur.where(window.contains("period_start"))
        return F.broadcast(cur) if small else cur

    @property
    def current(self) -> DataFrame:
        return self.current_for(None)

    @property
    def languages_lookup(self) -> DataFrame:
        """The normalised language lookup, broadcast when its size check passes."""
        lang = self.languages_n
        return F.broadcast(lang) if self._checked("languages", lang) else lang


def load_sources(spark: SparkSession, location: str, with_published: bool = False) -> Sources:
    """The five inputs (and optionally ``published_top20``) at a location.

    Each table is read with its declared schema when a job first uses it; a missing table or
    column fails that read.
    """
    schemas = dict(INPUT_SCHEMAS)
    if with_published:
        schemas["published_top20"] = PUBLISHED_SCHEMA

    def reader(name: str) -> DataFrame | None:
        if name not in schemas:
            return None
        return read_table(spark, location, name, schemas[name])

    return Sources(reader=reader)
