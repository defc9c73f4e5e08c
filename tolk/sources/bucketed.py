"""Tables laid out for the join that most reports start from: referrals with their appointments.

Referrals get their person's preferred language once, when they are stored. They and the appointments are
then bucketed by pathway and delivery, so that no report has to shuffle either side to join them. The
delivery takes part because very many appointments carry one placeholder pathway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tolk.operators.snapshot import attach_person
from tolk.sources.tables import Sources, normalise_contact, normalise_referral

KEYS = ["pathway_id", "audit_id"]


def _bucketed_table(spark: SparkSession, path: str, schema: T.StructType, buckets: int) -> DataFrame:
    """Reads the bucketed files under ``path``; the catalog entry that Spark needs for it belongs to this session."""
    name = f"tolk_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    keys = ", ".join(KEYS)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return spark.table(name)


def write_bucketed(src: Sources, target: str, buckets: int | None = None) -> Sources:
    """Store referrals and appointments under the new folder ``target``; returns the inputs with both read from there.

    ``buckets`` is the number of files of each table and of tasks that join them (default: the session's
    number of shuffle partitions). Choose it so that one holds some 128 MB of appointments.
    """
    spark = src.submission.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {"referral_people": attach_person(normalise_referral(src.referral), src.person_n), "contact": normalise_contact(src.contact)}
    stored = {}
    for name, df in tables.items():
        table = f"tolk_{uuid.uuid4().hex}"
        (df.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS).format("parquet")
         .option("path", f"{target.rstrip('/')}/{name}").saveAsTable(table))
        stored[name] = spark.table(table)
    return with_bucketed(src, stored["referral_people"], stored["contact"])


def read_bucketed(src: Sources, target: str, buckets: int) -> Sources:
    """The inputs ``src`` with referrals and appointments from what ``write_bucketed`` stored, in any later session."""
    spark = src.submission.sparkSession
    tables = [_bucketed_table(spark, path, spark.read.parquet(path).schema, buckets)
              for path in (f"{target.rstrip('/')}/{name}" for name in ("referral_people", "contact"))]
    return with_bucketed(src, *tables)


def with_bucketed(src: Sources, referral_people: DataFrame, contact: DataFrame) -> Sources:
    out = Sources(submission=src.submission, referral=src.referral, person=src.person, contact=contact, languages=src.languages)
    out.referral_people = referral_people
    return out
