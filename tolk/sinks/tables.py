"""Stored tables whose partitions are replaced whole, with Spark's dynamic partition overwrite.

A replaced partition also gets one marker row that readers leave out, so a partition that came out
empty is stored as such and its former rows are gone. An error while reading or writing ends the run
before anything is replaced; only a folder that doesn't exist yet counts as an empty table. Running
the same replacement again gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolk.session import checkpoint_dir

PRESENT = "_present"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class PartitionTable:
    """Rows of ``schema`` under ``path``, in one partition for each value of the column ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, by
        self._stored = T.StructType([*(f for f in schema if f.name != by), T.StructField(PRESENT, T.BooleanType()),
                                     T.StructField(by, schema[by].dataType)])

    def read(self) -> DataFrame:
        """The stored rows."""
        return read_stored(self.spark, self.path, self._stored).where(PRESENT).select(*self.schema.fieldNames())

    def settled(self) -> list:
        """Partitions that hold what was last computed for them, even if that was nothing."""
        rows = read_stored(self.spark, self.path, self._stored).where(F.col(PRESENT).isNotNull())
        return sorted(r[0] for r in rows.select(self.by).distinct().collect())

    def replace(self, df: DataFrame, values: Sequence, settled: bool = True) -> None:
        """Make the partitions ``values`` equal to the rows of ``df`` in them; leave all others alone.

        Without ``settled`` the partitions count as still to be computed.
        """
        if not values:
            return
        marks = self.spark.createDataFrame([(v,) for v in values], T.StructType([self.schema[self.by]]))
        mark = F.lit(False if settled else None).cast("boolean")
        rows = (df.select(*self.schema.fieldNames()).where(F.col(self.by).isin(list(values))).withColumn(PRESENT, F.lit(True))
                .unionByName(marks.withColumn(PRESENT, mark), allowMissingColumns=True))
        (rows.hint("rebalance", F.col(self.by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.by).parquet(self.path))


class ReportTable(PartitionTable):
    """A published report under ``root/name``, partitioned by month."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        super().__init__(spark, f"{root.rstrip('/')}/{name}", schema, "month")
        self.name = name

    def months(self) -> list[dt.date]:
        """Months with stored rows, oldest first."""
        return sorted(r["month"] for r in self.read().select("month").distinct().collect())

    def replace_months(self, df: DataFrame, months: Sequence[dt.date]) -> None:
        """Make ``months`` of the table equal to the rows of ``df`` in those months."""
        self.replace(df, months)

    def seed(self, df: DataFrame) -> None:
        """Fill the table with existing rows, if nothing was stored in it yet."""
        if read_stored(self.spark, self.path, self._stored).isEmpty():
            self.replace(df, sorted(r["month"] for r in df.select("month").distinct().collect() if r["month"]))

    def retract_latest_month(self) -> dt.date | None:
        """Delete the newest stored month; returns it, or None if the table is empty."""
        newest = self.read().agg(F.max("month")).first()[0]
        if newest is not None:
            self.replace(self.read().limit(0), [newest], settled=False)
        return newest


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage of a long plan so that a lost executor recomputes from the copy, not from
    the inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Reference SQL: the published top-languages rows without the newest stored month.
RETRACT_LATEST_MONTH_SQL = """
SELECT * FROM published_top20 WHERE month < (SELECT max(month) FROM published_top20)
"""
