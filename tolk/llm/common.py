"""Reading tables and cutting lineage, shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.session import checkpoint_dir

# Bytes of text that one step of the array code takes at a time (a longer text is taken alone).
CHUNK_BYTES = 2 << 20


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from the written copy.

    A lost executor then costs a reread, not a recomputation, and several later steps share it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tolk-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_chunks(batch: pa.RecordBatch, column: str,
                size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Slices of ``batch`` with about ``size`` bytes of text each, and their texts (null: empty)."""
    texts = batch.column(column).cast(pa.string()).fill_null("")
    start, held = 0, 0
    for row, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + n > size:
            yield batch.slice(start, row - start), texts.slice(start, row - start)
            start, held = row, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start), texts.slice(start)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


# Entries of this size or more can't be scaled and subtracted within a long.
LARGEST_ENTRY = 2.0**54


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 64) -> DataFrame:
    """``id`` and ``x``, the vector with each entry c as the whole number floor(``scale`` * c).

    Vectors that are null, or hold entries that are null, not finite or 2^54 or more in size, are left out.
    """
    entries = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return (entries.where(F.forall("v", lambda c: F.abs(c) < LARGEST_ENTRY))
            .select("id", F.transform("v", lambda c: F.floor(c * F.lit(scale)).cast("long")).alias("x")))


def vector_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def roomy(x: np.ndarray, terms: int = 1) -> np.ndarray:
    """``x``, as Python's unbounded numbers where the sum of ``terms`` squares of doubled entries could leave a long."""
    largest = max(int(x.max()), -int(x.min())) if x.size else 0
    return x if 4 * largest * largest * terms < 2**62 else x.astype(object)


def exact_totals(df: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the whole-number arrays that ``values`` returns, at any size exact.

    Each task adds up its own batches, and Spark adds up the tasks. The arrays have one length, which must
    not grow with the rows. Without any rows the result is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = values(batch).astype(object)
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)),
                                   "total": pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))})

    rows = df.mapInArrow(run, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([int(r["total"]) for r in sorted(rows.collect())], object)
