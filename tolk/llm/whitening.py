"""Whitened embeddings: principal components of unit variance, from an exact covariance.

Entries are whole numbers. Only squares are added up: of every centred dimension, and of the sum of
every two centred dimensions. As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these
variances give all covariances without a rounding error, so only the final decomposition is inexact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import exact_totals, read_table, roomy, vector_matrix, whole_vectors

SCALE, SHIFT = 64, 1_000_000
# Components with less than this share of the largest variance are flat: rounding errors outweigh them.
FLAT = 1e-10


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums over the rows of each column's square, then of the square of each two columns' sum."""
    pairs = [np.square(y[:, i:i + 1] + y[:, i + 1:]).sum(axis=0) for i in range(y.shape[1] - 1)]
    return np.concatenate([np.square(y).sum(axis=0), *pairs])


def polarised_covariance(n: int, rest: list[int], squares: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor ``n``) from the sums of ``_pair_squares`` over all rows.

    ``rest`` holds the column sums that centring by a whole number leaves; they are taken out exactly.
    """
    d = len(rest)
    own = [n * squares[i] - rest[i]**2 for i in range(d)]  # n^2 times the variance
    covariance = np.diag([v / n**2 for v in own])
    for k, (i, j) in enumerate(zip(*np.triu_indices(d, 1))):
        both = n * squares[d + k] - (rest[i] + rest[j])**2
        covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return covariance


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32) -> DataFrame:
    """One row for each vector and principal component, of which at most ``components`` are returned.

    An entry c counts as x = floor(64 * c) + 1000000. ``component`` numbers the eigenvectors of the
    covariance of x by falling eigenvalue, from 1; ``whitened`` is the centred vector's length along it,
    divided by its standard deviation. ``n`` is the number of vectors; ``deviation`` the vector's squared
    distance from the mean times n^2, exact; ``explained`` the component's share of all variance;
    ``identity_error`` the largest difference between the covariance of ``whitened``, measured over all
    rows, and the identity matrix.

    Vectors that are null or hold null or non-finite entries are left out, as are those of another length
    than most (the greater length if equally many). Ids may be null or repeat; every row counts. A component
    along which the vectors don't differ has a null ``whitened``. An empty table gives no rows. Memory grows
    with the square of the number of dimensions, not with the rows.
    """
    rows = whole_vectors(vectors, id_column, vector_column, SCALE).where(F.size("x") > 0)
    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = lengths["d"] if lengths else 0
    n = lengths["count"] if lengths else 0
    rows = rows.where(F.size("x") == d)

    def shifted(batch: pa.RecordBatch) -> np.ndarray:
        return vector_matrix(batch.column("x")) + SHIFT

    sums = exact_totals(rows, lambda batch: shifted(batch).astype(object).sum(axis=0))
    means = np.array([s // n for s in sums], np.int64)
    rest = [int(s % n) for s in sums]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        y = shifted(batch) - means
        return roomy(y, max(y.shape))

    squares = exact_totals(rows, lambda batch: _pair_squares(centred(batch)))
    covariance = polarised_covariance(n, rest, squares) if n else np.zeros((0, 0))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    spread = int((values > FLAT * values[:1].sum()).sum())
    trace = float(np.trace(covariance))
    explained = [float(v) / trace if trace else None for v in values]
    to_white = axes[:, :spread] / np.sqrt(values[:spread])
    offset = np.array([r / n for r in rest])

    def white(y: np.ndarray) -> np.ndarray:
        return (y.astype(float) - offset) @ to_white

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = centred(batch)
            small = n * int(np.abs(y).sum(axis=1).max()) < 2**62
            crossed = y @ np.array(rest, y.dtype if small else object)
            own = n * n * np.square(y).sum(axis=1).astype(object) - 2 * n * crossed.astype(object) + sum(r * r for r in rest)
            w = np.full((len(y), len(values)), np.nan)
            w[:, :spread] = white(y)
            flat = pa.array(w.ravel(), from_pandas=True)
            yield pa.record_batch({
                "id": batch.column("id"), "deviation": pa.array([Decimal(v) for v in own], pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * len(values), flat)})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((spread + 1, spread))
        for batch in batches:
            if batch.num_rows:
                w = white(centred(batch))
                total += np.vstack([w.sum(axis=0), w.T @ w])
        yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    error = None
    if spread:
        found = rows.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
        total = np.array([v for _, v in sorted(found)]).reshape(spread + 1, spread) / n
        error = float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(spread)).max())

    place = F.col("place")
    shares = F.array(*[F.lit(v).cast("double") for v in explained])
    return (rows.mapInArrow(run, schema).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (place + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, place).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All ``embeddings`` along their first 32 principal components; a deviation beyond a long is null."""
    white = whiten(read_table(spark, location, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
