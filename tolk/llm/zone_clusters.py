"""Vectors clustered around centroids, with block boxes that rule most centroids out.

Vectors are put in the order of a Hilbert curve and cut into blocks, so that those of a block lie near
each other. A block keeps the smallest and the largest value of every dimension. The distances of a
centroid to the nearest and the farthest corner of that box bound its distance to all vectors inside:
a centroid whose nearest corner is farther than another one's farthest can't win. Only the others are
compared with the vectors themselves, in whole numbers, so results are exact at any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import exact_totals, read_table, roomy, stored, vector_matrix, whole_vectors

# Bits of each dimension that the curve looks at.
CURVE_BITS = 3
# Most vectors in a block.
BLOCK = 1024
_LONG_MAX = 2**63 - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells (rows of numbers below 2^bits), as big-endian bytes.

    Skilling's transform: going down the bits, each axis reflects or swaps the lower bits of the first one;
    a Gray code then gives the digits.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for axis in x:
            upper = (axis >> np.uint32(level)) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flip ^= ((x[-1] >> np.uint32(level)) & 1) * np.uint32((1 << level) - 1)
    x ^= flip
    digits = np.stack([(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(digits.transpose(2, 0, 1).reshape(x.shape[1], -1).astype(np.uint8), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box from ``low`` to ``high``."""
    below, above = roomy(low - centroids, len(low)), roomy(centroids - high, len(low))
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1)
    farthest = np.maximum(np.square(below), np.square(above)).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def _nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of a block (the smaller number if equally near), and the squared distance."""
    able = candidates(low, high, centroids)
    distances = np.stack([np.square(roomy(x - c, len(low))).sum(axis=1) for c in centroids[able]], axis=1)
    best = distances.argmin(axis=1)
    return able[best], distances[np.arange(len(x)), best]


def _keys(middle: np.ndarray, step: np.ndarray):
    """Adds the place on the curve; the grid spans two standard deviations on both sides of the mean."""
    cells = 1 << CURVE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.clip((vector_matrix(batch.column("x")) - middle) / step + cells / 2, 0, cells - 1)
                keys = hilbert_keys(at.astype(np.uint32), CURVE_BITS)
                yield pa.record_batch({"id": batch.column("id"), "x": batch.column("x"),
                                       "key": pa.array([k.tobytes() for k in keys], pa.binary())})
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the sorted vectors of a partition into blocks with their boxes."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            x = vector_matrix(part.column("x"))
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), part.column("id")),
                "low": pa.array([x.min(axis=0).tobytes()]), "high": pa.array([x.max(axis=0).tobytes()]),
                "x": pa.array([x.tobytes()])})


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, vectors and box corners of each block."""
    for k in range(batch.num_rows):
        low, high, x = (np.frombuffer(batch.column(c)[k].as_py(), np.int64) for c in ("low", "high", "x"))
        yield batch.column("ids")[k].values, x.reshape(-1, len(low)), low, high


def _zone_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of neighbouring vectors, written once and read in every pass."""
    kind = dict(rows.dtypes)["id"]
    spread = (rows.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect())
    middle, deviation = np.array([r[1] for r in spread]), np.array([r[2] for r in spread])
    step = np.where(deviation > 0, deviation, 1) * 4 / (1 << CURVE_BITS)
    keyed = rows.mapInArrow(_keys(middle, step), f"id {kind}, x array<long>, key binary")
    # The id takes part, so that many equal vectors are spread over several tasks.
    return stored(keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "x")
                  .mapInArrow(_blocks, f"ids array<{kind}>, low binary, high binary, x binary"))


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = 64,
                    clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector, after ``rounds`` of moving them to their vectors' means.

    An entry c counts as floor(64 * c). The first centroids are the vectors whose ids, written after the seed
    and a colon, have the smallest sha256. In each round every vector goes to its nearest centroid (the smaller
    number if equally near), and each centroid that has vectors moves to their mean, rounded down. Returns
    ``cluster``, the squared ``distance``, its sum over the cluster (``cluster_inertia``) and over all vectors
    (``inertia``), and the sha256 of the centroid's entries joined by commas.

    Vectors of another length, null ones and those with null or non-finite entries are left out. Ids may be null
    or repeat; every row counts. With fewer vectors than clusters, each starts one. An empty table gives no rows.
    Distances beyond the range of a long are returned as its largest value.
    """
    rows = whole_vectors(vectors, id_column, vector_column).where(F.size("x") == dimensions)
    kind = dict(rows.dtypes)["id"]
    schema = f"{kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    if not first:
        return rows.select(F.col("id").alias(id_column), *[F.lit(None).cast(t).alias(c) for c, t in (
            p.split() for p in schema.split(", ")[1:])])
    centroids = np.array([r["x"] for r in first], np.int64)
    k = len(centroids)
    blocks = _zone_blocks(rows)

    def gathered(batch: pa.RecordBatch) -> np.ndarray:
        """For each cluster: the number of vectors, their sum and the sum of their distances."""
        total = np.zeros((k, dimensions + 2), object)
        for _, x, low, high in _opened(batch):
            cluster, distance = _nearest(x, low, high, centroids)
            for c in np.unique(cluster):
                own = cluster == c
                total[c] += np.concatenate([[own.sum()], roomy(x[own], BLOCK).sum(axis=0), [distance[own].sum()]]).astype(object)
        return total.ravel()

    for _ in range(rounds):
        totals = exact_totals(blocks, gathered).reshape(k, -1)
        centroids = np.array([[s // row[0] for s in row[1:-1]] if row[0] else old
                              for row, old in zip(totals, centroids.tolist())], np.int64)
    inertia = exact_totals(blocks, gathered).reshape(k, -1)[:, -1]
    of_cluster = np.array([min(v, _LONG_MAX) for v in inertia], np.int64)
    overall = min(sum(inertia), _LONG_MAX)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, low, high in _opened(batch):
                cluster, distance = _nearest(x, low, high, centroids)
                yield pa.record_batch({
                    "id": ids, "cluster": cluster.astype(np.int32), "distance": np.minimum(distance, _LONG_MAX).astype(np.int64),
                    "cluster_inertia": of_cluster[cluster], "inertia": np.full(len(x), overall, np.int64),
                    "centroid_sha256": pa.array(digests[cluster])})

    return blocks.mapInArrow(assigned, f"id {schema}").withColumnRenamed("id", id_column)


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """All ``embeddings`` of 64 entries around 16 centroids."""
    return cluster_vectors(read_table(spark, location, "embeddings"))
