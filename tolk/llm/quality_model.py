"""Text quality by regularised quadratic discriminant analysis.

Each class (labelled good or bad) is a normal distribution over transformed document statistics,
with a covariance shrunk towards the pooled one. A document's score is the probability of the
good class, from the two log densities, whose Mahalanobis terms use Cholesky factors computed once.
Means and covariances come from sums that Spark takes over all labelled rows for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored, text_chunks
from tolk.llm.shingles import string_bytes, word_hashes

SYMBOLS = b"#*$%&|<>!=+_~^@\\{}[]"
# Share of the pooled covariance in each class covariance, and what is added to each variance.
SHRINKAGE = 0.1
RIDGE = 1e-3
STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "punctuation", "repeated_words",
              "distinct_words", "line_length", "symbol_words")

_CLASSES = np.zeros((5, 256), np.uint8)
_CLASSES[0, list(SYMBOLS)] = 1
_CLASSES[1, 65:91] = 1
_CLASSES[2, 48:58] = 1
_CLASSES[3, list(b".,;:?'\"()-/")] = 1
_CLASSES[4, 10] = 1


def statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of transformed statistics for each text: logarithms of counts, square roots of shares."""
    data, rows = string_bytes(texts)
    hashes, words = word_hashes(texts)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[at[1:]] - total[at[:-1]]).astype(float)

    n_bytes, n_words = np.diff(rows).astype(float), np.diff(words).astype(float)
    symbols, capitals, digits, punctuation, lines = (per_text(kind[data], rows) for kind in _CLASSES)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words[:-1].tolist(), words[1:].tolist())], float)
    before_space = np.append(np.isin(data, (9, 10, 11, 12, 13, 32)), True)[1:]
    odd = per_text(_CLASSES[0][data] & before_space, rows)
    share = lambda part, whole: np.sqrt(part / (whole + 10))
    return np.column_stack([
        np.log1p(n_words), np.log((n_bytes + 5) / (n_words + 1)), share(symbols, n_bytes), share(capitals, n_bytes),
        share(digits, n_bytes), share(punctuation, n_bytes), share(per_text(same, words), n_words),
        np.log((distinct + 1) / (n_words + 1)), np.log((n_words + 1) / (lines + 1)), share(odd, n_words)])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_chunks(batch, "text"):
            flat = statistics(texts)
            values = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), flat.shape[1])
            yield pa.record_batch({"id": part.column("id"), "x": values.cast(pa.list_(pa.float64()))})


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions: means, inverse Cholesky factors and constant terms by class."""

    means: np.ndarray
    whitening: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> "Discriminant":
        """From each class's row count, sum of the statistics and sum of their products."""
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(axis=0) / counts.sum()
        covariance = (1 - SHRINKAGE) * scatter / counts[:, None, None] + SHRINKAGE * pooled
        factors = np.linalg.cholesky(covariance + RIDGE * np.eye(sums.shape[1]))
        log_roots = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_roots)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whitening, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(scored: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on ``scored`` (``id``, ``x``) and ``labels`` (``id``, ``label`` 0 or 1); None if a class is missing."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (scored.join(labels.where("label IN (0, 1)"), "id").groupBy("label")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("s"),
                 F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("p"))
            .orderBy("label").collect())
    if len(rows) < 2:
        return None
    products = np.zeros((2, d, d))
    for k, row in enumerate(rows):
        for (i, j), value in zip(pairs, row["p"]):
            products[k, i, j] = products[k, j, i] = value
    return Discriminant.fit(np.array([r["n"] for r in rows], float), np.array([r["s"] for r in rows]), products)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The id column, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row.

    Labels are only learnt from rows whose crc32 of the id, as text, leaves another remainder than 1
    when divided by 3; the others are ``held_out`` for evaluation. Null texts count as empty and are
    scored too. If the training labels lack a class, every score is 0.5. Ids may be null or repeat.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = stored(texts.mapInArrow(_statistics, f"id {dict(texts.dtypes)['id']}, x array<double>"))
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False))
    train = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where(~held_out)
    model = fit_quality(scored, train)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = model.probability(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch({"id": batch.column("id"), "held_out": batch.column("held_out"), "score": score,
                                   "predicted": (score >= 0.5).astype(np.int32)})

    kind = dict(texts.dtypes)["id"]
    return (scored.withColumn("held_out", held_out)
            .mapInArrow(run, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_column))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
