"""Ranking operators: top-k per group, n-th event, majority label, latest row per key.

All of them stay skew-safe: the top-k and n-th event windows carry a small row-number limit,
which Spark applies per partition before the shuffle (``WindowGroupLimit``), and the
majority and latest-row operators are aggregates with map-side partial aggregation, so a hot
key never lands in one task with all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_k_per_group(df: DataFrame, keys: Sequence[str], metric: str, k: int,
                    tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """Keep the k rows per group with the largest metric; ties by ``tie_breakers`` ascending."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc(), *_cols(tie_breakers))
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k).drop("_rank"))


def nth_event(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              n: int, out: str = "n", repeats: bool = False) -> DataFrame:
    """Number rows per group by ``order`` and keep numbers 1..n, in column ``out``.

    With ``repeats``, rows that are equal in ``order`` get the same number.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    number = F.dense_rank() if repeats else F.row_number()
    return df.withColumn(out, number.over(w)).where(F.col(out) <= n)


def majority_label(df: DataFrame, key: str, label: str, out_count: str = "contacts",
                   labels: Sequence[str] | None = None) -> DataFrame:
    """Most frequent label per key; equal counts go to the smallest label.

    Rows with a null label do not vote. With the possible ``labels`` given, one aggregate
    counts every label per key (partial counts combine map-side, so a hot key costs one row
    per partition); otherwise counts per (key, label) are reduced by
    ``min(struct(-count, label))`` per key.
    """
    if labels:
        ordered = sorted(labels)
        counts = df.groupBy(key).agg(*[
            F.count(F.when(F.col(label) == value, 1)).alias(f"_n{i}")
            for i, value in enumerate(ordered)])
        best = F.greatest(*[F.col(f"_n{i}") for i in range(len(ordered))])
        winner = None
        for i in reversed(range(len(ordered))):
            pick = F.when(F.col(f"_n{i}") == best, F.lit(ordered[i]))
            winner = pick if winner is None else pick.otherwise(winner)
        return (counts.where(best > 0)
                .select(key, winner.alias(label), best.cast("long").alias(out_count)))
    counts = (df.where(F.col(label).isNotNull())
              .groupBy(key, label).agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("neg"),
                                                  F.col(label).alias("label"))).alias("_best"))
    return best.select(key, F.col("_best.label").alias(label),
                       (-F.col("_best.neg")).cast("long").alias(out_count))
