"""Approximate aggregates for dashboard tiles over raw rows.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). A sketch is a fixed-size buffer
per group, merged map-side, so a group's rows are never gathered. While a group holds few
values the sketch keeps them as a list of hashed coupons, which makes small counts exact in
practice; larger ones carry a relative standard error of about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 buckets: about 0.8% relative standard error.
DEFAULT_LG_K = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str,
                    lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Approximate number of distinct non-null values of ``col`` per group."""
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return (df.groupBy(*keys).agg(sketch.alias("_sk"))
            .select(*keys, F.round(F.hll_sketch_estimate("_sk")).cast("long").alias(out)))


def heavy_hitters(df: DataFrame, keys: Sequence[str], item: str, k: int, out: str,
                  min_share: float = 0.0) -> DataFrame:
    """The k most frequent non-null items per group with their counts.

    Counts are combined map-side per (group, item); only items whose share of all the group's
    rows (null items included) is at least ``min_share`` are returned. When items are few
    (codes, languages), this exact count costs the same as a frequency sketch and carries no
    error.
    """
    from pyspark.sql import Window
    counts = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias(out))
    total = F.sum(out).over(Window.partitionBy(*keys))
    named = counts.withColumn("_share", F.col(out) / total).where(F.col(item).isNotNull())
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(out).desc(), item))
    return (named.withColumn("_rank", rank)
            .where((F.col("_rank") <= k) & (F.col("_share") >= min_share))
            .select(*keys, item, out))
