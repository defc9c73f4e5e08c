"""Whether a provider's waits differ by language for more than chance."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.functions import dates as D
from tolk.plans.waits import numbered_contacts
from tolk.sources.tables import Sources

# Times that the waits of a provider are drawn anew; the interval's ends then err by about 2 % of its width.
DRAWS = 4000
# Draws made at a time, which bounds the memory.
_PART = 500


def redrawn_means(days: np.ndarray, pathways: np.ndarray, rng: np.random.Generator, draws: int = DRAWS) -> np.ndarray:
    """Mean waits of ``draws`` random samples with replacement, each as large as the original one.

    The original is given as the number of ``pathways`` for each wait in ``days``.
    """
    n = pathways.sum()
    parts = [rng.multinomial(n, pathways / n, min(_PART, draws - k)) @ days / n for k in range(0, draws, _PART)]
    return np.concatenate(parts)


def wait_gaps(src: Sources, least: int = 30) -> DataFrame:
    """Per provider: mean first wait of other languages minus that of English, with a 95 % interval.

    The interval holds the middle 95 % of the gaps that arise if each cohort's waits are drawn anew from
    its own (the bootstrap). It is null if a cohort has fewer than ``least`` pathways. Waits are first counted
    by length, so a task gets a few hundred rows per provider, however many pathways there are. Draws depend
    on the provider's code only: a rerun gives the same interval.
    """
    first = numbered_contacts(src, by=["org_code"], n=1).where(D.in_period("contact_date") & F.col("wait_days").isNotNull())
    counted = first.groupBy("org_code", "cohort", "wait_days").agg(F.count(F.lit(1)).alias("pathways"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        org = rows["org_code"].iloc[0]
        rng = np.random.default_rng(zlib.crc32(str(org).encode()))
        cohorts = [rows[rows["cohort"] == c].sort_values("wait_days")[["wait_days", "pathways"]].to_numpy(np.int64).T for c in ("en", "other")]
        sizes = [int(pathways.sum()) for _, pathways in cohorts]
        if not all(sizes):
            return pd.DataFrame(columns=["org_code", "pathways_en", "pathways_other", "gap", "low", "high"])
        english, other = (days @ pathways / n for (days, pathways), n in zip(cohorts, sizes))
        low = high = None
        if min(sizes) >= least:
            english_means, other_means = (redrawn_means(days, pathways, rng) for days, pathways in cohorts)
            low, high = np.percentile(other_means - english_means, [2.5, 97.5])
        return pd.DataFrame([(org, *sizes, other - english, low, high)],
                            columns=["org_code", "pathways_en", "pathways_other", "gap", "low", "high"])

    return counted.groupBy("org_code").applyInPandas(
        compare, "org_code string, pathways_en long, pathways_other long, gap double, low double, high double")
