"""Language identification that fuses text with declared language, address suffix and host.

Texts give each language a likelihood from byte trigrams, counted over all rows that declare the
language. Texts whose trigrams are unusual in every language count as another, unknown one. A declared language, an address suffix and a host are further evidence: how often each
goes with which language of the texts is counted over all rows by grouped aggregation. A host's
shares are smoothed towards those of its domain, and these towards the shares of all rows, so a
host with few pages says little by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored, text_chunks
from tolk.llm.shingles import string_bytes

BINS = 1 << 13
LANGUAGES = ("en", "fr", "de", "es")
# Stands for all languages but the known ones, and for letters without sense.
OTHER = "other"
# Log weight of every trigram in a language that no row declares, so that it never wins.
UNTAUGHT = -30.0
# Neighbouring trigrams share bytes: a text counts as this share of its trigrams.
INDEPENDENT = 0.3
# Rows of the wider group that are added to the counts of a host, a domain or a value.
SMOOTHING = 20.0
# Share of a declared value's weight that is always left to the other languages.
DOUBT = 0.05


def _trigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of the trigram at each byte, whether it counts (has a letter), and the texts' offsets."""
    data, rows = string_bytes(texts)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    code = np.where(letter, np.where(data < 128, data | 32, data), 32).astype(np.uint32)
    code = np.concatenate([code, np.full(2, 32, np.uint32)])
    second, third = code[1:-1].copy(), code[2:].copy()
    last = rows[1:][np.diff(rows) > 0] - 1  # the next text is no part of a text's last trigrams
    second[last] = third[last[last > 0] - 1] = 32
    third[second == 32] = 32  # a word's end is the same before any word
    bins = ((code[:-2] * 0x9E3779B1 + second * 0x85EBCA6B + third * 0xC2B2AE35) & 0xFFFFFFFF).astype(np.uint32) >> np.uint32(19)
    return bins, letter, rows


def _trigram_counts(languages: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BINS), np.int64)
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                bins, counted, rows = _trigrams(texts)
                declared = np.array([languages.index(x) if x in languages else -1
                                     for x in part.column("declared").to_pylist()])
                of = np.repeat(declared, np.diff(rows))
                use = counted & (of >= 0)
                counts += np.bincount(of[use] * BINS + bins[use], minlength=counts.size).reshape(counts.shape)
        language, bin_ = np.nonzero(counts)
        yield pa.record_batch({"language": language.astype(np.int32), "bin": bin_.astype(np.int32),
                               "n": counts[language, bin_]})
    return run


def _least_fit(counts: np.ndarray, weights: np.ndarray) -> float:
    """The log weight per trigram, in whichever language it fits best, below which a text is in none of them.

    It lies halfway between what texts reach in the known languages and what the texts of one language
    reach in the others, as a related unknown language would.
    """
    taught = np.nonzero(counts.sum(axis=1))[0]
    if not len(taught):
        return UNTAUGHT
    shares = counts[taught] / counts[taught].sum(axis=1, keepdims=True)
    best = weights.max(axis=0)
    strange = [best.mean()]  # trigrams at random
    if len(taught) > 1:
        strange += [share @ np.delete(weights, k, axis=0).max(axis=0) for k, share in zip(taught, shares)]
    return float(((shares @ best).min() + max(strange)) / 2)


def _likelihoods(weights: np.ndarray, least_fit: float):
    """Log likelihood of each text in each language and in an unknown one, relative to the best one."""
    best = weights.max(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                bins, counted, rows = _trigrams(texts)
                at = np.concatenate([[0], np.cumsum(counted)])[rows]
                bins = bins[counted]
                fit = np.empty((len(texts), len(weights) + 1))
                for k, weight in enumerate([*weights, least_fit - best]):
                    total = np.concatenate([[0.0], np.cumsum(weight[bins])])
                    fit[:, k] = total[at[1:]] - total[at[:-1]]
                fit[:, -1] += fit[:, :-1].max(axis=1)
                fit = INDEPENDENT * (fit - fit.max(axis=1, keepdims=True))
                flat = pa.FixedSizeListArray.from_arrays(pa.array(fit.ravel()), fit.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.record_batch({**{c: part.column(c) for c in ("id", "declared", "suffix", "domain", "host")},
                                       "letters": pa.array(np.diff(at), pa.int64()), "fit": flat,
                                       "seen": fit.argmax(axis=1).astype(np.int32)})
    return run


def _shares(rows: DataFrame, by: str, wider: Column, languages: int) -> DataFrame:
    """Per value of ``by``, each language's share of its rows, smoothed with the ``wider`` shares."""
    counts = [F.count_if(F.col("seen") == k) for k in range(languages)]
    grouped = rows.where(F.col(by).isNotNull() & (F.col("letters") > 0)).groupBy(by).agg(
        F.count("*").alias("n"), F.array(*counts).alias("c"), F.first("wider", ignorenulls=True).alias("w"))
    return grouped.select(by, F.transform("c", lambda c, k: (c + SMOOTHING * wider[k]) / (F.col("n") + SMOOTHING)).alias(f"{by}_share"))


def _with_shares(rows: DataFrame, shares: DataFrame, by: str) -> DataFrame:
    """``rows`` with the shares of their value of ``by``; rows without a value are spread over all tasks."""
    spread = F.concat(F.lit("\0"), F.xxhash64("id", "fit").cast("string"))
    shares = shares.withColumnRenamed(by, "value")
    return rows.join(shares, F.coalesce(by, spread) == shares.value, "left").drop("value")


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       declared: Column | None = None, suffix: Column | None = None,
                       domain: Column | None = None, host: Column | None = None,
                       languages: Sequence[str] = LANGUAGES, least: float = 0.5) -> DataFrame:
    """The id column, ``language``, ``confidence`` (its probability) and ``kept`` for every row.

    ``declared``, ``suffix``, ``domain`` and ``host`` are text expressions over ``docs``; null or missing
    ones are no evidence. ``declared`` codes count by their first two letters and also tell which rows
    teach which language. ``kept`` is false if the text has no letters (``language`` is then null and
    ``confidence`` 0), if it is in none of the ``languages`` (``language`` is then "other") or if no language
    reaches the probability ``least``. Ids may be null or repeat.
    """
    languages, none = list(languages), F.lit(None).cast("string")
    text = lambda c: none if c is None else c.cast("string")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.lower(F.substring(F.trim(text(declared)), 1, 2)).alias("declared"), text(suffix).alias("suffix"),
                       text(domain).alias("domain"), text(host).alias("host"))
    counts = np.zeros((len(languages), BINS))
    trained = rows.select("declared", "text").mapInArrow(_trigram_counts(languages), "language int, bin int, n long")
    for r in trained.groupBy("language", "bin").agg(F.sum("n").alias("n")).collect():  # languages * BINS at most
        counts[r["language"], r["bin"]] = r["n"]
    weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BINS))
    weights[counts.sum(axis=1) == 0] = UNTAUGHT

    kind = dict(rows.dtypes)["id"]
    fits = stored(rows.mapInArrow(_likelihoods(weights, _least_fit(counts, weights)), f"id {kind}, declared string, suffix string, domain string, "
                                  "host string, letters long, fit array<double>, seen int"))
    languages.append(OTHER)
    n = len(languages)
    overall = fits.where("letters > 0").agg(*[F.count_if(F.col("seen") == k) for k in range(n)]).first()
    base = (np.array(overall, float) + 1) / (sum(overall) + n)
    flat = F.array(*[F.lit(float(b)) for b in base])
    plain = fits.withColumn("wider", F.lit(None).cast("array<double>"))
    out = fits
    for by in ("declared", "suffix", "domain"):
        out = _with_shares(out, _shares(plain, by, flat, n), by)
    out = _with_shares(out, _shares(out.withColumn("wider", F.col("domain_share")), "host", F.coalesce("w", flat), n), "host")

    # Prior: the host's shares (or the domain's, or all rows'); each further sign adds how much more
    # often than usual it goes with the language.
    prior = F.coalesce("host_share", "domain_share", flat)
    lift = lambda share, k: F.log(F.coalesce(F.lit(1 - DOUBT) * F.col(share)[k] / flat[k], F.lit(1.0 - DOUBT)) + DOUBT)
    score = F.array(*[F.col("fit")[k] + F.log(prior[k]) + lift("declared_share", k) + lift("suffix_share", k) for k in range(n)])
    out = out.select("id", "letters", score.alias("score")).withColumn("top", F.array_max("score"))
    best = F.array_position("score", F.col("top")).cast("int")
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    seen = F.col("letters") > 0
    return (out.select(F.col("id").alias(id_column), F.when(seen, F.element_at(F.array(*map(F.lit, languages)), best)).alias("language"),
                       F.when(seen, sure).otherwise(0.0).alias("confidence"))
            .withColumn("kept", (F.col("confidence") >= least) & (F.coalesce("language", F.lit(OTHER)) != OTHER)))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Languages of all ``documents``; their ``lang`` is the declared language, their ``source`` the host."""
    return identify_languages(read_table(spark, location, "documents"), declared=F.col("lang"), host=F.col("source"))
