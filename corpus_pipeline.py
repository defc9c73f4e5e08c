"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, location)``. ``run`` writes the result of each stage to the shared
checkpoint folder and gives it to the next one. All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored
from tolk.llm.language import identify_languages
from tolk.llm.near_text import near_duplicate_groups
from tolk.llm.packing import default_tokenizer, pack_documents
from tolk.llm.quality_model import score_quality


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id has a true ``kept`` in ``verdicts``; those without an id share their verdicts."""
    ids = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier doesn't find bad."""
    scores = score_quality(docs, read_table(spark, location, "labels"))
    return _keep(docs, scores.withColumn("kept", F.col("predicted") == 1))


def known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in one of the known languages."""
    return _keep(docs, identify_languages(docs, declared=F.col("lang"), host=F.col("source")))


def distinct_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates, and all without an id, which can't stand for a group."""
    kept = near_duplicate_groups(docs).where("kept").groupBy("doc_id").agg(F.count("*").alias("rows"))
    once = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id IS NULL"))


def packed_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, location, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, location))
    return docs
