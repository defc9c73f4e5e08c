"""The stages from raw documents to packed sequences, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "the of and to in that was for on are with they be at this have from one had by word but what some were when your can said there".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ing", "s"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    """Labelled documents, good prose and junk, with odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i), "en", "a.example", None) for i in range(60)]
    rows += [(i, " ".join(["$$$", "###", "click"] * 9), "en", "b.example", 1) for i in range(100, 160)]
    rows += [(200, prose(5) + " once more", "en", "a.example", None), (None, prose(900), "en", None, None), (201, None, None, None, None),
             (202, "", "en", "a.example", 0), rows[7], rows[7]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_clean_documents_and_their_columns(spark, location):
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, location)
        assert docs.schema == spark.read.parquet(f"{location}/documents.parquet").schema, name
        ids = [r.doc_id for r in docs.collect()]
        assert set(range(60)) | {None} <= set(ids) <= before, name
        if name == "quality classifier":
            assert not set(range(100, 160)) & set(ids)
        if name == "near-duplicate removal":
            assert len(ids) == len(set(ids)) and 200 not in ids  # repeated rows and the copy of document 5 are gone


def test_stages_take_an_empty_table(spark, location):
    for name, stage in corpus_pipeline.STAGES:
        if name == "packing" and "TOKENIZER_DIR" not in os.environ:
            continue
        assert stage(spark, spark.createDataFrame([], SCHEMA), location).count() == 0, name


def test_the_whole_run_packs_what_was_kept(spark, location):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    packed = corpus_pipeline.run(spark, location)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert fill <= 2048
    assert set(range(60)) <= {r.doc_id for r in packed.select("doc_id").collect()}
