"""The corpus jobs' columns and folds, and every stage of the corpus pipeline."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir
from theolens.llm import jobs
from theolens.llm.storage import saved


@pytest.mark.parametrize("job, parts, held, label", [
    (jobs.text_quality, 5, 0, "predicted"), (jobs.toxicity, 4, 2, "predicted"), (jobs.languages, 4, 2, "lang_pred")])
def test_scored_documents(spark, job, parts, held, label):
    got = job(spark, sf_dir("sf0.001"))
    assert got.columns == (["doc_id", "held_out", "lang_pred", "score"] if label == "lang_pred"
                           else ["doc_id", "held_out", "score", "predicted"])
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) and 0 <= r.score <= 1
        assert label == "lang_pred" or r.predicted == int(r.score >= 0.3)


def test_pipeline_stages_keep_the_columns_and_give_the_same_again(spark):
    """With columns that the stages also use, rows that repeat an id and NULLs; the texts are made up or taken from the tables."""
    base = sf_dir("sf0.001")
    names = ["gone", "copies", "taken_id", "row", "of", "site", "id"]
    docs = spark.read.parquet(f"{base}/documents.parquet")
    docs = docs.unionByName(docs.limit(3)).unionByName(
        spark.createDataFrame([(None, "A text without an id.", None, None, None), (10**6, None, "en", "src1", 0)], docs.schema))
    docs = saved(docs.select("*", *[F.lit(1).alias(n) for n in names]), "test-input")
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, base)
        extra = ["copy"] if name == "source mix" else []
        assert made.columns == docs.columns + extra, name
        kept = saved(made, "test-stage")
        assert 0 < kept.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()
        before, docs = docs, kept
    again = corpus_pipeline.mix_by_source(spark, before.repartition(5), base)
    assert again.exceptAll(docs).count() == docs.exceptAll(again).count() == 0


def test_pipeline_returns_the_mix(spark):
    got = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    assert got.count() > 0 and got.columns[-1] == "copy"
