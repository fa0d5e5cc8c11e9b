"""Turns a folder of raw documents into a weighted training mix.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on to the next one: good texts only, without site boilerplate, one document per
group of near-duplicates, none that gives away a benchmark, and finally as many
copies of each as its source's weight asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theolens.llm.decontaminate import find_benchmark
from theolens.llm.line_dedup import drop_boilerplate
from theolens.llm.mixture import mix_sources
from theolens.llm.ngram_join import ngram_join
from theolens.llm.quality_rules import learn_quality, score_quality
from theolens.llm.sampling import remainder
from theolens.llm.storage import light, saved, saved_alone, tables_saved


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = light(saved(ids.select("doc_id").distinct(), "dropped"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules give less than 0.3."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(remainder("doc_id", 5) != 0)
    scored = score_quality(docs, learn_quality(docs, labels), name="quality_score")
    return scored.filter("quality_score >= 0.3").select(docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes out the lines that a source repeats on many pages."""
    return drop_boilerplate(docs).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group; rows that share an id stay or go together."""
    return _without(docs, ngram_join(docs).filter("class_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item or a variant of it."""
    return _without(docs, find_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats each document as often as the mix takes it; ``copy`` numbers the repeats from 1.

    Rows that share an id are repeated equally often.
    """
    copies = mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    taken = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("of")))
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_site_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of ``documents``; every stage's result is written, read again and removed after the next stage."""
    docs, before = spark.read.parquet(f"{base_dir}/documents.parquet"), tables_saved()
    for name, stage in STAGES:
        docs = saved_alone(stage(spark, docs, base_dir), name.replace(" ", "-"), before)
    return docs
