"""The corpus jobs over a folder of tables, each ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theolens.llm.decontaminate import find_benchmark
from theolens.llm.language import identify_language, learn_language
from theolens.llm.line_dedup import drop_boilerplate
from theolens.llm.mixture import mix_sources
from theolens.llm.ngram_join import ngram_join
from theolens.llm.quality_rules import learn_quality, score_quality
from theolens.llm.repeats import cut_repeats
from theolens.llm.sampling import remainder
from theolens.llm.toxicity import learn_toxicity, score_toxicity
from theolens.llm.url_filter import judge_urls
from theolens.llm.vector_search import top_k

#: Sites and sections known to be unwanted or wanted.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def site_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near-identical texts and its number of links."""
    return ngram_join(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with other numbers and names."""
    return find_benchmark(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text quality, learned from the labels outside one fold in five."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = learn_quality(docs, labels.filter(remainder("doc_id", 5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many copies of each document a mix by source weight takes."""
    mixed = mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside one fold in four."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    learned = remainder("doc_id", 4) != 2
    scored = score_toxicity(docs, learn_toxicity(docs.filter(learned), labels.filter(learned)))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside one fold in four."""
    docs = _table(spark, base_dir, "documents")
    found = identify_language(docs, learn_language(docs.filter(remainder("doc_id", 4) != 2)))
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(_table(spark, base_dir, "embeddings"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to fetch or keep each page, from its URL alone."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left of it."""
    cut = cut_repeats(_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
