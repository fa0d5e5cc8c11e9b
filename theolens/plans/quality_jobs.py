"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import quality as Q
from theolens.sources import read_table


def play_quality_report(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Repeats, re-deliveries, late loads and missing attributes in daily play."""
    return Q.play_quality_report(read_table(spark, base_dir, "casino_play"))
