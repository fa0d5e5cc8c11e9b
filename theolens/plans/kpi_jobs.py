"""Weekly KPI and play-lookup jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import kpi as K
from theolens.operators import play as P
from theolens.plans.common import weekly_table
from theolens.session import work_dir
from theolens.sources import read_table
from theolens.sources.tables import write_csv


def _play(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "casino_play")


def weekly_kpi(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
               out_dir: str | None = None) -> DataFrame:
    """Weekly KPIs of contactable players for the provider on the allowed sites.

    The table is written as Parquet partitioned by ``game_week`` and exported
    as CSV with a header; the returned DataFrame reads the written table.
    """
    out = out_dir or work_dir(spark, "weekly-kpi")
    table = os.path.join(out, "weekly_kpi")
    weekly = weekly_table(spark, base_dir, cfg)
    weekly.write.mode("overwrite").partitionBy("game_week").parquet(table)
    stored = spark.read.schema(weekly.schema).parquet(table).select(*K.WEEKLY_COLUMNS)
    write_csv(stored, os.path.join(out, "weekly_kpi_csv"))
    return stored


def weekly_kpi_all_providers(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Weekly KPIs for every provider, with the provider as a key."""
    return weekly_table(spark, base_dir, cfg, by_provider=True)


def weekly_kpi_strict(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Weekly KPIs of the strict, all-brand audience."""
    return weekly_table(spark, base_dir, cfg, strict=True)


def weekly_theo_per_user(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Weekly stake, GGR, theo and days per user without audience rules."""
    rtp = K.rtp_lookup(read_table(spark, base_dir, "game_rtp_daily"), cfg)
    return K.weekly_theo_per_user(_play(spark, base_dir), rtp, cfg)


def games_on_default_rtp(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Games in the report scope priced at the default RTP."""
    return K.games_on_default_rtp(_play(spark, base_dir), read_table(spark, base_dir, "game_rtp_daily"), cfg)


def approx_weekly_active_users(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Approximate distinct active users per week."""
    return K.approx_weekly_active_users(_play(spark, base_dir), cfg)


def category_bet_totals(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Total stake per account and category over the history window."""
    return P.category_bet_totals(_play(spark, base_dir), cfg.history_start, cfg.sites)


def top_category(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Largest-stake category per account."""
    return P.top_category(P.category_bet_totals(_play(spark, base_dir), cfg.history_start, cfg.sites))


def single_id_nicknames(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Nicknames used by exactly one account."""
    return P.single_id_nicknames(_play(spark, base_dir), cfg.history_start)


def shared_nicknames(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Nicknames used by two or more accounts."""
    return P.shared_nicknames(_play(spark, base_dir), cfg.history_start)


def latest_profile(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each account's profile on its latest play day."""
    return P.latest_profile(_play(spark, base_dir), cfg.history_start)
