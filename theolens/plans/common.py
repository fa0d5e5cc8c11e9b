"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators.audience import Histories, eligible_audience, eligible_audience_strict
from theolens.operators.kpi import rtp_lookup, weekly_kpi
from theolens.sources import read_table


def histories(spark: SparkSession, base_dir: str) -> Histories:
    return Histories(
        consent=read_table(spark, base_dir, "marketing_consent"),
        game_limit=read_table(spark, base_dir, "game_limit_history"),
        account=read_table(spark, base_dir, "account_history"),
        account_status=read_table(spark, base_dir, "account_status_history"),
        wallet=read_table(spark, base_dir, "wallet_history"),
    )


def audience(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
             strict: bool = False) -> DataFrame:
    player = read_table(spark, base_dir, "player_link")
    h = histories(spark, base_dir)
    return (eligible_audience_strict if strict else eligible_audience)(player, h, cfg)


def weekly_table(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                 strict: bool = False, by_provider: bool = False,
                 eligible: DataFrame | None = None) -> DataFrame:
    play = read_table(spark, base_dir, "casino_play")
    rtp = rtp_lookup(read_table(spark, base_dir, "game_rtp_daily"), cfg)
    if eligible is None:
        eligible = audience(spark, base_dir, cfg, strict=strict)
    return weekly_kpi(play, eligible, rtp, cfg, by_provider=by_provider)
