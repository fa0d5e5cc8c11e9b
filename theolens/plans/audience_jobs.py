"""Snapshot and audience jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import audience as A
from theolens.operators import links
from theolens.operators import snapshots as S
from theolens.operators.periods import audience_periods as audience_periods_of
from theolens.plans.common import histories
from theolens.session import work_dir
from theolens.sources import read_table
from theolens.sources.tables import publish_table


def latest_consent(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Current Email/Casino marketing consent per player, product and channel."""
    return S.latest_consent(read_table(spark, base_dir, "marketing_consent"), cfg.channel, cfg.product)


def latest_game_limit(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Current responsible-gaming limit row per account."""
    return S.latest_game_limit(read_table(spark, base_dir, "game_limit_history"))


def latest_account(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Current self-exclusion and promotion settings per account."""
    return S.latest_account(read_table(spark, base_dir, "account_history"))


def latest_account_status(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Current account status per account."""
    return S.latest_account_status(read_table(spark, base_dir, "account_status_history"),
                                   cfg.active_status)


def latest_wallet(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Current wallet state per wallet account."""
    return S.latest_wallet(read_table(spark, base_dir, "wallet_history"))


def latest_game_rtp(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Latest published RTP per game code, NULL kept."""
    return S.latest_game_rtp(read_table(spark, base_dir, "game_rtp_daily"))


def snapshot_tie_audit(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Keys whose latest version is ambiguous, across all histories."""
    names = ("marketing_consent", "game_limit_history", "account_history",
             "account_status_history", "wallet_history", "game_rtp_daily")
    return S.snapshot_tie_audit({n: read_table(spark, base_dir, n) for n in names})


def eligible_audience(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """Contactable accounts, written as a table and returned from it."""
    player = read_table(spark, base_dir, "player_link")
    result = A.eligible_audience(player, histories(spark, base_dir), cfg)
    target = os.path.join(out_dir or work_dir(spark, "audience"), "eligible_audience")
    return publish_table(result, "eligible_audience", target)


def eligible_audience_strict(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Contactable accounts with limits and exclusions enforced on every brand."""
    player = read_table(spark, base_dir, "player_link")
    return A.eligible_audience_strict(player, histories(spark, base_dir), cfg)


def exclusion_leak_accounts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts admitted only because a blocking snapshot sits on another brand."""
    player = read_table(spark, base_dir, "player_link")
    return A.exclusion_leaks(player, histories(spark, base_dir), cfg)


def audience_gate_audit(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per registration, the outcome of every gate."""
    player = read_table(spark, base_dir, "player_link")
    return A.gate_audit(player, histories(spark, base_dir), cfg)


def eligible_audience_by_brand(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Audience size and failing gates per brand."""
    return A.audience_by_brand(audience_gate_audit(spark, base_dir, cfg))


def eligible_audience_as_of(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The audience as it stood at ``cfg.as_of``."""
    player = read_table(spark, base_dir, "player_link")
    return A.eligible_audience(player, histories(spark, base_dir).as_of(cfg.as_of), cfg)


def audience_changes(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts that joined or left the audience between two instants."""
    player = read_table(spark, base_dir, "player_link")
    h = histories(spark, base_dir)
    before = A.eligible_audience(player, h.as_of(cfg.changes_before), cfg)
    after = A.eligible_audience(player, h.as_of(cfg.changes_after), cfg)
    return A.audience_changes(before, after)


def audience_periods(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                     out_dir: str | None = None) -> DataFrame:
    """Every period in which each account could be contacted, written as a table and returned from it."""
    periods = audience_periods_of(read_table(spark, base_dir, "player_link"), histories(spark, base_dir), cfg)
    return publish_table(periods, "audience_periods", os.path.join(out_dir or work_dir(spark, "audience-periods"), "audience_periods"))


def linked_account_groups(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts that share a user id or nickname, directly or through others, with the exclusions among them."""
    return links.linked_account_groups(read_table(spark, base_dir, "casino_play"), read_table(spark, base_dir, "account_history"))
