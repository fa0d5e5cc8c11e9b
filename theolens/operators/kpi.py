"""Weekly value metrics per user from daily play.

Theoretical win ("theo") is the stake times the house edge of the game,
``bet * (1 - rtp)``, using each game's latest published return-to-player
and a default when the game has none.

Plan shape of :func:`weekly_kpi` (the largest job):

1. the report slice of play is scanned with date, site and provider
   predicates pushed into Parquet, and theo is computed per row against a
   size-checked broadcast of the latest RTP per game (no shuffle, and the
   hot game code never concentrates in one task);
2. rows are summed per (account, user, own nickname, day), on the map side
   first, so the game grain is gone before anything is shuffled;
3. the daily rows are semi-joined to the audience on ``gp_id``;
4. the nickname test (as each account's set of single-account nicknames),
   profile and top category are all keyed by ``gp_id`` and join the daily
   account rows on that same partitioning; only the final weekly aggregation
   shuffles them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.functions import compact_id, house_edge, week_start
from theolens.operators import play as P
from theolens.operators.lookups import broadcast_if_small
from theolens.operators.snapshots import latest_game_rtp

WEEKLY_KEYS = ("game_week", "ggpass_id", "nickname", "brand_id", "site_id", "top_category")
WEEKLY_COLUMNS = ("game_week", "ggpass_id", "cid", "nickname", "brand_id", "site_id",
                  "top_category", "bet", "ggr", "theo_win", "days_played")


def rtp_lookup(rtp_daily: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """(game_type, game_rtp) of each game's latest RTP row, broadcast when small."""
    latest = latest_game_rtp(rtp_daily).select(F.col("game_code").alias("game_type"), "game_rtp")
    return broadcast_if_small(latest, cfg.broadcast_max_rows)


def report_scope(play: DataFrame, cfg: CampaignConfig = DEFAULT, provider: bool = True) -> DataFrame:
    """Play in the report period on the allowed sites (and for the provider)."""
    scoped = P.on_sites(P.since(play, cfg.report_start), cfg.sites)
    if provider:
        scoped = scoped.where(F.col("general_game_type") == cfg.provider)
    return scoped


def with_theo(play: DataFrame, rtp: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Adds ``theo`` = bet x house edge of the game's latest RTP (default when absent/NULL)."""
    return (play.join(rtp, "game_type", "left")
            .withColumn("theo", F.col("bet") * house_edge("game_rtp", cfg.default_rtp))
            .drop("game_rtp"))


def _finish_weekly(grouped: DataFrame) -> DataFrame:
    return (grouped.where(F.col("bet") > 0)
            .withColumn("cid", compact_id("ggpass_id"))
            .withColumn("bet", F.col("bet").cast("double"))
            .withColumn("ggr", F.col("ggr").cast("double"))
            .withColumn("theo_win", F.col("theo_win").cast("double")))


@dataclass(frozen=True)
class WeeklyLookups:
    """Per-account lookups from the history window of play."""

    nicknames: DataFrame
    account_nicknames: DataFrame
    profile: DataFrame
    top: DataFrame


def weekly_lookups(play: DataFrame, cfg: CampaignConfig = DEFAULT, named: DataFrame | None = None) -> WeeklyLookups:
    """Lookups from ``play``; nicknames from ``named`` instead, where ``play`` lacks some of their accounts."""
    single = P.single_id_nicknames(play if named is None else named, cfg.history_start)
    return WeeklyLookups(
        nicknames=single.select("nickname"),
        account_nicknames=single.groupBy("gp_id").agg(F.collect_set("nickname").alias("_nicks")),
        profile=P.latest_profile(play, cfg.history_start).select(
            "gp_id", F.col("nickname").alias("p_nickname"), F.col("brand_id").alias("p_brand"),
            F.col("site_id").alias("p_site")),
        top=P.top_category(P.category_bet_totals(play, cfg.history_start, cfg.sites)).select(
            "gp_id", "top_category"),
    )


def weekly_from_scope(scoped: DataFrame, eligible: DataFrame, rtp: DataFrame, lookups: WeeklyLookups,
                      cfg: CampaignConfig = DEFAULT, by_provider: bool = False) -> DataFrame:
    """The weekly table over already-scoped play rows, with lookups given separately."""
    scoped = with_theo(scoped, rtp, cfg)
    day_keys = ["gp_id", "ggpass_id", "nickname", "aggregated_at"]
    if by_provider:
        day_keys.append("general_game_type")
    daily = scoped.groupBy(*day_keys).agg(
        F.sum("bet").alias("bet"), F.sum("ggr").alias("ggr"), F.sum("theo").alias("theo"))
    daily = daily.join(eligible.select("gp_id"), "gp_id", "left_semi")
    if cfg.report_start >= cfg.history_start:
        # A report row lies in the history window, so a single-account nickname on it
        # belongs to the row's own account: test it with an account-keyed lookup that
        # shares the gp_id partitioning of the profile and category joins.
        named = (daily.join(lookups.account_nicknames, "gp_id", "inner")
                 .where(F.array_contains("_nicks", F.col("nickname"))).drop("_nicks"))
    else:
        named = daily.join(lookups.nicknames, "nickname", "left_semi")
    rows = (named.join(lookups.profile, "gp_id", "left")
            .join(lookups.top, "gp_id", "left")
            .select(week_start("aggregated_at").alias("game_week"), "ggpass_id",
                    F.col("p_nickname").alias("nickname"), F.col("p_brand").alias("brand_id"),
                    F.col("p_site").alias("site_id"), "top_category",
                    *(["general_game_type"] if by_provider else []),
                    "aggregated_at", "bet", "ggr", "theo"))
    return weekly_groups(rows, ["general_game_type"] if by_provider else [])


def weekly_groups(rows: DataFrame, more_keys: Sequence[str] = ()) -> DataFrame:
    """The weekly table from days of play (``aggregated_at``, ``bet``, ``ggr``, ``theo``) that carry its keys."""
    grouped = rows.groupBy(*WEEKLY_KEYS, *more_keys).agg(
        F.sum("bet").alias("bet"), F.sum("ggr").alias("ggr"), F.sum("theo").alias("theo_win"),
        F.count_distinct("aggregated_at").alias("days_played"))
    return _finish_weekly(grouped).select(*WEEKLY_COLUMNS, *more_keys)


def weekly_kpi(play: DataFrame, eligible: DataFrame, rtp: DataFrame,
               cfg: CampaignConfig = DEFAULT, by_provider: bool = False) -> DataFrame:
    """Weekly theo, stake, GGR and days per user and account profile.

    ``eligible`` holds the contactable ``gp_id`` values and ``rtp`` the
    output of :func:`rtp_lookup`.  The profile (nickname, brand, site) comes
    from each account's latest play day and the top category from its
    largest total stake, both over the history window.  Only play rows whose
    own nickname is carried by a single account count.  With
    ``by_provider`` every provider is kept and becomes a group key.
    """
    scoped = report_scope(play, cfg, provider=not by_provider)
    # Only accounts with weekly rows need a profile and a category; a nickname's other accounts matter, though.
    owners = scoped.select("gp_id").distinct().join(eligible.select("gp_id"), "gp_id", "left_semi")
    lookups = weekly_lookups(play.join(owners, "gp_id", "left_semi"), cfg, named=play)
    return weekly_from_scope(scoped, eligible, rtp, lookups, cfg, by_provider)


def weekly_theo_per_user(play: DataFrame, rtp: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Weekly stake, GGR, theo and days per user, without audience rules."""
    scoped = report_scope(play, cfg).where(F.col("ggpass_id").isNotNull())
    rows = with_theo(scoped, rtp, cfg).withColumn("game_week", week_start("aggregated_at"))
    grouped = rows.groupBy("game_week", "ggpass_id").agg(
        F.sum("bet").alias("bet"), F.sum("ggr").alias("ggr"), F.sum("theo").alias("theo_win"),
        F.count_distinct("aggregated_at").alias("days_played"))
    return (_finish_weekly(grouped)
            .select("game_week", "ggpass_id", "bet", "ggr", "theo_win", "days_played"))


def games_on_default_rtp(play: DataFrame, rtp_daily: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Games in the report scope whose theo falls back to the default RTP.

    Play is reduced to one row per game before it meets the RTP table, so
    the join is between two catalogue-sized inputs.
    """
    per_game = report_scope(play, cfg).groupBy("game_type").agg(
        F.count(F.lit(1)).alias("play_rows"), F.sum("bet").alias("total_bet"))
    latest = (latest_game_rtp(rtp_daily)
              .select(F.col("game_code").alias("game_type"), "game_rtp", F.lit(True).alias("_found")))
    joined = per_game.join(latest, "game_type", "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("missing"))
              .when(F.col("game_rtp").isNull(), F.lit("null")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("game_type", "reason", "play_rows", "total_bet"))


def approx_weekly_active_users(play: DataFrame, cfg: CampaignConfig = DEFAULT,
                               rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per week (all dates).

    ``rsd`` 0.005 keeps the estimate well inside 2% of the exact count at a
    fixed 64 KiB of registers per week, whatever the number of users.
    """
    scoped = (P.on_sites(play, cfg.sites)
              .where((F.col("general_game_type") == cfg.provider) & F.col("ggpass_id").isNotNull()))
    return (scoped.groupBy(week_start("aggregated_at").alias("game_week"))
            .agg(F.approx_count_distinct("ggpass_id", rsd).cast("double").alias("active_users")))
