"""Campaign projection: responders, lift, offer cost and return on investment.

With ``N`` distinct targeted users, redemption rate ``r``, lift ``L`` days,
cash conversion ``c``, per-user mean weekly theo ``T``, days ``D`` and offer
``O``: responders ``R = r N``; theo per day played ``A = sum T / sum D``;
gross lift ``R L A``; cost ``R avg(O) c``; ROI ``(gross - cost) / cost``.
Every figure is rounded (half away from zero) from unrounded inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators.features import exact_mean

REPORT_COLUMNS = (
    "cohort_type", "num_targeted_players", "redemption_rate", "responding_users",
    "adt_per_player", "avg_days_played_per_week", "avg_total_theo_per_player_week",
    "total_theo_expected", "avg_offer_amount", "cash_conversion_factor", "incremental_lift_days",
    "num_players_increasing_days", "lift_in_days_played", "incremental_lift_total_theo",
    "redeemed_offer_amount_cost", "lift_net_theo", "roi_pct",
)


def _inputs(users: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    aggs = [
        F.count_distinct("ggpass_id").alias("_n"),
        F.sum("avg_weekly_theo_win").alias("_sum_t"),
        F.sum("avg_weekly_days_played").alias("_sum_d"),
        F.avg("avg_weekly_theo_win").alias("_avg_t"),
        F.avg("avg_weekly_days_played").alias("_avg_d"),
        F.avg("cb_amount").alias("_avg_o"),
    ]
    return users.groupBy(*group_cols).agg(*aggs) if group_cols else users.agg(*aggs)


def _figures(rate: Column, conversion: Column, lift_days: Column) -> dict[str, Column]:
    n = F.col("_n")
    responders = (n * rate).cast("double")
    adt = F.try_divide(F.col("_sum_t"), F.nullif(F.col("_sum_d"), F.lit(0.0)))
    gross = responders * lift_days.cast("double") * adt
    cost = responders * F.col("_avg_o") * conversion.cast("double")
    net = gross - cost
    return {
        "responders": responders, "adt": adt, "gross": gross, "cost": cost, "net": net,
        "roi": F.try_divide(net, F.nullif(cost, F.lit(0.0))),
    }


def _dbl(x: Column, digits: int = 0) -> Column:
    return F.round(x, digits).cast("double")


def campaign_report(users: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One projection row over the user list (one row even for an empty list)."""
    rate, conv, days = F.lit(cfg.redemption_rate), F.lit(cfg.cash_conversion), F.lit(cfg.lift_days)
    f = _figures(rate, conv, days)
    return _inputs(users, []).select(
        F.lit(cfg.cohort_label).alias("cohort_type"),
        F.col("_n").cast("bigint").alias("num_targeted_players"),
        rate.cast("double").alias("redemption_rate"),
        _dbl(f["responders"]).alias("responding_users"),
        _dbl(f["adt"], 2).alias("adt_per_player"),
        _dbl(F.col("_avg_d"), 2).alias("avg_days_played_per_week"),
        _dbl(F.col("_avg_t"), 2).alias("avg_total_theo_per_player_week"),
        _dbl(F.col("_avg_t") * f["responders"]).alias("total_theo_expected"),
        _dbl(F.col("_avg_o"), 2).alias("avg_offer_amount"),
        conv.cast("double").alias("cash_conversion_factor"),
        days.cast("int").alias("incremental_lift_days"),
        _dbl(f["responders"]).alias("num_players_increasing_days"),
        _dbl(f["responders"] * days.cast("double")).alias("lift_in_days_played"),
        _dbl(f["gross"]).alias("incremental_lift_total_theo"),
        _dbl(f["cost"]).alias("redeemed_offer_amount_cost"),
        _dbl(f["net"]).alias("lift_net_theo"),
        _dbl(f["roi"], 2).alias("roi_pct"),
    )


def campaign_report_by(users: DataFrame, group_col: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The projection per value of ``group_col``, with theo per day pooled within each group."""
    rate, conv, days = F.lit(cfg.redemption_rate), F.lit(cfg.cash_conversion), F.lit(cfg.lift_days)
    f = _figures(rate, conv, days)
    return _inputs(users, [group_col]).select(
        group_col,
        F.col("_n").cast("bigint").alias("num_targeted_players"),
        _dbl(f["responders"]).alias("responding_users"),
        _dbl(f["adt"], 2).alias("adt_per_player"),
        _dbl(F.col("_avg_o"), 2).alias("avg_offer_amount"),
        _dbl(f["gross"]).alias("incremental_lift_total_theo"),
        _dbl(f["cost"]).alias("redeemed_offer_amount_cost"),
        _dbl(f["net"]).alias("lift_net_theo"),
        _dbl(f["roi"], 2).alias("roi_pct"),
    )


def campaign_report_by_segment(users: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The projection per segment, with theo per day pooled within each segment."""
    return campaign_report_by(users, "cluster", cfg)


def campaign_sensitivity(users: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The projection over a grid of redemption, conversion and lift assumptions.

    The grid is expanded from the single aggregate row with ``explode``; no
    join is involved.
    """
    grid = F.array(*[
        F.struct(F.lit(Decimal(r)).cast("decimal(6,4)").alias("rate"),
                 F.lit(Decimal(c)).cast("decimal(6,4)").alias("conv"),
                 F.lit(int(d)).alias("days"))
        for r in cfg.grid_redemption for c in cfg.grid_conversion for d in cfg.grid_lift_days])
    expanded = _inputs(users, []).select("*", F.explode(grid).alias("_g"))
    f = _figures(F.col("_g.rate"), F.col("_g.conv"), F.col("_g.days"))
    return expanded.select(
        F.col("_g.rate").cast("double").alias("redemption_rate"),
        F.col("_g.conv").cast("double").alias("cash_conversion_factor"),
        F.col("_g.days").cast("int").alias("incremental_lift_days"),
        _dbl(f["responders"]).alias("responding_users"),
        _dbl(f["gross"]).alias("incremental_lift_total_theo"),
        _dbl(f["cost"]).alias("redeemed_offer_amount_cost"),
        _dbl(f["net"]).alias("lift_net_theo"),
        _dbl(f["roi"], 2).alias("roi_pct"),
    )


def projection_check(users: DataFrame, later: DataFrame, weeks: int = 4) -> DataFrame:
    """Per segment of ``users``, the expected weekly theo and days beside those of ``later`` weekly rows."""
    came = later.groupBy("ggpass_id").agg(F.sum(F.col("theo_win").cast("decimal(28,12)")).alias("theo"),
                                          F.sum(F.col("days_played").cast("decimal(28,12)")).alias("days"))
    weekly = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0)) / weeks / F.count("*")
    return users.join(came.withColumn("came", F.lit(1)), "ggpass_id", "left").groupBy("cluster").agg(
        F.count("*").alias("users"), F.count("came").alias("returning_users"),
        exact_mean("avg_weekly_theo_win").alias("expected_theo"), weekly("theo").alias("actual_theo"),
        exact_mean("avg_weekly_days_played").alias("expected_days"), weekly("days").alias("actual_days")).withColumn(
        "realised", F.try_divide("actual_theo", "expected_theo"))
