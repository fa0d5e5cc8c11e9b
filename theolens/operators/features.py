"""Per-user value features from weekly rows.

One aggregation per user produces the weekly means, the totals and the
first-seen attributes together (the three are separate passes in a
row-at-a-time script, but one shuffle here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.functions import log_scale, ratio_or_zero

ATTRIBUTES = ("brand_id", "site_id", "nickname", "cid", "top_category")


def _first_seen(c: str) -> Column:
    """The non-NULL value on the earliest week that has one; smallest value on ties."""
    v = F.col(c)
    order = F.struct(F.col("game_week").isNull(), F.col("game_week"), v)
    return F.min_by(v, F.when(v.isNotNull(), order)).alias(c)


def _total(c: str) -> Column:
    """The sum of a column, added in decimal: in doubles, its last digit would depend on the order of the rows."""
    return F.sum(F.col(c).cast("decimal(28,12)")).cast("double")


def exact_mean(c: str) -> Column:
    """The mean of a column, the same for any order of the rows."""
    return F.try_divide(_total(c), F.count(c))


def user_frame(weekly: DataFrame) -> DataFrame:
    """One row per user id (NULL ids dropped) with means, totals and attributes.

    Every row counts as it stands: repeated rows and two rows in one week
    both count, and weeks without a row do not.
    """
    rows = weekly.where(F.col("ggpass_id").isNotNull())
    agg = rows.groupBy("ggpass_id").agg(
        exact_mean("theo_win").alias("avg_weekly_theo_win"),
        exact_mean("days_played").alias("avg_weekly_days_played"),
        exact_mean("adt").alias("avg_weekly_adt"),
        _total("theo_win").alias("overall_theo_win"),
        _total("days_played").alias("overall_days_played"),
        *[_first_seen(c) for c in ATTRIBUTES],
    )
    return agg.withColumn("overall_adt", ratio_or_zero("overall_theo_win", "overall_days_played"))


def user_averages(users: DataFrame) -> DataFrame:
    return users.select("ggpass_id", "avg_weekly_theo_win", "avg_weekly_days_played", "avg_weekly_adt")


def user_totals(users: DataFrame) -> DataFrame:
    return users.select("ggpass_id", "overall_theo_win", "overall_days_played", "overall_adt")


def user_first_attributes(users: DataFrame) -> DataFrame:
    return users.select("ggpass_id", *ATTRIBUTES)


def above_floor(users: DataFrame, min_avg_theo: float) -> DataFrame:
    """Users whose mean weekly theo reaches the floor (the floor itself is kept)."""
    theo = F.col("avg_weekly_theo_win")
    return users.where((theo >= F.lit(min_avg_theo)) & ~F.isnan(theo))


def with_features(users: DataFrame) -> DataFrame:
    """Adds the unscaled clustering features ``log_theo`` and ``days``."""
    return (users.withColumn("log_theo", log_scale("avg_weekly_theo_win"))
            .withColumn("days", F.col("avg_weekly_days_played")))


def cluster_features(users: DataFrame, min_avg_theo: float) -> DataFrame:
    return with_features(above_floor(users, min_avg_theo)).select("ggpass_id", "log_theo", "days")
