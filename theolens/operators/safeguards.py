"""Checks and precautions around a campaign: affordability, control groups, anonymous exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theolens.operators.play import task_count
from theolens.operators.ranking import numbered


def affordability_alerts(play: DataFrame, listed: DataFrame, days: int = 90, limit: Decimal = Decimal(2000)) -> DataFrame:
    """Users whose net losses over any ``days`` days reach ``limit``.

    Copies of a play row count once, whenever they arrived.  A day's result enters
    the sum on that day and leaves it ``days`` later, so the sum is followed from
    change to change instead of from day to day.
    """
    last = play.agg(F.max("aggregated_at")).first()[0] or dt.date.min
    # All that follows is per user, so these tasks do it without dealing rows again, and their size does not grow with the table.
    dealt = play.where("ggpass_id IS NOT NULL").repartition(task_count(play), "ggpass_id")
    rows = dealt.drop("loaded_at").distinct()
    daily = rows.groupBy("ggpass_id", "aggregated_at").agg(F.sum("ggr").alias("ggr"))
    change = F.explode(F.array(F.struct(F.col("aggregated_at").alias("day"), F.col("ggr").alias("ggr")),
                               F.struct(F.date_add("aggregated_at", days).alias("day"), (-F.col("ggr")).alias("ggr"))))
    changes = (daily.select("ggpass_id", change.alias("c")).where(F.col("c.day") <= F.lit(last))
               .groupBy("ggpass_id", "c.day").agg(F.sum("c.ggr").alias("ggr")))
    loss = F.sum("ggr").over(Window.partitionBy("ggpass_id").orderBy("day")).cast("decimal(28,4)")
    users = changes.select("ggpass_id", "day", loss.alias("loss")).groupBy("ggpass_id").agg(
        F.min(F.when(F.col("loss") >= F.lit(limit), F.col("day"))).alias("first_alert_day"),
        F.max("loss").alias("peak_loss"), F.min(F.struct(-F.col("loss"), "day"))["day"].alias("peak_day"),
        F.max_by("loss", "day").alias("current_loss")).where("first_alert_day IS NOT NULL")
    campaign = listed.select("ggpass_id", F.lit(True).alias("listed")).distinct()
    return users.join(campaign, "ggpass_id", "left").select(
        *users.columns, F.coalesce("listed", F.lit(False)).alias("on_campaign_list"))


def control_group(upload: DataFrame, size: int = 10, seed: int = 100) -> DataFrame:
    """One user of every ``size`` neighbours in value, per segment, to be held out of the campaign.

    Users are ordered by their value and id in each segment and cut into blocks; a
    hash of the block picks one place in it.  A last block that is not full has nobody.
    """
    users = upload.groupBy("ggpass_id").agg(F.min("cluster").alias("cluster"), F.max("avg_weekly_theo_win").alias("value"))
    placed = numbered(users, "cluster", [F.desc("value"), "ggpass_id"]).withColumn("block", F.floor(F.col("at") / size))
    picked = F.pmod(F.xxhash64(F.lit(seed), "cluster", "block"), F.lit(size)) == F.col("at") % size
    return placed.select("ggpass_id", "cluster", (picked & ((F.col("block") + 1) * size <= F.col("of"))).alias("in_control"))


def anonymised(feed: DataFrame, secret: str) -> DataFrame:
    """The weekly export with stand-ins for user ids and nicknames, the same ones wherever a value recurs.

    They are keyed digests, so nobody can work one out, or try out values, without ``secret``.
    """
    def digest(c: str):
        inner = F.sha2(F.concat(F.lit(f"{secret}:{c}:"), F.col(c)), 256)
        return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)

    part = lambda c, at: F.lpad(F.conv(F.substring(digest(c), at, 15), 16, 10), 19, "0")
    names = {"ggpass_id": F.concat(F.lit("user-"), digest("ggpass_id")), "cid": F.concat(F.lit("cid-"), digest("cid")),
             "nickname": F.concat(F.lit("Player 1"), part("nickname", 1), part("nickname", 16))}
    return feed.select(*[names.get(c, F.col(c)).alias(c) for c in feed.columns])
