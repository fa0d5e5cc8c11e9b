"""Streaming jobs over arriving daily play.

Each job takes a streaming DataFrame of ``casino_play`` rows and a folder
for its checkpoint and tables, processes what is available and returns the
resulting table as a batch DataFrame.  Distinct counts are not supported by
streaming aggregation, so those jobs keep their state one grain finer (per
account or per day) and derive the reported table from it.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.functions import house_edge, ntz, week_start
from theolens.operators.play import task_count
from theolens.sources.schemas import CASINO_PLAY
from theolens.streaming.sources import run_available
from theolens.streaming.tables import AppendLog, UpsertTable

CONTENT = [f.name for f in CASINO_PLAY.fields if f.name != "loaded_at"]


def play_dedup(stream: DataFrame, work: str) -> DataFrame:
    """Distinct play rows (all columns but ``loaded_at``), keeping the first arrival.

    Each micro-batch is put together with the rows stored for its play days (the
    store is partitioned by play day), and the earliest copy of every row that is
    not among those is appended.  Rows are dealt by day and account, so a task
    holds few of them, whatever the size of a batch, and writes few days.
    """
    store = AppendLog(os.path.join(work, "deduplicated_play"), partition_by=["aggregated_at"])
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, stored_rows = batch.select(*CONTENT, "loaded_at", F.lit(False).alias("_stored")), 0
        prior = store.read(spark, exclude_batch=batch_id)
        if prior is not None:
            # A batch spans a bounded number of play days; only those partitions can hold copies.
            days = [r[0] for r in batch.select("aggregated_at").distinct().collect()]
            earlier = prior.where(F.col("aggregated_at").isin(days)).select(*CONTENT, "loaded_at", F.lit(True).alias("_stored"))
            rows, stored_rows = rows.unionByName(earlier), earlier.count()
        dealt = rows.repartitionByRange(task_count(batch, stored_rows), "aggregated_at", "gp_id", "game_type")
        first = dealt.groupBy(*CONTENT).agg(F.min("loaded_at").alias("loaded_at"), F.max("_stored").alias("_stored"))
        store.write(first.where(~F.col("_stored")).drop("_stored"), batch_id)

    run_available(stream, handle, os.path.join(work, "checkpoint"), output_mode="append")
    out = store.read(spark)
    return out.select(*CONTENT, "loaded_at") if out is not None else spark.createDataFrame([], CASINO_PLAY)


def late_arrivals(stream: DataFrame, work: str) -> DataFrame:
    """Rows loaded per load day, how many were late and by how much.

    Day totals are a streaming aggregation in update mode; after each batch
    the days before the newest load day are closed and appended once to a
    monitoring table.  The result holds every load day seen.
    """
    spark = stream.sparkSession
    days = UpsertTable(os.path.join(work, "load_days"), ["load_day"])
    closed = AppendLog(os.path.join(work, "closed_load_days"))
    load_day = F.col("loaded_at").cast("date")
    delay = F.datediff(load_day, F.col("aggregated_at"))
    agg = (stream.select(load_day.alias("load_day"), delay.alias("delay"), "aggregated_at")
           .groupBy("load_day")
           .agg(F.count(F.lit(1)).alias("loaded_rows"),
                F.sum(F.when(F.col("delay") > 1, 1).otherwise(0)).cast("bigint").alias("late_rows"),
                F.max("delay").cast("int").alias("max_delay_days"),
                F.min("aggregated_at").alias("oldest_play_day")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        days.write(batch, batch_id)
        current = days.current(spark)
        newest = current.agg(F.max("load_day")).first()[0]
        done = closed.read(spark, exclude_batch=batch_id)
        fresh = current.where(F.col("load_day") < F.lit(newest))
        if done is not None:
            fresh = fresh.join(done.select("load_day"), "load_day", "left_anti")
        closed.write(fresh, batch_id)
        days.maybe_compact(spark, batch_id)

    run_available(agg, handle, os.path.join(work, "checkpoint"))
    return days.current(spark).select("load_day", "loaded_rows", "late_rows", "max_delay_days",
                                      "oldest_play_day")


def daily_site_theo(stream: DataFrame, rtp: DataFrame, work: str,
                    cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Daily stake, theo, distinct accounts and rows per site for the provider.

    State is kept per (day, site, account); after each batch the changed
    days are re-derived from it and upserted into the daily table.
    """
    spark = stream.sparkSession
    fine = UpsertTable(os.path.join(work, "site_accounts"), ["aggregated_at", "site_id", "gp_id"])
    daily = UpsertTable(os.path.join(work, "daily_site_theo"), ["aggregated_at", "site_id"])
    rows = stream.where(F.col("general_game_type") == cfg.provider).join(rtp, "game_type", "left")
    agg = (rows.withColumn("theo", F.col("bet") * house_edge("game_rtp", cfg.default_rtp))
           .groupBy("aggregated_at", "site_id", "gp_id")
           .agg(F.sum("bet").alias("bet"), F.sum("theo").alias("theo"), F.count(F.lit(1)).alias("rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = fine.write(batch, batch_id)
        changed = batch.select("aggregated_at", "site_id").distinct()
        current = fine.current(spark, among=changed)
        days = current.groupBy("aggregated_at", "site_id").agg(
            F.sum("bet").cast("double").alias("bet"), F.sum("theo").cast("double").alias("theo_win"),
            F.count(F.lit(1)).alias("accounts"), F.sum("rows").cast("bigint").alias("rows"))
        daily.write(days, batch_id)
        fine.maybe_compact(spark, batch_id)
        daily.maybe_compact(spark, batch_id)

    run_available(agg, handle, os.path.join(work, "checkpoint"))
    return daily.current(spark).select("aggregated_at", "site_id", "bet", "theo_win", "accounts", "rows")


def weekly_activity(stream: DataFrame, work: str, cfg: CampaignConfig = DEFAULT,
                    close_after: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Weekly stake, GGR and days per account; a week closes ``close_after`` after it starts.

    A row counts only if it was loaded before its week closed; later rows
    are counted as ``late_dropped``.  State is per (week, account, day) so
    distinct days can be counted; weekly rows are upserted for changed
    weeks, and each week is appended once to the closed-weeks table when the
    newest load passes its closing time.
    """
    spark = stream.sparkSession
    fine = UpsertTable(os.path.join(work, "account_days"), ["game_week", "gp_id", "aggregated_at"])
    weekly = UpsertTable(os.path.join(work, "weekly_activity"), ["game_week", "gp_id"])
    closed = AppendLog(os.path.join(work, "closed_weeks"))
    progress = UpsertTable(os.path.join(work, "progress"), ["stream"])
    days = close_after.days
    rows = (stream.where(F.col("general_game_type") == cfg.provider)
            .withColumn("game_week", week_start("aggregated_at")))
    accepted = F.col("loaded_at") < F.date_add("game_week", days).cast("timestamp_ntz")
    zero = F.lit(Decimal("0")).cast("decimal(18,4)")
    agg = rows.groupBy("game_week", "gp_id", "aggregated_at").agg(
        F.sum(F.when(accepted, F.col("bet")).otherwise(zero)).alias("bet"),
        F.sum(F.when(accepted, F.col("ggr")).otherwise(zero)).alias("ggr"),
        F.count(F.when(accepted, 1)).alias("accepted_rows"),
        F.count(F.when(~accepted, 1)).alias("late_dropped"),
        F.max("loaded_at").alias("max_loaded_at"))

    def weeks_of(fine_rows: DataFrame) -> DataFrame:
        return fine_rows.groupBy("game_week", "gp_id").agg(
            F.sum("bet").cast("decimal(28,4)").alias("bet"),
            F.sum("ggr").cast("decimal(28,4)").alias("ggr"),
            F.count(F.when(F.col("accepted_rows") > 0, 1)).alias("days_played"),
            F.sum("late_dropped").cast("bigint").alias("late_dropped"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.agg(F.max("max_loaded_at").alias("max_loaded_at")).withColumn("stream", F.lit("play"))
        seen = progress.write(seen, batch_id)
        batch = fine.write(batch.drop("max_loaded_at"), batch_id)
        changed = batch.select("game_week", "gp_id").distinct()
        current = fine.current(spark, among=changed)
        weekly.write(weeks_of(current), batch_id)
        fine.maybe_compact(spark, batch_id)
        weekly.maybe_compact(spark, batch_id)
        newest = progress.log(spark).agg(F.max("max_loaded_at")).first()[0]
        if newest is None:
            return
        done = closed.read(spark, exclude_batch=batch_id)
        fresh = weekly.current(spark).where(
            F.date_add("game_week", days).cast("timestamp_ntz") <= ntz(newest))
        if done is not None:
            fresh = fresh.join(done.select("game_week", "gp_id"), ["game_week", "gp_id"], "left_anti")
        closed.write(fresh, batch_id)

    run_available(agg, handle, os.path.join(work, "checkpoint"))
    return weekly.current(spark).select("game_week", "gp_id", "bet", "ggr", "days_played", "late_dropped")
