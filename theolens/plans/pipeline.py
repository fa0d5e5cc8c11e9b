"""The whole campaign job, from raw play and histories to the projected return.

Stages and the tables each one writes under ``out_dir``:

1. audience    - contactable accounts                      ``audience/``
2. weekly KPIs - per user, profile and week                ``weekly_kpi/`` (by week) and a CSV export
3. segments    - user list with segment and offer           ``segmented_users/`` (published), CSVs
4. projection  - one row of lift, cost and ROI              ``campaign_report_csv/``

Each stage reads the previous stage's written table, so a failure late in
the job restarts from stored results rather than from raw play, and every
stage's output can be inspected on its own.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import campaign as C
from theolens.operators import features as FT
from theolens.operators import feed as FD
from theolens.operators import kpi as K
from theolens.operators import segments as SG
from theolens.operators.audience import eligible_audience
from theolens.plans.common import histories
from theolens.plans.segmentation_jobs import SegmentOutputs, write_segments
from theolens.session import work_dir
from theolens.sources import read_table
from theolens.sources.tables import write_csv


@dataclass(frozen=True)
class CampaignRun:
    out_dir: str
    audience: DataFrame
    weekly: DataFrame
    segments: SegmentOutputs
    segmentation: SG.Segmentation
    report: DataFrame


def run_campaign(spark: SparkSession, base_dir: str, out_dir: str,
                 cfg: CampaignConfig = DEFAULT) -> CampaignRun:
    """Run every stage with ``cfg`` and write each stage's table under ``out_dir``."""
    player = read_table(spark, base_dir, "player_link")
    audience_path = os.path.join(out_dir, "audience")
    eligible_audience(player, histories(spark, base_dir), cfg).write.mode("overwrite").parquet(audience_path)
    audience = spark.read.parquet(audience_path)

    play = read_table(spark, base_dir, "casino_play")
    rtp = K.rtp_lookup(read_table(spark, base_dir, "game_rtp_daily"), cfg)
    weekly_path = os.path.join(out_dir, "weekly_kpi")
    weekly = K.weekly_kpi(play, audience, rtp, cfg)
    weekly.write.mode("overwrite").partitionBy("game_week").parquet(weekly_path)
    weekly = spark.read.schema(weekly.schema).parquet(weekly_path).select(*K.WEEKLY_COLUMNS)
    write_csv(weekly, os.path.join(out_dir, "weekly_kpi_csv"))

    users = FT.user_frame(FD.typed_weekly_rows(weekly))
    seg = SG.segment(users, cfg)
    outputs = write_segments(SG.segment_users(seg), out_dir)

    report = C.campaign_report(outputs.users, cfg)
    report_path = os.path.join(out_dir, "campaign_report_csv")
    write_csv(report, report_path, single_file=True)
    stored = spark.read.option("header", True).schema(report.schema).csv(report_path)
    return CampaignRun(out_dir, audience, weekly, outputs, seg, stored)


def end_to_end_campaign(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                        out_dir: str | None = None) -> DataFrame:
    """The projected campaign return row of a full run."""
    return run_campaign(spark, base_dir, out_dir or work_dir(spark, "campaign-run"), cfg).report
