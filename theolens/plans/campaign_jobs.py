"""Jobs over an uploaded segmented campaign list, and projections of the export."""

from __future__ import annotations

import datetime as dt
import os
import secrets
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import campaign as C
from theolens.operators import links, safeguards
from theolens.operators import segments as SG
from theolens.operators.lookups import stored
from theolens.operators.play import latest_profile
from theolens.operators.suggestions import next_games
from theolens.plans import segmentation_jobs as SJ
from theolens.plans.common import audience
from theolens.session import work_dir
from theolens.sources import read_table
from theolens.sources.tables import publish_table, write_csv

CAMPAIGN_START = dt.date(2025, 12, 29)
BACKTEST_DATES = (dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 29), CAMPAIGN_START)


def _upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uploaded list, registered and read as a table."""
    read_table(spark, base_dir, "offer_upload").createOrReplaceTempView("offer_upload")
    return spark.table("offer_upload")


def campaign_report(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """One-row projection of the uploaded list; also written as CSV with a header."""
    report = C.campaign_report(_upload(spark, base_dir), cfg)
    write_csv(report, os.path.join(out_dir or work_dir(spark, "campaign"), "campaign_report_csv"),
              single_file=True)
    return report


def campaign_report_by_segment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The projection per uploaded segment."""
    return C.campaign_report_by_segment(_upload(spark, base_dir), cfg)


def campaign_sensitivity(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The projection over the assumption grid."""
    return C.campaign_sensitivity(_upload(spark, base_dir), cfg)


def segment_offers(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Recomputed offer and value rank per uploaded segment."""
    return SG.segment_offers(_upload(spark, base_dir), cfg)


def segment_summary_upload(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per-segment summary of the uploaded list."""
    return SG.segment_summary(_upload(spark, base_dir))


def approx_segment_medians(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Sketch-based per-segment medians of the uploaded list."""
    return SG.approx_segment_medians(_upload(spark, base_dir))


def campaign_report_from_feed(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Projection of the segmentation of the weekly KPI export."""
    users = SG.segment_users(SJ.export_segmentation(spark, base_dir, cfg))
    return C.campaign_report(users, cfg)


def offer_budget_by_brand(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Projected responders, offer cost, lift and ROI of the export's segmentation per brand.

    Users are counted under their first-seen brand, so each user is in exactly
    one brand and the brand counts add up to the user list.
    """
    users = SG.segment_users(SJ.export_segmentation(spark, base_dir, cfg))
    return C.campaign_report_by(users, "brand_id", cfg)


def campaign_send_list(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                       out_dir: str | None = None) -> DataFrame:
    """The uploaded list checked once more before sending.

    The users to contact and those held back, with the reason, are written as
    two tables, ``send`` and ``held_back``; the result reads both.
    """
    out = out_dir or work_dir(spark, "send-list")
    play = read_table(spark, base_dir, "casino_play")
    checked = stored(links.send_list(
        _upload(spark, base_dir), latest_profile(play, cfg.history_start),
        links.linked_account_groups(play, read_table(spark, base_dir, "account_history")),
        audience(spark, base_dir, cfg, strict=True)), "checked-list")
    tables = [publish_table(checked.where(rows), name, os.path.join(out, name))
              for name, rows in (("send", "status = 'send'"), ("held_back", "status <> 'send'"))]
    return tables[0].unionByName(tables[1])


def player_reactivation_list(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                             at: dt.date = CAMPAIGN_START, out_dir: str | None = None) -> DataFrame:
    """Users to win back: they stopped playing before the campaign and may be contacted.  Written as a table."""
    play = read_table(spark, base_dir, "casino_play")
    users = links.reactivation_list(
        play, latest_profile(play, cfg.history_start),
        links.linked_account_groups(play, read_table(spark, base_dir, "account_history")),
        audience(spark, base_dir, cfg, strict=True), SG.segment_users(SJ.export_segmentation(spark, base_dir, cfg)), at)
    return publish_table(users, "reactivation_list", os.path.join(out_dir or work_dir(spark, "reactivation"), "reactivation_list"))


def affordability_alerts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users to check before they get another offer, as their losses over 90 days were high."""
    return safeguards.affordability_alerts(read_table(spark, base_dir, "casino_play"), read_table(spark, base_dir, "offer_upload"))


def campaign_control_group(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                           out_dir: str | None = None) -> DataFrame:
    """The uploaded list with its control group; both parts are also written as tables, ``contact`` and ``control``."""
    out = out_dir or work_dir(spark, "control-group")
    users = stored(safeguards.control_group(_upload(spark, base_dir), seed=cfg.seed), "control-group")
    tables = [publish_table(users.where(rows), name, os.path.join(out, name))
              for name, rows in (("contact", "NOT in_control"), ("control", "in_control"))]
    return tables[0].unionByName(tables[1])


def theo_projection_backtest(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                             dates: Sequence[dt.date] = BACKTEST_DATES) -> DataFrame:
    """Per past campaign date and segment, the weekly theo expected from eight weeks and what the next four brought."""
    rows, week = SJ.clean_rows(spark, base_dir), F.col("game_week")

    def check(date: dt.date) -> DataFrame:
        between = lambda first, end: (week >= F.lit(date + dt.timedelta(days=first))) & (week < F.lit(date + dt.timedelta(days=end)))
        users = SG.segment_users(SJ.export_segmentation(spark, base_dir, cfg, lambda df: df.where(between(-56, 0))))
        return C.projection_check(users, rows.where(between(0, 28))).withColumn("campaign_date", F.lit(date))

    # Fitting segments takes many short rounds, which leave cores free for the other dates.
    with ThreadPoolExecutor(len(dates)) as pool:
        found = reduce(DataFrame.unionByName, pool.map(check, dates))
    return found.select("campaign_date", *[c for c in found.columns if c != "campaign_date"])


def anonymised_kpi_export(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                          out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """The weekly KPI export without player identities, written as CSV.

    Without a ``secret`` a new one is drawn, and its stand-ins are then unlike those
    of other exports.  It is stored apart from the export, under ``secret``.
    """
    out, secret = out_dir or work_dir(spark, "anonymised"), secret or secrets.token_hex(32)
    spark.createDataFrame([(secret,)], "secret STRING").write.mode("overwrite").parquet(os.path.join(out, "secret"))
    export = safeguards.anonymised(read_table(spark, base_dir, "weekly_kpi_feed"), secret)
    write_csv(export, os.path.join(out, "export"))
    return export


def next_game_suggestions(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per user, the three games not yet played that go best with those played, to choose the game shown with the offer."""
    return next_games(read_table(spark, base_dir, "casino_play")).select("ggpass_id", "position", "game_type", "score")
