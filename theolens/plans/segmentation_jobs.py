"""Jobs over the weekly KPI export: typing, user features, k-medians segments."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import features as FT
from theolens.operators import feed as FD
from theolens.operators import kmedians as KM
from theolens.operators import segments as SG
from theolens.plans.common import weekly_table
from theolens.session import work_dir
from theolens.sources import read_table
from theolens.sources.tables import publish_table, read_kpi_csv, write_csv

RowFilter = Callable[[DataFrame], DataFrame]


def clean_rows(spark: SparkSession, base_dir: str, export_csv: str | None = None) -> DataFrame:
    """Typed rows of the weekly KPI export (the table, or a CSV export when given)."""
    raw = read_kpi_csv(spark, export_csv) if export_csv else read_table(spark, base_dir, "weekly_kpi_feed")
    return FD.clean_feed(raw)


def feed_users(spark: SparkSession, base_dir: str, row_filter: RowFilter | None = None,
               export_csv: str | None = None) -> DataFrame:
    rows = clean_rows(spark, base_dir, export_csv)
    if row_filter is not None:
        rows = row_filter(rows)
    return FT.user_frame(rows)


def play_users(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users built from the weekly KPI rows computed straight from play."""
    return FT.user_frame(FD.typed_weekly_rows(weekly_table(spark, base_dir, cfg)))


def kpi_feed_clean(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                   export_csv: str | None = None) -> DataFrame:
    """Typed weekly KPI rows with weekly theo per day, from the table or from CSV files."""
    return clean_rows(spark, base_dir, export_csv).select(*FD.FEED_COLUMNS)


def import_kpi_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows of all weekly KPI exports under a folder of CSV files, stored as one table."""
    table = os.path.join(out_dir or work_dir(spark, "kpi-import"), "weekly_kpi_feed")
    rows = read_kpi_csv(spark, csv_dir)
    rows.write.mode("overwrite").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def kpi_feed_validation(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Issue counts of the export; failing rows are written to a quarantine folder."""
    feed = read_table(spark, base_dir, "weekly_kpi_feed")
    target = quarantine_dir or os.path.join(work_dir(spark, "feed-quarantine"), "quarantine")
    FD.quarantine_rows(feed).write.mode("overwrite").parquet(target)
    return FD.feed_issue_counts(feed)


def user_averages(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's mean weekly theo, days and theo per day."""
    return FT.user_averages(feed_users(spark, base_dir))


def user_totals(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's total theo and days, and their ratio."""
    return FT.user_totals(feed_users(spark, base_dir))


def user_first_attributes(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's attributes from the earliest week that has them."""
    return FT.user_first_attributes(feed_users(spark, base_dir))


def cluster_features(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Unscaled clustering features of users above the value floor."""
    return FT.cluster_features(feed_users(spark, base_dir), cfg.min_avg_theo)


def approx_user_value_quantiles(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Approximate deciles of users' mean weekly theo."""
    return SG.approx_value_quantiles(feed_users(spark, base_dir))


def _points(spark: SparkSession, base_dir: str, cfg: CampaignConfig) -> DataFrame:
    return SG.materialise_points(feed_users(spark, base_dir), cfg)


def kmedians_init(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The k seeded starting centres."""
    feats = FT.cluster_features(feed_users(spark, base_dir), cfg.min_avg_theo)
    return KM.init_centres(feats, cfg.review_k, cfg.seed)


def kmedians_assign_fixed_centres(spark: SparkSession, base_dir: str,
                                  cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Nearest fixed review centre and its distance for every user."""
    feats = FT.cluster_features(feed_users(spark, base_dir), cfg.min_avg_theo)
    return KM.assign(feats, cfg.review_centres).select("ggpass_id", "cluster", "distance")


def kmedians_one_step(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One update from the fixed review centres: members, cost and new centre per cluster."""
    feats = FT.cluster_features(feed_users(spark, base_dir), cfg.min_avg_theo)
    stats = KM.cluster_stats(KM.assign(feats, cfg.review_centres), ["cluster"])
    old = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(cfg.review_centres)],
                                "centre INT, old_x DOUBLE, old_y DOUBLE")
    joined = old.join(F.broadcast(stats.withColumnRenamed("cluster", "centre")), "centre", "left")
    return joined.select(
        "centre",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("median_log_theo", "old_x").alias("new_log_theo"),
        F.coalesce("median_days", "old_y").alias("new_days"))


def kmedians_fit(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Labels and distances of a k-medians fit with k = ``cfg.review_k``."""
    pts = _points(spark, base_dir, cfg)
    result = KM.fit(pts, cfg.review_k, max_iter=cfg.max_iter, seed=cfg.seed, atol=cfg.atol, rtol=cfg.rtol)
    return KM.labels(pts, result).select("ggpass_id", "cluster", "distance")


def kmedians_cost_curve(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Cost, rounds and convergence of the fit for every k in 1..max_k."""
    pts = _points(spark, base_dir, cfg)
    fits = KM.fit_many(pts, range(1, cfg.max_k + 1), max_iter=cfg.max_iter, seed=cfg.seed,
                       atol=cfg.atol, rtol=cfg.rtol)
    return KM.curve_frame(spark, fits)


def export_segmentation(spark: SparkSession, base_dir: str, cfg: CampaignConfig,
                        row_filter: RowFilter | None = None) -> SG.Segmentation:
    """Elbow-chosen, ranked and priced segments of the weekly KPI export's users."""
    return SG.segment(feed_users(spark, base_dir, row_filter), cfg)


def elbow_k(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The elbow-chosen number of segments and its distance from the chord."""
    pts = _points(spark, base_dir, cfg)
    fits = KM.fit_many(pts, range(1, cfg.max_k + 1), max_iter=cfg.max_iter, seed=cfg.seed,
                       atol=cfg.atol, rtol=cfg.rtol)
    k, dist = KM.elbow({k: f.cost for k, f in fits.items()})
    return spark.createDataFrame([(k, float(dist))], "k INT, distance DOUBLE")


def auto_segment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Ranked segment and raw label per user."""
    return export_segmentation(spark, base_dir, cfg).labelled.select("ggpass_id", "cluster", "raw_cluster")


def segment_centres(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Final centres of the chosen segmentation in ranked order."""
    return SG.segment_centres(export_segmentation(spark, base_dir, cfg))


@dataclass(frozen=True)
class SegmentOutputs:
    users: DataFrame
    summary: DataFrame
    users_csv: str
    summary_csv: str
    table_path: str


def write_segments(users: DataFrame, out_dir: str) -> SegmentOutputs:
    """Write the user list and summary CSVs and publish the user list as a table."""
    table_path = os.path.join(out_dir, "segmented_users")
    published = publish_table(users, "segmented_users", table_path)
    summary = SG.segment_summary(published)
    users_csv = os.path.join(out_dir, "segmented_users_csv")
    summary_csv = os.path.join(out_dir, "segment_summary_csv")
    write_csv(published, users_csv, order_by=["ggpass_id"])
    write_csv(summary, summary_csv, order_by=["cluster"], single_file=True)
    return SegmentOutputs(published, summary, users_csv, summary_csv, table_path)


def segment_users(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                  out_dir: str | None = None, export_csv: str | None = None) -> DataFrame:
    """The segmented user list with offers, written as CSV files and a table.

    ``export_csv`` reads the weekly export from a CSV file with a header
    instead of the stored table.
    """
    seg = SG.segment(feed_users(spark, base_dir, export_csv=export_csv), cfg)
    out = write_segments(SG.segment_users(seg), out_dir or work_dir(spark, "segments"))
    return out.users


def segment_summary(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per-segment summary of the export's segmentation."""
    return SG.segment_summary(SG.segment_users(export_segmentation(spark, base_dir, cfg)))


def segment_users_from_play(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The segmented user list built straight from play and histories."""
    return SG.segment_users(SG.segment(play_users(spark, base_dir, cfg), cfg))


def segment_summary_from_play(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per-segment summary of the segmentation built from play."""
    return SG.segment_summary(segment_users_from_play(spark, base_dir, cfg))


def before_split(cfg: CampaignConfig) -> RowFilter:
    return lambda df: df.where(F.col("game_week") < F.lit(cfg.period_split))


def after_split(cfg: CampaignConfig) -> RowFilter:
    return lambda df: df.where(F.col("game_week") >= F.lit(cfg.period_split))


def score_new_users(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Later-period users scored against segments fitted on the earlier period."""
    seg = export_segmentation(spark, base_dir, cfg, before_split(cfg))
    later = FT.cluster_features(feed_users(spark, base_dir, after_split(cfg)), cfg.min_avg_theo)
    if seg.fit.degenerate:
        return spark.createDataFrame([], "ggpass_id STRING, cluster INT, cb_amount BIGINT, distance DOUBLE")
    live = sorted(seg.ranks, key=lambda r: r.raw_cluster)
    centres = [seg.fit.centres[r.raw_cluster] for r in live]
    scored = KM.assign(later, centres)
    ranked = SG.literal_lookup({i: r.cluster for i, r in enumerate(live)}, F.col("cluster"))
    offer = SG.literal_lookup({i: r.offer for i, r in enumerate(live)}, F.col("cluster"))
    return scored.select("ggpass_id", ranked.cast("int").alias("cluster"),
                         offer.cast("bigint").alias("cb_amount"), "distance")


def segment_migration(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Counts of users moving between segments from one period to the next."""
    before = SG.segment_users(export_segmentation(spark, base_dir, cfg, before_split(cfg)))
    after = SG.segment_users(export_segmentation(spark, base_dir, cfg, after_split(cfg)))
    pairs = (before.select("ggpass_id", F.col("cluster").alias("cluster_before"))
             .join(after.select("ggpass_id", F.col("cluster").alias("cluster_after")), "ggpass_id"))
    return pairs.groupBy("cluster_before", "cluster_after").agg(F.count(F.lit(1)).alias("users"))


def segment_model_any_init(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Four segments at an exact k-medians fixed point, with every segment populated."""
    pts = _points(spark, base_dir, cfg)
    k = cfg.review_k
    start = KM.fit(pts, k, max_iter=cfg.max_iter, seed=cfg.seed, atol=cfg.atol, rtol=cfg.rtol)
    if start.degenerate:
        return KM.labels(pts, start).select("ggpass_id", "cluster", "distance")
    centres = KM.refine_to_fixpoint(pts, start.centres)
    return KM.assign(pts, centres).select("ggpass_id", "cluster", "distance")
