"""Segments: elbow-chosen k-medians over user features, ranked and priced.

Raw cluster labels are renumbered 1..m by ascending mean weekly theo of
their users (smaller raw label first on a tie), and each segment is offered
``ceil(mean * rate / step) * step``.  The per-segment figures are computed by
Spark and have at most ``max_k`` rows, so they are applied back to users as
literal lookups instead of joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.functions import offer_amount
from theolens.operators import kmedians as KM
from theolens.operators.features import ATTRIBUTES, above_floor, exact_mean, with_features
from theolens.operators.medians import grouped_medians
from theolens.session import checkpoint_root

SEGMENT_USER_COLUMNS = (
    "ggpass_id", "cluster", "cb_amount", "avg_weekly_theo_win", "avg_weekly_days_played",
    "avg_weekly_adt", *ATTRIBUTES, "overall_theo_win", "overall_adt", "overall_days_played",
)


@dataclass(frozen=True)
class SegmentRank:
    raw_cluster: int
    cluster: int
    mean_theo: float
    offer: int


@dataclass
class Segmentation:
    points: DataFrame
    fits: dict[int, KM.KFit]
    k: int
    elbow_distance: float
    ranks: list[SegmentRank]
    labelled: DataFrame

    @property
    def fit(self) -> KM.KFit:
        return self.fits[self.k]


def materialise_points(users: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users above the value floor with their features, checkpointed.

    The k-medians rounds scan these points many times; a reliable checkpoint
    in the shared checkpoint folder cuts the lineage, so a lost executor
    re-reads the points instead of recomputing the whole upstream job.
    """
    checkpoint_root(users.sparkSession)
    return with_features(above_floor(users, cfg.min_avg_theo)).checkpoint(eager=True)


def literal_lookup(mapping: dict[int, object], key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def rank_segments(labelled: DataFrame, cfg: CampaignConfig = DEFAULT,
                  raw_col: str = "raw_cluster") -> list[SegmentRank]:
    """Segments with members, ranked by mean weekly theo, with their offers."""
    stats = (labelled.groupBy(raw_col)
             .agg(exact_mean("avg_weekly_theo_win").alias("mean_theo"))
             .withColumn("offer", offer_amount("mean_theo", cfg.offer_rate, cfg.offer_step))
             .collect())
    ordered = sorted(stats, key=lambda r: (r["mean_theo"], r[raw_col]))
    return [SegmentRank(int(r[raw_col]), i + 1, float(r["mean_theo"]), int(r["offer"]))
            for i, r in enumerate(ordered)]


def apply_ranks(labelled: DataFrame, ranks: Sequence[SegmentRank]) -> DataFrame:
    raw = F.col("raw_cluster")
    return (labelled
            .withColumn("cluster", literal_lookup({r.raw_cluster: r.cluster for r in ranks}, raw).cast("int"))
            .withColumn("cb_amount", literal_lookup({r.raw_cluster: r.offer for r in ranks}, raw).cast("bigint")))


def segment(users: DataFrame, cfg: CampaignConfig = DEFAULT, k: int | None = None,
            points: DataFrame | None = None) -> Segmentation:
    """Choose k by the elbow rule (unless given), fit, rank and price segments."""
    pts = points if points is not None else materialise_points(users, cfg)
    ks = [k] if k is not None else list(range(1, cfg.max_k + 1))
    fits = KM.fit_many(pts, ks, max_iter=cfg.max_iter, seed=cfg.seed, atol=cfg.atol, rtol=cfg.rtol)
    if k is None:
        k, dist = KM.elbow({kk: f.cost for kk, f in fits.items()})
    else:
        dist = float("nan")
    labelled = KM.labels(pts, fits[k]).withColumnRenamed("cluster", "raw_cluster")
    ranks = rank_segments(labelled, cfg)
    return Segmentation(pts, fits, k, dist, ranks, apply_ranks(labelled, ranks))


def segment_users(seg: Segmentation) -> DataFrame:
    return seg.labelled.select(*SEGMENT_USER_COLUMNS)


def segment_centres(seg: Segmentation) -> DataFrame:
    """Final centres of the chosen fit, one row per segment with members."""
    fit = seg.fit
    spark = seg.points.sparkSession
    rows = []
    for r in seg.ranks:
        if fit.degenerate:
            continue
        x, y = fit.centres[r.raw_cluster]
        rows.append((r.cluster, r.raw_cluster, float(x), float(y),
                     int(fit.members[r.raw_cluster]), float(fit.costs[r.raw_cluster])))
    return spark.createDataFrame(
        rows, "cluster INT, raw_cluster INT, log_theo DOUBLE, days DOUBLE, members BIGINT, cost DOUBLE")


def segment_summary(users: DataFrame, cb_col: str = "cb_amount") -> DataFrame:
    """Per segment: theo and days mean, exact median, min and max; size; offer."""
    out = grouped_medians(
        users, ["cluster"], ["avg_weekly_theo_win", "avg_weekly_days_played"],
        extra_aggs=[
            F.avg("avg_weekly_theo_win").alias("theo_mean"),
            F.min("avg_weekly_theo_win").alias("theo_min"),
            F.max("avg_weekly_theo_win").alias("theo_max"),
            F.count(F.lit(1)).alias("user_count"),
            F.avg("avg_weekly_days_played").alias("days_mean"),
            F.min("avg_weekly_days_played").alias("days_min"),
            F.max("avg_weekly_days_played").alias("days_max"),
            F.min(cb_col).alias("cb_amount"),
        ])
    return out.select(
        "cluster", "theo_mean", F.col("median_avg_weekly_theo_win").alias("theo_median"),
        "theo_min", "theo_max", "user_count", "days_mean",
        F.col("median_avg_weekly_days_played").alias("days_median"), "days_min", "days_max",
        F.col("cb_amount").cast("bigint").alias("cb_amount"))


def segment_offers(upload: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Offer per uploaded segment from its mean weekly theo; the uploaded offer is ignored."""
    per = upload.groupBy("cluster").agg(
        F.count_distinct("ggpass_id").alias("user_count"),
        exact_mean("avg_weekly_theo_win").alias("mean_theo"))
    # One row per segment: ranking them in a single window partition is bounded by the segment count.
    w = Window.orderBy(F.col("mean_theo").asc_nulls_last(), F.col("cluster"))
    return per.select(
        "cluster", "user_count", "mean_theo",
        offer_amount("mean_theo", cfg.offer_rate, cfg.offer_step).alias("offer"),
        F.row_number().over(w).cast("int").alias("value_rank"))


def approx_segment_medians(upload: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per-segment medians from a fixed-size quantile sketch (rank error <= n / accuracy)."""
    return upload.groupBy("cluster").agg(
        F.percentile_approx("avg_weekly_theo_win", 0.5, accuracy).alias("theo_median_approx"),
        F.percentile_approx("avg_weekly_days_played", 0.5, accuracy).alias("days_median_approx"),
        F.count(F.lit(1)).alias("user_count"))


def approx_value_quantiles(users: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Deciles of users' mean weekly theo from one quantile sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    row = users.agg(F.percentile_approx("avg_weekly_theo_win", qs, accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        ((F.col("i") + 1) / 10.0).alias("quantile"), "value")
