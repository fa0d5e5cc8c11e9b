"""CSV exports, unreadable numbers, row order and empty results."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from theolens.config import DEFAULT
from theolens.functions import parse_grouped_number, parse_number
from theolens.operators import features as FT
from theolens.plans import campaign_jobs, kpi_jobs, pipeline
from theolens.plans import segmentation_jobs as SJ
from theolens.sources.schemas import CASINO_PLAY, WEEKLY_KPI_FEED
from theolens.sources.tables import read_kpi_csv, write_csv
from theolens.streaming import play_streams as PS

# Made-up values that are easy to damage in CSV files.
AWKWARD = [" bob ", 'a"b', '"', "", None, "x,y", "line\nbreak", "back\\slash", "\\", "ünïcode", "'", "1,234.5"]


def _export_rows(spark):
    rows = [tuple(AWKWARD[(i + k) % len(AWKWARD)] for k in range(11)) for i in range(len(AWKWARD))]
    return spark.createDataFrame(rows + rows[:2], WEEKLY_KPI_FEED)


def test_csv_keeps_values_and_maps_columns_by_name(spark, tmp_path):
    feed = _export_rows(spark)
    write_csv(feed.limit(5), str(tmp_path / "in" / "a"))
    rest = feed.exceptAll(feed.limit(5))
    write_csv(rest.select(*[F.col(c).alias(c.upper()) for c in feed.columns[::-1]]), str(tmp_path / "in" / "b"))
    got = SJ.import_kpi_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    key = lambda r: tuple((x is None, x or "") for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, feed.collect()), key=key)


def test_csv_without_a_column_fails(spark, tmp_path):
    write_csv(_export_rows(spark).drop("bet"), str(tmp_path / "in"))
    with pytest.raises(Exception, match="no header line"):
        read_kpi_csv(spark, str(tmp_path / "in")).collect()


def test_only_plain_finite_numbers_are_read(spark):
    texts = {"1": 1, " -2.5 ": -2.5, ".5": 0.5, "3.": 3, "1e3": 1000, "1d": None, "2f": None, "inf": None, "Infinity": None,
             "NaN": None, "1e999": None, "": None, "1 2": None, "0x1": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert {r.t: r.x for r in df.select("t", parse_number("t").alias("x")).collect()} == texts
    assert df.limit(1).select(parse_grouped_number(F.lit("12,345.5"))).first()[0] == 12345.5


def test_user_at_the_floor_stays_in_any_row_order(spark):
    for order in itertools.permutations([2.88, 12.02, 15.1]):
        rows = [("u", dt.date(2025, 12, 1), x, 1.0, x, *["a"] * 5) for x in order]
        weekly = spark.createDataFrame(rows, "ggpass_id STRING, game_week DATE, theo_win DOUBLE, days_played DOUBLE, adt DOUBLE, "
                                             "brand_id STRING, site_id STRING, nickname STRING, cid STRING, top_category STRING")
        assert FT.above_floor(FT.user_frame(weekly.coalesce(1)), 10).count() == 1


def test_segments_do_not_depend_on_the_order_of_the_feed(spark):
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "weekly_kpi_feed.parquet"))
    users = [FT.user_frame(SJ.FD.clean_feed(f)).select("ggpass_id", "avg_weekly_theo_win", "avg_weekly_adt", "overall_theo_win")
             for f in (feed.coalesce(1), feed.repartition(7).orderBy(F.xxhash64("theo_win")))]
    assert sorted(users[0].collect()) == sorted(users[1].collect())


def test_provider_without_play(spark, tmp_path):
    cfg = DEFAULT.with_(provider="nobody")
    weekly = kpi_jobs.weekly_kpi(spark, sf_dir("sf0.001"), cfg, str(tmp_path / "weekly"))
    assert weekly.collect() == [] and "days_played" in weekly.columns
    report = pipeline.end_to_end_campaign(spark, sf_dir("sf0.001"), cfg, str(tmp_path / "run")).collect()
    assert [r["num_targeted_players"] for r in report] == [0]


def test_load_of_only_redelivered_play(spark, tmp_path):
    play = spark.read.schema(CASINO_PLAY).parquet(os.path.join(sf_dir("sf0.001"), "casino_play.parquet")).limit(200)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    play.coalesce(1).write.parquet(source)

    def run():
        return PS.play_dedup(spark.readStream.schema(CASINO_PLAY).parquet(source), work).count()
    first = run()
    later = play.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3 DAYS"))
    later.coalesce(1).write.mode("append").parquet(source)
    assert run() == first and run() == first


def test_segment_migration_counts_users_of_both_periods(spark):
    parts = [SJ.SG.segment_users(SJ.export_segmentation(spark, sf_dir("sf0.01"), DEFAULT, lambda rows, when=when: rows.where(when)))
             for when in ("game_week < '2025-09-01'", "game_week >= '2025-09-01'")]
    before, after = ({r["ggpass_id"]: r["cluster"] for r in part.collect()} for part in parts)
    want = Counter((before[user], after[user]) for user in before.keys() & after.keys())
    got = {(r["cluster_before"], r["cluster_after"]): r["users"] for r in SJ.segment_migration(spark, sf_dir("sf0.01")).collect()}
    assert got == want and want


def test_segment_summary_from_play_sums_up_its_users(spark):
    users = SJ.segment_users_from_play(spark, sf_dir("sf0.01")).toPandas().groupby("cluster")
    summary = SJ.segment_summary_from_play(spark, sf_dir("sf0.01")).toPandas().set_index("cluster").sort_index()
    theo, days = users["avg_weekly_theo_win"], users["avg_weekly_days_played"]
    for column, want in (("theo_mean", theo.mean()), ("theo_median", theo.median()), ("theo_max", theo.max()),
                         ("user_count", theo.count()), ("days_mean", days.mean()), ("days_median", days.median()),
                         ("days_min", days.min()), ("cb_amount", users["cb_amount"].first())):
        assert summary[column].tolist() == pytest.approx(want.tolist(), abs=0.006), column


def test_campaign_report_from_feed_projects_the_segmented_users(spark, tmp_path):
    users = SJ.segment_users(spark, sf_dir("sf0.01"), out_dir=str(tmp_path)).toPandas()
    row = campaign_jobs.campaign_report_from_feed(spark, sf_dir("sf0.01")).first()
    responding = 0.3 * len(users)
    cost = responding * users["cb_amount"].mean() * 0.55
    lift = responding * users["avg_weekly_theo_win"].sum() / users["avg_weekly_days_played"].sum()
    assert row["num_targeted_players"] == len(users)
    assert row["redeemed_offer_amount_cost"] == pytest.approx(cost, abs=1)
    assert row["incremental_lift_total_theo"] == pytest.approx(lift, abs=1)
    assert row["roi_pct"] == pytest.approx((lift - cost) / cost, abs=0.011)
