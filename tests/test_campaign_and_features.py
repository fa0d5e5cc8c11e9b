"""Golden campaign row, feed repairs, offers, segment properties and CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir
from theolens.config import DEFAULT
from theolens.functions import offer_amount, ratio_or_zero, week_start
from theolens.operators import campaign as C
from theolens.operators import features as FT
from theolens.operators import feed as FD
from theolens.plans import segmentation_jobs as SJ
from theolens.sources.schemas import WEEKLY_KPI_FEED


def test_golden_campaign_row(spark):
    """A four-segment list with known sizes, means and offers gives the expected projection row."""
    segments = [(1, 290, 37.83415115091096, 1.0904597701149426, 10),
                (2, 233, 159.68388176632308, 1.9552728387492335, 20),
                (3, 161, 242.53861518397662, 3.1338065661047025, 30),
                (4, 67, 795.9879734868547, 4.820398009950249, 80)]
    rows = [(f"{c}-{i}", c, t, d, o) for c, n, t, d, o in segments for i in range(n)]
    users = spark.createDataFrame(rows, "ggpass_id STRING, cluster INT, avg_weekly_theo_win DOUBLE, "
                                        "avg_weekly_days_played DOUBLE, cb_amount BIGINT")
    r = C.campaign_report(users, DEFAULT.with_(cohort_label="Active Players")).collect()[0].asDict()
    assert r == {
        "cohort_type": "Active Players", "num_targeted_players": 751, "redemption_rate": 0.3,
        "responding_users": 225.0, "adt_per_player": 87.89, "avg_days_played_per_week": 2.13,
        "avg_total_theo_per_player_week": 187.16, "total_theo_expected": 42167.0,
        "avg_offer_amount": 23.64, "cash_conversion_factor": 0.55, "incremental_lift_days": 1,
        "num_players_increasing_days": 225.0, "lift_in_days_played": 225.0,
        "incremental_lift_total_theo": 19801.0, "redeemed_offer_amount_cost": 2929.0,
        "lift_net_theo": 16872.0, "roi_pct": 5.76,
    }


def test_zero_offers_give_null_roi_and_empty_list_gives_one_row(spark):
    users = spark.createDataFrame([("a", 1, 50.0, 2.0, 0)], "ggpass_id STRING, cluster INT, "
                                  "avg_weekly_theo_win DOUBLE, avg_weekly_days_played DOUBLE, cb_amount BIGINT")
    assert C.campaign_report(users).collect()[0]["roi_pct"] is None
    empty = C.campaign_report(users.where(F.lit(False))).collect()
    assert len(empty) == 1 and empty[0]["num_targeted_players"] == 0
    assert empty[0]["adt_per_player"] is None and empty[0]["roi_pct"] is None


def test_sensitivity_grid_contains_the_report(spark):
    from theolens.sources import read_table
    upload = read_table(spark, sf_dir("sf0.01"), "offer_upload")
    grid = C.campaign_sensitivity(upload).where(
        (F.col("redemption_rate") == 0.3) & (F.col("cash_conversion_factor") == 0.55)
        & (F.col("incremental_lift_days") == 1)).collect()
    report = C.campaign_report(upload).collect()[0]
    assert len(grid) == 1
    for c in ("responding_users", "incremental_lift_total_theo", "redeemed_offer_amount_cost",
              "lift_net_theo", "roi_pct"):
        assert grid[0][c] == report[c]
    assert C.campaign_sensitivity(upload).count() == 30


@pytest.mark.parametrize("mean,offer", [(37.83, 10), (100.0, 10), (100.01, 20), (795.99, 80), (0.0, 0)])
def test_offer_rounds_up_to_ten(spark, mean, offer):
    df = spark.createDataFrame([(mean,)], "m DOUBLE")
    assert df.select(offer_amount("m", DEFAULT.offer_rate, DEFAULT.offer_step)).first()[0] == offer


def test_week_start_is_monday(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2025, 12, 7),), (dt.date(2026, 1, 1),)], "d DATE")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2025, 12, 1), dt.date(2025, 12, 29)]


def test_ratio_or_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (6.0, 3.0)], "a DOUBLE, b DOUBLE")
    assert [r[0] for r in df.select(ratio_or_zero("a", "b")).collect()] == [0.0, 0.0, 2.0]


def _feed(spark, rows):
    # Made-up export rows for the test.
    full = [("2025-12-01", "u-1", "u1", "n", "B", "S", "SLOT", "1", "0", t, d) for t, d in rows]
    return spark.createDataFrame(full, WEEKLY_KPI_FEED)


def test_feed_number_repairs(spark):
    out = FD.clean_feed(_feed(spark, [("1,234.5", "2"), ("", "abc"), ("NA", "1.5"), (None, "N/A")])).collect()
    assert [(r["theo_win"], r["days_played"]) for r in out] == [(1234.5, 2.0), (0.0, 0.0), (0.0, 1.5), (0.0, 0.0)]
    assert [r["adt"] for r in out] == [617.25, 0.0, 0.0, 0.0]


def test_unreadable_theo_fails_the_job(spark):
    with pytest.raises(Exception):
        FD.clean_feed(_feed(spark, [("abc", "1")])).collect()


def test_user_means_totals_and_first_attributes(spark):
    rows = [("2025-12-01", "u", None, 10.0, 1.0), ("2025-12-08", "u", "b", 30.0, 2.0)]
    df = spark.createDataFrame(rows, "game_week STRING, ggpass_id STRING, nickname STRING, "
                                     "theo_win DOUBLE, days_played DOUBLE")
    df = (df.withColumn("game_week", F.col("game_week").cast("date"))
          .withColumn("adt", ratio_or_zero("theo_win", "days_played"))
          .withColumn("brand_id", F.lit("B")).withColumn("site_id", F.lit("S"))
          .withColumn("cid", F.lit("c")).withColumn("top_category", F.lit(None).cast("string")))
    u = FT.user_frame(df).collect()[0]
    assert u["avg_weekly_adt"] == 12.5 and u["overall_adt"] == 40 / 3
    assert u["nickname"] == "b" and u["top_category"] is None


def test_value_floor_keeps_ten(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("b", 9.99, 1.0)],
                               "ggpass_id STRING, avg_weekly_theo_win DOUBLE, avg_weekly_days_played DOUBLE")
    assert [r["ggpass_id"] for r in FT.cluster_features(df, 10).collect()] == ["a"]


def test_segments_are_ranked_and_priced(spark):
    users = SJ.segment_users(spark, sf_dir("sf0.01"), out_dir=tempfile.mkdtemp(prefix="theolens-seg-"))
    summary = sorted(SJ.segment_summary(spark, sf_dir("sf0.01")).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in summary] == list(range(1, len(summary) + 1))
    means = [r["theo_mean"] for r in summary]
    offers = [r["cb_amount"] for r in summary]
    assert means == sorted(means) and offers == sorted(offers)
    assert sum(r["user_count"] for r in summary) == users.count()
    assert users.count() == SJ.cluster_features(spark, sf_dir("sf0.01")).count()


def test_segment_users_from_csv_export_round_trip(spark):
    """Writing the export as CSV text and reading it back segments users identically."""
    from theolens.sources import read_table
    out = tempfile.mkdtemp(prefix="theolens-csv-")
    csv_path = os.path.join(out, "export")
    read_table(spark, sf_dir("sf0.01"), "weekly_kpi_feed").write.option("header", True).csv(csv_path)
    a = SJ.segment_users(spark, sf_dir("sf0.01"), out_dir=os.path.join(out, "a"))
    b = SJ.segment_users(spark, sf_dir("sf0.01"), out_dir=os.path.join(out, "b"), export_csv=csv_path)
    assert_same_rows(rows_of(b), rows_of(a))
    written = spark.read.option("header", True).csv(os.path.join(out, "a", "segmented_users_csv"))
    ids = [r[0] for r in written.select("ggpass_id").collect()]
    assert ids == sorted(ids) and len(ids) == a.count()


def test_end_to_end_equals_projection_of_users_built_from_play(spark):
    """The pipeline's report row is the projection of the user list built straight from play."""
    from theolens.plans import pipeline
    out = tempfile.mkdtemp(prefix="theolens-e2e-")
    run = pipeline.run_campaign(spark, sf_dir("sf0.01"), out)
    users = SJ.segment_users_from_play(spark, sf_dir("sf0.01"))
    assert_same_rows(rows_of(run.segments.users), rows_of(users, run.segments.users.columns))
    assert_same_rows(rows_of(run.report), rows_of(C.campaign_report(users), run.report.columns))
    for sub in ("audience", "weekly_kpi", "weekly_kpi_csv", "segmented_users", "segmented_users_csv",
                "segment_summary_csv", "campaign_report_csv"):
        assert os.path.isdir(os.path.join(out, sub))


def test_offer_budget_by_brand_matches_a_direct_computation(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from theolens.plans import campaign_jobs as CJ
    users = SJ.segment_users(spark, sf_dir("sf0.01"), out_dir=tempfile.mkdtemp(prefix="theolens-brand-")).collect()
    got = {r["brand_id"]: r for r in CJ.offer_budget_by_brand(spark, sf_dir("sf0.01")).collect()}
    assert sum(r["num_targeted_players"] for r in got.values()) == len(users)

    def rnd(x, d=0):
        return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))

    for brand in {u["brand_id"] for u in users}:
        us = [u for u in users if u["brand_id"] == brand]
        n = len(us)
        r = n * 0.3
        adt = sum(u["avg_weekly_theo_win"] for u in us) / sum(u["avg_weekly_days_played"] for u in us)
        avg_o = sum(u["cb_amount"] for u in us) / n
        gross, cost = r * adt, r * avg_o * 0.55
        row = got[brand]
        assert row["num_targeted_players"] == n and row["responding_users"] == rnd(r)
        assert abs(row["incremental_lift_total_theo"] - rnd(gross)) <= 1
        assert abs(row["redeemed_offer_amount_cost"] - rnd(cost)) <= 1
        assert abs(row["roi_pct"] - rnd((gross - cost) / cost, 2)) <= 0.011


def test_feed_issue_counts_and_quarantine(spark):
    # Made-up export rows with each kind of fault, for the test.
    rows = [
        ("2025-12-01", "u-1", "u1", "n", "B", "S", "SLOT", "1", "0", "1,234.5", "2"),
        ("2025-12-01", "u-1", "u1", "n", "B", "S", "SLOT", "1", "0", "1,234.5", "2"),
        ("2025-12-02", "u-2", "u2", "n", "B", "S", "SLOT", "1", "0", "oops", "1.5"),
        ("2025/12/08", "u-3", "u3", "n", "B", "S", "SLOT", "1", "0", "NA", ""),
        ("2025-12-08", "u-4", "u4", "n", "B", "S", "SLOT", "1", "0", None, "abc"),
    ]
    feed = spark.createDataFrame(rows, WEEKLY_KPI_FEED)
    counts = {r["issue"]: r["rows"] for r in FD.feed_issue_counts(feed).collect()}
    assert counts == {"theo_missing": 2, "theo_grouped": 2, "theo_unreadable": 1, "days_unreadable": 2,
                      "days_fractional": 1, "week_invalid": 2, "repeated_row": 1}
    bad = {r["ggpass_id"] for r in FD.quarantine_rows(feed).collect()}
    assert bad == {"u-2", "u-3"}
