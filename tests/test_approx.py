"""Approximate distinct counts and quantiles stay within their stated error bounds."""

from __future__ import annotations

import math

from tests.conftest import sf_dir
from theolens.plans import campaign_jobs as CJ
from theolens.plans import segmentation_jobs as SJ


def _rank_ok(values, v, lo_frac, hi_frac):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= math.floor(lo_frac * n) and above >= math.floor(hi_frac * n)


def test_user_value_deciles_rank_bounds(spark):
    values = [r["avg_weekly_theo_win"] for r in SJ.user_averages(spark, sf_dir("sf0.1")).collect()]
    rows = sorted(SJ.approx_user_value_quantiles(spark, sf_dir("sf0.1")).collect(), key=lambda r: r["quantile"])
    assert [round(r["quantile"], 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        q = r["quantile"]
        assert _rank_ok(values, r["value"], q - 0.01, 1 - q - 0.01)


def test_segment_medians_rank_bounds(spark):
    from theolens.sources import read_table
    upload = read_table(spark, sf_dir("sf0.1"), "offer_upload").collect()
    by_cluster = {}
    for r in upload:
        by_cluster.setdefault(r["cluster"], []).append(r)
    for r in CJ.approx_segment_medians(spark, sf_dir("sf0.1")).collect():
        members = by_cluster[r["cluster"]]
        assert r["user_count"] == len(members)
        for col, out in (("avg_weekly_theo_win", "theo_median_approx"),
                         ("avg_weekly_days_played", "days_median_approx")):
            assert _rank_ok([m[col] for m in members], r[out], 0.49, 0.49)
