"""Affordability, control groups, reactivation, the projection backtest and anonymous exports."""

from __future__ import annotations

import datetime as dt
import os
import re
import threading
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck, sf_dir
from theolens.operators import play as play_operators
from theolens.operators.safeguards import affordability_alerts, control_group
from theolens.plans import campaign_jobs as CJ
from theolens.plans import segmentation_jobs as SJ
from theolens.sources import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_alerts_equal_a_sum_for_every_calendar_day(spark, sf):
    content = duck(sf).sql("SELECT DISTINCT * EXCLUDE (loaded_at) FROM casino_play WHERE ggpass_id IS NOT NULL").fetchdf()
    last = duck(sf).sql("SELECT max(aggregated_at) FROM casino_play").fetchall()[0][0]
    listed = {u for u, in duck(sf).sql("SELECT ggpass_id FROM offer_upload").fetchall()}
    want = []
    for user, rows in content.groupby("ggpass_id"):
        result: Counter = Counter()
        for day, ggr in zip(rows["aggregated_at"].dt.date, rows["ggr"]):
            result[day] += round(float(ggr) * 10_000)
        first = min(result)
        days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
        total, loss = 0, []
        for day in days:
            total += result[day] - result[day - dt.timedelta(days=90)]
            loss.append(total)
        over = [d for d, x in zip(days, loss) if x >= 20_000_000]
        if over:
            want.append((user, over[0], max(loss) / 10_000, days[loss.index(max(loss))], loss[-1] / 10_000, user in listed))
    got = CJ.affordability_alerts(spark, sf_dir(sf))
    assert want or sf == "odd"
    assert_same_rows(rows_of(got), want)


def test_control_group_takes_one_of_every_ten(spark, tmp_path):
    rows = [(f"u{i:05}", 1 + (i % 3 == 0), float("nan") if i == 7 else float(i % 997)) for i in range(12_005)]
    upload = spark.createDataFrame(rows + rows[:40], "ggpass_id string, cluster int, avg_weekly_theo_win double")
    got = {r.ggpass_id: r for r in control_group(upload).collect()}
    assert len(got) == len(rows)
    places: Counter = Counter()
    for cluster in (1, 2):
        order = sorted((r for r in rows if r[1] == cluster), key=lambda r: (r[2] == r[2], -r[2] if r[2] == r[2] else 0, r[0]))
        for at in range(0, len(order), 10):
            chosen = [k for k, r in enumerate(order[at : at + 10]) if got[r[0]].in_control]
            assert len(chosen) == (at + 10 <= len(order))
            places.update(chosen)
    assert all(0.05 < places[k] / sum(places.values()) < 0.15 for k in range(10))
    assert {r.ggpass_id: r for r in control_group(upload.repartition(7)).collect()} == got
    both = CJ.campaign_control_group(spark, sf_dir("sf0.01"), out_dir=str(tmp_path))
    parts = [spark.read.parquet(os.path.join(tmp_path, name)).count() for name in ("contact", "control")]
    assert sum(parts) == both.count() and parts[1] == both.where("in_control").count() > 0


def test_reactivation_list_holds_lapsed_users_who_may_be_contacted(spark):
    base = sf_dir("sf0.01")
    play = duck("sf0.01").sql("SELECT ggpass_id, min(aggregated_at), max(aggregated_at) FROM casino_play "
                              "WHERE ggpass_id IS NOT NULL GROUP BY ALL HAVING max(aggregated_at) < DATE '2025-12-29'").fetchall()
    seen = {u: (first - dt.timedelta(days=first.weekday()), last) for u, first, last in play}
    from theolens.plans import audience_jobs as AJ
    from theolens.plans.kpi_jobs import latest_profile
    barred = {r.gp_id for r in AJ.linked_account_groups(spark, base).where("excluded_accounts > 0").collect()}
    eligible = {r.gp_id for r in AJ.eligible_audience_strict(spark, base).collect()}
    owned: dict = {}
    for r in latest_profile(spark, base).collect():
        owned.setdefault(r.ggpass_id, set()).add(r.gp_id)
    want = {u: (*seen[u], sorted(owned[u] & eligible)) for u in seen
            if u in owned and owned[u] & eligible and not owned[u] & barred}
    offers = {r.ggpass_id: (r.cluster, r.cb_amount) for r in SJ.segment_users(spark, base).collect()}
    got = CJ.player_reactivation_list(spark, base).collect()
    assert {r.ggpass_id: (r.cohort_week, r.last_play_day, r.contact_accounts) for r in got} == want and want
    assert all((r.cluster, r.cb_amount) == offers.get(r.ggpass_id, (None, None)) for r in got)


def test_backtest_counts_only_what_came_later(spark):
    base, date = sf_dir("sf0.01"), dt.date(2025, 6, 30)
    got = CJ.theo_projection_backtest(spark, base, dates=[date]).collect()
    rows = SJ.clean_rows(spark, base).toPandas()
    later = rows[(rows["game_week"] >= date) & (rows["game_week"] < date + dt.timedelta(days=28))]
    users = SJ.SG.segment_users(SJ.export_segmentation(spark, base, SJ.DEFAULT, lambda df: df.where(
        "game_week >= DATE '2025-05-05' AND game_week < DATE '2025-06-30'"))).toPandas()
    assert len(got) == users["cluster"].nunique() > 1
    for r in got:
        own = users[users["cluster"] == r.cluster]
        came = later[later["ggpass_id"].isin(own["ggpass_id"])]
        assert (r.campaign_date, r.users, r.returning_users) == (date, len(own), came["ggpass_id"].nunique())
        assert r.expected_theo == pytest.approx(own["avg_weekly_theo_win"].mean())
        assert r.actual_theo == pytest.approx(came["theo_win"].sum() / 4 / len(own))
        assert r.actual_days == pytest.approx(came["days_played"].sum() / 4 / len(own))
        assert r.realised == pytest.approx(r.actual_theo / r.expected_theo)


def test_anonymous_export_keeps_everything_but_identities(spark, tmp_path):
    feed = read_table(spark, sf_dir("odd"), "weekly_kpi_feed")
    got = CJ.anonymised_kpi_export(spark, sf_dir("odd"), out_dir=str(tmp_path), secret="s")
    names = ["ggpass_id", "cid", "nickname"]
    rest = [c for c in feed.columns if c not in names]
    assert got.columns == feed.columns
    assert_same_rows(rows_of(got, rest), rows_of(feed, rest))
    for name in names:
        old, new = (Counter(r[0] for r in df.select(name).collect()) for df in (feed, got))
        assert old[None] == new[None] and sorted(old.values()) == sorted(new.values()) and not (set(old) & set(new)) - {None}
    assert all(r[0] is None or r[0].split(" ")[0] == "Player" and r[0].split(" ")[1].isdigit() for r in got.select("nickname").collect())
    assert spark.read.option("header", True).csv(os.path.join(tmp_path, "export")).columns == feed.columns
    other = CJ.anonymised_kpi_export(spark, sf_dir("odd"), secret="t")
    assert other.select("cid").intersect(got.select("cid")).where("cid IS NOT NULL").count() == 0


def test_copies_of_play_are_sought_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(play_operators, "ROWS_PER_TASK", 100)
    play = spark.range(6000).select(
        F.concat(F.lit("u"), F.col("id") % 3).alias("ggpass_id"), F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int") % 1000).alias("aggregated_at"),
        F.lit(1).cast("decimal(18,4)").alias("ggr"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("loaded_at"))
    alerts = affordability_alerts(play, play.limit(0), limit=Decimal(90))
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert int(re.search(r"RepartitionByExpression \[.*\], (\d+)", plan)[1]) >= 60
    # Each user has one result of 1 a day, in two copies.
    assert {(r.ggpass_id, r.peak_loss, r.on_campaign_list) for r in alerts.collect()} == {(f"u{k}", Decimal(90), False) for k in range(3)}


def test_campaign_dates_are_checked_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def fit(*_):
        both.wait()
        raise LookupError("both dates are being fitted")

    monkeypatch.setattr(SJ, "export_segmentation", fit)
    with pytest.raises(LookupError):
        CJ.theo_projection_backtest(spark, sf_dir("sf0.001"), dates=[dt.date(2025, 6, 30), dt.date(2025, 9, 29)])
