"""Linked accounts, the send list, audience periods and return probabilities against plain Python models."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, sf_dir
from theolens.operators import links
from theolens.operators.segments import segment_offers
from theolens.plans import audience_jobs as AJ
from theolens.plans.audience_sql import eligible_audience_sql
from theolens.sources import read_table


def united(play: list[tuple]) -> dict[int, int]:
    """The smallest account of each account's group, by union-find over (account, user id, nickname) rows."""
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for account, user, nickname in play:
        for identity in (("user", user), ("nickname", nickname)):
            if identity[1] is not None:
                root[find(identity)] = find(account)
        find(account)
    groups: dict = {}
    for account, *_ in play:
        groups.setdefault(find(account), set()).add(account)
    return {a: min(members) for members in groups.values() for a in members}


PLAY = "gp_id long, ggpass_id string, nickname string"


def test_groups_equal_union_find(spark):
    rng = random.Random(4)
    play = [(a, f"u{a}", f"n{a + 1}") for a in range(100, 160)] + [(a + 1, f"u{a}", None) for a in range(100, 160)]  # a long chain
    play += [(1000 + a, None, "everyone") for a in range(3000)]
    play += [(rng.randrange(5000, 5400), rng.choice([None, f"u{rng.randrange(300)}x"]), rng.choice([None, "", f"m{rng.randrange(400)}"]))
             for _ in range(500)]
    play += play[:50]
    rng.shuffle(play)
    excluded = [(130, "b", True, None, dt.datetime(2025, 1, 1)), (130, "c", True, None, dt.datetime(2024, 1, 1)),
                (131, "b", True, None, dt.datetime(2024, 1, 1)), (131, "b", False, None, dt.datetime(2025, 1, 1)),
                (9, "b", True, None, None)]
    accounts = spark.createDataFrame(excluded, "gp_id long, brand_id string, is_self_excluded boolean, "
                                               "is_promotion_enabled boolean, updated_at timestamp_ntz")
    got = links.linked_account_groups(spark.createDataFrame(play, PLAY), accounts).collect()
    want = united(play)
    size: dict = {}
    for group in want.values():
        size[group] = size.get(group, 0) + 1
    assert {r.gp_id: r.group_id for r in got} == want and len(got) == len(want)
    assert all(r.accounts == size[r.group_id] and r.excluded_accounts == (r.group_id == want[130]) for r in got)


def test_nobody_is_linked(spark):
    accounts = read_table(spark, sf_dir("odd"), "account_history")
    alone = links.linked_account_groups(spark.createDataFrame([(1, None, None), (2, "u", "")], PLAY), accounts).collect()
    assert sorted((r.gp_id, r.group_id, r.accounts) for r in alone) == [(1, 1, 1), (2, 2, 1)]


def test_every_reason_to_hold_a_user_back(spark):
    upload = spark.createDataFrame([("gone", 5), ("linked", 5), ("closed", None), ("free", None), ("ok", 30), ("ok", 20), ("ok", None)],
                                   "ggpass_id string, cb_amount long")
    profiles = spark.createDataFrame([(1, "linked"), (2, "closed"), (3, "free"), (5, "ok"), (4, "ok"), (6, "ok"), (7, None)],
                                     "gp_id long, ggpass_id string")
    groups = spark.createDataFrame([(i, int(i == 1)) for i in range(1, 8)], "gp_id long, excluded_accounts long")
    eligible = spark.createDataFrame([(1,), (3,), (5,), (4,)], "gp_id long")
    got = {r.ggpass_id: tuple(r)[1:] for r in links.send_list(upload, profiles, groups, eligible).collect()}
    assert got == {"gone": ("unknown", 5, 0, []), "linked": ("linked_exclusion", 5, 1, []), "closed": ("not_eligible", None, 1, []),
                   "free": ("no_offer", None, 1, []), "ok": ("send", 20, 3, [4, 5])}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_periods_agree_with_the_audience_at_any_instant(spark, sf):
    """Just before, at and just after changes of all five histories."""
    con = duck(sf)
    periods = AJ.audience_periods(spark, sf_dir(sf)).collect()
    by_account: dict = {}
    for r in periods:
        by_account.setdefault(r.gp_id, []).append((r.eligible_from, r.eligible_to))
    for spans in by_account.values():
        spans.sort()
        assert all(a[1] is not None and a[1] < b[0] for a, b in zip(spans, spans[1:]))
    changes = [t for h in ("marketing_consent", "game_limit_history", "account_history", "account_status_history", "wallet_history")
               for t, in con.sql(f"SELECT DISTINCT updated_at FROM {h} WHERE updated_at IS NOT NULL").fetchall()]
    rng = random.Random(2)
    ends = [t for r in rng.sample(periods, 12) for t in r[1:] if t]
    for change in rng.sample(changes, 15) + ends + [min(changes), max(changes)]:
        for instant in (change - dt.timedelta(microseconds=1), change, change + dt.timedelta(microseconds=1)):
            want = {a for a, in con.sql(eligible_audience_sql(instant)).fetchall()}
            assert {r.gp_id for r in periods if r.eligible_from <= instant and (r.eligible_to is None or instant < r.eligible_to)} == want


def test_an_offer_does_not_depend_on_the_order_of_rows(spark):
    """A mean of exactly 100 gives 10, however the rows are summed."""
    rows = spark.range(200_000, numPartitions=7).select(
        F.lit(1).alias("cluster"), F.col("id").cast("string").alias("ggpass_id"),
        F.when(F.col("id") % 2 == 0, 100.1).otherwise(99.9).alias("avg_weekly_theo_win"))
    for table in (rows, rows.orderBy("avg_weekly_theo_win")):
        assert segment_offers(table).first()["offer"] == 10
