"""Accounts that belong together because they share a user id or a nickname."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.functions import week_start
from theolens.operators.lookups import stored
from theolens.operators.snapshots import latest_account


def shared_identities(play: DataFrame) -> DataFrame:
    """Pairs (``gp_id``, ``other``) of an account and the smallest one with the same user id or nickname.

    An identity of n accounts gives n pairs, not n squared, and connects the same accounts.
    """
    identity = F.explode(F.array(F.struct(F.lit("user").alias("kind"), F.col("ggpass_id").alias("value")),
                                 F.struct(F.lit("nickname").alias("kind"), F.col("nickname").alias("value"))))
    seen = (play.select("gp_id", "ggpass_id", "nickname").distinct().select("gp_id", identity.alias("identity"))
            .where("identity.value IS NOT NULL").distinct())
    smallest = seen.groupBy("identity").agg(F.min("gp_id").alias("other"), F.max("gp_id").alias("last")).where("other < last")
    return seen.join(smallest, "identity").where("gp_id <> other").select("gp_id", "other").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest account that each account of ``pairs`` is connected to, over any number of steps.

    Every round points each account at the smallest one that it or a neighbour
    is linked to; a chain of n links takes about log n rounds.  Accounts with very
    many links are only ever aggregated, not gathered.
    """
    links = stored(pairs.select(F.greatest("gp_id", "other").alias("gp_id"), F.least("gp_id", "other").alias("other")), "links")
    before = None
    while True:
        # Larger neighbours move on to the smallest account around them ...
        around = links.unionByName(links.select(F.col("other").alias("gp_id"), F.col("gp_id").alias("other")))
        centre = around.groupBy("gp_id").agg(F.min("other").alias("low")).select("gp_id", F.least("gp_id", "low").alias("low"))
        moved = stored(around.where("other > gp_id").join(centre, "gp_id")
                       .select(F.col("other").alias("gp_id"), F.col("low").alias("other")).distinct(), "links")
        # ... and smaller ones are linked to the smallest of them.
        lowest = moved.groupBy("gp_id").agg(F.min("other").alias("low"))
        rest = moved.join(lowest, "gp_id").where("other <> low").select(F.col("other").alias("gp_id"), F.col("low").alias("other"))
        links = stored(rest.unionByName(lowest.select("gp_id", F.col("low").alias("other"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("gp_id", "other"))).first()
        if now == before:
            return links.select("gp_id", F.col("other").alias("group_id"))
        before = now


def linked_account_groups(play: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's group, its size and how many of its accounts are self-excluded.

    ``group_id`` is the smallest account of the group; an account without links is a
    group of its own.  An exclusion counts whatever brand it was recorded on.
    """
    excluded = latest_account(accounts).where("is_self_excluded").select("gp_id", F.lit(1).alias("excluded"))
    members = stored(play.select("gp_id").distinct().join(connected(shared_identities(play)), "gp_id", "left")
                     .join(excluded, "gp_id", "left")
                     .select("gp_id", F.coalesce("group_id", "gp_id").alias("group_id"), "excluded"), "account-groups")
    groups = members.groupBy("group_id").agg(F.count("*").alias("accounts"), F.count("excluded").alias("excluded_accounts"))
    return members.join(groups, "group_id").select("gp_id", "group_id", "accounts", "excluded_accounts")


def reactivation_list(play: DataFrame, profiles: DataFrame, groups: DataFrame, eligible: DataFrame, segments: DataFrame,
                      at: dt.date) -> DataFrame:
    """Users who have not played since ``at`` and may be contacted, with their last segment's offer.

    None of a user's accounts may be linked to a self-exclusion, and one of them has to be eligible.
    """
    day = F.col("aggregated_at")
    lapsed = play.where("ggpass_id IS NOT NULL").groupBy("ggpass_id").agg(
        week_start(F.min(day)).alias("cohort_week"), F.max(day).alias("last_play_day")).where(F.col("last_play_day") < F.lit(at))
    accounts = (profiles.select("gp_id", "ggpass_id").join(groups.select("gp_id", "excluded_accounts"), "gp_id", "left")
                .join(eligible.select("gp_id", F.col("gp_id").alias("open")), "gp_id", "left").groupBy("ggpass_id")
                .agg(F.sort_array(F.collect_list("open")).alias("contact_accounts"), F.max("excluded_accounts").alias("excluded"))
                .where("excluded = 0 AND size(contact_accounts) > 0"))
    return lapsed.join(accounts, "ggpass_id").join(segments.select("ggpass_id", "cluster", "cb_amount"), "ggpass_id", "left").select(
        "ggpass_id", "cohort_week", "last_play_day", "cluster", "cb_amount", "contact_accounts")


def send_list(upload: DataFrame, profiles: DataFrame, groups: DataFrame, eligible: DataFrame) -> DataFrame:
    """Who on an uploaded list may still be contacted, on which accounts, and why the others are held back.

    ``profiles`` has each account's latest user id, ``groups`` is the table of
    :func:`linked_account_groups` and ``eligible`` the strict audience.
    """
    offers = upload.groupBy("ggpass_id").agg(F.min("cb_amount").alias("cb_amount"))
    open_accounts = eligible.select("gp_id", F.col("gp_id").alias("open"))
    users = (profiles.select("gp_id", "ggpass_id").join(upload.select("ggpass_id").distinct(), "ggpass_id", "left_semi")
             .join(groups.select("gp_id", "excluded_accounts"), "gp_id", "left").join(open_accounts, "gp_id", "left")
             .groupBy("ggpass_id").agg(F.count("*").alias("accounts"), F.max("excluded_accounts").alias("excluded"),
                                       F.sort_array(F.collect_list("open")).alias("open")))
    status = (F.when(F.col("accounts").isNull(), "unknown").when(F.col("excluded") > 0, "linked_exclusion")
              .when(F.size("open") == 0, "not_eligible").when(F.col("cb_amount").isNull(), "no_offer").otherwise("send"))
    nobody = F.array().cast("array<bigint>")
    return offers.join(users, "ggpass_id", "left").withColumn("status", status).select(
        "ggpass_id", "status", "cb_amount", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.when(F.col("status") == "send", F.col("open")).otherwise(nobody).alias("contact_accounts"))
