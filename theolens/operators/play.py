"""Lookups derived from daily play: nicknames, top category, latest profile.

Each lookup reads its own slice of ``casino_play`` (the history window for
profiles, nicknames and categories; the report window for the KPIs) so the
date and site predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.operators.snapshots import latest_per_key

#: Whole play rows that one task compares with each other, which takes about 250 MB.
ROWS_PER_TASK = 250_000


def since(df: DataFrame, start: dt.date, col: str = "aggregated_at") -> DataFrame:
    """Rows on or after ``start`` (inclusive lower bound, no upper bound)."""
    return df.where(F.col(col) >= F.lit(start))


def on_sites(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Rows on an allow-list of sites, compared as exact text."""
    return df.where(F.col("site_id").isin(list(sites)))


def task_count(rows: DataFrame, more: int = 0) -> int:
    """Tasks into which to deal ``rows`` and ``more`` rows, so that none has to hold many at once however large the table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, (rows.count() + more) // ROWS_PER_TASK + 1)


def category_bet_totals(play: DataFrame, history_start: dt.date, sites: Sequence[str]) -> DataFrame:
    """Exact total stake per (account, category) over the history window."""
    scoped = on_sites(since(play, history_start), sites)
    return scoped.groupBy("gp_id", "category_id").agg(F.sum("bet").alias("total_bet"))


def top_category(totals: DataFrame) -> DataFrame:
    """Category with the largest total stake per account.

    The NULL category can win; on a tie the smallest non-NULL category wins.
    """
    best = latest_per_key(totals, ["gp_id"],
                          [F.col("total_bet").desc(), F.col("category_id").asc_nulls_last()])
    return best.select("gp_id", F.col("category_id").alias("top_category"), "total_bet")


def single_id_nicknames(play: DataFrame, history_start: dt.date) -> DataFrame:
    """Non-NULL nicknames carried by exactly one account in the history window.

    ``min == max`` over the account id tests "one distinct account" with a
    plain partial aggregation instead of a distinct count.
    """
    scoped = since(play, history_start).where(F.col("nickname").isNotNull())
    agg = scoped.groupBy("nickname").agg(F.min("gp_id").alias("gp_id"),
                                         F.max("gp_id").alias("_max_gp"))
    return agg.where(F.col("gp_id") == F.col("_max_gp")).select("nickname", "gp_id")


def shared_nicknames(play: DataFrame, history_start: dt.date) -> DataFrame:
    """Nicknames carried by two or more accounts, with the sorted account ids."""
    scoped = since(play, history_start).where(F.col("nickname").isNotNull())
    per_account = scoped.groupBy("nickname", "gp_id").agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_account.groupBy("nickname").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sort_array(F.collect_list("gp_id")).alias("gp_ids"),
        F.sum("_rows").alias("play_rows"),
    )
    return agg.where(F.col("account_count") >= 2)


def latest_profile(play: DataFrame, history_start: dt.date) -> DataFrame:
    """User id, nickname, brand and site of each account's latest play day."""
    return newest_profiles(since(play, history_start)).select("gp_id", "ggpass_id", "nickname", "brand_id", "site_id")


def newest_profiles(play: DataFrame) -> DataFrame:
    """Each account's latest play day, ``aggregated_at``, with its user id, nickname, brand and site.

    Rows on the latest day are ordered by site, brand, nickname and user id
    (exact text, NULL last) and the first is taken.
    """
    # An account has few profiles, so the history is reduced to their last days before anything is ranked.
    profiles = play.groupBy("gp_id", "ggpass_id", "nickname", "brand_id", "site_id").agg(
        F.max("aggregated_at").alias("aggregated_at"))
    return latest_per_key(
        profiles, ["gp_id"],
        [F.col("aggregated_at").desc(), F.col("site_id").asc_nulls_last(),
         F.col("brand_id").asc_nulls_last(), F.col("nickname").asc_nulls_last(),
         F.col("ggpass_id").asc_nulls_last()],
    )
