"""Latest version per key of the change histories.

Every history keeps many versions per key.  The current state is the row
with the greatest ``updated_at``; undated rows win only when a key has no
dated row (NULLs sort last).  When several different rows share the latest
timestamp, each history breaks the tie towards the row that *blocks*
contact, so an ambiguous history never silently opens an account up.

All snapshots use one window pattern, ``row_number() = 1``, which Spark runs
as a partial top-1 before the shuffle (``WindowGroupLimit``), so a key with
very many versions is reduced on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from theolens.functions import ntz


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _keys(keys: Sequence[str], versions: bool) -> list[str]:
    """With ``versions``, the snapshot functions return the row that held from each instant on, not only the last one."""
    return [*keys, "updated_at"] if versions else list(keys)


def _newest() -> Column:
    return F.col("updated_at").desc_nulls_last()


def restrict_as_of(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Versions known at ``as_of``: dated at or before it; undated rows drop."""
    return df.where(F.col("updated_at") <= ntz(as_of))


def latest_consent(consent: DataFrame, channel: str | None = "Email",
                   product: str | None = "Casino", versions: bool = False) -> DataFrame:
    """Latest consent per (player, product, channel).

    ``channel`` and ``product`` restrict the scope by exact text (pass None
    to keep all).  Brand is not part of the key.  Ties: NULL consent first,
    then false, then true, then the smallest brand.
    """
    df = consent
    if channel is not None:
        df = df.where(F.col("channel_type") == channel)
    if product is not None:
        df = df.where(F.col("product_type") == product)
    snap = latest_per_key(
        df, _keys(["player_id", "product_type", "channel_type"], versions),
        [_newest(), F.col("is_marketing_consent").asc_nulls_first(), F.col("brand_id").asc()],
    )
    return snap.select("player_id", "product_type", "channel_type", "brand_id",
                       "is_marketing_consent", "updated_at")


def _limit_count() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(False)).cast("int") for c in ("casino", "slot", "livedealer")),
               F.lit(0))


def latest_game_limit(limits: DataFrame, per_brand: bool = False, versions: bool = False) -> DataFrame:
    """Latest responsible-gaming limit row per account (or per account and brand).

    Ties: the row with the most limits set, then the smallest brand.
    """
    keys = ["gp_id", "brand_id"] if per_brand else ["gp_id"]
    snap = latest_per_key(
        limits, _keys(keys, versions),
        [_newest(), _limit_count().desc(), F.col("brand_id").asc(),
         F.col("casino").desc_nulls_last(), F.col("slot").desc_nulls_last(),
         F.col("livedealer").desc_nulls_last()],
    )
    return snap.select("gp_id", "brand_id", "casino", "slot", "livedealer", "updated_at")


def latest_account(accounts: DataFrame, per_brand: bool = False, versions: bool = False) -> DataFrame:
    """Latest self-exclusion and promotion row per account (or account and brand).

    Ties: self-excluded first, then promotions disabled first, then the
    smallest brand.
    """
    keys = ["gp_id", "brand_id"] if per_brand else ["gp_id"]
    snap = latest_per_key(
        accounts, _keys(keys, versions),
        [_newest(), F.col("is_self_excluded").desc_nulls_last(),
         F.col("is_promotion_enabled").asc_nulls_last(), F.col("brand_id").asc()],
    )
    return snap.select("gp_id", "brand_id", "is_self_excluded", "is_promotion_enabled", "updated_at")


def latest_account_status(status: DataFrame, active_status: str = "ACTIVE", versions: bool = False) -> DataFrame:
    """Latest status row per account.

    Ties: any status that is not exactly ``active_status`` (NULL, other
    case, trailing space) first, then the smallest brand, then the smallest
    status with NULL first.
    """
    is_active = F.col("status").eqNullSafe(F.lit(active_status))
    snap = latest_per_key(
        status, _keys(["gp_id"], versions),
        [_newest(), is_active.asc(), F.col("brand_id").asc(), F.col("status").asc_nulls_first()],
    )
    return snap.select("gp_id", "brand_id", "status", "updated_at")


def latest_wallet(wallet: DataFrame, versions: bool = False) -> DataFrame:
    """Latest wallet row per wallet account.

    Ties: NULL state first, then inactive, then active; then the smallest
    brand and currency.
    """
    snap = latest_per_key(
        wallet, _keys(["account_id"], versions),
        [_newest(), F.col("is_active").asc_nulls_first(), F.col("brand_id").asc(),
         F.col("currency").asc_nulls_first()],
    )
    return snap.select("account_id", "brand_id", "is_active", "currency", "updated_at")


def latest_game_rtp(rtp: DataFrame) -> DataFrame:
    """Latest return-to-player per game code, kept even when it is NULL.

    A NULL rate on the latest row does not fall back to an older value;
    among rows tied on the latest time the greatest non-NULL rate wins.
    """
    snap = latest_per_key(rtp, ["game_code"], [_newest(), F.col("game_rtp").desc_nulls_last()])
    return snap.select("game_code", "game_rtp", "updated_at")


# Key columns of each history, in the order used for audit key texts.
HISTORY_KEYS: dict[str, tuple[str, ...]] = {
    "marketing_consent": ("player_id", "product_type", "channel_type"),
    "game_limit_history": ("gp_id",),
    "account_history": ("gp_id",),
    "account_status_history": ("gp_id",),
    "wallet_history": ("account_id",),
    "game_rtp_daily": ("game_code",),
}


def latest_ties(df: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
    """Keys whose greatest non-NULL ``updated_at`` is carried by 2+ distinct rows.

    Runs as three aggregations, each with map-side partial aggregation, so a
    key with many versions never lands whole in one task.
    """
    distinct_rows = df.where(F.col("updated_at").isNotNull()).dropDuplicates()
    per_time = distinct_rows.groupBy(*keys, "updated_at").agg(F.count(F.lit(1)).alias("_n"))
    latest = per_time.groupBy(*keys).agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by("_n", "updated_at").alias("tied_rows"),
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (latest.where(F.col("tied_rows") >= 2)
            .select(F.lit(source).alias("source"), key_text.alias("key_text"),
                    "updated_at", "tied_rows"))


def snapshot_tie_audit(histories: dict[str, DataFrame]) -> DataFrame:
    """Ambiguous latest versions across all histories, one row per (source, key)."""
    parts = [latest_ties(df, name, HISTORY_KEYS[name]) for name, df in histories.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
