"""Declared schemas of every source table.

Readers never infer types: each table is read with the schema below, so a
file whose columns drift fails at read time instead of silently changing
query results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CASINO_PLAY = _struct(
    ("aggregated_at", T.DateType()), ("gp_id", _L), ("ggpass_id", _S), ("nickname", _S),
    ("brand_id", _S), ("site_id", _S), ("category_id", _S), ("game_type", _S),
    ("general_game_type", _S), ("bet", _MONEY), ("ggr", _MONEY), ("loaded_at", _TS),
)
PLAYER_LINK = _struct(
    ("id", _L), ("gp_id", _L), ("account_id", _L), ("brand_id", _S), ("created_at", _TS),
)
MARKETING_CONSENT = _struct(
    ("player_id", _L), ("brand_id", _S), ("product_type", _S), ("channel_type", _S),
    ("is_marketing_consent", _B), ("updated_at", _TS),
)
GAME_LIMIT_HISTORY = _struct(
    ("gp_id", _L), ("brand_id", _S), ("casino", _B), ("slot", _B), ("livedealer", _B),
    ("updated_at", _TS),
)
ACCOUNT_HISTORY = _struct(
    ("gp_id", _L), ("brand_id", _S), ("is_self_excluded", _B), ("is_promotion_enabled", _B),
    ("updated_at", _TS),
)
ACCOUNT_STATUS_HISTORY = _struct(
    ("gp_id", _L), ("brand_id", _S), ("status", _S), ("updated_at", _TS),
)
WALLET_HISTORY = _struct(
    ("account_id", _L), ("brand_id", _S), ("is_active", _B), ("currency", _S), ("updated_at", _TS),
)
GAME_RTP_DAILY = _struct(
    ("game_code", _S), ("game_rtp", T.DecimalType(6, 4)), ("rounds_played", _L), ("updated_at", _TS),
)
# The weekly KPI export arrives as text; every column is a string.
WEEKLY_KPI_FEED = _struct(
    ("game_week", _S), ("ggpass_id", _S), ("cid", _S), ("nickname", _S), ("brand_id", _S),
    ("site_id", _S), ("top_category", _S), ("bet", _S), ("ggr", _S), ("theo_win", _S),
    ("days_played", _S),
)
OFFER_UPLOAD = _struct(
    ("ggpass_id", _S), ("cluster", T.IntegerType()), ("cb_amount", _L),
    ("avg_weekly_theo_win", _D), ("avg_weekly_days_played", _D), ("avg_weekly_adt", _D),
    ("brand_id", _S), ("site_id", _S), ("nickname", _S), ("cid", _S), ("top_category", _S),
    ("overall_theo_win", _D), ("overall_adt", _D), ("overall_days_played", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "casino_play": CASINO_PLAY,
    "player_link": PLAYER_LINK,
    "marketing_consent": MARKETING_CONSENT,
    "game_limit_history": GAME_LIMIT_HISTORY,
    "account_history": ACCOUNT_HISTORY,
    "account_status_history": ACCOUNT_STATUS_HISTORY,
    "wallet_history": WALLET_HISTORY,
    "game_rtp_daily": GAME_RTP_DAILY,
    "weekly_kpi_feed": WEEKLY_KPI_FEED,
    "offer_upload": OFFER_UPLOAD,
}

HISTORY_TABLES = (
    "marketing_consent", "game_limit_history", "account_history",
    "account_status_history", "wallet_history",
)
