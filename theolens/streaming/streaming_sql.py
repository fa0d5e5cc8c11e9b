"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

A stream's final table, once every input row has been read, is a plain
function of the whole input; these statements state it directly.
"""

from __future__ import annotations

from theolens.plans.audience_sql import LATEST_GAME_RTP, eligible_audience_sql
from theolens.plans.kpi_sql import LATEST_PROFILE, SINGLE_ID_NICKNAMES, TOP_CATEGORY, WEEKLY_KPI

CONTENT = ("aggregated_at, gp_id, ggpass_id, nickname, brand_id, site_id, category_id, game_type, "
           "general_game_type, bet, ggr")

PLAY_DEDUP_STREAM = f"""
SELECT {CONTENT}, min(loaded_at) AS loaded_at FROM casino_play GROUP BY {CONTENT}"""

LATE_ARRIVAL_STREAM = """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS loaded_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - aggregated_at > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - aggregated_at) AS INTEGER) AS max_delay_days,
       min(aggregated_at) AS oldest_play_day
FROM casino_play GROUP BY 1"""

DAILY_SITE_THEO_STREAM = f"""
WITH rtp AS ({LATEST_GAME_RTP})
SELECT gc.aggregated_at, gc.site_id, CAST(sum(gc.bet) AS DOUBLE) AS bet,
       CAST(sum(gc.bet * (1 - coalesce(r.game_rtp, 0.96))) AS DOUBLE) AS theo_win,
       count(DISTINCT gc.gp_id) AS accounts, count(*) AS rows
FROM casino_play gc LEFT JOIN rtp r ON r.game_code = gc.game_type
WHERE gc.general_game_type = 'QBDGAMING'
GROUP BY 1, 2"""

WEEKLY_ACTIVITY_STREAM = """
WITH p AS (
  SELECT CAST(date_trunc('week', aggregated_at) AS DATE) AS game_week, *
  FROM casino_play WHERE general_game_type = 'QBDGAMING'),
a AS (SELECT *, loaded_at < CAST(game_week + INTERVAL 14 DAY AS TIMESTAMP) AS ok FROM p)
SELECT game_week, gp_id,
       CAST(coalesce(sum(bet) FILTER (WHERE ok), 0) AS DECIMAL(28, 4)) AS bet,
       CAST(coalesce(sum(ggr) FILTER (WHERE ok), 0) AS DECIMAL(28, 4)) AS ggr,
       count(DISTINCT aggregated_at) FILTER (WHERE ok) AS days_played,
       count(*) FILTER (WHERE NOT ok) AS late_dropped
FROM a GROUP BY 1, 2"""

CONSENT_STATE_STREAM = """
SELECT player_id, product_type, channel_type, brand_id, is_marketing_consent, updated_at
FROM marketing_consent
QUALIFY row_number() OVER (PARTITION BY player_id, product_type, channel_type
    ORDER BY updated_at DESC NULLS LAST, is_marketing_consent ASC NULLS FIRST, brand_id) = 1"""

WEEKLY_KPI_LOOKUPS_INCREMENTAL = f"""
WITH pairs AS (SELECT DISTINCT gp_id, nickname FROM casino_play WHERE aggregated_at >= DATE '2025-01-01')
SELECT pairs.gp_id, pairs.nickname, coalesce(pairs.nickname IN (SELECT nickname FROM ({SINGLE_ID_NICKNAMES})), false) AS single_id,
       p.ggpass_id AS profile_ggpass_id, p.nickname AS profile_nickname, p.brand_id AS profile_brand_id,
       p.site_id AS profile_site_id, top_category, total_bet
FROM pairs JOIN ({LATEST_PROFILE}) p USING (gp_id) LEFT JOIN ({TOP_CATEGORY}) USING (gp_id)"""

REFERENCE_SQL: dict[str, str] = {
    "weekly_kpi_lookups_incremental": WEEKLY_KPI_LOOKUPS_INCREMENTAL,
    "play_dedup_stream": PLAY_DEDUP_STREAM,
    "late_arrival_stream": LATE_ARRIVAL_STREAM,
    "daily_site_theo_stream": DAILY_SITE_THEO_STREAM,
    "weekly_activity_stream": WEEKLY_ACTIVITY_STREAM,
    "consent_state_stream": CONSENT_STATE_STREAM,
    "audience_refresh_stream": eligible_audience_sql(),
    "weekly_kpi_stream": WEEKLY_KPI,
    "weekly_kpi_incremental": WEEKLY_KPI,
}
