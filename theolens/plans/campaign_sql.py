"""Reference SQL (DuckDB dialect) for the jobs over the uploaded campaign list."""

from __future__ import annotations

SEGMENT_OFFERS = """
SELECT cluster, count(DISTINCT ggpass_id) AS user_count, avg(avg_weekly_theo_win) AS mean_theo,
       CAST(ceil(CAST(avg(avg_weekly_theo_win) AS DECIMAL(30, 12)) * 0.10 / 10) * 10 AS BIGINT) AS offer,
       CAST(row_number() OVER (ORDER BY avg(avg_weekly_theo_win), cluster) AS INTEGER) AS value_rank
FROM offer_upload GROUP BY cluster"""

SEGMENT_SUMMARY_UPLOAD = """
SELECT cluster, avg(avg_weekly_theo_win) AS theo_mean, median(avg_weekly_theo_win) AS theo_median,
       min(avg_weekly_theo_win) AS theo_min, max(avg_weekly_theo_win) AS theo_max,
       count(*) AS user_count, avg(avg_weekly_days_played) AS days_mean,
       median(avg_weekly_days_played) AS days_median, min(avg_weekly_days_played) AS days_min,
       max(avg_weekly_days_played) AS days_max, min(cb_amount) AS cb_amount
FROM offer_upload GROUP BY cluster"""


def _projection(group: str) -> str:
    return f"""
WITH a AS (
  SELECT {group + ',' if group else ''} count(DISTINCT ggpass_id) AS n,
         count(DISTINCT ggpass_id) * 0.30 AS r,
         sum(avg_weekly_theo_win) / nullif(sum(avg_weekly_days_played), 0) AS adt,
         avg(avg_weekly_days_played) AS avg_d, avg(avg_weekly_theo_win) AS avg_t,
         avg(cb_amount) AS avg_o
  FROM offer_upload {'GROUP BY ' + group if group else ''}),
b AS (SELECT *, r * 1 * adt AS gross, r * avg_o * 0.55 AS cost FROM a)"""


CAMPAIGN_REPORT = _projection("") + """
SELECT 'Active Players (QBD_ACTIVE)' AS cohort_type, n AS num_targeted_players, 0.30::DOUBLE AS redemption_rate,
       round(r)::DOUBLE AS responding_users, round(adt, 2) AS adt_per_player,
       round(avg_d, 2) AS avg_days_played_per_week, round(avg_t, 2) AS avg_total_theo_per_player_week,
       round(avg_t * r) AS total_theo_expected, round(avg_o, 2) AS avg_offer_amount,
       0.55::DOUBLE AS cash_conversion_factor, 1 AS incremental_lift_days,
       round(r)::DOUBLE AS num_players_increasing_days, round(r * 1)::DOUBLE AS lift_in_days_played,
       round(gross) AS incremental_lift_total_theo, round(cost) AS redeemed_offer_amount_cost,
       round(gross - cost) AS lift_net_theo, round((gross - cost) / nullif(cost, 0), 2) AS roi_pct
FROM b"""

CAMPAIGN_REPORT_BY_SEGMENT = _projection("cluster") + """
SELECT cluster, n AS num_targeted_players, round(r)::DOUBLE AS responding_users,
       round(adt, 2) AS adt_per_player, round(avg_o, 2) AS avg_offer_amount,
       round(gross) AS incremental_lift_total_theo, round(cost) AS redeemed_offer_amount_cost,
       round(gross - cost) AS lift_net_theo, round((gross - cost) / nullif(cost, 0), 2) AS roi_pct
FROM b"""

CAMPAIGN_SENSITIVITY = """
WITH a AS (
  SELECT count(DISTINCT ggpass_id) AS n,
         sum(avg_weekly_theo_win) / nullif(sum(avg_weekly_days_played), 0) AS adt,
         avg(cb_amount) AS avg_o
  FROM offer_upload),
g AS (
  SELECT rate, conv, days
  FROM (VALUES (0.10), (0.20), (0.30), (0.40), (0.50)) r(rate),
       (VALUES (0.45), (0.55), (0.65)) c(conv),
       (VALUES (1), (2)) d(days)),
b AS (SELECT g.*, a.n * g.rate AS r, a.n * g.rate * g.days * a.adt AS gross,
             a.n * g.rate * a.avg_o * g.conv AS cost
      FROM a, g)
SELECT rate::DOUBLE AS redemption_rate, conv::DOUBLE AS cash_conversion_factor,
       CAST(days AS INTEGER) AS incremental_lift_days, round(r)::DOUBLE AS responding_users,
       round(gross) AS incremental_lift_total_theo, round(cost) AS redeemed_offer_amount_cost,
       round(gross - cost) AS lift_net_theo, round((gross - cost) / nullif(cost, 0), 2) AS roi_pct
FROM b"""

NEXT_GAME_SUGGESTIONS = """
WITH played AS (SELECT DISTINCT ggpass_id, game_type FROM casino_play WHERE ggpass_id IS NOT NULL),
players AS (SELECT game_type, count(*) AS n FROM played GROUP BY ALL),
together AS (
  SELECT a.game_type AS game, b.game_type AS other, count(*) AS n
  FROM played a JOIN played b USING (ggpass_id) WHERE a.game_type <> b.game_type GROUP BY ALL),
scores AS (
  SELECT ggpass_id, game AS game_type, round(sum(t.n / sqrt(g.n * o.n)), 9) AS score
  FROM played JOIN together t ON other = played.game_type
       JOIN players g ON g.game_type = game JOIN players o ON o.game_type = other
  GROUP BY ALL)
SELECT ggpass_id, row_number() OVER (PARTITION BY ggpass_id ORDER BY score DESC, game_type)::INT AS position, game_type, score
FROM scores ANTI JOIN played USING (ggpass_id, game_type) QUALIFY position <= 3"""

REFERENCE_SQL: dict[str, str] = {
    "segment_offers": SEGMENT_OFFERS,
    "segment_summary_upload": SEGMENT_SUMMARY_UPLOAD,
    "campaign_report": CAMPAIGN_REPORT,
    "campaign_report_by_segment": CAMPAIGN_REPORT_BY_SEGMENT,
    "campaign_sensitivity": CAMPAIGN_SENSITIVITY,
    "next_game_suggestions": NEXT_GAME_SUGGESTIONS,
}
