"""Reference SQL (DuckDB dialect) for the jobs that look back."""

from __future__ import annotations

from theolens.plans.audience_sql import LATEST_GAME_RTP
from theolens.plans.kpi_sql import WEEKLY_THEO_PER_USER

THEO_RESTATEMENT = f"""
WITH play AS (
  SELECT date_trunc('week', aggregated_at)::DATE AS game_week, game_type, bet, ggr,
         coalesce((SELECT game_rtp FROM ({LATEST_GAME_RTP}) WHERE game_code = game_type), 0.96) AS latest,
         coalesce((SELECT first(game_rtp ORDER BY updated_at DESC, game_rtp DESC NULLS LAST) FROM game_rtp_daily
                   WHERE game_code = game_type AND updated_at < aggregated_at + INTERVAL 1 DAY), 0.96) AS in_force
  FROM casino_play)
SELECT game_week, game_type, sum(bet) AS bet, sum(ggr) AS ggr, sum(bet * (1 - latest)) AS theo_latest,
       sum(bet * (1 - in_force)) AS theo_in_force, sum(bet * (latest - in_force)) AS restatement
FROM play GROUP BY ALL"""

PLAYER_RETENTION_COHORTS = f"""
WITH rates AS ({LATEST_GAME_RTP}),
weeks AS (
  SELECT ggpass_id, date_trunc('week', aggregated_at)::DATE AS game_week, sum(bet * (1 - coalesce(game_rtp, 0.96))) AS theo
  FROM casino_play LEFT JOIN rates ON game_code = game_type WHERE ggpass_id IS NOT NULL GROUP BY ALL),
users AS (SELECT ggpass_id, min(game_week) AS cohort_week FROM weeks GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM users GROUP BY ALL),
newest AS (SELECT date_trunc('week', max(aggregated_at))::DATE AS last_week FROM casino_play
           WHERE ggpass_id IS NOT NULL),
grid AS (SELECT cohort_week, cohort_users, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS week_no
         FROM cohorts, newest)
SELECT grid.cohort_week, week_no, cohort_users, count(ggpass_id) AS active_users, count(ggpass_id) / cohort_users AS retention,
       coalesce(sum(theo), 0)::DOUBLE AS theo_win
FROM grid LEFT JOIN (SELECT * FROM weeks JOIN users USING (ggpass_id)) played
  ON played.cohort_week = grid.cohort_week AND played.game_week = grid.cohort_week + 7 * week_no
GROUP BY grid.cohort_week, week_no, cohort_users"""


CAMPAIGN_OUTCOME_BY_SEGMENT = f"""
WITH weekly AS ({WEEKLY_THEO_PER_USER}),
users AS (
  SELECT ggpass_id, (SELECT min(cluster) FROM offer_upload o WHERE o.ggpass_id = weekly.ggpass_id) AS cluster,
         coalesce(sum(days_played) FILTER (game_week < DATE '2025-12-29'), 0) / 4 AS days_before,
         coalesce(sum(days_played) FILTER (game_week >= DATE '2025-12-29'), 0) / 4 AS days_after,
         coalesce(sum(theo_win) FILTER (game_week < DATE '2025-12-29'), 0) / 4 AS theo_before,
         coalesce(sum(theo_win) FILTER (game_week >= DATE '2025-12-29'), 0) / 4 AS theo_after
  FROM weekly WHERE game_week BETWEEN DATE '2025-12-01' AND DATE '2026-01-19'
  GROUP BY ALL HAVING min(game_week) < DATE '2025-12-29'),
control AS (SELECT avg(days_after - days_before) AS days, avg(theo_after - theo_before) AS theo FROM users WHERE cluster IS NULL)
SELECT cluster, count(*) AS users, avg(days_before) AS days_before, avg(days_after) AS days_after,
       avg(theo_before) AS theo_before, avg(theo_after) AS theo_after,
       avg(days_after - days_before) - (SELECT days FROM control) AS days_lift,
       avg(theo_after - theo_before) - (SELECT theo FROM control) AS theo_lift
FROM users WHERE cluster IS NOT NULL GROUP BY cluster"""

REFERENCE_SQL: dict[str, str] = {
    "theo_restatement": THEO_RESTATEMENT,
    "player_retention_cohorts": PLAYER_RETENTION_COHORTS,
    "campaign_outcome_by_segment": CAMPAIGN_OUTCOME_BY_SEGMENT,
}
