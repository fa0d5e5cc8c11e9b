"""Reference SQL (DuckDB dialect) for the play data-quality report."""

from __future__ import annotations

CONTENT = ("aggregated_at, gp_id, ggpass_id, nickname, brand_id, site_id, category_id, game_type, "
           "general_game_type, bet, ggr")

PLAY_QUALITY_REPORT = f"""
WITH t AS (SELECT count(*) AS n FROM casino_play),
rep AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM casino_play GROUP BY {CONTENT}, loaded_at)),
red AS (SELECT count(*) AS v FROM (
          SELECT loaded_at, min(loaded_at) OVER (PARTITION BY {CONTENT}) AS first_load FROM casino_play)
        WHERE loaded_at > first_load),
s AS (SELECT count(*) FILTER (WHERE CAST(loaded_at AS DATE) - aggregated_at > 1) AS late,
             count(*) FILTER (WHERE ggpass_id IS NULL) AS null_user,
             count(*) FILTER (WHERE nickname IS NULL) AS null_nickname,
             count(*) FILTER (WHERE category_id IS NULL) AS null_category,
             count(*) FILTER (WHERE general_game_type IS NULL) AS null_provider
      FROM casino_play),
u AS (
  SELECT 'exact_repeat' AS issue, CAST(coalesce(rep.v, 0) AS BIGINT) AS rows FROM rep
  UNION ALL SELECT 'redelivered', red.v FROM red
  UNION ALL SELECT 'late', late FROM s
  UNION ALL SELECT 'null_user', null_user FROM s
  UNION ALL SELECT 'null_nickname', null_nickname FROM s
  UNION ALL SELECT 'null_category', null_category FROM s
  UNION ALL SELECT 'null_provider', null_provider FROM s)
SELECT issue, rows, rows / t.n AS share FROM u, t"""

REFERENCE_SQL: dict[str, str] = {"play_quality_report": PLAY_QUALITY_REPORT}
