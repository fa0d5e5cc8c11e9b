"""Reference SQL (DuckDB dialect) for the export-typing and feature jobs.

The k-medians fits iterate on the Spark driver and have no single SQL
statement; their tests compare against a brute-force model instead.  The
statements here cover the deterministic steps: typing, per-user features,
the seeded start, a fixed-centre assignment and one update step.
"""

from __future__ import annotations

MISSING = "('', 'na', 'n/a', 'null', 'nan')"

KPI_FEED_CLEAN = f"""
WITH t AS (
  SELECT TRY_CAST(game_week AS DATE) AS game_week, ggpass_id, cid, nickname, brand_id, site_id,
         top_category,
         TRY_CAST(replace(bet, ',', '') AS DOUBLE) AS bet,
         TRY_CAST(replace(ggr, ',', '') AS DOUBLE) AS ggr,
         CASE WHEN theo_win IS NULL OR lower(trim(theo_win)) IN {MISSING} THEN 0.0
              ELSE CAST(replace(theo_win, ',', '') AS DOUBLE) END AS theo_win,
         CASE WHEN TRY_CAST(days_played AS DOUBLE) IS NULL OR isnan(TRY_CAST(days_played AS DOUBLE))
              THEN 0.0 ELSE TRY_CAST(days_played AS DOUBLE) END AS days_played
  FROM weekly_kpi_feed)
SELECT *, CASE WHEN days_played = 0 THEN 0.0 ELSE theo_win / days_played END AS adt FROM t"""

KPI_FEED_VALIDATION = f"""
WITH f AS (
  SELECT *,
    theo_win IS NULL OR lower(trim(theo_win)) IN {MISSING} AS miss,
    TRY_CAST(replace(theo_win, ',', '') AS DOUBLE) AS theo_num,
    CASE WHEN isnan(TRY_CAST(days_played AS DOUBLE)) THEN NULL ELSE TRY_CAST(days_played AS DOUBLE) END AS d,
    TRY_CAST(game_week AS DATE) AS w
  FROM weekly_kpi_feed),
c AS (
  SELECT count(*) FILTER (WHERE miss) AS theo_missing,
         count(*) FILTER (WHERE theo_win LIKE '%,%') AS theo_grouped,
         count(*) FILTER (WHERE NOT miss AND theo_num IS NULL) AS theo_unreadable,
         count(*) FILTER (WHERE d IS NULL) AS days_unreadable,
         count(*) FILTER (WHERE d IS NOT NULL AND d <> floor(d)) AS days_fractional,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(game_week, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                                             AND w IS NOT NULL AND isodow(w) = 1, false)) AS week_invalid
  FROM f),
r AS (SELECT sum(n - 1) AS repeated_row FROM (
  SELECT count(*) AS n FROM weekly_kpi_feed
  GROUP BY game_week, ggpass_id, cid, nickname, brand_id, site_id, top_category, bet, ggr, theo_win, days_played))
SELECT 'theo_missing' AS issue, theo_missing AS rows FROM c
UNION ALL SELECT 'theo_grouped', theo_grouped FROM c
UNION ALL SELECT 'theo_unreadable', theo_unreadable FROM c
UNION ALL SELECT 'days_unreadable', days_unreadable FROM c
UNION ALL SELECT 'days_fractional', days_fractional FROM c
UNION ALL SELECT 'week_invalid', week_invalid FROM c
UNION ALL SELECT 'repeated_row', CAST(coalesce(repeated_row, 0) AS BIGINT) FROM r"""

USER_AVERAGES = f"""
SELECT ggpass_id, avg(theo_win) AS avg_weekly_theo_win, avg(days_played) AS avg_weekly_days_played,
       avg(adt) AS avg_weekly_adt
FROM ({KPI_FEED_CLEAN}) WHERE ggpass_id IS NOT NULL GROUP BY ggpass_id"""

USER_TOTALS = f"""
SELECT ggpass_id, sum(theo_win) AS overall_theo_win, sum(days_played) AS overall_days_played,
       CASE WHEN sum(days_played) = 0 THEN 0.0 ELSE sum(theo_win) / sum(days_played) END AS overall_adt
FROM ({KPI_FEED_CLEAN}) WHERE ggpass_id IS NOT NULL GROUP BY ggpass_id"""


def _first(col: str) -> str:
    return (f"first({col} ORDER BY game_week ASC NULLS LAST, {col}) "
            f"FILTER (WHERE {col} IS NOT NULL) AS {col}")


USER_FIRST_ATTRIBUTES = f"""
SELECT ggpass_id, {', '.join(_first(c) for c in ('brand_id', 'site_id', 'nickname', 'cid', 'top_category'))}
FROM ({KPI_FEED_CLEAN}) WHERE ggpass_id IS NOT NULL GROUP BY ggpass_id"""

CLUSTER_FEATURES = f"""
SELECT ggpass_id, log10(avg_weekly_theo_win + 1) AS log_theo, avg_weekly_days_played AS days
FROM ({USER_AVERAGES}) WHERE avg_weekly_theo_win >= 10"""

KMEDIANS_INIT = f"""
SELECT CAST(row_number() OVER (ORDER BY md5('100:' || ggpass_id), ggpass_id) - 1 AS INTEGER) AS centre,
       ggpass_id, log_theo, days
FROM ({CLUSTER_FEATURES})
ORDER BY md5('100:' || ggpass_id), ggpass_id LIMIT 4"""

_ASSIGNED_POINTS = f"""
WITH d AS (
  SELECT ggpass_id, log_theo, days,
         abs(log_theo - 1.2) + abs(days - 1.0) AS d0, abs(log_theo - 2.0) + abs(days - 2.0) AS d1,
         abs(log_theo - 2.5) + abs(days - 3.5) AS d2, abs(log_theo - 3.0) + abs(days - 5.0) AS d3
  FROM ({CLUSTER_FEATURES}))
SELECT ggpass_id,
       CAST(CASE WHEN d0 <= least(d1, d2, d3) THEN 0 WHEN d1 <= least(d2, d3) THEN 1
                 WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS cluster,
       least(d0, d1, d2, d3) AS distance, log_theo, days
FROM d"""

KMEDIANS_ASSIGN_FIXED_CENTRES = f"SELECT ggpass_id, cluster, distance FROM ({_ASSIGNED_POINTS})"

KMEDIANS_ONE_STEP = f"""
WITH a AS ({_ASSIGNED_POINTS}),
c(centre, x, y) AS (VALUES (0, 1.2, 1.0), (1, 2.0, 2.0), (2, 2.5, 3.5), (3, 3.0, 5.0))
SELECT c.centre, count(a.ggpass_id) AS members, coalesce(sum(a.distance), 0.0) AS cost,
       coalesce(median(a.log_theo), c.x) AS new_log_theo, coalesce(median(a.days), c.y) AS new_days
FROM c LEFT JOIN a ON a.cluster = c.centre
GROUP BY c.centre, c.x, c.y"""

REFERENCE_SQL: dict[str, str] = {
    "kpi_feed_clean": KPI_FEED_CLEAN,
    "kpi_feed_validation": KPI_FEED_VALIDATION,
    "user_averages": USER_AVERAGES,
    "user_totals": USER_TOTALS,
    "user_first_attributes": USER_FIRST_ATTRIBUTES,
    "cluster_features": CLUSTER_FEATURES,
    "kmedians_init": KMEDIANS_INIT,
    "kmedians_assign_fixed_centres": KMEDIANS_ASSIGN_FIXED_CENTRES,
    "kmedians_one_step": KMEDIANS_ONE_STEP,
}
