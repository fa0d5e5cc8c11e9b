"""Reference SQL (DuckDB dialect) for the snapshot and audience jobs.

Each statement reads the source tables registered as views under their own
names and states the job's result independently of the Spark plan: it joins
snapshots on (key, brand) directly, where the Spark job joins on the key and
tests the brand afterwards.  The test suite compares the two.
"""

from __future__ import annotations

import datetime as dt


def _as_of(as_of: dt.datetime | None) -> str:
    return "" if as_of is None else f"AND updated_at <= TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S.%f}'"


def latest_consent_sql(as_of: dt.datetime | None = None) -> str:
    return f"""
SELECT player_id, product_type, channel_type, brand_id, is_marketing_consent, updated_at
FROM marketing_consent
WHERE channel_type = 'Email' AND product_type = 'Casino' {_as_of(as_of)}
QUALIFY row_number() OVER (PARTITION BY player_id, product_type, channel_type
    ORDER BY updated_at DESC NULLS LAST, is_marketing_consent ASC NULLS FIRST, brand_id) = 1"""


def latest_game_limit_sql(as_of: dt.datetime | None = None, per_brand: bool = False) -> str:
    part = "gp_id, brand_id" if per_brand else "gp_id"
    return f"""
SELECT gp_id, brand_id, casino, slot, livedealer, updated_at
FROM game_limit_history
WHERE true {_as_of(as_of)}
QUALIFY row_number() OVER (PARTITION BY {part}
    ORDER BY updated_at DESC NULLS LAST,
             coalesce(casino, false)::INT + coalesce(slot, false)::INT + coalesce(livedealer, false)::INT DESC,
             brand_id, casino DESC NULLS LAST, slot DESC NULLS LAST, livedealer DESC NULLS LAST) = 1"""


def latest_account_sql(as_of: dt.datetime | None = None, per_brand: bool = False) -> str:
    part = "gp_id, brand_id" if per_brand else "gp_id"
    return f"""
SELECT gp_id, brand_id, is_self_excluded, is_promotion_enabled, updated_at
FROM account_history
WHERE true {_as_of(as_of)}
QUALIFY row_number() OVER (PARTITION BY {part}
    ORDER BY updated_at DESC NULLS LAST, is_self_excluded DESC NULLS LAST,
             is_promotion_enabled ASC NULLS LAST, brand_id) = 1"""


def latest_account_status_sql(as_of: dt.datetime | None = None) -> str:
    return f"""
SELECT gp_id, brand_id, status, updated_at
FROM account_status_history
WHERE true {_as_of(as_of)}
QUALIFY row_number() OVER (PARTITION BY gp_id
    ORDER BY updated_at DESC NULLS LAST, (status IS NOT DISTINCT FROM 'ACTIVE'),
             brand_id, status ASC NULLS FIRST) = 1"""


def latest_wallet_sql(as_of: dt.datetime | None = None) -> str:
    return f"""
SELECT account_id, brand_id, is_active, currency, updated_at
FROM wallet_history
WHERE true {_as_of(as_of)}
QUALIFY row_number() OVER (PARTITION BY account_id
    ORDER BY updated_at DESC NULLS LAST, is_active ASC NULLS FIRST, brand_id, currency) = 1"""


LATEST_GAME_RTP = """
SELECT game_code, game_rtp, updated_at
FROM game_rtp_daily
QUALIFY row_number() OVER (PARTITION BY game_code
    ORDER BY updated_at DESC NULLS LAST, game_rtp DESC NULLS LAST) = 1"""


def _listed(key: str, column: str, snapshot: str, condition: str) -> str:
    """Whether a registration's key and brand are among a snapshot's rows that meet a condition."""
    return f"coalesce(({key}, brand_id) IN (SELECT ({column}, brand_id) FROM ({snapshot}) WHERE {condition}), false)"


def gate_audit_sql(as_of: dt.datetime | None = None) -> str:
    return f"""
WITH g AS (
  SELECT id, gp_id, brand_id,
         {_listed("id", "player_id", latest_consent_sql(as_of), "is_marketing_consent")} AS consent_ok,
         NOT {_listed("gp_id", "gp_id", latest_game_limit_sql(as_of), "casino OR slot OR livedealer")} AS limits_ok,
         NOT {_listed("gp_id", "gp_id", latest_account_sql(as_of), "is_self_excluded")} AS exclusion_ok,
         NOT {_listed("gp_id", "gp_id", latest_account_sql(as_of), "NOT is_promotion_enabled")} AS promotion_ok,
         {_listed("gp_id", "gp_id", latest_account_status_sql(as_of), "status = 'ACTIVE'")} AS status_ok,
         {_listed("account_id", "account_id", latest_wallet_sql(as_of), "is_active")} AS wallet_ok
  FROM player_link)
SELECT *, consent_ok AND limits_ok AND exclusion_ok AND promotion_ok AND status_ok AND wallet_ok AS passes
FROM g"""


def eligible_audience_sql(as_of: dt.datetime | None = None) -> str:
    return f"SELECT DISTINCT gp_id FROM ({gate_audit_sql(as_of)}) WHERE passes"


BLOCKED_BRANDS = f"""
SELECT gp_id, brand_id FROM ({latest_game_limit_sql(per_brand=True)})
WHERE coalesce(casino, false) OR coalesce(slot, false) OR coalesce(livedealer, false)
UNION
SELECT gp_id, brand_id FROM ({latest_account_sql(per_brand=True)})
WHERE coalesce(is_self_excluded, false) OR NOT coalesce(is_promotion_enabled, true)"""

ELIGIBLE_AUDIENCE_STRICT = f"""
WITH g AS ({gate_audit_sql()}),
lb AS ({latest_game_limit_sql(per_brand=True)}),
ab AS ({latest_account_sql(per_brand=True)}),
blocked AS ({BLOCKED_BRANDS})
SELECT DISTINCT g.gp_id
FROM g
LEFT JOIN lb ON lb.gp_id = g.gp_id AND lb.brand_id = g.brand_id
LEFT JOIN ab ON ab.gp_id = g.gp_id AND ab.brand_id = g.brand_id
WHERE g.consent_ok AND g.status_ok AND g.wallet_ok
  AND NOT coalesce(lb.casino, false) AND NOT coalesce(lb.slot, false) AND NOT coalesce(lb.livedealer, false)
  AND NOT coalesce(ab.is_self_excluded, false) AND coalesce(ab.is_promotion_enabled, true)
  AND g.gp_id NOT IN (SELECT gp_id FROM blocked)"""

EXCLUSION_LEAK_ACCOUNTS = f"""
WITH leak AS (SELECT gp_id FROM ({eligible_audience_sql()})
              EXCEPT SELECT gp_id FROM ({ELIGIBLE_AUDIENCE_STRICT})),
blocked AS ({BLOCKED_BRANDS})
SELECT leak.gp_id, list(DISTINCT b.brand_id ORDER BY b.brand_id) AS blocked_brands
FROM leak JOIN blocked b ON b.gp_id = leak.gp_id
GROUP BY leak.gp_id"""

ELIGIBLE_AUDIENCE_BY_BRAND = f"""
SELECT brand_id, count(*) AS registrations, count(*) FILTER (WHERE passes) AS passing,
       count(*) FILTER (WHERE NOT consent_ok) AS failing_consent,
       count(*) FILTER (WHERE NOT limits_ok) AS failing_limits,
       count(*) FILTER (WHERE NOT exclusion_ok) AS failing_exclusion,
       count(*) FILTER (WHERE NOT promotion_ok) AS failing_promotion,
       count(*) FILTER (WHERE NOT status_ok) AS failing_status,
       count(*) FILTER (WHERE NOT wallet_ok) AS failing_wallet
FROM ({gate_audit_sql()}) GROUP BY brand_id"""

AUDIENCE_CHANGES = f"""
WITH b AS ({eligible_audience_sql(dt.datetime(2025, 11, 1))}),
a AS ({eligible_audience_sql(dt.datetime(2025, 12, 1))})
SELECT gp_id, 'joined' AS change FROM (SELECT gp_id FROM a EXCEPT SELECT gp_id FROM b)
UNION ALL
SELECT gp_id, 'left' AS change FROM (SELECT gp_id FROM b EXCEPT SELECT gp_id FROM a)"""


def _ties(source: str, keys: tuple[str, ...]) -> str:
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""
SELECT '{source}' AS source, key_text, updated_at, count(*) AS tied_rows
FROM (SELECT {key_text} AS key_text, updated_at
      FROM (SELECT DISTINCT * FROM {source} WHERE updated_at IS NOT NULL)
      QUALIFY updated_at = max(updated_at) OVER (PARTITION BY {', '.join(keys)}))
GROUP BY key_text, updated_at HAVING count(*) >= 2"""


SNAPSHOT_TIE_AUDIT = "\nUNION ALL\n".join(_ties(src, keys) for src, keys in (
    ("marketing_consent", ("player_id", "product_type", "channel_type")),
    ("game_limit_history", ("gp_id",)),
    ("account_history", ("gp_id",)),
    ("account_status_history", ("gp_id",)),
    ("wallet_history", ("account_id",)),
    ("game_rtp_daily", ("game_code",)),
))

REFERENCE_SQL: dict[str, str] = {
    "latest_consent": latest_consent_sql(),
    "latest_game_limit": latest_game_limit_sql(),
    "latest_account": latest_account_sql(),
    "latest_account_status": latest_account_status_sql(),
    "latest_wallet": latest_wallet_sql(),
    "latest_game_rtp": LATEST_GAME_RTP,
    "snapshot_tie_audit": SNAPSHOT_TIE_AUDIT,
    "audience_gate_audit": gate_audit_sql(),
    "eligible_audience": eligible_audience_sql(),
    "eligible_audience_as_of": eligible_audience_sql(dt.datetime(2025, 12, 1)),
    "eligible_audience_strict": ELIGIBLE_AUDIENCE_STRICT,
    "exclusion_leak_accounts": EXCLUSION_LEAK_ACCOUNTS,
    "eligible_audience_by_brand": ELIGIBLE_AUDIENCE_BY_BRAND,
    "audience_changes": AUDIENCE_CHANGES,
}
