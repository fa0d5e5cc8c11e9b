"""Who may be contacted: consent, responsible-gaming and account gates.

For each registration (a ``player_link`` row) six gates are evaluated
against the current snapshots of the histories:

========== ===================================================== ==============
gate       passes when                                           missing row
========== ===================================================== ==============
consent    latest Email/Casino consent on the same brand is true fails
limits     no casino, slot or live-dealer limit is set           passes
exclusion  the account is not self-excluded                      passes
promotion  promotions are not disabled                           passes
status     status is exactly ``ACTIVE``                          fails
wallet     the wallet is active                                  fails
========== ===================================================== ==============

A snapshot counts only when its brand equals the registration's brand.
Because the limit and account snapshots are taken across brands, a block
recorded on another brand is not seen by the default gates; the *strict*
variant takes those snapshots per brand and removes any account blocked on
any brand.  :func:`exclusion_leaks` lists the accounts in the gap.

Snapshots join on their single key (player id, account, wallet account) and
the brand test is applied afterwards as an expression.  Since each snapshot
has one row per key this equals a join on (key, brand), but lets the
account-keyed joins share one hash partitioning of the registrations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.config import DEFAULT, CampaignConfig
from theolens.operators import snapshots as snap

GATES = ("consent_ok", "limits_ok", "exclusion_ok", "promotion_ok", "status_ok", "wallet_ok")


@dataclass(frozen=True)
class Histories:
    """The five change histories that decide contactability."""

    consent: DataFrame
    game_limit: DataFrame
    account: DataFrame
    account_status: DataFrame
    wallet: DataFrame

    def as_of(self, instant: dt.datetime) -> "Histories":
        """Histories as they were known at ``instant``."""
        return Histories(*(snap.restrict_as_of(df, instant) for df in
                           (self.consent, self.game_limit, self.account,
                            self.account_status, self.wallet)))


def _on_brand(snapshot_brand: str, value: str) -> Column:
    """The snapshot value when the snapshot sits on the registration's brand, else NULL."""
    return F.when(F.col(snapshot_brand) == F.col("brand_id"), F.col(value))


def gate_audit(player: DataFrame, h: Histories, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per registration with every gate as a non-NULL boolean."""
    consent = (snap.latest_consent(h.consent, cfg.channel, cfg.product)
               .select(F.col("player_id").alias("id"), F.col("brand_id").alias("c_brand"),
                       F.col("is_marketing_consent").alias("c_flag")))
    limits = (snap.latest_game_limit(h.game_limit)
              .select("gp_id", F.col("brand_id").alias("l_brand"),
                      F.col("casino").alias("l_casino"), F.col("slot").alias("l_slot"),
                      F.col("livedealer").alias("l_live")))
    accounts = (snap.latest_account(h.account)
                .select("gp_id", F.col("brand_id").alias("a_brand"),
                        F.col("is_self_excluded").alias("a_excluded"),
                        F.col("is_promotion_enabled").alias("a_promo")))
    status = (snap.latest_account_status(h.account_status, cfg.active_status)
              .select("gp_id", F.col("brand_id").alias("s_brand"), F.col("status").alias("s_status")))
    wallet = (snap.latest_wallet(h.wallet)
              .select("account_id", F.col("brand_id").alias("w_brand"),
                      F.col("is_active").alias("w_active")))

    p = player.select("id", "gp_id", "account_id", "brand_id")
    # The gp_id-keyed joins come last: they share one partitioning, which the
    # distinct account list of the audience then reuses without a shuffle.
    joined = (p.join(consent, "id", "left")
              .join(wallet, "account_id", "left")
              .join(limits, "gp_id", "left")
              .join(accounts, "gp_id", "left")
              .join(status, "gp_id", "left"))

    def not_true(c: Column) -> Column:
        return ~F.coalesce(c, F.lit(False))

    out = joined.select(
        "id", "gp_id", "brand_id",
        F.coalesce(_on_brand("c_brand", "c_flag"), F.lit(False)).alias("consent_ok"),
        (not_true(_on_brand("l_brand", "l_casino")) & not_true(_on_brand("l_brand", "l_slot"))
         & not_true(_on_brand("l_brand", "l_live"))).alias("limits_ok"),
        not_true(_on_brand("a_brand", "a_excluded")).alias("exclusion_ok"),
        F.coalesce(_on_brand("a_brand", "a_promo"), F.lit(True)).alias("promotion_ok"),
        F.coalesce(_on_brand("s_brand", "s_status") == F.lit(cfg.active_status), F.lit(False))
        .alias("status_ok"),
        F.coalesce(_on_brand("w_brand", "w_active"), F.lit(False)).alias("wallet_ok"),
    )
    passes = F.lit(True)
    for g in GATES:
        passes = passes & F.col(g)
    return out.withColumn("passes", passes)


def eligible_audience(player: DataFrame, h: Histories, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts with at least one registration passing every gate, each once."""
    return gate_audit(player, h, cfg).where("passes").select("gp_id").distinct()


def blocked_brands(h: Histories) -> DataFrame:
    """(gp_id, brand_id) pairs whose latest per-brand limit or account row blocks contact."""
    limits = (snap.latest_game_limit(h.game_limit, per_brand=True)
              .where(F.coalesce("casino", F.lit(False)) | F.coalesce("slot", F.lit(False))
                     | F.coalesce("livedealer", F.lit(False)))
              .select("gp_id", "brand_id"))
    accounts = (snap.latest_account(h.account, per_brand=True)
                .where(F.coalesce("is_self_excluded", F.lit(False))
                       | ~F.coalesce("is_promotion_enabled", F.lit(True)))
                .select("gp_id", "brand_id"))
    return limits.unionByName(accounts)


def eligible_audience_strict(player: DataFrame, h: Histories,
                             cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Eligible accounts with limits and exclusions enforced on every brand.

    Consent, status and wallet gates are unchanged; any account with a
    blocking per-brand limit or account snapshot on any brand is removed.
    A registration whose own brand blocks is removed by the same rule, so
    the per-brand gates need no separate join.
    """
    audit = gate_audit(player, h, cfg)
    open_rows = audit.where(F.col("consent_ok") & F.col("status_ok") & F.col("wallet_ok"))
    blocked = blocked_brands(h).select("gp_id")
    return open_rows.select("gp_id").distinct().join(blocked, "gp_id", "left_anti")


def exclusion_leaks(player: DataFrame, h: Histories, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts admitted by the default gates although a brand blocks them.

    These are exactly the default audience minus the strict one.
    ``blocked_brands`` lists, sorted, the brands whose latest per-brand
    snapshot blocks.  The list is bounded by the number of brands.
    """
    eligible = eligible_audience(player, h, cfg)
    blocks = (blocked_brands(h).groupBy("gp_id")
              .agg(F.sort_array(F.collect_set("brand_id")).alias("blocked_brands")))
    return eligible.join(blocks, "gp_id", "inner")


def audience_by_brand(audit: DataFrame) -> DataFrame:
    """Registrations, passing rows and failures per gate, per brand."""
    fails = [F.sum((~F.col(g)).cast("long")).alias("failing_" + g[:-3]) for g in GATES]
    return audit.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.sum(F.col("passes").cast("long")).alias("passing"),
        *fails,
    )


def audience_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts that joined (only in ``after``) or left (only in ``before``)."""
    both = before.select("gp_id", F.lit(False).alias("now")).unionByName(after.select("gp_id", F.lit(True).alias("now")))
    changed = both.groupBy("gp_id").agg(F.min("now").alias("now"), F.max("now").alias("ever")).where("now = ever")
    return changed.select("gp_id", F.when(F.col("now"), "joined").otherwise("left").alias("change"))
