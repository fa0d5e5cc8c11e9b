"""Job parameters.

Every constant of the campaign job lives here so a run can be reconfigured
without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

# Sites whose play counts for the campaign; compared as exact, case-sensitive text.
DEFAULT_SITES = (
    "LMUKE", "LMEUR", "Orbit8", "KSTPOK", "KSTJP", "NPKUA",
    "NPKCOM", "NPKUK", "VNTEU", "VNTFI", "BRVHU", "BRVPL",
)


@dataclass(frozen=True)
class CampaignConfig:
    """Parameters of the audience, KPI, segmentation and projection stages."""

    # Consent scope and account gates.
    channel: str = "Email"
    product: str = "Casino"
    active_status: str = "ACTIVE"

    # Play windows: profile, nickname and category history, and the report period.
    history_start: dt.date = dt.date(2025, 1, 1)
    report_start: dt.date = dt.date(2025, 12, 1)
    sites: tuple[str, ...] = DEFAULT_SITES
    provider: str = "QBDGAMING"
    default_rtp: Decimal = Decimal("0.96")

    # Segmentation.
    min_avg_theo: float = 10.0
    max_k: int = 15
    max_iter: int = 100
    seed: int = 100
    atol: float = 1e-8
    rtol: float = 1e-5

    # Offer rule: ceil(mean * rate / step) * step.
    offer_rate: Decimal = Decimal("0.10")
    offer_step: int = 10

    # Campaign projection.
    cohort_label: str = "Active Players (QBD_ACTIVE)"
    redemption_rate: Decimal = Decimal("0.30")
    cash_conversion: Decimal = Decimal("0.55")
    lift_days: int = 1

    # Audit instants and period split.
    as_of: dt.datetime = dt.datetime(2025, 12, 1)
    changes_before: dt.datetime = dt.datetime(2025, 11, 1)
    changes_after: dt.datetime = dt.datetime(2025, 12, 1)
    period_split: dt.date = dt.date(2025, 9, 1)

    # Sensitivity grid for the campaign projection.
    grid_redemption: tuple[Decimal, ...] = field(
        default=(Decimal("0.10"), Decimal("0.20"), Decimal("0.30"), Decimal("0.40"), Decimal("0.50")))
    grid_conversion: tuple[Decimal, ...] = field(
        default=(Decimal("0.45"), Decimal("0.55"), Decimal("0.65")))
    grid_lift_days: tuple[int, ...] = (1, 2)

    # Fixed centres (log_theo, days) used to review assignments and one update step.
    review_centres: tuple[tuple[float, float], ...] = ((1.2, 1.0), (2.0, 2.0), (2.5, 3.5), (3.0, 5.0))
    review_k: int = 4

    # Row-count ceiling under which a lookup table may be broadcast.
    broadcast_max_rows: int = 2_000_000

    def with_(self, **changes) -> "CampaignConfig":
        return replace(self, **changes)


DEFAULT = CampaignConfig()
