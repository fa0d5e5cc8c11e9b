"""Command line: run the whole campaign job.

    python -m theolens --base-dir /data/crm --out-dir /shared/runs/2026-01 \\
        [--provider QBDGAMING] [--sites LMUKE,LMEUR] [--report-start 2025-12-01] \\
        [--history-start 2025-01-01] [--redemption-rate 0.30] [--cash-conversion 0.55] \\
        [--master local[8]]

Prints the projected campaign row; every stage's table is written under
``--out-dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
from decimal import Decimal

from theolens.config import DEFAULT
from theolens.plans.pipeline import run_campaign
from theolens.session import build_session


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="theolens", description="Segment players and project a campaign.")
    ap.add_argument("--base-dir", required=True, help="folder holding the source tables as <table>.parquet")
    ap.add_argument("--out-dir", required=True, help="shared folder for the run's tables")
    ap.add_argument("--master", default=None)
    ap.add_argument("--provider", default=DEFAULT.provider)
    ap.add_argument("--sites", default=",".join(DEFAULT.sites))
    ap.add_argument("--history-start", type=_date, default=DEFAULT.history_start)
    ap.add_argument("--report-start", type=_date, default=DEFAULT.report_start)
    ap.add_argument("--min-avg-theo", type=float, default=DEFAULT.min_avg_theo)
    ap.add_argument("--max-k", type=int, default=DEFAULT.max_k)
    ap.add_argument("--redemption-rate", type=Decimal, default=DEFAULT.redemption_rate)
    ap.add_argument("--cash-conversion", type=Decimal, default=DEFAULT.cash_conversion)
    ap.add_argument("--lift-days", type=int, default=DEFAULT.lift_days)
    ap.add_argument("--cohort-label", default=DEFAULT.cohort_label)
    a = ap.parse_args(argv)
    cfg = DEFAULT.with_(
        provider=a.provider, sites=tuple(s for s in a.sites.split(",") if s),
        history_start=a.history_start, report_start=a.report_start, min_avg_theo=a.min_avg_theo,
        max_k=a.max_k, redemption_rate=a.redemption_rate, cash_conversion=a.cash_conversion,
        lift_days=a.lift_days, cohort_label=a.cohort_label)
    spark = build_session("theolens-campaign", master=a.master)
    run = run_campaign(spark, a.base_dir, a.out_dir, cfg)
    run.report.show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
