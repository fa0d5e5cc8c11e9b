"""Scalar column expressions used across the operators."""

from theolens.functions.columns import (
    compact_id, house_edge, is_missing_token, log_scale, ntz, offer_amount, parse_grouped_number,
    parse_number, ratio_or_null, ratio_or_zero, week_start,
)

__all__ = [
    "compact_id", "house_edge", "is_missing_token", "log_scale", "ntz", "offer_amount",
    "parse_grouped_number", "parse_number", "ratio_or_null", "ratio_or_zero", "week_start",
]
