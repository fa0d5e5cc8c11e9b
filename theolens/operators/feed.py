"""Typing and validation of the weekly KPI export, which arrives as text.

Number repairs follow the export's known faults: thousands separators in
theo, stake and GGR; placeholder tokens for missing theo; junk and
fractional values in the day count.  A theo value that is neither missing
nor a number fails the job, because silently zeroing revenue would skew
every segment built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.functions import (
    is_missing_token, parse_grouped_number, parse_number, ratio_or_zero,
)

FEED_COLUMNS = ("game_week", "ggpass_id", "cid", "nickname", "brand_id", "site_id",
                "top_category", "bet", "ggr", "theo_win", "days_played", "adt")


def _theo_parsed() -> F.Column:
    return parse_grouped_number("theo_win")


def _theo_missing() -> F.Column:
    return is_missing_token("theo_win")


def _days_parsed() -> F.Column:
    return parse_number("days_played")


def clean_feed(feed: DataFrame) -> DataFrame:
    """Typed feed rows, one per input row (repeats kept), with ``adt`` = theo per day.

    theo: commas removed; missing tokens become 0; anything else unreadable
    raises.  days: read as written (commas not removed); unreadable becomes
    0.  bet and ggr: commas removed; unreadable becomes NULL.
    """
    theo = (F.when(_theo_missing(), F.lit(0.0))
            .when(_theo_parsed().isNull(),
                  F.raise_error(F.concat(F.lit("unreadable theo_win in weekly KPI export: "),
                                         F.col("theo_win"))))
            .otherwise(_theo_parsed()))
    days = F.coalesce(_days_parsed(), F.lit(0.0))
    typed = feed.select(
        F.col("game_week").try_cast("date").alias("game_week"),
        "ggpass_id", "cid", "nickname", "brand_id", "site_id", "top_category",
        parse_grouped_number("bet").alias("bet"),
        parse_grouped_number("ggr").alias("ggr"),
        theo.cast("double").alias("theo_win"),
        days.alias("days_played"),
    )
    return typed.withColumn("adt", ratio_or_zero("theo_win", "days_played"))


def typed_weekly_rows(weekly: DataFrame) -> DataFrame:
    """Weekly KPI rows already typed by the extraction, in the cleaned-feed shape."""
    return weekly.select(
        "game_week", "ggpass_id", "cid", "nickname", "brand_id", "site_id", "top_category",
        F.col("bet").cast("double").alias("bet"), F.col("ggr").cast("double").alias("ggr"),
        F.col("theo_win").cast("double").alias("theo_win"),
        F.col("days_played").cast("double").alias("days_played"),
    ).withColumn("adt", ratio_or_zero("theo_win", "days_played"))


ISSUES = ("theo_missing", "theo_grouped", "theo_unreadable", "days_unreadable",
          "days_fractional", "week_invalid", "repeated_row")


def issue_flags(feed: DataFrame) -> DataFrame:
    """The feed with one boolean column per data-quality issue (``repeated_row`` aside)."""
    week = F.col("game_week")
    week_date = week.try_cast("date")
    week_ok = (week.rlike(r"^\d{4}-\d{2}-\d{2}$") & week_date.isNotNull()
               & (F.dayofweek(week_date) == 2))
    days = _days_parsed()
    return feed.select(
        "*",
        _theo_missing().alias("theo_missing"),
        F.coalesce(F.col("theo_win").contains(","), F.lit(False)).alias("theo_grouped"),
        (~_theo_missing() & _theo_parsed().isNull()).alias("theo_unreadable"),
        days.isNull().alias("days_unreadable"),
        F.coalesce(days != F.floor(days), F.lit(False)).alias("days_fractional"),
        (~F.coalesce(week_ok, F.lit(False))).alias("week_invalid"),
    )


def feed_issue_counts(feed: DataFrame) -> DataFrame:
    """Rows showing each issue; always all seven issues.

    Identical rows are grouped first (one shuffle with map-side combine),
    which yields both the repeat count and the per-issue counts weighted by
    multiplicity; a final one-row aggregate is unpivoted with ``stack``.
    """
    cols = list(feed.columns)
    flagged = issue_flags(feed)
    per_row = flagged.groupBy(*cols, *ISSUES[:-1]).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_row.agg(
        *[F.sum(F.when(F.col(i), F.col("_n")).otherwise(0)).alias(i) for i in ISSUES[:-1]],
        F.sum(F.col("_n") - 1).alias("repeated_row"),
    )
    stack_args = ", ".join(f"'{i}', coalesce(CAST({i} AS BIGINT), 0L)" for i in ISSUES)
    return totals.selectExpr(f"stack({len(ISSUES)}, {stack_args}) AS (issue, rows)")


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Rows whose theo is unreadable or whose week is not a Monday date."""
    cols = list(feed.columns)
    return issue_flags(feed).where(F.col("theo_unreadable") | F.col("week_invalid")).select(*cols)
