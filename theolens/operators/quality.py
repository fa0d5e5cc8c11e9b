"""Data-quality counts for daily play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_ISSUES = ("exact_repeat", "redelivered", "late", "null_user", "null_nickname",
               "null_category", "null_provider")


def play_quality_report(play: DataFrame) -> DataFrame:
    """Counts and shares of repeats, re-deliveries, late loads and missing attributes.

    Play is hash-partitioned once on (account, day, game); both groupings
    below - by every column, then by every column except ``loaded_at`` -
    contain those keys, so neither needs another exchange.  The hash key is
    fine-grained, so the hot game code does not concentrate in one task.
    """
    content = [c for c in play.columns if c != "loaded_at"]
    per_row = (play.repartition("gp_id", "aggregated_at", "game_type")
               .groupBy(*content, "loaded_at").agg(F.count(F.lit(1)).alias("_n")))
    late = F.datediff(F.col("loaded_at").cast("date"), F.col("aggregated_at")) > 1
    per_content = per_row.groupBy(*content).agg(
        F.sum("_n").alias("_total"),
        F.sum(F.col("_n") - 1).alias("exact_repeat"),
        F.min_by("_n", "loaded_at").alias("_first_load"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late"),
    )
    weighted = {
        "null_user": F.col("ggpass_id").isNull(),
        "null_nickname": F.col("nickname").isNull(),
        "null_category": F.col("category_id").isNull(),
        "null_provider": F.col("general_game_type").isNull(),
    }
    totals = per_content.agg(
        F.sum("_total").alias("_all"),
        F.sum("exact_repeat").alias("exact_repeat"),
        F.sum(F.col("_total") - F.col("_first_load")).alias("redelivered"),
        F.sum("late").alias("late"),
        *[F.sum(F.when(cond, F.col("_total")).otherwise(0)).alias(name) for name, cond in weighted.items()],
    )
    stack_args = ", ".join(f"'{i}', coalesce(CAST({i} AS BIGINT), 0L)" for i in PLAY_ISSUES)
    return (totals.selectExpr("_all", f"stack({len(PLAY_ISSUES)}, {stack_args}) AS (issue, rows)")
            .select("issue", "rows", F.try_divide(F.col("rows").cast("double"), F.col("_all")).alias("share")))
