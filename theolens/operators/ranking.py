"""Positions of rows in sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from theolens.operators.lookups import broadcast_if_small, stored


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) among the ``of`` rows of their group.

    The table is sorted across all tasks, so a group may be larger than any of
    them: what the parts before hold of a group is added up per part.  NULLs
    come first, and form a group of their own.
    """
    # The high bits of these ids number the sorted part, the low 33 bits the row in it.
    placed = stored(rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_row", 33)
    held = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_held"))
    whole = Window.partitionBy("_group")
    before = F.sum("_held").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_held")
    starts = held.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_held").over(whole).alias("of"))
    return (placed.withColumn("_in", part)
            .join(broadcast_if_small(starts, 1_000_000), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_in") == F.col("_part")))
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "of"))
