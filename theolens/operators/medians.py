"""Exact grouped medians without gathering a group into one task.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows would land in a
single task.  Here the median is found in two passes with bounded state:

1. a mergeable quantile sketch (``percentile_approx``) brackets the middle
   ranks of each group: its rank error is at most ``n / accuracy``, so the
   bracket ``[lo, hi]`` taken a few error widths either side of the middle
   always contains both middle values;
2. per group, values below ``lo`` and equal to ``lo`` or ``hi`` are only
   *counted*; values strictly inside the bracket - about
   ``2 * margin * n / accuracy`` of them, never the ties at the ends - are
   collected and sorted, and the middle order statistics are read off.

The median is the middle value, or the mean of the two middle values for an
even count.  The bracket table has one row per group and is broadcast, so
this suits groupings with a bounded number of groups (segments, clusters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_MARGIN = 5


def _pick(rank: Column, below: Column, eq_lo: Column, inside: Column, eq_hi: Column,
          lo: Column, hi: Column) -> Column:
    """The value of 0-based ``rank`` in the group's sorted order; fails if the bracket misses it."""
    c1 = below + eq_lo
    c2 = c1 + F.size(inside)
    missed = F.raise_error(F.lit("the quantile bracket misses the median: use a larger margin")).cast("double")
    return (F.when(rank < below, missed)
            .when(rank < c1, lo)
            .when(rank < c2, F.element_at(inside, (rank - c1 + 1).cast("int")))
            .when(rank < c2 + eq_hi, hi)
            .otherwise(missed))


def grouped_medians(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                          extra_aggs: Sequence[Column] = (), accuracy: int = DEFAULT_ACCURACY,
                          margin: int = DEFAULT_MARGIN) -> DataFrame:
    """Group columns, ``extra_aggs`` and ``median_<col>`` for each value column.

    NULL values are ignored; a group with no values has a NULL median.
    """
    eps = margin / accuracy
    q = [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)]
    first = df.groupBy(*group_cols).agg(
        *extra_aggs,
        *[F.count(v).alias(f"_n{i}") for i, v in enumerate(value_cols)],
        *[F.percentile_approx(v, q, accuracy).alias(f"_b{i}") for i, v in enumerate(value_cols)],
    )
    brackets = first.select(*group_cols, *[F.col(f"_b{i}") for i in range(len(value_cols))])
    joined = df.join(F.broadcast(brackets), list(group_cols), "inner")

    second_aggs = []
    for i, v in enumerate(value_cols):
        x, lo, hi = F.col(v), F.col(f"_b{i}")[0], F.col(f"_b{i}")[1]
        second_aggs += [
            F.count(F.when(x < lo, 1)).alias(f"_below{i}"),
            F.count(F.when(x == lo, 1)).alias(f"_eqlo{i}"),
            F.count(F.when((x == hi) & (hi > lo), 1)).alias(f"_eqhi{i}"),
            F.sort_array(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"_in{i}"),
            F.first(F.col(f"_b{i}")).alias(f"_b{i}"),
        ]
    second = joined.groupBy(*group_cols).agg(*second_aggs)
    out = first.drop(*[f"_b{i}" for i in range(len(value_cols))]).join(second, list(group_cols), "left")

    medians = []
    for i, v in enumerate(value_cols):
        n = F.col(f"_n{i}")
        args = (F.col(f"_below{i}"), F.col(f"_eqlo{i}"), F.col(f"_in{i}"), F.col(f"_eqhi{i}"),
                F.col(f"_b{i}")[0], F.col(f"_b{i}")[1])
        low = _pick(F.floor((n - 1) / 2), *args)
        high = _pick(F.floor(n / 2), *args)
        medians.append(F.when(n > 0, (low + high) / 2).alias(f"median_{v}"))
    keep = [c for c in first.columns if not c.startswith("_")]
    return out.select(*keep, *medians)
