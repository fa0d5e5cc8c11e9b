"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(key: str, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``: the fold that a document belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def first_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their key: the same ones on every run.

    Hashes are evenly spread, so those below a bound hold about twice as many rows
    as wanted; only these are sorted, however large the table.
    """
    place = F.xxhash64(key)
    likely = (place / 2.0**64 + 0.5) * rows.count() <= 2 * most + 20
    return rows.filter(likely).orderBy(place, key).limit(most)


def first_of_each(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """At most ``most`` rows of each group, chosen by a hash of their key, which no two rows share.

    Hashes are evenly spread, so those below a bound hold about twice as many rows
    as wanted; only these are sorted, however large the group.
    """
    totals = rows.groupBy(F.col(group).alias("of")).agg(F.count("*").alias("total"))
    place = F.xxhash64(key)
    likely = (place / 2.0**64 + 0.5) * F.col("total") <= 2 * most + 20
    order = Window.partitionBy(group).orderBy(place, key)
    return (rows.join(F.broadcast(totals), F.col(group) == F.col("of")).filter(likely)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(rows.columns))
