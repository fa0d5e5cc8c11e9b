"""Size-checked broadcast of lookup tables.

A lookup is broadcast only after counting it against a row ceiling, so a
table that grows with the business (rather than with the game catalogue or
the number of segments) falls back to a shuffle join instead of exhausting
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which ends its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, written once, and marked for broadcast when it has at most ``max_rows`` rows."""
    lookup = stored(df, "lookup")
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
