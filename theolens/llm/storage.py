"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.session import work_dir

#: Folders written by this process, in order.
_written: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back, which ends its lineage.

    A lost executor then costs a re-read, not a recomputation.  The declared
    schema is used for reading, so an empty table is fine.
    """
    path = work_dir(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(df: DataFrame, name: str, since: int) -> DataFrame:
    """``df`` saved, and then everything removed that was saved after the first ``since`` tables.

    For the end of a stage whose result is all that is still needed.
    """
    result = saved(df, name)
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in _written[since:-1]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    del _written[since:-1]
    return result


def tables_saved() -> int:
    """How many tables this process has saved and not removed."""
    return len(_written)


def light(table: DataFrame, most: int = 1_000_000, size: Column | None = None) -> DataFrame:
    """A stored table, to be sent to every executor if it has at most ``most`` rows.

    The large side of a join then stays where it is; otherwise both sides are
    shuffled.  ``size`` counts a row as so many, for rows that hold collections.
    """
    total = table.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(table) if total <= most else table
