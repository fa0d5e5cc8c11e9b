"""Table readers and sinks.

A *base directory* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Every read uses the
declared schema from :mod:`theolens.sources.schemas`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theolens.sources.schemas import SCHEMAS, WEEKLY_KPI_FEED

#: Quotes are doubled and outer spaces kept, so that text comes back as it was.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the source tables of one base directory."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a weekly KPI export of one or more CSV files, all columns as text.

    Columns are matched by each file's own header line, in any order and case.
    Values stay as written; an empty field is NULL and ``""`` is empty text.  A file
    whose header is not made of the eleven columns makes the read fail.
    """
    names = WEEKLY_KPI_FEED.names
    fields = F.array(*[F.col(f"_c{i}") for i in range(len(names))])
    lines = (spark.read.schema(", ".join(f"_c{i} STRING" for i in range(len(names))))
             # With no text standing for NULL, an empty field is NULL but a quoted one is empty text.
             .options(recursiveFileLookup=True, multiLine=True, nullValue="\0", **CSV_TEXT).csv(path)
             .select(F.col("_metadata.file_path").alias("file"), fields.alias("fields")))
    header = F.transform("fields", lambda x: F.lower(F.trim(x)))
    lines = lines.withColumn("header", F.when(F.array_sort(header) == F.lit(sorted(names)), header))
    # One row per file, so the headers stay far smaller than the export.
    headers = lines.where("header IS NOT NULL").groupBy("file").agg(F.first("header").alias("order"))
    rows = lines.where("header IS NULL").join(headers, "file", "left")
    order = F.coalesce("order", F.raise_error(F.concat(F.lit("no header line with all KPI columns in "), "file")))
    place = lambda name: F.array_position(order, name).cast("int")
    return rows.select(*[F.element_at("fields", place(n)).alias(n) for n in names])


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None,
              single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header line.

    ``order_by`` sorts the output with a range-partitioned global sort, so
    part files read in name order give the sorted rows.  ``single_file`` is
    for results whose size is bounded (a handful of segment rows).
    """
    out = df
    if single_file:
        out = out.coalesce(1)
    if order_by:
        out = out.orderBy(*order_by) if not single_file else out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(header=True, **CSV_TEXT).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and register it as a temporary view.

    Downstream stages read the view by name, the way a warehouse table is
    read; the data itself lives in the shared location ``path``.
    """
    df.write.mode("overwrite").parquet(path)
    published = df.sparkSession.read.parquet(path)
    published.createOrReplaceTempView(name)
    return published
