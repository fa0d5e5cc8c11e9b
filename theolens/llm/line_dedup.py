"""Removes the boilerplate lines of each site.

A line is boilerplate where the share of the site's pages that contain it
exceeds a ratio.  The site's first page with the line keeps it, so text that a
site repeats on every page still appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.llm.storage import light, saved


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Per ``site``, a map from each boilerplate line's hash to the page that keeps it.

    ``pages`` has ``site``, ``id`` and ``text``.  A map holds at most the mean
    number of lines per page divided by ``max_ratio`` entries, whatever the
    size of the site.
    """
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))
    counts = (pages.select("site", "id", F.explode(keys).alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("pages"), F.min("id").alias("first"))
              .filter(F.col("pages") >= min_pages))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("total"))
    return (counts.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("pages") > max_ratio * F.col("total"))
            .groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "first"))).alias("known")))


def drop_boilerplate(docs: DataFrame, max_ratio: float = 0.01, min_pages: int = 5, id_col: str = "doc_id",
                     text_col: str = "text", site_col: str = "source",
                     length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` without boilerplate lines, and the number of lines taken from each.

    All rows and columns are returned; ``dropped_lines`` is added (or replaced),
    and ``length_col``, where present, follows the new text.  Lines are compared
    without outer spaces.  Blank lines are never boilerplate.  Menus and notices of
    one section are on few of a site's pages, but short sentences that recur by
    chance are on fewer: 1% tells them apart.  A line needs at least ``min_pages`` pages, so sites with few pages stay as they are.  A NULL
    site is a site of its own; a NULL text stays NULL.  Of pages that repeat an
    id, each keeps what that id keeps.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = saved(boilerplate(pages, max_ratio, min_pages).withColumnRenamed("site", "of"), "boilerplate")
    known = light(known, size=F.size("known"))
    rows = docs.select(F.struct("*").alias("page"))
    page = F.col("page")
    rows = rows.join(known, page[site_col].eqNullSafe(F.col("of")), "left")
    keeper = lambda line: F.try_element_at("known", _key(line))
    kept = F.filter(_lines(page[text_col]), lambda x: keeper(x).isNull() | keeper(x).eqNullSafe(page[id_col]))
    rows = rows.select("page", F.when(F.col("known").isNotNull(), kept).alias("kept"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines(page[text_col])) - F.size("kept"))
    rows = rows.select("page", "kept", dropped.alias("dropped"))
    changed = F.col("dropped") > 0
    new = {text_col: F.when(changed, F.array_join("kept", "\n")).otherwise(page[text_col])}
    if length_col in docs.columns:
        new[length_col] = F.when(changed, F.length(F.array_join("kept", "\n"))).otherwise(page[length_col])
    columns = [new.get(c, page[c]).alias(c) for c in docs.columns if c != "dropped_lines"]
    return rows.select(*columns, F.col("dropped").alias("dropped_lines"))
