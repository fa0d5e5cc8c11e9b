"""Mixes sources to target weights by entropy balancing.

Every document gets the rate, between 0 and a maximum number of copies, that
changes the corpus least (in relative entropy) while each source reaches its
target number of words.  Such rates are an exponential function of document
size with one multiplier per source, found by Newton's method on the convex
dual.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theolens.llm.storage import saved

#: Documents whose rates are rounded together, in one window.
ROUNDED_TOGETHER = 2_000
#: Rates are whole millionths while they are summed, so that sums are exact.
PARTS = 1_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Per source its ``source_size`` and its ``target`` number of words.

    Sources in code-point order, NULL last, take ``weights`` in turn.  They share
    ``share`` times all words by weight; a source stops at ``max_copies`` times its
    own words and the others share the rest.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    total = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    most = F.col("source_size") * float(max_copies)
    # Sources fill up in the order of their room per weight.  If all before one are full, what is left is shared by
    # weight among the rest; the largest such level is the one at which no source is above its most.
    order = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (total.withColumn("level", (share * F.sum("source_size").over(everything) - before) / rest)
            .withColumn("target", F.least(most, F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "docs", "target"))


def _rate(max_copies: int):
    return F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def fit_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-6,
              max_steps: int = 60) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` that meets each source's target.

    Documents of equal size in a source share a rate, so the steps run over the
    counts of sizes.  All sources step at once; a step that leaves the interval
    known to hold the solution halves it instead.
    """
    cells = saved(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    least = cells.groupBy(F.col("source").alias("of")).agg(F.min("size").alias("least"))
    mean = F.col("source_size") / F.col("docs")
    low = F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size"))) * mean / F.col("least")
    high = math.log(max_copies) * mean / F.col("least")
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-9)
    state = targets.join(least, F.col("source").eqNullSafe(F.col("of"))).filter("target > 0").select(
        "of", "target", mean.alias("mean"), low.alias("low"), high.alias("high"),
        F.when(full, high).otherwise(0.0).alias("tilt"))
    state = saved(state, "tilts")
    for _ in range(max_steps):
        words = F.col("n") * F.col("size") * F.col("rate")
        moved = F.when(F.col("rate") < max_copies, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (cells.join(state, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", _rate(max_copies))
                .groupBy("of", "target", "mean", "low", "high", "tilt")
                .agg(F.sum(words).alias("words"), F.sum(moved).alias("slope")))
        off = F.log(F.col("words") / F.col("target"))
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.when(F.col("slope") > 0, F.col("tilt") - off * F.col("words") / F.nullif("slope", F.lit(0.0)))
        inside = (step > F.col("new_low")) & (step < F.col("new_high"))
        state = saved(sums.withColumns({"new_low": low, "new_high": high}).select(
            "of", "target", "mean", F.col("new_low").alias("low"), F.col("new_high").alias("high"),
            F.when(F.abs(off) <= tolerance, F.col("tilt")).when(inside, step)
            .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("tilt"), F.abs(off).alias("off")), "tilts")
        if not state.filter(F.col("off") > tolerance).head(1):
            break
    return targets.join(state.select("of", "mean", "tilt"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _round(sizes: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies per document, by carrying fractions on from larger to smaller documents.

    The words taken by a group then differ from its rates by less than one of
    its documents.
    """
    of = tilts.withColumnRenamed("source", "of")
    group = F.pmod(F.xxhash64("id"), F.ceil(F.col("docs") / ROUNDED_TOGETHER))
    carried = Window.partitionBy("source", "group").orderBy(F.desc("size"), F.xxhash64("id"), "id").rowsBetween(
        Window.unboundedPreceding, 0)
    start = F.pmod(F.xxhash64("source", "group"), F.lit(PARTS))
    return (sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("group", group)
            .withColumn("rate", F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), 0.0)
                        .otherwise(_rate(max_copies)))
            .withColumn("parts", F.round(F.col("rate") * PARTS).cast("long"))
            .withColumn("upto", F.sum("parts").over(carried) + start)
            .withColumn("copies", F.floor(F.col("upto") / PARTS) - F.floor((F.col("upto") - F.col("parts")) / PARTS))
            .select("id", "source", "size", "source_size", "target", "rate", "copies"))


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a source's candidates, the changes by one copy that bring it nearest its target."""
    left, changes = float(rows["left"].iloc[0]), []
    steps = [(x * s, i) for i, x, s in zip(rows["id"], rows["change"], rows["size"], strict=True)]
    while steps:
        best = min(steps, key=lambda step: abs(left - step[0]))
        if abs(left - best[0]) >= abs(left):
            break
        left -= best[0]
        changes.append((best[1], 1 if best[0] > 0 else -1))
        steps = [step for step in steps if step[1] != best[1]]
    return pd.DataFrame(changes, columns=["id", "change"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document with the number of ``copies`` that the mix takes.

    Also returned are the document's ``size`` in words (runs of characters other
    than ASCII white space; 0 for a NULL text), its ``source_size`` and ``target``, the
    fitted ``rate`` and the words ``taken``.  The same rows always give the same mix.

    A NULL source is a source of its own.  A text without words is taken once.
    Rows with equal ids are rounded each on their own.  After rounding, at most a
    few documents of each source change by one copy to meet its target.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, max_copies), "targets")
    mix = saved(_round(sizes, fit_tilts(sizes, targets, max_copies), max_copies), "rounded")

    left = mix.groupBy(F.col("source").alias("of")).agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("left"))
    # One document per source, direction and power of two of its size: few, however large the source.
    change = F.explode(F.array(F.when(F.col("copies") < max_copies, 1), F.when(F.col("copies") > 0, -1)))
    steps = (mix.filter("size > 0 and id is not null").select("source", "id", "size", change.alias("change"))
             .filter("change is not null").groupBy("source", "change", F.floor(F.log2("size")).alias("power"))
             .agg(F.min(F.struct(F.xxhash64("id"), "id", "size")).alias("x")).select("source", "change", "x.id", "x.size"))
    id_type = sizes.schema["id"].dataType.simpleString()
    changes = (steps.join(left, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source")
               .applyInPandas(_settle, f"id {id_type}, change int").withColumnRenamed("id", "changed"))
    copies = F.greatest(F.lit(0), F.least(F.lit(max_copies), F.col("copies") + F.coalesce("change", F.lit(0))))
    return (mix.join(changes, F.col("id") == F.col("changed"), "left").withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"))
