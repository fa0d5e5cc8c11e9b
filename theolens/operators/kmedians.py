"""Distributed k-medians (Manhattan distance, coordinate-wise median centres).

Points stay on the executors.  Each round broadcasts the current centres as
literal expressions, labels every point with its nearest centre (lowest
index on a tie) in a map-only projection, and aggregates per cluster the
member count, the summed distance and the exact median of every feature
(:mod:`theolens.operators.medians`).  Only those per-cluster rows - at most
``sum(k)`` of them - return to the Spark driver, which tests convergence.

Fits for several k run together: points are exploded once per still-active
k and grouped by ``(k, cluster)``, so a sweep over k = 1..15 costs one pair
of aggregations per round instead of fifteen, and each k drops out once it
converges.

Starting centres are the first k points ordered by the hex MD5 digest of
``"<seed>:<id>"`` (then the id), which is independent of row order and
partitioning, and nested across k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from theolens.operators.medians import grouped_medians

FEATURES = ("log_theo", "days")

Centre = tuple[float, ...]


@dataclass
class KFit:
    """Result of one k-medians fit.

    ``centres`` produced the final labels; ``members`` and ``costs`` are per
    cluster of that final assignment; ``rounds`` counts assignments made.
    """

    k: int
    centres: list[Centre]
    cost: float = 0.0
    rounds: int = 0
    converged: bool = False
    members: list[int] = field(default_factory=list)
    costs: list[float] = field(default_factory=list)

    @property
    def degenerate(self) -> bool:
        """Fewer points than clusters: every label is 0 and there are no centres."""
        return not self.centres


def seeded_order(points: DataFrame, seed: int, id_col: str = "ggpass_id") -> DataFrame:
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))
    return points.withColumn("_h", h)


def init_centres(points: DataFrame, k: int, seed: int, id_col: str = "ggpass_id",
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """The k starting points: ``centre`` 0..k-1, the id and the features.

    A top-k (``TakeOrderedAndProject``), not a full sort.  Fewer than k
    points give no rows.
    """
    top = seeded_order(points, seed, id_col).orderBy("_h", id_col).limit(k)
    rows = top.select(id_col, *features, "_h").collect()
    if len(rows) < k:
        rows = []
    data = [(i, r[id_col], *[float(r[f]) for f in features]) for i, r in enumerate(rows)]
    schema = T.StructType([T.StructField("centre", T.IntegerType()),
                           T.StructField(id_col, T.StringType())]
                          + [T.StructField(f, T.DoubleType()) for f in features])
    return points.sparkSession.createDataFrame(data, schema)


def _start_points(points: DataFrame, max_k: int, seed: int, id_col: str,
                  features: Sequence[str]) -> list[Centre]:
    top = seeded_order(points, seed, id_col).orderBy("_h", id_col).limit(max_k)
    return [tuple(float(r[f]) for f in features) for r in top.select(*features, "_h", id_col).collect()]


def centres_frame(spark: SparkSession, centres_by_k: dict[int, Sequence[Centre]]) -> DataFrame:
    """One row per fit: ``k`` and its centres as ``array<array<double>>``.

    Centres travel as data rather than literals, so the generated code of a
    round is the same in every round and is compiled once.
    """
    rows = [(int(k), [[float(x) for x in c] for c in cs]) for k, cs in sorted(centres_by_k.items())]
    return spark.createDataFrame(rows, "k INT, _centres ARRAY<ARRAY<DOUBLE>>")


def _label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    def l1(c: Column) -> Column:
        return sum((F.abs(F.col(f) - c[j]) for j, f in enumerate(features)), F.lit(0.0))
    return (df.withColumn("_d", F.transform("_centres", l1))
            .withColumn("distance", F.array_min("_d"))
            .withColumn("cluster", (F.array_position("_d", F.col("distance")) - 1).cast("int"))
            .drop("_d", "_centres"))


def assign_many(points: DataFrame, centres_by_k: dict[int, Sequence[Centre]],
                features: Sequence[str] = FEATURES) -> DataFrame:
    """Points repeated once per fit ``k``, each labelled against that fit's centres.

    The centres table has one row per fit (at most ``max_k``), so it is
    broadcast; the join is an equi-join on ``k``.
    """
    ks = sorted(centres_by_k)
    frame = centres_frame(points.sparkSession, centres_by_k)
    exploded = points.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    return _label(exploded.join(F.broadcast(frame), "k"), features)


def assign(points: DataFrame, centres: Sequence[Centre],
           features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds ``cluster`` (nearest centre, lowest index on a tie) and ``distance``."""
    frame = centres_frame(points.sparkSession, {0: centres})
    return _label(points.withColumn("k", F.lit(0)).join(F.broadcast(frame), "k").drop("k"), features)


def cluster_stats(assigned: DataFrame, group_cols: Sequence[str],
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """Members, summed distance and exact median of each feature per group."""
    return grouped_medians(
        assigned, group_cols, features,
        extra_aggs=[F.count(F.lit(1)).alias("members"), F.sum("distance").alias("cost")])


def allclose(new: Sequence[Centre], old: Sequence[Centre], atol: float, rtol: float) -> bool:
    return all(abs(a - b) <= atol + rtol * abs(b)
               for cn, co in zip(new, old) for a, b in zip(cn, co))


def fit_many(points: DataFrame, ks: Iterable[int], max_iter: int = 100, seed: int = 100,
             atol: float = 1e-8, rtol: float = 1e-5, id_col: str = "ggpass_id",
             features: Sequence[str] = FEATURES,
             start: dict[int, list[Centre]] | None = None) -> dict[int, KFit]:
    """Fit k-medians for every k in ``ks`` at once.

    Each round assigns with the current centres, then takes each cluster's
    median as its new centre (an empty cluster keeps its centre).  A fit
    stops when every coordinate moves by at most ``atol + rtol * |old|`` or
    after ``max_iter`` rounds; its labels and cost are those of the last
    assignment, made with the centres it reports.

    ``points`` should be materialised (checkpointed) by the caller, since
    every round scans it.
    """
    ks = sorted(set(ks))
    n = points.count()
    fits: dict[int, KFit] = {}
    if start is None:
        seeds = _start_points(points, max(ks), seed, id_col, features) if ks else []
        start = {k: seeds[:k] for k in ks if k <= n}
    active: dict[int, list[Centre]] = {}
    for k in ks:
        if k > n:
            fits[k] = KFit(k=k, centres=[])
        else:
            active[k] = [tuple(map(float, c)) for c in start[k]]
            fits[k] = KFit(k=k, centres=active[k])

    for round_no in range(1, max_iter + 1):
        if not active:
            break
        stats = cluster_stats(assign_many(points.select(*features), active, features),
                              ["k", "cluster"], features)
        by_k: dict[int, dict[int, tuple]] = {}
        for r in stats.collect():
            by_k.setdefault(r["k"], {})[r["cluster"]] = r
        for k in list(active):
            old = active[k]
            rows = by_k.get(k, {})
            members = [int(rows[c]["members"]) if c in rows else 0 for c in range(k)]
            costs = [float(rows[c]["cost"]) if c in rows else 0.0 for c in range(k)]
            new = [tuple(float(rows[c][f"median_{f}"]) for f in features) if c in rows else old[c]
                   for c in range(k)]
            fit = fits[k]
            fit.centres, fit.members, fit.costs = old, members, costs
            fit.cost, fit.rounds = math.fsum(costs), round_no
            if allclose(new, old, atol, rtol):
                fit.converged = True
                del active[k]
            else:
                active[k] = new
    return fits


def fit(points: DataFrame, k: int, **kw) -> KFit:
    return fit_many(points, [k], **kw)[k]


def labels(points: DataFrame, fit_result: KFit, features: Sequence[str] = FEATURES) -> DataFrame:
    """Points with the fit's ``cluster`` and ``distance`` (all 0 for a degenerate fit)."""
    if fit_result.degenerate:
        return points.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    return assign(points, fit_result.centres, features)


def elbow(costs: dict[int, float]) -> tuple[int, float]:
    """The k farthest from the chord joining the first and last points of the cost curve.

    The smallest k wins a tie; k = min(k) when no distance is positive.
    """
    ks = sorted(costs)
    k1, kk = ks[0], ks[-1]
    c1, ck = costs[k1], costs[kk]
    denom = math.hypot(ck - c1, kk - k1)
    best_k, best_d = k1, 0.0
    if denom == 0:
        return best_k, best_d
    for k in ks:
        d = abs((ck - c1) * k - (kk - k1) * costs[k] + kk * c1 - ck * k1) / denom
        if d > best_d:
            best_k, best_d = k, d
    return best_k, best_d


def curve_frame(spark: SparkSession, fits: dict[int, KFit]) -> DataFrame:
    rows = [(k, float(f.cost), int(f.rounds), bool(f.converged)) for k, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "k INT, cost DOUBLE, rounds INT, converged BOOLEAN")


def refine_to_fixpoint(points: DataFrame, centres: Sequence[Centre], max_rounds: int = 300,
                       id_col: str = "ggpass_id", features: Sequence[str] = FEATURES) -> list[Centre]:
    """Iterate from ``centres`` until every centre is exactly its members' median.

    An empty cluster is re-seeded at the point farthest from its centre
    (a top-n query, not a sort), which strictly lowers the cost.  At the
    fixed point each point is nearest to its own centre and each centre is
    the exact coordinate-wise median of its members.
    """
    current = [tuple(map(float, c)) for c in centres]
    k = len(current)
    for _ in range(max_rounds):
        assigned = assign(points, current, features)
        stats = cluster_stats(assigned, ["cluster"], features)
        rows = {r["cluster"]: r for r in stats.collect()}
        empty = [c for c in range(k) if c not in rows]
        if empty:
            far = (assigned.where(F.col("distance") > 0)
                   .orderBy(F.col("distance").desc(), F.col(id_col)).limit(len(empty))
                   .select(*features).collect())
            if not far:
                return current
            for c, r in zip(empty, far):
                current[c] = tuple(float(r[f]) for f in features)
            continue
        new = [tuple(float(rows[c][f"median_{f}"]) for f in features) for c in range(k)]
        if new == current:
            return current
        current = new
    return current
