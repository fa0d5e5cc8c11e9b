"""Exact top-k inner-product search with a pivot-distance index.

Vectors get one more component so that a larger inner product means a smaller
Euclidean distance.  Each is filed under its nearest pivot, in rings by its
distance from it.  A query first searches its nearest rings; by the triangle
inequality, most of the others can't hold anything nearer than what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theolens.llm.sampling import first_by_hash
from theolens.llm.storage import saved

#: Largest magnitude up to which sums of products are exact in floating point.
EXACT = 2.0**53
#: Vectors and queries that one comparison holds at most, on average.
VECTORS, QUERIES = 8_192, 2_048


def quantised(vector: str) -> F.Column:
    """``floor(256 * x)`` for each component, or NULL if the vector or a component is NULL or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(256 * x.cast("double"))))


@dataclass(frozen=True)
class Rings:
    """Pivots and, per pivot, the outer distance of each of its rings (the last one is open)."""

    pivots: np.ndarray
    edges: np.ndarray
    longest: float

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(self.longest**2 - (x * x).sum(1), 0))[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted**2).sum(1)[:, None] + (self.pivots**2).sum(1)[None] - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def of(self, x: np.ndarray) -> np.ndarray:
        """The ring, numbered across pivots, in which each vector is filed."""
        far = self.distances(self.lifted(x))
        near = far.argmin(1)
        return near * (self.edges.shape[1] + 1) + (far.min(1)[:, None] > self.edges[near]).sum(1)

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """The least distance at which each ring can hold a vector, per query."""
        far = self.distances(np.hstack([queries, np.zeros((len(queries), 1))]))[:, :, None]
        wall = np.zeros((len(self.edges), 1))
        inner, outer = np.hstack([wall, self.edges]), np.hstack([self.edges, wall + np.inf])
        return np.maximum(0, np.maximum(inner[None] - far, far - outer[None])).reshape(len(queries), -1)

    def reach(self, queries: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The distance within which a vector has at least this inner product; a little more, for rounding."""
        return np.sqrt(np.maximum((queries**2).sum(1) + self.longest**2 - 2 * score, 0)) * (1 + 1e-9) + 1e-3


def fit_rings(sample: np.ndarray, longest: float, pivots: int, rings: int, seed: int = 11) -> Rings:
    """Pivots by a few rounds of k-means over a sample, and rings with equally many of its vectors."""
    empty = Rings(np.zeros((0, sample.shape[1])), np.zeros((0, rings - 1)), longest)
    lifted = np.unique(empty.lifted(sample), axis=0)
    chosen = lifted[np.random.default_rng(seed).permutation(len(lifted))[:pivots]]
    for _ in range(8):
        near = Rings(chosen, np.zeros((len(chosen), 0)), longest).distances(lifted).argmin(1)
        chosen = np.stack([lifted[near == k].mean(0) if (near == k).any() else chosen[k] for k in range(len(chosen))])
    far = Rings(chosen, np.zeros((len(chosen), 0)), longest).distances(lifted)
    near, far = far.argmin(1), far.min(1)
    part = np.linspace(0, 1, rings + 1)[1:-1]
    edges = [np.quantile(far[near == k], part) if (near == k).any() else np.zeros(rings - 1) for k in range(len(chosen))]
    return Rings(chosen, np.stack(edges), longest)


def _matrix(rows: Sequence[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for k, x in enumerate(rows):
        out[k, : len(x)] = x
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _search(k: int, width: int):
    """The best ``k`` vectors for each query among those that share its part of a ring."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for f in frames for r in zip(*(f[c] for c in f.columns), strict=True))
        for _, members in groupby(rows, key=lambda r: r[:3]):
            asked, held = [], []
            for r in members:
                (asked if r[3] else held).append(r[4:])
            if not asked or not held:
                continue
            held.sort(key=lambda r: r[0])
            ids, vectors = np.array([r[0] for r in held], np.int64), _matrix([r[1] for r in held], width)
            found = []
            for at in range(0, len(asked), 256):
                part = asked[at : at + 256]
                for (query, _), row in zip(part, _scores(_matrix([r[1] for r in part], width), vectors), strict=True):
                    other = ids != query
                    row, own = row[other], ids[other]
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    good = np.flatnonzero(row >= least)
                    # Vectors are in id order and the sort is stable, so ties go to the smaller id.
                    good = good[np.argsort(-row[good], kind="stable")][:k]
                    found += zip([query] * len(good), own[good].tolist(), row[good].tolist(), strict=True)
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def _visits(rings: Rings, first: int, last: int | None, width: int):
    """The rings that a query searches next: from the ``first`` to before the ``last`` by distance, if still in reach."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1024):
                part = frame.iloc[at : at + 1024]
                x = _matrix(part["v"], width)
                gaps = rings.gaps(x)
                gaps[np.arange(len(x)), rings.of(x)] = -1
                reach = rings.reach(x, part["worst"].to_numpy(float))
                order = np.argsort(gaps, 1, kind="stable")[:, first:last]
                yield part[["id", "v"]].assign(
                    rings=[o[~(g[o] > r)] for o, g, r in zip(order, gaps, reach, strict=True)])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, query_every: int = 50, k: int = 5, pivots: int = 64, rings: int = 8,
          sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Components are quantised to ``floor(256 * x)``; queries are the rows whose id is
    divisible by ``query_every``.  Ties go to the smaller id.  A query with fewer than
    ``k`` other vectors gets them all.  Vectors that are NULL or have a component that
    is NULL or not finite take no part, nor do NULL ids.  A shorter vector counts as
    ending in zeros.  Of rows that share an id, the smallest vector counts.

    Pivots are fitted on at most ``sample`` vectors; every vector is indexed, and the
    result is exact for any choice of pivots.
    """
    base = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(vector_col).alias("v"))
    base = saved(base.filter("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v")), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest, width = base.agg(F.max(norm), F.max(F.size("v"))).first()
    if not width:
        return base.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0).cast("long").alias("score")).limit(0)
    index = fit_rings(_matrix(first_by_hash(base, "id", sample).toPandas()["v"], width), longest, pivots, rings)

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(ring=index.of(_matrix(frame["v"], width)))
    held = saved(base.mapInPandas(filed, "id long, v array<long>, ring int"), "rings")
    queries = base.filter(F.col("id") % query_every == 0)
    sizes = held.groupBy("ring").agg(F.ceil(F.count("*") / VECTORS).cast("int").alias("vector_parts"))
    found = None
    for first, last in ((0, 1), (1, 9), (9, None)):
        # Until a query has k results, nothing is out of its reach.
        worst = (found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("worst")) if found else
                 queries.select(F.col("id").alias("query_id"), F.lit(None).cast("long").alias("worst")))
        asked = (queries.join(worst, F.col("id") == F.col("query_id"), "left").select("id", "v", "worst")
                 .mapInPandas(_visits(index, first, last, width), "id long, v array<long>, rings array<int>")
                 .select("id", "v", F.explode("rings").alias("ring")))
        asked = saved(asked, "visits")
        parts = sizes.join(asked.groupBy("ring").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("query_parts")), "ring")
        deal = lambda own, other: (F.pmod(F.xxhash64("id"), own).cast("int"), F.explode(F.sequence(F.lit(0), other - 1)))
        part, each = deal(F.col("vector_parts"), F.col("query_parts"))
        stored = held.join(parts, "ring").select("ring", part.alias("i"), each.alias("j"), F.lit(False).alias("asks"), "id", "v")
        part, each = deal(F.col("query_parts"), F.col("vector_parts"))
        asking = asked.join(parts, "ring").select("ring", each.alias("i"), part.alias("j"), F.lit(True).alias("asks"), "id", "v")
        new = (stored.unionByName(asking).repartition("ring", "i", "j").sortWithinPartitions("ring", "i", "j")
               .mapInPandas(_search(k, width), "query_id long, vec_id long, score long"))
        new = new if found is None else new.unionByName(found)
        found = saved(_best(new, k).select("query_id", "vec_id", "score"), "nearest")
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
