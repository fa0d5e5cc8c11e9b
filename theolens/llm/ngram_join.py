"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Texts are shuffled on band hashes of MinHash signatures; every pair that meets
in a band is then verified on the full n-gram sets.  Texts with equal sets are
joined once, through one representative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from theolens.llm.components import components
from theolens.llm.storage import light, saved
from theolens.llm.words import Codes, mixed, ngrams

#: n-grams per block of a large bucket: bounds the memory of a comparison.
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int = 100) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    More rows mean fewer false candidates, so the most rows that fit in
    ``max_hashes`` hashes are taken.
    """
    fitting = []
    for rows in range(1, max_hashes + 1):
        same = threshold ** rows
        bands = 1 if same == 1 else math.ceil(math.log(1 - recall) / math.log1p(-same))
        if bands * rows <= max_hashes:
            fitting.append((bands, rows))
    if not fitting:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return fitting[-1]


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band, from the minima of ``bands * rows`` hash functions."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    low = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        part = grams[None, at : at + 4096] ^ seeds[:, None]
        part *= seeds[:, None] | np.uint64(1)
        np.minimum(low, part.min(1), out=low)
    low = low.reshape(bands, rows)
    h = mixed(np.arange(bands, dtype=np.uint64))
    for k in range(rows):
        h = mixed(h ^ low[:, k])
    return h


def _signatures(n: int, bands: int, rows: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes()
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                sets = [ngrams(t, n, codes) for t in part["text"]]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "same": [xxh3_128_digest(s.tobytes()) for s in sets],
                    "ngrams": [len(s) for s in sets],
                    "bands": [band_hashes(s, bands, rows).view(np.int64) for s in sets]})
    return run


def _sets(n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes()
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                yield part.drop(columns="text").assign(grams=[ngrams(t, n, codes).tobytes() for t in part["text"]])
    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each set on the right."""
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])
    sets = left + right
    grams, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(which, minlength=len(grams)) > 1
    column = np.cumsum(often) - 1
    held = often[which]
    owner, which = owner[held], column[which[held]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(often.sum()), 1024):
        a, b = np.searchsorted(which, (low, low + 1024))
        held = np.zeros((len(sets), 1024), np.float32)
        held[owner[a:b], which[a:b] - low] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def _first_meeting(left: np.ndarray, right: np.ndarray, bucket: int) -> np.ndarray:
    """Pairs whose first equal band is this bucket, so that each pair counts in one bucket only."""
    band = int(np.flatnonzero(left[0] == bucket)[0])
    met = np.zeros((len(left), len(right)), bool)
    for k in range(band):
        met |= left[:, k, None] == right[None, :, k]
    return ~met


def _compare(threshold: float):
    def block(members: list[tuple]) -> tuple:
        ids, copies, bands, grams = zip(*members, strict=True)
        return np.array(ids), np.array(copies), np.array(bands), [np.frombuffer(g, np.uint64) for g in grams]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for f in frames for r in zip(*(f[c] for c in f.columns), strict=True))
        out: list[tuple] = []
        for (bucket, i, j), members in groupby(rows, key=lambda r: r[:3]):
            blocks: dict[int, list] = {i: [], j: []}
            for r in members:
                blocks[r[3]].append(r[4:])
            if not blocks[i] or not blocks[j] or i == j and len(blocks[i]) < 2:
                continue
            a = block(blocks[i])
            b = a if i == j else block(blocks[j])
            shared = shared_counts(a[3], b[3])
            size = lambda s: np.array([len(x) for x in s], float)
            linked = shared / (size(a[3])[:, None] + size(b[3])[None, :] - shared) >= threshold
            if i == j:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            new = linked & _first_meeting(a[2], b[2], bucket)
            links = {}
            for ids, found in ((a[0], new @ b[1]), *([] if i == j else [(b[0], new.T @ a[1])])):
                links |= dict(zip(ids.tolist(), found.tolist(), strict=True))
            hubs = _hubs(a[0], b[0], linked)
            out += [(x, hubs[x], links[x]) for x in hubs]
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["id", "hub", "links"])
                out = []
        yield pd.DataFrame(out, columns=["id", "hub", "links"]).astype("int64")
    return run


def _hubs(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> dict[int, int]:
    """The smallest id that each linked text reaches through the links of one comparison."""
    most = np.iinfo(np.int64).max
    low_left, low_right = left.astype(np.int64), right.astype(np.int64)
    while True:
        new_right = np.minimum(low_right, np.where(linked, low_left[:, None], most).min(0))
        new_left = np.minimum(low_left, np.where(linked, new_right[None, :], most).min(1))
        if (new_left == low_left).all() and (new_right == low_right).all():
            break
        low_left, low_right = new_left, new_right
    found: dict[int, int] = {}
    for ids, low, used in ((left, low_left, linked.any(1)), (right, low_right, linked.any(0))):
        for x, y in zip(ids[used].tolist(), low[used].tolist(), strict=True):
            found[x] = min(y, found.get(x, y))
    return found


def ngram_join(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group, its text's representative and its number of links.

    Two documents are linked where the Jaccard similarity of their sets of
    ``n``-word runs is at least ``threshold``.  ``links`` counts the linked
    documents, copies included; ``copy_of`` is the smallest id with an equal
    n-gram set, ``class_id`` the smallest id in the group that links connect.

    Ids are integers.  Texts without words are compared as they are, so empty
    texts are copies of each other.  A row whose text or id is NULL is linked to
    nothing and is its own class.  Rows that repeat an id come back once.

    A pair at the threshold is found with probability ``recall``, a closer one
    almost surely.  Large buckets are compared in blocks of bounded size, each
    pair of blocks in a task of its own; no pairs are written.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id is not null and text is not null")
    signed = saved(known.mapInPandas(_signatures(n, bands, rows),
                                     "id long, same binary, ngrams int, bands array<long>"), "signatures")
    classes = saved(signed.groupBy("same").agg(F.min("id").alias("rep"), F.countDistinct("id").alias("copies")),
                    "text-classes")
    first = saved(signed.join(classes, (F.col("id") == F.col("rep")) & (signed["same"] == classes["same"]))
                  .select("rep", "copies", "ngrams", "bands").dropDuplicates(["rep"]), "representatives")

    meets = first.select("rep", "ngrams", F.posexplode("bands").alias("band", "bucket"))
    mark = F.xxhash64("rep")
    buckets = (meets.groupBy("band", "bucket")
               .agg(F.count("*").alias("texts"), F.sum("ngrams").alias("size"), F.bit_xor(mark).alias("x"),
                    F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("y")).filter("texts > 1")
               # Bands that gather the same texts need one comparison: the earliest band's.
               .groupBy("texts", "size", "x", "y").agg(F.min_by("bucket", "band").alias("bucket")))
    chosen = saved(meets.join(buckets.select("bucket", "size"), "bucket").select("rep", "bucket", "size"), "buckets")
    wanted = light(saved(chosen.select("rep").distinct(), "candidates"))
    sets = (known.join(wanted, F.col("id") == F.col("rep"), "left_semi")
            .dropDuplicates(["id"]).mapInPandas(_sets(n), "id long, grams binary"))
    held = saved(first.join(sets, F.col("rep") == F.col("id")).select("rep", "copies", "bands", "grams"), "ngram-sets")
    blocks = F.ceil(F.col("size") / BLOCK_NGRAMS).cast("int")
    own = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks")).cast("int")
    dealt = (chosen.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(held, "rep")
             .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "rep", "copies", "bands", "grams"))
    found = saved(dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
                  .mapInPandas(_compare(threshold), "id long, hub long, links long"), "links")
    roots = components(found.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("others"))
    groups = (classes.join(links, F.col("rep") == links["id"], "left").drop("id")
              .join(roots, F.col("rep") == roots["id"], "left")
              .select("same", "rep", F.coalesce("root", "rep").alias("root"),
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = signed.join(groups, "same").select("id", "root", "rep", "links").dropDuplicates(["id"])
    alone = texts.filter("id is null or text is null").select(
        "id", F.col("id").alias("root"), F.col("id").alias("rep"), F.lit(0).cast("long").alias("links"))
    return joined.unionByName(alone).select(F.col("id").alias(id_col), F.col("root").alias("class_id"),
                                            F.col("rep").alias("copy_of"), "links")

