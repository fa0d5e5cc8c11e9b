"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts nobody marked are not taken for harmless: the classifiers minimise the
non-negative positive-unlabelled risk, which estimates the risk on harmless
texts as that on unlabelled texts less the toxic share among them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from theolens.llm.sampling import first_by_hash
from theolens.llm.storage import saved
from theolens.llm.words import REMEMBERED, WORD


#: Beginnings of words that are features beside the whole word, so that inflected forms count as one.
PREFIXES = (4, 5, 6, 7)
SEVERAL = 3


class WordFeatures(dict):
    """The even hashes of a word and its beginnings, or only those in ``known``; remembered for a bounded number of words."""

    def __init__(self, known: set[int] | None = None):
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = (xxh3_64_intdigest(x) & ~1 for x in (word, *(f"{word[:k]}*" for k in PREFIXES if len(word) > k)))
        self[word] = kept = tuple(x for x in found if self.known is None or x in self.known)
        return kept

    def of(self, text: str | None) -> set[int]:
        """The features of a text's distinct words; a beginning shared by ``SEVERAL`` of them is one more feature."""
        often = Counter(x for word in set(WORD.findall((text or "").lower())) for x in self[word])
        return {*often, *(x | 1 for x, n in often.items() if n >= SEVERAL)}


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per feature that a text has, and of a text without any."""

    weights: dict[int, float]
    intercept: float

    def score(self, found: set[int]) -> float:
        """The probability that a text with these features is toxic."""
        odds = self.intercept + sum(self.weights.get(x, 0.0) for x in sorted(found))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def pu_weights(has: np.ndarray, toxic: np.ndarray, prior: float, penalty: float, steps: int = 400,
               rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic weights and intercept under the non-negative PU risk, with an L2 penalty.

    ``has`` says which text has which feature; ``toxic`` marks the confirmed texts, all
    others are unlabelled.  Where the estimated risk on harmless texts falls below 0,
    the step takes back that overfitting instead.
    """
    x = np.hstack([has, np.ones((len(has), 1))]).astype(np.float32)
    harmless = np.where(toxic, -prior / toxic.sum(), 1 / (~toxic).sum())
    w = np.append(np.zeros(has.shape[1]), math.log(prior / (1 - prior)))
    first, second = np.zeros(len(w)), np.zeros(len(w))
    for t in range(1, steps + 1):
        odds = np.clip(x @ w.astype(np.float32), -30, 30).astype(float)
        p = 1 / (1 + np.exp(-odds))
        pull = harmless * p
        if harmless @ np.logaddexp(0, odds) >= 0:
            pull = pull + np.where(toxic, prior / toxic.sum() * (p - 1), 0)
        else:
            pull = -pull
        g = pull.astype(np.float32) @ x + penalty * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w = w - rate * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-6)
    return w[:-1], float(w[-1])


def telling(toxic: np.ndarray, other: np.ndarray, texts: tuple[int, int], most: int) -> np.ndarray:
    """Which features are most over-represented in confirmed texts.

    ``toxic`` and ``other`` say how many of the confirmed and of the unlabelled
    ``texts`` have each feature.
    """
    among, rest = toxic / texts[0], other / texts[1]
    spread = among * (1 - among) / texts[0] + (rest * (1 - rest) + 1e-4) / texts[1] + 1e-9
    return np.sort(np.argsort(-(among - rest) / np.sqrt(spread), kind="stable")[:most])


def fit_toxicity(names: list[int], has: np.ndarray, toxic: np.ndarray, prior: float, members: int = 3,
                 penalty: float = 1.5, seed: int = 5) -> ToxicityModel:
    """The mean of several classifiers, each trained on its own part of the unlabelled texts.

    ``has`` says which text has which of the named features.  The more confirmed
    texts there are, the less ``penalty`` weighs.  Without confirmed or unlabelled texts
    every text gets the prior.
    """
    if not toxic.any() or toxic.all():
        return ToxicityModel({}, math.log(prior / (1 - prior)))
    part = np.random.default_rng(seed).integers(0, members, len(has))
    used = [toxic | (part == k) for k in range(members)]
    fits = [pu_weights(has[u], toxic[u], prior, penalty / toxic.sum()) for u in used if (u & ~toxic).any()]
    return ToxicityModel(dict(zip(names, np.mean([w for w, _ in fits], 0).tolist(), strict=True)),
                         float(np.mean([b for _, b in fits])))


def _found(known: set[int] | None):
    """Each text's features (those in ``known``), as signed numbers."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = WordFeatures(known and {x & ~1 for x in known})
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                yield part.drop(columns="text").assign(
                    found=[np.array(sorted(features.of(t)), np.uint64).view(np.int64) for t in part["text"]])
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 3_000, most_unlabelled: int = 20_000,
                   most_features: int = 500, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """A model from at most ``most_toxic`` confirmed and ``most_unlabelled`` documents of any kind.

    Both are chosen by a hash of their ids; a confirmed text may be among the
    unlabelled ones too, as they stand for the whole corpus.  Features are those most
    typical of confirmed texts, among those of at least one in a hundred of them and
    of four.  The class prior is the share of toxic texts among all labelled ones;
    labels have no other use.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("of"), F.col(label_col).alias("label"))
    seen = known.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    prior = ((seen.toxic or 0) + 0.5) / (seen.n + 1)
    toxic = first_by_hash(known.filter("label = 1").select("of"), "of", most_toxic).distinct()
    other = first_by_hash(docs.select(F.col(id_col).alias("of")), "of", most_unlabelled).distinct()
    chosen = toxic.withColumn("toxic", F.lit(True)).unionByName(other.withColumn("toxic", F.lit(False)))
    sample = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "toxic", "text"), "toxicity-sample")
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, math.log(prior / (1 - prior)))

    def counts(confirmed: bool, known: set[int] | None, least: float) -> dict[int, int]:
        rows = (sample.filter(F.col("toxic") == confirmed).select("text").mapInPandas(_found(known), "found array<long>")
                .select(F.explode("found").alias("x")).groupBy("x").agg(F.count("*").alias("n")).filter(F.col("n") >= least))
        return {x % 2**64: n for x, n in rows.toArrow().to_pandas().itertuples(index=False)}

    often = counts(True, None, max(4, sizes[True] / 100))
    usual = counts(False, set(often), 1)
    names = np.array(sorted(often), np.uint64)
    among, rest = (np.array([c.get(x, 0) for x in names.tolist()], float) for c in (often, usual))
    names = names[telling(among, rest, (sizes[True], sizes[False]), most_features)]
    place = {x: k for k, x in enumerate(names.view(np.int64).tolist())}
    rows = sample.mapInPandas(_found(set(names.tolist())), "id long, toxic boolean, found array<long>").toArrow().to_pandas()
    rows = rows.sort_values(["id", "toxic"], kind="stable")
    has = np.zeros((len(rows), len(names)), np.float32)
    for k, found in enumerate(rows["found"]):
        has[k, [place[x] for x in found.tolist() if x in place]] = 1
    return fit_toxicity(names.tolist(), has, rows["toxic"].to_numpy(bool), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every document; a NULL or empty text scores as one without known words."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = WordFeatures({x & ~1 for x in model.weights})
        for frame in frames:
            yield pd.DataFrame({id_col: frame[id_col], "score": [model.score(features.of(t)) for t in frame["text"]]})
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text")).mapInPandas(run, f"`{id_col}` {kind}, score double")
