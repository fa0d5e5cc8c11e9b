"""Language identification by multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to three characters.
Training follows the regularised leader with elastic-net penalties, and a
temperature fitted on texts left out of training calibrates the probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.llm.sampling import first_of_each
from theolens.llm.words import FACTOR, mixed

NOT_LETTERS = re.compile(r"[\W\d_]+")
BUCKETS = 1 << 16
UNKNOWN = "und"


def char_ngrams(text: str | None) -> np.ndarray:
    """The bucket of every n-gram of a text's lower-cased letters; none if it has no letter."""
    text = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Digits such as ½ or ² belong to words, but are no letters.
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.int64)
    code = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = code[:-1] * FACTOR + code[1:]
    triples = pairs[:-1] * FACTOR + code[2:]
    return (mixed(np.concatenate([code[1:-1], pairs, triples])) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log-odds per n-gram bucket (inverse document frequency included) and language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    intercept: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        grams = char_ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), 100_000):
            total += self.weights[grams[at : at + 100_000]].sum(0)
        p = softmax((100 * total / len(grams) + self.intercept) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, kinds: int, epochs: int = 3,
                  rate: float = 0.3, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """Weights per bucket and language (the last row is the intercept) from sparse rows of buckets and values."""
    z, n = np.zeros((BUCKETS + 1, kinds)), np.zeros((BUCKETS + 1, kinds))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for (at, value), label in zip(texts, labels, strict=True):
            at, value = np.append(at, BUCKETS), np.append(value, 1.0)
            w = weights(z[at], n[at])
            off = softmax(value @ w)
            off[label] -= 1
            g = value[:, None] * off
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(z, n)


def fit_language(grams: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 3) -> LanguageModel:
    """Learns from the distinct buckets of each text, with their counts.  Every fifth text of a language serves calibration only."""
    languages = tuple(sorted(set(labels)))
    label = np.array([languages.index(x) for x in labels], np.int64)
    order = np.random.default_rng(seed).permutation(len(grams))
    place = np.zeros(len(order), np.int64)
    for k in range(len(languages)):
        own = order[label[order] == k]
        place[own] = np.arange(len(own))
    fifth = place[order] % 5 == 4
    held, train = (order[fifth], order[~fifth]) if len(order) >= 20 and fifth.any() else (order, order)
    seen = np.zeros(BUCKETS)
    for k in train:
        seen[grams[k][0]] += 1
    idf = np.log((1 + len(train)) / (1 + seen)) + 1
    rows = [(at, 100 * count / max(count.sum(), 1) * idf[at]) for at, count in grams]
    w = follow_leader([rows[k] for k in train], label[train], len(languages))
    odds = np.array([value @ w[at] + w[-1] for at, value in (rows[k] for k in held)]).reshape(len(held), len(languages))
    loss = lambda t: -np.log(softmax(odds / t)[np.arange(len(held)), label[held]] + 1e-12).mean() if len(held) else 0.0
    return LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1],
                         float(min(np.geomspace(0.05, 20, 121), key=loss)))


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = [np.unique(char_ngrams(t), return_counts=True) for t in frame["text"]]
        yield frame.drop(columns="text").assign(at=[a.astype(np.int32).tobytes() for a, _ in counts],
                                                count=[c.astype(np.int32).tobytes() for _, c in counts])


def learn_language(docs: DataFrame, most: int = 1_250, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> LanguageModel:
    """A model from at most ``most`` documents of each known language, chosen by a hash of their ids.

    Every language that a document is labelled with is learned, however rare it is.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).filter(
        "id is not null and lang is not null").groupBy("id").agg(F.min("lang").alias("lang"))
    known = first_of_each(known, "id", "lang", most).select(F.col("id").alias("of"), "lang")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(known), F.col("id") == F.col("of")).select("id", "lang", "text")
            .mapInPandas(_counted, f"id {docs.schema[id_col].dataType.simpleString()}, lang string, at binary, count binary").toPandas()
            .sort_values(["id", "at", "count"]))
    read = lambda x: np.frombuffer(x, np.int32).astype(np.int64)
    return fit_language([(read(a), read(c)) for a, c in zip(rows["at"], rows["count"], strict=True)], list(rows["lang"]))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``lang_pred`` and ``score``; a text that is NULL or has no letter is ``und`` with score 0."""
    # Plain arrays, which executors can read without this package; its classes travel with the function.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.intercept, model.temperature))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(*shared.value)
        for frame in frames:
            found = [known.predict(t) for t in frame["text"]]
            yield pd.DataFrame({id_col: frame[id_col], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]})
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, lang_pred string, score double")
