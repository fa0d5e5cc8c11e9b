"""A text-quality classifier made of weighted rules over simple statistics.

Small regression trees are boosted on labelled documents; every path in them is
a conjunctive rule such as ``symbols > 0.2 and words > 12``.  A logistic model
with a lasso penalty keeps the rules that matter, and the result is compiled
into a Spark column, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.llm.sampling import first_by_hash

#: A rule: for each statistic, the open lower and the closed upper bound.
Rule = tuple[tuple[str, float, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """The statistics that rules may test; those of an empty or NULL text are all 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"\S+"))
    per_word = lambda x: F.coalesce(x / F.nullif(words, F.lit(0)), F.lit(0.0))
    return {
        "words": words.cast("double"),
        "word_length": per_word(F.length(text)),
        "symbols": per_word(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"-]"))),
        "capitals": per_word(F.regexp_count(text, F.lit(r"\p{Lu}{2,}"))),
        "digits": per_word(F.regexp_count(text, F.lit(r"\p{N}+"))),
        "sentences": per_word(F.regexp_count(text, F.lit(r"[.!?](?:\s|$)"))),
        "lines": per_word(F.regexp_count(text, F.lit(r"\n"))),
        "variety": per_word(F.size(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\S+)"))))),
    }


@dataclass(frozen=True)
class RuleModel:
    """``weights[i]`` is added to ``intercept`` where ``rules[i]`` holds; the sum is a log-odds."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def column(self) -> Column:
        """The probability of a good text, from columns named as the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for name, low, high in rule:
                if low > -np.inf:
                    holds &= F.col(name) > low
                if high < np.inf:
                    holds &= F.col(name) <= high
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def grow(bins: np.ndarray, target: np.ndarray, depth: int, least: int) -> tuple[list[dict], np.ndarray]:
    """A regression tree's paths, each a range of bins per feature, and its fitted values."""
    paths, fitted = [], np.zeros(len(target))

    def split(rows: np.ndarray, path: dict, level: int) -> None:
        if path:
            paths.append(path)
        fitted[rows] = target[rows].mean() if len(rows) else 0.0
        if level == depth or len(rows) < 2 * least:
            return
        best = (1e-9, -1, -1)
        for k in range(bins.shape[1]):
            count = np.bincount(bins[rows, k], minlength=256).cumsum()[:-1]
            total = np.bincount(bins[rows, k], target[rows], 256).cumsum()
            part, rest = total[:-1], total[-1] - total[:-1]
            fits = (count >= least) & (len(rows) - count >= least)
            gain = np.where(fits, part**2 / np.maximum(count, 1) + rest**2 / np.maximum(len(rows) - count, 1), -np.inf)
            at = int(gain.argmax())
            best = max(best, (gain[at] - total[-1] ** 2 / len(rows), k, at))
        if best[1] >= 0:
            _, k, at = best
            low, high = path.get(k, (-1, 255))
            goes = bins[rows, k] <= at
            split(rows[goes], path | {k: (low, at)}, level + 1)
            split(rows[~goes], path | {k: (at, high)}, level + 1)

    split(np.arange(len(target)), {}, 0)
    return paths, fitted


def lasso(rules: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    x = np.hstack([rules, np.ones((len(rules), 1))])
    norm = np.ones(x.shape[1])
    for _ in range(20):
        norm = x.T @ (x @ norm)
        norm /= np.linalg.norm(norm) or 1.0
    rate = 4 * len(x) / max(np.linalg.norm(x @ norm) ** 2, 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for t in range(steps):
        new = ahead - rate * x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit_rules(values: np.ndarray, labels: np.ndarray, names: list[str], trees: int = 24, depth: int = 3,
              penalty: float = 5e-4, seed: int = 7) -> RuleModel:
    """Learns a model from one row of statistics per labelled text.

    Labels are 0 or 1.  With labels of one kind, or none, every text gets the
    share of good labels (one half without labels).
    """
    good = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels.tolist())) < 2:
        return RuleModel((), (), float(np.log(good / (1 - good))))
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, 65)[1:-1])) for v in values.T]
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T, strict=True)], 1)
    rng, score, paths = np.random.default_rng(seed), np.full(len(labels), np.log(good / (1 - good))), {}
    for _ in range(trees):
        rows = rng.random(len(labels)) < 0.7
        residual = np.where(rows, labels - 1 / (1 + np.exp(-score)), 0.0)
        found, fitted = grow(bins, residual, depth, least=max(3, len(labels) // 500))
        score = score + 2 * fitted
        paths |= {tuple(sorted(p.items())): None for p in found}
    holds = np.stack([np.logical_and.reduce([(bins[:, k] > low) & (bins[:, k] <= high) for k, (low, high) in p])
                      for p in paths], 1) if paths else np.zeros((len(labels), 0))
    weights, intercept = lasso(holds.astype(float), labels, penalty)
    edge = lambda k, at: -np.inf if at < 0 else np.inf if at >= len(cuts[k]) else float(cuts[k][at])
    kept = [(tuple((names[k], edge(k, low), edge(k, high)) for k, (low, high) in p), float(w))
            for p, w in zip(paths, weights, strict=True) if abs(w) > 1e-6]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), intercept)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> RuleModel:
    """A model fitted on at most ``most`` labelled documents, chosen by a hash of their ids."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("of"), F.col(label_col).alias("label"))
    known = F.broadcast(first_by_hash(known, "of", most))
    stats = statistics(F.col(text_col))
    rows = docs.select(F.col(id_col), text_col).join(known, F.col(id_col) == F.col("of")).select(
        "of", "label", *(c.alias(name) for name, c in stats.items())).toPandas().sort_values(["of", *stats])
    return fit_rules(rows[list(stats)].to_numpy(float), rows["label"].to_numpy(float), list(stats))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality; an empty or NULL text is scored on its zero statistics."""
    # Exploding one row of statistics keeps Spark from moving a later filter, and with it a copy of every
    # statistic for each rule that uses it, below their computation.
    found = F.explode(F.array(F.struct(*(c.alias(k) for k, c in statistics(F.col(text_col)).items()))))
    rows = docs.select(F.struct("*").alias("doc"), found.alias("found")).select("doc", "found.*")
    return rows.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != name), model.column().alias(name))
