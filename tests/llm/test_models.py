"""Held-out accuracy of the text classifiers, and their results on odd rows."""

from __future__ import annotations

import math
import os
import random
import subprocess
import sys

import numpy as np
import pytest

from theolens.llm.language import UNKNOWN, fit_language, identify_language, learn_language
from theolens.llm.quality_rules import fit_rules, learn_quality, score_quality
from theolens.llm.toxicity import learn_toxicity, score_toxicity

ODD = [(9001, None), (9002, ""), (9003, "..."), (9004, "word " * 30_000), (9005, "7 7 7"), (9001, None)]


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n)]


def scores(frame, column="score"):
    got = {r.doc_id: r[column] for r in frame.collect()}
    assert all(0 <= r.score <= 1 and math.isfinite(r.score) for r in frame.collect())
    return got


def test_quality_rules_separate_junk(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w + ("###" if i % 4 == 0 and rng.random() < 0.7 else "") for w in words(rng, 80)), i % 4 > 0)
            for i in range(400)]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows] + [(i, t, None) for i, t in ODD],
                                 "doc_id long, text string, words double")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows[:250]] + [(9001, None), (5, 7)],
                                   "doc_id long, quality int")
    scored = score_quality(docs, learn_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "words", "score"] and scored.count() == len(rows) + len(ODD)
    got = scores(scored)
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows[250:]]) > 0.97


@pytest.mark.parametrize("labels", [np.zeros(0), np.ones(5)])
def test_quality_without_both_labels_is_constant(spark, labels):
    model = fit_rules(np.zeros((len(labels), 2)), labels, ["words", "lines"])
    assert model.rules == () and (model.intercept > 0) == (len(labels) > 0)


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        text = words(rng, 60)
        if i % 6 == 0:  # invented insults
            text[::9] = [f"grumbol{rng.choice('aeiou')}{rng.choice('rst')}" for _ in text[::9]]
        rows.append((i, " ".join(text), i % 6 == 0))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows[:450]] + [(9001, 1), (9002, None)],
                                   "doc_id long, toxic int")
    got = scores(score_toxicity(docs, learn_toxicity(docs, labels)))
    held = rows[450:]
    assert np.mean([got[i] >= 0.3 for i, _, x in held if x]) > 0.95
    assert np.mean([got[i] >= 0.3 for i, _, x in held if not x]) < 0.03


def test_toxicity_without_labels_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert list(scores(score_toxicity(docs, learn_toxicity(docs, labels))).values()) == [pytest.approx(0.5)] * 2


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "abcdeé", "bb": "abcxyz", "cc": "жзийкл"}
    rows = [(i, " ".join(words(rng, 40, letters[x])), x) for i in range(400) for x in [rng.choice(list(letters))]]
    docs = spark.createDataFrame([(i, t, x if i < 250 else None, 0) for i, t, x in rows] + [(i, t, "aa", 0) for i, t in ODD],
                                 "doc_id long, text string, lang string, count int")
    model = learn_language(docs)
    got = identify_language(docs, model)
    found = scores(got, "lang_pred")
    assert np.mean([found[i] == x for i, _, x in rows[250:]]) > 0.97
    assert {found[i] for i in (9001, 9002, 9003, 9005)} == {UNKNOWN} and found[9004] in letters


def test_rare_languages_are_learned_from_a_large_corpus(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdeé", "bb": "mnopqr", "cc": "жзийкл", "dd": "αβγδεζ", "ee": "אבגדהו"}
    langs = ["aa", "bb"] * 1000 + ["cc", "dd", "ee"] * 6
    docs = spark.createDataFrame([(i, " ".join(words(rng, 20, letters[x])), x) for i, x in enumerate(langs)],
                                 "doc_id long, text string, lang string")
    found = scores(identify_language(docs, learn_language(docs, most=30)), "lang_pred")
    assert [found[i] for i in range(2000, 2018)] == langs[2000:]


def test_language_without_training_texts_is_unknown():
    assert fit_language([], []).predict("some text") == (UNKNOWN, 0.0)


def test_text_ids_and_digits_that_are_no_letters(spark):
    docs = spark.createDataFrame([("a", "some words here", "en"), ("b", "д ж з", "ru"), ("c", "½ ²", None)],
                                 "doc_id string, text string, lang string")
    assert scores(identify_language(docs, learn_language(docs)), "lang_pred") == {"a": "en", "b": "ru", "c": UNKNOWN}


def test_executors_need_no_copy_of_the_package(tmp_path):
    """Workers start in a folder from which the package cannot be imported."""
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    code = f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
sys.path.insert(0, {repo!r})
from theolens.llm.language import identify_language, learn_language
docs = spark.createDataFrame([(1, "some words", "en"), (2, "д ж з", "ru")], "doc_id long, text string, lang string")
print("found", [r.lang_pred for r in identify_language(docs, learn_language(docs)).orderBy("doc_id").collect()])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "found ['en', 'ru']" in done.stdout, done.stderr[-2000:]
