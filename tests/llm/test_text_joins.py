"""Line dedup, the n-gram join and benchmark decontamination against brute force on small tables."""

from __future__ import annotations

import random
import re

import pytest

from theolens.llm.components import components
from theolens.llm.decontaminate import find_benchmark
from theolens.llm.line_dedup import drop_boilerplate
from theolens.llm.ngram_join import choose_bands, ngram_join, shared_counts

SCHEMA = "doc_id long, text string, source string, n_chars long, id string, site int, rep int"


def docs(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "x", 1, 2) for i, t, s in rows], SCHEMA)


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


# --- line dedup

def test_lines_above_the_ratio_stay_on_the_first_page_only(spark):
    rows = [(i, f"text {i}\n menu \nmore {i}", "a") for i in range(1, 9)]
    rows += [(20, "menu\n\nrare", None), (21, None, "a"), (22, "", "a"), (23, "menu", "b")]
    got = {r.doc_id: r for r in drop_boilerplate(docs(spark, rows), max_ratio=0.5, min_pages=5).collect()}
    assert got[1].text == rows[0][1] and got[1].dropped_lines == 0
    assert all(got[i].text == f"text {i}\nmore {i}" and got[i].dropped_lines == 1 for i in range(2, 9))
    assert got[5].n_chars == len(got[5].text) and got[5].rep == 2
    assert (got[20].text, got[21].text, got[22].text, got[23].text) == ("menu\n\nrare", None, "", "menu")


def test_line_dedup_equals_counting_by_hand(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["x", "y", "z", f"own {i}", "", " x"]) for _ in range(rng.randrange(6))),
             rng.choice(["a", "b", None])) for i in range(120)]
    pages, total = {}, {}
    for i, text, site in rows:
        total[site] = total.get(site, 0) + 1
        for line in {x.strip() for x in text.split("\n")} - {""}:
            pages.setdefault((site, line), []).append(i)
    gone = {k: min(v) for k, v in pages.items() if len(v) >= 5 and len(v) > 0.3 * total[k[0]]}
    want = {i: "\n".join(x for x in text.split("\n") if gone.get((site, x.strip()), i) == i) for i, text, site in rows}
    got = drop_boilerplate(docs(spark, rows), max_ratio=0.3).collect()
    assert {r.doc_id: r.text for r in got} == want and gone


def test_lines_of_a_section_go_and_chance_repeats_stay(spark):
    menus = {f"menu of section {k}": k for k in (8, 12, 24, 60)}
    chance = {"And so.": 3, "Yes.": 5}
    rows = [(i, "\n".join([f"own {i}", *(x for x, n in (menus | chance).items() if i < n)]), "a") for i in range(500)]
    left = [x for r in drop_boilerplate(docs(spark, rows)).collect() for x in r.text.split("\n")]
    assert {x: left.count(x) for x in menus | chance} == dict.fromkeys(menus, 1) | chance


def test_line_dedup_of_no_documents(spark):
    assert drop_boilerplate(docs(spark, [])).columns == [*docs(spark, []).columns, "dropped_lines"]
    assert drop_boilerplate(docs(spark, [])).count() == 0


# --- n-gram join

def grams(text, n=5):
    found = re.findall(r"\w+", text.lower())
    return {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else {text.strip()}


def test_bands_meet_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = choose_bands(threshold, recall)
        assert bands * rows <= 100 and 1 - (1 - threshold**rows) ** bands >= recall
    with pytest.raises(ValueError, match="max_hashes"):
        choose_bands(0.1, 0.999999, 3)


def test_shared_counts_of_many_sets():
    import numpy as np
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 30).astype(np.uint64)) for _ in range(12)]
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in sets[7:]] for a in sets[:7]]
    assert shared_counts(sets[:7], sets[7:]).tolist() == want


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_join_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("theolens.llm.ngram_join.BLOCK_NGRAMS", block)
    rng, texts = random.Random(5), []
    for _ in range(6):
        base = words(rng, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "", "", "!", "two words", "Two words!", " ".join(words(rng, 3000))]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(900, None, "a"), (None, texts[0], "a"), (3, texts[3], "b")]
    sets = [grams(t) for t in texts]
    linked = {i: {j for j, b in enumerate(sets) if j != i and len(a & b) / len(a | b) >= 0.8} for i, a in enumerate(sets)}
    root = {i: i for i in linked}
    for _ in texts:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in root}
    got = {r.doc_id: r for r in ngram_join(docs(spark, rows)).collect()}
    assert {i: (got[i].class_id, got[i].links) for i in linked} == {i: (root[i], len(linked[i])) for i in linked}
    assert got[73].copy_of == 0 and (got[900].class_id, got[900].links) == (900, 0) and got[None].class_id is None


def test_join_of_no_documents(spark):
    assert ngram_join(docs(spark, [])).collect() == []


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(2, 41)} | {100 + k: 100 for k in range(1, 30)}


# --- benchmark decontamination

# An invented question and variants of it.
QUESTION = "After lunch Anna Berg buys 12 apples for 3 euros and gives 12 pears to her brother while the shop is still open"


def leaks(spark, texts, items, **kw):
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, window string")
    found = find_benchmark(docs(spark, [(i, t, "a") for i, t in texts]), bench, **kw).collect()
    return {(r.doc_id, r.item_id): r.verbatim for r in found}


def test_finds_verbatim_and_reworded_parameters(spark):
    rng = random.Random(2)
    around = lambda text: " ".join([*words(rng, 80), "end.", text + ".", *words(rng, 50)])
    other = QUESTION.replace("Anna Berg", "Tom").replace("12", "40").replace("3 euros", "9 dollars")
    uneven = QUESTION.replace("12 apples", "40 apples").replace("12 pears", "17 pears")
    texts = [(1, around(QUESTION)), (2, around(other)), (3, around(uneven)), (4, around("nothing here")), (5, None),
             (6, ""), (7, QUESTION), (7, QUESTION), (8, around(" ".join(QUESTION.split()[:9])))]
    items = [(1, QUESTION), (1, QUESTION), (2, None), (3, ""), (4, "one two three")]
    assert leaks(spark, texts, items) == {(1, 1): True, (2, 1): False, (7, 1): True}


def test_finds_other_names_at_the_start_of_sentences(spark):
    # Made-up sums; the second text has other words between the names.
    item = "Anna has 12 apples. Anna gives 3 to Ben. Anna eats 2."
    texts = [(1, item.replace("Anna", "Tom")), (2, "Anna sells 12 apples. Anna takes 3 from Ben. Anna wants 2."),
             (3, "Yesterday " + item.replace("Anna", "Tom")), (4, item)]
    assert leaks(spark, texts, [(1, item)]) == {(1, 1): False, (3, 1): False, (4, 1): True}


def test_finds_copies_of_sums_and_in_other_letter_case(spark):
    total = "Compute 12 + 30 + 45 - 7"
    texts = [(1, f"Now try this one. {total}. Good luck"), (2, QUESTION.upper()), (3, QUESTION.lower()),
             (4, "Compute 12 - 30 - 45 + 7"), (5, "Compute 13 + 31 + 46 - 8")]
    assert leaks(spark, texts, [(1, total), (2, QUESTION)]) == {(1, 1): True, (2, 2): True, (3, 2): True}


def test_finds_a_long_passage_of_a_longer_item(spark):
    rng = random.Random(8)
    item = words(rng, 150)
    around = lambda part: " ".join([*words(rng, 40), *part, *words(rng, 40)])
    changed = [*item[40:55], "other", *item[56:71]]
    texts = [(1, around(item[50:110])), (2, around(item[50:69])), (3, around(item[50:70])), (4, around(changed))]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = find_benchmark(docs(spark, [(i, t, "a") for i, t in texts]), bench).collect()
    assert {r.doc_id: r.coverage for r in got} == {1: 53 / 143, 3: 13 / 143}


def test_short_items_and_empty_tables(spark):
    assert leaks(spark, [(1, "so many words before one two three four five six and after")],
                 [(1, "one two three four five six")]) == {(1, 1): True}
    assert leaks(spark, [], [(1, QUESTION)]) == {} == leaks(spark, [(1, QUESTION)], [])


def test_finds_short_items_as_whole_texts_and_scripts_without_spaces(spark):
    question = "小明有十二个苹果，他给了妹妹三个，请问他现在还剩下多少个苹果？"
    texts = [(1, "What is 7*8?"), (2, "What is 7*8? It is 56, as everybody knows."), (3, "前面的文字。" + question + "后面的文字。"),
             (4, "小明有一只猫，他每天早上都给它喂食，然后去学校上课。"), (5, "what  IS 7*8?"), (6, "7*8?")]
    assert leaks(spark, texts, [(1, "What is 7*8?"), (2, question)]) == {(1, 1): True, (5, 1): True, (3, 2): True}
    assert leaks(spark, texts, [(1, "What is 7*8?")]) == {(1, 1): True, (5, 1): True}
