"""The source mix, vector search, URL filter and token counts against direct computations."""

from __future__ import annotations

import os
import random

import numpy as np

from theolens.llm.mixture import mix_sources
from theolens.llm.token_counts import Counter, TokenTree, recount, with_token_trees
from theolens.llm.url_filter import judge_urls
from theolens.llm.vector_search import top_k


def water_fill(sizes, weights=(5, 2, 1), share=1.5):
    """Shares words by weight; what exceeds twice a source's own goes back to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else level * weight[s] for s in full or open_}
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(1, 4) for _ in range(int(rng.paretovariate(1) * 20) % 900)),
             rng.choice(["a", "a", "a", "B", "é", None, "z"])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "only empty"), (2002, "a\u00a0b \x1c c\x0bd", "a")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, *_ in rows)
    source = {i: s for i, _, s in rows}
    sizes, taken = {}, {}
    for r in got:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken == r.copies * r.size <= 2 * r.size
    target = water_fill(sizes)
    for r in got:
        assert abs(r.target - target[source[r.doc_id]]) < 1e-6 * max(target.values())
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - target[s]) <= 0.005 * target[s] + 1 for s in target)
    assert {r.doc_id: r.size for r in got if r.doc_id >= 2000} == {2000: 0, 2001: 0, 2002: 4}
    assert {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()} == {(r.doc_id, r.taken) for r in got}


def test_mix_of_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.choice([rng.normal(size=6), np.round(rng.normal(size=6))])]) for i in range(700)]
    rows += [(700 + i, rows[50][1]) for i in range(30)]  # ties
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (1200, [2.0]), (1250, []),
           (None, [1.0] * 6), rows[3]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, id int")
    stored = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))).astype(int)
              for i, v in rows + odd[4:6]}
    want = {(q, k + 1, i, -s) for q in stored if q % 50 == 0
            for k, (s, i) in enumerate(sorted((-int(stored[q] @ v), i) for i, v in stored.items() if i != q)[:5])}
    assert {tuple(r) for r in top_k(vectors, pivots=6, rings=4).collect()} == want


def test_top_k_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(few).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(few.limit(0)).collect() == []


def test_url_verdicts(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "b.com/x/": "block"}
    urls = ["http://A.NET/en/1", "https://w.a.net/EN/1?q", "http://anet/", "x://a.net", "http://a.net?/en/", None, "", "a.net/en/",
            "http://b.com/x/1#f", "http://bb.com/x/1", "http://B.com/y/1", "http://É.net/", "http://a.net/en/u://v"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.net", "/en/1", "a.net/en/", "allow"), 1: ("w.a.net", "/EN/1", "net/", "block"), 2: ("anet", "/", None, "allow"),
        3: ("a.net", "", None, "allow"), 4: ("a.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("b.com", "/x/1", "b.com/x/", "block"), 9: ("bb.com", "/x/1", None, "allow"),
        10: ("b.com", "/y/1", None, "allow"), 11: ("É.net", "/", "net/", "block"), 12: ("a.net", "/en/u://v", "a.net/en/", "allow")}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_mostly_blocked_templates_are_rejected(spark):
    rules = {f"shop.com/{name}/ads": "block" for name in "abcdefgh"}
    urls = [f"http://shop.com/{name}/ads-{k}" for name in "abcdefgh" for k in range(3)]
    urls += ["http://shop.com/zz/page-9", "http://shop.com/about", "http://other.com/a/b-1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, min_share=0.3).collect()}
    assert got == {k: "block" for k in range(25)} | {25: "allow", 26: "allow"}


def test_sections_do_not_answer_for_each_other(spark):
    names = ["de", *(f"part-{x}" for x in "abcdefghijklmnopqrstuvwx")]
    urls = [f"http://{host}.com/{x}/{k}" for host, n in (("big", 40), ("small", 5)) for x in names for k in range(n)]
    urls += [f"http://ids.com/u/{k}" for k in [7] * 5 + list(range(10, 30))]
    rules = {"big.com/de/": "block", "small.com/de/": "block", "ids.com/u/7": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id] for r in judge_urls(pages, rules).collect() if r.verdict == "block"}
    assert got == {x for x in urls if "/de/" in x or x.endswith("/u/7")}


def test_pages_are_told_apart_as_deep_as_the_longest_rule(spark):
    urls = [f"http://deep.com/a/b/c/d/{x}/{k}" for x in ("ads", "news") for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, {"deep.com/a/b/c/d/ads/": "block"}).collect()}
    assert got == {k: "block" if k < 20 else "allow" for k in range(40)}


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edited_counts_equal_fresh_counts():
    with open(vocabulary(), "rb") as file:
        counter = Counter(file.read())
    rng, parts = random.Random(8), [" ", "\n", "a", "'", "l", "'ll", "9", "é", "..", "word ", "\t\n ", "'s", "   "]
    for _ in range(60):
        text = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 50, 2500])))
        tree = TokenTree.of(text, counter)
        for _ in range(6):
            start, removed = rng.randint(-1, len(text) + 2), rng.choice([0, 1, 7, 400])
            added = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 30])))
            begin = min(max(start, 0), len(text))
            want = text[:begin] + added + text[begin + removed :]
            text, _ = tree.edit(text, start, removed, added, counter)
            assert text == want and tree.chars[1] == len(text)
            assert tree.tokens[1] == counter.tokens(counter.pattern.findall(text))


def test_recount_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two " * 3000), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    trees = with_token_trees(docs, vocabulary())
    edits = spark.createDataFrame([(1, [(5, 3, "ten"), (None, None, None)]), (2, [(0, 0, "new")]), (3, None)],
                                  "doc_id long, edits array<struct<start:int,removed:int,added:string>>")
    got = {r.doc_id: r for r in recount(trees.join(edits, "doc_id"), vocabulary()).collect()}
    assert got[1].text.startswith("one tten") and got[1].reencoded < 1500
    assert got[2].text == "new" and got[2].tokens_before == 0 < got[2].tokens_after and got[3].tokens_after == 0
    assert recount(trees.join(edits, "doc_id").limit(0), vocabulary()).collect() == []
