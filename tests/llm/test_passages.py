"""Repeated passages, dataset manifests and conversation repair against direct computations."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from theolens.llm import dialogue, repeats
from theolens.llm.manifest import folded, merkle_manifest, proof_digest, row_digest

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def repeated_bytes(texts: list[tuple[int, bytes]], length: int) -> dict[int, set[int]]:
    """Positions covered by a passage that was seen before, text by text."""
    seen, found = set(), {}
    for key, text in sorted(texts):
        found[key] = set()
        for at in range(len(text) - length + 1):
            if text[at : at + length] in seen:
                found[key] |= set(range(at, at + length))
            seen.add(text[at : at + length])
    return found


@pytest.mark.parametrize("length, rows_per_range", [(20, 300), (33, 10**6)])
def test_cut_repeats_equals_a_search_of_all_passages(spark, monkeypatch, length, rows_per_range):
    monkeypatch.setattr(repeats, "RANGE_ROWS", rows_per_range)
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randrange(1, 60)))
    shared = [word() + word() + word() for _ in range(6)]
    texts = ["".join(rng.choice([word(), rng.choice(shared)]) for _ in range(rng.randrange(9))) for _ in range(150)]
    texts += [texts[3]] * 40 + ["a" * 500, "ab" * 200, "", None, "x" * (length - 1)]
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    want = repeated_bytes([(i * 3, (t or "").encode()) for i, t in enumerate(texts)], length)
    got = repeats.cut_repeats(docs, length).collect()
    assert len(got) == len(texts)
    for r in got:
        text = (texts[r.doc_id // 3] or "").encode()
        assert r.n_bytes == len(text)
        assert {x for span in r.removed for x in range(span.start, span.end)} == want[r.doc_id]
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
        assert bytes(r.kept) == bytes(c for at, c in enumerate(text) if at not in want[r.doc_id])


def test_texts_longer_than_a_piece_are_compared_whole(spark):
    rng = np.random.default_rng(5)
    body = "".join(map(chr, rng.integers(97, 123, repeats.PIECE + 5_000)))
    docs = spark.createDataFrame([(1, body), (2, "start" + body[100:] + "end")], "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert not got[1].removed and bytes(got[2].kept) == b"startend"


def test_rows_without_an_id_of_their_own_come_back_whole(spark):
    text = "a passage that is long enough to be found again, " * 4
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text[:120])], "doc_id long, text string")
    got = repeats.cut_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 196), (1, 196), (1, 196), (2, 120)]
    assert repeats.cut_repeats(docs.limit(0)).collect() == []


def test_multikey_order_sorts_rows():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, n, 50_000) for n in (3, 2, 40, 10**9)]
    assert (repeats.multikey_order(keys, small=50) == np.lexsort(keys[::-1])).all()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """The root of a list of digests, and for each the siblings before and after it per level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    proofs[i].append(("".join(nodes[run[0] : j]), "".join(nodes[j + 1 : run[-1] + 1])))
        nodes, below = [sha(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_equals_a_tree_built_in_memory(spark, fanout):
    rng = random.Random(fanout)
    rows = [(i, rng.choice(["a", "a", "a", "é", None, "B"]), rng.choice([None, "", "text", "more\ntext"])) for i in range(130)]
    rows += [(None, "single", "x"), (7, "a", "a second row with this id")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "id int, site string, text string, root string")
    leaves = docs.withColumns({"leaf": row_digest("id", "site", "text"), "other": row_digest("id", "site", "id")})
    made = merkle_manifest(leaves, "site", "id", fanout=fanout)
    got = {(r.id, r.leaf): r for r in made.withColumns({
        "same": folded("leaf"), "changed": folded("other"), "digest": proof_digest()}).collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for i, site, text in rows:
        groups.setdefault(site, []).append((i is not None, i or 0, sha(part(i), part(site), part(text)), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda x: x[:3])], fanout) for s in names}
    root, upper = tree([lower[s][0] for s in names], fanout)
    assert len(got) == len(rows)
    for s, above in zip(names, upper):
        for (_, _, leaf, i), below in zip(sorted(groups[s], key=lambda x: x[:3]), lower[s][1]):
            r = got[i, leaf]
            assert (r.subroot, r.root, [(p.before, p.after) for p in r.proof]) == (lower[s][0], root, below + above)
            assert r.same == root != r.changed and r.digest == sha(*(x for p in below + above for x in p))


def test_manifest_of_no_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], "id int, site string, leaf string"), "site", "id").collect() == []


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit text and lines of the best repair, by a search over every state in the order of (cost, audit)."""
    then = {"user": {0: 2, 1: 2, 3: 2}, "assistant": {2: 3}, "system": {0: 1}}
    heap, done = [(0, "", 0, 0, [])], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, audit, lines
        if (at, state) in done:
            continue
        done.add((at, state))
        go = lambda more, edit, step, role, text: heapq.heappush(
            heap, (cost + more, audit + edit, at + step, then[role][state], [*lines, f"{role}:{text}"]))
        role, text, fault = turns[at] if at < len(turns) else (None, None, "blank")
        for new in ("user", "assistant"):
            if state in then[new]:
                go(3, "I", 0, new, "")
                if fault not in ("blank", "duplicate"):
                    go(3 + 3 * (fault == "truncated"), "R", 1, new, text)
        if fault not in ("blank", "duplicate") and state in then.get(role, {}):
            go(3 * (fault == "truncated"), "K", 1, role, text)
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))


@pytest.mark.parametrize("block", [2, 64])
def test_repair_equals_a_search_of_all_edits(spark, monkeypatch, block):
    """The turns are made up for the test."""
    monkeypatch.setattr(dialogue, "BLOCK", block)
    rng = random.Random(block)
    rows, want = [], {}
    for conv in range(60):
        said, turns, seen = [], [], set()
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([f"Line {turn}.", f"Line {turn}!  \n", "Again?", f"cut {turn}", " \t", None])
            said.append((conv, turn, role, text))
            role, text = role or " ", text or " "
            end = text.rstrip(dialogue.SPACE)
            turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen
                          else None if end[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        rows += said
        cost, audit, lines = cheapest(turns)
        faults = [f for _, _, f in turns]
        changes = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        want[conv] = (0, *map(faults.count, ("blank", "duplicate", "truncated")),
                      sum(c not in ("su", "ua", "au") for c in changes), cost, audit, sha("\n".join(lines)))
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, at int")
    got = {r[0]: tuple(r)[1:] for r in dialogue.repair_report(table).collect()}
    assert got == want


def test_repaired_turns_come_in_order(spark):
    """The turns are made up for the test."""
    rows = [(None, None, "assistant", "Hello."), (None, 4, "user", "Why?"), (None, 9, "user", "Because"), (1, 1, "user", " ")]
    done = dialogue.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = [tuple(r) for r in done.repaired.filter("conv is null").orderBy("place").select("turn", "role", "text", "edit").collect()]
    assert got == [(None, "user", "", "I"), (None, "assistant", "Hello.", "K"), (4, "user", "Why?", "K"),
                   (9, "assistant", "Because", "R")]
    assert done.repaired.filter("conv = 1").count() == 0
    empty = dialogue.repair_report(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert empty.collect() == []
