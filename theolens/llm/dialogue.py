"""Repairs the structure of conversations at the least cost, by weighted CYK parsing.

A sound conversation has at most one system turn, at its start, and then pairs
of a user's and an assistant's turn.  The repair grammar derives it from the
turns as they are: its nonterminals say what preceded a span of turns and what
the span ends with, its terminals are the edits of one turn, and its only other
rule joins two neighbouring spans.  Each cell of the chart keeps the cheapest
derivation per nonterminal, ties going to the smallest audit text.  As a
derivation passes every boundary between turns in some state, one split per
span finds the best one: spans of 1, 2, 4 and more turns are joined bottom-up,
so even a conversation that no task could hold is parsed in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.llm.manifest import field
from theolens.llm.storage import saved
from theolens.operators.ranking import numbered

#: ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
#: Turns, or spans of turns, that one group joins.
BLOCK = 64
#: What came last, and what a further turn leads to: u (user), a (assistant) or s (system).
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
Cell = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cheapest derivations of two neighbouring spans together."""
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for end in range(4):
            then = right.get((middle, end))
            if then:
                found = cost + then[0], audit + then[1]
                out[start, end] = min(found, out.get((start, end), found))
    return out


def _inserted() -> Cell:
    """The insertion closure: what empty turns alone lead to."""
    none = {(state, state): (0, "") for state in range(4)}
    one = none | {(a, b): (INSERT, "I") for role in "ua" for a, b in NEXT[role].items()}
    return join_spans(one, one)


@lru_cache
def one_turn(code: str) -> Cell:
    """Edits of one turn with empty turns around it; see :func:`_code`."""
    cell = {(state, state): (DELETE, "D") for state in range(4)}
    if code != "-":
        fault = TRUNCATED if code.isupper() else 0
        cell |= {(a, b): (REROLE + fault, "R") for role in "ua" for a, b in NEXT[role].items()}
        cell |= {(a, b): (KEEP + fault, "K") for a, b in NEXT.get(code.lower(), {}).items()}
    return join_spans(join_spans(_inserted(), cell), _inserted())


def parse(cells: list[Cell]) -> Cell:
    """One cell for a row of neighbouring spans, joined two by two."""
    while len(cells) > 1:
        pairs = [join_spans(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


def _code():
    """A turn in one letter: its role's initial (x: any other), upper case if truncated; - if it has to go."""
    role = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


CELLS = "key string, block long, cells array<struct<start:int,end:int,cost:long,audit:string>>"


def _row(cell: Cell) -> list[dict]:
    return [{"start": a, "end": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in cell.items()]


def _parse_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = lru_cache(10_000)(lambda codes: _row(parse([one_turn(code) for code in codes])))
    for frame in frames:
        yield frame[["key", "block"]].assign(cells=[known("".join(codes)) for codes in frame["codes"]])


def _parse_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    read = lambda cells: {(c["start"], c["end"]): (c["cost"], c["audit"]) for c in cells}
    for frame in frames:
        yield frame[["key", "block"]].assign(cells=[_row(parse([read(span["cells"]) for span in spans])) for spans in frame["spans"]])


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audit texts as one list of steps per block: each given turn's edit and the turns that it leaves, in place."""
    columns = ["key", "block", "steps"]
    for frame in frames:
        out: list[tuple] = []
        for key, audit in zip(frame["key"], frame["audit"], strict=True):
            # User and assistant turns come in pairs, so an odd number of turns starts with a system turn.
            system = (len(audit) - audit.count("D")) % 2
            place, block, steps, left = 0, 0, [], []
            for edit in audit:
                if edit != "D":
                    role = "system" if system and not place else ("user", "assistant")[(place - system) % 2]
                    left.append({"place": place, "role": role, "edit": edit})
                    place += 1
                if edit != "I":
                    if len(steps) == BLOCK:
                        out.append((key, block, steps))
                        block, steps = block + 1, []
                    steps.append({"edit": edit, "left": left})
                    left = []
                if len(out) > 1_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            # Turns put in at the end belong to the last given one.
            steps[-1]["left"] = steps[-1]["left"] + left
            out.append((key, block, steps))
        yield pd.DataFrame(out, columns=columns)


@dataclass(frozen=True)
class Repair:
    """``turns``: the given turns, with ``key``, place ``at`` and ``fault``; ``plans``: ``cost`` and ``audit`` of each
    conversation; ``repaired``: the turns after repair, with their ``place`` and the ``edit`` they come from."""

    turns: DataFrame
    plans: DataFrame
    repaired: DataFrame


def repair(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repair:
    """The cheapest repair of every conversation.

    Turns stand in the order of ``turn_col``, NULL first, then of role and text.  A NULL
    role or text counts as one space.  A turn's ``fault`` is the first that applies:
    ``blank`` (nothing but ASCII white space), ``duplicate`` (same role and text earlier on) or
    ``truncated`` (no full stop, exclamation or question mark at its end).  It may be
    kept (K, free), get the role of a user or an assistant (R, 3) or be deleted (D, 4);
    blank and duplicate turns have to go, and a truncated one that stays costs 3 more.
    Empty turns may be put in anywhere (I, 3).  A NULL conversation id is a
    conversation of its own, and other columns are left out.
    """
    said = rows.select(field(conv_col).alias("key"), F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                       F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    # Long texts would not fit among the sort keys that Spark samples.
    placed = numbered(said, "key", ["turn", "role", F.left("text", F.lit(100)), F.xxhash64("text")])
    first = placed.groupBy("key", "role", F.md5("text")).agg(F.min("at").alias("at")).select("key", "at", F.lit(True).alias("new"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    turns = saved(placed.join(first, ["key", "at"], "left").withColumn("fault", fault).drop("new"), "turns")

    block = lambda at: F.floor(F.col(at) / BLOCK).alias("block")
    codes = F.transform(F.array_sort(F.collect_list(F.struct("at", _code().alias("code")))), lambda turn: turn["code"])
    cells = turns.groupBy("key", block("at")).agg(codes.alias("codes")).mapInPandas(_parse_turns, CELLS)
    blocks = -(-(turns.agg(F.max("of")).first()[0] or 0) // BLOCK)
    while blocks > 1:
        spans = F.array_sort(F.collect_list(F.struct("block", "cells"))).alias("spans")
        cells = (cells.groupBy("key", block("block").alias("wider")).agg(spans).withColumnRenamed("wider", "block")
                 .mapInPandas(_parse_blocks, CELLS))
        blocks = -(-blocks // BLOCK)
    sound = F.filter("cells", lambda c: (c["start"] == START) & c["end"].isin(START, ASSISTANT))
    best = F.array_min(F.transform(sound, lambda c: F.struct(c["cost"].alias("cost"), c["audit"].alias("audit"))))
    plans = saved(cells.select("key", best.alias("best")).select("key", "best.*"), "repair-plans")

    steps = plans.mapInPandas(_steps, "key string, block long, steps array<struct<edit:string,left:array<struct<"
                                      "place:long,role:string,edit:string>>>>")
    edited = turns.withColumn("block", block("at")).join(steps, ["key", "block"])
    left = edited.withColumn("new", F.explode(F.get("steps", (F.col("at") % BLOCK).cast("int"))["left"]))
    edit = F.col("new.edit")
    repaired = left.select("key", "conv", "new.place", F.when(edit != "I", F.col("turn")).alias("turn"),
                           F.when(edit == "K", F.col("role")).otherwise(F.col("new.role")).alias("role"),
                           F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), "new.edit")
    return Repair(turns, plans, repaired)


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each key's lines, which follow one another: only the current one is held."""
    current, digest = None, None
    for frame in frames:
        out = []
        for key, line in zip(frame["key"], frame["line"], strict=True):
            if key != current:
                if digest:
                    out.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(out, columns=["key", "digest"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "digest"])


def repair_report(rows: DataFrame, conv_col: str = "conv_id", **columns: str) -> DataFrame:
    """Per conversation: missing turn numbers, turns by fault, role changes that break the order, and its repair.

    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  See :func:`repair`
    for faults, costs and the letters of ``audit``.
    """
    done = repair(rows, conv_col, **columns)
    role = F.left("role", F.lit(1))
    # A turn and the next one meet under the later one's place.
    pairs = F.explode(F.array(F.struct(F.col("at").alias("at"), role.alias("then"), F.lit(None).cast("string").alias("was")),
                              F.struct((F.col("at") + 1).alias("at"), F.lit(None).cast("string").alias("then"), role.alias("was"))))
    illegal = (done.turns.select("key", pairs.alias("pair")).groupBy("key", "pair.at")
               .agg(F.concat(F.max("pair.was"), F.max("pair.then")).alias("change"))
               .filter(~F.col("change").isin("su", "ua", "au")).groupBy("key").agg(F.count("*").alias("illegal")))
    numbers = done.turns.groupBy("key", "turn").agg(F.first("conv").alias("conv"), *[
        F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    counts = numbers.groupBy("key").agg(
        F.first("conv").alias("conv"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    lines = done.repaired.select("key", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = lines.repartition("key").sortWithinPartitions("key", "place").select("key", "line").mapInPandas(
        _digests, "key string, digest string")
    return (counts.join(done.plans, "key").join(illegal, "key", "left").join(digests, "key", "left").select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"),
        "cost", "audit", F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
