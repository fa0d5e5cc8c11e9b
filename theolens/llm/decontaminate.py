"""Finds benchmark questions in documents, also where their numbers, names or units were changed.

Both sides are reduced to templates: numbers, quantities with a unit and names
become typed placeholders.  Windows of template words are joined on their
hashes, and a match counts only if the placeholders were filled consistently.
Windows of the lower-cased original words find copies that templates miss:
sums, which are mostly numbers, and texts in other letter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from theolens.llm.storage import saved
from theolens.llm.words import FACTOR, Codes, mixed

#: Units that may follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres
    s sec ms min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years
    percent % $ € £ dollar dollars cent cents euro euros km/h mph degrees""".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(\D{0,5})")
#: Scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Han.  Each character is read as a word.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
EDGE = re.compile(r"^[^\w$€£%+-]+|[^\w$€£%]+$")
#: Signs that are words of a sum.
SIGNS = frozenset("+ - − * / × · ÷ = < > ≤ ≥ ^".split())
PLAIN, NAME, AMOUNT, QUANTITY, UNIT, NOTHING, SIGN = range(7)
ENDS = 8
#: Set in the codes of original words, so that their windows match only each other.
ORIGINAL = np.uint64(8)
#: Bits of the filter that spares the join most document windows; 2 MB whatever the benchmark's size.
FILTER_BITS = 24


def token_code(token: str) -> int:
    """The word's hash, with its kind and whether it ends a sentence in the low four bits."""
    core = EDGE.sub("", token)
    ends = ENDS if token[-1] in ".!?:;|。！？" else 0
    number = NUMBER.fullmatch(core)
    if token in SIGNS:
        return xxh3_64_intdigest(token) & ~15 | SIGN
    if not core or not any(c.isalnum() for c in core) and core not in UNITS:
        kind = NOTHING
    elif number:
        kind = QUANTITY if number[1].lower() in UNITS or core[0] in "$€£" else AMOUNT
    elif core.lower() in UNITS:
        kind = UNIT
    else:
        kind = NAME if core[0].isupper() else PLAIN
    return xxh3_64_intdigest(core.lower()) & ~15 | kind | ends


def template(code: np.ndarray, kind: np.ndarray, starts: np.ndarray, named: bool) -> tuple[np.ndarray, ...]:
    """Template words, original words and whether each is a placeholder.

    A capitalised word is a name; one that starts a sentence only if ``named``.
    Adjacent names of a sentence are one name, known by its last word, and a
    number with its unit is one quantity.
    """
    kind = kind.copy()
    if not named:
        kind[(kind == NAME) & starts] = PLAIN
    after = np.zeros(len(kind), np.int8)
    after[1:] = kind[:-1]
    unit = (kind == UNIT) & (after == AMOUNT)
    kind[np.flatnonzero(unit) - 1] = QUANTITY
    kind[kind == UNIT] = PLAIN
    goes_on = np.zeros(len(kind), bool)
    goes_on[:-1] = ((kind == NAME) & (after == NAME) & ~starts)[1:]
    solid = ~unit & ~goes_on
    code, kind = code[solid], kind[solid]
    slot = kind != PLAIN
    return np.where(slot, kind.astype(np.uint64), code), code, slot


def readings(text: str, codes: Codes) -> Iterator[tuple[np.ndarray, ...]]:
    """A text's original words, then its two templates, without and with names at the start of sentences."""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    code = codes.of(text.split())
    kind = (code & np.uint64(7)).astype(np.int8)
    starts = np.ones(len(code), bool)
    starts[1:] = (code[:-1] & np.uint64(ENDS)) > 0
    original = code[kind != NOTHING] & ~np.uint64(15) | ORIGINAL
    yield original, original, np.zeros(len(original), bool)
    solid = (kind != NOTHING) & (kind != SIGN)
    code, kind, starts = code[solid] & ~np.uint64(15), kind[solid], starts[solid]
    for named in (False, True):
        yield template(code, kind, starts, named)


def windows_by_size(codes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the ascending ``sizes`` that fits, with the hashes of all runs of so many codes."""
    h = codes
    for size in range(1, min(sizes[-1], len(codes)) + 1):
        if size > 1:
            h = h[:-1] * FACTOR + codes[size - 1 :]
        if size in sizes:
            yield size, mixed(h)


def _windows(sizes: list[int] | None, n: int, shortest: int, wanted=None):
    """Template windows of each text: whole short texts if ``sizes`` is None, else windows of those sizes."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes(token_code)
        bits = None if wanted is None else wanted.value
        columns = ["id", "reading", "at", "words", "window", "slots"]
        for frame in frames:
            out: list[tuple] = []
            for key, text in zip(frame["id"], frame["text"], strict=True):
                for reading, (canon, words, slot) in enumerate(readings(text, codes)):
                    if reading == 0 and 0 < len(canon) < shortest:
                        # Too short to look for inside other texts; the negative size marks a whole text.
                        (_, whole), = windows_by_size(canon, [len(canon)])
                        out.append((key, 0, 0, -len(canon), int(whole[0].view(np.int64)), canon[:0].view(np.int64)))
                    for size, hashes in windows_by_size(canon, sizes or [min(n, len(canon))]):
                        if size < shortest:
                            continue
                        if bits is None:
                            likely = range(len(hashes))
                        else:
                            low = hashes & np.uint64((1 << FILTER_BITS) - 1)
                            likely = np.flatnonzero(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                        for at in map(int, likely):
                            holds = slot[at : at + size]
                            if 2 * holds.sum() <= size:
                                filled = words[at : at + size][holds].view(np.int64)
                                out.append((key, reading, at, size, int(hashes[at].view(np.int64)), filled))
                if len(out) > 20_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)
    return run


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bit for each value of the low bits of a benchmark window's hash."""
    low = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (items.select(F.shiftright(low, 3).cast("int").alias("byte"),
                         F.expr("shiftleft(1, cast(window & 7 as int))").alias("bit"))
            .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return bits


def longest_passage(found: Column, n: int) -> Column:
    """The words of the longest passage that ``n``-word windows at the positions ``found`` cover without a gap."""
    def longer(run: Column, at: Column) -> Column:
        first = F.when(at - run["last"] <= n, run["first"]).otherwise(at)
        return F.struct(first.alias("first"), at.alias("last"), F.greatest(run["longest"], at - first + n).alias("longest"))
    none = F.struct(F.lit(-n - 1).alias("first"), F.lit(-n - 1).alias("last"), F.lit(0).alias("longest"))
    return F.aggregate(F.array_sort(found), none, longer, lambda run: run["longest"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = 8, min_coverage: float = 0.5, shortest: int = 5,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", min_passage: int = 20) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``coverage`` is the share of the item's ``n``-word template windows found in
    the document, ``verbatim`` whether every placeholder kept its value.  Pairs
    below ``min_coverage`` are left out, unless the document has ``min_passage`` words
    of the item in a row: a long item is given away by a part of it.  Both sides are read word for word and as
    templates with and without names at the start of sentences; the reading that
    covers most counts.  Windows that line up in the document as
    in the item are judged together: each original value must have been replaced
    by one value throughout.

    An item of fewer than ``n`` words is one window; one below ``shortest`` words is
    found only where a whole text consists of it.  In scripts without spaces, each
    character counts as a word.  Template windows with more placeholders than
    words are too general as well; there only the original words match.  NULL texts and ids match nothing; repeated rows count once.
    """
    spark = docs.sparkSession
    schema = "id {}, reading int, at int, words int, window long, slots array<long>"
    pick = lambda df, key, text: df.select(F.col(key).alias("id"), F.col(text).alias("text")).filter(
        "id is not null and text is not null")
    items = pick(benchmark, item_col, item_text_col)
    items = saved(items.mapInPandas(_windows(None, n, shortest), schema.format(items.schema["id"].dataType.simpleString()))
                  .dropDuplicates(["id", "reading", "at", "window"]), "benchmark-windows")
    sizes = sorted(r.words for r in items.filter("words > 0").select("words").distinct().collect())
    texts = pick(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    if items.head(1):
        bits = spark.sparkContext.broadcast(_filter_bits(items))
        found = texts.mapInPandas(_windows(sizes or [n], n, shortest, bits), schema.format(kind))
    else:
        found = spark.createDataFrame([], schema.format(kind))
    totals = items.groupBy(F.col("id").alias("item"), F.col("reading").alias("item_reading")).agg(
        F.countDistinct("at").alias("total"))
    asked = items.select(F.col("id").alias("item"), F.col("reading").alias("item_reading"), F.col("at").alias("item_at"),
                         "window", "words", F.col("slots").alias("item_slots"))
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))))
    # An item has few windows, and each lines up at most once: these lists stay as short as the item.
    lined = (found.join(asked, ["window", "words"])
             .dropDuplicates(["id", "reading", "at", "item", "item_reading", "item_at"])
             .groupBy("id", "reading", "item", "item_reading", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("found"), pairs.alias("filled"))
             .filter(F.size("filled") == F.size(F.array_distinct("filled.item_slots"))))
    same = F.forall("filled", lambda x: x["item_slots"] == x["slots"])
    matched = (lined.groupBy("id", "item", "item_reading")
               .agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"), F.bool_and(same).alias("verbatim"),
                    F.max(longest_passage(F.col("found"), n)).alias("passage"))
               .join(totals, ["item", "item_reading"]).withColumn("coverage", F.size("found") / F.col("total")))
    best = (matched.filter((F.col("coverage") >= min_coverage) | (F.col("passage") >= min_passage)).groupBy("id", "item")
            .agg(F.max(F.struct("coverage", "verbatim")).alias("best")))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.coverage", "best.verbatim")
