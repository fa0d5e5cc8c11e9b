"""Cuts out passages that occur earlier in the corpus, found among its sorted suffixes.

Sorting every suffix would move the corpus a hundred times over.  So suffixes
first stand for runs of neighbouring passages that share an anchor: the part of
a passage with the smallest hash, which copies of the passage share wherever
they stand.  Only where a run is repeated in part do its passages get suffixes
of their own.

Suffixes are known by two leading tokens.  Splitters drawn from a sample deal
them into ranges, each range is sorted by multikey quicksort, and ranges that
meet inside equal tokens are compared across their boundary.  Splitters may fall
between equal suffixes, so a passage that every document holds fills many ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from theolens.llm.storage import light, saved
from theolens.llm.words import FACTOR, mixed

#: Bytes of a text that are hashed together; longer texts are read in overlapping pieces.
PIECE = 1 << 18
#: Suffixes that one task sorts in memory.
RANGE_ROWS = 1_000_000
#: Bytes of text whose suffixes place the splitters.
SAMPLE_BYTES = 4_000_000
#: A run of passages is one number: its first start times this, plus how many further starts it has.
STARTS = 1 << 12
#: Tokens, text and run of a suffix; suffixes of one range travel together, compressed.
SUFFIX = (np.int64, np.int32, np.int64, np.int64)
PACKED = "range int, suffixes binary"
FOUND = "range int, edge int, state int, lead long, rest int, id long, run long"
UNIQUE, SHARED, REPEATED = range(3)


class Hasher:
    """Hashes any substring of a piece of text in constant time, from sums over its beginnings."""

    def __init__(self) -> None:
        back = np.uint64(pow(int(FACTOR), -1, 1 << 64))
        powers = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(PIECE, base)]))
        self.up, self.down = powers(FACTOR), powers(back)
        self.value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def read(self, piece: np.ndarray) -> None:
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(self.value[piece] * self.up[: len(piece)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the smallest (the first of equal ones)."""
    marked = grams >> np.uint64(20) << np.uint64(20) | np.arange(len(grams), dtype=np.uint64)
    full = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(grams)] = marked
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    count = len(grams) - width + 1
    low = np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])
    return (low & np.uint64((1 << 20) - 1)).astype(np.int64)


def anchored_runs(text: Hasher, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Tokens, first start and number of further starts of each run of passages with one anchor.

    The first token is the anchor, which every passage of the run contains; the
    second is all that the run covers, with the anchor's place in it.
    """
    half = length // 2
    start = np.arange(size - half + 1)
    grams = text.of(start, start + half)
    anchor = anchors(grams, length - half + 1)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    place = mixed(((at - first) * STARTS + last - first + 1).astype(np.uint64))
    return grams[at], mixed(text.of(first, last + length) ^ place), first, last - first


def single_passages(text: Hasher, runs: np.ndarray, offset: int, size: int, length: int) -> tuple[np.ndarray, ...]:
    """The same for each single passage of ``runs`` that lies in the piece of text at ``offset``."""
    first, more = runs // STARTS - offset, runs % STARTS
    inside = (first >= 0) & (first + more + length <= size)
    first, more = first[inside], more[inside] + 1
    start = np.repeat(first - np.cumsum(more) + more, more) + np.arange(more.sum())
    half = start + length // 2
    return text.of(start, half), text.of(half, start + length), start, np.zeros(len(start), np.int64)


def pieces(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offsets and bytes of the pieces of a text; every passage lies in exactly one."""
    for offset in range(0, len(data) - length + 1, PIECE - length + 1):
        yield offset, np.frombuffer(data, np.uint8, min(PIECE, len(data) - offset), offset)


def pack(rows: list[np.ndarray], splitters: list[np.ndarray]) -> pd.DataFrame:
    """Suffixes as one compressed row per range."""
    dealt = range_of(rows, splitters)
    order = np.argsort(dealt, kind="stable")
    ranges, first = np.unique(dealt[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return pd.DataFrame({"range": ranges.astype(np.int32), "suffixes": [
        zstandard.compress(b"".join(column[part].tobytes() for column in rows), 1) for part in parts]})


def unpack(packed: Iterator[bytes]) -> list[np.ndarray]:
    """The columns of :func:`pack` again."""
    columns: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in SUFFIX]
    width = [np.dtype(kind).itemsize for kind in SUFFIX]
    for data in map(zstandard.decompress, packed):
        count, at = len(data) // sum(width), 0
        for column, kind, size in zip(columns, SUFFIX, width, strict=True):
            column.append(np.frombuffer(data, kind, count, at))
            at += count * size
    return [np.concatenate(column) for column in columns]


def _suffixes(length: int, splitters: list[np.ndarray]):
    """The suffixes of each text: for all its anchors, or for the passages of its ``runs``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, out, held = Hasher(), [], 0
        packed = lambda: pack([np.concatenate(c) for c in zip([np.zeros(0, k) for k in SUFFIX], *out, strict=True)], splitters)
        for frame in frames:
            chosen = frame["runs"] if "runs" in frame else [None] * len(frame)
            for key, data, runs in zip(frame["id"], frame["data"], chosen, strict=True):
                data = data if runs is None else zstandard.decompress(data)
                for offset, piece in pieces(data, length):
                    text.read(piece)
                    lead, rest, first, more = (
                        anchored_runs(text, len(piece), length) if runs is None
                        else single_passages(text, np.asarray(runs, np.int64), offset, len(piece), length))
                    out.append((lead.view(np.int64), (rest >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                np.full(len(lead), key, np.int64), (first + offset) * STARTS + more))
                    held += len(lead)
                    if held > 400_000:
                        yield packed()
                        out, held = [], 0
        yield packed()
    return run


def multikey_order(keys: list[np.ndarray], small: int = 20_000) -> np.ndarray:
    """The order of rows by their tokens: split by the token of a pivot, and go on to the next token where it is equal."""
    order = np.arange(len(keys[0]))
    todo = [(0, len(order), 0)]
    while todo:
        start, end, depth = todo.pop()
        if end - start < 2 or depth == len(keys):
            continue
        rows = order[start:end]
        if len(rows) <= small:
            order[start:end] = rows[np.lexsort([key[rows] for key in keys[: depth - 1 if depth else None : -1]])]
            continue
        token = keys[depth][rows]
        drawn = np.sort(token[:: len(token) // 100 + 1])
        pivot = drawn[len(drawn) // 2]
        less, more = token < pivot, token > pivot
        order[start:end] = np.concatenate([rows[less], rows[~less & ~more], rows[more]])
        low, high = start + int(less.sum()), end - int(more.sum())
        todo += [(start, low, depth), (low, high, depth + 1), (high, end, depth)]
    return order


def range_of(rows: list[np.ndarray], splitters: list[np.ndarray]) -> np.ndarray:
    """How many splitters are not above each row."""
    found = np.searchsorted(splitters[0], rows[0], "left")
    tied = np.flatnonzero(found != np.searchsorted(splitters[0], rows[0], "right"))
    both = [np.concatenate([s, r[tied]]) for s, r in zip(splitters, rows, strict=True)]
    order = np.lexsort(both[::-1])
    below = np.cumsum(order < len(splitters[0]))
    mine = order >= len(splitters[0])
    found[tied[order[mine] - len(splitters[0])]] = below[mine]
    return found.astype(np.int32)


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of one sorted range, the repeated and shared suffixes, then those at its ends (``edge`` 1 and 2)."""
    frames = [frame for frame in frames if len(frame)]
    if not frames:
        return
    rows = unpack(data for frame in frames for data in frame["suffixes"])
    order = multikey_order(rows)
    lead, rest, *_ = rows = [column[order] for column in rows]
    other_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
    new = other_lead | np.concatenate([[True], rest[1:] != rest[:-1]])
    kinds = np.bincount(np.cumsum(other_lead) - 1, new)[np.cumsum(other_lead) - 1]
    state = np.where(new, np.where(kinds > 1, SHARED, UNIQUE), REPEATED).astype(np.int32)

    def found(which: np.ndarray, edge: np.ndarray | int) -> pd.DataFrame:
        values = dict(zip(("lead", "rest", "id", "run"), (column[which] for column in rows), strict=True))
        return pd.DataFrame({"range": frames[0]["range"].iloc[0], "edge": edge, "state": state[which], **values})
    yield found(np.array([0, np.flatnonzero(new)[-1]]), np.array([1, 2]))
    which = np.flatnonzero(state > UNIQUE)
    for at in range(0, len(which), 100_000):
        yield found(which[at : at + 100_000], 0)


def _repeated(texts: DataFrame, share: float, length: int) -> DataFrame:
    """Runs of passages in ``texts`` whose suffix is ``REPEATED`` from an earlier one, or only ``SHARED`` in its first token."""
    drawn = texts.filter(F.xxhash64("id") / 2.0**64 + 0.5 <= share).mapInPandas(
        _suffixes(length, [np.zeros(0, kind) for kind in SUFFIX]), PACKED).toPandas()
    keys = unpack(drawn["suffixes"])
    order = multikey_order(keys)
    ranges = math.ceil(len(order) / share / RANGE_ROWS) or 1
    at = order[np.arange(1, ranges) * len(order) // ranges]
    dealt = texts.mapInPandas(_suffixes(length, [key[at] for key in keys]), PACKED)
    found = saved(dealt.repartitionById(ranges, F.col("range")).mapInPandas(_compare, FOUND), "suffixes")
    # There are two rows per range here, so one window holds them all.
    along = Window.orderBy("range", "edge")
    met = lambda token, go: go(token).over(along) == F.col(token)
    state = (F.when((F.col("edge") == 1) & met("lead", F.lag) & met("rest", F.lag), REPEATED)
             .when((F.col("edge") == 1) & met("lead", F.lag) | (F.col("edge") == 2) & met("lead", F.lead),
                   F.greatest("state", F.lit(SHARED))).otherwise(F.col("state")))
    ends = found.filter("edge > 0").withColumn("state", state)
    return found.filter("edge = 0").unionByName(ends).select("id", "run", "state")


def _compressed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(data=[zstandard.compress(data, 1) for data in frame["data"]])


def _merged(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cuts = []
            for runs in frame["runs"]:
                runs = np.sort(np.asarray(runs, np.int64))
                start, end = runs // STARTS, np.maximum.accumulate(runs // STARTS + runs % STARTS + length)
                gap = np.flatnonzero(start[1:] > end[:-1])
                cuts.append(list(zip(start[np.append(0, gap + 1)].tolist(), end[np.append(gap, len(end) - 1)].tolist())))
            yield pd.DataFrame({"of": frame["id"], "removed": [[{"start": a, "end": b} for a, b in c] for c in cuts]})
    return run


@F.pandas_udf(BinaryType())
def _without(data: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: bytes, spans) -> bytes:
        text = zstandard.decompress(text)
        if spans is None:
            return text
        edges = [0, *(x for span in spans for x in (span["start"], span["end"])), len(text)]
        return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return pd.Series([cut(*x) for x in zip(data, removed, strict=True)], dtype=object)


def cut_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of passages that occur earlier in the corpus.

    A passage is any ``length`` bytes of a text's UTF-8 form, and earlier means in a
    text with a smaller id or further up in the same one; overlaps count.  Returned
    are the id, ``n_bytes``, the ``removed`` spans (start, end) in order, and the bytes that
    are ``kept``, which may begin or end inside a character.

    Ids are integers.  A NULL text has no bytes.  An id that is NULL or that several
    rows share names no single text: these rows come back whole, and nothing is
    compared with them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("data"))
    size = rows.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    share = min(1.0, SAMPLE_BYTES / max(size, 1))
    twice = saved(rows.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1 and id is not null").select("id"), "shared-ids")
    texts = rows.filter(F.col("id").isNotNull() & (F.octet_length("data") >= length))
    texts = texts.join(light(twice), "id", "left_anti")

    runs = _repeated(texts, share, length)
    # What is found may be as large as the texts, so both are shuffled, the texts compressed.
    packed = texts.mapInPandas(_compressed, "id long, data binary")
    shared = saved(runs.filter(F.col("state") == SHARED).groupBy("id").agg(F.collect_set("run").alias("runs")), "shared-runs")
    passages = packed.join(shared.hint("merge"), "id")
    found = runs.unionByName(_repeated(passages, share, length)).filter(F.col("state") == REPEATED)
    cuts = saved(found.groupBy("id").agg(F.collect_set("run").alias("runs")).mapInPandas(
        _merged(length), "of long, removed array<struct<start:long,end:long>>"), "repeats")
    whole = rows.select("id", F.coalesce("data", F.lit(b"")).alias("data")).mapInPandas(_compressed, "id long, data binary")
    cut = whole.join(cuts.hint("merge"), F.col("id") == F.col("of"), "left").withColumn("kept", _without("data", "removed"))
    none = F.array().cast("array<struct<start:long,end:long>>")
    size = F.aggregate("removed", F.octet_length("kept").cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.withColumn("removed", F.coalesce("removed", none)).select(
        F.col("id").alias(id_col), size.alias("n_bytes"), "removed", "kept")
