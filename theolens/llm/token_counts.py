"""Token counts that follow edits without encoding whole documents again.

A document's text is split into pre-tokens, whose byte-pair tokens don't depend
on each other.  A segment tree over runs of pre-tokens holds the characters and
tokens below each node.  An edit re-encodes the runs it touches and as much
context as it takes for the old and new splits to agree again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.llm.words import Codes

#: Splits text into pre-tokens, as the byte-level vocabularies expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens per leaf of a new tree.
LEAF = 64
#: Unchanged characters that decide where a split before them ends.
CONTEXT = 4


class Counter:
    """Counts the tokens of pre-tokens with a vocabulary of ``base64-token rank`` lines."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.pattern = regex.compile(PATTERN)
        self.known = Codes(lambda piece: len(encoding.encode_ordinary(piece)))

    def tokens(self, pieces: list[str]) -> int:
        return sum(map(self.known.__getitem__, pieces))


@dataclass
class TokenTree:
    """Sums of characters and tokens in heap order: node ``i`` has the children ``2 i`` and ``2 i + 1``."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        pieces = counter.pattern.findall(text)
        runs = [pieces[at : at + LEAF] for at in range(0, len(pieces), LEAF)]
        leaves = 1 << max(len(runs) - 1, 0).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        tree.put(0, [(sum(map(len, run)), counter.tokens(run)) for run in runs])
        return tree

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def put(self, first: int, leaves: list[tuple[int, int]]) -> None:
        """Replaces leaves from ``first`` on and updates the sums above them."""
        low = self.leaves + first
        high = low + len(leaves) - 1
        for at, (chars, tokens) in enumerate(leaves, low):
            self.chars[at], self.tokens[at] = chars, tokens
        while low > 1 and leaves:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = sums[2 * low : 2 * high + 2].reshape(-1, 2).sum(1)

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf with the character at ``offset`` (the last with text, at the end) and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if offset - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, removed: int, added: str, counter: Counter) -> tuple[str, int]:
        """Applies an edit; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        text, old = text[:start] + added + text[end:], text
        moved = len(text) - len(old)
        first, begin = self.leaf_at(start)
        while first and (start - begin < CONTEXT or old[begin:start].isspace()):
            first -= 1
            begin -= int(self.chars[self.leaves + first])
        last, border = first, begin + int(self.chars[self.leaves + first])
        pieces, done = [], begin
        for match in counter.pattern.finditer(text, begin):
            pieces.append(match[0])
            done = match.end()
            while border < done - moved and last + 1 < self.leaves:
                last += 1
                border += int(self.chars[self.leaves + last])
            if border == done - moved and border >= end:
                break
        else:
            last = self.leaves - 1
        each = -(-len(pieces) // (last - first + 1))
        runs = [pieces[k * each : (k + 1) * each] for k in range(last - first + 1)]
        self.put(first, [(sum(map(len, run)), counter.tokens(run)) for run in runs])
        return text, done - begin


def _ranks(docs: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_token_trees(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and text of each document with its token tree, in ``tree_chars`` and ``tree_tokens``.

    ``vocabulary`` is a file of token ranks.  The number of tokens is the second
    element of ``tree_tokens``; an empty or NULL text has 0.
    """
    ranks = _ranks(docs, vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks.value)
        for frame in frames:
            trees = [TokenTree.of(t or "", counter) for t in frame[text_col]]
            yield frame.assign(tree_chars=[t.chars for t in trees], tree_tokens=[t.tokens for t in trees])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(
        run, f"`{id_col}` {kind}, `{text_col}` string, tree_chars array<long>, tree_tokens array<long>")


def recount(edited: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The text, tree and token counts of documents after their ``edits``.

    Takes rows of ``with_token_trees`` with ``edits``, an array of (start, removed, added):
    from the character ``start`` on, ``removed`` characters give way to the text ``added``.
    Edits apply one after the other, each to the text that the last one left.
    Positions beyond the text mean its end; NULL edits change nothing, and a NULL
    text counts as empty.  ``reencoded`` is the number of characters encoded again.
    """
    ranks = _ranks(edited, vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks.value)
        for frame in frames:
            out = []
            for key, text, chars, tokens, *edits in frame.itertuples(index=False):
                tree, text, again = TokenTree(np.array(chars), np.array(tokens)), text or "", 0
                for start, removed, added in zip(*(() if x is None else x for x in edits), strict=True):
                    text, touched = tree.edit(text, int(start or 0), int(removed or 0), added or "", counter)
                    again += touched
                out.append((key, text, tree.chars, tree.tokens, int(tokens[1]), int(tree.tokens[1]), again))
            yield pd.DataFrame(out, columns=[id_col, text_col, "tree_chars", "tree_tokens", "tokens_before",
                                             "tokens_after", "reencoded"])
    kind = edited.schema[id_col].dataType.simpleString()
    whole = lambda name: F.transform(f"edits.{name}", lambda x: F.coalesce(x, F.lit(0))).alias(name)
    return edited.select(id_col, text_col, "tree_chars", "tree_tokens", whole("start"), whole("removed"),
                         F.col("edits.added").alias("added")).mapInPandas(
        run, f"`{id_col}` {kind}, `{text_col}` string, tree_chars array<long>, tree_tokens array<long>, "
             "tokens_before long, tokens_after long, reencoded long")
