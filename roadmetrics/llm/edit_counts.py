"""Token counts that follow edits of a text.

Each document keeps a segment tree over runs of pre-tokens: its leaves hold the
characters and tokens of a run, inner nodes the sums of their subtrees. An edit
finds its place by descending the character sums, splits and encodes the text
again from the last safe leaf before it until a new split meets an old leaf
border after it, and updates the sums above the leaves it changed. Words never
join tokens across a split, so the total is that of a full recount.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.bpe import WORDS, Tokenizer, split_words, tokenizer
from roadmetrics.llm.tables import in_small_batches

LEAF = 32
"""Pre-tokens in a leaf when a tree is built."""

_AHEAD = 2
"""Characters after its end that a split depends on."""

TREE = "struct<chars: array<int>, tokens: array<int>>"


class CountTree:
    """Characters and tokens in heap order: node i has the children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, known: Tokenizer) -> CountTree:
        words = _split(text, known)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if any(s in text for s in known.special):
            tokens = np.fromiter((_tokens(w, known) for w in words), np.int64, len(words))
        else:
            tokens = np.fromiter(map(len, map(known.known.__getitem__, words)), np.int64, len(words)) // 4
        starts = np.arange(0, len(words), LEAF)
        tree = cls(*(np.zeros(2 << max(0, len(starts) - 1).bit_length(), np.int64) for _ in range(2)))
        if len(starts):
            tree.chars[tree.leaves : tree.leaves + len(starts)] = np.add.reduceat(sizes, starts)
            tree.tokens[tree.leaves : tree.leaves + len(starts)] = np.add.reduceat(tokens, starts)
        width = tree.leaves
        while width > 1:
            for sums in (tree.chars, tree.tokens):
                sums[width // 2 : width] = sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            width //= 2
        return tree

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, inserted: str, known: Tokenizer) -> tuple[str, int]:
        """Replace text[start:end]; gives the new text and the characters that were encoded again."""
        new, moved = text[:start] + inserted + text[end:], len(inserted) - (end - start)
        if any(s in text or s in new for s in known.special):  # these cut a text before it is split: count it anew
            whole = CountTree.build(new, known)
            self.__init__(whole.chars, whole.tokens)
            return new, len(new)
        first, begin = self.leaf(max(0, start - _AHEAD))
        last, border = first, begin + int(self.chars[self.leaves + first])
        at, tokens = begin, 0
        for match in WORDS.finditer(new, begin):
            while last + 1 < self.leaves and (border < end or border + moved < match.start()):
                last += 1
                border += int(self.chars[self.leaves + last])
            if border >= end and match.start() == border + moved and match.start() > begin:
                break
            tokens += _tokens(match[0], known)
            at = match.end()
        else:
            last = self.leaves - 1
        self._set(first, at - begin, tokens)
        for leaf in range(first + 1, last + 1):
            if self.chars[self.leaves + leaf]:
                self._set(leaf, 0, 0)
        return new, at - begin

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.leaves + leaf
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2


def _split(text: str, known: Tokenizer) -> list[str]:
    """Pre-tokens of a text, special strings whole."""
    if not (known.split and any(s in text for s in known.special)):
        return split_words(text)
    return [w for part in known.split.split(text) for w in ([part] if part in known.special else split_words(part))]


def _tokens(word: str, known: Tokenizer) -> int:
    return 1 if word in known.special else len(known.known[word]) // 4


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add the token count of each whole text and the tree that later edits update.

    Adds n_tokens and tree; existing columns of these names are replaced. Null
    and empty texts have no tokens.
    """
    @F.pandas_udf(TREE)
    def build(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = tokenizer(vocabulary)
        for part in parts:
            trees = [CountTree.build(text or "", known) for text in part]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return in_small_batches(docs).withColumn("tree", build(F.col("text").cast("string"))).withColumn("n_tokens", F.col("tree.tokens")[1].cast("bigint"))


def recount(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each document's edits to its text, tree and token count.

    ``docs`` is a result of ``count_tokens`` with a column edits: an array of
    struct<start: bigint, end: bigint, text: string>, applied in order, each to
    the text that the one before it left. Places beyond the text mean its end;
    null arrays, edits and texts change nothing or insert nothing. Also adds
    encoded_chars, the characters that were encoded again.
    """
    @F.pandas_udf(f"struct<text: string, tree: {TREE}, encoded: bigint>")
    def apply(parts: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = tokenizer(vocabulary)
        for texts, trees, edits in parts:
            out = []
            for text, chars, tokens, changes in zip(texts, trees.chars, trees.tokens, edits):
                tree, new, encoded = CountTree(np.array(chars, np.int64), np.array(tokens, np.int64)), text or "", 0
                for change in [c for c in (changes if changes is not None else []) if c is not None]:
                    start = min(max(change["start"] or 0, 0), len(new))
                    end = min(max(change["end"] or 0, start), len(new))
                    new, size = tree.edit(new, start, end, change["text"] or "", known)
                    encoded += size
                out.append((new if text is not None or new else None, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(out, columns=["text", "tree", "encoded"])

    changed = in_small_batches(docs).withColumn("_changed", apply(F.col("text").cast("string"), "tree", "edits"))
    return changed.withColumns({
        "text": F.col("_changed.text"), "tree": F.col("_changed.tree"), "encoded_chars": F.col("_changed.encoded"),
        "n_tokens": F.col("_changed.tree.tokens")[1].cast("bigint")}).drop("_changed")
