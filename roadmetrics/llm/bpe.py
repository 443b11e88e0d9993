"""Byte-pair encoding through a tokenization automaton, and decoding.

The merges of a vocabulary compile into a deterministic automaton whose arcs
are labelled with tokens and whose state is the token read last. It starts as
one arc for every byte between all states. Each merge (u, v), in order, adds a
gadget: the arc v after u goes, and a new label uv comes, which can follow what
u could follow by then and is followed by what could follow v. A token
sequence is the encoding of its bytes exactly if it is a path.

The gadgets are stored as four tables (parts and rank of each label, rank of
each barred pair); whether an arc exists follows from undoing gadgets from the
last one back, and is kept in the transition table once known. Encoding a word
reads the longest label that has an arc from the current state, and steps back
where a path ends. Decoding writes the labels along the path.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.tables import in_small_batches

# How byte-level vocabularies split a text into words before any merge.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")



def _simple_words(letters: str, numbers: str, spaces: str) -> re.Pattern:
    """The same with classes spelled out, for the simpler engine, which splits sooner."""
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def _ranges(kind: str) -> str:
    """Characters below U+10000 of a kind, as ranges of a class."""
    runs = regex.finditer(rf"\p{{{kind}}}+", "".join(map(chr, range(0x10000))))
    return "".join(f"\\u{run.start():04x}-\\u{run.end() - 1:04x}" for run in runs)


# For texts of ASCII characters alone, and of characters below U+10000.
_ASCII_WORDS = _simple_words("A-Za-z", "0-9", r"\t-\r ")
_SHORT_WORDS = _simple_words(*map(_ranges, ("L", "N", "White_Space")))

# Bounds of what a Python worker remembers: about 80 MB of words and 25 MB of arcs.
_CACHE_WORDS = 400_000
_CACHE_LENGTH = 64
_TABLE_ARCS = 200_000


def split_words(text: str) -> list[str]:
    """Words of a text, end to end."""
    if text.isascii():
        return _ASCII_WORDS.findall(text)
    short = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return (_SHORT_WORDS if short else WORDS).findall(text)


class MergeAutomaton:
    """Automaton over token numbers; ``labels`` are the bytes of each token."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int]]):
        """``merges`` holds pairs of token numbers in rank order; each must make a token of its own."""
        self.labels = labels
        number = {label: i for i, label in enumerate(labels)}
        self.left, self.right = list(range(len(labels))), list(range(len(labels)))
        self.rank = [-1] * len(labels)
        self.barred: dict[tuple[int, int], int] = {}
        for rank, (u, v) in enumerate(merges):
            token = number.get(labels[u] + labels[v])
            if token is None or self.rank[token] >= 0 or (u, v) in self.barred:
                raise ValueError("each merge must make one token that no other merge makes")
            self.left[token], self.right[token], self.rank[token] = u, v, rank
            self.barred[u, v] = rank
        # A gadget whose arc from u to v was gone by its turn adds no path, nor does a label that no merge makes.
        self.number = {x: i for i, x in enumerate(labels) if len(x) == 1 or self.rank[i] >= 0 and self._arc(self.left[i], self.right[i], self.rank[i])}
        self.sizes = [len(x) for x in labels]
        # The longest usable label that begins each beginning of a label, and the next shorter one of each label.
        self.starts: dict[bytes, int] = {}
        self.shorter = [-1] * len(labels)
        for label in sorted(self.number, key=len):
            inner = -1
            for size in range(1, len(label)):
                inner = self.starts[label[:size]] = self.number.get(label[:size], inner)
            self.shorter[self.number[label]] = inner
            self.starts[label] = self.number[label]
        self.table: dict[int, int] = {}

    def step(self, state: int, token: int) -> int:
        """The longest beginning of ``token`` that the automaton can read after ``state``, -1 if none."""
        if len(self.table) >= _TABLE_ARCS:
            self.table.clear()
        key = state * len(self.labels) + token
        while token >= 0 and state >= 0 and not self._arc(state, token, len(self.barred)):
            token = self.shorter[token]
        self.table[key] = token
        return token

    def _arc(self, u: int, v: int, before: int) -> bool:
        """Whether v can follow u once the merges of rank below ``before`` have added their gadgets."""
        while True:
            if self.barred.get((u, v), before) < before:
                return False
            if self.rank[u] == self.rank[v] == -1:
                return True
            if self.rank[u] > self.rank[v]:
                before, u = self.rank[u], self.right[u]
            else:
                before, v = self.rank[v] + 1, self.left[v]

    def encode(self, word: bytes) -> list[int]:
        """Tokens of one pre-split word."""
        whole = self.number.get(word)
        if whole is not None:
            return [whole]
        starts, sizes, known, labels = self.starts.get, self.sizes, self.table.get, len(self.labels)
        path: list[int] = []
        closed: set[int] = set()
        at, state, end, token = 0, -1, len(word), None
        while at < end:
            if token is None:  # most places begin a label of three bytes or more
                token, size = starts(word[at : at + 3]), 4
                if token is None:
                    token = starts(word[at : at + 2])
                    if token is None:
                        token = starts(word[at : at + 1], -1)
                else:
                    while at + size <= end and (longer := starts(word[at : at + size])) is not None:
                        token, size = longer, size + 1
            if token >= 0:
                longest, token = token, known(state * labels + token)
                if token is None:
                    token = self.step(state, longest)
            if token < 0:  # no way on from here
                if not path:
                    raise ValueError("the vocabulary lacks a byte of the text")
                closed.add(at)
                token = path.pop()
                at, state, token = at - sizes[token], path[-1] if path else -1, self.shorter[token]
            elif closed and at + sizes[token] in closed:
                token = self.shorter[token]
            else:
                path.append(token)
                at, state, token = at + sizes[token], token, None
        return path


class Tokenizer:
    """A byte-level vocabulary file: special strings, pre-split words, automaton."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normalizer or prefix space are read")
        chars = byte_characters()
        vocabulary = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.labels, self.ids, self.merges = list(vocabulary), list(vocabulary.values()), spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.bytes = {i: label for label, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        self.known = KnownWords(lambda word: [self.ids[t] for t in self.automaton.encode(word.encode("utf-8", "replace"))])

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """Built when the first word is encoded: decoding needs none."""
        chars, number = byte_characters(), {label: i for i, label in enumerate(self.labels)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.merges)
        return MergeAutomaton(self.labels, [tuple(number[bytes(chars[c] for c in part)] for part in pair) for pair in pairs])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings in it become their ids."""
        if self.split and any(s in text for s in self.special):
            pieces = [np.array([self.special[p]], np.int32) if p in self.special else self._encode(p) for p in self.split.split(text) if p]
            return np.concatenate(pieces)
        return self._encode(text)

    def _encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, split_words(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class KnownWords(dict):
    """Ids of words met before, as bytes of int32, without very long words.

    When half the room is taken, the words become the older half, of which
    those met again come back and the others go at the next turn.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self.encode(word)).tobytes()
        if len(word) <= _CACHE_LENGTH:
            if len(self) >= _CACHE_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others, in order, take
    the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, built once in each Python process."""
    return Tokenizer(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of int.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    open. Null and empty texts give an empty array. An existing column of the
    name ``ids`` is replaced. No row moves: work is in proportion to the text.
    """
    @F.pandas_udf("array<int>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = tokenizer(vocabulary)
        for part in parts:
            yield pd.Series([known.encode(t or "") for t in part], dtype=object)

    return in_small_batches(docs).withColumn(ids, encode(F.col(text).cast("string")))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids; a null array gives an empty text."""
    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = tokenizer(vocabulary)
        for part in parts:
            yield pd.Series([known.decode(np.asarray(x)) if x is not None else "" for x in part], dtype=object)

    return in_small_batches(docs).withColumn(text, decode(F.col(ids)))
