"""Finding benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of a fixed number of words. A text
can only contain a window if it contains the window's rarest shingle, so that
one shingle is the prefix each window is joined on; how rare a shingle is
counts over all documents. A match must leave room for the whole window at its
place in the text, and then all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.llm.tables import in_small_batches, stored
from roadmetrics.llm.words import ALPHANUMERIC, Lookup, mix, slices, word_hashes

WINDOW = 13
"""Words in a window; a shorter item is one window."""

SLICE_BYTES = 50_000_000
"""Benchmark text that one pass over the documents compares; a larger benchmark takes more passes."""

ADDED = ("n_words", "n_hit", "hits", "items")

_SPANS = "array<struct<start: bigint, end: bigint>>"
_FOUND = f"struct<n_words: bigint, n_hit: bigint, hits: {_SPANS}, items: array<string>>"
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document its words that lie in a passage of the benchmark.

    ``docs`` has text, ``benchmark`` item_id and text. Words are runs of ASCII
    letters, digits and characters outside ASCII, with A-Z as a-z. Adds n_words,
    n_hit (words inside any occurrence of a window), hits (their spans, in
    words) and items (item_ids with an occurring window, distinct and sorted as
    strings); existing columns of these names are replaced.

    Null and empty texts have no words and no hits; a document equal to
    another one has the same result. Items without words never occur; items
    without an item_id give hits, but are not listed. Memory is bounded: items
    are dealt by hash to slices of about SLICE_BYTES (a longer item is one of
    its own size), and the hits of a slice are written before the next is read.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if total <= SLICE_BYTES:
        return _marked(docs, _windows(benchmark.collect(), window))[0]
    number = -(-total // SLICE_BYTES)
    docs = docs.drop(*ADDED)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "text", F.struct("*").alias("document")), "documents")
    counted, hits = None, None
    for n in range(number):
        windows = _windows(benchmark.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(number)) == n).collect(), window)
        found, shared = _marked(rows.select("row", "text"), windows)
        # Every row is in the first slice's table, for its number of words; later ones hold only rows with hits.
        found = stored(found.drop("text").where(F.lit(n == 0) | (F.col("n_hit") > 0)), f"hits-{n}")
        shared.destroy()
        counted = counted or found.select("row", "n_words")
        found = found.where("n_hit > 0").select("row", "hits", "items")
        hits = hits.union(found) if hits else found
    return rows.join(counted, "row").join(_merged(hits), "row", "left").select(
        "document.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("hits", F.array().cast(_SPANS)).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _merged(hits: DataFrame) -> DataFrame:
    """One row for each row with hits in any slice: spans that overlap or touch become one, items are listed once."""
    earlier = Window.partitionBy("row").orderBy("start", "end")
    spans = hits.select("row", F.inline("hits")).distinct()
    spans = spans.withColumn("reach", F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("place", F.count(F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach")), 1)).over(earlier))
    spans = spans.groupBy("row", "place").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("hits"))
    items = hits.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return spans.join(items, "row", "left")


class _Windows:
    """Windows of some items: word numbers, item and the anchor each is joined on."""

    def __init__(self, items: list[str | None], words: np.ndarray, counts: np.ndarray, window: int):
        self.items = items
        self.known = Lookup(np.unique(words))  # a word's number is its place here, from 1
        self.words = self.known.of(words) + 1
        per_item = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        ends, at = np.cumsum(counts), np.cumsum(per_item)
        self.start = np.arange(at[-1] if len(at) else 0) + np.repeat(ends - counts - (at - per_item), per_item)
        self.length = np.repeat(np.minimum(counts, window), per_item)
        self.item = np.repeat(np.arange(len(counts)), per_item)
        pairs = self.pairs(self.words)
        single = self.words[self.start[self.length == 1]].astype(np.uint64)
        inside = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(inside, self.start[self.length > 1], 1)
        np.add.at(inside, (self.start + self.length - 1)[self.length > 1], -1)
        self.shingles = Lookup(np.unique(np.r_[pairs[np.cumsum(inside)[: len(pairs)] > 0], mix(single)]))

    @staticmethod
    def pairs(numbers: np.ndarray) -> np.ndarray:
        """Shingles of two neighbouring words, from word numbers."""
        n = numbers.astype(np.uint64)
        return mix(n[:-1] * _PAIR + n[1:])

    def found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a run of texts (0: no benchmark word), and places and numbers of its benchmark shingles."""
        numbers = self.known.of(hashes) + 1
        near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        pair = self.shingles.of(mix(numbers[near].astype(np.uint64) * _PAIR + numbers[near + 1].astype(np.uint64)))
        out, shingle = near[pair >= 0], pair[pair >= 0]
        if (self.length == 1).any():
            near = np.flatnonzero(numbers > 0)
            one = self.shingles.of(mix(numbers[near].astype(np.uint64)))
            out, shingle = np.r_[out, near[one >= 0]], np.r_[shingle, one[one >= 0]]
        return numbers, out, shingle

    def anchor(self, frequency: np.ndarray) -> None:
        """Join each window on its rarest shingle, by count in the documents, then hash."""
        pairs = self.shingles.of(self.pairs(self.words))
        rank = np.empty(len(self.shingles.values), np.int64)
        rank[np.lexsort((self.shingles.values, frequency))] = np.arange(len(rank))
        anchors, offsets = np.empty(len(self.start), np.int64), np.zeros(len(self.start), np.int64)
        for length in np.unique(self.length):
            which = np.flatnonzero(self.length == length)
            if length == 1:
                anchors[which] = self.shingles.of(mix(self.words[self.start[which]].astype(np.uint64)))
                continue
            inner = pairs[self.start[which, None] + np.arange(length - 1)]
            offsets[which] = np.argmin(rank[inner], axis=1)
            anchors[which] = inner[np.arange(len(which)), offsets[which]]
        self.order = np.argsort(anchors, kind="stable")
        self.offsets = offsets[self.order]
        self.first = np.searchsorted(anchors[self.order], np.arange(len(self.shingles.values) + 1))

    def matches(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where windows occur inside a text, and which windows."""
        numbers, at, shingle = self.found(hashes)
        each = self.first[shingle + 1] - self.first[shingle]
        ends = np.cumsum(each)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[shingle] - (ends - each), each)
        start = np.repeat(at, each) - self.offsets[entry]
        window = self.order[entry]
        limit = np.cumsum(counts)
        text = np.searchsorted(limit, np.repeat(at, each), side="right")
        fits = (start >= (limit - counts)[text]) & (start + self.length[window] <= limit[text])
        start, window = start[fits], window[fits]
        for k in range(int(self.length.max()) if len(window) else 0):
            open_ = k < self.length[window]
            same = ~open_
            same[open_] = numbers[start[open_] + k] == self.words[self.start[window[open_]] + k]
            start, window = start[same], window[same]
        return start, window


def _windows(rows: list, window: int) -> _Windows:
    words, counts = word_hashes([r.text for r in rows], ALPHANUMERIC)
    return _Windows([r.item_id for r in rows], words, counts, window)


def _marked(docs: DataFrame, windows: _Windows) -> tuple[DataFrame, Broadcast]:
    """Documents with the hits of some windows, and the broadcast that their plan reads."""
    windows.anchor(_frequency(docs, windows))
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    found = in_small_batches(docs).drop(*ADDED).withColumn("_found", _match(shared)(F.col("text").cast("string")))
    return found.select("*", "_found.*").drop("_found"), shared


def _frequency(docs: DataFrame, windows: _Windows) -> np.ndarray:
    """How often each benchmark shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.shingles.values), np.int64)
        for frame in frames:
            texts = frame.text.tolist()
            for i, j in slices(texts):
                total += np.bincount(shared.value.found(word_hashes(texts[i:j], ALPHANUMERIC)[0])[2], minlength=len(total))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"shingle": some, "n": total[some]})

    rows = docs.select("text").mapInPandas(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(windows.shingles.values), np.int64)
    out[rows.shingle.to_numpy(np.int64)] = rows.n
    return out


def _match(shared: Broadcast):
    """A function from texts to their hits and items."""
    @F.pandas_udf(_FOUND)
    def match(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in parts:
            texts, out = texts.tolist(), []
            for i, j in slices(texts):
                hashes, counts = word_hashes(texts[i:j], ALPHANUMERIC)
                rows = [{"n_words": n, "n_hit": 0, "hits": [], "items": []} for n in counts.tolist()]
                start, window = known.matches(hashes, counts)
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + known.length[window], -1)
                marked, limit = np.cumsum(change) > 0, np.cumsum(counts)
                text = np.searchsorted(limit, start, side="right")
                for k in np.unique(text):
                    inside = marked[limit[k] - counts[k] : limit[k]]
                    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False)).tolist()
                    listed = {known.items[x] for x in known.item[np.unique(window[text == k])]} - {None}
                    rows[k] |= {"n_hit": int(inside.sum()), "hits": [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])],
                                "items": sorted(listed)}
                out += rows
            yield pd.DataFrame(out, columns=["n_words", "n_hit", "hits", "items"])

    return match
