"""Passages that repeat across documents: equal runs of words, and similar paragraphs.

Equal runs may start and end anywhere. Of every ``RUN`` neighbouring runs of
``RUN`` words, the one of the smallest hash is a mark, wherever lines end. Two
copies of a passage of ``2 * RUN - 1`` words or more have a mark in common; from
there the passage is followed word by word to both sides.

Paragraphs with small changes need not have a long run in common. They are
compared as wholes: all distinct ones that share a MinHash band with another go
through the exact similarity join of documents, which compares every pair that
can be similar. A paragraph is a long line, or neighbouring short lines up to a
blank or a long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.llm.jaccard_join import linked_documents
from roadmetrics.llm.tables import in_small_batches, stored
from roadmetrics.llm.words import SPACED, distinct, mix, shingles, slices, utf8, word_hashes

RUN = 25
"""Words of the shortest passage or paragraph that counts; shorter ones may repeat."""

ROWS = 2
"""MinHash values in a band."""

_PLACE = np.uint64((1 << 28) - 1)


def bands(percent: int, recall: float = 0.999, rows: int = ROWS) -> int:
    """Bands that make two paragraphs of this similarity meet with the given probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Passages that repeat one of an earlier document or place.

    ``docs`` has doc_id (bigint) and text; other columns are ignored. Returns one
    row for each repeat: doc_id, first_word and n_words (its place, in words
    between white space), kept_doc_id and kept_word (where the earlier passage
    starts). No row lies inside another one of its document, but two may overlap.

    Every equal passage of ``2 * RUN - 1`` words or more is found, a shorter one
    of at least ``RUN`` words if it has a mark. Equal paragraphs of ``RUN`` words
    or more are always found, and those linked by similarities of ``percent`` or
    more with a probability of 0.999 for each link. Null, empty and short texts
    have none, nor have rows without a doc_id; of rows that share a doc_id and
    text, one counts.
    """
    docs = in_small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = _equal_runs(docs).unionByName(_similar_paragraphs(docs, percent))
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("n_words"), "kept_doc_id", "kept_word").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max(F.expr("first_word + n_words")).over(before)).where(
        "reached is null or first_word + n_words > reached").drop("reached")


def _similar_paragraphs(docs: DataFrame, percent: int) -> DataFrame:
    """All but the first paragraph of each component of equal or similar ones."""
    units = stored(docs.mapInPandas(_keys(bands(percent)), "doc_id bigint, first_word bigint, n_words bigint, content bigint, keys array<bigint>"), "paragraphs")
    once = units.groupBy("content").agg(F.min(F.struct("doc_id", "first_word", "keys")).alias("u"))
    keyed = stored(once.select("content", "u.doc_id", F.explode("u.keys").alias("key")), "keys")
    shared = keyed.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("key")
    listed = keyed.join(shared, "key").groupBy("doc_id").agg(F.collect_set("content").alias("contents"))
    texts = stored(docs.join(listed, "doc_id").mapInPandas(_texts, "doc_id bigint, text string"), "paragraph_texts")

    groups = linked_documents(texts, percent).select(F.col("doc_id").alias("content"), "component_id").distinct()
    placed = units.drop("keys").join(groups, "content", "left").withColumn("component", F.coalesce("component_id", "content"))
    placed = stored(placed.select("component", "doc_id", "first_word", "n_words"), "placed")
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "first_word")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return placed.join(first, "component").where("doc_id <> kept.doc_id or first_word <> kept.first_word").select(
        "doc_id", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.first_word").alias("kept_word"))


def _equal_runs(docs: DataFrame) -> DataFrame:
    """Runs of words that equal those at the first place of one of their marks, as long as they go on."""
    marks = stored(docs.mapInPandas(_marks, "mark bigint, doc_id bigint, word bigint"), "marks")
    place = F.struct("doc_id", "word")
    first = marks.groupBy("mark").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept <> last").drop("last")
    met = marks.join(first, "mark").where(f"doc_id <> kept.doc_id or word >= kept.word + {RUN}").select(
        "doc_id", "word", F.col("kept.doc_id").alias("kept_doc_id"), (F.col("word") - F.col("kept.word")).alias("shift")).distinct()

    same = Window.partitionBy("doc_id", "kept_doc_id", "shift").orderBy("word")
    starts = F.coalesce(F.col("word") - F.lag("word").over(same) > RUN, F.lit(True)).cast("int")
    runs = met.withColumn("starts", starts).withColumn("run", F.sum("starts").over(same)).groupBy("doc_id", "kept_doc_id", "shift", "run").agg(
        F.min("word").alias("word"), (F.max("word") - F.min("word") + RUN).alias("n"))
    runs = stored(runs.select("doc_id", "word", "n", "kept_doc_id", (F.col("word") - F.col("shift")).alias("kept_word")), "runs")

    ends = runs.select("doc_id", "word", "n").unionByName(runs.select(F.col("kept_doc_id").alias("doc_id"), F.col("kept_word").alias("word"), "n")).distinct()
    listed = ends.groupBy("doc_id").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("ns"))
    around = stored(docs.join(listed, "doc_id").mapInPandas(
        _around, "doc_id bigint, word bigint, n bigint, left array<bigint>, right array<bigint>").dropDuplicates(["doc_id", "word", "n"]), "around")
    both = runs.join(around, ["doc_id", "word", "n"]).join(around.toDF("kept_doc_id", "kept_word", "n", "kept_left", "kept_right"), ["kept_doc_id", "kept_word", "n"])
    more = lambda side: F.expr(f"array_position(concat(zip_with({side}, kept_{side}, (x, y) -> coalesce(x = y, false)), array(false)), false) - 1")
    both = both.withColumn("earlier", more("left")).withColumn("later", more("right"))
    return both.select("doc_id", F.expr("word - earlier").alias("first_word"), F.expr("n + earlier + later").alias("n_words"),
                       "kept_doc_id", F.expr("kept_word - earlier").alias("kept_word"))


def _paragraphs(texts: list) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Paragraphs of ``RUN`` words or more, their distinct shingles end to end, and where each one's start."""
    split = [utf8(text).decode("utf-8").split("\n") for text in texts]
    lines, owner = [line for part in split for line in part], np.repeat(np.arange(len(split)), [len(part) for part in split])
    words, counts = word_hashes(lines, SPACED)
    short = (counts > 0) & (counts < RUN)
    start = np.flatnonzero(np.r_[True, ~(short[1:] & short[:-1]) | (owner[1:] != owner[:-1])])
    size, before = np.add.reduceat(counts, start), np.cumsum(counts) - counts
    place = before[start] - before[np.searchsorted(owner, owner[start])]
    keep = size >= RUN
    values, sizes = distinct(*shingles(words[np.repeat(keep, size)], size[keep]))
    starts = np.cumsum(sizes) - sizes
    content = mix(np.add.reduceat(mix(values), starts)) if len(starts) else np.empty(0, np.uint64)
    ends = np.r_[start[1:], len(lines)]
    return pd.DataFrame({"owner": owner[start[keep]], "first_word": place[keep], "n_words": size[keep], "content": content.view(np.int64),
                         "text": ["\n".join(lines[a:b]) for a, b in zip(start[keep], ends[keep])]}), values, starts


def _keys(count: int):
    """Places, content hashes and band keys of all paragraphs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame.text.tolist(), frame.doc_id.to_numpy()
            for i, j in slices(texts):
                found, values, starts = _paragraphs(texts[i:j])
                if found.empty:
                    continue
                keys = np.empty((len(found), count), np.uint64)
                for band in range(count):
                    keys[:, band] = band + 1
                    for row in range(ROWS):
                        seed = mix(np.array([band * ROWS + row + 1], np.uint64))
                        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat((values ^ seed) * np.uint64(0x9E3779B97F4A7C15), starts))
                yield found.drop(columns=["owner", "text"]).assign(doc_id=ids[i:j][found.owner], keys=list(keys.view(np.int64)))
    return run


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The paragraphs listed in ``contents``, under their content hashes."""
    for frame in frames:
        for i, j in slices(frame.text.tolist()):
            part = frame.iloc[i:j]
            found = _paragraphs(part.text.tolist())[0]
            wanted = np.unique(np.concatenate([np.asarray(x, np.int64) for x in part.contents]))
            found = found[found.content.isin(wanted)].drop_duplicates("content")
            yield pd.DataFrame({"doc_id": found.content, "text": found.text})


def _marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of every ``RUN`` neighbouring runs of words, or all if a text has fewer, the one of the smallest hash."""
    for frame in frames:
        texts, ids = frame.text.tolist(), frame.doc_id.to_numpy()
        for i, j in slices(texts):
            words, counts = word_hashes(texts[i:j], SPACED)
            long = counts >= RUN
            if not long.any():
                continue
            runs, sizes = shingles(words[np.repeat(long, counts)], counts[long], RUN)
            begins = np.cumsum(sizes) - sizes
            least = runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64)
            whole = np.minimum.reduceat(least, begins)[sizes < RUN]
            width = 1
            while width < RUN:
                step = min(width, RUN - width)
                least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
                width += step
            left = np.repeat(begins + sizes, sizes)[: len(least)] - np.arange(len(least))
            at = np.unique(np.r_[least[left >= RUN], whole] & _PLACE).astype(np.int64)
            text = np.searchsorted(begins, at, side="right") - 1
            yield pd.DataFrame({"mark": runs[at].view(np.int64), "doc_id": ids[i:j][long][text], "word": at - begins[text]})


def _around(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Up to ``RUN`` words on either side of the listed runs, the nearest first."""
    for frame in frames:
        for i, j in slices(frame.text.tolist()):
            part = frame.iloc[i:j]
            words, counts = word_hashes(part.text.tolist(), SPACED)
            words, rows = words.view(np.int64), []
            for doc_id, begin, count, places, sizes in zip(part.doc_id, np.cumsum(counts) - counts, counts, part.words, part.ns):
                own = words[begin : begin + count]
                rows += [(doc_id, a, n, own[max(0, a - RUN) : a][::-1], own[a + n : a + n + RUN]) for a, n in zip(places, sizes) if a + n <= count]
            yield pd.DataFrame(rows, columns=["doc_id", "word", "n", "left", "right"])
