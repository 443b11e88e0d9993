"""What each filter of a cleaning chain removes, in every order of the filters.

The filters that a document fails form its mask. In a given order, a document
goes at the first filter of its mask. Written out by their letters, the orders
stand in lexicographic order, and all orders that share their first letters
follow one another. So the orders in which documents of one mask go at a given
step and filter form a few intervals of ranks: one for each way to begin with
filters outside the mask and to go on with one inside.

Documents are therefore only counted by part and mask. The counts are added where
an interval begins and taken off where it ends, and running sums over the ranks
give what every step of every order removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.tables import stored

REPEATED = "repeated"
"""The condition that stands for a text that a row of a smaller doc_id has too."""

_WORDS = r"filter(split(text, r'[\x20\x09-\x0D]+'), w -> w <> '')"

FILTERS = {
    "A": f"size({_WORDS}) < 50",
    "B": f"100 * size(array_distinct({_WORDS})) < 65 * size({_WORDS})",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": REPEATED,
}
"""Letter of each filter and when a text fails it: too few words, too few different
words, too many capitals, a character of markup or code, a copy."""

_COUNTS = ("removed", "good_lost", "toxic_lost")


def failures(docs: DataFrame, labels: DataFrame, part: str, filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """Number of documents by part and by the filters that they fail.

    ``docs`` has doc_id, text and the column named by ``part``; ``labels`` has
    doc_id, quality and toxic. ``filters`` maps letters to SQL conditions on
    ``text``; a null text is empty, and a condition that is null holds for
    nobody. Returns part (string, null as ''), mask (bit i for the i-th filter),
    n, good (quality 1) and toxic (toxic 1). Of several labels of a document the
    largest counts. Of equal texts, the rows of the smallest doc_id are no
    copies; a row without a doc_id comes after all others.
    """
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                      F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    bits = [f"if({test}, {1 << i}, 0)" for i, test in enumerate(filters.values()) if test != REPEATED]
    own = own.select("doc_id", "part", F.expr(" + ".join(["0", *bits])).alias("mask"), F.sha2("text", 256).alias("copy"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    own = own.join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "part", "mask", "copy",
        F.expr("int(coalesce(quality = 1, false))").alias("good"), F.expr("int(coalesce(toxic = 1, false))").alias("toxic"))
    counts = lambda rows: rows.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    repeated = sum(1 << i for i, test in enumerate(filters.values()) if test == REPEATED)
    if not repeated:
        return counts(own)
    own = stored(own, "filtered")
    first = own.groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    # The join key holds the doc_id, so a text of many copies is no hot key.
    firsts = counts(own.join(first, ["copy", "doc_id"], "left_semi"))
    later = counts(own).withColumn("mask", F.col("mask") + repeated)
    less = firsts.select("part", (F.col("mask") + repeated).alias("mask"), *(F.expr(f"-{x} as {x}") for x in ("n", "good", "toxic")))
    return firsts.unionByName(later).unionByName(less).groupBy("part", "mask").agg(*(F.sum(x).alias(x) for x in ("n", "good", "toxic"))).where("n > 0")


def audit_orders(counted: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``counted`` is the result of ``failures``. Returns part, filter_order, step
    (from 1) and, for the filter at this step: kept and removed documents;
    redundant, those that fail it but went earlier; unique_fails, those that fail
    no other filter; good_lost and toxic_lost among the removed; and shapley, all
    that it removes in all orders together. Steps that remove nothing are listed.
    A part has one row for each mask at most, so its group is small.
    """
    steps, orders = len(letters), ["".join(p) for p in permutations(letters)]
    at = np.array([[letters.index(x) for x in order] for order in orders])  # the filter at each rank and step

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        change = np.zeros((len(_COUNTS), steps, len(orders) + 1), np.int64)
        fails, alone = np.zeros(steps, np.int64), np.zeros(steps, np.int64)
        for mask, *values in zip(frame["mask"], frame.n, frame.good, frame.toxic):
            inside = [i for i in range(steps) if mask >> i & 1]
            fails[inside] += values[0]
            if len(inside) == 1:
                alone[inside] += values[0]
            for step, begin, end in intervals(int(mask), steps):
                change[:, step, begin] += values
                change[:, step, end] -= values
        removed, good, toxic = change.cumsum(axis=2)[:, :, :-1].transpose(0, 2, 1)
        everywhere = np.bincount(at.ravel(), removed.ravel(), steps).astype(np.int64)
        return pd.DataFrame({
            "part": frame.part.iloc[0], "filter_order": np.repeat(orders, steps), "step": np.tile(np.arange(1, steps + 1), len(orders)),
            "kept": (frame.n.sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(), "redundant": (fails[at] - removed).ravel(),
            "unique_fails": alone[at].ravel(), "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": everywhere[at].ravel()})

    return counted.groupBy("part").applyInPandas(
        run, """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint,
            good_lost bigint, toxic_lost bigint, shapley bigint""")


@cache
def intervals(mask: int, filters: int) -> tuple[tuple[int, int, int], ...]:
    """Steps (from 0) with the ranks, from and up to, of the orders in which documents of this mask go there.

    The rank of an order is its Lehmer code read in factorial base: each letter
    adds the number of smaller letters still unused, times the orders of the rest.
    """
    def walk(step: int, rank: int, left: tuple[int, ...]) -> Iterator[tuple[int, int, int]]:
        size = factorial(len(left) - 1) if left else 0
        for place, letter in enumerate(left):
            begin = rank + place * size
            if mask >> letter & 1:
                yield step, begin, begin + size
            else:
                yield from walk(step + 1, begin, left[:place] + left[place + 1 :])
    return tuple(walk(0, 0, tuple(range(filters))))
