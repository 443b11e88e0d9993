"""Exact similarity join of documents on the Jaccard index of their word shingles.

Which documents are linked, directly or through others, at a similarity of a
threshold or more:

1. Documents with equal shingle sets form a class; one of them stands for it.
2. PartEnum signatures (``partenum``) bring together all pairs that can be
   similar. Each document leaves out the signatures of its largest groups as
   far as its spare allows, so a line that many documents share joins nobody.
3. Each document is compared with the smallest document of each of its groups.
   Documents half alike form a family, which has its smallest member as root.
4. Pairs of different families that share a signature are compared directly:
   few, as these documents differ much.
5. Inside a family, documents meet through their differences to the root. Two
   documents are similar if they share most of their differences, so a join on
   the rarest of these finds them, where a join on content would pair all
   members. Two documents without enough differences to need a shared one are
   both linked with the root itself.
6. Documents that links join already need no comparison. So those that share a
   difference are compared pair by pair only if each meets few. Else they are
   first compared with a few of the largest component among them, again and again
   while that joins most of the others.
7. Verified links make the components.

Wherever documents meet by a shared key, those of the key's largest family or
component don't meet each other. So no step lists the pairs of a group of copies
or near copies, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.llm.components import components
from roadmetrics.llm.partenum import signatures
from roadmetrics.llm.tables import in_small_batches, stored
from roadmetrics.llm.words import WIDTH, mix, shingle_sets, slices

FAMILY_PERCENT = 50
"""Similarity from which a document joins the family of another."""

_STEP = 1.2
"""Ratio of the bounds of a band of difference counts."""

_STARS = 8
"""Documents of a component with which others are compared before all pairs are listed."""

_DIRECT = 32
"""Documents that each of the others meets on average, up to which all pairs are listed at once."""


def linked_documents(docs: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """Shingle count and link component of every document.

    ``docs`` has doc_id (bigint) and text; other columns are ignored. Two
    documents link when their sets of ``width``-word shingles have a Jaccard
    index of ``percent`` or more. Returns one row for each input row: doc_id,
    n_shingles, component_id (smallest doc_id reachable by links).

    Words lie between white space, A-Z count as a-z. A text of fewer than
    ``width`` words has one shingle; null, empty or blank texts have none and
    link with nothing. Rows that share a doc_id count as one document for links.
    A row without a doc_id keeps a null component.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(docs.mapInPandas(_measure(width), "doc_id bigint, n_shingles bigint, h1 bigint, h2 bigint"), "sets")
    known = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "h1", "h2"]
    classes = known.groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(known.join(classes, same).where("doc_id <> first").select("doc_id", "first"), "copies")

    signed = docs.where("doc_id is not null").mapInPandas(_sign(percent, width), "signature bigint, doc_id bigint, part bigint")
    groups = signed.withColumn("members", F.count("*").over(Window.partitionBy("signature"))).where("members > 1")
    rarest = Window.partitionBy("doc_id", "part").orderBy(F.desc("members"), "signature")
    groups = (
        groups.join(copies.select("doc_id").distinct(), "doc_id", "left_anti")
        .withColumn("place", F.row_number().over(rarest))
        .where("place > (part & 4294967295)")
        .select("signature", "doc_id").distinct()
    )
    groups = stored(groups, "groups")

    first = groups.groupBy("signature").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").drop("z")
    stars = groups.join(first, "signature").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    involved = groups.join(first, "signature", "left_semi").select("doc_id").distinct()
    texts = stored(docs.join(involved, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text")), "texts")

    near = stored(_compare(stars, texts, min(percent, FAMILY_PERCENT), width), "stars")
    similar = F.expr(f"common * 100 >= (size_a + size_b - common) * {percent}")
    family = stored(components(near.select("a", "b")), "families")
    grouped = groups.join(family, F.col("doc_id") == F.col("node"), "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("side"))
    found = _compare(_pairs_apart(grouped, _others(grouped, ["signature"]), ["signature"]), texts, percent, width)

    apart = stored(_differences(family, texts, percent, width), "differences")
    links = near.where(similar).select("a", "b").unionByName(apart.where("linked").select(F.col("root").alias("a"), F.col("doc_id").alias("b")))
    linked = stored(components(links.unionByName(found.select("a", "b"))), "linked")
    links = _family_links(apart, linked, texts, percent, width)
    joined = components(links.unionByName(copies.toDF("a", "b")))
    return sets.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _measure(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices(frame.text.tolist()):
                part = frame.iloc[i:j]
                values, sizes = shingle_sets(part.text.tolist(), width)
                h1, h2 = _digests(values, sizes)
                yield pd.DataFrame({"doc_id": part.doc_id, "n_shingles": sizes, "h1": h1.view(np.int64), "h2": h2.view(np.int64)})
    return run


def _digests(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set as a whole."""
    def sums(x: np.ndarray) -> np.ndarray:
        total = np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)]
        ends = np.cumsum(sizes)
        return mix(total[ends] - total[ends - sizes])
    return sums(mix(values)), sums(mix(values ^ np.uint64(0xE7037ED1A0B428DB)))


def _sign(percent: int, width: int):
    """Signatures of every distinct set that a task meets; copies among its own rows add none."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices(frame.text.tolist()):
                part = frame.iloc[i:j].sort_values("doc_id")
                values, sizes = shingle_sets(part.text.tolist(), width)
                once = ~pd.Series(_digests(values, sizes)[0]).duplicated().to_numpy()
                values, sizes, ids = values[np.repeat(once, sizes)], sizes[once], part.doc_id.to_numpy()[once]
                found, owner, band, spare = signatures(values, sizes, percent)
                yield pd.DataFrame({"signature": found.view(np.int64), "doc_id": ids[owner], "part": (band << 32) + spare})
    return run


def _compare(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs (a, b) of at least ``percent`` similarity with their set sizes and common shingles."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices((frame.text_a + frame.text_b).tolist()):
                part = frame.iloc[i:j]
                n = len(part)
                values, sizes = shingle_sets([*part.text_a, *part.text_b], width)
                pair = np.repeat(np.r_[np.arange(n), np.arange(n)], sizes)
                order = np.lexsort((values, pair))
                values, pair = values[order], pair[order]
                twice = np.flatnonzero((values[1:] == values[:-1]) & (pair[1:] == pair[:-1]))
                out = pd.DataFrame({"a": part.a, "b": part.b, "size_a": sizes[:n], "size_b": sizes[n:], "common": np.bincount(pair[twice], minlength=n)})
                yield out[out.common * 100 >= (out.size_a + out.size_b - out.common) * percent]

    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInPandas(run, "a bigint, b bigint, size_a bigint, size_b bigint, common bigint")


def _others(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Rows beside the largest side of their group by the keys, with that side as ``main`` and the group's size as ``met``.

    ``more`` are aggregates over the rows of the largest side.
    """
    sides = rows.groupBy(*keys, "side").agg(F.count("*").alias("n"), *more)
    added = sides.columns[len(keys) + 2 :]
    largest = sides.groupBy(*keys).agg(F.max(F.struct("n", "side", *added)).alias("largest"), F.count("*").alias("sides"), F.sum("n").alias("met")).where("sides > 1")
    largest = largest.select(*keys, "met", F.col("largest.side").alias("main"), *(F.col("largest")[name].alias(name) for name in added)).alias("l")
    shared = " and ".join(f"r.`{key}` = l.`{key}`" for key in keys)
    return rows.alias("r").join(largest, F.expr(f"{shared} and r.side <> l.main")).select("r.*", "l.main", "l.met", *(f"l.{name}" for name in added))


def _pairs_apart(rows: DataFrame, others: DataFrame, keys: list[str], possible: str = "true") -> DataFrame:
    """Pairs (a, b) of documents that share the keys but not their side, where ``possible`` holds for rows a and b.

    In each group, the rows of the largest side meet all others but not each
    other, so a group costs its size times the number of rows beside that side.
    """
    shared = " and ".join(f"a.`{key}` = b.`{key}`" for key in keys)
    once = "a.side <> b.side and (a.side = b.main or a.doc_id < b.doc_id)"
    return _ordered(rows.alias("a").join(others.alias("b"), F.expr(f"{shared} and {once} and {possible}")), "a.doc_id", "b.doc_id")


def _ordered(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _differences(family: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Shingles that lie in only one of a document and its family's root, and whether the two are linked."""
    def differ(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices((frame.text_a + frame.text_b).tolist()):
                part = frame.iloc[i:j]
                n = len(part)
                values, sizes = shingle_sets([*part.text_a, *part.text_b], width)
                sets = np.split(values, np.cumsum(sizes)[:-1])
                apart = [np.setxor1d(sets[k], sets[n + k], assume_unique=True) for k in range(n)]
                count = np.array([len(x) for x in apart])
                yield pd.DataFrame({"root": part.a, "doc_id": part.b, "size": sizes[n:], "linked": count * (100 + percent) <= (sizes[:n] + sizes[n:]) * (100 - percent), "apart": [x.view(np.int64) for x in apart]})

    members = family.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    rows = members.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInPandas(differ, "root bigint, doc_id bigint, size bigint, linked boolean, apart array<bigint>")


def _family_links(apart: DataFrame, linked: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The links that ``linked`` holds as (node, component), and all others that join members of one family."""
    def sided(rows: DataFrame) -> DataFrame:
        return rows.join(linked, F.col("doc_id") == F.col("node"), "left").withColumn("side", F.coalesce("component", "doc_id")).drop("node", "component")

    # Two documents can be similar if what follows a shared difference is enough for the rest.
    possible = f"""2 * (1 + least(a.after, b.after)) >= a.differences + b.differences
        - (a.size + b.size) * {100 - percent} div {100 + percent}"""
    keys = ["key", "root"]
    keyed = stored(_difference_keys(sided(apart), percent), "keyed")
    some = F.array_distinct(F.array(*(F.max(F.struct(F.xxhash64("doc_id", F.lit(i)), "doc_id", "size", "differences", "after")) for i in range(_STARS)))).alias("some")
    before = None
    while True:
        others = stored(_others(sided(keyed), keys), "others")
        left, pairs = others.agg(F.count("*"), F.coalesce(F.sum("met"), F.lit(0))).first()
        if pairs <= _DIRECT * left or before is not None and left * 2 > before:
            break
        stars = _others(sided(keyed), keys, some).alias("a").select("a.doc_id", F.explode(F.expr(f"filter(some, b -> {possible})")).alias("b"))
        found = _compare(_ordered(stars, "doc_id", "b.doc_id"), texts, percent, width).select("a", "b")
        linked = stored(components(linked.toDF("a", "b").unionByName(found)), "linked")
        before = left
    pairs = _pairs_apart(sided(keyed), others, keys, possible)
    return linked.toDF("a", "b").unionByName(_compare(pairs, texts, percent, width).select("a", "b"))


def _difference_keys(sided: DataFrame, percent: int) -> DataFrame:
    """Join keys of all members of families that have several sides, from their rarest differences to the root."""
    mixed = sided.groupBy("root").agg(F.min("side").alias("least"), F.max("side").alias("most")).where("least < most").select("root")
    each = sided.join(mixed, "root", "left_semi").select("root", "doc_id", "size", F.explode("apart").alias("shingle"))
    common = each.groupBy("root", "shingle").count()
    ranked = each.join(common, ["root", "shingle"]).groupBy("root", "doc_id", "size").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("count", "shingle"))), lambda x: x["shingle"]).alias("apart"))

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [_prefix_keys(size, apart, percent) for size, apart in zip(frame["size"], frame.apart)]
            n = [len(x) for x, _ in out]
            rows = frame[["root", "doc_id", "size"]].assign(differences=[len(x) for x in frame.apart])
            flat = lambda i: np.concatenate([np.empty(0, np.int64), *(x[i].view(np.int64) for x in out)])
            yield rows.loc[rows.index.repeat(n)].assign(key=flat(0), after=flat(1))

    return ranked.mapInPandas(keys, "root bigint, doc_id bigint, size bigint, differences bigint, key bigint, after bigint")


def _prefix_keys(size: int, apart: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of one document's differences to its root, rarest first, and how many differences follow each.

    Documents with x and y differences have x + y - 2c differences to each
    other when c are common, so at most k of these means c >= (x + y - k) / 2.
    Two lists in one order that share c entries share one among all but the
    last c - 1 of each. Partners are taken by bands of y, as the bound needs it.
    Where x + y is so small that both are linked with the root, none are needed.
    """
    n, shingles = len(apart), np.asarray(apart, np.int64).view(np.uint64)
    most = (size + size * 100 // percent) * (100 - percent) // (100 + percent)
    band = lambda x: int(np.log(max(x, 1)) / np.log(_STEP))
    out, after = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for other in range(band(n - most), band(n + most) + 1):
        if n + int(np.ceil(_STEP ** (other + 1))) <= size * (100 - percent) // 100:
            continue
        least = int(np.ceil(_STEP**other - 1e-9))
        shared = max(1, -(-(n + least - most) // 2))
        pair = min(band(n), other) * 1000 + max(band(n), other)
        taken = max(0, n - shared + 1)
        out.append(mix(shingles[:taken] + np.uint64(pair)))
        after.append(n - 1 - np.arange(taken))
    return np.concatenate(out), np.concatenate(after)
