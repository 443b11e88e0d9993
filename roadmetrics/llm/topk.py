"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are integers; a component is a term and its value the term's weight.
Vectors in ranges of ids form blocks, each with its forward index (the vectors
themselves) and the largest and smallest weight of every term. Summing the best
weight per term bounds all scores of a block for a query. Each query takes
blocks from the highest bound down and stops when a bound falls below its k-th
best score, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.llm.tables import stored

BLOCK = 1024
"""Vectors in a block."""

CHUNK = 32_768
"""Vectors that one task searches at a time."""

QUERIES = 256
"""Queries that are searched together."""


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors of highest inner product for each query, its own id excepted.

    Both tables have vec_id (bigint) and vector (array of bigint); other columns
    are ignored. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id, and a query with fewer than k candidates gets them all.

    Rows with a null id, vector or component take no part. Shorter vectors count
    as if filled up with zeros. Rows that share an id count as one, with the
    largest vector. Scores are exact as long as they fit in 64 bits.

    All queries meet all vectors, in blocks: a chunk of vectors and a group of
    queries are one row each, and every task keeps at most k results a query.
    """
    chunks = stored(_packed(vectors, CHUNK, "chunk"), "vectors")  # written, so that their numbers stay
    groups = _packed(queries, QUERIES, "group")
    numbers = chunks.agg(F.collect_set("chunk")).first()[0]
    pairs = groups.toDF("group", "query_ids", "query_data").withColumn("chunk", F.explode(F.array(*map(F.lit, sorted(numbers))).cast("array<bigint>")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield _search(*map(_unpacked, (row.query_ids, row.ids), (row.query_data, row.data)), k)

    found = pairs.join(chunks, "chunk").select("query_ids", "query_data", "ids", "data").mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in ranges of ids, about ``size`` of them in a row: number, ids and the matrix as bytes."""
    rows = vectors.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    rows = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max(F.col("vector").cast("array<bigint>")).alias("vector"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        number = None
        for frame in frames:
            number = int(frame.part.iloc[0]) << 32 if number is None and len(frame) else number
            kept.append(frame)
            while sum(map(len, kept)) >= size:
                whole = pd.concat(kept)
                yield _pack(whole.iloc[:size], number)
                kept, number = [whole.iloc[size:]], number + 1
        if sum(map(len, kept)):
            yield _pack(pd.concat(kept), number)

    ordered = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").withColumn("part", F.spark_partition_id())
    return ordered.mapInPandas(pack, f"{name} bigint, ids binary, data binary")


def _pack(frame: pd.DataFrame, number: int) -> pd.DataFrame:
    data = np.zeros((len(frame), max(map(len, frame.vector))), np.int64)
    for i, vector in enumerate(frame.vector):
        data[i, : len(vector)] = vector
    return pd.DataFrame([(number, frame.vec_id.to_numpy(np.int64).tobytes(), data.tobytes())])


def _unpacked(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(data, np.int64).reshape(len(numbers), -1)


def _search(queries: tuple[np.ndarray, np.ndarray], chunk: tuple[np.ndarray, np.ndarray], k: int) -> pd.DataFrame:
    """The k best vectors of one chunk for each query of one group."""
    (query_ids, asked), (ids, data) = queries, chunk
    width = max(asked.shape[1], data.shape[1])
    asked, data = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (asked, data))
    largest = lambda x: int(max(x.max(initial=0), -int(x.min(initial=0))))
    exact = largest(asked) * largest(data) * max(width, 1) < 2**53  # then sums of doubles are exact, and fast
    kind = np.float64 if exact else np.int64
    asked, data = asked.astype(kind), data.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(data, starts), np.minimum.reduceat(data, starts)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    worst = -np.iinfo(np.int64).max  # can be negated
    scores = np.full((len(asked), k), worst, np.int64)
    found = np.full((len(asked), k), np.iinfo(np.int64).max)
    for step in range(len(starts)):
        block = order[:, step]
        going = np.flatnonzero(bounds[np.arange(len(asked)), block] >= scores[:, -1])
        if not len(going):
            break
        for b in np.unique(block[going]):
            own = going[block[going] == b]
            part = slice(starts[b], starts[b] + BLOCK)
            score = (asked[own] @ data[part].T).astype(np.int64)
            score[query_ids[own, None] == ids[None, part]] = worst
            if score.shape[1] > k:  # ids ascend in a block, so of equal scores the first are kept
                near = np.argpartition(-score, k - 1, axis=1)[:, :k]
                limit = np.take_along_axis(score, near, 1).min(axis=1, keepdims=True)
                rank = np.where(score > limit, 0, np.where(score == limit, 1 + np.arange(score.shape[1]), score.shape[1] + 1))
                near = np.argpartition(rank, k - 1, axis=1)[:, :k]
                score, candidates = np.take_along_axis(score, near, 1), ids[part][near]
            else:
                candidates = np.broadcast_to(ids[part], score.shape)
            score, candidates = np.hstack([scores[own], score]), np.hstack([found[own], candidates])
            best = np.lexsort((candidates, -score), axis=1)[:, :k]
            scores[own], found[own] = np.take_along_axis(score, best, 1), np.take_along_axis(candidates, best, 1)
    real = scores > worst
    return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})
