"""Token ids of documents in compressed files, in order of document ids.

A table of token files has one row for each run of documents: their ids, their
token counts, and the token ids in blocks of the context-mixing range coder.
Runs keep the order of the whole table: by part, then run. Parquet holds the
rows, so Spark's committers place files safely wherever the cluster writes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmetrics.llm.batch_encoder import BatchEncoder
from roadmetrics.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from roadmetrics.llm.tables import in_small_batches

RUN = 1 << 17
"""Token ids in a run, about; a longer document is a run of its own."""

TEXT = 1 << 22
"""Characters of text that are encoded together, about."""

BATCH = 1 << 21
"""Token ids that are encoded together, about."""

READ_BATCH = 1 << 23
"""Token ids that are decoded together, about: each step of the decoder costs little more for more blocks."""

FILES = "part int, run bigint, doc_ids array<bigint>, counts array<bigint>, blocks array<binary>"


@lru_cache(maxsize=1)
def _encoder(path: str) -> BatchEncoder:
    """The encoder of a file, built once in each Python process."""
    return BatchEncoder(path)


def _encoded(frames: Iterator[pd.DataFrame], encoder: BatchEncoder, end: int | None) -> Iterator[tuple]:
    """Part, doc_id and token ids of each row; about ``TEXT`` characters are encoded together."""
    rows, texts, size = [], [], 0
    for frame in frames:
        for part, doc_id, text in zip(frame.part, frame.doc_id.astype("Int64"), frame.text):
            rows.append((part, doc_id))
            texts.append(text or "")
            size += len(texts[-1])
            if size >= TEXT:
                yield from ((*row, ids) for row, ids in zip(rows, encoder.encode(texts, end)))
                rows, texts, size = [], [], 0
    yield from ((*row, ids) for row, ids in zip(rows, encoder.encode(texts, end)))


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end: int | None = 0) -> None:
    """Encode all whole texts and write their ids in ascending order of doc_id.

    ``docs`` has doc_id (bigint) and text; other columns are ignored. The id
    ``end`` follows each document, unless it is None. Null texts are empty; rows
    without a doc_id come first, and rows that share one go by text. An existing
    ``path`` is an error.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, size = 0, [], 0
        for doc in _encoded(frames, _encoder(vocabulary), end):
            waiting.append(doc)
            size += len(doc[2])
            if size >= BATCH:
                yield _runs(waiting, number)
                number, waiting, size = number + len(waiting), [], 0
        if waiting:
            yield _runs(waiting, number)

    rows = docs.selectExpr("cast(doc_id as bigint) as doc_id", "cast(text as string) as text")
    ordered = in_small_batches(rows).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    ordered.mapInPandas(run, FILES).write.parquet(path)


def _runs(docs: list[tuple], number: int) -> pd.DataFrame:
    """Rows for documents of one part; their runs are numbered from ``number``."""
    ends = np.cumsum([len(ids) for _, _, ids in docs])
    run = ends // RUN
    rows, blocks = [], []
    for own in np.split(np.arange(len(docs)), np.flatnonzero(np.diff(run)) + 1):
        ids = np.concatenate([docs[i][2] for i in own])
        blocks.append([ids[a : a + BLOCK] for a in range(0, len(ids), BLOCK)])
        rows.append([docs[0][0], number + int(own[0]), [None if docs[i][1] is pd.NA else docs[i][1] for i in own], [len(docs[i][2]) for i in own]])
    coded = iter(encode_blocks([b for own in blocks for b in own]))
    return pd.DataFrame([[*row, [next(coded) for _ in own]] for row, own in zip(rows, blocks)], columns=["part", "run", "doc_ids", "counts", "blocks"])


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it) and token_ids.

    ``token_ids`` is an array of int or, if ``packed``, a binary of 4 bytes for
    each id, lowest first. Spark can hash and measure that without Python.
    """
    files = spark.read.schema(FILES).parquet(path)
    sizes = files.select("part", "run", F.expr("aggregate(counts, 0L, (n, c) -> n + c)").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    runs = sizes.select("part", "run", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("run")), F.lit(0)).alias("run_start"))
    starts = runs.join(parts, "part").select("part", "run", (F.col("part_start") + F.col("run_start")).alias("run_start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in range(0, len(frame), READ_BATCH // RUN):
                part = frame.iloc[a : a + READ_BATCH // RUN]
                ids = decode_blocks([b for own in part.blocks for b in own])
                counts = np.concatenate([np.asarray(c, np.int64) for c in part.counts])
                sizes = np.array([len(c) for c in part.counts])
                limits = np.cumsum(counts)
                before_run = np.r_[0, limits][np.cumsum(sizes) - sizes]
                own = np.split(np.concatenate(ids or [np.empty(0, np.int64)]).astype("<i4"), limits[:-1])
                yield pd.DataFrame({
                    "doc_id": pd.array([i for own in part.doc_ids for i in own], "Int64"),
                    "start": limits - counts + np.repeat(part.run_start.to_numpy(np.int64) - before_run, sizes),
                    "token_ids": [x.tobytes() for x in own] if packed else own})

    # The starts meet the compressed runs, which are far smaller than their ids.
    return files.join(starts, ["part", "run"]).mapInPandas(read, f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}")
