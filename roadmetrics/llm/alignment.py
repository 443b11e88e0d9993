"""Alignment of the tokens of two tokenizers over the same texts.

Every text is encoded by a byte-level BPE vocabulary (A) and by a piece model
(B), both after one space. The tokens of a batch of documents lie on one line of
bytes, document after document, so an as-of merge of their starts finds for each
token the token of the other side that covers its first byte. The merges of both
directions together give all overlaps. Where two overlapping tokens end
together, a group ends: the shortest stretches that both sides cut out alike.

Which tokens mean the same is a question for the whole corpus: a pair of ids
counts in how many documents it shares a group. Documents are taken in blocks. A
block lists its distinct pairs once, so what is shuffled to count them, and to
bring the counts back, grows with blocks and not with tokens.

Most links are between a few common pairs. Their counts fit a table of bounded
size, which every task gets, so documents are shuffled to meet the counts of their
other pairs only. A document is a row of its own all the way, and a block's counts
come as rows before those of its documents: no step holds more than a batch of
rows, the common pairs and the counts of one block.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.llm.bpe import WORDS, byte_characters
from roadmetrics.llm.tables import in_small_batches, stored
from roadmetrics.llm.words import slices

BLOCK_TOKENS = 1_500_000
"""A block of documents ends with the slice of texts that brings it to this many tokens."""

COMMON_PAIRS = 100_000
"""At most this many pairs are common: each has more than this share of all documents' distinct pairs."""

_EXPANDED = 2_000_000
"""Pairs of groups are listed in steps of about this many."""

_BLOCKS = """block string, doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups string,
    own array<bigint>, times array<bigint>, pair array<bigint>, documents array<int>"""
_COLUMNS = [c.split()[0] for c in _BLOCKS.split(",")]

_STARTED = _BLOCKS.replace("pair array<bigint>, documents array<int>", "count_sum bigint, n_best bigint")

_SCORED = """doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string, groups string"""


class Side:
    """One tokenizer's ids for whole texts, with the bytes and the decimal form of each id."""

    def __init__(self, encode, tokens: list[bytes], ends: tuple[bytes, bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.printed = [b"%d%s" % (i, end) for end in ends for i in range(len(tokens))]  # within a group, then last of it


@lru_cache(maxsize=2)
def sides(vocabulary: str, pieces: str) -> tuple[Side, Side]:
    """Both tokenizers, loaded once in each Python process."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    chars = byte_characters()
    added = {t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in added}
    merges = ("".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"])
    made = [ranks[bytes(chars[c] for c in token)] for token in merges]
    if made != sorted(made):
        raise ValueError("the ids of a byte-level vocabulary must follow the order of its merges")
    bpe = tiktoken.Encoding("bytes", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    parts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return (
        Side(lambda texts: [bpe.encode_ordinary(" " + t) for t in texts], tokens, (b",", b"|")),
        Side(lambda texts: model.encode(texts, num_threads=1), parts, (b",", b";")),
    )


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, groups: bool = False, block_tokens: int = BLOCK_TOKENS, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of both sides of every document correspond.

    ``docs`` has doc_id (bigint) and text; other columns are ignored.
    ``vocabulary`` is a byte-level BPE file and ``pieces`` a piece model that
    adds the first space itself; every executor can open both.

    Returns one row for each input row: doc_id; n_a and n_b tokens; n_groups;
    n_links, the pairs of an A and a B token within a group; count_sum, the sum
    over links of the number of documents that link these two ids; n_best, the
    links with whose count no other partner of the A id can compete, ties
    included; groups_sha256, the hash of the groups as ``a1,a2|b1;a3|b2,b3``,
    and with ``groups`` that text itself (else null).

    Special strings in a text are plain text. A text that is null or empty, or
    that one side can't give back byte by byte, has no tokens: zeros and an empty
    hash. Rows that share a doc_id count as documents of their own.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = stored(texts.mapInPandas(_blocks(vocabulary, pieces, groups, block_tokens), _BLOCKS), "aligned")
    entries = blocks.where("pair is not null").select("block", F.inline(F.arrays_zip("pair", "documents")))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the other side
    counts = entries.groupBy("pair").agg(F.sum("documents").alias("n"))
    counts = stored(counts.withColumn("best", (F.col("n") == F.max("n").over(partners)).cast("bigint")), "pairs")
    limit = (counts.agg(F.sum("n")).first()[0] or 0) // common_pairs
    common = counts.where(F.col("n") > limit).toPandas().sort_values("pair")

    started = blocks.where("pair is null").drop("pair", "documents").mapInPandas(_start(common), _STARTED)
    known = entries.join(counts.where(F.col("n") <= limit), "pair").select(
        "block", "pair", "n", "best", F.lit(0).cast("bigint").alias("count_sum"))  # a null would have pandas hold all sums as floats
    rows = started.unionByName(known, allowMissingColumns=True)
    ordered = rows.repartition("block").sortWithinPartitions("block", F.col("pair").asc_nulls_last())
    return ordered.mapInPandas(_scores, _SCORED).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def _blocks(vocabulary: str, pieces: str, groups: bool, block_tokens: int):
    """Align all texts of a task and give them out in blocks."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = sides(vocabulary, pieces)
        rows, links, size = [], [], 0
        for frame in frames:
            for i, j in slices(frame.text.tolist()):
                documents, own = _aligned(frame.text.iloc[i:j].tolist(), a, b, groups)
                rows.append(documents.assign(doc_id=frame.doc_id.iloc[i:j].to_numpy()))
                links.append(own)
                size += int(documents.n_a.sum())
                if size >= block_tokens:
                    yield from _block(rows, links)
                    rows, links, size = [], [], 0
        if rows:
            yield from _block(rows, links)
    return run


def _block(rows: list[pd.DataFrame], links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """A row for the distinct pairs of a block, and one for each document with its own pairs."""
    pair, used = np.unique(np.concatenate([p for p, _ in links]), return_counts=True)
    block, none = uuid.uuid4().hex, dict.fromkeys(_COLUMNS)
    yield pd.DataFrame([none | {"block": block, "pair": pair, "documents": used.astype(np.int32)}])
    for documents, (own, times) in zip(rows, links):
        limits = np.cumsum(documents.held)[:-1]
        yield documents.assign(block=block, own=np.split(own, limits), times=np.split(times, limits), pair=None, documents=None)[_COLUMNS]


def _aligned(texts: list, a: Side, b: Side, groups: bool) -> tuple[pd.DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Counts of every text, and the distinct linked pairs of each, end to end, with the links of each pair."""
    n = len(texts)
    plain = [t or "" for t in texts]
    ids = [side.encode(plain) for side in (a, b)]
    for i, text in enumerate(plain):
        whole = b" " + text.encode("utf-8", "replace")
        if not text or any(b"".join(map(side.tokens.__getitem__, own[i])) != whole for side, own in zip((a, b), ids)):
            ids[0][i] = ids[1][i] = []
    tokens = []
    for side, own in zip((a, b), ids):
        sizes = np.array([len(x) for x in own])
        flat = np.concatenate([np.empty(0, np.int64), *(np.array(x, np.int64) for x in own)])
        ends = np.cumsum(side.sizes[flat])
        tokens.append(pd.DataFrame({"start": ends - side.sizes[flat], "end": ends, "id": flat, "doc": np.repeat(np.arange(n), sizes)}))
    last = _common_ends(*tokens)
    group = [np.cumsum(x) - x for x in last]
    total = int(last[0].sum())
    owner = tokens[0].doc.to_numpy()[last[0]]
    in_group = [np.bincount(g, minlength=total) for g in group]
    n_links = np.zeros(n, np.int64)
    np.add.at(n_links, owner, in_group[0] * in_group[1])

    # In print, a group's A tokens stand before its B tokens.
    printed = np.empty(len(group[0]) + len(group[1]), object)
    before = [np.r_[0, np.cumsum(x)] for x in in_group]
    for k, (side, frame, end, g) in enumerate(zip((a, b), tokens, last, group)):
        words = np.array(side.printed, object)
        printed[np.arange(len(g)) + before[1 - k][g + k]] = words[frame.id.to_numpy() + end * len(side.tokens)]
    count = [np.bincount(t.doc, minlength=n) for t in tokens]
    limits = np.r_[0, np.cumsum(count[0] + count[1])]
    lines = [b"".join(printed[i:j].tolist())[:-1] for i, j in zip(limits[:-1], limits[1:])]

    pair, times, held = _linked(group, [t.id.to_numpy() for t in tokens], owner, n, len(a.tokens), len(b.tokens))
    return pd.DataFrame({
        "n_a": count[0], "n_b": count[1], "n_groups": np.bincount(owner, minlength=n), "n_links": n_links, "held": held,
        "groups_sha256": [hashlib.sha256(x).hexdigest() if x else "" for x in lines],
        "groups": [x.decode() if groups else None for x in lines]}), (pair, times)


def _common_ends(a: pd.DataFrame, b: pd.DataFrame) -> list[np.ndarray]:
    """Which tokens of each side end where an overlapping token of the other ends."""
    a, b = a.assign(a=np.arange(len(a))), b.assign(b=np.arange(len(b)))
    covered = [
        pd.merge_asof(a[["start", "a"]], b[["start", "b"]], on="start"),  # the B token over each A start
        pd.merge_asof(b[["start", "b"]], a[["start", "a"]], on="start"),
    ]
    overlaps = pd.concat([x[["a", "b"]] for x in covered])
    ends = [frame.end.to_numpy()[overlaps[side]] for side, frame in (("a", a), ("b", b))]
    together = overlaps[ends[0] == ends[1]]
    last = [np.zeros(len(a), bool), np.zeros(len(b), bool)]
    last[0][together.a], last[1][together.b] = True, True
    return last


def _linked(group: list[np.ndarray], ids: list[np.ndarray], owner: np.ndarray, n: int, size_a: int, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs (A id in the upper half) by document, the links of each, and each document's number of pairs."""
    a, b = (np.unique(g * size + i, return_counts=True) for g, i, size in zip(group, ids, (size_a, size_b)))
    group_a, group_b = a[0] // size_a, b[0] // size_b
    first = np.searchsorted(group_b, np.arange(len(owner) + 1))
    partners = (first[1:] - first[:-1])[group_a]  # each A id of a group meets all B ids of that group
    steps = np.searchsorted(np.cumsum(partners), np.arange(_EXPANDED, partners.sum() + _EXPANDED, _EXPANDED))
    keys, times, start = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for stop in np.minimum(steps + 1, len(partners)):
        left = np.repeat(np.arange(start, stop), partners[start:stop])
        ends = np.cumsum(partners[start:stop])
        right = np.arange(len(left)) + np.repeat(first[group_a[start:stop]] - (ends - partners[start:stop]), partners[start:stop])
        key = (owner[group_a[left]] * size_a + a[0][left] % size_a) * size_b + b[0][right] % size_b
        keys, times = _summed(np.r_[keys, key], np.r_[times, a[1][left] * b[1][right]])
        start = stop
    doc, pair = keys // (size_a * size_b), keys % (size_a * size_b)
    return (pair // size_b << 32) + pair % size_b, times, np.bincount(doc, minlength=n)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their values."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts) if len(starts) else values


def _start(common: pd.DataFrame):
    """Add up the counts of common pairs, and leave each document its other pairs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                sums, others = _added(frame, common)
                yield frame.assign(**sums, **others)
    return run


def _added(rows: pd.DataFrame, known: pd.DataFrame) -> tuple[dict, dict]:
    """Sums over the links of each document whose pair is known (in ascending order), and the pairs that are not."""
    own, times = (np.concatenate(rows[name].tolist()) for name in ("own", "times"))
    doc = np.repeat(np.arange(len(rows)), rows.own.map(len))
    pair = known.pair.to_numpy(np.int64)
    place = np.searchsorted(pair, own)
    found = np.append(pair, -1)[place] == own
    sums = {}
    for name, column in (("count_sum", "n"), ("n_best", "best")):
        sums[name] = np.zeros(len(rows), np.int64)
        np.add.at(sums[name], doc[found], known[column].to_numpy(np.int64)[place[found]] * times[found])
    limits = np.cumsum(np.bincount(doc[~found], minlength=len(rows)))[:-1]
    return sums, {"own": np.split(own[~found], limits), "times": np.split(times[~found], limits)}


def _scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with the corpus-wide counts of their links; the counts of a block come before its documents."""
    numbers, block, known = ["n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best"], None, []
    for frame in frames:
        for name, rows in frame.groupby("block", sort=False):
            if name != block:
                block, known = name, []
            count = rows.pair.notna()
            known.append(rows.loc[count, ["pair", "n", "best"]])
            if count.all():
                continue
            known = [pd.concat(known)]
            rows = rows[~count].astype(dict.fromkeys(numbers, np.int64))
            sums, _ = _added(rows, known[0])
            yield rows.assign(**{k: rows[k] + v for k, v in sums.items()})[[c.split()[0] for c in _SCORED.split(",")]]
