"""Token alignment against a plain search over byte offsets. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadmetrics.llm import alignment
from roadmetrics.llm.alignment import align_tokens
from roadmetrics.llm.bpe import byte_characters
from roadmetrics.llm.tables import stored


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Counts and groups of every text, found by comparing all byte offsets."""
    bpe, model, chars = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]), byte_characters()
    bpe.encode_special_tokens = True
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    documents = []
    for text in texts:
        a = [(i, bytes(chars[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in model.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            documents.append([])
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, end_a, end_b = [a[i][0]], [b[j][0]], len(a[i][1]), len(b[j][1])
            i, j = i + 1, j + 1
            while end_a != end_b:
                if end_a < end_b:
                    left, end_a, i = [*left, a[i][0]], end_a + len(a[i][1]), i + 1
                else:
                    right, end_b, j = [*right, b[j][0]], end_b + len(b[j][1]), j + 1
            groups.append((left, right))
        documents.append(groups)
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for groups in documents]
    count = Counter(pair for own in links for pair in own)
    most = {}
    for (x, _), n in count.items():
        most[x] = max(n, most.get(x, 0))
    for groups, own in zip(documents, links):
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), own.total(),
               sum(n for pair, n in own.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in own.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "", text or None)


def odd_texts():
    rng = random.Random(4)
    pieces = ["the ", "thing", "  ", "\n", "\t", "é", "ßen", "中文", "🙂", " 12", "3.5", "<s>", "<|endoftext|>", "<0x41>", "'ll", "ation", "{\r\n", "x" * 9, "="]
    made = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(400)]
    return made + [None, "", " ", "a▁b", "a" * 5000, "=-" * 3000, " " * 700, "abc \x00 d", "﻿x", "plain words"] + ["the same text"] * 3


def test_counts_and_groups_equal_a_plain_search(spark, files):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(5)
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")
    for size, common in ((10, alignment.COMMON_PAIRS), (alignment.BLOCK_TOKENS, alignment.COMMON_PAIRS), (10, 50), (alignment.BLOCK_TOKENS, 1)):
        got = {r.doc_id: tuple(r)[1:] for r in align_tokens(rows, *files, groups=True, block_tokens=size, common_pairs=common).select(*names).collect()}
        assert len(got) == len(texts)
        for i, row in enumerate(plain_alignment(texts, files)):
            assert got[i][:7] == row[:7] and (got[i][7] or None) == row[7], texts[i]


def test_links_listed_in_many_steps_stay_the_same(files, monkeypatch):
    texts = odd_texts()
    whole = alignment._aligned(texts, *alignment.sides(*files), False)[1]
    monkeypatch.setattr(alignment, "_EXPANDED", 50)
    steps = alignment._aligned(texts, *alignment.sides(*files), False)[1]
    assert all((x == y).all() for x, y in zip(whole, steps))


def test_null_and_repeated_ids_and_empty_tables(spark, files):
    rows = spark.createDataFrame([(None, "one text"), (4, "one text"), (4, "one text"), (5, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align_tokens(rows, *files).collect())
    assert got == [(0, 2, 6), (4, 2, 6), (4, 2, 6), (5, 0, 0)]
    assert align_tokens(rows.limit(0), *files).collect() == []


def test_no_row_holds_more_than_a_document_or_the_pairs_of_a_block(spark, files, monkeypatch):
    kept = []
    monkeypatch.setattr(alignment, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    texts = [t for t in odd_texts() if t]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    links = {r.doc_id: r.n_links for r in align_tokens(rows, *files).collect()}
    documents = kept[0].where("pair is null").selectExpr("bigint(doc_id) as doc_id", "aggregate(times, 0L, (x, y) -> x + y) as links").collect()
    assert {r.doc_id: r.links for r in documents} == links and len(documents) == len(texts)
    assert kept[0].where("pair is not null").count() == 1


def test_documents_are_shuffled_without_their_common_pairs(spark, files, monkeypatch):
    def met(frames):
        for frame in frames:
            documents = frame[frame.pair.isna()]
            yield documents.assign(n_best=0, count_sum=documents.own.map(len))[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]]

    monkeypatch.setattr(alignment, "_scores", met)
    rows = spark.createDataFrame([(i, "one text" if i else "plain words") for i in range(40)], "doc_id long, text string")
    left = {r.doc_id: r.count_sum for r in align_tokens(rows, *files, common_pairs=80).collect()}
    assert len(left) == 40 and left.pop(0) > 0 and not any(left.values())
