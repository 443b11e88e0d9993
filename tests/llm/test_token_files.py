"""Token files as an exact round trip through the range coder. Texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from roadmetrics.llm import token_files
from roadmetrics.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from roadmetrics.llm.token_files import read_token_files, write_token_files


def test_blocks_round_trip_and_detect_damage():
    rng = np.random.default_rng(1)
    kinds = [(5, 0), (1, 1), (1, 5000), (50000, 4096), (3, 4096), (2**31 - 1, 700), (7, 13)]
    blocks = [rng.integers(0, k, n) for k, n in kinds] + [np.arange(3000) % 7, np.repeat(9, 4096)]
    coded = encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decode_blocks(coded)))
    assert [encode_blocks([b])[0] for b in blocks] == coded  # a block doesn't depend on its neighbours
    assert len(coded[7]) < 200
    damaged = coded[3][:-900] + b"\x55" * 10 + coded[3][-890:]  # deliberately corrupted
    with pytest.raises(ValueError):
        decode_blocks([damaged])


def test_full_block_of_different_ids_and_size_of_common_ones():
    rng = np.random.default_rng(2)
    different = rng.permutation(BLOCK) * 70_001
    common = (rng.zipf(1.3, 20 * BLOCK) % 5_000).reshape(20, BLOCK)
    blocks = [different, different[:1], *common]
    coded = encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decode_blocks(coded)))
    assert sum(map(len, coded[2:])) < 80_000


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "RUN", 500)
    monkeypatch.setattr(token_files, "BATCH", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, library = random.Random(3), Library.from_file(path)
    rows = [(i * 3, " ".join(rng.choices(["the", "cat", "émue", "sat!", "\n"], k=rng.randrange(200)))) for i in range(300)]
    rows += [(1, None), (2, ""), (7, "long " * 9000), (8, "<|endoftext|>")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(df, path, f"{scratch}/files")
    got, start = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files").collect()}, 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[doc_id].start, list(got[doc_id].token_ids)) == (start, ids)
        start += len(ids)
    write_token_files(df.limit(0), path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_packed_ids_are_the_same_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "made up words"), (2, ""), (3, None), (4, "more of them " * 50)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, f"{scratch}/files")
    plain = {r.doc_id: list(r.token_ids) for r in read_token_files(spark, f"{scratch}/files").collect()}
    packed = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in read_token_files(spark, f"{scratch}/files", packed=True).collect()}
    assert packed == plain and len(plain[4]) > 50
