"""Token counts after edits against full recounts. Texts and edits are made up for the test."""

import os
import random

import pytest

from roadmetrics.llm import edit_counts
from roadmetrics.llm.bpe import tokenizer
from roadmetrics.llm.edit_counts import CountTree, count_tokens, recount


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_edits_equal_full_recounts(path, monkeypatch):
    monkeypatch.setattr(edit_counts, "LEAF", 3)
    rng, known = random.Random(6), tokenizer(path)
    pieces = [" ", "  ", "\n", "a", "the", " word", "'s", "'", "12", "!", "é", "🙂", "<|endof", "text|>", "   x"]
    made = lambda n: "".join(rng.choices(pieces, k=rng.randrange(n)))
    for n in range(1500):
        text = made(60) + "<|endoftext|>" * (n % 10 == 0)
        tree = CountTree.build(text, known)
        for _ in range(5):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 30]))
            expected, inserted = text, rng.choice(["", made(4), made(20)])
            expected = text[:start] + inserted + text[end:]
            before = text
            text, _ = tree.edit(text, start, end, inserted, known)
            assert text == expected
            assert (tree.tokens[1], tree.chars[1]) == (len(known.encode(text)), len(text)), (before, start, end, inserted)


def test_tables_with_odd_rows(spark, path):
    rows = [(1, "Hello world, hello again. " * 200, [(5, 5, " there"), (9999999, 9999999, "!")]), (2, None, None), (3, "", [(0, 0, None)]), (4, None, [(0, 3, "ab cd")])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, end: long, text: string>>")
    known = tokenizer(path)
    got = {r.doc_id: r for r in recount(count_tokens(df, path), path).collect()}
    assert all(r.n_tokens == len(known.encode(r.text or "")) for r in got.values())
    assert got[1].text.startswith("Hello there world") and got[1].text.endswith("!") and got[1].encoded_chars < 1000
    assert got[2].text is None and got[4].text == "ab cd"
    assert recount(count_tokens(df.limit(0), path), path).collect() == []
