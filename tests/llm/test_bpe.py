"""The merge automaton against the tokenizers library and as a round trip."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from roadmetrics.llm.bpe import WORDS, MergeAutomaton, Tokenizer, decode_ids, encode_texts, split_words, tokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(1)
    letters = "ab cdeéß\n\t\r\x0b\x1c\x85    !?'s're'll 12²Ⅷ🙂中文́"
    made = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(4000)]
    return made + ["", "a" * 30000, " " * 3000, "ab" * 4000 + "x", "<|endoftext|>a<|endoftext|>", "x<|endoftext|", "\x00\x7f"]


def test_ids_equal_the_library_and_decode_back(path):
    own, library = tokenizer(path), Library.from_file(path)
    for text in texts():
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]
        assert own.decode(ids) == text


def test_ascii_texts_split_alike():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(chr(rng.choice([rng.randrange(128), 32, 39, 100, 115, 108])) for _ in range(rng.randrange(12)))
        assert split_words(text) == WORDS.findall(text)


def test_texts_of_other_scripts_split_alike():
    rng = random.Random(4)
    often = [32, 39, ord("é"), 0x3000, ord("Ⅷ"), ord("中")]
    for i in range(20000):
        end = (0x250, 0x3100, 0x10000, 0x110000)[i % 4]
        codes = (rng.choice([rng.randrange(end), rng.randrange(end), *often]) for _ in range(rng.randrange(12)))
        text = "".join(map(chr, codes))
        assert split_words(text) == WORDS.findall(text)


def test_decoding_builds_no_automaton(path):
    own = Tokenizer(path)
    ids = Library.from_file(path).encode("Ünmade words, twice", add_special_tokens=False).ids
    assert own.decode(np.array(ids)) == "Ünmade words, twice"
    assert "automaton" not in vars(own)
    assert own.encode("Ünmade words, twice").tolist() == ids


def test_small_automaton_merges_in_rank_order():
    labels = [b"a", b"b", b"c", b"ab", b"bc", b"aa", b"aab"]
    automaton = MergeAutomaton(labels, [(1, 2), (0, 1), (0, 0)])
    read = lambda word: [labels[t] for t in automaton.encode(word)]
    assert read(b"abc") == [b"a", b"bc"]
    assert read(b"aaa") == [b"aa", b"a"]
    assert read(b"aabab") == [b"a", b"ab", b"ab"]
    late = MergeAutomaton([b"a", b"b", b"c", b"ab", b"bc", b"abc"], [(0, 1), (1, 2), (0, 4)])
    assert late.encode(b"abc") == [3, 2]  # its merge never finds a and bc side by side
    with pytest.raises(ValueError):
        automaton.encode(b"ax")


def test_tables_with_null_empty_and_clashing_columns(spark, path):
    rows = [(1, None, "x"), (2, "", "y"), (3, "Hello world", "z"), (3, "Hello world", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = decode_ids(encode_texts(df, path), path).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == ["", "", "Hello world", "Hello world"]
    assert encode_texts(df.limit(0), path).collect() == []
