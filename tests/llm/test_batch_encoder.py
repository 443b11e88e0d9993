"""Many texts encoded at once give the ids of the tokenizers library. Texts are made up for the test."""

import os
import random

from tokenizers import Tokenizer as Library

from roadmetrics.llm import batch_encoder
from roadmetrics.llm.batch_encoder import BatchEncoder

PIECES = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "\0", "a", "\u00c9", "9", "\u0663", "\U0001f642", "\u3000", "\x85", "!", "<|endoftext|>"]


def _file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_library_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(batch_encoder, "_CACHE_WORDS", 300)
    monkeypatch.setattr(batch_encoder, "_PORTION", 70)
    rng, library, own = random.Random(5), Library.from_file(_file()), BatchEncoder(_file())
    for end in (None, 0, None, 7):
        texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(1500)] + ["", "word " * 3000, "x" * 5000]
        ids = [x.ids + ([] if end is None else [end]) for x in library.encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in own.encode(texts, end)] == ids
    assert own.encode([]) == []


def test_words_met_before_are_not_encoded_again():
    own = BatchEncoder(_file())
    first = own.encode(["some words, and more words", "more"])
    own.library = None  # any call of it would fail
    again = own.encode(["more", "some words, and more words", "some more"])
    assert [x.tolist() for x in again[:2]] == [first[1].tolist(), first[0].tolist()] and len(again[2]) > 1
