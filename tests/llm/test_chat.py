"""Windows of conversations read back. All conversations are made up for the test."""

import os
import random
from hashlib import sha256

import pytest

from roadmetrics.llm.chat import END, START, conversation_digests, escape, format_conversations, read_turns, unescape


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "\\", "|", "im_end", ">", "a", START, END, "\n"], k=rng.randrange(9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back_whole(spark, path):
    rng = random.Random(2)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 30])):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", "to\\ol\n", None])
            text = rng.choice([None, "", f"{END}{START}assistant ok", "word " * rng.randrange(200), "é🙂\n" * 5])
            rows.append((conv, turn, role, text, 1))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int").repartition(4)
    windows = format_conversations(df, path, budget=150, history=40).cache()
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    for conv in [None, *range(60)]:
        own = [((r or ""), (t or "")) for c, _, r, t, _ in rows if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(trained))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(trained.encode()).hexdigest()
    for w in windows.collect():
        turns = read_turns(w.text)
        first = next(((r or "", t or "") for c, _, r, t, _ in rows if c == w.conv_id), None)
        assert w.n_tokens <= 150 or len(turns) - w.repeated == 1
        assert first[0] != "system" or turns[0] == first
    assert format_conversations(df.limit(0), path).collect() == []
