"""Benchmark passages in documents against a direct search at every place."""

import random
import re

from roadmetrics.llm import decontaminate
from roadmetrics.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    out = {}
    for i, text in docs:
        own, hit, listed = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            size = min(13, len(other))
            for a in range(len(other) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == other[a : a + size]:
                        hit.update(range(b, b + size))
                        listed.add(str(item))
        out[i] = (len(own), len(hit), sorted(listed))
    return out


def test_hits_equal_a_direct_search(spark, monkeypatch):
    rng = random.Random(3)
    common = [f"c{i}" for i in range(12)]
    vocabulary = common * 20 + [f"Wört{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 12, 13, 14, 30, 60])))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "..."), (7, items[7][1]), (103, items[3][1]), (104, " ".join(["c1"] * 20))]
    docs = []
    for i in range(150):
        own = rng.choices(vocabulary, k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            passage = words(rng.choice(items)[1])
            cut = rng.randrange(len(passage) + 1)
            at = rng.randrange(len(own) + 1)
            own[at:at] = passage[cut // 3 :]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(own)))
    docs += [(900, None), (901, ""), (902, "c1 " * 50), (903, items[5][1].upper() if items[5][1].isascii() else items[5][1])]
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int").repartition(3)
    right = spark.createDataFrame(items, "item_id long, text string")
    expected = brute(docs, items)
    read = lambda: {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(left, right).collect()}
    assert read() == expected
    monkeypatch.setattr(decontaminate, "SLICE_BYTES", 2000)
    assert read() == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()] == [(2, 0, [])]
    assert contamination(docs.limit(0), items).collect() == []
