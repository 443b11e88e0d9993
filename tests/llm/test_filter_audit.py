"""The audit of filter orders against a simulation of every order. All texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from roadmetrics.llm.filter_audit import audit_orders, failures, intervals


def failing(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, fails in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), copy)) if fails)


def simulated(rows, labels):
    """Steps of all orders, document by document."""
    texts = [(i if i is not None else 1 << 63, text or "", source or "") for i, text, source in rows]
    fails = [failing(text, any(other == text and j < i for j, other, _ in texts)) for i, text, _ in texts]
    out = {}
    for part in {source for _, _, source in texts}:
        own = [(f, labels.get(i, (0, 0))) for f, (i, _, source) in zip(fails, texts) if source == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                shapley[letter] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(letter in f for f, _ in own) - len(gone), sum(f == letter for f, _ in own),
                                                   sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone), letter]
        for (p, *_), values in out.items():
            if p == part:
                values[-1] = shapley[values[-1]]
    return out


def test_all_orders_equal_a_simulation(spark):
    rng = random.Random(3)
    words = ["a", "B", "CD", "e", "x#", "\tf", "g\n", "é", "HI", "j|", *(f"w{i}" for i in range(80))]
    texts = [" ".join(rng.choices(words[rng.choice([0, 5, 10]) :], k=rng.choice([3, 49, 50, 60, 90]))) for _ in range(60)] + [None, "", " ", "\x0b"]
    rows = [(i, rng.choice(texts), rng.choice(["s", "t", "", None])) for i in rng.sample(range(1000), 300)] + [(None, texts[0], "s"), (None, None, "only")]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i, *_ in rows if i is not None and rng.random() < 0.5}
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_orders(failures(docs, marks, "source")).collect()}
    assert got == simulated(rows, labels)


def test_repeated_ids_and_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (2, "x", "s")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 0, 1), (1, 1, None)], "doc_id long, quality int, toxic int")
    # The two rows of the smallest id are no copies of each other. Bits 0, 2 and 4: short, capitals, copy.
    assert sorted(map(tuple, failures(docs, marks, "source").collect())) == [("s", 1, 2, 2, 2), ("s", 17, 1, 0, 0)]
    assert audit_orders(failures(docs.limit(0), marks, "source")).collect() == []


def test_intervals_cover_each_order_once():
    for mask in range(1, 32):
        ranks = [rank for _, begin, end in intervals(mask, 5) for rank in range(begin, end)]
        assert sorted(ranks) == list(range(120))
    assert intervals(0, 5) == ()
