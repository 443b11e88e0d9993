"""The similarity join against a comparison of all pairs."""

import random

import pytest

from roadmetrics.llm import jaccard_join
from roadmetrics.llm.jaccard_join import linked_documents


def shingles(text):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(words, edits, rng, vocabulary):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice(vocabulary)
    return out


@pytest.mark.parametrize("percent", [80, 60])
def test_components_equal_those_of_all_pairs(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(4000)]
    line = rng.choices(vocabulary, k=14)  # made up: one line in many texts
    base = rng.choices(vocabulary, k=150)
    texts = [" ".join(edited(base, rng.choice([0, 1, 2, 3, 4, 5, 6, 8]), rng, vocabulary)) for _ in range(150)]
    for _ in range(60):
        own = rng.choices(vocabulary, k=rng.choice([3, 4, 8, 9, 10, 12, 40, 90, 400]))
        texts.append(" ".join(own + line if len(own) > 20 else own))
        for _ in range(rng.randrange(4)):
            own = edited(own, rng.choice([0, 1, 1, 2]), rng, vocabulary)
            texts.append(" ".join(own))
    texts += [None, "", " \t\n", "a", "A", "a b c d", "A  b\nC d", "one two three four five", "one two three four five six", "x " * 3000]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, a string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(df, percent).collect()}
    assert got == brute(rows, percent)


def test_no_rows_repeated_ids_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert linked_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f")]
    got = linked_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (2, 2), (2, 2), (5, 2)]


@pytest.mark.parametrize("odd", [-1, 1000])
def test_near_copies_of_another_text_than_their_root_list_few_pairs(spark, monkeypatch, odd):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(4000)]
    base = rng.choices(vocabulary, k=200)
    rows = [(i, " ".join(edited(base, rng.choice([0, 1, 2, 3, 4]), rng, vocabulary))) for i in range(300)]
    rows.append((odd, " ".join(base[:130] + rng.choices(vocabulary, k=70))))  # about half like all others
    listed, compare = [], jaccard_join._compare
    monkeypatch.setattr(jaccard_join, "_compare", lambda pairs, *rest: listed.append(pairs.count()) or compare(pairs, *rest))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
    assert sum(listed) < 12 * len(rows)
