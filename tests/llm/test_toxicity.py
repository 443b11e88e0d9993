"""Toxicity scores: held-out accuracy, exact nearest examples and odd rows. Texts are made up for the test."""

import random

import numpy as np

from roadmetrics.llm.toxicity import NEIGHBOURS, ExampleIndex, fit, score_toxicity


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(2)
    vectors = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    vectors[:100] = vectors[0]  # ties
    example, term = np.nonzero(vectors)
    index = ExampleIndex(np.arange(500), np.zeros(500), example, term, vectors[example, term], 40)
    for _ in range(100):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms))
        cosines = vectors[:, terms] @ weights
        best = np.lexsort((np.arange(500), -cosines.round(12)))[:NEIGHBOURS]
        near, similarity = index.nearest(terms, weights)
        expected = best[cosines[best] > 0]
        assert np.allclose(similarity, cosines[expected])
        assert len(near) == len(expected)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    plain, bad = [f"w{i}" for i in range(3000)], ["grobb", "snirk", "flumox", "vrattel"]
    rows = []
    for i in range(1200):
        toxic = int(i % 5 == 0)
        words = rng.choices(plain, k=80) + (rng.choices(bad, k=3) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    odd = [(5000, None, None), (5001, "", None), (5002, "Snirk " * 5000, None), (5003, "...", None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit(docs, labels)).collect()}
    held_out = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert got[5002] >= 0.5 and max(got[5000], got[5001], got[5003]) < 0.5
    assert all(0 <= s <= 1 for s in got.values())


def test_without_labels_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, fit(docs, labels)).collect()] == [0.0]
