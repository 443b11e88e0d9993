"""Repeated passages planted in texts that are otherwise unlike. All texts are made up for the test."""

import random

from roadmetrics.llm.paragraph_dedup import repeated_passages


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    own = lambda n: " ".join(rng.choices(vocabulary, k=n))
    line, docs, passage_of, expected = own(14), [], {9002: -1}, set()
    for p in range(40):
        passage = own(rng.randrange(55, 120))
        for copy in range(rng.choice([2, 3, 12])):
            i = len(docs)
            middle = rng.choice([" ", "\n"])
            docs.append((i, own(70) + middle + passage + middle + own(60) + "\n" + line))
            passage_of[i] = p
            if copy:
                expected.add(i)
    clean = {len(docs) + k for k in range(60)}
    docs += [(i, own(100) + "\n" + line) for i in sorted(clean)] + [(9000, None), (9001, ""), (9002, "a " * 400), (None, docs[0][1])]
    rows = repeated_passages(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, place int").repartition(4)).collect()
    texts = dict(docs)
    assert len(expected - {r.doc_id for r in rows}) <= 0.02 * len(expected)
    assert all(passage_of[r.doc_id] == passage_of[r.kept_doc_id] for r in rows)
    for r in rows:
        a, b = texts[r.doc_id].split()[r.first_word :][: r.n_words], texts[r.kept_doc_id].split()[r.kept_word :][: r.n_words]
        assert len(set(a) & set(b)) >= 0.7 * len(set(a))


def test_edited_paragraphs_and_empty_tables(spark):
    words = [f"x{i}" for i in range(49)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:-1] + ["other"])), (3, " ".join(words[:20] + ["new"] * 29))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert [(r.doc_id, r.kept_doc_id) for r in repeated_passages(df).collect()] == [(2, 1)]
    assert repeated_passages(df.limit(0)).collect() == []


def test_passages_of_short_lines_are_found_whole(spark):
    rng = random.Random(3)
    own = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    wrapped = lambda words, n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    docs, expected = [], set()
    for p in range(60):
        passage, before, after = own(50 + p % 10), own(40 + p), own(30)
        docs += [(2 * p, wrapped(own(35) + passage + own(45), 12)), (2 * p + 1, wrapped(before + passage + after, 7 + p % 9))]
        expected.add((2 * p + 1, len(before), len(passage), 2 * p, 35))
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_copies_are_found_among_lines_of_common_boilerplate(spark):
    rng = random.Random(5)
    common = [f"c{i}" for i in range(33)]
    lines = [" ".join(common + [f"u{rng.randrange(10**6)}" for _ in range(7)]) for _ in range(150)]
    edited = [line.rsplit(" ", 1)[0] + " changed" for line in lines]
    df = spark.createDataFrame(list(enumerate(lines + lines + edited)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_doc_id for r in repeated_passages(df).collect() if r.n_words == 40}
    assert kept == {i + n: i for i in range(150) for n in (150, 300)}
