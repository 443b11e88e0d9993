"""The stages of the corpus pipeline on odd rows. All texts and personal data are made up for the test."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_contaminated, drop_near_copies, drop_toxic, mask_personal_data

CLASHES = ("score", "evidence", "n_words", "n_hit", "hits", "items", "spans", "document", "row", "component_id")


@pytest.fixture
def folder(spark, scratch):
    """A folder with few labelled documents, one benchmark item, and columns named like those that stages add."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    toxic = [" ".join(rng.choices(words, k=40) + ["vile", "scum"] * 3) for _ in range(40)]
    item = " ".join(f"b{i}" for i in range(20))
    texts = plain + toxic + [plain[0], plain[1] + " more", item, f"write to a@b.co or {plain[2][:50]}", None, "", " "]
    rows = [(i, t, len(t or ""), *(f"{name} {i}" for name in CLASHES)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"`{name}` string" for name in CLASHES)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(80 <= i < 120)) for i in range(110)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("x", item), ("y", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_keeps_the_right_rows_and_their_own_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for stage in (drop_toxic, drop_near_copies, drop_contaminated, mask_personal_data):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = kept[stage] = {r.doc_id: r for r in out.collect()}
        assert all(r[name] == before[i][name] for i, r in rows.items() for name in CLASHES)
    everything = set(before)
    assert everything - set(kept[drop_toxic]) == set(range(80, 120))
    assert everything - set(kept[drop_near_copies]) == {120, 121}
    assert everything - set(kept[drop_contaminated]) == {122}
    masked = kept[mask_personal_data]
    assert masked[123].text.startswith("write to [EMAIL] or ") and masked[123].n_chars == len(masked[123].text)
    assert [i for i, r in masked.items() if (r.text, r.n_chars) != (before[i].text, before[i].n_chars)] == [123]


def test_the_whole_pipeline_and_an_empty_table(spark, folder):
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == set(range(127)) - set(range(80, 123))
    assert out[124].n_tokens == out[125].n_tokens == 0 and len(out[0].token_ids) == out[0].n_tokens > 60
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_copies_are_dropped_by_text_where_ids_repeat_or_are_null(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(5, one), (5, one), (7, one + " more"), (5, two), (None, two), (None, three), (None, three), (8, ""), (9, "")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (5, two), (None, three), (8, ""), (9, "")], key=str)
