"""Releases of the warehouse: what is published, and what a stop or a bad input leaves."""

import pytest

from roadmetrics.sources import release as RL
from roadmetrics.sources.warehouse import RAW_SCHEMAS, read_raw

TABLES = ("fact_crash", "fact_person", "fact_dwi_arrest", "ref_parish")


def raw_rows(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS[name].fieldNames()) for r in rows], RAW_SCHEMAS[name])


def test_published_rows_are_unchanged_and_fit_together(spark, sf0001, scratch):
    raw = {name: read_raw(spark, sf0001, name) for name in TABLES}
    folder = RL.publish_release(spark, *raw.values(), scratch)
    assert RL.current_release(spark, scratch) == folder
    crash, person, arrest = (RL.release_table(spark, folder, name) for name in TABLES[:3])
    assert crash.exceptAll(raw["fact_crash"]).isEmpty() and person.exceptAll(raw["fact_person"]).isEmpty() and arrest.exceptAll(raw["fact_dwi_arrest"]).isEmpty()
    assert person.join(crash, person["crash_sk"] == crash["crash_pk"], "left_anti").isEmpty()
    assert person.exceptAll(person.distinct()).isEmpty()


def test_first_reason_counts_and_copies_keep_their_number(spark, scratch):
    good = dict(crash_year=2020, parish_code=1, crash_severity_code="100")
    crash = raw_rows(spark, "fact_crash", [dict(crash_pk=1, **good), dict(crash_pk=2, **good)]).selectExpr(
        "* except (crash_date)", "make_date(if(crash_pk = 1, 2020, 2021), 5, 1) as crash_date").select(*RAW_SCHEMAS["fact_crash"].fieldNames())
    person = raw_rows(spark, "fact_person", [dict(person_pk=1, crash_sk=1)] * 3 + [dict(person_pk=2, crash_sk=2), dict(person_pk=3, crash_sk=9)] + [dict(person_pk=4, crash_sk=9)] * 2)
    arrest = raw_rows(spark, "fact_dwi_arrest", [dict(arrest_pk=1, age=20)] * 4)
    parish = raw_rows(spark, "ref_parish", [dict(parish_code=1, parish_description="Alpha")])
    counts = {tuple(r) for r in RL.release_counts(spark, RL.publish_release(spark, crash, person, arrest, parish, scratch)).collect()}
    assert counts == {
        ("fact_crash", "published", 1), ("fact_crash", "year", 1), ("fact_person", "published", 1), ("fact_person", "repeat", 3),
        ("fact_person", "rejected crash", 1), ("fact_person", "orphan", 2), ("fact_dwi_arrest", "published", 1), ("fact_dwi_arrest", "repeat", 3)}


@pytest.mark.parametrize("stop", ["fact_crash", "fact_person", "fact_dwi_arrest"])
def test_a_stop_leaves_the_previous_release_readable(spark, sf0001, scratch, monkeypatch, stop):
    raw = [read_raw(spark, sf0001, name) for name in TABLES]
    assert RL.current_release(spark, scratch) is None
    before = RL.publish_release(spark, *(t.limit(50) for t in raw[:3]), raw[3], scratch)
    rows = RL.release_table(spark, before, "fact_person").count()
    write = RL._write

    def stopping(frame, folder, table):
        if table == stop:
            raise RuntimeError("stopped")
        write(frame, folder, table)

    monkeypatch.setattr(RL, "_write", stopping)
    with pytest.raises(RuntimeError):
        RL.publish_release(spark, *raw, scratch)
    assert RL.current_release(spark, scratch) == before and RL.release_table(spark, before, "fact_person").count() == rows
    monkeypatch.undo()
    assert RL.current_release(spark, scratch) != RL.publish_release(spark, *raw, scratch) == RL.current_release(spark, scratch)
