"""Conformed loads, dimension checks, de-duplication, quarantine and the
incremental crash merge."""

import pytest
from pyspark.sql import functions as F

from roadmetrics.sources import loads as L
from roadmetrics.sources.warehouse import RAW_SCHEMAS, conform, read_raw


def test_conform_keeps_every_row_and_value(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "fact_person")
    L.write_conformed(raw, "person", f"{scratch}/person")
    back = L.read_table(spark, f"{scratch}/person", L.conformed_schema("person"))
    assert back.count() == raw.count()
    assert back.exceptAll(conform(raw, "person")).count() == 0


def test_declared_schema_rejects_mistyped_file(spark, scratch):
    # Made-up file whose crash key is text, not a number.
    spark.createDataFrame([("x", 2020)], "crash_pk string, crash_year int").write.parquet(f"{scratch}/fact_crash.parquet")
    with pytest.raises(Exception):
        read_raw(spark, scratch, "fact_crash").collect()


def test_unit_cost_check_names_the_repeated_year(spark):
    rows = [(2020, None, None, None, None), (2020, None, None, None, None), (2021, None, None, None, None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["fact_state_stats"])
    with pytest.raises(L.DataCheckError, match="2020"):
        L.check_unit_costs(raw)


def test_roster_check_rejects_name_on_two_codes(spark):
    raw = spark.createDataFrame([(1, "Alpha"), (2, "Alpha")], RAW_SCHEMAS["ref_parish"])
    with pytest.raises(L.DataCheckError, match="Alpha"):
        L.check_roster(raw)


def test_dedupe_by_key_and_rows(spark, sf001):
    arrests = read_raw(spark, sf001, "fact_dwi_arrest")
    out = L.dedupe_by_key(arrests, "arrest_pk")
    assert out.count() == arrests.select("arrest_pk").distinct().count()
    persons = read_raw(spark, sf001, "fact_person")
    assert L.dedupe_rows(persons).count() == persons.distinct().count()


def test_quarantine_first_failed_rule(spark):
    crash = spark.createDataFrame(
        [
            (1, 2020, "2020-01-01", 1, "A", "999", "999", None, None, None, 1, None, None),
            (2, 2020, "2020-01-01", 77, "A", "100", None, None, None, None, 1, None, None),
            (3, 2020, "2020-01-01", -1, "A", "100", "7", None, None, None, 1, None, None),
            (4, 2020, "2021-01-01", 1, "A", "100", None, None, None, None, 1, None, None),
            (5, 2020, "2020-05-01", 1, "A", "104", "104", None, None, None, 1, None, None),
        ],
        "crash_pk long, crash_year int, d string, parish_code int, parish string, crash_severity_code string, "
        "crash_severity_cmv_code string, young_driver boolean, predicted_alcohol boolean, "
        "rail_road_train_involved boolean, crash_count int, alcohol_confirmed boolean, etl_load_ts timestamp",
    ).withColumn("crash_date", F.to_date("d")).drop("d")
    roster = spark.createDataFrame([(1, "A")], RAW_SCHEMAS["ref_parish"])
    got = {r.crash_pk: r.reason for r in L.quarantine_reason(crash, roster).collect()}
    assert got == {1: "severity", 2: "parish", 3: "cmv", 4: "year", 5: None}


def _crash_rows(spark, rows):
    schema = RAW_SCHEMAS["fact_crash"]
    return spark.createDataFrame(rows, schema)


def test_incremental_merge_upserts_resumes_and_replays(spark, scratch):
    from datetime import date, datetime, timezone

    def row(pk, sev, ts):
        return (pk, 2020, date(2020, 1, 1), 1, "A", sev, None, None, None, None, 1, None,
                datetime.fromisoformat(ts).replace(tzinfo=timezone.utc))

    jan = [row(1, "104", "2020-01-05T00:00:00"), row(2, "101", "2020-01-20T00:00:00")]
    feb = [row(1, "100", "2020-02-02T00:00:00"), row(3, "102", "2020-02-10T00:00:00")]
    target = f"{scratch}/crash"
    L.merge_crash_batches(spark, _crash_rows(spark, jan), target)
    assert L.merge_steps(spark, target)[-1]["batches"] == ["2020-01"]
    # A restart sees January done and applies only February.
    current = L.merge_crash_batches(spark, _crash_rows(spark, jan + feb), target)
    assert len(L.merge_steps(spark, target)) == 2
    table = {r.crash_pk: r.crash_severity_code for r in current.collect()}
    assert table == {1: "100", 2: "101", 3: "102"}
    # Replaying everything again leaves the same table.
    again = L.latest_per_key(current.unionByName(_crash_rows(spark, jan + feb)), "crash_pk", "etl_load_ts")
    assert sorted(again.collect()) == sorted(current.collect())


def test_incremental_merge_rewrites_only_ranges_that_change(spark, scratch):
    from datetime import date, datetime, timezone

    def row(pk, sev, month):
        return (pk, 2020, date(2020, 1, 1), 1, "A", sev, None, None, None, None, 1, None,
                datetime(2020, month, 3, tzinfo=timezone.utc))

    target = f"{scratch}/crash"
    jan = [row(pk, "104", 1) for pk in (1, 9, 10, 25, -4, None)]
    feb = [row(12, "101", 2), row(10, "100", 2), row(31, "102", 2)]
    L.merge_crash_batches(spark, _crash_rows(spark, jan), target, keys_per_part=10)
    # The width of a table stays, whatever a later run asks for.
    current = L.merge_crash_batches(spark, _crash_rows(spark, jan + feb), target, keys_per_part=7)
    steps = L.merge_steps(spark, target)
    assert [sorted(s["parts"]) for s in steps] == [[-1, 0, 1, 2], [1, 3]]
    expected = {1: "104", 9: "104", 10: "100", 12: "101", 25: "104", 31: "102", -4: "104", None: "104"}
    assert {r.crash_pk: r.crash_severity_code for r in current.collect()} == expected
    assert current.count() == len(expected)


def test_incremental_merge_stopped_before_its_record_keeps_the_old_table(spark, scratch, monkeypatch):
    from datetime import date, datetime, timezone

    def row(pk, month):
        return (pk, 2020, date(2020, 1, 1), 1, "A", "104", None, None, None, None, 1, None,
                datetime(2020, month, 3, tzinfo=timezone.utc))

    target, schema = f"{scratch}/crash", RAW_SCHEMAS["fact_crash"]
    both = _crash_rows(spark, [row(1, 1), row(2, 2)])
    L.merge_crash_batches(spark, _crash_rows(spark, [row(1, 1)]), target)
    write = L.write_table

    def stop(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(L, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        L.merge_crash_batches(spark, both, target)
    monkeypatch.undo()
    assert [r.crash_pk for r in L.read_merged(spark, L.merge_steps(spark, target), schema).collect()] == [1]
    assert sorted(r.crash_pk for r in L.merge_crash_batches(spark, both, target).collect()) == [1, 2]


def test_incremental_merge_takes_later_rows_of_the_last_month(spark, scratch):
    from datetime import date, datetime, timezone

    def row(pk, day):
        return (pk, 2020, date(2020, 1, 1), 1, "A", "104", None, None, None, None, 1, None,
                datetime(2020, 1, day, tzinfo=timezone.utc))

    target = f"{scratch}/crash"
    L.merge_crash_batches(spark, _crash_rows(spark, [row(1, 5)]), target)
    current = L.merge_crash_batches(spark, _crash_rows(spark, [row(1, 5), row(2, 20)]), target)
    assert {r.crash_pk for r in current.collect()} == {1, 2}
    steps = L.merge_steps(spark, target)
    assert [s["batches"] for s in steps] == [["2020-01"], ["2020-01"]]
    again = L.merge_crash_batches(spark, _crash_rows(spark, [row(1, 5), row(2, 20), row(2, 19)]), target)
    assert sorted(again.collect()) == sorted(current.collect())
    assert L.merge_steps(spark, target) == steps  # nothing new, nothing written


def test_incremental_merge_matches_latest_row_per_key(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "fact_crash")
    merged = L.merge_crash_batches(spark, raw, f"{scratch}/crash", months_per_step=40, keys_per_part=10_000)
    assert merged.count() == raw.select("crash_pk").distinct().count()
    assert merged.exceptAll(raw).count() == 0
