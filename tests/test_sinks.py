"""Stored snapshots, exported text files and small reports, against values worked out by hand."""

# All telemetry rows here are made up for the tests.

from __future__ import annotations

import datetime as dt

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse, dimensions, reports
from brewfleet.sources import sinks
from builders import bronze, product


def test_snapshots_add_up_and_a_day_is_replaced(spark, tmp_folder):
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = bronze(spark, "product", [
        product(source_file="a.dat", ingest_date=first), product(source_file="a.dat", ingest_date=first),
        product(source_file="a.dat", ingest_date=second), product(source_file="b.dat", ingest_date=second)])
    path = tmp_folder + "/snapshots"
    sinks.store_snapshots(rows, path)
    stored = sinks.store_snapshots(rows.where("ingest_date = date'2024-03-02'"), path)
    got = sinks.snapshot_counts(stored, "product").orderBy("snapshot_date").collect()
    assert [tuple(r) for r in got] == [("product", first, 2, 1), ("product", second, 4, 2)]


def test_exported_file_reads_back_as_the_silver_rows(spark, tmp_folder):
    silver = cleanse.silver(FEEDS["rinse"], bronze(spark, "rinse", [
        {"machine_id": "1", "timestamp": "2024-01-05 10:00:00", "rinse_type": "3", "flow_rate_left": "65535"},
        {"machine_id": "2", "timestamp": "bad"}, {"machine_id": " 2", "timestamp": "bad"}]))
    columns, path = FEEDS["rinse"].silver_columns, tmp_folder + "/export"
    sinks.write_delimited(silver, columns, "record_hash", path)
    lines = {r["line_no"]: r["line"] for r in sinks.exported_lines(spark, path, columns).collect()}
    assert lines.pop(1) == ";".join(columns)
    assert sorted(lines) == [2, 3, 4]
    assert sorted(lines.values()) == ["1;2024-01-05 10:00:00;3" + ";" * 9, "2" + ";" * 11, "2" + ";" * 11]
    assert spark.read.text(path).first()[0] == ";".join(columns)


def test_distinct_values_are_those_of_all_rows(spark):
    rows = bronze(spark, "product", [product(prod_type="3"), product(prod_type=" 3 "), product(prod_type="x"),
                                     product(machine="abc", prod_type="9")])
    found = cleanse.distinct_values(FEEDS["product"], rows, ["prod_type"])
    assert {(r["machine_id"], r["prod_type"]) for r in found.collect()} == {(7, 3), (7, None)}


def test_usage_by_weekday_and_hour(spark):
    # 1 January 2024 was a Monday and 7 January a Sunday.
    facts = spark.createDataFrame([(1, 20240101, 425), (2, 20240101, 479), (1, 20240107, 0)],
                                  "machine_id int, date_id int, time_id int")
    got = {tuple(r) for r in reports.usage_patterns(facts, dimensions.dim_time(spark)).collect()}
    assert got == {(1, 7, "Morning", 2, 2), (7, 0, "Night", 1, 1)}
