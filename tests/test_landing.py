"""The landing folder on a hand-made listing: every awkward file kind at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewfleet.plans.ingest import ingest_new_files, ledger_of
from brewfleet.plans.warehouse import Lake
from brewfleet.sources import landing

# Made up for the test: a landing folder with good, reordered, CRLF, empty and bad files.
HEADER = "machine_id;timestamp;number;typography;type_number"
FILES = {
    "a-Info_Message_History.dat": [HEADER, "1;2024-01-05 10:00:00;E-042;E;3", "", "   ",
                                   "2;2024-01-05 10:01:00;W-1;W", HEADER,
                                   "3;2024-01-05 10:02:00;I-7;I;1;extra"],
    "b-Info_Message_History.dat": ["typography;number;machine_id ;timestamp;type_number;fw_rev\r",
                                   "E;E-9;4;2024-01-05 11:00:00;5;v2\r"],
    "c-Cleaning_History.dat": ["machine_id;timestamp_start;milk_clean_temp_left",
                               '5;2024-01-05 12:00:00;"70;72"'],
    "d-Rinse_History.dat": ["machine_id;timestamp"],
    "e-Unknown_Kind.dat": [HEADER, "1;2024-01-05 10:00:00;E-1;E;1"],
    "f-Info_Message_History.dat": ["machine_id,timestamp,number", "1,2024-01-05 10:00:00,E-1"],
    "g-Product_History.dat": [HEADER, "NA;null;;x;1"],
    "done-Info_Message_History.dat": [HEADER, "9;2024-01-05 10:00:00;E-1;E;1"],
    "sub/x-Info_Message_History.dat": [HEADER, "1;2024-01-05 10:00:00;E-1;E;1"],
    "UP-Info_Message_History.DAT": [HEADER, "1;2024-01-05 10:00:00;E-1;E;1"],
    "p-Info_Message_History.dat.part": [HEADER],
}


@pytest.fixture()
def folder(spark):
    when = dt.datetime(2024, 6, 30, 12, 0)
    listing = [(name, sum(len(x) + 1 for x in lines), when) for name, lines in FILES.items()]
    listing.append(("zero-Info_Message_History.dat", 0, when))
    lines = [(name, i + 1, text) for name, ls in FILES.items() for i, text in enumerate(ls)]
    return (spark.createDataFrame(listing, "file_path string, size_bytes bigint, modified_at timestamp_ntz"),
            spark.createDataFrame(lines, "file_path string, line_no int, line string"),
            spark.createDataFrame([("done-Info_Message_History.dat",), ("B-INFO_MESSAGE_HISTORY.dat",)],
                                  "file_name string"))


def test_discover_route_and_new(spark, folder):
    listing, _, ledger = folder
    discovered = landing.discover_files(listing)
    names = {r["file_name"] for r in discovered.collect()}
    assert names == {n for n in FILES if "/" not in n and n.endswith(".dat")}
    routed = {r["file_name"]: (r["kind"], r["feed"]) for r in landing.route_feeds(discovered).collect()}
    assert routed["e-Unknown_Kind.dat"] == ("Unknown_Kind", None)
    assert routed["c-Cleaning_History.dat"] == ("Cleaning_History", "cleaning")
    new = {r["file_name"] for r in landing.new_files(landing.route_feeds(discovered), ledger).collect()}
    assert "done-Info_Message_History.dat" not in new and "e-Unknown_Kind.dat" not in new
    assert "b-Info_Message_History.dat" in new


def test_scan_and_bind(spark, folder):
    listing, lines, ledger = folder
    new = landing.new_files(landing.route_feeds(landing.discover_files(listing)), ledger)
    classified = landing.classified_lines(lines, new)
    scanned = {(r["file_name"], r["line_no"]): r["line"] for r in landing.scan_lines(classified).collect()}
    assert ("a-Info_Message_History.dat", 6) not in scanned  # repeated header
    assert ("a-Info_Message_History.dat", 3) not in scanned and ("a-Info_Message_History.dat", 4) not in scanned
    assert scanned[("b-Info_Message_History.dat", 2)] == "E;E-9;4;2024-01-05 11:00:00;5;v2"
    bound = {(r["file_name"], r["line_no"]): r["fields"] for r in landing.bind_by_header(classified).collect()}
    assert ("a-Info_Message_History.dat", 5) not in bound  # short line
    assert bound[("a-Info_Message_History.dat", 7)]["type_number"] == "1"  # surplus field ignored
    b = bound[("b-Info_Message_History.dat", 2)]
    assert (b["machine_id"], b["number"], b["typography"], b["fw_rev"]) == ("4", "E-9", "E", "v2")
    assert bound[("c-Cleaning_History.dat", 2)]["milk_clean_temp_left"] == "70;72"


def test_file_outcomes_partition_the_discovered_files(spark, folder):
    listing, lines, ledger = folder
    routed = landing.route_feeds(landing.discover_files(listing))
    classified = landing.classified_lines(lines, routed.select("file_name", "feed"))
    out = {r["file_name"]: r for r in landing.file_outcomes(routed, ledger, classified).collect()}
    assert len(out) == routed.count()
    assert out["e-Unknown_Kind.dat"]["status"] == "unrouted"
    assert out["done-Info_Message_History.dat"]["status"] == "processed"
    assert out["f-Info_Message_History.dat"]["status"] == "malformed"
    assert out["d-Rinse_History.dat"]["status"] == "empty"
    a = out["a-Info_Message_History.dat"]
    assert (a["status"], a["bound_rows"], a["short_rows"]) == ("merged", 2, 1)


def test_profile_lines(spark, folder):
    listing, lines, _ = folder
    p = {r["file_name"]: r for r in landing.profile_lines(landing.discover_files(listing), lines).collect()}
    a = p["a-Info_Message_History.dat"]
    assert (a["lines"], a["blank_lines"], a["header_lines"], a["data_lines"]) == (7, 2, 2, 3)
    assert p["b-Info_Message_History.dat"]["crlf_lines"] == 2


def test_landing_to_bronze_rerun_appends_nothing(spark, folder, tmp_folder):
    listing, lines, ledger = folder
    lake = Lake(spark, tmp_folder)
    first = {r["file_name"]: r for r in
             ingest_new_files(spark, lake, listing, lines, ledger_of(lake, ledger), "2024-07-01", "r1").collect()}
    assert first["a-Info_Message_History.dat"]["rows_appended"] == 2
    assert first["f-Info_Message_History.dat"]["status"] == "malformed"
    info = lake.read("bronze_info")
    assert info.count() == 3 and info.filter(F.col("ingest_date") == dt.date(2024, 7, 1)).count() == 3
    g = lake.read("bronze_product").first()
    assert g["machine_id"] is None and g["timestamp"] is None and g["water_qnty"] is None
    again = ingest_new_files(spark, lake, listing, lines, ledger_of(lake, ledger), "2024-07-02", "r2")
    assert {r["status"] for r in again.collect()} == {"malformed"}
    assert lake.read("bronze_info").count() == 3


def test_parse_positional(spark, folder):
    listing, lines, ledger = folder
    new = landing.new_files(landing.route_feeds(landing.discover_files(listing)), ledger)
    rows = {(r["file_name"], r["line_no"]): r for r in
            landing.parse_positional(landing.scan_lines(landing.classified_lines(lines, new))).collect()}
    b = rows[("b-Info_Message_History.dat", 2)]
    # Positional parsing ignores the file's own header order.
    assert b["machine_id"] is None and b["number"] == "4" and b["typography"] == "2024-01-05"
    assert b["type_number"] == 5.0
    a = rows[("a-Info_Message_History.dat", 5)]
    assert a["machine_id"] == 2 and a["timestamp"] == dt.datetime(2024, 1, 5, 10, 1) and a["type_number"] is None


def test_header_that_names_a_column_twice_is_malformed(spark, folder):
    # Made up for the test: two empty trailing fields in the header.
    name = "r-Info_Message_History.dat"
    listing, lines, ledger = folder
    more = spark.createDataFrame([(name, 1, HEADER + ";;"), (name, 2, "1;2024-01-05 10:00:00;E-1;E;1;;")], lines.schema)
    listed = spark.createDataFrame([(name, 90, dt.datetime(2024, 6, 30))], listing.schema)
    routed = landing.route_feeds(landing.discover_files(listing.unionByName(listed)))
    classified = landing.classified_lines(lines.unionByName(more), landing.new_files(routed, ledger))
    status = {r["file_name"]: r["status"] for r in landing.file_outcomes(routed, ledger, classified).collect()}
    assert status[name] == "malformed" and status["b-Info_Message_History.dat"] == "merged"
    assert landing.bind_by_header(classified).where(F.col("file_name") == name).count() == 0


def test_rerun_after_a_stop_before_the_ledger_appends_nothing(spark, folder, tmp_folder):
    listing, lines, ledger = folder
    lake = Lake(spark, tmp_folder)
    ingest_new_files(spark, lake, listing, lines, ledger, "2024-07-01", "r1").collect()
    before = lake.read("bronze_info").count()
    # The same ledger again, as if the first run had stopped before writing its own.
    ingest_new_files(spark, lake, listing, lines, ledger, "2024-07-02", "r2").collect()
    assert lake.read("bronze_info").count() == before > 0
