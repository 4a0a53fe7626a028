"""Bronze to silver on hand-made rows, including dirty and repeated ones."""

# All telemetry rows here are made up for the tests, some deliberately corrupted.

from __future__ import annotations

import datetime as dt

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse
from builders import bronze, product


def test_product_silver_types_and_dedup(spark):
    rows = [
        product(),
        product(),  # exact copy within the file
        dict(product(), source_file="f0.dat"),  # replayed from an earlier-named file
        product(machine="TRUE", prod_type="", ext_time="2.675", water="1e2"),
        product(machine="'7'"),  # the product feed keeps single quotes: dropped
        product(machine="32768"),
        product(machine=" 12.0 ", ts="bad", double_prod="False"),
    ]
    df = cleanse.silver(FEEDS["product"], bronze(spark, "product", rows))
    got = {r["record_hash"]: r for r in cleanse.silver_output(FEEDS["product"], df).collect()}
    assert len(got) == 3
    by_machine = {r["machine_id"]: r for r in got.values()}
    assert by_machine[7]["source_file"] == "f0.dat"
    assert by_machine[7]["timestamp"] == dt.datetime(2024, 1, 5, 10, 0, 5)
    assert by_machine[1]["prod_type"] is None and by_machine[1]["ext_time"] == 2.68
    assert by_machine[1]["water_qnty"] == 100
    assert by_machine[12]["timestamp"] is None and by_machine[12]["double_prod"] == 0


def test_rerun_skips_accepted_records(spark):
    b = bronze(spark, "product", [product(), product(ts="2024-01-05 10:00:40")])
    first = cleanse.silver(FEEDS["product"], b)
    again = cleanse.silver(FEEDS["product"], b, accepted=first)
    assert again.count() == 0


def test_rinse_rules(spark):
    rows = [{"machine_id": " 5 ", "timestamp": "2024-01-05 10:00:00", "rinse_type": "256",
             "flow_rate_left": "65535.7", "flow_rate_right": "65536", "status_left": "6.9",
             "status_right": "7", "pump_pressure": "'1000'", "nozzle_status_left": "255"},
            {"machine_id": "'5'", "timestamp": "2024-01-05 10:00:00"}]
    out = cleanse.silver(FEEDS["rinse"], bronze(spark, "rinse", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["rinse_type"] is None and r["flow_rate_left"] is None and r["flow_rate_right"] == 65536
    assert r["status_left"] == 6 and r["status_right"] is None and r["pump_pressure"] == 1000
    assert r["nozzle_status_left"] == 255


def test_cleaning_pairs_and_ranges(spark):
    rows = [{"machine_id": "'3'", "timestamp_start": "2024-01-05 10:00:59",
             "timestamp_end": "01/05/2024 10:01:00", "powder_clean_status": "4.9",
             "tabs_status_left": "-0.5", "tabs_status_right": "8", "milk_temp_left_1": "40000",
             "milk_clean_temp_left": '"70;72.9"', "milk_clean_temp_right": "70;",
             "milk_clean_rpm_left": "1;2;3", "milk_seq_cycle_left": "70;x"}]
    r = cleanse.silver(FEEDS["cleaning"], bronze(spark, "cleaning", rows)).first()
    assert r["machine_id"] == 3 and r["powder_clean_status"] == 4
    assert r["tabs_status_left"] == 0 and r["tabs_status_right"] is None
    assert r["milk_temp_left_1"] is None
    assert (r["milk_clean_temp_left_1"], r["milk_clean_temp_left_2"]) == (70, 72)
    assert (r["milk_clean_temp_right_1"], r["milk_clean_temp_right_2"]) == (None, None)
    assert r["milk_clean_rpm_left_1"] is None and r["milk_seq_cycle_left_2"] is None


def test_info_rules(spark):
    rows = [{"machine_id": "-1", "timestamp": "2024-01-05 10:00:00", "number": " e-042 ",
             "typography": "'W'\r", "type_number": "3.0"},
            {"machine_id": "-32769", "timestamp": "2024-01-05 10:00:00"},
            {"machine_id": "2", "type_number": "+7", "number": None, "typography": ""}]
    out = {r["machine_id"]: r for r in cleanse.silver(FEEDS["info"], bronze(spark, "info", rows)).collect()}
    assert set(out) == {-1, 2}
    assert out[-1]["number"] == "e-042" and out[-1]["typography"] == "W" and out[-1]["type_number"] is None
    assert out[2]["type_number"] == 7 and out[2]["number"] is None and out[2]["typography"] == ""


def test_warnings_and_rejections_partition_the_input(spark):
    rows = [product(ext_time="abc", water="1e12", ts="2024-13-01 00:00:00"),
            product(machine="abc"), product(water="", ext_time=None)]
    b = bronze(spark, "product", rows)
    spec = FEEDS["product"]
    warn = {(r["column_name"], r["reason"]) for r in cleanse.value_warnings(spec, b).collect()}
    assert warn == {("ext_time", "bad_number"), ("water_qnty", "out_of_range"),
                    ("timestamp", "bad_datetime")}
    kept = cleanse.typed_rows(spec, b).count()
    rejected = cleanse.rejected_bronze(spec, b).count()
    assert kept + rejected == b.count()


def test_rinse_sentinel_gives_no_warning(spark):
    rows = [{"machine_id": "1", "timestamp": "2024-01-05 10:00:00", "flow_rate_left": "65535",
             "status_left": "9"}]
    w = cleanse.value_warnings(FEEDS["rinse"], bronze(spark, "rinse", rows)).collect()
    assert [(r["column_name"], r["reason"]) for r in w] == [("status_left", "out_of_range")]


def test_profile_counts(spark):
    rows = [product(), product(), product(machine="x"), product(ts="")]
    p = cleanse.parsing_profile(FEEDS["product"], bronze(spark, "product", rows)).first()
    assert (p["total_rows"], p["with_machine"], p["without_machine"], p["without_timestamp"],
            p["distinct_records"]) == (4, 3, 1, 1, 2)


def test_unseen_records_need_no_join(spark):
    from brewfleet.operators import quality

    early, late = dt.date(2024, 6, 1), dt.date(2024, 6, 20)
    rows = bronze(spark, "product", [
        product(ts="2024-06-01 10:00:00", source_file="a", ingest_date=early),
        product(ts="2024-06-01 10:00:00", source_file="b", ingest_date=late),
        product(ts="2024-06-19 10:00:00", source_file="d", ingest_date=late),
        product(ts="2024-06-19 10:00:00", source_file="c", ingest_date=late)])
    found = quality.unseen_records(FEEDS["product"], rows)
    assert [(r["first_source"], r["copies"]) for r in found.collect()] == [("c", 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_columns_left_out_do_not_change_the_others(spark):
    b = bronze(spark, "product", [product(), dict(product(), source_file="f0.dat"), product(ext_time="21.5"),
                                  product(ts="1/5/2024 10:00:05", ext_time=" 22 ")])
    whole = cleanse.silver(FEEDS["product"], b)
    part = cleanse.silver(FEEDS["product"], b, columns=["timestamp", "ext_time"])
    needed = ["machine_id", "timestamp", "ext_time", "source_file", "record_hash"]
    assert sorted(part.select(needed).collect()) == sorted(whole.select(needed).collect())
    assert part.columns == whole.columns and part.where("water_qnty is not null").isEmpty()
