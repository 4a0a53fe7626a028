"""Dimensions: calendar, minutes, code lists, machines and history."""

# All telemetry rows here are made up for the tests, some deliberately corrupted.

from __future__ import annotations

import datetime as dt

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse, dimensions
from builders import bronze, product, seeds


def test_dim_time_shifts_and_am_pm(spark):
    t = {r["time_id"]: r for r in dimensions.dim_time(spark).collect()}
    assert len(t) == 1440
    assert t[359]["shift"] == "Night" and t[360]["shift"] == "Morning"
    assert t[840]["shift"] == "Evening" and t[1320]["shift"] == "Night"
    assert t[720]["am_pm"] == "PM" and t[719]["am_pm"] == "AM" and t[184]["full_time"] == "03:04:00"


def test_dim_date_extends_to_event_dates(spark):
    dates = spark.createDataFrame([(dt.date(2026, 2, 3),), (dt.date(2024, 1, 1),)], "d date")
    d = {r["date_id"]: r for r in dimensions.dim_date(dates, spark).collect()}
    assert min(d) == 20220101 and max(d) == 20260203
    assert len(d) == (dt.date(2026, 2, 3) - dt.date(2022, 1, 1)).days + 1
    assert d[20240704]["is_holiday"] and d[20241225]["is_holiday"] and not d[20240705]["is_holiday"]
    assert d[20240106]["is_weekend"] and d[20240107]["is_weekend"] and not d[20240108]["is_weekend"]
    assert d[20240815]["quarter"] == 3


def test_date_hierarchy_iso_weeks(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "full_date date")
    h = {r["full_date"]: r for r in dimensions.date_hierarchy(dimensions.calendar_columns(days)).collect()}
    assert h[dt.date(2021, 1, 3)]["week_of_year"] == 53
    assert h[dt.date(2024, 12, 30)]["week_of_year"] == 1
    assert h[dt.date(2024, 12, 30)]["month_name"] == "December"
    assert h[dt.date(2024, 12, 30)]["quarter_name"] == "Q4" and h[dt.date(2024, 12, 30)]["year_month"] == "2024-12"


def test_infer_upsert_unknown_laws(spark):
    s = cleanse.silver(FEEDS["product"], bronze(spark, "product", [
        product(prod_type="22"), product(prod_type="", ts="2024-01-05 11:00:00"),
        product(outlet_side="", ts="2024-01-05 12:00:00")]))
    sd = seeds(spark)
    inferred = dimensions.infer_members({"product": s}, sd)
    got = {(r["list_name"], r["code"]): (r["label"], r["description"]) for r in inferred.collect()}
    assert got == {("product_type", 22): ("Auto-added Type 22", "Automatically added product type 22")}
    existing = dimensions.seeds_as_members(sd).unionByName(inferred)
    merged = dimensions.upsert_lookups(sd, existing)
    again = dimensions.upsert_lookups(sd, merged)
    assert sorted(merged.collect()) == sorted(again.collect())
    assert merged.join(sd, ["list_name", "code", "label"]).count() == sd.count()
    # A generated label is replaced by a seed label once the seed exists.
    relabel = spark.createDataFrame([("product_type", 22, "Lungo", "drink 22")],
                                    "list_name string, code int, label string, description string")
    merged2 = {(r["list_name"], r["code"]): r["label"] for r in
               dimensions.upsert_lookups(sd.unionByName(relabel), merged).collect()}
    assert merged2[("product_type", 22)] == "Lungo"
    withzero = dimensions.unknown_member(merged.filter("list_name != 'stopped' or code != 0"), spark)
    zeros = {r["list_name"]: r for r in withzero.filter("code = 0").collect()}
    assert len(zeros) == 10 and zeros["stopped"]["label"] == "Unknown"
    assert zeros["stopped"]["description"] == "Default value for unknown stopped"
    assert zeros["rinse_status"]["label"] == "RS0"
    assert dimensions.unknown_member(withzero, spark).count() == withzero.count()


def test_dim_machine_is_insert_only(spark):
    names = spark.createDataFrame([(1, "A"), (2, "B")], "machine_id int, name string")
    dim = dimensions.dim_machine(names)
    renamed = spark.createDataFrame([(1, "A2"), (3, "C")], "machine_id int, name string")
    out = {r["machine_id"]: r["machine_name"] for r in dimensions.dim_machine(renamed, dim).collect()}
    assert out == {1: "A", 2: "B", 3: "C"}


def test_machine_history_versions(spark):
    ts = dt.datetime
    rows = [
        (1, ts(2024, 1, 1), " Bar ", None, None, None, "L1", None),
        (1, ts(2024, 1, 1), " Bar ", None, None, None, "L1", None),  # exact repeat
        (1, ts(2024, 2, 1), "Bar", None, None, None, "L1", None),  # nothing changes
        (1, ts(2024, 3, 1), "Bar", None, None, None, "L2", None),
        (1, ts(2024, 4, 1), "Bar", None, None, None, "L1", None),
        (2, ts(2024, 1, 5), None, None, None, None, None, None),
    ]
    ch = spark.createDataFrame(rows, "machine_id int, changed_at timestamp_ntz, machine_name string, "
                                     "machine_type string, manufacturer string, model string, "
                                     "location string, installation_date date")
    h = sorted(dimensions.machine_history(ch).collect(), key=lambda r: (r["machine_id"], r["effective_from"]))
    assert [(r["machine_id"], r["effective_from"], r["effective_to"], r["is_current"], r["location"])
            for r in h] == [
        (1, ts(2024, 1, 1), ts(2024, 3, 1), False, "L1"),
        (1, ts(2024, 3, 1), ts(2024, 4, 1), False, "L2"),
        (1, ts(2024, 4, 1), None, True, "L1"),
        (2, ts(2024, 1, 5), None, True, None),
    ]
    assert h[0]["machine_name"] == "Bar"


def test_status_junk_dim(spark):
    f = spark.createDataFrame([(True, False), (True, False), (False, False), (True, True)],
                              "milk_pump_error_left boolean, milk_pump_error_right boolean")
    got = {r["status_id"]: (r["label"], r["cycles"]) for r in dimensions.status_junk_dim(f).collect()}
    assert got == {2: ("left error, right ok", 2), 0: ("left ok, right ok", 1), 3: ("left error, right error", 1)}
