"""Service and supply reports on small logs with expected values written by hand."""

from __future__ import annotations

import datetime as dt

from brewfleet.operators import reports


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def test_error_message_trends(spark):
    facts = spark.createDataFrame(
        [(1, 20231231, 42, "E"), (1, 20240101, 42, " e "), (1, 20240107, 42, "E"), (1, 20240108, 42, "W"), (1, 20240103, 0, "E")],
        "machine_id int, date_id int, number int, typography string")
    rows = {tuple(r) for r in reports.error_message_trends(facts).collect()}
    assert rows == {(1, dt.date(2023, 12, 25), 42, 1, 0), (1, dt.date(2024, 1, 1), 42, 2, 1), (1, dt.date(2024, 1, 1), 0, 1, 0)}


def test_cleaning_overdue_alerts(spark):
    cleanings = spark.createDataFrame([(1, at(1)), (1, at(2)), (2, at(9, 12)), (4, at(1)), (1, at(20))],
                                      "machine_id int, timestamp_start timestamp_ntz")
    drinks = spark.createDataFrame([(1, at(1, 5)), (1, at(2)), (1, at(3)), (1, at(11)), (2, at(9, 13)), (3, at(5))],
                                   "machine_id int, timestamp timestamp_ntz")
    rows = {tuple(r) for r in reports.cleaning_overdue_alerts(cleanings, drinks, "2024-01-10 00:00:00").collect()}
    assert rows == {(1, at(2), 192.0, 1), (3, None, None, 1), (4, at(1), 216.0, 0)}


def test_drinks_by_location(spark):
    history = spark.createDataFrame([(1, at(1), at(10), "Hall"), (1, at(10), None, "Lab"), (2, at(1), None, None)],
                                    "machine_id int, effective_from timestamp_ntz, effective_to timestamp_ntz, location string")
    drinks = spark.createDataFrame([(1, at(9), 100), (1, at(10), 50), (1, at(10, month=2), None), (2, at(3), 7), (9, at(3), 1)],
                                   "machine_id int, timestamp timestamp_ntz, water_qnty int")
    rows = {tuple(r) for r in reports.drinks_by_location(drinks, history).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows == {("Hall", jan, 1, 1, 100), ("Lab", jan, 1, 1, 50), ("Lab", feb, 1, 1, 0), ("Unknown", jan, 2, 2, 8)}


def test_telemetry_gaps(spark):
    events = spark.createDataFrame([(1, at(1)), (1, at(1, 23)), (1, at(2, 23)), (1, at(4)), (1, at(30)), (2, at(9, 12))],
                                   "machine_id int, timestamp timestamp_ntz")
    rows = {tuple(r) for r in reports.telemetry_gaps(events, "2024-01-10 00:00:00").collect()}
    assert rows == {(1, at(2, 23), at(4), 25.0), (1, at(4), None, 144.0)}
