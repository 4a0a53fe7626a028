"""Reports and hourly features on small made-up tables, with expected values written by hand."""

from __future__ import annotations

import datetime as dt

from brewfleet.operators import features, forecast, reports

DAY = 20240105


def at(hour: int, minute: int = 0, second: int = 0, day: int = 5) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_drinks_by_day_and_by_popularity(spark):
    facts = spark.createDataFrame([(DAY, 3), (DAY, 3), (DAY, 1), (DAY + 1, 1), (DAY + 1, 9)], "date_id int, product_type_id int")
    assert rows(reports.daily_product_counts(facts)) == {(DAY, 3, 2), (DAY, 1, 1), (DAY + 1, 1, 1), (DAY + 1, 9, 1)}
    members = spark.createDataFrame([("product_type", 3, "Latte"), ("product_type", 1, "Mocha"), ("bean_hopper", 3, "Left")],
                                    "list_name string, code int, label string")
    assert rows(reports.product_popularity(facts, members, 2)) == {(1, 1, "Mocha", 2, 0.4), (2, 3, "Latte", 2, 0.4)}


def test_current_products_and_labels(spark):
    facts = spark.createDataFrame(
        [(1, "a", 7, 20231231, 0, 3, 1, 0, 0), (2, "b", 7, 20240101, 60, 3, 1, 0, 0), (3, "c", 8, 20240102, 61, 99, None, 0, 0)],
        "production_id long, record_hash string, machine_id int, date_id int, time_id int, product_type_id int, "
        "bean_hopper_id int, outlet_side_id int, stopped_id int")
    assert rows(reports.current_products(facts)) == {(2, "b", 7, 20240101, 60, 3, 0), (3, "c", 8, 20240102, 61, 99, 0)}
    dates = spark.createDataFrame([(20240101, dt.date(2024, 1, 1), False)], "date_id int, full_date date, is_weekend boolean")
    times = spark.createDataFrame([(60, "Night")], "time_id int, shift string")
    machines = spark.createDataFrame([(7, "Lobby")], "machine_id int, machine_name string")
    members = spark.createDataFrame(
        [("product_type", 3, "Latte"), ("bean_hopper", 1, "Left"), ("outlet_side", 0, "Front"), ("stopped", 0, "Finished")],
        "list_name string, code int, label string")
    assert rows(reports.labelled_facts(facts, machines, dates, times, members)) == {
        (1, "a", "Lobby", None, None, None, "Latte", "Left", "Front", "Finished"),
        (2, "b", "Lobby", dt.date(2024, 1, 1), False, "Night", "Latte", "Left", "Front", "Finished"),
        (3, "c", None, None, None, None, None, None, "Front", "Finished")}


def test_machine_performance(spark):
    cleanings, rinses, drinks = (spark.createDataFrame([(m,) for m in ids], "machine_id int") for ids in ([1, 1], [1, 2], [3]))
    assert rows(reports.machine_performance(cleanings, rinses, drinks)) == {(1, 2, 1, 0), (2, 0, 1, 0), (3, 0, 0, 1)}


def test_cleaning_effectiveness(spark):
    cycles = spark.createDataFrame(
        [(1, 10, False, False, 0, 0, 0, 0), (1, None, True, False, 3, 0, 0, 8), (1, 20, False, False, 0, 6, 1, 1),
         (1, 30, False, False, 1, 1, 1, 1)],
        "machine_id int, cleaning_duration_minutes int, milk_pump_error_left boolean, milk_pump_error_right boolean, "
        "tabs_status_left_id int, tabs_status_right_id int, detergent_status_left_id int, detergent_status_right_id int")
    assert rows(reports.cleaning_effectiveness(cycles)) == {(1, 4, 20.0, 0.75, 0.5, 0.75)}


def test_operational_efficiency(spark):
    facts = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 3), (2, 0)], "machine_id int, stopped_id int")
    log = spark.createDataFrame([(1, 10.0), (1, None), (1, 20.0), (2, None)], "machine_id int, ext_time double")
    assert rows(reports.operational_efficiency(facts, log)) == {(1, 4, 0.25, 0.25, 0.5, 15.0), (2, 1, 1.0, 0.0, 0.0, None)}


def test_maintenance_patterns(spark):
    log = spark.createDataFrame([(1, at(0, day=1)), (1, at(0, day=4)), (1, at(0, day=2)), (2, at(0))],
                                "machine_id int, timestamp_start timestamp_ntz")
    assert rows(reports.maintenance_patterns(log, "2024-01-06 00:00:00")) == {
        (1, 3, at(0, day=4), 36.0, at(12), True, 1), (2, 1, at(0), None, None, False, 2)}


def test_quality_metrics_and_quantiles(spark):
    log = spark.createDataFrame(
        [(1, None, 90, 100, 1.0, 1.0), (1, 255, 93, None, None, 2.0), (1, 255, 96, None, None, 3.0), (2, 3, None, None, None, None)],
        "machine_id int, prod_type int, water_temp int, boiler_temp int, press_final double, ext_time double")
    assert rows(reports.quality_metrics(log)) == {
        (1, 255, 3, 3, 90.0, 96.0, 93.0, 3.0, 1, 100.0, 100.0, 100.0, None, 1, 1.0, 1.0, 1.0, None),
        (2, 3, 1, *[0, None, None, None, None] * 3)}
    assert rows(reports.approx_quality_quantiles(log)) == {(1, 3, 2.0, 3.0, 3, 93.0, 96.0)}


def test_fleet_daily_summary_and_active_machines(spark):
    drinks = spark.createDataFrame([(1, DAY, 0), (1, DAY, 2)], "machine_id int, date_id int, stopped_id int")
    cleanings, rinses = (spark.createDataFrame([(m, DAY)], "machine_id int, date_id int") for m in (1, 2))
    infos = spark.createDataFrame([(1, DAY, "e "), (1, DAY, "W"), (1, DAY, None)], "machine_id int, date_id int, typography string")
    assert rows(reports.fleet_daily_summary(drinks, cleanings, rinses, infos)) == {
        (1, DAY, 2, 1, 1, 0, 3, 1), (2, DAY, 0, 0, 0, 1, 0, 0)}
    silver = spark.createDataFrame([(1, at(1)), (1, at(2)), (2, at(3)), (3, None)], "machine_id int, timestamp timestamp_ntz")
    assert rows(reports.approx_active_machines({"product": silver})) == {("product", dt.date(2024, 1, 5), 2, 3)}


def test_load_history(spark):
    runs = spark.createDataFrame(
        [(1, 1, 0, 1, 20240630, 93005, 10203, "ok"), (2, 1, 1, 0, 20240624, 0, 59, None), (3, 1, 0, 1, 20240623, 0, 1, "old"),
         (4, 2, 0, 1, 20240630, 0, 1, "other job")],
        "run_id int, job_id int, step_id int, run_status int, run_date int, run_time int, run_duration int, message string")
    jobs = spark.createDataFrame([(1, "Fleet load"), (2, "Backup")], "job_id int, name string")
    assert [tuple(r) for r in reports.load_history(runs, jobs).collect()] == [
        (1, "Fleet load", 0, "Succeeded", "2024-06-30 09:30:05", 3723, "ok"),
        (2, "Fleet load", 1, "Failed", "2024-06-24 00:00:00", 59, None)]


def test_buckets(spark):
    log = spark.createDataFrame([(1, at(10, 4, 59), 100, 20.0), (1, at(10), None, None), (1, at(10, 5), 7, 3.0)],
                                "machine_id int, timestamp timestamp_ntz, water_qnty int, ext_time double")
    assert rows(features.buckets_5min(log)) == {(1, at(10), 2, 100, 20.0), (1, at(10, 5), 1, 7, 3.0)}
    cleanings = spark.createDataFrame([(1, at(10, 50), at(11, 10))],
                                      "machine_id int, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz")
    rinses = spark.createDataFrame([(1, at(10)), (2, at(12, 59))], "machine_id int, timestamp timestamp_ntz")
    infos = spark.createDataFrame([(2, at(12)), (3, at(0))], "machine_id int, timestamp timestamp_ntz")
    assert rows(features.buckets_hourly(cleanings, rinses)) == {(1, at(10), 1, 1, 20), (2, at(12), 0, 1, 0)}
    assert rows(features.align_feeds(log, rinses, cleanings, infos)) == {
        (1, at(10), 3, 1, 1, 0, 11.5), (2, at(12), 0, 1, 0, 1, None), (3, at(0), 0, 0, 0, 1, None)}


def test_errors_by_machine(spark):
    predicted = spark.createDataFrame([(1, 2, 5.0), (1, 1, 5.0), (2, 0, 0.0)], "machine_id int, actual long, predicted double")
    assert rows(forecast.errors_by_machine({"linear": predicted})) == {(1, "linear", 2, 12.5 ** 0.5, 3.5), (2, "linear", 1, 0.0, 0.0)}
