"""Facts: calendar keys, code resolution, flags, measures and durations."""

# All telemetry rows here are made up for the tests, some deliberately corrupted.

from __future__ import annotations

from decimal import Decimal

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse, dimensions, facts, loads
from builders import bronze, product, seeds


def _members(spark, silvers):
    sd = seeds(spark)
    return dimensions.upsert_lookups(sd, dimensions.seeds_as_members(sd).unionByName(
        dimensions.infer_members(silvers, sd)))


def test_product_fact_keys_codes_and_measures(spark):
    s = cleanse.silver(FEEDS["product"], bronze(spark, "product", [
        product(ts="2024-01-05 03:04:05", prod_type="", double_prod="TRUE", water="12", ext_time="1.005"),
        product(ts="2024-01-05 03:04:40", prod_type="22", double_prod="2", outlet_side="", stopped="9"),
    ]))
    log = loads.load_keyed_log("product", s)
    f = {r["time_id"]: r for r in facts.fact_product(log, _members(spark, {"product": s})).collect()}
    assert set(f) == {184}
    rows = sorted(facts.fact_product(log, _members(spark, {"product": s})).collect(),
                  key=lambda r: r["product_type_id"])
    assert [r["date_id"] for r in rows] == [20240105, 20240105]
    assert [r["product_type_id"] for r in rows] == [22, 255]
    assert rows[1]["double_prod"] is True and rows[0]["double_prod"] is False
    assert rows[0]["outlet_side_id"] == 0 and rows[0]["stopped_id"] == 9
    assert rows[1]["water_qnty"] == Decimal("12.00") and rows[1]["ext_time"] == Decimal("1.00")
    assert rows[1]["milk_time"] == Decimal("0.00")
    # Without inferred members an unseeded type falls back to 0.
    bare = dimensions.seeds_as_members(seeds(spark))
    fb = {r["production_id"]: r["product_type_id"] for r in facts.fact_product(log, bare).collect()}
    assert sorted(fb.values()) == [0, 255]
    # Loading twice adds nothing.
    first = facts.fact_product(log, bare)
    assert facts.fact_product(log, bare, existing=first).count() == 0


def test_rinse_fact_sentinel_becomes_zero(spark):
    s = cleanse.silver(FEEDS["rinse"], bronze(spark, "rinse", [
        {"machine_id": "1", "timestamp": "2024-01-05 10:00:00", "flow_rate_left": "65535",
         "flow_rate_right": "12", "rinse_type": "9", "status_left": None}]))
    log = loads.reload_rinse_log(s)
    r = facts.fact_rinse(log, _members(spark, {"rinse": s})).first()
    assert r["flow_rate_left"] == Decimal("0.00") and r["flow_rate_right"] == Decimal("12.00")
    assert r["rinse_type_id"] == 9 and r["status_left_id"] == 0


def test_cleaning_duration_and_flags(spark):
    def row(start, end, **kw):
        return dict({"machine_id": "1", "timestamp_start": start, "timestamp_end": end}, **kw)
    s = cleanse.silver(FEEDS["cleaning"], bronze(spark, "cleaning", [
        row("2024-01-05 10:00:59", "2024-01-05 10:01:00", milk_pump_error_left="1"),
        row("2024-01-05 11:00:00", "2024-01-05 11:00:59", tabs_status_left=""),
        row("2024-01-05 23:55:00", "2024-01-06 00:05:00"),
        row("2024-01-05 09:00:00", "2024-01-05 08:58:00"),
    ]))
    log = loads.load_keyed_log("cleaning", s)
    out = {r["time_start_id"]: r for r in facts.fact_cleaning(log, _members(spark, {"cleaning": s})).collect()}
    assert out[600]["cleaning_duration_minutes"] == 1 and out[600]["milk_pump_error_left"] is True
    assert out[660]["cleaning_duration_minutes"] == 0 and out[660]["tabs_status_left_id"] == 2
    assert out[1435]["cleaning_duration_minutes"] == 10 and out[1435]["date_id"] == 20240105
    assert out[540]["cleaning_duration_minutes"] == -2 and out[540]["milk_pump_error_right"] is False


def test_info_message_numbers(spark):
    s = cleanse.silver(FEEDS["info"], bronze(spark, "info", [
        {"machine_id": "1", "timestamp": f"2024-01-05 10:0{i}:00", "number": n, "type_number": "3"}
        for i, n in enumerate(["E-042", "E-x", "E", "E-1.5", None, "W-+7"])]))
    log = loads.load_keyed_log("info", s)
    got = {r["time_id"]: (r["number"], r["type_number"]) for r in facts.fact_info(log).collect()}
    assert got == {600: (42, "3"), 601: (0, "3"), 602: (0, "3"), 603: (0, "3"), 604: (0, "3"),
                   605: (7, "3")}


def test_numbered_facts_come_from_a_stored_log(spark, tmp_folder):
    from brewfleet.plans.star import Star
    from builders import bronze, product

    rows = [product(ts=f"2024-03-01 10:00:{i:02d}") for i in range(20)]
    bronze(spark, "product", rows).write.parquet(f"{tmp_folder}/bronze_product.parquet")
    star = Star(spark, tmp_folder)
    stored = star.stored_log("product")
    assert not any("bronze" in f for f in stored.inputFiles())
    assert sorted(stored.collect()) == sorted(star.log("product").collect())


def test_large_readings_are_looked_for_by_file_statistics(spark, tmp_folder):
    values = [99999999.99, 100000000.0, -100000000.5, 1.005, 2.675, -0.125, None]
    spark.createDataFrame([(f"h{i}", v, 5) for i, v in enumerate(values)],
                          "record_hash string, press_final double, water_temp int").write.parquet(f"{tmp_folder}/log")
    log = spark.read.parquet(f"{tmp_folder}/log").selectExpr("*", *[
        f"cast(null as double) {c}" for c in facts.PRODUCT_MEASURES if c not in ("press_final", "water_temp")])
    large = facts.oversized_readings("product", log)
    assert sorted((r["record_hash"], r["value"]) for r in large.collect()) == [("h1", 1e8), ("h2", -100000000.5)]
    assert "GreaterThan(press_final" in large._jdf.queryExecution().executedPlan().toString()
    stored = log.select("record_hash", facts.measure("press_final"), facts.measure("water_temp")).orderBy("record_hash").collect()
    assert [str(r["press_final"]) for r in stored] == ["99999999.99", "0.00", "0.00", "1.01", "2.68", "-0.13", "0.00"]
    assert {str(r["water_temp"]) for r in stored} == {"5.00"}
