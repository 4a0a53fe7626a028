"""The stored flow: import, refresh, reruns, integrity checks and audits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse
from brewfleet.plans.schemas import declared_schemas
from brewfleet.plans.star import ALL_FEEDS, Star
from brewfleet.plans.warehouse import (
    FACT_TABLE,
    LOG_TABLE,
    Lake,
    import_operational_logs,
    refresh_warehouse,
    reload_period,
)
from brewfleet.sources import sinks
from builders import bronze, product, seeds


@pytest.fixture(scope="module")
def built(spark, data_root):
    import tempfile

    data = os.path.join(data_root, "sf0.001")
    s = Star(spark, data)
    lake = Lake(spark, tempfile.mkdtemp(prefix="brewfleet-lake-"))
    silvers = {}
    for f in ALL_FEEDS:
        lake.append(s.silver(f), f"silver_{f}")
        silvers[f] = lake.read(f"silver_{f}")
    imp1 = import_operational_logs(spark, lake, silvers, s.machine_changes)
    ref1 = refresh_warehouse(spark, lake, s.code_seeds)
    return s, lake, silvers, imp1, ref1


def test_import_report(built):
    _, lake, silvers, imp1, _ = built
    rep = {r[0]: r for r in imp1}
    assert set(rep) == {"machine_names", "cleaning_logs", "rinse_logs", "product_logs", "info_logs"}
    for t in ("cleaning_logs", "rinse_logs", "product_logs", "info_logs"):
        assert rep[t][4] is None
        assert rep[t][2] == lake.count(t)


def test_second_import_and_refresh_change_nothing(spark, built):
    s, lake, silvers, _, ref1 = built
    imp2 = {r[0]: r for r in import_operational_logs(spark, lake, silvers, s.machine_changes)}
    assert imp2["machine_names"][2] == 0
    assert imp2["product_logs"][2] == 0 and imp2["cleaning_logs"][2] == 0 and imp2["info_logs"][2] == 0
    ref2 = refresh_warehouse(spark, lake, s.code_seeds)
    assert {r[0]: r[1] for r in ref1} == {r[0]: r[1] for r in ref2}
    assert all(r[2] == "ok" for r in ref2)


def test_facts_have_one_row_per_log_row(built):
    _, lake, _, _, _ = built
    for f in ALL_FEEDS:
        assert lake.count(FACT_TABLE[f]) == lake.count(LOG_TABLE[f])


def test_growing_loads_into_created_tables(spark, data_root, tmp_folder):
    """Tables created empty load as missing ones do, and rinse facts keep the ids of their log rows."""
    # Made-up telemetry: two loads, the second with more rinses, an undated drink and a huge reading.
    lake = Lake(spark, tmp_folder + "/lake")
    sinks.ensure_tables(spark, lake.root, declared_schemas(spark, os.path.join(data_root, "sf0.001")))
    changes = spark.createDataFrame([(7, "Lobby", "2024-01-01")], "machine_id int, machine_name string, changed_at string")
    rinses = [{"machine_id": "7", "timestamp": f"2024-01-05 10:{m:02d}:00"} for m in range(12)]
    drinks = [product(), product(machine="8", ts="bad"), product(ts="2024-01-06 10:00:00", press_final="123456789012")]
    for n_rinses, n_drinks in ((4, 1), (12, 3)):
        silvers = {f: cleanse.silver(FEEDS[f], bronze(spark, f, rows)) for f, rows in (
            ("product", drinks[:n_drinks]), ("rinse", rinses[:n_rinses]), ("cleaning", []), ("info", []))}
        imported = {r[0]: r for r in import_operational_logs(spark, lake, silvers, changes)}
        counts = {r[0]: r for r in refresh_warehouse(spark, lake, seeds(spark))}
        assert all(r[4] is None for r in imported.values()) and all(r[2] == "ok" for r in counts.values())
        log = {r["record_hash"]: r["log_id"] for r in lake.read("rinse_logs").collect()}
        fact = {r["record_hash"]: r["rinse_id"] for r in lake.read("fact_rinse").collect()}
        assert fact == log and len(set(log.values())) == n_rinses
    assert counts["dim_time"][1] == 1440
    assert {(r["machine_id"], r["name"]) for r in lake.read("machine_names").collect()} == {(7, "Lobby"), (8, "Machine 8")}
    assert [r["machine_id"] for r in lake.read("quarantine_product").collect()] == [8]
    assert [(r["column_name"], r["value"]) for r in lake.read("oversized_readings").collect()] == [("press_final", 123456789012.0)]


def test_reload_replaces_the_days_of_a_period_only(spark, tmp_folder):
    # Made-up drinks on four days; afterwards the log is corrected by hand.
    lake = Lake(spark, tmp_folder + "/lake")
    changes = spark.createDataFrame([(7, "Lobby", "2024-01-01")], "machine_id int, machine_name string, changed_at string")
    drinks = [product(ts=f"2024-03-0{day} 10:0{n}:00") for day in (1, 2, 3, 4) for n in range(3)]
    silvers = {f: cleanse.silver(FEEDS[f], bronze(spark, f, drinks if f == "product" else [])) for f in ALL_FEEDS}
    import_operational_logs(spark, lake, silvers, changes)
    refresh_warehouse(spark, lake, seeds(spark))
    before = {r["record_hash"]: r.asDict() for r in lake.read("fact_product").collect()}
    assert len(before) == 12

    log = lake.read("product_logs").where("date_id between 20240302 and 20240304").persist()
    fixed = log.where("date_id = 20240302 or date_id = 20240304").withColumn(
        "prod_type", F.when(F.minute("timestamp") == 0, 777).otherwise(F.col("prod_type")))
    lake.replace_days(fixed.select(lake.read("product_logs").columns), "product_logs", [20240302, 20240303, 20240304])
    assert lake.count("product_logs") == 9

    for _ in range(2):  # a reload changes nothing the second time
        found = reload_period(lake, seeds(spark), "2024-03-02", "2024-03-03")
        assert sorted(map(tuple, found.collect())) == [("fact_product", 20240302, 3)]
        after = {r["record_hash"]: r.asDict() for r in lake.read("fact_product").collect()}
        changed = {h for h in after if after[h] != before[h]}
        assert {before[h]["date_id"] for h in set(before) - set(after)} == {20240303}
        assert [(after[h]["date_id"], after[h]["time_id"], after[h]["product_type_id"]) for h in changed] == [(20240302, 600, 777)]
    assert lake.read_latest("dim_code").where("list_name = 'product_type' and code = 777").count() == 1

    plan = lake.read_days("fact_product", [20240302])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_id" in plan and "20240302" in plan
