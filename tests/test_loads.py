"""Operational loads: keys, batches, ids and the rinse reload."""

# All telemetry rows here are made up for the tests, some deliberately corrupted.

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.operators import cleanse, loads
from builders import bronze, product


def _silver(spark, rows):
    return cleanse.silver(FEEDS["product"], bronze(spark, "product", rows))


def test_null_key_parts_load_once(spark):
    s = _silver(spark, [product(prod_type=""), product(prod_type="", ext_time="21")])
    first = loads.load_keyed_log("product", s)
    assert first.count() == 1
    again = loads.load_keyed_log("product", s, existing=first)
    assert again.count() == 0


def test_least_hash_supplies_other_columns(spark):
    s = _silver(spark, [product(ext_time="1"), product(ext_time="2"), product(ext_time="3")])
    least = s.orderBy("record_hash").first()
    row = loads.load_keyed_log("product", s).first()
    assert row["record_hash"] == least["record_hash"] and row["ext_time"] == least["ext_time"]


def test_distinct_events_in_one_minute_are_kept(spark):
    s = _silver(spark, [product(ts="2024-01-05 10:00:05"), product(ts="2024-01-05 10:00:40")])
    assert loads.load_keyed_log("product", s).count() == 2


def test_batches_give_the_same_keys_and_rising_ids(spark):
    rows = [product(ts=f"2024-01-05 10:{m:02d}:00", water=str(w)) for m in range(20) for w in (100, 200)]
    s = _silver(spark, rows)
    b1 = s.filter(F.col("water_qnty") == 100)
    log1 = loads.load_keyed_log("product", b1)
    log2 = loads.load_keyed_log("product", s, existing=log1)
    both = log1.unionByName(log2)
    full = loads.load_keyed_log("product", s)
    keys = ["machine_id", "timestamp", "prod_type", "water_qnty"]
    assert sorted(both.select(*keys).collect()) == sorted(full.select(*keys).collect())
    ids1 = [r[0] for r in log1.select("log_id").collect()]
    ids2 = [r[0] for r in log2.select("log_id").collect()]
    assert len(set(ids1 + ids2)) == 40 and min(ids1) >= 1 and min(ids2) > max(ids1)


def test_quarantine_rows_without_timestamp(spark):
    s = _silver(spark, [product(ts="bad"), product()])
    assert loads.quarantined("product", s).count() == 1
    assert loads.load_keyed_log("product", s).count() == 1


def test_assign_ids_dense_and_deterministic(spark):
    df = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("k"))
    a = loads.assign_ids(df, "k", 10, buckets=16)
    ids = sorted(r[0] for r in a.select("log_id").collect())
    assert ids == list(range(11, 1011))
    b = loads.assign_ids(df.repartition(7), "k", 10, buckets=16)
    assert sorted(a.collect()) == sorted(b.collect())


def test_rinse_reload_law(spark):
    rows = [{"machine_id": "1", "timestamp": f"2024-01-05 10:{m:02d}:00"} for m in range(10)]
    rows.append({"machine_id": "1", "timestamp": "bad"})
    s = cleanse.silver(FEEDS["rinse"], bronze(spark, "rinse", rows))
    one, two = loads.reload_rinse_log(s), loads.reload_rinse_log(s)
    assert one.count() == 10
    assert sorted(one.drop("log_id").collect()) == sorted(two.drop("log_id").collect())


def test_register_machines_law(spark):
    s = _silver(spark, [product(machine="5"), product(machine="6")])
    known = spark.createDataFrame([(5,)], "machine_id int")
    new = loads.register_machines([s], known)
    assert [(r["machine_id"], r["name"]) for r in new.collect()] == [(6, "Machine 6")]
    assert loads.register_machines([s], known.unionByName(new.select("machine_id"))).count() == 0


def test_refused_records_carry_their_raw_text(spark):
    rows = bronze(spark, "product", [product(ts="bad"), product(ts="bad"), product()])
    got = loads.refused_records("product", cleanse.silver(FEEDS["product"], rows), rows).collect()
    assert len(got) == 1 and got[0]["missing"] == "timestamp" and got[0]["raw"].startswith("7;bad;")
    assert got[0]["record_hash"] == hashlib.md5(got[0]["raw"].encode()).hexdigest()


def test_successive_loads_number_stored_rows(spark, tmp_folder):
    from brewfleet import queries

    rows = [product(ts=f"2024-06-{d:02d} 10:00:00", ingest_date=dt.date(2024, 6, d)) for d in range(10, 21)]
    bronze(spark, "product", rows).write.parquet(f"{tmp_folder}/bronze_product.parquet")
    numbered = queries.assign_ids(spark, tmp_folder)
    assert not any("bronze" in f for f in numbered.inputFiles())
    assert sorted((r["batch"], r["log_id"]) for r in numbered.collect()) == [
        *[(1, i) for i in range(1, 7)], *[(2, i) for i in range(7, 12)]]
