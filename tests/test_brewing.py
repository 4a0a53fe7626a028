"""Brewing readings against recent norms and cleanings, on made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from brewfleet.operators import brewing

LOG = ("record_hash string, machine_id int, timestamp timestamp_ntz, prod_type int, ext_time double, "
       "press_final double, water_temp int, boiler_temp int")


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute, second) + dt.timedelta(days=day - 1)


def made_up_drinks(n: int = 600) -> list[tuple]:
    """Two machines over 50 days, with missing values, rare types and some readings far off."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        far = rng.random() < 0.03
        rows.append((f"h{i:04d}", rng.choice([1, 1, 1, 2]), at(rng.randint(1, 50), rng.randint(0, 23)),
                     rng.choice([3, 3, 3, None, 255]), rng.choice([None, 1e6 + rng.gauss(0, 1e-3) + far]),
                     1.5, rng.randint(90, 94) + 40 * far, None))
    return rows


def expected_anomalies(rows: list[tuple], days: int, least: int, limit: float) -> dict:
    found = {}
    for r in rows:
        for place, name in ((4, "ext_time"), (5, "press_final"), (6, "water_temp"), (7, "boiler_temp")):
            norm = [o[place] for o in rows if o[place] is not None and o[1] == r[1] and (o[3] or 255) == (r[3] or 255)
                    and 1 <= (r[2].date() - o[2].date()).days <= days]
            if r[place] is None or len(norm) < least or len(set(norm)) < 2:
                continue
            mean, sd = statistics.fmean(norm), statistics.stdev(norm)
            if abs(r[place] - mean) > limit * sd:
                found[r[0], name] = (mean, sd)
    return found


def test_anomalies_equal_brute_force(spark):
    rows = made_up_drinks()
    log = spark.createDataFrame(rows, LOG)
    got = {(r.record_hash, r.reading): r for r in brewing.brewing_anomalies(log, 20, 10, 3).collect()}
    expected = expected_anomalies(rows, 20, 10, 3)
    assert expected.keys() == got.keys() and {name for _, name in got} == {"ext_time", "water_temp"}
    for key, (mean, sd) in expected.items():
        assert abs(got[key].norm_mean - mean) < 1e-6 and abs(got[key].norm_sd / sd - 1) < 1e-4


def test_later_drinks_change_no_anomaly(spark):
    rows = made_up_drinks()
    early = [r for r in rows if r[2] < at(30)]
    # Without the norms, whose last digits depend on the order in which Spark adds up a day.
    part, whole = ({tuple(r)[:6] for r in brewing.brewing_anomalies(spark.createDataFrame(log, LOG), 20, 10, 3).collect()}
                   for log in (early, rows))
    assert part and part == {r for r in whole if r[2] < at(30)}


def test_quality_since_cleaning(spark):
    cleanings = spark.createDataFrame([(1, at(2, 12)), (1, at(2, 12)), (1, at(5, 8)), (1, at(40)), (3, at(1))],
                                      "machine_id int, timestamp_start timestamp_ntz")
    drinks = spark.createDataFrame(
        [("a", 1, at(2, 11, 59), 3, 1.0, None, 90, None), ("b", 1, at(1), 3, 3.0, None, 92, None),
         ("c", 1, at(2, 12), 3, 5.0, 2.0, None, None), ("d", 1, at(3, 11, 59, 59), 3, 7.0, 4.0, None, None),
         ("e", 1, at(3, 12), 3, None, None, None, None), ("f", 1, at(5, 7), 3, 1.0, 1.0, 1, None),
         ("g", 1, at(5, 9), 3, 9.0, 6.0, 93, None), ("h", 2, at(4), 3, 2.0, 1.0, 80, None)], LOG)
    rows = {tuple(r) for r in brewing.quality_since_cleaning(drinks, cleanings).collect()}
    assert rows == {(1, None, 2, 2.0, None, 91.0), (1, 0, 3, 7.0, 4.0, 93.0), (1, 1, 1, None, None, None),
                    (1, 2, 1, 1.0, 1.0, 1.0), (2, None, 1, 2.0, 1.0, 80.0)}


def test_empty_logs_give_no_rows(spark):
    none = spark.createDataFrame([], LOG)
    cleanings = spark.createDataFrame([], "machine_id int, timestamp_start timestamp_ntz")
    assert brewing.brewing_anomalies(none).isEmpty() and brewing.quality_since_cleaning(none, cleanings).isEmpty()
