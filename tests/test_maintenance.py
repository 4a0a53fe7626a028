"""Forecasts of rare events on a made-up fleet with known rates."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from brewfleet.operators import maintenance

AS_OF = dt.datetime(2024, 6, 24)


def made_up_fleet() -> list[tuple]:
    """Nine weeks of events: machine 1 is cleaned often, and all machines by day only."""
    rng = np.random.default_rng(3)
    rows = []
    for machine in range(1, 9):
        for hour in range(9 * 168):
            rate = (0.4 if machine == 1 else 0.05) * (2 if 8 <= hour % 24 < 20 else 0.02)
            start = AS_OF + dt.timedelta(hours=hour - 8 * 168, minutes=5)
            rows += [(machine, "cleanings", start)] * rng.poisson(rate)
    return rows + [(99, None, AS_OF - dt.timedelta(days=200)), (100, "rinses", AS_OF)]


def test_rates_beat_the_mean_on_the_coming_week(spark, tmp_path):
    rows = made_up_fleet()
    events = spark.createDataFrame(rows, "machine_id int, target string, timestamp timestamp_ntz")
    rates = maintenance.weekly_rates(events, str(AS_OF)).cache()
    forecast = maintenance.expected_events(rates, maintenance.train_rates(rates, str(tmp_path / "models"))).collect()
    assert len(forecast) == len({tuple(r)[:3] for r in forecast}) == 9 * 3 * 168  # machine 100 came later
    assert all(r.expected > 0 and math.isclose(r.probability, 1 - math.exp(-r.expected), abs_tol=1e-12) for r in forecast)

    came: dict[tuple, int] = {}
    for machine, target, time in rows:
        if target == "cleanings" and time >= AS_OF:
            key = machine, time.replace(minute=0)
            came[key] = came.get(key, 0) + 1
    mean = sum(t == "cleanings" and time < AS_OF for _, t, time in rows) / (9 * 8 * 168)
    cleanings = [r for r in forecast if r.target == "cleanings"]
    counts = [came.get((r.machine_id, r.bucket_start), 0) for r in cleanings]
    model = sum(n * math.log(r.expected) - r.expected for n, r in zip(counts, cleanings, strict=True))
    constant = sum(n * math.log(mean) - mean for n in counts)
    assert model > constant + 50
    assert all(r.expected < 0.001 for r in forecast if r.target == "errors")


def test_only_error_messages_have_a_target(spark):
    cleanings = spark.createDataFrame([(1, AS_OF)], "machine_id int, timestamp_start timestamp_ntz")
    rinses = spark.createDataFrame([(2, AS_OF)], "machine_id int, timestamp timestamp_ntz")
    infos = spark.createDataFrame([(3, AS_OF, " e "), (4, AS_OF, "W"), (5, AS_OF, None)],
                                  "machine_id int, timestamp timestamp_ntz, typography string")
    found = maintenance.maintenance_events(cleanings, rinses, infos).select("machine_id", "target").collect()
    assert {tuple(r) for r in found} == {(1, "cleanings"), (2, "rinses"), (3, "errors"), (4, None), (5, None)}
