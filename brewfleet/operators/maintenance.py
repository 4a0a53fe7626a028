"""Expected cleanings, rinses and error messages of each machine in the coming week.

These events are rare: most hours have none, so a model that minimises squared error forecasts
zero everywhere.  A Poisson regression forecasts rates instead.  Each machine enters with
its own recent rate, and the model learns how the rate moves with the hour and the weekday.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewfleet.functions.values import strip_ws

TARGETS = ("cleanings", "rinses", "errors")
WEEKS = 8  # of events that a forecast learns from
HOURS = 7 * 24
WAVES = [f"{wave}_{k}" for k in (1, 2) for wave in ("sin", "cos")]
WEEKDAYS = [f"weekday_{d}" for d in range(1, 7)]


def maintenance_events(cleaning_log: DataFrame, rinse_log: DataFrame, info_log: DataFrame) -> DataFrame:
    """(machine_id, target, timestamp) of every log row; messages other than errors have no target."""
    error = F.when(F.upper(strip_ws(F.col("typography"))) == "E", F.lit("errors"))
    return (cleaning_log.select("machine_id", F.lit("cleanings").alias("target"), F.col("timestamp_start").alias("timestamp"))
            .unionByName(rinse_log.select("machine_id", F.lit("rinses").alias("target"), "timestamp"))
            .unionByName(info_log.select("machine_id", error.alias("target"), "timestamp")))


def weekly_rates(events: DataFrame, as_of: str) -> DataFrame:
    """Each machine, target and hour of the week from ``as_of``, with its events in the weeks before.

    ``rate``: mean events in the same hour of the last eight weeks.  ``log_usual``: logarithm of the machine's
    mean events an hour, drawn towards the fleet's as if the machine had shown one more event at
    the fleet's pace.  Half an event is spread over the fleet, so that no rate is 0.  A machine
    with any event before ``as_of`` has rows.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    past = events.where(F.col("timestamp") < end)
    machines = past.select("machine_id").distinct()
    begin = F.timestamp_add("DAY", F.lit(-7 * WEEKS), end)
    hour = (F.timestamp_diff("HOUR", begin, F.col("timestamp")) % HOURS).cast("int")
    counts = past.where(F.col("target").isNotNull() & (F.col("timestamp") >= begin)).groupBy(
        "machine_id", "target", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    usual = (machines.select("machine_id", F.explode(F.array(*map(F.lit, TARGETS))).alias("target"))
             .join(counts.groupBy("machine_id", "target").agg(F.sum("n").alias("own")), ["machine_id", "target"], "left"))
    number = F.count(F.lit(1))
    mean = usual.groupBy("target").agg(  # one row per target
        (0.5 / number).alias("spread"), ((F.coalesce(F.sum("own"), F.lit(0)) + 0.5) / number).alias("mean"))
    drawn = F.col("mean") * (F.coalesce("own", F.lit(0)) + 1) / (F.col("mean") + 1)
    usual = usual.join(F.broadcast(mean), "target").select(
        "machine_id", "target", "spread", F.log(drawn / (WEEKS * HOURS)).alias("log_usual"))
    grid = usual.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    at = F.timestamp_add("HOUR", F.col("hour"), end).cast("timestamp_ntz")
    return grid.join(counts, ["machine_id", "target", "hour"], "left").select(
        "machine_id", "target", at.alias("bucket_start"), "log_usual",
        ((F.coalesce("n", F.lit(0)) + F.col("spread") / HOURS) / WEEKS).alias("rate"))


def with_calendar(rates: DataFrame) -> DataFrame:
    """Predictors of the time: two waves over the day, and the weekday."""
    angle = F.hour("bucket_start") * (2 * math.pi / 24)
    waves = {f"{name}_{k}": f(angle * k) for k in (1, 2) for name, f in (("sin", F.sin), ("cos", F.cos))}
    days = {f"weekday_{d}": (F.weekday(F.to_date("bucket_start")) == d).cast("double") for d in range(1, 7)}
    return rates.withColumns(waves | days)


def train_rates(rates: DataFrame, model_dir: str) -> dict[str, str]:
    """Fit and store one Poisson regression per target; returns their paths."""
    rows = with_calendar(rates)
    paths = {}
    for target in TARGETS:
        poisson = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="features", labelCol="rate",
                                              offsetCol="log_usual", predictionCol="expected")
        assembler = VectorAssembler(inputCols=WAVES + WEEKDAYS, outputCol="features")
        paths[target] = f"{model_dir}/{target}"
        Pipeline(stages=[assembler, poisson]).fit(rows.where(F.col("target") == target)).write().save(paths[target])
    return paths


def expected_events(rates: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Reload the stored models and forecast every row: expected events and the chance of at least one."""
    rows = with_calendar(rates)
    out = None
    for target, path in paths.items():
        scored = PipelineModel.load(path).transform(rows.where(F.col("target") == target)).select(
            "machine_id", "target", "bucket_start", "expected", (-F.expm1(-F.col("expected"))).alias("probability"))
        out = scored if out is None else out.unionByName(scored)
    return out
