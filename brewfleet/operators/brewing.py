"""How brewing readings drift: against a machine's recent norm, and with the days since its cleaning.

A busy machine holds a large share of all drinks, so no step sorts or gathers all drinks of
one machine.  Drinks are grouped by machine and day; only sums per day are carried on to later days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READINGS = ("ext_time", "press_final", "water_temp", "boiler_temp")


def _total(parts: Column, value) -> Column:
    """The sum of an expression over the elements of an array."""
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + value(part))


def daily_norms(product_log: DataFrame, days: int = 30, min_readings: int = 20) -> DataFrame:
    """Mean and sample deviation of each reading over the ``days`` days before a day.

    One row per machine, product type, day with drinks and reading, if those earlier days hold at
    least ``min_readings`` values that are not all equal.  Deviations are merged from each day's own,
    not from sums of squares, which lose their digits when values lie close together.
    """
    keys = ["machine_id", "product_type", "day"]
    aggs = []
    for c in READINGS:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("reading"), F.count(x).alias("n"), F.avg(x).alias("mean"),
            F.var_pop(x).alias("variance"), F.min(x).alias("low"), F.max(x).alias("high")).alias(c))
    daily = _typed_drinks(product_log).groupBy(*keys).agg(*aggs)
    daily = daily.select(*keys, F.inline(F.array(*READINGS))).where("n > 0")
    earlier = (Window.partitionBy("machine_id", "product_type", "reading").orderBy(F.unix_date("day"))
               .rangeBetween(-days, -1))
    known = daily.select(
        *keys, "reading", F.sum("n").over(earlier).alias("n"),
        F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"),
        F.collect_list(F.struct("n", "mean", "variance")).over(earlier).alias("parts"),
    ).where((F.col("n") >= max(min_readings, 2)) & (F.col("low") < F.col("high")))
    known = known.withColumn("norm_mean", _total(F.col("parts"), lambda p: p["n"] * p["mean"]) / F.col("n"))
    spread = _total(F.col("parts"), lambda p: p["n"] * (p["variance"] + F.pow(p["mean"] - F.col("norm_mean"), F.lit(2))))
    return known.select(*keys, "reading", "norm_mean", F.sqrt(spread / (F.col("n") - 1)).alias("norm_sd"))


def _typed_drinks(product_log: DataFrame) -> DataFrame:
    return product_log.select(
        "record_hash", "machine_id", "timestamp", F.coalesce("prod_type", F.lit(255)).cast("int").alias("product_type"),
        F.to_date("timestamp").alias("day"), *READINGS)


def brewing_anomalies(product_log: DataFrame, days: int = 30, min_readings: int = 20, limit: float = 3) -> DataFrame:
    """Readings further than ``limit`` deviations from the norm of the machine's last ``days`` days.

    A drink is held against earlier days alone, so drinks that arrive for later days never change
    what was reported.  Readings without a norm (see ``daily_norms``) are not judged.
    """
    keys = ["machine_id", "product_type", "day"]
    norms = daily_norms(product_log, days, min_readings).groupBy(*keys).agg(
        F.collect_list(F.struct("reading", "norm_mean", "norm_sd")).alias("norms"))
    judged = _typed_drinks(product_log).join(norms, keys).select("*", F.inline("norms"))
    value = F.coalesce(*[F.when(F.col("reading") == c, F.col(c).cast("double")) for c in READINGS])
    return judged.withColumn("value", value).where(
        F.abs(F.col("value") - F.col("norm_mean")) > limit * F.col("norm_sd")).select(
        "record_hash", "machine_id", "timestamp", "product_type", "reading", "value", "norm_mean", "norm_sd")


def with_last_cleaning(product_log: DataFrame, cleaning_log: DataFrame) -> DataFrame:
    """Drinks with the start of their machine's latest cleaning up to then in ``cleaned``; null if none.

    Within a day, drinks and cleanings are put in order of time; the last cleaning of earlier days
    comes from one row per machine and day.
    """
    drinks = product_log.withColumns({"day": F.to_date("timestamp"), "cleaned": F.lit(None).cast("timestamp_ntz")})
    start = F.col("timestamp_start")
    cleanings = cleaning_log.select("machine_id", start.alias("timestamp"), F.to_date(start).alias("day"),
                                    start.alias("cleaned")).distinct()
    events = drinks.withColumn("drink", F.lit(True)).unionByName(cleanings, allowMissingColumns=True)
    before = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = drinks.select("machine_id", "day", "cleaned").unionByName(cleanings.select("machine_id", "day", "cleaned"))
    carried = days.groupBy("machine_id", "day").agg(F.max("cleaned").alias("last")).select(
        "machine_id", "day", F.max("last").over(before).alias("carried"))
    # The default frame ends with the rows of the same time, so a cleaning counts for a drink of its own second.
    today = F.max("cleaned").over(Window.partitionBy("machine_id", "day").orderBy("timestamp"))
    placed = events.withColumn("today", today).where("drink").join(carried, ["machine_id", "day"])
    return placed.withColumn("cleaned", F.coalesce("today", "carried")).select(*product_log.columns, "cleaned")


def quality_since_cleaning(product_log: DataFrame, cleaning_log: DataFrame) -> DataFrame:
    """Drinks and mean readings per machine and full days since its last cleaning began.

    Drinks made before any known cleaning form a row of their own, with null days.
    """
    drinks = with_last_cleaning(
        product_log.select("machine_id", "timestamp", "ext_time", "press_final", "water_temp"), cleaning_log)
    since = F.timestamp_diff("DAY", F.col("cleaned"), F.col("timestamp")).cast("int")
    return drinks.groupBy("machine_id", since.alias("days_since_cleaning")).agg(
        F.count(F.lit(1)).alias("drinks"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in ("ext_time", "press_final", "water_temp")])
