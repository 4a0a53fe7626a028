"""Time-bucketed feature series per machine, for forecasting.

Buckets are built from date parts (zone free).  Dense series and lags use
windows partitioned by machine over hourly buckets: a machine's series is
bounded by the hours in the time span, not by its event volume, so a busy
machine does not make its window partition larger.  Only hours with events are
shuffled and sorted; the quiet hours between them are added where the machine's rows lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewfleet.functions.values import before_second, epoch_seconds
from brewfleet.operators.facts import cleaning_duration_minutes

PREDICTORS = ["product_count_lag1", "product_count_lag2", "product_count_lag3",
              "cleaning_count_lag1", "rinse_count_lag1", "hour_of_day", "weekday"]
COUNTS = ["product_count", "rinse_count", "cleaning_count", "info_count"]
LAGGED = ["product_count", "cleaning_count", "rinse_count"]


def floor_minutes(ts: Column, minutes: int) -> Column:
    """The timestamp floored to a multiple of ``minutes`` within its hour (seconds dropped)."""
    m = F.minute(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                m - m % minutes, F.lit(0))


def floor_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def buckets_5min(product_log: DataFrame) -> DataFrame:
    return product_log.groupBy("machine_id", floor_minutes(F.col("timestamp"), 5).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum(F.col("water_qnty").cast("bigint")), F.lit(0)).cast("bigint").alias("water_qnty_sum"),
        F.avg("ext_time").alias("ext_time_mean"),
    )


def buckets_hourly(cleaning_log: DataFrame, rinse_log: DataFrame) -> DataFrame:
    c = cleaning_log.select(
        "machine_id", floor_hour(F.col("timestamp_start")).alias("bucket_start"), F.lit(0).alias("k"),
        cleaning_duration_minutes(F.col("timestamp_start"), F.col("timestamp_end")).alias("mins"))
    r = rinse_log.select("machine_id", floor_hour(F.col("timestamp")).alias("bucket_start"),
                         F.lit(1).alias("k"), F.lit(None).cast("int").alias("mins"))
    return c.unionByName(r).groupBy("machine_id", "bucket_start").agg(
        F.count_if(F.col("k") == 0).alias("cleaning_count"),
        F.count_if(F.col("k") == 1).alias("rinse_count"),
        F.coalesce(F.sum("mins"), F.lit(0)).cast("bigint").alias("cleaning_minutes"),
    )


def align_feeds(product_log: DataFrame, rinse_log: DataFrame, cleaning_log: DataFrame,
                info_log: DataFrame) -> DataFrame:
    """One row per machine and hour with any event: counts per feed, mean extraction time."""
    def tag(df: DataFrame, ts: str, k: int, ext: Column) -> DataFrame:
        return df.select("machine_id", floor_hour(F.col(ts)).alias("bucket_start"),
                         F.lit(k).alias("k"), ext.alias("ext"))

    none = F.lit(None).cast("double")
    rows = (tag(product_log, "timestamp", 0, F.col("ext_time"))
            .unionByName(tag(rinse_log, "timestamp", 1, none))
            .unionByName(tag(cleaning_log, "timestamp_start", 2, none))
            .unionByName(tag(info_log, "timestamp", 3, none)))
    k = F.col("k")
    return rows.groupBy("machine_id", "bucket_start").agg(
        F.count_if(k == 0).alias("product_count"),
        F.count_if(k == 1).alias("rinse_count"),
        F.count_if(k == 2).alias("cleaning_count"),
        F.count_if(k == 3).alias("info_count"),
        F.avg("ext").alias("ext_time_mean"),
    )


def fill_gaps(aligned: DataFrame, lags: int = 3) -> DataFrame:
    """Every hour from each machine's first to last bucket; gaps get zero counts and
    the last known extraction time (see ``series_output``).

    Each hour also carries what ``lag_features`` needs: the counts of up to ``lags`` hours before
    it, its number since 1970 and how many hours its series had before.  These are looked up while
    only hours with events are there, so the many quiet ones are never sorted.
    """
    # A fixed number of parts: the few rows here grow to many, which Spark cannot foresee.
    parts = int(aligned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b, h, steps = F.col("bucket_start"), F.col("hour_no"), range(1, lags + 1)
    w = Window.partitionBy("machine_id").orderBy("hour_no")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    rows = aligned.repartition(parts, "machine_id").withColumn("hour_no", F.timestamp_diff("HOUR", epoch, b)).select(
        "machine_id", b, "hour_no", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        *[F.coalesce(F.max(c).over(w.rangeBetween(-k, -k)), F.lit(0)).cast("bigint").alias(f"_{c}_{k}")
          for c in LAGGED for k in steps],
        F.last("ext_time_mean", ignorenulls=True).over(before).alias("ext_time_mean"),
        (h - F.first("hour_no").over(before)).alias("hours_before"),
        F.timestamp_add("HOUR", F.lit(-1), F.lead(b).over(w)).cast("timestamp_ntz").alias("_until"))
    # Each row stands for its own hour and the quiet ones up to the next row.
    hours = F.sequence(b, F.greatest(b, F.col("_until")), F.expr("INTERVAL 1 HOUR"))
    dense = rows.select(*[c for c in rows.columns if c not in ("bucket_start", "_until")],
                        F.posexplode(hours).alias("_quiet", "bucket_start"))
    quiet = F.col("_quiet")

    def earlier(c: str, k: int) -> Column:
        """The count k hours before: the row's own, one that the row looked up, or that of a quiet hour."""
        value = F.when(quiet == k, F.col(c))
        for back in range(1, k + 1):
            value = value.when(quiet == k - back, F.col(f"_{c}_{back}"))
        return value.otherwise(F.lit(0)).cast("bigint")

    return dense.select(
        "machine_id", F.col("bucket_start").cast("timestamp_ntz").alias("bucket_start"),
        *[F.when(quiet > 0, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c) for c in COUNTS],
        "ext_time_mean", (quiet > 0).alias("filled"), *[earlier(c, k).alias(f"{c}_lag{k}") for c in LAGGED for k in steps],
        (h + quiet).alias("hour_no"), (F.col("hours_before") + quiet).alias("hours_before"))


def series_output(dense: DataFrame) -> DataFrame:
    return dense.select("machine_id", "bucket_start", *COUNTS, "ext_time_mean", "filled")


def lag_features(dense: DataFrame, lags: int = 3, extra_lag_columns: tuple[str, ...] = ()) -> DataFrame:
    """Earlier hours' counts as predictors; rows without all earlier hours are dropped.

    dense: hours from ``fill_gaps``, with at least as many lags."""
    h = F.col("hour_no")
    return dense.filter(F.col("hours_before") >= lags).select(
        "machine_id", "bucket_start",
        F.pmod(h, F.lit(24)).cast("int").alias("hour_of_day"),
        (F.pmod(F.floor(h / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),  # 1970 began on a Thursday
        *COUNTS,
        *[f"product_count_lag{k}" for k in range(1, lags + 1)],
        "cleaning_count_lag1", "rinse_count_lag1",
        *[f"{c}_lag{k}" for c in extra_lag_columns for k in range(2, lags + 1)])


def lag_output(lagged: DataFrame) -> DataFrame:
    return lagged.select("machine_id", "bucket_start", F.col("hour_of_day").cast("int"),
                         F.col("weekday").cast("int"), "product_count", "product_count_lag1",
                         "product_count_lag2", "product_count_lag3", "cleaning_count_lag1",
                         "rinse_count_lag1")


def split_cutoff(lagged: DataFrame, train_share: float = 0.8) -> float:
    """Epoch second of lo + share * (hi - lo) over all feature rows."""
    r = lagged.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi")).select(
        epoch_seconds(F.col("lo")).alias("lo"), epoch_seconds(F.col("hi")).alias("hi")).first()
    return float(r["lo"]) + train_share * (float(r["hi"]) - float(r["lo"]))


def split_series(lagged: DataFrame, cutoff_s: float) -> DataFrame:
    return lagged.select("*", F.when(before_second(F.col("bucket_start"), cutoff_s), "train").otherwise("test").alias("split"))


def fit_min_max(split_rows: DataFrame, predictors: list[str] = PREDICTORS) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each predictor over the train rows only."""
    aggs = []
    for p in predictors:
        aggs += [F.min(F.col(p).cast("double")).alias(f"lo_{p}"), F.max(F.col(p).cast("double")).alias(f"hi_{p}")]
    r = split_rows.filter(F.col("split") == "train").agg(*aggs).first()
    return {p: (r[f"lo_{p}"], r[f"hi_{p}"]) for p in predictors}


def apply_min_max(split_rows: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    cols = []
    for p, (lo, hi) in ranges.items():
        x = F.col(p).cast("double")
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(0.0).alias(f"{p}_s"))
        else:
            cols.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(f"{p}_s"))
    return split_rows.select("machine_id", "bucket_start", "split", "product_count", *cols)


def inverse_min_max(scaled: Column, lo: float, hi: float) -> Column:
    """Undo the scaling of one predictor."""
    return scaled * F.lit(hi - lo) + F.lit(lo)
