"""Operational logs to fact rows: calendar keys, resolved codes, filled measures.

Facts are append-only and matched by ``record_hash``, so a distinct event in a
minute that is already loaded is never lost, and loading twice adds nothing.
Code lists are joined by broadcast when their size is bounded (range-checked
codes); otherwise adaptive execution picks the join from runtime sizes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewfleet.functions.values import INTEGER_RE, calendar_date_id, minute_index, minute_of_day
from brewfleet.operators.dimensions import bindings_for

PRODUCT_MEASURES = [
    "press_before", "press_after", "press_final", "grind_time", "ext_time", "water_qnty",
    "water_temp", "milk_temp", "steam_pressure", "grind_adjust_left", "grind_adjust_right",
    "milk_time", "boiler_temp",
]
RINSE_MEASURES = ["flow_rate_left", "flow_rate_right", "pump_pressure", "nozzle_flow_rate_left",
                  "nozzle_flow_rate_right"]
CLEANING_DECIMALS = (
    [f"milk_temp_{s}_{i}" for s in ("left", "right") for i in (1, 2)]
    + [f"milk_clean_temp_{s}_{i}" for s in ("left", "right") for i in (1, 2)]
    + [f"milk_seq_cycle_{s}_{i}" for s in ("left", "right") for i in (1, 2)]
)
CLEANING_INTS = (
    [f"milk_rpm_{s}_{i}" for s in ("left", "right") for i in (1, 2)]
    + [f"milk_clean_rpm_{s}_{i}" for s in ("left", "right") for i in (1, 2)]
)

FACT_ID = {"product": "production_id", "rinse": "rinse_id", "cleaning": "cleaning_id",
           "info": "info_id"}


# No reading up to this size, of either sign, is too large for a fact.
LARGEST_WHOLE = 99_999_999


def _decimal(c: str) -> Column:
    return F.col(c).try_cast("decimal(10,2)")  # the cast rounds half-up


def measure(c: str) -> Column:
    """decimal(10,2) rounded half-up; NULL as 0.00, and so is a reading beyond the
    type, which ``oversized_readings`` lists."""
    return F.coalesce(_decimal(c), F.lit(0).cast("decimal(10,2)")).alias(c)


def oversized_readings(feed: str, log: DataFrame) -> DataFrame:
    """Readings too large for a fact's decimal(10,2), one row per log row and column.

    Hardly any row has one.  A plain comparison, which the statistics of stored files can answer, finds those
    few, and only they are converted.
    """
    columns = {"product": PRODUCT_MEASURES, "rinse": RINSE_MEASURES, "cleaning": CLEANING_DECIMALS}[feed]
    found = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(_decimal(c).isNull(), F.col(c).cast("double")).alias("value")) for c in columns]),
        lambda r: r["value"].isNotNull())
    large = reduce(or_, [(F.col(c) > LARGEST_WHOLE) | (F.col(c) < -LARGEST_WHOLE) for c in columns])
    return log.where(large).select(F.lit(feed).alias("feed"), "record_hash", F.inline(found))


def resolve_codes(df: DataFrame, feed: str, members: DataFrame) -> DataFrame:
    """Replace each code column by its dimension key.

    NULL becomes the column's default; a code the list lacks becomes the
    fallback.  The existence test is a left join to the list's codes.
    """
    for b in bindings_for(feed):
        codes = members.filter(F.col("list_name") == b.list_name).select(
            F.col("code").alias(f"_m_{b.fact_column}")).distinct()
        if b.bounded:
            codes = F.broadcast(codes)
        code = F.coalesce(F.col(b.column).cast("int"), F.lit(b.default_for_fact))
        df = df.withColumn(f"_c_{b.fact_column}", code)
        df = df.join(codes, df[f"_c_{b.fact_column}"] == codes[f"_m_{b.fact_column}"], "left")
        df = df.withColumn(
            b.fact_column,
            F.when(F.col(f"_m_{b.fact_column}").isNotNull(), F.col(f"_c_{b.fact_column}"))
            .otherwise(F.lit(b.fallback)),
        ).drop(f"_c_{b.fact_column}", f"_m_{b.fact_column}")
    return df


def _not_loaded(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    if existing is None:
        return rows
    return rows.join(existing.select("record_hash"), "record_hash", "left_anti")


def fact_product(log: DataFrame, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    rows = _not_loaded(log, existing)
    rows = resolve_codes(rows, "product", members)
    ts = F.col("timestamp")
    return rows.select(
        F.col("log_id").alias("production_id"),
        "record_hash",
        "machine_id",
        calendar_date_id(ts).alias("date_id"),
        minute_of_day(ts).alias("time_id"),
        "product_type_id",
        F.coalesce(F.col("double_prod") == 1, F.lit(False)).alias("double_prod"),
        "bean_hopper_id",
        "outlet_side_id",
        "stopped_id",
        *[measure(c) for c in PRODUCT_MEASURES],
    )


def fact_rinse(log: DataFrame, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    rows = _not_loaded(log, existing)
    rows = resolve_codes(rows, "rinse", members)
    ts = F.col("timestamp")
    return rows.select(
        F.col("log_id").alias("rinse_id"),
        "record_hash",
        "machine_id",
        calendar_date_id(ts).alias("date_id"),
        minute_of_day(ts).alias("time_id"),
        "rinse_type_id", "status_left_id", "status_right_id",
        "nozzle_status_left_id", "nozzle_status_right_id",
        *[measure(c) for c in RINSE_MEASURES],
    )


def cleaning_duration_minutes(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end (each cut to the minute)."""
    return (minute_index(end) - minute_index(start)).cast("int")


def fact_cleaning(log: DataFrame, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    rows = _not_loaded(log, existing)
    rows = resolve_codes(rows, "cleaning", members)
    s, e = F.col("timestamp_start"), F.col("timestamp_end")
    return rows.select(
        F.col("log_id").alias("cleaning_id"),
        "record_hash",
        "machine_id",
        calendar_date_id(s).alias("date_id"),
        minute_of_day(s).alias("time_start_id"),
        minute_of_day(e).alias("time_end_id"),
        "powder_clean_status_id", "tabs_status_left_id", "tabs_status_right_id",
        "detergent_status_left_id", "detergent_status_right_id",
        F.coalesce(F.col("milk_pump_error_left") != 0, F.lit(False)).alias("milk_pump_error_left"),
        F.coalesce(F.col("milk_pump_error_right") != 0, F.lit(False)).alias("milk_pump_error_right"),
        *[measure(c) for c in CLEANING_DECIMALS],
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in CLEANING_INTS],
        cleaning_duration_minutes(s, e).alias("cleaning_duration_minutes"),
    )


def message_number(c: Column) -> Column:
    """Text after the first two characters as an int; 0 unless integer digits in range."""
    tail = F.substring(c, 3, 1 << 30)
    v = F.when(tail.rlike(INTEGER_RE), tail.try_cast("decimal(38,0)"))
    return F.coalesce(F.when(v.between(-2147483648, 2147483647), v.cast("int")), F.lit(0))


def fact_info(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    rows = _not_loaded(log, existing)
    ts = F.col("timestamp")
    return rows.select(
        F.col("log_id").alias("info_id"),
        "record_hash",
        "machine_id",
        calendar_date_id(ts).alias("date_id"),
        minute_of_day(ts).alias("time_id"),
        message_number(F.col("number")).alias("number"),
        "typography",
        F.col("type_number").cast("string").alias("type_number"),
    )
