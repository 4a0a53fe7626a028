"""Data-quality measures over the raw bronze feeds: replays, lateness, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewfleet.feeds import FeedSpec
from brewfleet.functions import values as V


def hashed(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Bronze rows with their record_hash (no machine filter)."""
    return bronze.withColumn("record_hash", V.record_hash(list(spec.raw_columns)))


def duplicate_records(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Replays of one feed: rows, distinct records, repeated and cross-file records.

    Two aggregation levels (per hash, then per feed); the per-hash level is
    partially aggregated map-side, so a record replayed many times stays cheap.
    """
    per_hash = hashed(spec, bronze).groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("source_file").alias("files"))
    return per_hash.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("n") > 1).alias("repeated_records"),
        F.count_if(F.col("files") > 1).alias("cross_file_records"),
    ).select(
        F.lit(spec.name).alias("feed"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_records", "repeated_records", "cross_file_records",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_records")).cast("bigint").alias("surplus_rows"),
    )


def sample_records(spec: FeedSpec, bronze: DataFrame, n: int = 5) -> DataFrame:
    """The n distinct records with the smallest record_hash, beside three raw fields.

    A top-n per feed: each task keeps its n smallest hashes before the final
    ranking, so no task ever holds more than n rows per feed.
    """
    raw = list(spec.raw_columns)
    rows = bronze.select(
        V.record_hash(raw).alias("record_hash"),
        V.raw_record(raw).alias("raw"),
        F.coalesce(F.col(raw[0]), F.lit("")).alias("first_field"),
        F.coalesce(F.col(raw[1]), F.lit("")).alias("second_field"),
        F.coalesce(F.col(raw[-1]), F.lit("")).alias("last_field"),
    ).dropDuplicates(["record_hash"])
    top = rows.orderBy("record_hash").limit(n)
    return top.select(F.lit(spec.name).alias("feed"), "record_hash", "raw", "first_field",
                      "second_field", "last_field")


def late_arrivals(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Per ingest day: rows, rows more than a day late, the worst lateness, early rows."""
    ev = V.parse_timestamp(spec.clean(F.col(spec.event_time)))
    rows = bronze.filter(spec.machine_id().isNotNull()).select(
        "ingest_date", F.to_date(ev).alias("event_date")).filter(F.col("event_date").isNotNull())
    late = F.datediff(F.col("ingest_date"), F.col("event_date"))
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late > 1).alias("late_rows"),
        F.max(late).cast("int").alias("max_lateness_days"),
        F.count_if(F.col("event_date") > F.col("ingest_date")).alias("early_rows"),
    ).select(F.lit(spec.name).alias("feed"), "ingest_date", "rows", "late_rows",
             "max_lateness_days", "early_rows")


def unseen_records(spec: FeedSpec, bronze: DataFrame, cutoff: str = "2024-06-15") -> DataFrame:
    """Records first delivered after the cutoff that no earlier run accepted.

    A record is unseen if its earliest copy came after the cutoff, so one aggregation
    finds them and no set of accepted hashes is ever joined or broadcast.
    """
    records = bronze.filter(spec.machine_id().isNotNull() & F.col("ingest_date").isNotNull()).groupBy(
        V.record_hash(list(spec.raw_columns)).alias("record_hash")).agg(
        F.min("ingest_date").alias("_first"), F.min("source_file").alias("first_source"),
        F.count(F.lit(1)).alias("copies"))
    return records.filter(F.col("_first") > F.to_date(F.lit(cutoff))).select(
        F.lit(spec.name).alias("feed"), "record_hash", "first_source", "copies")
