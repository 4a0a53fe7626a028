"""Bronze to silver: typing, machine filter, content hashing and deduplication.

All four feeds go through the same code path driven by their ``FeedSpec``.
Copies of a record are merged by ``record_hash`` before anything is parsed, with
map-side partial aggregation: a record replayed millions of times reaches its
reducer as one row per map task, and typing runs once per record on the
shuffled rows, however few files the raw table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewfleet.feeds import FeedSpec
from brewfleet.functions import values as V


def staged(spec: FeedSpec, bronze: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Bronze rows in three projections: plain values ``_p_<col>``, cleaned text ``_c_<col>``
    of the others, then parse helpers.

    Staging computes each value, cleaned text and parsed number once per row, which
    keeps the generated code of wide feeds small.  Rows failing the machine rule are
    dropped unless keep_rejected.
    """
    raw = list(spec.raw_columns)
    s0 = bronze.select(
        spec.machine_id().alias("machine_id"),
        *[r.plain(F.col(r.raw)).alias(f"_p_{r.raw}") for r in spec.rules],
        *[c for c in raw if c != "machine_id"],
        "source_file",
        "ingest_date",
        F.col("record_hash") if "record_hash" in bronze.columns else V.record_hash(raw).alias("record_hash"),
    )
    if not keep_rejected:
        s0 = s0.filter(F.col("machine_id").isNotNull())
    s1 = s0.select(
        "machine_id", "source_file", "ingest_date", "record_hash", *[f"_p_{r.raw}" for r in spec.rules],
        *[F.when(F.col(f"_p_{r.raw}").isNull(), spec.clean(F.col(r.raw))).alias(f"_c_{r.raw}") for r in spec.rules])
    helpers = [h for r in spec.rules for h in r.prepared(F.col(f"_c_{r.raw}"))]
    return s1.select("*", *helpers)


def typed_rows(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the machine rule, typed, with their record_hash.

    Keeps ``source_file`` and ``ingest_date``; no deduplication.
    """
    cols: list[Column] = [F.col("machine_id")]
    for r in spec.rules:
        cols.extend(r.typed())
    return staged(spec, bronze).select(*cols, "source_file", "ingest_date", "record_hash")


def distinct_values(spec: FeedSpec, bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Typed rows with every distinct value of the machine id and some columns; the rest is NULL.

    Enough for code lists, dates and machine names: only these columns are read, and
    each raw value is parsed once.
    """
    found = bronze.select("machine_id", *columns).distinct()
    return typed_rows(spec, found.select("*", *[
        F.lit(None).cast(bronze.schema[c].dataType).alias(c) for c in bronze.columns if c not in found.columns]))


def distinct_records(spec: FeedSpec, bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One raw row per record_hash; the least source_file (and its ingest_date) wins.

    Equal hashes mean equal raw values, so every raw column is the same across
    copies and ``any_value`` is exact.  columns: the only raw ones to keep; the others are NULL.
    """
    raw = list(spec.raw_columns)
    kept = [c for c in raw if columns is None or c in columns]
    # One struct for all columns: the aggregation then handles one value a row, not twenty.
    merged = bronze.groupBy(V.record_hash(raw).alias("record_hash")).agg(
        F.min(F.struct("source_file", "ingest_date")).alias("_first"),
        F.any_value(F.struct(*kept)).alias("_raw"))
    return merged.select(
        *[(F.col(f"_raw.{c}") if c in kept else F.lit(None).cast(bronze.schema[c].dataType)).alias(c) for c in raw],
        "_first.source_file", "_first.ingest_date", "record_hash")


def silver(spec: FeedSpec, bronze: DataFrame, accepted: DataFrame | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """Cleansed silver rows of one feed.

    accepted: record hashes stored by earlier runs (a DataFrame with a
    ``record_hash`` column); those records are skipped.  columns: the only raw
    columns needed besides the machine id; what comes from the others is NULL.  The result
    keeps an internal ``first_ingest_date`` column; ``silver_output`` drops it.
    """
    records = distinct_records(spec, bronze, None if columns is None else ["machine_id", *columns])
    if accepted is not None:
        records = records.join(accepted.select("record_hash"), "record_hash", "left_anti")
    return typed_rows(spec, records).select(
        *spec.silver_columns, "source_file", "record_hash", F.col("ingest_date").alias("first_ingest_date"))


def silver_output(spec: FeedSpec, df: DataFrame) -> DataFrame:
    """The published silver columns, in feed order."""
    return df.select(*spec.silver_columns, "source_file", "record_hash")


def value_warnings(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """One row per (bronze row, column) whose cleaned value a rule rejected.

    Rows are those the silver query keeps by machine id, before deduplication.
    Each record is parsed once; the few with warnings are joined back to their copies.
    """
    items = []
    for r in spec.rules:
        reason = r.warning()
        if reason is not None:
            items.append(F.struct(F.lit(r.raw).alias("column_name"),
                                  F.col(f"_c_{r.raw}").alias("value"),
                                  reason.alias("reason")))
    found = F.filter(F.array(*items), lambda s: s["reason"].isNotNull())
    warned = staged(spec, distinct_records(spec, bronze)).select("record_hash", F.inline(found))
    copies = bronze.select("source_file", V.record_hash(list(spec.raw_columns)).alias("record_hash"))
    return copies.join(warned, "record_hash").select(
        F.lit(spec.name).alias("feed"), "source_file", "column_name", "value", "reason")


def rejected_bronze(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Bronze rows dropped for their machine id, with the raw record text."""
    return bronze.filter(spec.machine_id().isNull()).select(
        F.lit(spec.name).alias("feed"),
        F.col("source_file").alias("source"),
        F.lit(None).cast("int").alias("line_no"),
        V.raw_record(list(spec.raw_columns)).alias("raw"),
        F.lit("bad_machine_id").alias("reason"),
    )


def parsing_profile(spec: FeedSpec, bronze: DataFrame) -> DataFrame:
    """Raw rows, rows with and without a usable machine id, rows without a time."""
    mid = F.col("machine_id")
    ts = next(r for r in spec.rules if r.raw == spec.event_time).typed()[0]
    h = F.col("record_hash")
    return staged(spec, bronze, keep_rejected=True).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(mid.isNotNull()).alias("with_machine"),
        F.count_if(mid.isNotNull() & ts.isNull()).alias("without_timestamp"),
        F.count_distinct(F.when(mid.isNotNull(), h)).alias("distinct_records"),
    ).select(
        F.lit(spec.name).alias("feed"),
        "total_rows",
        "with_machine",
        (F.col("total_rows") - F.col("with_machine")).alias("without_machine"),
        "without_timestamp",
        "distinct_records",
    )
