"""Silver to the operational tables: machine registry, keyed logs and ids.

Logs are append-only.  A load keeps one row per natural key (NULL equal to
NULL), and skips keys the stored log already holds with a null-safe anti-join.
Ids come from a deterministic, distributed numbering, so a recomputed task
hands out exactly the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.functions.values import raw_record, record_hash

# Natural keys of the keyed logs.
LOG_KEYS: dict[str, list[str]] = {
    "product": ["machine_id", "timestamp", "prod_type", "water_qnty"],
    "cleaning": ["machine_id", "timestamp_start", "timestamp_end"],
    "info": ["machine_id", "timestamp", "number", "typography"],
}

# Stored widths of the info log's text columns.
INFO_WIDTHS = {"number": 50, "typography": 10}

# Far more than a cluster has cores, so that numbering uses them all.
ID_BUCKETS = 2**16


def log_columns(feed: str) -> list[str]:
    """Log columns in stored order: log_id, the silver columns, record_hash."""
    return ["log_id", *FEEDS[feed].silver_columns, "record_hash"]


def _timestamps_present(feed: str) -> Column:
    cond = F.lit(True)
    for c in FEEDS[feed].time_columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def loadable(feed: str, silver: DataFrame) -> DataFrame:
    """Silver rows a log accepts: all timestamps present; info texts cut to width."""
    df = silver.filter(_timestamps_present(feed))
    if feed == "info":
        for c, w in INFO_WIDTHS.items():
            df = df.withColumn(c, F.substring(F.col(c), 1, w))
    return df


def quarantined(feed: str, silver: DataFrame) -> DataFrame:
    """Silver rows a log refuses because a timestamp is missing."""
    return silver.filter(~_timestamps_present(feed))


def refused_records(feed: str, silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Refused silver rows with the name of the missing time and the raw record text.

    Only the few refused hashes are looked up in bronze.
    """
    spec = FEEDS[feed]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.time_columns])
    refused = quarantined(feed, silver).select(
        F.lit(feed).alias("feed"), "record_hash", "machine_id", "source_file", missing.alias("missing"))
    raw = bronze.select(record_hash(list(spec.raw_columns)).alias("record_hash"),
                        raw_record(list(spec.raw_columns)).alias("raw"))
    texts = raw.join(refused.select("record_hash"), "record_hash", "left_semi").groupBy("record_hash").agg(
        F.min("raw").alias("raw"))
    return refused.join(texts, "record_hash").select(
        "feed", "record_hash", "machine_id", "source_file", "missing", "raw")


def null_safe_anti(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of df whose key (NULL equal to NULL) is not in existing."""
    ex = existing.select(*[F.col(k).alias(f"_ex_{k}") for k in keys])
    cond = [df[k].eqNullSafe(ex[f"_ex_{k}"]) for k in keys]
    return df.join(ex, cond, "left_anti")


def new_log_rows(feed: str, silver: DataFrame, existing: DataFrame | None = None,
                 columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per natural key not yet stored; the least record_hash supplies the rest.

    Partial aggregation collapses duplicates map-side, so a hot machine does not
    concentrate rows on one reducer.  Columns: the silver columns and record_hash.
    columns: the only ones needed besides the keys; the others are then neither
    parsed nor moved, and NULL.
    """
    keys = LOG_KEYS[feed]
    spec = FEEDS[feed]
    others = [c for c in spec.silver_columns if c not in keys and (columns is None or c in columns)]
    rows = loadable(feed, silver)
    if existing is not None:
        rows = null_safe_anti(rows, existing, keys)
    pick = F.min(F.struct("record_hash", *others)).alias("_pick")
    out = rows.groupBy(*keys).agg(pick)
    return out.select(
        *[F.col(c) if c in keys else (F.col(f"_pick.{c}") if c in others else F.lit(None).cast(silver.schema[c].dataType))
          .alias(c) for c in spec.silver_columns],
        F.col("_pick.record_hash").alias("record_hash"),
    )


def assign_ids(df: DataFrame, order_col: str, start: int | Column = 0,
               id_col: str = "log_id", buckets: int = ID_BUCKETS) -> DataFrame:
    """Number the rows start+1, start+2, ... in a deterministic distributed way.

    Rows are spread over ``buckets`` hash buckets of the unique ``order_col``;
    each bucket is numbered by a window sorted on order_col, and a bucket's
    offset is the running total of the smaller buckets' sizes.  Only the
    bucket-size table (``buckets`` rows, a fixed bound) is broadcast.
    """
    b = F.pmod(F.xxhash64(F.col(order_col)), F.lit(buckets)).cast("int")
    d = df.withColumn("_bucket", b)
    sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = d.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return numbered.drop("_bucket", "_rn", "_offset")


def max_id(df: DataFrame | None, id_col: str = "log_id") -> int:
    """Largest id already issued (0 for an empty or absent table)."""
    if df is None:
        return 0
    v = df.agg(F.max(id_col)).first()[0]
    return int(v or 0)


def load_keyed_log(feed: str, silver: DataFrame, existing: DataFrame | None = None,
                   last_id: int | None = None) -> DataFrame:
    """New log rows with ids above every id already issued.

    existing: the stored rows that may hold the same keys.  last_id: the largest id issued, if
    those are not the whole log.
    """
    rows = new_log_rows(feed, silver, existing)
    return assign_ids(rows, "record_hash", max_id(existing) if last_id is None else last_id).select(*log_columns(feed))


def reload_rinse_log(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The whole rinse log rebuilt from all silver rinse rows with a timestamp.

    existing: the log before the reload.  Records it holds keep their ids, which
    facts loaded earlier refer to; new ones are numbered above them.
    """
    rows = loadable("rinse", silver).select(*FEEDS["rinse"].silver_columns, "record_hash")
    columns = log_columns("rinse")
    if existing is None:
        return assign_ids(rows, "record_hash", 0).select(*columns)
    kept = rows.join(existing.select("record_hash", "log_id"), "record_hash")
    new = rows.join(existing.select("record_hash"), "record_hash", "left_anti")
    return kept.select(*columns).unionByName(
        assign_ids(new, "record_hash", max_id(existing)).select(*columns))


def add_rinse_rows(silver: DataFrame, existing: DataFrame | None, last_id: int) -> DataFrame:
    """Rinse log rows of the records that the log lacks, with ids above last_id."""
    rows = loadable("rinse", silver).select(*FEEDS["rinse"].silver_columns, "record_hash")
    if existing is not None:
        rows = rows.join(existing.select("record_hash"), "record_hash", "left_anti")
    return assign_ids(rows, "record_hash", last_id).select(*log_columns("rinse"))


def silver_machine_ids(silvers: list[DataFrame]) -> DataFrame:
    """Distinct machine ids across silver feeds (partial aggregation per feed)."""
    ids = None
    for s in silvers:
        m = s.select("machine_id").distinct()
        ids = m if ids is None else ids.unionByName(m)
    return ids.distinct()


def register_machines(silvers: list[DataFrame], known: DataFrame) -> DataFrame:
    """Machines seen in silver and unknown so far, named 'Machine <id>'."""
    seen = silver_machine_ids(silvers)
    new = seen.join(known.select("machine_id").distinct(), "machine_id", "left_anti")
    return new.select(
        F.col("machine_id").cast("int"),
        F.concat(F.lit("Machine "), F.col("machine_id").cast("string")).alias("name"),
    )


def latest_machine_names(changes: DataFrame) -> DataFrame:
    """Each machine's name from its latest change, trimmed; 'Machine <id>' if blank."""
    from brewfleet.functions.values import strip_ws

    latest = changes.groupBy("machine_id").agg(
        F.max_by(F.struct("machine_name"), F.struct("changed_at", "machine_name")).alias("_l")
    )
    name = strip_ws(F.col("_l.machine_name"))
    return latest.select(
        F.col("machine_id").cast("int"),
        F.when(name.isNull() | (name == ""),
               F.concat(F.lit("Machine "), F.col("machine_id").cast("string")))
        .otherwise(name).alias("name"),
    )


def machine_names(changes: DataFrame, registered: DataFrame) -> DataFrame:
    """The machine-names table: known machines plus newly registered ones."""
    return latest_machine_names(changes).unionByName(registered)
