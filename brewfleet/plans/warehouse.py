"""The stored flow: silver -> operational logs -> star schema, with reports.

Tables live as Parquet folders under one lake folder.  Logs and facts are
append-only behind anti-joins, so a rerun adds nothing.  Tables that are
replaced as a whole (the rinse log, the calendar, the code lists) are written
as a new version folder and read from the latest version, which avoids
overwriting a table while reading it.

Logs and facts are stored by the day of their event.  A load reads only the days it
touches of what is stored, a refresh only the days whose facts lag behind their log,
and a reload replaces the days of its period and no other.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.functions.values import calendar_date, calendar_date_id
from brewfleet.operators import dimensions, facts, loads
from brewfleet.sources.tables import exists, has_data

log = logging.getLogger(__name__)

LOG_TABLE = {"cleaning": "cleaning_logs", "rinse": "rinse_logs", "product": "product_logs",
             "info": "info_logs"}
FACT_TABLE = {f: f"fact_{f}" for f in FEEDS}
DAY = "date_id"  # logs and facts are partitioned by it


def _error_text(e: Exception) -> str:
    return f"{type(e).__name__}: {e}"


class Lake:
    """Paths and readers of the stored tables under one folder.

    Files are listed when a table is first read, and again after this object wrote to it; a
    table stored by day has many.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame | None:
        """The stored table (its latest version, if it has any), or None while it has no files."""
        if name not in self._listed:
            found = self.read_latest(name)
            if found is None and has_data(self.spark, self.path(name)):
                found = self.spark.read.parquet(self.path(name))
            if found is None:
                return None
            self._listed[name] = found
        return self._listed[name]

    def changed(self, name: str) -> None:
        """Have a table's files listed anew at its next reading."""
        self._listed.pop(name, None)

    def is_empty(self, name: str) -> bool:
        """Whether the table is missing or was created without rows."""
        df = self.read(name)
        return df is None or df.isEmpty()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Append df to a table and return all its rows as stored."""
        self.append(df, name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self.changed(name)

    # Tables stored by day.
    def _by_day(self, df: DataFrame, path: str, n_days: int, mode: str, spread_by: str = "record_hash") -> None:
        """Write rows into one folder per day, by as many tasks as a shuffle has, however few days there are."""
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        part_of_day = F.pmod(F.xxhash64(spread_by), F.lit(-(-tasks // max(n_days, 1))))
        (df.repartition(tasks, DAY, part_of_day).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(path))
        if not has_data(self.spark, path):
            df.limit(0).write.mode("append").parquet(path)  # tells the schema of a table without days

    def append_days(self, df: DataFrame, name: str, n_days: int) -> None:
        """Append rows to a table stored by day, or to its latest version if it has any."""
        versions = self._versions(name)
        self._by_day(df, f"{self.path(name)}/{versions[-1]}" if versions else self.path(name), n_days, "append")
        self.changed(name)

    def read_days(self, name: str, days: list[int]) -> DataFrame | None:
        """The rows of some days; the other days' files are not read."""
        df = self.read(name)
        return None if df is None else df.where(F.col(DAY).isin(days))

    def day_counts(self, name: str) -> DataFrame:
        """(date_id, n) of a stored table, from file footers alone."""
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], f"{DAY} int, n long")
        return df.groupBy(F.col(DAY).cast("int").alias(DAY)).agg(F.count(F.lit(1)).alias("n"))

    def replace_days(self, df: DataFrame, name: str, days: list[int], spread_by: str = "record_hash") -> None:
        """Replace the rows of some days by those of df, which has no others.

        Each day is swapped as a whole, so a stopped run can be repeated.  spread_by: the column
        whose values spread a day over tasks.
        """
        had = [r[0] for r in self.day_counts(name).where(F.col(DAY).isin(days)).select(DAY).collect()]
        self._by_day(df, self.path(name), len(days), "overwrite", spread_by)
        left = {r[0] for r in df.select(DAY).distinct().collect()}
        for day in sorted(set(had) - left):  # days that lose all their rows
            df.drop(DAY).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{DAY}={day}")
        self.changed(name)

    def store_new(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Append the rows whose keys the table lacks; return all its rows as stored."""
        before = self.read(name)
        if before is not None:
            df = df.join(before.select(*keys), keys, "left_anti").select(df.columns)
        return self.store(df, name)

    # Versioned tables: each write goes to a new folder; readers take the latest.
    def _versions(self, name: str) -> list[str]:
        if not self.has(name):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(n for n in names if n.startswith("_v") and has_data(self.spark, f"{self.path(name)}/{n}"))

    def read_latest(self, name: str) -> DataFrame | None:
        v = self._versions(name)
        return self.spark.read.parquet(f"{self.path(name)}/{v[-1]}") if v else None

    def write_version(self, df: DataFrame, name: str, n_days: int | None = None) -> None:
        """Store df as the table's latest version, by day if their number is given."""
        v = self._versions(name)
        path = f"{self.path(name)}/_v{int(v[-1][2:]) + 1 if v else 1:06d}"
        if n_days is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            self._by_day(df, path, n_days, "append")
        self.changed(name)

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()


def dated(feed: str, rows: DataFrame) -> DataFrame:
    """Log rows with the day of their event, by which they are stored."""
    return rows.withColumn(DAY, calendar_date_id(F.col(FEEDS[feed].event_time)))


def load_log(lake: Lake, feed: str, silver: DataFrame, reload_rinse: bool = True) -> None:
    """Load one log, comparing silver rows with what it holds on their days alone.

    The rinse log is rebuilt from silver; with reload_rinse=False, silver holds only some rows,
    and those whose record the log lacks are added.
    """
    table = LOG_TABLE[feed]
    days = [r[0] for r in dated(feed, loads.loadable(feed, silver)).select(DAY).distinct().collect()]
    stored = lake.read(table)
    if feed == "rinse" and reload_rinse:
        lake.write_version(dated(feed, loads.reload_rinse_log(silver, stored)), table, len(days))
    else:
        load = loads.add_rinse_rows if feed == "rinse" else partial(loads.load_keyed_log, feed)
        new = load(silver, lake.read_days(table, days), loads.max_id(stored))
        lake.append_days(dated(feed, new), table, len(days))


def ensure_machine_names(lake: Lake, machine_changes: DataFrame) -> DataFrame:
    """The machine-names table, seeded from the master data the first time."""
    if lake.is_empty("machine_names"):
        lake.append(loads.latest_machine_names(machine_changes), "machine_names")
    return lake.read("machine_names")


def import_operational_logs(spark: SparkSession, lake: Lake, silvers: dict[str, DataFrame],
                            machine_changes: DataFrame, reload_rinse: bool = True) -> list[tuple]:
    """Register machines, then load the four logs; one report row per table.

    Returns (table_name, rows_read, rows_inserted, rows_quarantined, error) tuples;
    a failing table does not stop the others.  reload_rinse: see load_log.
    """
    report = []
    try:
        names = ensure_machine_names(lake, machine_changes)
        seen = loads.silver_machine_ids(list(silvers.values()))
        seen_n = seen.count()
        new = loads.register_machines(list(silvers.values()), names)
        before = lake.count("machine_names")
        lake.append(new, "machine_names")
        report.append(("machine_names", seen_n, lake.count("machine_names") - before, 0, None))
    except Exception as e:  # reported, and the logs still load
        report.append(("machine_names", 0, 0, 0, _error_text(e)))

    for feed in ("cleaning", "rinse", "product", "info"):
        table = LOG_TABLE[feed]
        try:
            silver = silvers[feed]
            read_n = silver.count()
            refused = loads.quarantined(feed, silver)
            quarantined = refused.count()
            lake.store_new(refused, f"quarantine_{feed}", ["record_hash"])
            before = 0 if feed == "rinse" and reload_rinse else lake.count(table)
            load_log(lake, feed, silver, reload_rinse)
            inserted = lake.count(table) - before
            report.append((table, read_n, inserted, quarantined, None))
        except Exception as e:
            report.append((table, 0, 0, 0, _error_text(e)))
    return report


def require_loaded(report: list[tuple], error: int) -> None:
    """Fail if a report names a table that did not load; error is the place of its status."""
    failed = [(row[0], row[error]) for row in report if row[error] not in (None, "ok")]
    if failed:
        raise RuntimeError(f"not loaded: {failed}")


REPORT_SCHEMA = ("table_name string, rows_read bigint, rows_inserted bigint, "
                 "rows_quarantined bigint, error string")


def _days_behind(lake: Lake, feed: str) -> list[int]:
    """Days that don't hold one fact for every row of the log."""
    log, fact = lake.day_counts(LOG_TABLE[feed]), lake.day_counts(FACT_TABLE[feed])
    both = log.join(fact.withColumnRenamed("n", "loaded"), DAY, "left")
    return [r[0] for r in both.where("loaded is null or loaded != n").select(DAY).collect()]


def _refresh_dimensions(lake: Lake, logs: dict[str, DataFrame], code_seeds: DataFrame) -> list[tuple]:
    """Add the machines, dates and codes of some log rows to the dimensions; one report row per table."""
    spark, report = lake.spark, []
    names = lake.read("machine_names")
    if names is not None:
        # Insert-only: machines already in the dimension keep their first name.
        new_dim = dimensions.dim_machine(names)
        stored_dim = lake.read("dim_machine")
        if stored_dim is not None:
            new_dim = new_dim.join(stored_dim.select("machine_id"), "machine_id", "left_anti")
        lake.append(new_dim, "dim_machine")
    report.append(("dim_machine", lake.count("dim_machine"), "ok"))

    dates = None
    for feed in FEEDS:
        days = lake.day_counts(LOG_TABLE[feed]).select(calendar_date(F.col(DAY)).alias("d"))
        dates = days if dates is None else dates.unionByName(days)
    lake.write_version(dimensions.dim_date(dates, spark), "dim_date")
    report.append(("dim_date", lake.count("dim_date"), "ok"))

    if lake.is_empty("dim_time"):
        lake.append(dimensions.dim_time(spark), "dim_time")
    report.append(("dim_time", lake.count("dim_time"), "ok"))

    inferred = dimensions.infer_members({f: logs[f] for f in ("product", "cleaning", "rinse") if f in logs}, code_seeds)
    stored = lake.read_latest("dim_code")
    existing = dimensions.seeds_as_members(code_seeds) if stored is None else stored
    existing = existing.unionByName(inferred.join(existing.select("list_name", "code"),
                                                  ["list_name", "code"], "left_anti"))
    lake.write_version(dimensions.upsert_lookups(code_seeds, existing), "dim_code")
    per_list = {r["list_name"]: r["n"] for r in lake.read_latest("dim_code").groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    return report + [(name, int(per_list.get(name, 0)), "ok") for name in dimensions.LIST_NAMES]


def _facts(lake: Lake, feed: str, log_rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Fact rows of some log rows; readings too large for a fact are listed on the way."""
    if feed == "info":
        return facts.fact_info(log_rows, existing)
    lake.store_new(facts.oversized_readings(feed, log_rows), "oversized_readings", ["feed", "record_hash", "column_name"])
    build = {"product": facts.fact_product, "rinse": facts.fact_rinse, "cleaning": facts.fact_cleaning}[feed]
    return build(log_rows, lake.read_latest("dim_code"), existing)


def refresh_warehouse(spark: SparkSession, lake: Lake, code_seeds: DataFrame) -> list[tuple]:
    """Logs -> star: members, machine, calendar, time, code lists, then the facts.

    Only the days whose facts lag behind their log are read.  Returns (table_name, row_count,
    status) tuples; a failing fact is reported and the other facts still load.
    """
    days = {f: _days_behind(lake, f) for f in FEEDS}
    logs = {f: lake.read_days(LOG_TABLE[f], days[f]) for f in FEEDS}
    report = _refresh_dimensions(lake, {f: df for f, df in logs.items() if df is not None}, code_seeds)
    for feed in ("cleaning", "rinse", "info", "product"):
        table = FACT_TABLE[feed]
        try:
            if logs[feed] is None:
                raise ValueError(f"{LOG_TABLE[feed]} is missing")
            if days[feed]:
                lake.append_days(_facts(lake, feed, logs[feed], lake.read_days(table, days[feed])), table,
                                 len(days[feed]))
            report.append((table, lake.count(table), "ok"))
        except Exception:  # reported, and the other facts still load
            log.exception("%s was not loaded", table)
            report.append((table, lake.count(table), "failed"))
    return report


def reload_period(lake: Lake, code_seeds: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Replace the facts of a period by what the logs say now; stored facts per table and day.

    For corrected log rows or rules.  Both days (yyyy-MM-dd) are part of the period.  Facts of
    other days are neither read nor written.  Codes and machines that are new in the
    period become members first.  A stopped reload can be run again.
    """
    first, last = (int(day.replace("-", "")) for day in (first_day, last_day))
    inside = F.col(DAY).between(first, last)
    logs = {f: df.where(inside) for f in FEEDS if (df := lake.read(LOG_TABLE[f])) is not None}
    _refresh_dimensions(lake, logs, code_seeds)
    stored = []
    for feed, rows in logs.items():
        days = {r[0] for name in (LOG_TABLE[feed], FACT_TABLE[feed])
                for r in lake.day_counts(name).where(inside).select(DAY).collect()}
        if days:
            lake.replace_days(_facts(lake, feed, rows), FACT_TABLE[feed], sorted(days))
        stored.append(lake.day_counts(FACT_TABLE[feed]).where(inside).select(
            F.lit(FACT_TABLE[feed]).alias("table_name"), DAY, F.col("n").alias("row_count")))
    if not stored:
        return lake.spark.createDataFrame([], f"table_name string, {DAY} int, row_count long")
    return reduce(DataFrame.unionByName, stored)
