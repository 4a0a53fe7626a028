"""Lazy composition of the whole flow over one folder of input tables.

``Star`` wires bronze -> silver -> operational logs -> dimensions -> facts as
DataFrame plans.  Each step is built once per ``Star`` and reused, so a query
that needs, say, the product fact and the product log shares one plan and Spark
reuses the common exchanges.  Two things are stored right away: the code lists that
facts are resolved with, so that Spark knows their size and moves them, not the facts,
and the log rows that numbered facts come from, so that a feed is cleansed once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.feeds import BRONZE_TABLE, FEEDS
from brewfleet.operators import cleanse, dimensions, facts, loads
from brewfleet.plans.warehouse import LOG_TABLE, Lake
from brewfleet.sources.tables import new_run_dir, prepare_session, read_table

ALL_FEEDS = ("product", "rinse", "cleaning", "info")


class Star:
    def __init__(self, spark: SparkSession, data_dir: str):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._memo: dict = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        return self._once(("table", name), lambda: read_table(self.spark, self.data_dir, name))

    def bronze(self, feed: str) -> DataFrame:
        return self.table(BRONZE_TABLE[feed])

    def values(self, feed: str, columns=()) -> DataFrame:
        """Typed distinct values of a feed's machine id and the given columns."""
        return cleanse.distinct_values(FEEDS[feed], self.bronze(feed), list(dict.fromkeys(columns)))

    def silver(self, feed: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Silver rows with the internal first_ingest_date column.

        columns: the only raw ones needed besides the machine id."""
        return self._once(("silver", feed, columns), lambda: cleanse.silver(
            FEEDS[feed], self.bronze(feed), columns=columns))

    def silver_out(self, feed: str) -> DataFrame:
        return cleanse.silver_output(FEEDS[feed], self.silver(feed))

    def log(self, feed: str) -> DataFrame:
        def build():
            if feed == "rinse":
                return loads.reload_rinse_log(self.silver("rinse"))
            return loads.load_keyed_log(feed, self.silver(feed))
        return self._once(("log", feed), build)

    def stored_log(self, feed: str) -> DataFrame:
        """The same rows as ``log``, stored before they are numbered.

        Numbering reads its rows twice, and would cleanse the feed each time."""
        def build():
            lake = Lake(self.spark, new_run_dir(self.spark, "log_rows"))
            rows = lake.store(self.log_rows(feed).drop("log_id"), LOG_TABLE[feed])
            return loads.assign_ids(rows, "record_hash").select(*loads.log_columns(feed))
        return self._once(("stored_log", feed), build)

    def log_rows(self, feed: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """The log's rows without ids, for reports that never show an id.

        Skips the distributed numbering (a window, an aggregate and a join).
        columns: the only ones needed besides the log's keys."""
        def build():
            keys = loads.LOG_KEYS.get(feed, FEEDS[feed].time_columns)
            silver = self.silver(feed, None if columns is None else tuple(
                r.raw for r in FEEDS[feed].rules if {*r.outputs} & {*keys, *columns}))
            if feed == "rinse":
                rows = loads.loadable("rinse", silver)
            else:
                rows = loads.new_log_rows(feed, silver, columns=columns)
            return rows.select(F.lit(None).cast("bigint").alias("log_id"),
                               *FEEDS[feed].silver_columns, "record_hash")
        return self._once(("log_rows", feed, columns), build)

    @cached_property
    def code_seeds(self) -> DataFrame:
        return self.table("code_seeds")

    def inferred(self, feeds=ALL_FEEDS) -> DataFrame:
        return self._once(("inferred", tuple(feeds)), lambda: dimensions.infer_members(
            {f: self.values(f, [b.column for b in dimensions.bindings_for(f)]) for f in feeds}, self.code_seeds))

    def members(self, feeds=ALL_FEEDS) -> DataFrame:
        """Code-list members after the merge: seeds plus inferred codes."""
        def build():
            existing = dimensions.seeds_as_members(self.code_seeds).unionByName(self.inferred(feeds))
            return dimensions.upsert_lookups(self.code_seeds, existing)
        return self._once(("members", tuple(feeds)), build)

    def stored_members(self, feed: str) -> DataFrame:
        """The code lists of one feed, written to the shared folder and read back."""
        return self._once(("stored_members", feed), lambda: Lake(
            self.spark, new_run_dir(self.spark, "code_lists")).store(self.members((feed,)), "dim_code"))

    def fact(self, feed: str, numbered: bool = True, columns: tuple[str, ...] | None = None) -> DataFrame:
        """The fact rows of one feed; numbered=False leaves the fact id NULL.

        columns: for facts without ids, the only log columns needed besides its keys."""
        def build():
            log = self.stored_log(feed) if numbered else self.log_rows(feed, columns)
            if feed == "info":
                return facts.fact_info(log)
            builder = {"product": facts.fact_product, "rinse": facts.fact_rinse,
                       "cleaning": facts.fact_cleaning}[feed]
            return builder(log, self.stored_members(feed))
        return self._once(("fact", feed, numbered, columns), build)

    @cached_property
    def machine_changes(self) -> DataFrame:
        return self.table("machine_changes")

    def registered(self) -> DataFrame:
        return self._once("registered", lambda: loads.register_machines(
            [self.values(f) for f in ALL_FEEDS], self.machine_changes))

    def machine_names(self) -> DataFrame:
        return self._once("names", lambda: loads.machine_names(self.machine_changes, self.registered()))

    def dim_machine(self) -> DataFrame:
        return self._once("dim_machine", lambda: dimensions.dim_machine(self.machine_names()))

    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: dimensions.dim_date(
            dimensions.event_dates({f: self.values(f, FEEDS[f].time_columns[:1]) for f in ALL_FEEDS}), self.spark))

    def dim_time(self) -> DataFrame:
        return self._once("dim_time", lambda: dimensions.dim_time(self.spark))
