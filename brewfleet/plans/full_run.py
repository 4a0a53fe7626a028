"""One run from landing files to the star schema, which goes on where it was stopped.

Finished steps are recorded in the lake.  A stopped run that is started again under its
name skips them.  The step it was stopped in runs again; every step stores only
what is not there yet, so no row is stored twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.feeds import BRONZE_TABLE, FEEDS
from brewfleet.operators import cleanse, loads
from brewfleet.plans.ingest import ingest_new_files, ledger_of
from brewfleet.plans.silver_job import run_silver
from brewfleet.plans.warehouse import (FACT_TABLE, LOG_TABLE, Lake, import_operational_logs, refresh_warehouse,
                                       require_loaded)

FINISHED = "finished_steps"


def run_steps(lake: Lake, run_id: str, steps: list[tuple[str, Callable[[], object]]]) -> list[str]:
    """Run the steps that this run has not finished yet, in order; return their names."""
    log = lake.read(FINISHED)
    done = set() if log is None else {r[0] for r in log.where(F.col("run_id") == run_id).select("step").collect()}
    ran = []
    for name, step in steps:
        if name not in done:
            step()
            lake.append(lake.spark.createDataFrame([(run_id, name)], "run_id string, step string"), FINISHED)
            ran.append(name)
    return ran


class FullRun:
    """The run over given tables (listing, lines, ledger, bronze feeds, master data) into one lake."""

    def __init__(self, lake: Lake, tables: Callable[[str], DataFrame], run_id: str, run_date: str):
        self.lake, self.tables, self.run_id, self.run_date = lake, tables, run_id, run_date

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def bronze(self, feed: str) -> DataFrame:
        """The given rows of a feed and those that the lake has taken from landing files."""
        given, taken = self.tables(BRONZE_TABLE[feed]), self.lake.read(BRONZE_TABLE[feed])
        return given if taken is None else given.unionByName(taken.select(given.columns))

    def take_files(self) -> None:
        ingest_new_files(self.spark, self.lake, self.tables("landing_files"), self.tables("landing_lines"),
                         ledger_of(self.lake, self.tables("processed_files")), self.run_date, self.run_id)

    def cleanse(self, feed: str) -> None:
        run_silver(self.spark, feed, self.bronze(feed), self.lake.root, self.run_date)
        self.lake.changed(f"silver_{feed}")

    def load_logs(self) -> None:
        silvers = {f: self.lake.read(f"silver_{f}") for f in FEEDS}
        require_loaded(import_operational_logs(self.spark, self.lake, silvers, self.tables("machine_changes")), 4)

    def refresh(self) -> None:
        require_loaded(refresh_warehouse(self.spark, self.lake, self.tables("code_seeds")), 2)

    def steps(self) -> list[tuple[str, Callable[[], object]]]:
        return [("bronze", self.take_files),
                *[(f"silver_{f}", lambda f=f: self.cleanse(f)) for f in FEEDS],
                ("logs", self.load_logs), ("star", self.refresh)]

    def run(self) -> list[str]:
        return run_steps(self.lake, self.run_id, self.steps())

    def account(self) -> DataFrame:
        """Rows kept and dropped per feed on the way from bronze to facts, counted at each layer."""
        outcomes = self.lake.read("ingest_outcomes").where(F.col("run_id") == self.run_id)
        appended = {r[0]: r[1] for r in outcomes.groupBy("feed").agg(F.sum("rows_appended")).collect()}
        return reduce(DataFrame.unionByName, [self._account(f, appended.get(f, 0)) for f in FEEDS])

    def _account(self, feed: str, appended: int) -> DataFrame:
        profile = cleanse.parsing_profile(FEEDS[feed], self.bronze(feed))
        silver = self.lake.read(f"silver_{feed}")
        dated = loads.loadable(feed, silver)
        keys = F.struct(*loads.LOG_KEYS[feed]) if feed in loads.LOG_KEYS else F.struct("record_hash")
        kept = dated.agg(F.count(F.lit(1)).alias("dated"), F.count_distinct(keys).alias("keys"))
        counted = kept.first()
        silver_rows = self.lake.count(f"silver_{feed}")
        known = {"silver_rows": silver_rows, "undated_rows": silver_rows - counted["dated"],
                 "repeated_key_rows": counted["dated"] - counted["keys"],
                 "log_rows": self.lake.count(LOG_TABLE[feed]), "fact_rows": self.lake.count(FACT_TABLE[feed])}
        return profile.select(
            "feed", F.lit(appended).cast("long").alias("appended_rows"), F.col("total_rows").alias("bronze_rows"),
            F.col("without_machine").alias("bad_machine_rows"),
            (F.col("with_machine") - F.col("distinct_records")).alias("repeated_rows"),
            *[F.lit(n).cast("long").alias(name) for name, n in known.items()])
