"""Landing folder -> bronze: take each new file once, bind by its own header.

One run (or one streaming micro-batch) decides each new file's outcome,
appends the bound rows to the feed's bronze table, and only then records the
merged and empty files in the ledger.  Malformed files stay unrecorded and are
retried by a later run.  The outcome of every run is kept in an append-only
table, so the returned result never depends on the ledger it just updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.plans.warehouse import Lake
from brewfleet.sources import landing, sinks

OUTCOME_COLUMNS = ["file_name", "feed", "status", "rows_appended"]


def ingest_new_files(spark: SparkSession, lake: Lake, listing: DataFrame, lines: DataFrame,
                     ledger: DataFrame, run_date: str, run_id: str) -> DataFrame:
    """Run one ingest over the files of ``listing`` that the ledger lacks.

    ledger: names already taken (the given ledger plus the lake's own).
    Returns this run's outcomes, read back from the stored outcome table.
    """
    discovered = landing.discover_files(listing)
    routed = landing.route_feeds(discovered)
    new = landing.new_files(routed, ledger)
    classified = landing.classified_lines(lines, new)
    outcomes = landing.file_outcomes(routed.join(new.select("file_name"), "file_name"), ledger.limit(0),
                                     classified)
    outcomes = outcomes.select(
        "file_name", "feed", "status",
        F.when(F.col("status") == "merged", F.col("bound_rows")).otherwise(0).cast("bigint")
        .alias("rows_appended"),
        F.lit(run_id).alias("run_id"),
    )
    # A run that is started again keeps what it found out about files it has taken since.
    lake.store_new(outcomes, "ingest_outcomes", ["run_id", "file_name"])
    this_run = lake.read("ingest_outcomes").filter(F.col("run_id") == run_id)

    bound = landing.bind_by_header(classified)
    merged = this_run.filter(F.col("status") == "merged").select("file_name")
    for feed in FEEDS:
        rows = landing.bronze_rows(bound.join(merged, "file_name", "left_semi"), feed, run_date)
        before = lake.read(f"bronze_{feed}")
        if before is not None:
            # A run that stopped before the ledger was written has stored these files already.
            rows = rows.join(before.select("source_file").distinct(), "source_file", "left_anti").select(rows.columns)
        lake.append(rows, f"bronze_{feed}", partition_by=["ingest_date"])

    done = this_run.filter(F.col("status").isin("merged", "empty")).select("file_name")
    lake.append(done, "processed_files")

    for feed in FEEDS:
        stored, snapshots = lake.read(f"bronze_{feed}"), lake.read(f"snapshots/bronze_{feed}")
        if stored is not None:
            if snapshots is not None:
                # The last stored day may have grown, and a stopped run may have left out later ones.
                last = snapshots.agg(F.max("snapshot_date")).first()[0]
                stored = stored.where(F.col("ingest_date") >= F.lit(last))
            sinks.store_snapshots(stored, lake.path(f"snapshots/bronze_{feed}"))
            lake.changed(f"snapshots/bronze_{feed}")
    return this_run.select(*OUTCOME_COLUMNS)


def ledger_of(lake: Lake, given: DataFrame) -> DataFrame:
    """Names taken so far: the given ledger plus names this lake recorded."""
    own = lake.read("processed_files")
    names = given.select("file_name")
    return names if own is None else names.unionByName(own.select("file_name"))
