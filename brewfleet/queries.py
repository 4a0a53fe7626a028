"""Named jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``: the session and the folder that
holds the input tables as ``<name>.parquet``.  It returns a DataFrame.  Jobs
that the flow defines as writes (silver tables, logs, the star schema, files)
run those writes into a fresh folder under the shared checkpoint folder and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.feeds import BRONZE_TABLE, FEEDS
from brewfleet.operators import (
    brewing,
    cleanse,
    dimensions,
    features,
    forecast,
    loads,
    maintenance,
    quality,
    reports,
)
from brewfleet.plans.forecasting import FeatureRun
from brewfleet.plans.star import ALL_FEEDS, Star
from brewfleet.plans.warehouse import FACT_TABLE, LOG_TABLE, REPORT_SCHEMA, Lake, ensure_machine_names
from brewfleet.plans.warehouse import import_operational_logs as import_logs
from brewfleet.plans.warehouse import refresh_warehouse as refresh
from brewfleet.plans.warehouse import reload_period as reload_days
from brewfleet.sources import landing, sinks
from brewfleet.sources.tables import new_run_dir, prepare_session, read_table

# Default parameters of the parameterised jobs.
CUTOFF = "2024-06-15"
AS_OF = "2024-07-01"
RUN_DATE = "2024-07-01"
PLANNED_FROM = "2024-06-24 00:00:00"
FIRST_RELOADED, LAST_RELOADED = "2024-03-01", "2024-03-31"
MODELS = ("linear", "tree", "forest", "mlp", "last_value")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Silver -----------------------------------------------------------------


def value_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value cleansing rejected, with the reason, stored across the four feeds."""
    s = Star(spark, data_dir)
    found = _union([cleanse.value_warnings(FEEDS[f], s.bronze(f)) for f in ALL_FEEDS])
    return Lake(spark, new_run_dir(spark, "value_warnings")).store(found, "value_warnings")


def profile_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return _union([cleanse.parsing_profile(FEEDS[f], s.bronze(f)) for f in ALL_FEEDS])


def unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return _union([quality.unseen_records(FEEDS[f], s.bronze(f), CUTOFF) for f in ALL_FEEDS])


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return _union([quality.sample_records(FEEDS[f], s.bronze(f), 5) for f in ALL_FEEDS])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return _union([quality.late_arrivals(FEEDS[f], s.bronze(f)) for f in ALL_FEEDS])


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return _union([quality.duplicate_records(FEEDS[f], s.bronze(f)) for f in ALL_FEEDS])


# Operational loads -------------------------------------------------------

def register_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the machines seen in the feeds and unknown so far to the machine names."""
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "register_machines"))
    ensure_machine_names(lake, s.machine_changes)
    names = lake.store(s.registered(), "machine_names")
    return names.join(s.machine_changes.select("machine_id"), "machine_id", "left_anti")


def _load_log(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Store one feed's silver, its log and the rows the log refuses; return the log."""
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, f"load_{feed}"))
    silver = lake.store(s.silver(feed), f"silver_{feed}")
    lake.store_new(loads.quarantined(feed, silver), f"quarantine_{feed}", ["record_hash"])
    if feed == "rinse":
        lake.write_version(loads.reload_rinse_log(silver, lake.read(LOG_TABLE[feed])), LOG_TABLE[feed])
        return lake.read(LOG_TABLE[feed])
    return lake.store(loads.load_keyed_log(feed, silver, lake.read(LOG_TABLE[feed])), LOG_TABLE[feed])


def load_product_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_log(spark, data_dir, "product")


def load_cleaning_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_log(spark, data_dir, "cleaning")


def load_info_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_log(spark, data_dir, "info")


def reload_rinse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_log(spark, data_dir, "rinse")


def quarantined_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows the logs refuse for a missing time, stored with their raw text for repair."""
    s = Star(spark, data_dir)
    refused = _union([loads.refused_records(f, s.silver(f), s.bronze(f)) for f in ALL_FEEDS])
    lake = Lake(spark, new_run_dir(spark, "quarantined_log_rows"))
    return lake.store_new(refused, "refused_records", ["feed", "record_hash"])


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for two successive loads of silver product rows split at the cutoff date."""
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "assign_ids"))
    # Numbering reads its rows more than once, so the hashes are stored and the feed is cleansed once.
    rows = lake.store(s.silver("product", ("timestamp",)).filter(F.col("timestamp").isNotNull()).select(
        "record_hash", (F.col("first_ingest_date") <= F.to_date(F.lit(CUTOFF))).alias("first")), "offered")
    b1 = lake.store(loads.assign_ids(rows.filter("first").select("record_hash"), "record_hash", 0), "first_load")
    # The second load starts above the largest id the first one issued.
    b2 = loads.assign_ids(rows.filter("not first").select("record_hash"), "record_hash", loads.max_id(b1))
    return b1.select("record_hash", F.lit(1).alias("batch"), "log_id").unionByName(
        b2.select("record_hash", F.lit(2).alias("batch"), "log_id"))


# Dimensions ----------------------------------------------------------------

def infer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).inferred()


def upsert_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).members()


def unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return dimensions.unknown_member(s.members(), spark)


def dim_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_machine()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_date()


def date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.date_hierarchy(Star(spark, data_dir).dim_date())


def status_junk_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pump-error flag pairs of the cleaning fact as a small junk dimension."""
    return dimensions.status_junk_dim(Star(spark, data_dir).fact("cleaning", numbered=False))


def machine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.machine_history(Star(spark, data_dir).machine_changes)


# Facts and reports -----------------------------------------------------------

def fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).fact("product")


def fact_rinse(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).fact("rinse")


def fact_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).fact("cleaning")


def fact_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).fact("info")


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks per day and product type, from the raw product feed through the star."""
    return reports.daily_product_counts(Star(spark, data_dir).fact("product", numbered=False))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_products(Star(spark, data_dir).fact("product"))


def labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.labelled_facts(s.fact("product"), s.dim_machine(), s.dim_date(), s.dim_time(),
                                  s.stored_members("product"))


def machine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.machine_performance(s.fact("cleaning", numbered=False), s.fact("rinse", numbered=False),
                                       s.fact("product", numbered=False))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.product_popularity(s.fact("product", numbered=False), s.stored_members("product"), k=10)


def cleaning_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cleaning_effectiveness(Star(spark, data_dir).fact("cleaning", numbered=False))


def operational_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.operational_efficiency(s.fact("product", numbered=False), s.log_rows("product"))


def maintenance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.maintenance_patterns(Star(spark, data_dir).log_rows("cleaning"), f"{AS_OF} 00:00:00")


def error_message_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error messages of each machine, to spot recurring faults before a service call."""
    return reports.error_message_trends(Star(spark, data_dir).fact("info", numbered=False))


def cleaning_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose last cleaning is too long ago, with the drinks made since."""
    s = Star(spark, data_dir)
    return reports.cleaning_overdue_alerts(s.log_rows("cleaning"), s.log_rows("product"), f"{AS_OF} 00:00:00")


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a machine sent nothing on any feed for more than a day."""
    s = Star(spark, data_dir)
    # Repeated records have equal times, so the raw deliveries serve as they are.
    events = [loads.loadable(f, cleanse.typed_rows(FEEDS[f], s.bronze(f))).select(
        "machine_id", F.col(FEEDS[f].event_time).alias("timestamp")) for f in ALL_FEEDS]
    return reports.telemetry_gaps(_union(events), f"{AS_OF} 00:00:00")


def drinks_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drinks and water use by location, for supply planning."""
    s = Star(spark, data_dir)
    return reports.drinks_by_location(s.log_rows("product"), dimensions.machine_history(s.machine_changes))


def _kept_log(spark: SparkSession, data_dir: str, feed: str, job: str,
              columns: tuple[str, ...] | None = None) -> DataFrame:
    """One feed's log rows, stored, for reports that read them more than once; see ``Star.log_rows``."""
    return Lake(spark, new_run_dir(spark, job)).store(Star(spark, data_dir).log_rows(feed, columns), LOG_TABLE[feed])


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_metrics(Star(spark, data_dir).log_rows("product"))


def brewing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks whose readings lie far outside the machine's recent norm, so that faults show early."""
    return brewing.brewing_anomalies(_kept_log(spark, data_dir, "product", "brewing_anomalies"))


def quality_since_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brewing readings by the days since a machine's last cleaning, to choose the cleaning interval."""
    readings = ("ext_time", "press_final", "water_temp")
    return brewing.quality_since_cleaning(_kept_log(spark, data_dir, "product", "quality_since_cleaning", readings),
                                          _kept_log(spark, data_dir, "cleaning", "quality_since_cleaning", ()))


def usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.usage_patterns(s.fact("product", numbered=False), s.dim_time())


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.fleet_daily_summary(*[s.fact(f, numbered=False, columns=c) for f, c in (
        ("product", ("stopped",)), ("cleaning", ()), ("rinse", None), ("info", ()))])


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.approx_active_machines({f: s.silver(f) for f in ALL_FEEDS})


def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_quality_quantiles(Star(spark, data_dir).log_rows("product"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return reports.load_history(s.table("agent_job_runs"), s.table("agent_jobs"),
                                name_pattern="Fleet%", days_back=7, as_of=AS_OF)


# Landing folder ---------------------------------------------------------------

def _landing(spark: SparkSession, data_dir: str):
    s = Star(spark, data_dir)
    return s, s.table("landing_files"), s.table("landing_lines"), s.table("processed_files")


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, _, _ = _landing(spark, data_dir)
    return landing.discover_files(listing)


def route_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, _, _ = _landing(spark, data_dir)
    return landing.route_feeds(landing.discover_files(listing))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, _, ledger = _landing(spark, data_dir)
    return landing.new_files(landing.route_feeds(landing.discover_files(listing)), ledger)


def _new_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, lines, ledger = _landing(spark, data_dir)
    new = landing.new_files(landing.route_feeds(landing.discover_files(listing)), ledger)
    return landing.classified_lines(lines, new)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_lines(_new_classified(spark, data_dir))


def bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.bind_by_header(_new_classified(spark, data_dir))


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, lines, ledger = _landing(spark, data_dir)
    discovered = landing.discover_files(listing)
    routed = landing.route_feeds(discovered)
    classified = landing.classified_lines(lines, routed.select("file_name", "feed"))
    return landing.file_outcomes(routed, ledger, classified)


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, lines, _ = _landing(spark, data_dir)
    return landing.profile_lines(landing.discover_files(listing), lines)


def parse_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_positional(landing.scan_lines(_new_classified(spark, data_dir)))


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take new landing files once into bronze tables of a fresh lake; per-file outcomes."""
    from brewfleet.plans.ingest import ingest_new_files, ledger_of

    _, listing, lines, ledger = _landing(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "landing_to_bronze"))
    return ingest_new_files(spark, lake, listing, lines, ledger_of(lake, ledger), RUN_DATE, "run-1")


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take all new landing files through every layer to the star; rows kept and dropped per feed."""
    from brewfleet.plans.full_run import FullRun

    run = FullRun(Lake(spark, new_run_dir(spark, "landing_to_warehouse")), Star(spark, data_dir).table, "run-1", RUN_DATE)
    run.run()
    return run.account()


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows dropped for their machine id and landing lines with too few fields."""
    s = Star(spark, data_dir)
    bronze = [cleanse.rejected_bronze(FEEDS[f], s.bronze(f)) for f in ALL_FEEDS]
    short = landing.bound_lines(_new_classified(spark, data_dir)).filter(
        F.col("header").isNotNull() & ~F.col("bound")).select(
        "feed", F.col("file_name").alias("source"), "line_no", F.col("line").alias("raw"),
        F.lit("short_line").alias("reason"))
    lake = Lake(spark, new_run_dir(spark, "rejected_rows"))
    return lake.store(_union(bronze + [short]), "rejected_rows")


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative row and file counts of each bronze feed per ingest day, from the stored snapshots."""
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "daily_snapshot"))
    out = []
    for f in ALL_FEEDS:
        stored = sinks.store_snapshots(s.bronze(f), lake.path(f"snapshots/bronze_{f}"))
        out.append(sinks.snapshot_counts(stored, f))
    return _union(out)


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver rinse table as ';' text; the lines of the exported file, numbered."""
    columns = FEEDS["rinse"].silver_columns
    path = new_run_dir(spark, "export_delimited") + "/rinse_history"
    sinks.write_delimited(Star(spark, data_dir).silver_out("rinse"), columns, "record_hash", path)
    return sinks.exported_lines(spark, path, columns)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every feed, operational, dimension and fact table empty, if missing."""
    from brewfleet.plans.schemas import declared_schemas

    lake_dir = new_run_dir(spark, "lake")
    return sinks.ensure_tables(spark, lake_dir, declared_schemas(spark, data_dir))


# Stored flow --------------------------------------------------------------------

def _stored_silver(spark: SparkSession, data_dir: str, lake: Lake) -> dict[str, DataFrame]:
    s = Star(spark, data_dir)
    out = {}
    for f in ALL_FEEDS:
        lake.append(s.silver(f), f"silver_{f}")
        out[f] = lake.read(f"silver_{f}")
    return out


def import_operational_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "import"))
    silvers = _stored_silver(spark, data_dir, lake)
    rows = import_logs(spark, lake, silvers, s.machine_changes)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _built_lake(spark: SparkSession, data_dir: str, job: str) -> Lake:
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, job))
    silvers = _stored_silver(spark, data_dir, lake)
    import_logs(spark, lake, silvers, s.machine_changes)
    refresh(spark, lake, s.code_seeds)
    return lake


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "refresh"))
    silvers = _stored_silver(spark, data_dir, lake)
    import_logs(spark, lake, silvers, s.machine_changes)
    rows = refresh(spark, lake, s.code_seeds)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def reload_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored facts of a period by what the logs say, leaving all other days."""
    lake = _built_lake(spark, data_dir, "reload_period")
    return reload_days(lake, Star(spark, data_dir).code_seeds, FIRST_RELOADED, LAST_RELOADED)


def _lake_tables(lake: Lake):
    logs = {f: lake.read(LOG_TABLE[f]) for f in ALL_FEEDS}
    fcts = {f: lake.read(FACT_TABLE[f]) for f in ALL_FEEDS}
    return logs, fcts


# Features and forecasts ------------------------------------------------------------

def buckets_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.buckets_5min(Star(spark, data_dir).log_rows("product"))


def buckets_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return features.buckets_hourly(s.log_rows("cleaning"), s.log_rows("rinse"))


def align_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return features.align_feeds(s.log_rows("product", ("ext_time",)), s.log_rows("rinse", ()),
                                s.log_rows("cleaning", ()), s.log_rows("info", ()))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.series_output(FeatureRun(spark, data_dir, "fill_gaps").dense)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_output(FeatureRun(spark, data_dir, "lag_features").lagged)


def split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "split_series").split.select("machine_id", "bucket_start", "split")


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "normalize_features").normalized


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "forecast_linear").predictions("linear")


def forecast_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "forecast_tree").predictions("tree")


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "forecast_forest").predictions("forest")


def forecast_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "forecast_mlp").predictions("mlp")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeatureRun(spark, data_dir, "compare_models")
    return forecast.compare_models({m: run.predictions(m) for m in MODELS})


def forecast_accuracy_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of every model on each machine, which the fleet average would hide."""
    run = FeatureRun(spark, data_dir, "forecast_accuracy")
    return forecast.errors_by_machine({m: run.predictions(m) for m in MODELS})


def forecast_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks and water of each machine's next five minutes, as a table and as JSON files."""
    lake = Lake(spark, new_run_dir(spark, "forecast_5min"))
    buckets = lake.store(features.buckets_5min(Star(spark, data_dir).log_rows("product")), "buckets")
    lags = lake.store(forecast.five_minute_lags(buckets), "lags")
    models = forecast.train_five_minute_models(forecast.five_minute_training(buckets, lags), lake.path("models"))
    out = lake.store(forecast.publish_five_minutes(forecast.score_five_minutes(lags, models)), "forecasts")
    out.select("json").write.text(lake.path("forecasts_json"))
    return out


def forecast_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanings, rinses and errors to expect of each machine in every hour of the coming week."""
    s = Star(spark, data_dir)
    lake = Lake(spark, new_run_dir(spark, "forecast_maintenance"))
    events = maintenance.maintenance_events(*[s.log_rows(f) for f in ("cleaning", "rinse", "info")])
    rates = lake.store(maintenance.weekly_rates(lake.store(events, "events"), PLANNED_FROM), "rates")
    return lake.store(maintenance.expected_events(rates, maintenance.train_rates(rates, lake.path("models"))), "forecasts")


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureRun(spark, data_dir, "forecast_targets").target_forecasts()


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per machine and hour, written as a table and as JSON files."""
    run = FeatureRun(spark, data_dir, "publish_forecasts")
    wide = forecast.publish(run.target_forecasts())
    wide.write.mode("overwrite").parquet(f"{run.dir}/published")
    stored = spark.read.parquet(f"{run.dir}/published")
    stored.select("json").write.mode("overwrite").text(f"{run.dir}/published_json")
    return stored


# Streams ---------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return f"{root}/lake", f"{root}/checkpoint"
