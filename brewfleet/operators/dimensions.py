"""Dimensions of the star schema: machines, calendar, minute of day, code lists.

Dimensions are small and bounded (by days, minutes or code domains), so they
are built with ordinary DataFrame operations and joined by broadcast where
their bound is known.  Merges are written as anti-join plus union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewfleet.functions.values import calendar_date_id, strip_ws

# The ten code lists of the star schema.
LIST_NAMES = (
    "product_type", "powder_status", "tabs_status", "detergent_status", "rinse_type",
    "rinse_status", "nozzle_status", "bean_hopper", "outlet_side", "stopped",
)

# Calendar built by default, extended to cover every event date.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2025-12-31"
# Fixed holidays as (month, day): New Year's Day, 4 July, Christmas Day.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


@dataclass(frozen=True)
class CodeBinding:
    """A code column of a feed and the list that labels it.

    null_default: value for NULL (None: NULL codes are not inferred as members;
    facts then use ``fact_default``).  fallback: fact key when the list lacks
    the code.  bounded: the column is range-checked in silver, so the list's
    size has a fixed bound and may always be broadcast.
    """

    feed: str
    column: str
    list_name: str
    null_default: int | None
    fallback: int
    fact_column: str
    word: str
    bounded: bool
    fact_default: int | None = None

    @property
    def default_for_fact(self) -> int:
        return self.null_default if self.null_default is not None else self.fact_default


CODE_BINDINGS: tuple[CodeBinding, ...] = (
    CodeBinding("product", "prod_type", "product_type", 255, 0, "product_type_id", "Type", False),
    CodeBinding("product", "bean_hopper", "bean_hopper", 255, 255, "bean_hopper_id", "Hopper", False),
    CodeBinding("product", "outlet_side", "outlet_side", None, 0, "outlet_side_id", "Outlet", False, 0),
    CodeBinding("product", "stopped", "stopped", None, 0, "stopped_id", "Stopped", False, 0),
    CodeBinding("cleaning", "powder_clean_status", "powder_status", 0, 0, "powder_clean_status_id",
                "Powder Status", True),
    CodeBinding("cleaning", "tabs_status_left", "tabs_status", 2, 2, "tabs_status_left_id",
                "Tabs Status", True),
    CodeBinding("cleaning", "tabs_status_right", "tabs_status", 2, 2, "tabs_status_right_id",
                "Tabs Status", True),
    CodeBinding("cleaning", "detergent_status_left", "detergent_status", 0, 0,
                "detergent_status_left_id", "Status", True),
    CodeBinding("cleaning", "detergent_status_right", "detergent_status", 0, 0,
                "detergent_status_right_id", "Status", True),
    CodeBinding("rinse", "rinse_type", "rinse_type", 255, 0, "rinse_type_id", "Rinse Type", True),
    CodeBinding("rinse", "status_left", "rinse_status", 0, 0, "status_left_id", "Status", True),
    CodeBinding("rinse", "status_right", "rinse_status", 0, 0, "status_right_id", "Status", True),
    CodeBinding("rinse", "nozzle_status_left", "nozzle_status", 0, 0, "nozzle_status_left_id",
                "Nozzle Status", True),
    CodeBinding("rinse", "nozzle_status_right", "nozzle_status", 0, 0, "nozzle_status_right_id",
                "Nozzle Status", True),
)

MEMBER_COLUMNS = ["list_name", "code", "label", "description"]


def bindings_for(feed: str) -> list[CodeBinding]:
    return [b for b in CODE_BINDINGS if b.feed == feed]


def seeds_as_members(code_seeds: DataFrame) -> DataFrame:
    return code_seeds.select(
        "list_name", F.col("code").cast("int"), "label", "description"
    ).dropDuplicates(["list_name", "code"])


def infer_members(silvers: dict[str, DataFrame], code_seeds: DataFrame) -> DataFrame:
    """Members for codes that occur in silver (after NULL defaults) but are not seeded."""
    parts = []
    for feed, df in silvers.items():
        binds = bindings_for(feed)
        if not binds:
            continue
        items = []
        for b in binds:
            code = F.col(b.column).cast("int")
            if b.null_default is not None:
                code = F.coalesce(code, F.lit(b.null_default))
            items.append(F.struct(F.lit(b.list_name).alias("list_name"), code.alias("code"),
                                  F.lit(b.word).alias("word")))
        # One row per (row, code column); partial aggregation keeps this cheap.
        codes = df.select(F.inline(F.array(*items))).filter(F.col("code").isNotNull()).distinct()
        parts.append(codes)
    if not parts:
        return seeds_as_members(code_seeds).limit(0)
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    seeded = code_seeds.select("list_name", F.col("code").cast("int").alias("code"))
    new = found.join(F.broadcast(seeded), ["list_name", "code"], "left_anti")
    return new.select(
        "list_name",
        "code",
        F.concat(F.lit("Auto-added "), F.col("word"), F.lit(" "), F.col("code").cast("string")).alias("label"),
        F.when(F.col("list_name") == "product_type",
               F.concat(F.lit("Automatically added product type "), F.col("code").cast("string")))
        .alias("description"),
    ).distinct()


def upsert_lookups(code_seeds: DataFrame, existing: DataFrame) -> DataFrame:
    """Seed labels win, other members keep theirs, nothing is deleted."""
    seeds = seeds_as_members(code_seeds)
    keep = existing.select(*MEMBER_COLUMNS).join(
        seeds.select("list_name", "code"), ["list_name", "code"], "left_anti")
    return seeds.unionByName(keep)


def unknown_member(members: DataFrame, spark: SparkSession) -> DataFrame:
    """Add code 0 'Unknown' to each of the ten lists that lacks a code 0."""
    defaults = spark.createDataFrame(
        [(n, 0, "Unknown", f"Default value for unknown {n.replace('_', ' ')}") for n in LIST_NAMES],
        "list_name string, code int, label string, description string",
    )
    missing = defaults.join(members.filter(F.col("code") == 0).select("list_name"), "list_name", "left_anti")
    return members.select(*MEMBER_COLUMNS).unionByName(missing)


def event_dates(silvers: dict[str, DataFrame]) -> DataFrame:
    """Distinct dates of the event timestamps across silver feeds."""
    from brewfleet.feeds import FEEDS

    out = None
    for feed, df in silvers.items():
        for c in FEEDS[feed].time_columns[:1]:
            d = df.select(F.to_date(F.col(c)).alias("d")).filter(F.col("d").isNotNull()).distinct()
            out = d if out is None else out.unionByName(d)
    return out


def dim_date(dates: DataFrame | None, spark: SparkSession) -> DataFrame:
    """One row per day from the earlier of 2022-01-01 and the first event date to
    the later of 2025-12-31 and the last event date."""
    lo, hi = F.to_date(F.lit(CALENDAR_START)), F.to_date(F.lit(CALENDAR_END))
    if dates is None:
        bounds = spark.range(1).select(lo.alias("lo"), hi.alias("hi"))
    else:
        bounds = dates.agg(F.min("d").alias("a"), F.max("d").alias("b")).select(
            F.least(F.coalesce("a", lo), lo).alias("lo"),
            F.greatest(F.coalesce("b", hi), hi).alias("hi"),
        )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    hol = F.lit(False)
    for m, dd in HOLIDAYS:
        hol = hol | ((F.month(d) == m) & (F.dayofmonth(d) == dd))
    return days.select(
        calendar_date_id(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        hol.alias("is_holiday"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day with hour, minute, AM/PM and work shift."""
    t = spark.range(1440).select(F.col("id").cast("int").alias("time_id"))
    h = (F.col("time_id") / 60).cast("int")
    m = F.col("time_id") % 60
    return t.select(
        "time_id",
        F.format_string("%02d:%02d:00", h, m).alias("full_time"),
        h.alias("hour"),
        m.cast("int").alias("minute"),
        F.lit(0).alias("second"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        F.when((h >= 6) & (h < 14), "Morning").when((h >= 14) & (h < 22), "Evening")
        .otherwise("Night").alias("shift"),
    )


def date_hierarchy(dates: DataFrame) -> DataFrame:
    """Calendar rows plus ISO week, month name, quarter name and year-month."""
    d = F.col("full_date")
    return dates.select(
        "date_id",
        "full_date",
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


MACHINE_DIM_COLUMNS = ["machine_id", "machine_name", "machine_type", "installation_date",
                       "manufacturer", "model", "location"]


def dim_machine(names: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert-only machine dimension: new machines are added, names never change."""
    rows = names.select(F.col("machine_id").cast("int"), F.col("name").alias("machine_name")) \
        .dropDuplicates(["machine_id"])
    rows = rows.select(
        "machine_id", "machine_name",
        F.lit(None).cast("string").alias("machine_type"),
        F.lit(None).cast("date").alias("installation_date"),
        F.lit(None).cast("string").alias("manufacturer"),
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("location"),
    )
    if existing is None:
        return rows
    new = rows.join(existing.select("machine_id"), "machine_id", "left_anti")
    return existing.select(*MACHINE_DIM_COLUMNS).unionByName(new)


HISTORY_ATTRS = ["machine_name", "machine_type", "manufacturer", "model", "location",
                 "installation_date"]


def machine_history(changes: DataFrame) -> DataFrame:
    """Type-2 history: a new version at each change that alters a tracked attribute.

    Windows are partitioned by machine; a machine's change log is master data
    (a handful of rows per machine), never event volume.
    """
    rows = changes.dropDuplicates().withColumn("machine_name", strip_ws(F.col("machine_name")))
    order = [F.col("changed_at").asc(), F.col("location").asc_nulls_first(),
             F.col("machine_name").asc_nulls_first()]
    w = Window.partitionBy("machine_id").orderBy(*order)
    attrs = F.struct(*HISTORY_ATTRS)
    prev = F.lag(attrs).over(w)
    rows = rows.withColumn("_starts", prev.isNull() | ~prev.eqNullSafe(attrs))
    rows = rows.withColumn("_version", F.sum(F.col("_starts").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = rows.filter("_starts").select(
        "machine_id", "_version", F.col("changed_at").alias("effective_from"), *HISTORY_ATTRS)
    wv = Window.partitionBy("machine_id").orderBy("_version")
    nxt = F.lead("effective_from").over(wv)
    return versions.select(
        F.col("machine_id").cast("int"),
        F.col("effective_from").cast("timestamp_ntz"),
        nxt.cast("timestamp_ntz").alias("effective_to"),
        nxt.isNull().alias("is_current"),
        *HISTORY_ATTRS,
    )


def status_junk_dim(fact_cleaning: DataFrame) -> DataFrame:
    """One member per pair of pump-error flags seen in the cleaning fact.

    status_id = 2 * left + right (each flag 0 or 1), with a readable label and
    the number of cycles holding the pair; aggregated with partial aggregation.
    """
    left = F.col("milk_pump_error_left").cast("int")
    right = F.col("milk_pump_error_right").cast("int")
    pairs = fact_cleaning.groupBy(left.alias("pump_error_left"), right.alias("pump_error_right")).agg(
        F.count(F.lit(1)).alias("cycles"))

    def word(c: str) -> F.Column:
        return F.when(F.col(c) == 1, "error").otherwise("ok")

    return pairs.select(
        (F.col("pump_error_left") * 2 + F.col("pump_error_right")).alias("status_id"),
        (F.col("pump_error_left") == 1).alias("pump_error_left"),
        (F.col("pump_error_right") == 1).alias("pump_error_right"),
        F.concat(F.lit("left "), word("pump_error_left"), F.lit(", right "), word("pump_error_right"))
        .alias("label"),
        "cycles",
    )
