"""Fleet reports over the star schema and the operational logs.

Every report is a grouped aggregation (partial aggregation first, so a busy
machine or a popular product never concentrates raw rows on one reducer),
joined to small dimensions by broadcast.  Ranked reports rank the small
aggregate, never the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewfleet.functions.values import epoch_seconds, strip_ws


def _n() -> F.Column:
    return F.count(F.lit(1))


def daily_product_counts(fact_product: DataFrame) -> DataFrame:
    """Drinks per day and product type."""
    return fact_product.groupBy("date_id", "product_type_id").agg(_n().alias("product_count"))


def current_products(fact_product: DataFrame, from_date_id: int = 20240101) -> DataFrame:
    return fact_product.filter(F.col("date_id") >= from_date_id).select(
        "production_id", "record_hash", "machine_id", "date_id", "time_id",
        "product_type_id", "stopped_id")


def labelled_facts(fact_product: DataFrame, dim_machine: DataFrame, dim_date: DataFrame,
                   dim_time: DataFrame, members: DataFrame) -> DataFrame:
    """Product facts with readable labels; a missing dimension row gives NULL."""
    f = fact_product.alias("f")
    out = f.join(F.broadcast(dim_date.select("date_id", "full_date", "is_weekend")), "date_id", "left")
    out = out.join(F.broadcast(dim_time.select("time_id", "shift")), "time_id", "left")
    out = out.join(dim_machine.select("machine_id", "machine_name"), "machine_id", "left")
    for col, lst in (("product_type_id", "product_type"), ("bean_hopper_id", "bean_hopper"),
                     ("outlet_side_id", "outlet_side"), ("stopped_id", "stopped")):
        lab = members.filter(F.col("list_name") == lst).select(
            F.col("code").alias(f"_k_{lst}"), F.col("label").alias(lst))
        out = out.join(lab, out[col] == lab[f"_k_{lst}"], "left").drop(f"_k_{lst}")
    return out.select("production_id", "record_hash", "machine_name", "full_date", "is_weekend",
                      "shift", "product_type", "bean_hopper", "outlet_side", "stopped")


def machine_performance(fact_cleaning: DataFrame, fact_rinse: DataFrame,
                        fact_product: DataFrame) -> DataFrame:
    """Cleanings, rinses and drinks per machine (one union, one aggregation)."""
    tagged = (
        fact_cleaning.select("machine_id", F.lit(0).alias("k"))
        .unionByName(fact_rinse.select("machine_id", F.lit(1).alias("k")))
        .unionByName(fact_product.select("machine_id", F.lit(2).alias("k")))
    )
    return tagged.groupBy("machine_id").agg(
        F.count_if(F.col("k") == 0).alias("cleaning_count"),
        F.count_if(F.col("k") == 1).alias("rinse_count"),
        F.count_if(F.col("k") == 2).alias("product_count"),
    )


def product_popularity(fact_product: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """Top-k product types by drinks, with share of all drinks."""
    counts = fact_product.groupBy("product_type_id").agg(_n().alias("product_count"))
    w_all = Window.partitionBy()
    ranked = counts.select(
        "product_type_id", "product_count",
        (F.col("product_count") / F.sum("product_count").over(w_all)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("product_count"), "product_type_id")).alias("rank"),
    ).filter(F.col("rank") <= k)
    labels = members.filter(F.col("list_name") == "product_type").select(
        F.col("code").alias("product_type_id"), "label")
    # Product codes carry no range check, so their label list has no fixed bound:
    # adaptive execution picks the join from its runtime size.
    return ranked.join(labels, "product_type_id", "left").select(
        F.col("rank").cast("int"), "product_type_id", "label", "product_count",
        F.col("share").cast("double"))


def cleaning_effectiveness(fact_cleaning: DataFrame) -> DataFrame:
    n = _n()
    pump_ok = ~(F.col("milk_pump_error_left") | F.col("milk_pump_error_right"))
    tabs_ok = ~(F.col("tabs_status_left_id").isin(3, 6) | F.col("tabs_status_right_id").isin(3, 6))
    det_bad = [3, 6, 7, 8]
    det_ok = ~(F.col("detergent_status_left_id").isin(*det_bad)
               | F.col("detergent_status_right_id").isin(*det_bad))
    return fact_cleaning.groupBy("machine_id").agg(
        n.alias("cycles"),
        F.avg("cleaning_duration_minutes").cast("double").alias("mean_duration_minutes"),
        (F.count_if(pump_ok) / n).alias("share_no_pump_error"),
        (F.count_if(tabs_ok) / n).alias("share_tabs_ok"),
        (F.count_if(det_ok) / n).alias("share_detergent_ok"),
    )


def operational_efficiency(fact_product: DataFrame, product_log: DataFrame) -> DataFrame:
    """How drinks end per machine; mean extraction time from the log (NULLs skipped).

    Every fact comes from one log row, so both sides are first reduced to one
    row per machine and only those small results are joined.
    """
    n = _n()
    ends = fact_product.groupBy("machine_id").agg(
        n.alias("products"),
        (F.count_if(F.col("stopped_id") == 0) / n).alias("share_finished"),
        (F.count_if(F.col("stopped_id") == 1) / n).alias("share_stopped"),
        (F.count_if(F.col("stopped_id").isin(2, 3)) / n).alias("share_aborted"),
    )
    ext = product_log.groupBy("machine_id").agg(F.avg("ext_time").alias("mean_ext_time"))
    return ends.join(ext, "machine_id", "left")


def maintenance_patterns(cleaning_log: DataFrame, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Cleaning frequency and next due time per machine.

    The mean gap between consecutive starts telescopes to (last - first) / (n - 1),
    so this is a plain aggregation: no per-machine window over all cleanings.
    """
    ts = F.col("timestamp_start")
    agg = cleaning_log.groupBy("machine_id").agg(
        _n().alias("cleanings"),
        F.max(ts).alias("last_cleaning"),
        F.min(ts).alias("_first"),
    )
    span_s = epoch_seconds(F.col("last_cleaning")) - epoch_seconds(F.col("_first"))
    many = F.col("cleanings") > 1
    out = agg.withColumn(
        "mean_gap_hours", F.when(many, span_s / 3600.0 / (F.col("cleanings") - 1)))
    secs = F.when(many, F.floor(span_s / (F.col("cleanings") - 1)))
    out = out.withColumn("next_due", F.timestamp_add("SECOND", secs, F.col("last_cleaning")))
    out = out.withColumn("overdue", F.coalesce(
        F.col("next_due") < F.lit(as_of).cast("timestamp_ntz"), F.lit(False)))
    rank = F.row_number().over(Window.orderBy(F.desc("cleanings"), "machine_id"))
    return out.select("machine_id", "cleanings", "last_cleaning", "mean_gap_hours", "next_due",
                      "overdue", rank.cast("int").alias("rank"))


def quality_metrics(product_log: DataFrame) -> DataFrame:
    aggs = [_n().alias("rows")]
    for c in ("water_temp", "boiler_temp", "press_final"):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}"),
                 F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"sd_{c}")]
    out = product_log.groupBy(
        "machine_id", F.coalesce(F.col("prod_type"), F.lit(255)).alias("product_type")).agg(*aggs)
    cols = ["machine_id", "product_type", "rows"]
    for c in ("water_temp", "boiler_temp", "press_final"):
        cols += [f"n_{c}", f"min_{c}", f"max_{c}", f"mean_{c}",
                 F.when(F.col(f"n_{c}") >= 2, F.col(f"sd_{c}")).alias(f"sd_{c}")]
    return out.select(*cols)


def usage_patterns(fact_product: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Drinks and active machines by ISO weekday and hour, with the hour's shift."""
    day = F.make_date(F.expr("date_id div 10000").cast("int"), F.expr("date_id div 100 % 100").cast("int"),
                      F.col("date_id") % 100)
    f = fact_product.select("machine_id", (F.weekday(day) + 1).alias("weekday"),
                            (F.col("time_id") / 60).cast("int").alias("hour"))
    agg = f.groupBy("weekday", "hour").agg(_n().alias("product_count"),
                                           F.count_distinct("machine_id").alias("machines"))
    shifts = dim_time.filter(F.col("minute") == 0).select("hour", "shift")
    return agg.join(F.broadcast(shifts), "hour", "left").select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"), "shift", "product_count", "machines")


def fleet_daily_summary(fact_product: DataFrame, fact_cleaning: DataFrame, fact_rinse: DataFrame,
                        fact_info: DataFrame) -> DataFrame:
    typ = F.upper(strip_ws(F.col("typography")))
    tagged = (
        fact_product.select("machine_id", "date_id", F.lit(0).alias("k"),
                            F.col("stopped_id").isin(2, 3).alias("x"))
        .unionByName(fact_cleaning.select("machine_id", "date_id", F.lit(1).alias("k"),
                                          F.lit(False).alias("x")))
        .unionByName(fact_rinse.select("machine_id", "date_id", F.lit(2).alias("k"),
                                       F.lit(False).alias("x")))
        .unionByName(fact_info.select("machine_id", "date_id", F.lit(3).alias("k"),
                                      F.coalesce(typ == "E", F.lit(False)).alias("x")))
    )
    k, x = F.col("k"), F.col("x")
    return tagged.groupBy("machine_id", "date_id").agg(
        F.count_if(k == 0).alias("products"),
        F.count_if((k == 0) & x).alias("aborted_products"),
        F.count_if(k == 1).alias("cleanings"),
        F.count_if(k == 2).alias("rinses"),
        F.count_if(k == 3).alias("messages"),
        F.count_if((k == 3) & x).alias("error_messages"),
    )


def approx_active_machines(silvers: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per feed and day: HyperLogLog++ estimate of distinct machines, exact row count."""
    from brewfleet.feeds import FEEDS

    out = None
    for feed, df in silvers.items():
        t = F.col(FEEDS[feed].event_time)
        part = df.filter(t.isNotNull()).groupBy(F.to_date(t).alias("event_date")).agg(
            F.approx_count_distinct("machine_id", rsd).alias("machines_estimate"),
            _n().alias("rows"),
        ).select(F.lit(feed).alias("feed"), "event_date", "machines_estimate", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def approx_quality_quantiles(product_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine: approximate median and 95th percentile of two readings."""
    aggs = []
    for c in ("ext_time", "water_temp"):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"),
                 F.percentile_approx(x, [0.5, 0.95], accuracy).alias(f"_q_{c}")]
    out = product_log.groupBy("machine_id").agg(*aggs)
    cols = ["machine_id"]
    for c in ("ext_time", "water_temp"):
        cols += [f"n_{c}", F.get(F.col(f"_q_{c}"), 0).alias(f"p50_{c}"),
                 F.get(F.col(f"_q_{c}"), 1).alias(f"p95_{c}")]
    return out.select(*cols).filter((F.col("n_ext_time") > 0) | (F.col("n_water_temp") > 0))


def load_history(runs: DataFrame, jobs: DataFrame, name_pattern: str = "Fleet%",
                 days_back: int = 7, as_of: str = "2024-07-01") -> DataFrame:
    """Recent runs of matching jobs, newest first, with readable status and duration."""
    since = F.date_sub(F.to_date(F.lit(as_of)), days_back)
    run_day = F.to_date(F.col("run_date").cast("string"), "yyyyMMdd")
    j = jobs.select("job_id", F.col("name").alias("job_name"))
    r = runs.join(F.broadcast(j), "job_id", "inner").filter(
        F.col("job_name").like(name_pattern) & (run_day >= since))
    status = (F.when(F.col("run_status") == 0, "Failed").when(F.col("run_status") == 1, "Succeeded")
              .when(F.col("run_status") == 2, "Retry").when(F.col("run_status") == 3, "Canceled")
              .when(F.col("run_status") == 4, "In Progress").otherwise("Unknown"))
    t = F.col("run_time")
    start = F.format_string("%s %02d:%02d:%02d", F.date_format(run_day, "yyyy-MM-dd"),
                            (t / 10000).cast("int"), ((t / 100) % 100).cast("int"), (t % 100).cast("int"))
    d = F.col("run_duration")
    secs = (d / 10000).cast("int") * 3600 + ((d / 100) % 100).cast("int") * 60 + (d % 100).cast("int")
    return r.select(
        F.col("run_id").cast("bigint"), "job_name", F.col("step_id").cast("int"),
        status.alias("status"), start.alias("run_start"), secs.cast("int").alias("duration_seconds"),
        "message",
    ).orderBy(F.desc("run_start"), F.desc("run_id"))


def error_message_trends(fact_info: DataFrame) -> DataFrame:
    """Error messages per machine, week and message number, beside the week before.

    Weeks start on Monday.  Facts are summed first; only the sums are joined.
    """
    day = F.make_date(F.floor(F.col("date_id") / 10000).cast("int"),
                      (F.floor(F.col("date_id") / 100) % 100).cast("int"), (F.col("date_id") % 100).cast("int"))
    weekly = (fact_info.where(F.upper(strip_ws(F.col("typography"))) == "E")
              .groupBy("machine_id", F.date_sub(day, F.weekday(day)).alias("week_start"), "number")
              .agg(_n().alias("errors")))
    before = weekly.select("machine_id", F.date_add("week_start", 7).alias("week_start"), "number",
                           F.col("errors").alias("_before"))
    return weekly.join(before, ["machine_id", "week_start", "number"], "left").select(
        "machine_id", "week_start", "number", "errors", F.coalesce("_before", F.lit(0)).alias("previous_errors"))


def cleaning_overdue_alerts(cleaning_log: DataFrame, product_log: DataFrame,
                            as_of: str = "2024-07-01 00:00:00", threshold_hours: float = 24) -> DataFrame:
    """Machines whose last cleaning started more than ``threshold_hours`` before ``as_of``.

    A machine with drinks but no cleaning is overdue too.  ``drinks_since`` counts the
    drinks made after the last cleaning, up to ``as_of``.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    last = (cleaning_log.where(F.col("timestamp_start") <= end).groupBy("machine_id")
            .agg(F.max("timestamp_start").alias("last_cleaning")))
    hours = (epoch_seconds(end) - epoch_seconds(F.col("last_cleaning"))) / 3600.0
    drinks = product_log.where(F.col("timestamp") <= end).select("machine_id", "timestamp").join(
        last, "machine_id", "left")
    since = drinks.groupBy("machine_id").agg(F.count_if(
        F.col("last_cleaning").isNull() | (F.col("timestamp") > F.col("last_cleaning"))).alias("_drinks"))
    return (last.join(since, "machine_id", "full").withColumn("hours_since", hours)
            .where(F.col("last_cleaning").isNull() | (F.col("hours_since") > threshold_hours))
            .select("machine_id", "last_cleaning", "hours_since", F.coalesce("_drinks", F.lit(0)).alias("drinks_since")))


def drinks_by_location(product_log: DataFrame, machine_history: DataFrame) -> DataFrame:
    """Monthly drinks, machines and water by the location where each drink's machine stood at the time."""
    spans = machine_history.select(F.col("machine_id").alias("_machine"), "effective_from", "effective_to", "location")
    stood = ((F.col("machine_id") == F.col("_machine")) & (F.col("effective_from") <= F.col("timestamp"))
             & (F.col("effective_to").isNull() | (F.col("timestamp") < F.col("effective_to"))))
    placed = product_log.select("machine_id", "timestamp", "water_qnty").join(spans, stood, "left")
    by_machine = placed.groupBy(
        F.coalesce("location", F.lit("Unknown")).alias("location"),
        F.trunc(F.col("timestamp").cast("date"), "month").alias("month"), "machine_id").agg(
        _n().alias("_drinks"), F.sum("water_qnty").alias("_water"))
    return by_machine.groupBy("location", "month").agg(
        F.sum("_drinks").alias("drinks"), _n().alias("machines"),
        F.coalesce(F.sum("_water"), F.lit(0)).cast("bigint").alias("water_qnty_sum"))


def telemetry_gaps(events: DataFrame, as_of: str = "2024-07-01 00:00:00", threshold_hours: float = 24) -> DataFrame:
    """Periods of more than ``threshold_hours`` in which a machine sent nothing, up to ``as_of``.

    events: machine_id and timestamp of every event on any feed.  Events are first
    reduced to the earliest and latest of each machine and threshold-long slot, as no
    longer silence fits inside a slot; the window then runs over slots, not events.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    slot = F.floor(epoch_seconds(F.col("timestamp")) / F.lit(threshold_hours * 3600.0))
    slots = events.where(F.col("timestamp") <= end).groupBy("machine_id", slot.alias("_slot")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("silent_from"))
    silences = slots.withColumn(
        "silent_to", F.lead("_first").over(Window.partitionBy("machine_id").orderBy("_slot")))
    hours = (epoch_seconds(F.coalesce("silent_to", end)) - epoch_seconds(F.col("silent_from"))) / 3600.0
    return silences.select("machine_id", "silent_from", "silent_to", hours.alias("silent_hours")).where(
        F.col("silent_hours") > threshold_hours)
