"""The landing folder: which files to take, their lines, and binding by header.

The folder is described by two tables: a listing (one row per file entry) and
the files' lines (one row per line, with its 1-based number).  A file is
identified by its name alone; the processed-file ledger makes each file be
taken once.  Every step is a DataFrame job keyed by file name, so the work
spreads over files and over the lines of each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewfleet.feeds import FEEDS
from brewfleet.functions.values import INTEGER_RE, NUMBER_RE, strip_ws

# Field texts a landing file uses for a missing value (exact, case-sensitive).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                  "<NA>", "#N/A", "#NA")

# A field: a double-quoted run (which may hold ';') or any text up to the next ';'.
_FIELD_RE = r'("[^"]*"|[^;]*);'


def discover_files(listing: DataFrame) -> DataFrame:
    """Top-level, non-empty entries whose name ends exactly with '.dat'."""
    p = F.col("file_path")
    return listing.filter(~p.contains("/") & p.endswith(".dat") & (F.col("size_bytes") > 0)).select(
        p.alias("file_name"), F.col("size_bytes").cast("bigint"),
        F.col("modified_at").cast("timestamp_ntz"))


def route_feeds(discovered: DataFrame) -> DataFrame:
    """Feed of each file from the kind after the last '-' of its name."""
    kind = F.regexp_replace(F.substring_index(F.col("file_name"), "-", -1), r"\.dat$", "")
    feed = F.lit(None).cast("string")
    for spec in FEEDS.values():
        feed = F.when(kind == spec.kind, F.lit(spec.name)).otherwise(feed)
    return discovered.select("file_name", kind.alias("kind"), feed.alias("feed"))


def new_files(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed files whose names the ledger does not hold (exact comparison)."""
    done = ledger.select(F.col("file_name")).distinct()
    return routed.filter(F.col("feed").isNotNull()).join(done, "file_name", "left_anti").select(
        "file_name", "feed")


def is_header(stripped: Column) -> Column:
    """A line with a ';'-separated field that, stripped, equals 'machine_id'."""
    return F.exists(F.split(stripped, ";", -1), lambda f: strip_ws(f) == "machine_id")


def classified_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files, stripped and marked as blank or header.

    files: a DataFrame with file_name (and optionally feed).
    """
    stripped = strip_ws(F.col("line"))
    l = lines.select(F.col("file_path").alias("file_name"), F.col("line_no").cast("int"),
                     F.col("line").alias("raw_line"), stripped.alias("line"))
    l = l.join(files, "file_name", "inner")
    return l.withColumn("is_blank", F.col("line") == "").withColumn(
        "is_header", ~F.col("is_blank") & is_header(F.col("line")))


def scan_lines(classified: DataFrame) -> DataFrame:
    """Data lines: neither blank nor header."""
    return classified.filter(~F.col("is_blank") & ~F.col("is_header")).select(
        "file_name", "line_no", "feed", "line")


def split_fields(line: Column) -> Column:
    """Fields of a ';' line; a field wrapped in double quotes may hold ';' and
    loses the wrapping quotes."""
    parts = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_RE), 1)
    return F.transform(parts, lambda f: F.when(f.rlike(r'^"[^"]*"$'),
                                               F.regexp_extract(f, r'^"([^"]*)"$', 1)).otherwise(f))


def file_headers(classified: DataFrame) -> DataFrame:
    """Each file's first header line, as its list of stripped column names."""
    h = classified.filter("is_header").groupBy("file_name").agg(
        F.min_by("line", "line_no").alias("_h"))
    return h.select("file_name", F.transform(F.split("_h", ";", -1), lambda f: strip_ws(f)).alias("header"))


def settled_headers(classified: DataFrame) -> DataFrame:
    """Headers of the files whose lines are all there from the first to the header.

    No line that arrives later can then come before the header, so it is final.
    """
    first = classified.filter("is_header").groupBy("file_name").agg(F.min("line_no").alias("_at"))
    whole = classified.join(first, "file_name").filter(F.col("line_no") <= F.col("_at")).groupBy(
        "file_name", "_at").agg(F.count(F.lit(1)).alias("_n")).filter("_n = _at").select("file_name")
    return file_headers(classified).join(whole, "file_name", "left_semi")


def bound_lines(classified: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header, with fields and a 'bound' flag.

    headers: the files' headers where they are known already; by default those
    among the given lines.  The join is keyed by file name; a file holding most
    lines is split across tasks by adaptive skew handling rather than funnelled
    into one.
    """
    data = scan_lines(classified).withColumn("fields", split_fields(F.col("line")))
    with_h = data.join(file_headers(classified) if headers is None else headers, "file_name", "left")
    return with_h.withColumn(
        "bound", usable("header") & (F.size("fields") >= F.size("header")))


def usable(header: str) -> Column:
    """Whether fields can be bound by a header: it is there and names no column twice."""
    return F.col(header).isNotNull() & (F.size(F.array_distinct(header)) == F.size(header))


def bind_by_header(classified: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per bound data line: a map from each header name to its raw field."""
    b = bound_lines(classified, headers).filter("bound")
    return b.select("file_name", "line_no", "feed",
                    F.map_from_arrays("header", F.slice("fields", 1, F.size("header"))).alias("fields"))


def line_status(has_header: Column, bindable: Column, data_lines: Column) -> Column:
    """Outcome of a new file by its lines: malformed, empty or merged."""
    return (F.when(~has_header | ~bindable, "malformed")
            .when(data_lines == 0, "empty")
            .otherwise("merged"))


def file_outcomes(discovered_routed: DataFrame, ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Status per discovered file: unrouted, processed, malformed, empty or merged."""
    done = ledger.select("file_name").distinct().withColumn("_done", F.lit(True))
    per_file = classified.groupBy("file_name").agg(
        F.count_if("is_header").alias("_headers"),
        F.count_if(~F.col("is_blank") & ~F.col("is_header")).alias("_data"))
    bound = bound_lines(classified).groupBy("file_name").agg(
        F.count_if("bound").alias("_bound"),
        F.count_if(usable("header") & ~F.col("bound")).alias("_short"),
        F.count_if(~usable("header")).alias("_unbindable"))
    f = (discovered_routed.select("file_name", "feed")
         .join(done, "file_name", "left")
         .join(per_file, "file_name", "left")
         .join(bound, "file_name", "left"))
    status = (F.when(F.col("feed").isNull(), "unrouted")
              .when(F.col("_done").isNotNull(), "processed")
              .otherwise(line_status(F.coalesce(F.col("_headers"), F.lit(0)) > 0,
                                     F.coalesce(F.col("_unbindable"), F.lit(0)) == 0,
                                     F.coalesce(F.col("_data"), F.lit(0)))))
    counted = status.isin("merged", "empty")
    return f.select(
        "file_name", "feed", status.alias("status"),
        F.when(counted, F.coalesce(F.col("_bound"), F.lit(0))).otherwise(0).cast("bigint").alias("bound_rows"),
        F.when(counted, F.coalesce(F.col("_short"), F.lit(0))).otherwise(0).cast("bigint").alias("short_rows"),
    )


def profile_lines(discovered: DataFrame, lines: DataFrame) -> DataFrame:
    """Line counts per discovered file: all, CR-ended, blank, header and data lines."""
    files = discovered.select("file_name")
    c = classified_lines(lines, files)
    agg = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("raw_line").endswith("\r")).alias("crlf_lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if("is_header").alias("header_lines"),
    )
    out = files.join(agg, "file_name", "left").na.fill(0, ["lines", "crlf_lines", "blank_lines",
                                                         "header_lines"])
    return out.select(
        "file_name", "lines", "crlf_lines", "blank_lines", "header_lines",
        (F.col("lines") - F.col("blank_lines") - F.col("header_lines")).alias("data_lines"))


def bronze_rows(bound: DataFrame, feed: str, run_date: str) -> DataFrame:
    """Bound lines of one feed as bronze rows: fields by header name, missing tokens as NULL."""
    spec = FEEDS[feed]
    m = F.col("fields")
    cols = []
    for c in spec.raw_columns:
        v = m.getItem(c)
        cols.append(F.when(~v.isin(*MISSING_TOKENS), v).alias(c))
    return bound.filter(F.col("feed") == feed).select(
        *cols, F.col("file_name").alias("source_file"), F.to_date(F.lit(run_date)).alias("ingest_date"))


def parse_positional(data_lines: DataFrame) -> DataFrame:
    """Info lines parsed by field position, as the database import does."""
    f = F.split(F.col("line"), ";", -1)
    mid = F.get(f, 0)
    ts = F.get(f, 1)
    tn = F.get(f, 4)
    ts_re = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    parts = [F.regexp_extract(ts, ts_re, i).cast("int") for i in range(1, 7)]
    ok_ts = ts.rlike(ts_re) & (parts[3] <= 23) & (parts[4] <= 59) & (parts[5] <= 59)
    mid_v = F.when(mid.rlike(INTEGER_RE), mid.try_cast("decimal(38,0)"))
    return data_lines.filter(F.col("feed") == "info").select(
        "file_name", "line_no",
        F.when(mid_v.between(-2147483648, 2147483647), mid_v.cast("int")).alias("machine_id"),
        F.when(ok_ts, F.try_make_timestamp_ntz(*parts)).alias("timestamp"),
        F.substring(F.get(f, 2), 1, 50).alias("number"),
        F.substring(F.get(f, 3), 1, 10).alias("typography"),
        F.when(tn.rlike(NUMBER_RE), tn.try_cast("double")).alias("type_number"),
    )
