"""Writing tables and files: snapshots, delimited exports, empty table creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewfleet.operators.loads import assign_ids
from brewfleet.sources.tables import exists


def store_snapshots(bronze: DataFrame, path: str) -> DataFrame:
    """Store each day's rows once under their ``snapshot_date``; return all that is stored.

    The snapshot of a day is every partition up to it, so storage grows with the
    feed and not with the number of days.  Storing a day again replaces it.
    """
    days = bronze.withColumn("snapshot_date", F.col("ingest_date"))
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    return bronze.sparkSession.read.schema(days.schema).parquet(path)


def snapshot_counts(snapshots: DataFrame, feed: str) -> DataFrame:
    """Rows and distinct files in the cumulative snapshot of each ingest date.

    Computed from per-day counts and each file's first day, so the result is one
    small running sum per feed instead of a copy of the feed per day.
    """
    per_day = snapshots.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_rows"))
    first_day = snapshots.groupBy("source_file").agg(F.min("snapshot_date").alias("snapshot_date"))
    files = first_day.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_files"))
    days = per_day.join(files, "snapshot_date", "left").na.fill(0, ["_files"])
    w = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        F.lit(feed).alias("feed"), "snapshot_date",
        F.sum("_rows").over(w).cast("bigint").alias("row_count"),
        F.sum("_files").over(w).cast("bigint").alias("file_count"))


def write_delimited(df: DataFrame, columns: list[str], key: str, path: str) -> None:
    """Write a header line and one ';' line per row as UTF-8 text with LF endings.

    NULL is empty, integers are plain and timestamps 'yyyy-MM-dd HH:mm:ss'.  Lines
    are range-partitioned by ``key`` behind the header, so the part files read in
    name order are the file; no single task sees all lines.
    """
    values = []
    for c in columns:
        timed = df.schema[c].dataType.simpleString().startswith("timestamp")
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss") if timed else F.col(c).cast("string")
        values.append(F.coalesce(text, F.lit("")))
    header = df.sparkSession.range(1).select(F.lit(0).alias("place"), F.lit("").alias("key"),
                                             F.lit(";".join(columns)).alias("line"))
    lines = header.unionByName(df.select(F.lit(1).alias("place"), F.col(key).alias("key"),
                                         F.concat_ws(";", *values).alias("line")))
    (lines.repartitionByRange("place", "key").sortWithinPartitions("place", "key").select("line")
     .write.option("lineSep", "\n").text(path))


def exported_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The lines of an exported file: the header is line 1, the others follow in any order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    is_header = F.col("line") == ";".join(columns)
    numbered = assign_ids(lines.where(~is_header), "line", 1, id_col="line_no")
    return lines.where(is_header).select(F.lit(1).alias("line_no"), "line").unionByName(
        numbered.select(F.col("line_no").cast("int"), "line"))


def ensure_tables(spark: SparkSession, lake: str, schemas: dict[str, StructType]) -> DataFrame:
    """Create each missing table empty with its declared schema; list them all."""
    rows = []
    for name, schema in schemas.items():
        path = f"{lake}/{name}"
        created = False
        if not exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            created = True
        rows.append((name, path, created, len(schema.fields), schema.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, path string, created boolean, columns int, schema string")
