"""Reading a folder of delivered files: its listing, and every line with its place in its file.

Large files are split for reading.  A split knows where in its file it begins but not at
which line, so lines are first stored with a running number; the lines before each split
are then counted from those numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewfleet.sources.tables import new_run_dir


def _relative(spark: SparkSession, folder: str) -> Column:
    """The path of the file being read, from the folder on, as it is on disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.makeQualified(path).toUri().getPath().rstrip("/")
    # The path comes encoded as in a web address, but for plus signs.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(whole, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(inside, len(base) + 2, 2**30)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, size_bytes, modified_at) of every file at any depth; no content is read.

    Empty files have nothing to take and are left out.  Names that begin with '_' or '.' belong to unfinished or hidden files, which are skipped too.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(_relative(spark, folder).alias("file_path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_lines(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """(file_path, line_no, line) of every line of every listed file.

    Only a line feed ends a line, and the last one starts no further line; carriage returns, blanks
    and quotes stay.  ``stored`` is a new folder for the lines, by default one in the shared folder.
    """
    stored = stored or f"{new_run_dir(spark, 'landing_lines')}/lines"
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    read = text.select(_relative(spark, folder).alias("file_path"), F.col("_metadata.file_block_start").alias("begins"),
                       F.monotonically_increasing_id().alias("running"), F.col("value").alias("line"))
    read.write.parquet(stored)
    lines = spark.read.schema(read.schema).parquet(stored)
    splits = lines.groupBy("file_path", "begins").agg(F.min("running").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("running") - F.col("first") + 1
    return lines.join(splits, ["file_path", "begins"]).select("file_path", number.cast("int").alias("line_no"), "line")
