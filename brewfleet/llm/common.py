"""Reading corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.sources.tables import new_run_dir, read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids and whole texts of the corpus."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the files instead of
    recomputing what led to them, and Spark plans the next joins from real sizes.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _placed(docs: DataFrame, content: Column) -> DataFrame:
    """(doc, _row): some content of every row of a stored table, and the row's number.

    The number is made of the rank of the row's file and its place there, so it names the same row
    in every scan.  ``monotonically_increasing_id`` follows how a scan splits the files,
    which changes with the cores at hand.  File names are few beside rows, and Spark's
    driver holds them for every table that it reads.
    """
    placed = docs.select(content.alias("doc"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("place"))
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    ranks = docs.sparkSession.createDataFrame([(f, n << 40) for n, f in enumerate(files)], "file string, first long")
    return placed.join(F.broadcast(ranks), "file").select("doc", (F.col("first") + F.col("place")).alias("_row"))


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of a stored table, with a number for every row in ``_row``."""
    return _placed(docs, F.struct(*columns)).select("doc.*", "_row")


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """A stored table without the rows whose numbers are in ``_row``; all its columns stay, whatever their names."""
    return _placed(docs, F.struct("*")).join(rows, "_row", "left_anti").select("doc.*")


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
