"""Reading the stored input tables and managing the output lake folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    Timestamps are zone-free (``timestamp_ntz``); the session zone is pinned to
    UTC so that any zoned intermediate stays the identity.  AQE re-plans joins
    and coalesces shuffle partitions from runtime statistics.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Tables stored by day have a folder for each; listing hundreds of them needs no job of its own.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "2000")
    # Streams remember every accepted record; RocksDB keeps that on disk, not in the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Split generated methods earlier: the wide feeds (30 typed columns) otherwise
    # exceed the JVM's 64 KB method limit and fall back to interpreted execution.
    spark.conf.set("spark.sql.codegen.methodSplitThreshold", "256")
    # The JVM never compiles a method above 8000 bytes of code: it would interpret the parsing of
    # every row.  Stages that need a longer one run operator by operator, in short methods.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and models.

    On a cluster this is ``spark.checkpoint.dir`` (it must be visible to every
    executor).  Only a local-mode session without that setting gets a fresh
    folder of its own, which is then also registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            base = jdir.get()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="brewfleet-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/brewfleet/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data file or partition folder.

    Writing zero rows leaves a folder with only a success marker, which Spark
    cannot read a schema from; such a table counts as absent.
    """
    if not exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(hpath))
