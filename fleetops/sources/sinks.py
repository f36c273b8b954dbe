"""Sinks: history tables, per-server published slices and rolling tables.

Parquet offers no row-level DELETE or UPDATE, so every sink either appends new
files or writes a new location; nothing overwrites a path the same plan reads.

* History tables are append-only and partitioned by change day, so retention
  is a partition filter at the scan (:func:`read_history`).
* Published tables have a slice per server.  A run writes the slices of the
  servers that reported and a new index, which says for each server which run
  wrote its current slice (:func:`publish_slices`).  Other slices stay where
  they are.  Small tables are versioned as a whole (:func:`write_version`).
  Readers take the newest finished index or version.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if it is absent."""
    if path and path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_history(changes: DataFrame, path: str) -> None:
    """Append change rows to a history partitioned by change day."""
    (changes.withColumn("change_day", F.to_date("changedate")).hint("rebalance", "change_day")
     .write.mode("append").partitionBy("change_day").parquet(path))


def read_history(spark: SparkSession, path: str | None, schema: StructType,
                 now: dt.datetime | None = None, days: int | None = None) -> DataFrame:
    """Read a history; with ``days``, whole expired day partitions are pruned
    at the scan (the row-level cutoff is applied by the caller)."""
    full = StructType(schema.fields + [StructField("change_day", DateType(), True)])
    df = read_or_empty(spark, path, full)
    if now is not None and days is not None:
        first_day = (now - dt.timedelta(days=days)).date()
        df = df.where(F.col("change_day").isNull() | (F.col("change_day") >= F.lit(first_day)))
    return df.drop("change_day")


def init_history(snapshot: DataFrame, path: str, now: dt.datetime) -> bool:
    """Create a history from a first snapshot stamped ``now``.

    Does nothing when the history exists; returns whether it wrote.
    """
    spark = snapshot.sparkSession
    if path_exists(spark, path):
        return False
    stamped = snapshot.withColumn("changedate", F.lit(now).cast("timestamp_ntz"))
    stamped.withColumn("change_day", F.to_date("changedate")).hint("rebalance", "change_day").write \
        .mode("errorifexists").partitionBy("change_day").parquet(path)
    return True


def new_version(now: dt.datetime | None = None) -> str:
    """A version label that sorts after every earlier one: run time, then the
    wall-clock time of the write, so a rerun at the same run time wins."""
    stamp = (now or dt.datetime.now()).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}.{time.time_ns():020d}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Labels of the finished ``version=`` folders of a versioned table."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith("version=")]
    return [f.getName().removeprefix("version=") for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Greatest finished version of a versioned table."""
    return max(committed_versions(spark, path), default=None)


def read_published(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Current content of a published table, sliced or versioned as a whole."""
    index = latest_version(spark, f"{path}/index")
    if index is not None:
        return _read_slices(spark, path, index)
    version = latest_version(spark, path)
    if version is not None:
        if schema is None:
            return _read_versions(spark, path, [version]).drop("version")
        return spark.read.option("basePath", path).schema(schema).parquet(f"{path}/version={version}").drop("version")
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str, version: str,
                  partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write one complete version of a table into ``path/version=<label>``.

    Other versions are untouched.  A new label must not exist yet; with
    ``replace`` a retried streaming micro-batch rewrites the version its own
    batch id names, which keeps the batch idempotent.
    """
    # Rows of one partition meet before the write, so it gets few files; adaptive
    # execution splits a partition too large for one task.
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite" if replace else "errorifexists") \
        .option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/version={version}")


def _read_versions(spark: SparkSession, path: str, versions: list[str]) -> DataFrame:
    """Some versions of a table and the ``version`` of each row, with partition
    values as written.

    Partition values are names (servers, releases), so they are read as strings:
    a guessed type would turn the server ``0042`` into the number 42.
    """
    folders = [f"{path}/version={v}" for v in versions]
    found = spark.read.option("mergeSchema", "true").option("basePath", path).parquet(*folders)
    inside = {f.name for f in spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
              .parquet(*folders).schema.fields}
    fields = [f if f.name in inside else StructField(f.name, StringType()) for f in found.schema.fields]
    return spark.read.schema(StructType(fields)).option("basePath", path).parquet(*folders)


def _read_slices(spark: SparkSession, path: str, label: str) -> DataFrame:
    index = spark.read.parquet(f"{path}/index/version={label}")
    # As many runs as have slices that are still current; one if all servers reported.
    versions = [r.version for r in index.select("version").distinct().toLocalIterator()]
    if not versions:
        return spark.read.parquet(f"{path}/columns/version={label}")
    return _read_versions(spark, f"{path}/slices", versions).join(index, index.columns, "left_semi").drop("version")


def publish_slices(df: DataFrame, path: str, reporting: DataFrame | Iterable[str],
                   version: str | None = None, partition: str = "server",
                   partition_by: list[str] | None = None) -> str:
    """Replace the slices of the reporting servers in a published table.

    Only these slices are written.  A reporting server without rows ends up
    with an empty slice, and a server that did not report keeps its old one.
    Returns the version written.
    """
    spark = df.sparkSession
    if not isinstance(reporting, DataFrame):
        reporting = spark.createDataFrame([(s,) for s in reporting], f"{partition} string")
    reporting = reporting.select(partition).distinct()
    version = version or new_version()
    write_version(df.join(reporting, partition, "left_semi"), f"{path}/slices", version, partition_by or [partition])
    df.limit(0).write.mode("errorifexists").parquet(f"{path}/columns/version={version}")
    # The folders tell which servers have rows; no column is read.
    columns = StructType([*df.schema.fields, StructField("version", StringType())])
    index = (spark.read.schema(columns).option("basePath", f"{path}/slices").parquet(f"{path}/slices/version={version}")
             .select(partition, "version").distinct())
    previous = latest_version(spark, f"{path}/index")
    if previous is not None:
        old = spark.read.parquet(f"{path}/index/version={previous}")
        index = old.join(reporting, partition, "left_anti").unionByName(index)
    write_version(index, f"{path}/index", version)
    return version


def publish_by_release(df: DataFrame, path: str, reporting: DataFrame | Iterable[str],
                       version: str | None = None) -> str:
    """Publish rows into one target per release (partition ``release``), each
    split by server, replacing only the reporting servers' slices.  Column
    sets may differ between runs; :func:`read_published` merges them."""
    return publish_slices(df, path, reporting, version, partition_by=["release", "server"])


def write_new_location(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result to a location that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rolling(existing: DataFrame, new: DataFrame, ts: str, days: int,
                   now: dt.datetime, reporting: DataFrame) -> DataFrame:
    """Rolling table: drop rows of reporting servers older than ``days`` and
    append the new rows; rows of servers that did not report stay as they are.
    The caller writes the result to a new location."""
    cutoff = F.lit(now - dt.timedelta(days=days)).cast("timestamp_ntz")
    flagged = existing.join(reporting.select("server").distinct()
                            .withColumn("_reporting", F.lit(True)), "server", "left")
    kept = flagged.where(F.col("_reporting").isNull() | F.col(ts).isNull()
                         | (F.col(ts) >= cutoff)).drop("_reporting")
    fresh = new.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))
    return kept.unionByName(fresh)


def align_schema(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Select exactly the columns of ``schema``: missing ones are added (with
    a default when given, else NULL) and surplus ones dropped."""
    from pyspark.sql import Column
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            expr = value if isinstance(value, Column) else F.lit(value)
            cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upsert_versions(registry: DataFrame, deployed: DataFrame, now: dt.datetime) -> DataFrame:
    """Registry of deployed procedure versions, keyed by (server, name).

    A new name is inserted with ``version``, ``created`` and ``procvers``;
    a known name only gets the new ``procvers`` and ``modified`` time.  The
    caller writes the result to a new location.
    """
    r = registry.withColumn("_registered", F.lit(True)).alias("r")
    d = deployed.select("server", "tab_proc_name", "version", "procvers").alias("d")
    j = r.join(d, ["server", "tab_proc_name"], "full_outer")
    stamp = F.lit(now).cast("timestamp_ntz")
    known = F.col("r._registered").isNotNull()
    return j.select(
        "server", "tab_proc_name",
        F.when(known, F.col("r.version")).otherwise(F.col("d.version")).alias("version"),
        F.when(known, F.col("r.created")).otherwise(stamp).alias("created"),
        F.when(F.col("d.procvers").isNotNull() & known, stamp).otherwise(F.col("r.modified")).alias("modified"),
        F.coalesce(F.col("d.procvers"), F.col("r.procvers")).alias("procvers"))
