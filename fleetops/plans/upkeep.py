"""Upkeep of our own tables: rewrite the parts that many small appends have
left in too many files."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.columns import ts_literal
from fleetops.session import scratch_path
from fleetops.sources import sinks
from fleetops.sources.filelists import listed_files, rewrite_parts
from fleetops.sources.schemas import schema

REWRITE_LOG = schema("table_name string, part string, start timestamp_ntz, ende timestamp_ntz, dauer double, "
                     "files_before bigint, files_after bigint")


def measure_parts(files: DataFrame, target_file_bytes: int) -> DataFrame:
    """Files, rows and bytes of each part, the files that its bytes need, and its
    ``fragmentation``: the percentage of files beyond those."""
    needed = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / F.lit(target_file_bytes))).cast("bigint")
    return (files.groupBy("part").agg(F.count("*").alias("files"), F.sum("rows").alias("row_count"), needed.alias("needed"))
            .withColumn("fragmentation", F.greatest(F.lit(0), F.col("files") - F.col("needed")) * F.lit(100.0) / F.col("files")))


def maintain_tables(spark: SparkSession, tables: Mapping[str, str], excluded: Collection[str] = (),
                    log_path: str | None = None, threshold: float = 30.0, log_days: int = 7,
                    target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the parts of our tables whose fragmentation exceeds ``threshold``.

    ``tables`` gives the path of each table by name (see
    :mod:`fleetops.sources.filelists`).  Those in ``excluded`` are measured and
    left alone.  Returns one row per table and part: ``files`` before the run,
    ``fragmentation``, ``action`` (``excluded``, ``rewritten`` or ``kept``) and
    ``row_count`` after the run.

    With ``log_path``, each rewrite is logged with its start, end and duration in
    seconds, and log rows older than ``log_days`` go.  All parts of a table are
    rewritten in one job, so they share its start.
    """
    reports, logs = [], []
    for name, path in tables.items():
        action = F.when(F.lit(name in excluded), "excluded").when(F.col("fragmentation") > threshold, "rewritten").otherwise("kept")
        # Stored before the rewrite, since it describes the table as it was.
        report_path = scratch_path(spark, "upkeep")
        measure_parts(listed_files(spark, path), target_file_bytes).select(
            F.lit(name).alias("table_name"), "*", action.alias("action")).write.parquet(report_path)
        report = spark.read.parquet(report_path)
        fragmented = report.where(F.col("action") == "rewritten").select("part", "needed", F.col("files").alias("files_before"))
        if not fragmented.isEmpty():
            start = round(time.time() * 1000)
            new = rewrite_parts(spark, path, fragmented.select("part", "needed")).groupBy(F.col("part").alias("_part")).agg(
                F.max("written_ms").alias("end_ms"), F.count("*").alias("files_after"))
            at = lambda ms: F.timestamp_add("MILLISECOND", ms, ts_literal(dt.datetime(1970, 1, 1)))
            end = F.greatest("end_ms", F.lit(start))  # some file systems keep whole seconds only
            logs.append(new.join(fragmented, new["_part"].eqNullSafe(fragmented["part"])).select(
                F.lit(name).alias("table_name"), "part", at(F.lit(start)).alias("start"), at(end).alias("ende"),
                ((end - start) / 1000).alias("dauer"), "files_before", "files_after"))
        reports.append(report)
    if log_path:
        oldest = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(days=log_days)
        log = sinks.read_published(spark, log_path, REWRITE_LOG).where(F.col("start") >= ts_literal(oldest))
        log = reduce(DataFrame.unionByName, logs, log)
        sinks.write_version(log, log_path, sinks.new_version())
    return reduce(DataFrame.unionByName, reports).select(
        "table_name", "part", "files", "fragmentation", "action", "row_count")
