"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetops.sources import sinks

#: Name of the event-time column (a ``timestamp``) used for watermarks.
EVENT_TIME = "_event_time"


#: Micro-batches after which their rows are merged into a new base table.
MERGE_EVERY = 24

#: Rows of a table as they are, for those that the merged table holds.
Merge = Callable[[DataFrame], DataFrame]


def _base_before(spark: SparkSession, target: str, batch_id: int | None) -> str:
    """The newest finished base table, of those made before ``batch_id``."""
    labels = [v for v in sinks.committed_versions(spark, f"{target}/base") if batch_id is None or v < f"{batch_id:012d}"]
    return max(labels, default="none")


def read_merged(spark: SparkSession, target: str, merge: Merge, before: int | None = None) -> DataFrame:
    """The current rows of a table kept by :func:`batch_writer`."""
    base = _base_before(spark, target, before)
    parts = [f"{target}/base/version={base}", f"{target}/since/{base}"]
    rows = [spark.read.parquet(path).drop("batch") for path in parts if sinks.path_exists(spark, path)]
    return merge(reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rows))


def batch_writer(target: str, merge: Merge, merge_every: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a table of current rows.

    A micro-batch only writes its own rows, merged among themselves, next to a
    base table; each ``merge_every`` of them become part of a new base.  ``merge``
    must give the same rows however often and in what order rows are merged,
    so a batch that runs again changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = _base_before(spark, target, batch_id)
        merge(batch).write.mode("overwrite").parquet(f"{target}/since/{base}/batch={batch_id:012d}")
        if (batch_id + 1) % merge_every == 0:
            merged = read_merged(spark, target, merge, before=batch_id)
            sinks.write_version(merged, f"{target}/base", f"{batch_id:012d}", replace=True)
    return write


def run(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
