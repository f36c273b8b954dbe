"""Streaming failed-login detection and burst alerts over harvested log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetops.functions.columns import instant_to_ntz, ntz_to_instant
from fleetops.operators import security as sec
from fleetops.sources import errorlog
from fleetops.streaming.common import EVENT_TIME

#: Lines may be collected this late relative to their log time.
DEFAULT_LATENESS = "7 days"


def failed_login_events(lines: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct failed-login events from a stream of raw log lines.

    Every well-formed line moves event time forward.  Duplicates are dropped per
    ``(server, log_date, process_info, log_text)``; their state is evicted
    once the watermark passes the event.
    """
    parsed = errorlog.parse_errorlog(lines).withColumn(EVENT_TIME, ntz_to_instant("log_date"))
    # A condition on the event time is not moved before the watermark, where it
    # would hide the other lines' times.
    failed = F.when(F.col(EVENT_TIME).isNotNull(), sec.is_failed_login())
    return parsed.withWatermark(EVENT_TIME, lateness).where(failed).dropDuplicates([*sec.EVENT_KEY, EVENT_TIME])


def harvest_stream(lines: DataFrame, target: str, checkpoint: str,
                   actor: str = sec.DEFAULT_ACTOR, lateness: str = DEFAULT_LATENESS,
                   available_now: bool = True) -> StreamingQuery:
    """Append each new failed-login event once to ``target`` in the audit-log
    shape.  Every micro-batch writes ``target/batch=<id>``, replacing what a
    failed earlier attempt of the same batch left, so replays add nothing."""
    events = failed_login_events(lines, lateness).withColumn("proc_id", F.col("line_no").cast("int"))
    rows = sec.as_audit_rows(events, actor, with_proc_id=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id:012d}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def bursts(lines: DataFrame, threshold: int = 5, thresholds: DataFrame | None = None,
           window: str = "10 minutes", lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Tumbling windows (aligned to midnight) in which a server logs at least
    ``threshold`` distinct failed logins; each window is emitted once, when
    the watermark passes its end.

    ``thresholds`` (``server``, ``login_burst_threshold``) gives servers limits of
    their own; those below one do not count.  Events lose their copies first
    and are then counted, so a window's state is a number however many events
    it has.
    """
    counts = (failed_login_events(lines, lateness).groupBy("server", F.window(EVENT_TIME, window).alias("w"))
              .agg(F.count("*").alias("failures")))
    if thresholds is not None:
        own = thresholds.where(F.col("login_burst_threshold") >= 1).select("server", "login_burst_threshold")
        counts = counts.join(own, "server", "left").withColumn(
            "threshold", F.coalesce("login_burst_threshold", F.lit(threshold)))
    else:
        counts = counts.withColumn("threshold", F.lit(threshold))
    return counts.where(F.col("failures") >= F.col("threshold")).select(
        "server", instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"), "failures", "threshold")


def bursts_stream(lines: DataFrame, target: str, checkpoint: str, threshold: int = 5,
                  thresholds: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Append finished burst windows to a Parquet table (exactly once through
    the file sink's own log)."""
    writer = (bursts(lines, threshold, thresholds).writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
