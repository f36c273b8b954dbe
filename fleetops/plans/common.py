"""Helpers shared by the jobs: run time and audit logging."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetops.operators.security import new_log_entries
from fleetops.session import shared_dir
from fleetops.sources.schemas import AUDIT_LOG
from fleetops.sources.sinks import read_or_empty
from fleetops.sources.tables import read_table

log = logging.getLogger("fleetops")

#: The audit log as stored, with its partition column.
STORED_AUDIT_LOG = StructType(AUDIT_LOG.fields + [StructField("log_day", DateType(), True)])

#: Session setting that pins the run time of the nightly jobs (ISO format).
RUN_TIME_CONF = "fleetops.run_time"


def run_time(spark: SparkSession, root: str, now: dt.datetime | None = None) -> dt.datetime:
    """The time a nightly job reports for.

    An explicit ``now`` wins, then the ``fleetops.run_time`` session setting.
    Otherwise it is the midnight that closes the fleet's last inventory
    collection, i.e. the nightly run that follows the newest
    ``fleet_servers.collected_at``.
    """
    if now is not None:
        return now
    pinned = spark.conf.get(RUN_TIME_CONF, None)
    if pinned:
        return dt.datetime.fromisoformat(pinned)
    last = read_table(spark, root, "fleet_servers").agg(F.max("collected_at")).first()[0]
    if last is None:
        return dt.datetime.combine(dt.date.today(), dt.time())
    midnight = dt.datetime.combine(last.date(), dt.time())
    return midnight if last == midnight else midnight + dt.timedelta(days=1)


def audit_rows(df: DataFrame, *, source: str, type_: str, errnr: int, actor: str) -> DataFrame:
    """Shape events as audit-log rows; columns the events lack are NULL.

    ``df`` may carry ``server, action_time, db, message, proc_id``.
    """
    have = set(df.columns)
    cols = []
    for field in AUDIT_LOG.fields:
        name = field.name
        if name in have:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        elif name in ("loginame", "usrname"):
            cols.append(F.lit(actor).cast("string").alias(name))
        elif name == "errnr":
            cols.append(F.lit(errnr).cast("int").alias(name))
        elif name == "type":
            cols.append(F.lit(type_).alias(name))
        elif name == "source":
            cols.append(F.lit(source).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return df.select(*cols)


def append_audit_log(events: DataFrame, path: str) -> None:
    """Append audit rows to the shared log, partitioned by day of the event."""
    (events.select(*[f.name for f in AUDIT_LOG.fields])
     .withColumn("log_day", F.to_date("action_time"))
     .write.mode("append").partitionBy("log_day").parquet(path))


def append_new_events(events: DataFrame, path: str) -> DataFrame:
    """Append the audit rows that the log does not hold yet and return them.

    The log is both read and appended, so the new rows are checkpointed in the
    shared folder first: the append never races the read of the same path.
    """
    spark = events.sparkSession
    logged = read_or_empty(spark, path, STORED_AUDIT_LOG)
    shared_dir(spark)
    new = new_log_entries(events, logged).checkpoint()
    append_audit_log(new, path)
    return new


def log_failure(spark: SparkSession, path: str | None, source: str, server: str | None,
                error: BaseException, now: dt.datetime, actor: str) -> None:
    """Write one ERROR row for a failed job step (when an audit log is given)."""
    log.error("%s failed: %s", source, error)
    if not path:
        return
    row = spark.createDataFrame(
        [(server, None, actor, actor, now, None, str(error), 50000, "ERROR", source)],
        AUDIT_LOG)
    append_audit_log(row, path)
