"""Streaming current-state tables: settings changes, latest settings and
newest backups."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetops.functions.columns import ntz_to_instant
from fleetops.operators.history import latest_per_key
from fleetops.streaming.common import EVENT_TIME, MERGE_EVERY, batch_writer, read_merged

CHANGE_SCHEMA = ("server string, name string, value string, value_in_use string, "
                 "changedate timestamp_ntz")
CHANGE_STATE = "last_us long, last_set string, prev_set string"
#: A key's state is dropped after this many days without observations.
STATE_TTL_DAYS = 90
_DAY_MS = 86_400_000


def _changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the rows of one settings key whose payload differs from every
    payload the key had at its previous observation time."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = sorted((row for b in batches for row in zip(b["_us"], b["value"], b["value_in_use"])), key=itemgetter(0))
    if not rows:
        return
    if state.exists:
        last_us, last_json, prev_json = state.get
        last_set = {tuple(p) for p in json.loads(last_json)}
        prev_set = {tuple(p) for p in json.loads(prev_json)}
    else:
        last_us, last_set, prev_set = None, set(), set()
    out = []
    # A key has few rows at each time, so plain loops cost far less than a data frame for each time.
    for us, group in groupby(rows, key=itemgetter(0)):
        payloads = list(dict.fromkeys((None if pd.isna(v) else v, None if pd.isna(u) else u) for _, v, u in group))
        if last_us is None or us > last_us:
            emit = [p for p in payloads if p not in last_set] if last_us is not None else payloads
            prev_set, last_set, last_us = last_set, set(payloads), int(us)
        elif us == last_us:
            new = [p for p in payloads if p not in last_set]
            emit = [p for p in new if p not in prev_set]
            last_set |= set(new)
        else:
            continue
        out += [(key[0], key[1], v, u, pd.Timestamp(us, unit="us")) for v, u in emit]
    state.update((int(last_us), json.dumps(sorted(last_set, key=repr)),
                  json.dumps(sorted(prev_set, key=repr))))
    state.setTimeoutTimestamp(int(last_us // 1000) + STATE_TTL_DAYS * _DAY_MS)
    if out:
        yield pd.DataFrame(out, columns=["server", "name", "value", "value_in_use", "changedate"])


def config_changes(observations: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Rows whose payload changed, per ``(server, name)``, from a stream of
    settings observations; the per-key state is the last payload set and its
    time, and expires after 90 days without observations."""
    # Ship the state function by value so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    obs = (observations.where(F.col("server").isNotNull() & F.col("name").isNotNull()
                              & F.col("observed_at").isNotNull())
           .withColumn(EVENT_TIME, ntz_to_instant("observed_at"))
           .select("server", "name", "value", "value_in_use", EVENT_TIME, F.unix_micros(EVENT_TIME).alias("_us"))
           .withWatermark(EVENT_TIME, lateness))
    return (obs.groupBy("server", "name").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, CHANGE_STATE, "append", GroupStateTimeout.EventTimeTimeout))


def config_changes_stream(observations: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (config_changes(observations).writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LATEST_COLUMNS = ["server", "name", "value", "value_in_use", "observed_at"]


def _latest_settings(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["server", "name"], "observed_at").distinct()


def current_settings(spark: SparkSession, target: str) -> DataFrame:
    """The settings table kept by :func:`publish_latest_stream`."""
    return read_merged(spark, target, _latest_settings).select(*LATEST_COLUMNS)


def publish_latest_stream(observations: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the current settings table: per key, the distinct payloads at its
    greatest observation time.  Read it with :func:`current_settings`."""
    obs = observations.select(*LATEST_COLUMNS).where(F.col("observed_at").isNotNull())
    writer = obs.writeStream.foreachBatch(batch_writer(target, _latest_settings, merge_every)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LAST_BACKUP_COLUMNS = ["server", "database_name", "last_backup", "sets"]


def _last_backups(rows: DataFrame) -> DataFrame:
    # Both values only ever grow, so the greatest ones are the newest.
    return rows.groupBy("server", "database_name").agg(F.max("last_backup").alias("last_backup"), F.max("sets").alias("sets"))


def current_backups(spark: SparkSession, target: str) -> DataFrame:
    """The backup table kept by :func:`last_backup_stream`."""
    return read_merged(spark, target, _last_backups).select(*LAST_BACKUP_COLUMNS)


def last_backup_stream(backups: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                       copies_within: str | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep each database's newest non-log backup and its number of distinct
    non-log sets.  Read the table with :func:`current_backups`.

    Copies of a set are dropped by ``backup_set_id``.  By default every id
    ever seen stays in the state store, which is exact whenever a copy
    arrives; with ``copies_within`` (e.g. ``"14 days"``) ids are forgotten
    once event time passes that delay, bounding the state when collectors
    only resend recent sets.
    """
    if copies_within:
        deduped = (backups.withColumn(EVENT_TIME, ntz_to_instant("backup_start_date"))
                   .withWatermark(EVENT_TIME, copies_within)
                   .dropDuplicatesWithinWatermark(["backup_set_id"]))
    else:
        deduped = backups.dropDuplicates(["backup_set_id"])
    sets = (deduped.where(F.col("type") != "L")
            .groupBy("server", F.lower("database_name").alias("database_name"))
            .agg(F.max("backup_start_date").alias("last_backup"), F.count("*").alias("sets")))
    writer = (sets.writeStream.outputMode("update").foreachBatch(batch_writer(target, _last_backups, merge_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
