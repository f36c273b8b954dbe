"""Change history: retention, latest state, snapshot diffs and backfills.

A history holds a snapshot's columns plus ``changedate``; a row is added when
an object is new or its payload changed.  There are no end dates or delete
markers: a dropped object stays current until retention retires its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.columns import ntz_micros, ts_literal


def not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def expire(df: DataFrame, ts: str, days: int, now: dt.datetime) -> DataFrame:
    """Drop rows older than ``days`` whole days before ``now``.

    Rows exactly at the cutoff and rows without a time stay.  On a history
    partitioned by change day the filter prunes whole partitions at the scan.
    """
    cutoff = ts_literal(now - dt.timedelta(days=days))
    return df.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))


def latest_run(df: DataFrame, ts: str, by: Sequence[str] = ("server",)) -> DataFrame:
    """All rows at each group's greatest ``ts`` (a server's current run).

    Written as an aggregate plus a semi join on ``(by, ts)`` rather than a
    window over ``by``: the aggregate combines map-side and its result (one
    row per server) is tiny, so adaptive execution broadcasts it and a server
    holding a third of the rows never lands in a single task.
    """
    latest = df.where(F.col(ts).isNotNull()).groupBy(*by).agg(F.max(ts).alias(ts))
    return df.join(latest, [*by, ts], "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "changedate",
                   row_ids: Sequence[str] = ()) -> DataFrame:
    """Every row at its key's greatest ``ts``; ties all stay.

    Rows without a time are dropped first, and so are rows with a NULL key part
    unless ``row_ids`` names columns that identify them.  ``rank() == 1`` is
    planned with a partial window-group limit before the shuffle, so only the
    locally newest rows of each key are exchanged.
    """
    named = not_null(keys)
    w = Window.partitionBy(*keys, *[F.when(~named, F.col(c)) for c in row_ids]).orderBy(F.col(ts).desc())
    return (df.where(not_null([ts]) if row_ids else not_null([*keys, ts]))
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def snapshot_diff(current: DataFrame, latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``current EXCEPT latest`` over whole rows: distinct, NULLs equal."""
    cols = list(columns)
    return current.select(*cols).subtract(latest.select(*cols))


def change_points(obs: DataFrame, keys: Sequence[str], payload: Sequence[str],
                  ts: str) -> DataFrame:
    """Backfill a change history from all observations in one pass.

    Keeps each key's first observation and every distinct observation whose
    payload differs (NULLs equal) from every payload the key had at its
    previous observation time.  Output: keys, payload, ``ts``.
    """
    keys, payload = list(keys), list(payload)
    rows = obs.where(not_null([*keys, ts])).select(*keys, *payload, ts).distinct()
    # A payload is no change if the key's run just before had it too.  Windows
    # over one shuffle find that, while a join of the observations with
    # themselves may broadcast them: stored, they are many times smaller.
    run = F.dense_rank().over(Window.partitionBy(*keys).orderBy(ts))
    seen = F.lag("_run").over(Window.partitionBy(*keys, *payload).orderBy("_run"))
    return (rows.withColumn("_run", run).withColumn("_seen", seen)
            .where(F.col("_seen").isNull() | (F.col("_seen") < F.col("_run") - 1))
            .select(*keys, *payload, ts))


def run_changes(obs: DataFrame, keys: Sequence[str], payload: Sequence[str],
                ts: str) -> DataFrame:
    """History as repeated daily diffs would build it without expiry.

    A run is a key's rows at one time.  A run is recorded whole when its set
    of payloads differs from the key's previous run; the first run always is.
    Output: keys, payload, ``changedate``.
    """
    keys, payload = list(keys), list(payload)
    rows = obs.where(not_null([*keys, ts])).select(*keys, *payload, ts).distinct()
    sets = rows.groupBy(*keys, ts).agg(
        F.array_sort(F.collect_set(F.struct(*payload))).alias("_set"))
    w = Window.partitionBy(*keys).orderBy(ts)
    changed = (sets.withColumn("_prev", F.lag("_set").over(w))
               .where(F.col("_prev").isNull() | ~F.col("_set").eqNullSafe(F.col("_prev")))
               .select(*keys, ts))
    return (rows.join(changed, [*keys, ts], "left_semi")
            .withColumnRenamed(ts, "changedate"))


def split_runs(obs: DataFrame, ts: str, by: Sequence[str] = ("server",)):
    """Split observations into each server's last run and all earlier runs."""
    latest = obs.where(F.col(ts).isNotNull()).groupBy(*by).agg(F.max(ts).alias("_last"))
    tagged = obs.join(latest, list(by))
    snapshot = tagged.where(F.col(ts) == F.col("_last")).drop("_last")
    earlier = tagged.where(F.col(ts) < F.col("_last")).drop("_last")
    return snapshot, earlier


def track(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
          payload: Sequence[str], now: dt.datetime, days: int = 90,
          row_ids: Sequence[str] = ()):
    """One change-tracking run.

    Expires the history, takes each key's latest remaining rows, diffs the
    snapshot against them and stamps the new and changed rows with ``now``.
    Returns ``(history, changes, latest)``: the expired history plus the
    changes, the changes alone, and the current state to publish.  An object
    whose key has a NULL part is told apart by ``row_ids``.
    """
    cols = [*keys, *payload]
    kept = expire(history.select(*cols, "changedate"), "changedate", days, now)
    latest_before = latest_per_key(kept, keys, "changedate", row_ids)
    changes = (snapshot_diff(snapshot, latest_before, cols)
               .withColumn("changedate", ts_literal(now)))
    new_history = kept.unionByName(changes)
    latest = latest_per_key(new_history, keys, "changedate", row_ids)
    return new_history, changes, latest


def outages(obs: DataFrame, keys: Sequence[str], online: Column, ts: str, now: dt.datetime) -> DataFrame:
    """Unbroken series of observation times at which no row of a key is ``online``.

    Output: keys, ``offline_from``, ``online_again`` (NULL while it lasts),
    ``observations`` and ``hours`` (to ``now`` while it lasts).
    """
    times = obs.where(F.col(ts).isNotNull()).groupBy(*keys, ts).agg(
        F.coalesce(F.bool_or(online), F.lit(False)).alias("_up"))
    later = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    down = (times.withColumn("online_again", F.last(F.when(F.col("_up"), F.col(ts)), ignorenulls=True).over(later))
            .where(~F.col("_up")))
    end = ntz_micros(F.coalesce(F.col("online_again"), ts_literal(now)))
    return (down.groupBy(*keys, "online_again")
            .agg(F.min(ts).alias("offline_from"), F.count("*").alias("observations"))
            .select(*keys, "offline_from", "online_again", "observations",
                    ((end - ntz_micros("offline_from")) / 3.6e9).alias("hours")))
