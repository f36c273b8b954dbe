"""Backup jobs: nightly coverage check, run durations, folder checks and
backup-history reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.functions.columns import ntz_micros, ts_literal
from fleetops.operators import backups as ops
from fleetops.operators.catalog import (apply_exclusions, backup_path, current_rows,
                                        exclusion_list, resolve_settings)
from fleetops.plans.common import run_time
from fleetops.sources import sinks
from fleetops.sources.schemas import schema
from fleetops.sources.tables import read_table


def backup_coverage(spark: SparkSession, root: str, now: dt.datetime | None = None,
                    target: str | None = None) -> DataFrame:
    """Nightly backup check: when was each online database last backed up?

    Online databases of each server's current catalog, except ``tempdb`` and
    those on the no-backup list, joined to their newest non-log backup.  A
    log backup at that same instant is reported too; a database without
    backup gets one row with NULL time.  ``is_stale`` flags no backup or one
    older than a day.  With ``target`` the result is published per server.
    """
    now = run_time(spark, root, now)
    dbs = current_rows(read_table(spark, root, "database_observations"))
    dbs = dbs.where((F.upper("state_desc") == "ONLINE") & (F.lower("name") != "tempdb"))
    dbs = apply_exclusions(dbs, exclusion_list(read_table(spark, root, "admin_config"), "backup"))
    sets = read_table(spark, root, "backup_history").select(*ops.SET_COLUMNS)
    joined = ops.last_backup(dbs, sets)
    cutoff = ts_literal(now - dt.timedelta(days=1))
    out = joined.select(
        "server", F.col("name").alias("database_name"),
        F.col("backup_start_date").alias("last_backup"),
        ts_literal(now).alias("reported_at"), "type", "is_read_only",
        (F.col("backup_start_date").isNull() | (F.col("backup_start_date") < cutoff)).alias("is_stale"))
    if target:
        reporting = read_table(spark, root, "database_observations").select("server").distinct()
        sinks.publish_slices(out, target, reporting, sinks.new_version(now))
    return out


def last_backup_per_database(spark: SparkSession, root: str) -> DataFrame:
    """Newest non-log backup of every database in the current catalog, any
    state, with ties kept and NULLs for databases never backed up."""
    dbs = current_rows(read_table(spark, root, "database_observations"))
    sets = read_table(spark, root, "backup_history").select(*ops.SET_COLUMNS)
    return ops.last_backup(dbs, sets).select(
        "server", F.col("name").alias("database_name"), "backup_set_id",
        "backup_start_date", "type")


def restore_sequence(spark: SparkSession, root: str) -> DataFrame:
    """The backups that restore each current database to its latest point, in order.

    The full backup that finished last, the last differential started since,
    and every log backup finished after those.  Copy-only and unfinished
    backups are left out.  A database without a full backup has one row, step 0.
    """
    dbs = (current_rows(read_table(spark, root, "database_observations")).where(F.lower("name") != "tempdb")
           .select("server", F.col("name").alias("database_name"), F.lower("name").alias("_db")).distinct())
    sets = (read_table(spark, root, "backup_history")
            .where(F.col("backup_finish_date").isNotNull() & ~F.col("is_copy_only"))
            .select("server", F.lower("database_name").alias("_db"), "backup_set_id", "type",
                    "physical_device_name", "backup_start_date", "backup_finish_date"))
    key, finished = ["server", "_db"], F.struct("backup_finish_date", "backup_set_id")
    full = sets.where("type = 'D'").groupBy(*key).agg(F.max(finished).alias("full"))
    since = sets.join(full, key).where(F.col("backup_finish_date") >= F.col("full.backup_finish_date"))
    last = since.groupBy(*key).agg(F.max(F.when(
        (F.col("type") == "I") & (F.col("backup_start_date") >= F.col("full.backup_finish_date")), finished)).alias("diff"))
    base = F.greatest("full.backup_finish_date", "diff.backup_finish_date")
    chosen = (since.join(last, key)
              .withColumn("_stage", F.when(F.col("backup_set_id") == F.col("full.backup_set_id"), 0)
                          .when(F.col("backup_set_id") == F.col("diff.backup_set_id"), 1)
                          .when((F.col("type") == "L") & (F.col("backup_finish_date") > base), 2))
              .where("_stage is not null")
              .select(*key, "_stage", "backup_set_id", "type", "physical_device_name", "backup_finish_date").distinct())
    order = Window.partitionBy(*key).orderBy("_stage", "backup_finish_date", "backup_set_id")
    return dbs.join(chosen.withColumn("step", F.row_number().over(order)), key, "left").select(
        "server", "database_name", F.coalesce("step", F.lit(0)).alias("step"), "backup_set_id", "type",
        "physical_device_name", "backup_finish_date")


def deletable_backups(spark: SparkSession, root: str, now: dt.datetime | None = None, days: int = 14,
                      kept_path: str | None = None) -> DataFrame:
    """Backups that no restore to a point of the last ``days`` days needs.

    A database's base is the full backup that finished last before these days
    began; every backup that finished before its base can go.  Copy-only and
    unfinished backups are neither a base nor listed, and a database without a
    base keeps everything.  Databases count by name, whether they still exist
    or not.  With ``kept_path``, the backup history without these backups is
    written there as a new version.
    """
    now = run_time(spark, root, now)
    history = read_table(spark, root, "backup_history")
    sets = (history.where(F.col("backup_finish_date").isNotNull() & ~F.col("is_copy_only"))
            .select("server", "database_name", F.lower("database_name").alias("_db"), "backup_set_id", "type",
                    "backup_finish_date", "backup_size", "physical_device_name").dropDuplicates(["backup_set_id"]))
    oldest = ts_literal(now - dt.timedelta(days=days))
    bases = (sets.where((F.col("type") == "D") & (F.col("backup_finish_date") <= oldest)).groupBy("server", "_db")
             .agg(F.max(F.struct("backup_finish_date", "backup_set_id")).alias("base")))
    out = sets.join(bases, ["server", "_db"]).where(F.col("backup_finish_date") < F.col("base.backup_finish_date")).select(
        "server", "database_name", "backup_set_id", "type", "backup_finish_date", "backup_size", "physical_device_name",
        F.col("base.backup_set_id").alias("base_backup_set_id"))
    if kept_path:
        sinks.write_version(history.join(out, "backup_set_id", "left_anti").select(*history.columns), kept_path,
                            sinks.new_version(now))
    return out


def freed_by_server(deletable: DataFrame) -> DataFrame:
    """Backups and bytes that :func:`deletable_backups` frees on each server."""
    return deletable.groupBy("server").agg(F.count("*").alias("backups"), F.sum("backup_size").alias("bytes"))


#: Default age above which a database's last log backup is late at the
#: nightly run: log backups run hourly until 22:00, so six hours means several
#: of the day's last runs left no log backup.
LOG_BACKUP_MAX_AGE = dt.timedelta(hours=6)


def log_backup_lag(spark: SparkSession, root: str, now: dt.datetime | None = None,
                   max_age: dt.timedelta = LOG_BACKUP_MAX_AGE) -> DataFrame:
    """How long ago each database that needs log backups had its last one.

    Online databases in FULL or BULK_LOGGED recovery of each server's current
    catalog, except ``tempdb`` and those on the no-backup list, joined to
    their newest log backup that belongs to the log chain (copy-only log
    backups do not).  The newest time is a map-side combined maximum, so
    copies of a set need no de-duplication.  ``is_late`` flags no such
    backup or one older than ``max_age`` at the run time.
    """
    now = run_time(spark, root, now)
    dbs = current_rows(read_table(spark, root, "database_observations")).where(
        (F.upper("state_desc") == "ONLINE") & (F.lower("name") != "tempdb")
        & F.upper("recovery_model_desc").isin("FULL", "BULK_LOGGED"))
    dbs = apply_exclusions(dbs, exclusion_list(read_table(spark, root, "admin_config"), "backup"))
    logs = (read_table(spark, root, "backup_history")
            .where((F.col("type") == "L") & ~F.coalesce(F.col("is_copy_only"), F.lit(False)))
            .groupBy("server", F.lower("database_name").alias("db_key"))
            .agg(F.max("backup_start_date").alias("last_log_backup")))
    out = dbs.withColumn("db_key", F.lower("name")).join(logs, ["server", "db_key"], "left")
    hours = (F.lit(ntz_micros(ts_literal(now))) - ntz_micros("last_log_backup")) / 3.6e9
    return out.select(
        "server", F.col("name").alias("database_name"), "recovery_model_desc", "last_log_backup",
        hours.alias("hours_since"),
        (F.col("last_log_backup").isNull() | (F.col("last_log_backup") < ts_literal(now - max_age)))
        .alias("is_late"))


def backup_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration of each nightly full-backup run from its start and end marks."""
    return ops.run_durations(read_table(spark, root, "backup_run_marks")).drop("started", "ended")


ROLLING_SCHEMA = "server string, run_id bigint, started timestamp_ntz, run_date date, " \
                 "start_time string, end_time string, seconds bigint"


def backup_durations_rolling(spark: SparkSession, root: str, now: dt.datetime | None = None,
                             table: str | None = None, days: int = 14) -> DataFrame:
    """Rolling table of backup durations: drop rows of the reporting servers
    older than ``days`` and append tonight's.  With ``table`` the previous
    version is read from and a new version written to that path."""
    now = run_time(spark, root, now)
    durations = ops.run_durations(read_table(spark, root, "backup_run_marks")).drop("ended")
    reporting = durations.select("server").distinct()
    existing = (sinks.read_published(spark, table, schema(ROLLING_SCHEMA))
                if table else spark.createDataFrame([], ROLLING_SCHEMA))
    # A run that was stored before it ended gets tonight's row instead.
    earlier = existing.join(durations, ["server", "run_id"], "left_anti")
    rolled = sinks.append_rolling(earlier, durations.dropDuplicates(["server", "run_id"]),
                                  "started", days, now, reporting)
    if table:
        sinks.write_version(rolled, table, sinks.new_version(now))
    return rolled.select("server", "run_id", "run_date", "start_time", "end_time", "seconds")


def _backup_paths(spark: SparkSession, root: str) -> DataFrame:
    servers = read_table(spark, root, "fleet_servers")
    return backup_path(resolve_settings(servers, read_table(spark, root, "admin_config")))


def backup_folder_status(spark: SparkSession, root: str, now: dt.datetime | None = None,
                         target: str | None = None, uncollected_target: str | None = None) -> DataFrame:
    """Twice-daily check of each server's backup folder: collected or not.

    With targets, both the status and the uncollected-folder list are
    published per server; the list is refreshed on every check.
    """
    now = run_time(spark, root, now)
    servers = read_table(spark, root, "fleet_servers")
    paths = _backup_paths(spark, root)
    listing = read_table(spark, root, "folder_listing")
    out = ops.folder_status(servers, paths, listing, now)
    if target:
        sinks.publish_slices(out, target, servers, sinks.new_version(now))
    if uncollected_target:
        sinks.publish_slices(ops.uncollected_folders(paths, listing), uncollected_target,
                             servers, sinks.new_version(now))
    return out


def uncollected_folders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Backup folders set aside because the archiver did not collect them."""
    out = ops.uncollected_folders(_backup_paths(spark, root), read_table(spark, root, "folder_listing"))
    if target:
        sinks.publish_slices(out, target, read_table(spark, root, "fleet_servers"))
    return out


def backup_gap_report(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Longest stretch without a full or differential backup per database,
    including the open stretch up to ``now``."""
    now = run_time(spark, root, now)
    sets = ops.distinct_sets(read_table(spark, root, "backup_history"), "is_copy_only")
    base = (sets.where(F.col("type").isin("D", "I") & (F.col("is_copy_only") == F.lit(False)))
            .select("server", F.lower("database_name").alias("database_name"), "backup_start_date"))
    gaps = ops.max_gaps(base, ["server", "database_name"], "backup_start_date", now)
    return gaps.select("server", "database_name", F.col("points").alias("backups"),
                       F.col("last").alias("last_backup"),
                       (F.col("max_gap_s") / 3600).alias("max_gap_hours"),
                       (F.col("open_gap_s") / 3600).alias("open_gap_hours"))


def daily_backup_volume(spark: SparkSession, root: str) -> DataFrame:
    """Backup count and bytes per server, day and type."""
    sets = ops.distinct_sets(read_table(spark, root, "backup_history"), "backup_size", "is_copy_only",
                             "backup_finish_date")
    return (sets.groupBy("server", F.to_date("backup_start_date").alias("day"), "type")
            .agg(F.count("*").alias("backups"),
                 F.sum("backup_size").cast("bigint").alias("total_bytes"),
                 F.count(F.when(F.col("is_copy_only"), True)).alias("copy_only"),
                 F.count(F.when(F.col("backup_finish_date").isNull(), True)).alias("unfinished")))


def backup_size_trend(spark: SparkSession, root: str, now: dt.datetime | None = None,
                      days: int = 30, horizon_days: int = 30) -> DataFrame:
    """Growth of each database's full backups, for backup-storage planning.

    Full backups (type ``D``, copies of a set once) that started in the
    ``days`` before the run time, per ``(server, lower(database_name))``:
    their number, first and last start, the last size, the least-squares
    growth in bytes per day (NULL with fewer than two backups or a single
    start time) and the size that growth implies ``horizon_days`` after the
    last backup.  The regression sums are built-in aggregates, combined
    map-side, so a database with a huge history is no hot spot.
    """
    now = run_time(spark, root, now)
    sets = ops.distinct_sets(read_table(spark, root, "backup_history"), "backup_size")
    recent = sets.where((F.col("type") == "D")
                        & (F.col("backup_start_date") >= ts_literal(now - dt.timedelta(days=days)))
                        & (F.col("backup_start_date") < ts_literal(now)))
    x = ntz_micros("backup_start_date") / 86_400_000_000
    agg = (recent.withColumn("_x", x)
           .groupBy("server", F.lower("database_name").alias("database_name"))
           .agg(F.count("*").alias("backups"),
                F.min("backup_start_date").alias("first_backup"),
                F.max("backup_start_date").alias("last_backup"),
                F.max_by("backup_size", F.struct("backup_start_date", "backup_size")).alias("last_size"),
                F.regr_slope(F.col("backup_size").cast("double"), F.col("_x")).alias("bytes_per_day")))
    return agg.select(
        "server", "database_name", "backups", "first_backup", "last_backup", "last_size",
        "bytes_per_day",
        (F.col("last_size") + F.col("bytes_per_day") * horizon_days).alias("projected_size"))


def backup_duration_p95(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th percentile of backup durations per server and type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a server with
    a third of all sets is combined map-side like any other; with accuracy
    10000 the returned value's rank is within 0.01% of the exact one.
    """
    sets = ops.distinct_sets(read_table(spark, root, "backup_history"), "backup_finish_date")
    dur = (ntz_micros("backup_finish_date") - ntz_micros("backup_start_date")) / 1e6
    return (sets.where(F.col("backup_finish_date").isNotNull())
            .select("server", "type", dur.alias("d"))
            .groupBy("server", "type")
            .agg(F.count("*").alias("sets"),
                 F.percentile_approx("d", 0.95, accuracy).alias("p95_seconds")))


def cube_backup_assignments(spark: SparkSession, root: str, services: DataFrame, cubes: DataFrame,
                            now: dt.datetime | None = None) -> DataFrame:
    """Nightly cube backup plan: each cube instance found in the hosts'
    running ``services`` (``host, name, status``) is assigned to a database
    instance, and each of its ``cubes`` (``host, instance, cube_name``) gets a
    backup file name under that server's backup path.  Cube instances
    without a database instance to take them are kept with status
    ``unassigned``."""
    now = run_time(spark, root, now)
    return ops.assign_cube_backups(ops.service_instances(services), cubes,
                                   read_table(spark, root, "fleet_servers"), _backup_paths(spark, root), now)


def backup_run_report(spark: SparkSession, root: str, now: dt.datetime | None = None,
                      services: DataFrame | None = None, cubes: DataFrame | None = None) -> DataFrame:
    """Nightly backup report, one row per server: last run's duration, runs
    kept in the 14-day window, folder status and uncollected folders.  Given
    the hosts' ``services`` and ``cubes``, it also counts the cube backups
    assigned to each server."""
    now = run_time(spark, root, now)
    rolling = backup_durations_rolling(spark, root, now)
    w_last = rolling.groupBy("server").agg(
        F.count("*").alias("runs_14d"),
        F.max_by(F.struct("run_date", "start_time", "end_time", "seconds"),
                 F.struct("run_date", "start_time")).alias("last_run"),
        F.count(F.when(F.col("seconds").isNull(), True)).alias("unfinished_14d"))
    status = backup_folder_status(spark, root, now)
    unc = uncollected_folders(spark, root).groupBy("server").agg(
        F.sort_array(F.collect_set("folder")).alias("uncollected"))
    report = status.join(w_last, "server", "left").join(unc, "server", "left")
    if services is not None and cubes is not None:
        assigned = cube_backup_assignments(spark, root, services, cubes, now)
        report = report.join(assigned.where(F.col("status") == "ok").groupBy("server")
                             .agg(F.count("*").alias("cube_backups")), "server", "left")
    else:
        report = report.withColumn("cube_backups", F.lit(None).cast("bigint"))
    return (report
            .select("server", "status", "action", "checked_at",
                    F.coalesce("runs_14d", F.lit(0)).alias("runs_14d"),
                    F.coalesce("unfinished_14d", F.lit(0)).alias("unfinished_14d"),
                    F.col("last_run.run_date").alias("last_run_date"),
                    F.col("last_run.start_time").alias("last_start_time"),
                    F.col("last_run.end_time").alias("last_end_time"),
                    F.col("last_run.seconds").alias("last_seconds"),
                    F.coalesce("uncollected", F.array().cast("array<string>")).alias("uncollected"),
                    "cube_backups"))


# Check queries (DuckDB) for the jobs above, written in a different form from
# the Spark plans: correlated MAX subqueries instead of joins to aggregates.

CURRENT_CATALOG_SQL = """
SELECT DISTINCT d.* FROM database_observations d
WHERE d.observed_at = (SELECT max(x.observed_at) FROM database_observations x WHERE x.server = d.server)
"""

BACKUP_COVERAGE_SQL = f"""
WITH cur AS ({CURRENT_CATALOG_SQL}),
dbs AS (
  SELECT * FROM cur c
  WHERE upper(c.state_desc) = 'ONLINE' AND lower(c.name) <> 'tempdb'
    AND NOT EXISTS (SELECT 1 FROM admin_config a WHERE a.server = c.server AND a.kind = 'backup'
                    AND lower(rtrim(a.definition)) = lower(rtrim(c.name)))
),
sets AS (SELECT DISTINCT * FROM backup_history),
newest AS (
  SELECT d.server, d.name, d.is_read_only,
    (SELECT max(s.backup_start_date) FROM sets s WHERE s.server = d.server
       AND lower(s.database_name) = lower(d.name) AND s.type <> 'L') AS nb
  FROM dbs d
)
SELECT n.server, n.name AS database_name, s.backup_start_date AS last_backup,
  TIMESTAMP '{{now}}' AS reported_at, s.type, n.is_read_only,
  (s.backup_start_date IS NULL OR s.backup_start_date < TIMESTAMP '{{now}}' - INTERVAL 1 DAY) AS is_stale
FROM newest n LEFT JOIN sets s ON s.server = n.server AND lower(s.database_name) = lower(n.name)
  AND s.backup_start_date = n.nb
"""

LOG_BACKUP_LAG_SQL = f"""
WITH cur AS ({CURRENT_CATALOG_SQL}),
dbs AS (
  SELECT * FROM cur c
  WHERE upper(c.state_desc) = 'ONLINE' AND lower(c.name) <> 'tempdb'
    AND upper(c.recovery_model_desc) IN ('FULL', 'BULK_LOGGED')
    AND NOT EXISTS (SELECT 1 FROM admin_config a WHERE a.server = c.server AND a.kind = 'backup'
                    AND lower(rtrim(a.definition)) = lower(rtrim(c.name)))
),
lagged AS (
  SELECT d.server, d.name AS database_name, d.recovery_model_desc,
    (SELECT max(b.backup_start_date) FROM backup_history b
      WHERE b.server = d.server AND lower(b.database_name) = lower(d.name)
        AND b.type = 'L' AND NOT coalesce(b.is_copy_only, false)) AS last_log_backup
  FROM dbs d
)
SELECT *, (epoch_us(TIMESTAMP '{{now}}') - epoch_us(last_log_backup)) / 3.6e9 AS hours_since,
  (last_log_backup IS NULL OR last_log_backup < TIMESTAMP '{{now}}' - INTERVAL 6 HOUR) AS is_late
FROM lagged
"""

DELETABLE_BACKUPS_SQL = """
WITH s AS (SELECT DISTINCT server, database_name, backup_set_id, type, backup_finish_date, backup_size, physical_device_name
           FROM backup_history WHERE backup_finish_date IS NOT NULL AND NOT is_copy_only)
SELECT s.*, b.backup_set_id AS base_backup_set_id
FROM s JOIN s b ON b.server = s.server AND lower(b.database_name) = lower(s.database_name) AND b.type = 'D'
  AND b.backup_finish_date <= TIMESTAMP '{now}' - INTERVAL 14 DAY AND s.backup_finish_date < b.backup_finish_date
WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.server = b.server AND lower(x.database_name) = lower(b.database_name) AND x.type = 'D'
  AND x.backup_finish_date <= TIMESTAMP '{now}' - INTERVAL 14 DAY
  AND (x.backup_finish_date, x.backup_set_id) > (b.backup_finish_date, b.backup_set_id))
"""

RESTORE_SEQUENCE_SQL = f"""
WITH s AS (
  SELECT DISTINCT server, lower(database_name) AS db, backup_set_id, type, physical_device_name,
    backup_start_date AS started, backup_finish_date AS finished
  FROM backup_history WHERE backup_finish_date IS NOT NULL AND NOT is_copy_only
),
f AS (
  SELECT * FROM s WHERE type = 'D'
  QUALIFY row_number() OVER (PARTITION BY server, db ORDER BY finished DESC, backup_set_id DESC) = 1
),
i AS (
  SELECT s.* FROM s JOIN f USING (server, db) WHERE s.type = 'I' AND s.started >= f.finished
  QUALIFY row_number() OVER (PARTITION BY server, db ORDER BY s.finished DESC, s.backup_set_id DESC) = 1
),
l AS (
  SELECT s.* FROM s JOIN f USING (server, db) LEFT JOIN i USING (server, db)
  WHERE s.type = 'L' AND s.finished > greatest(f.finished, coalesce(i.finished, f.finished))
),
a AS (
  SELECT *, row_number() OVER (PARTITION BY server, db ORDER BY stage, finished, backup_set_id) AS step
  FROM (SELECT 0 AS stage, * FROM f UNION ALL SELECT 1, * FROM i UNION ALL SELECT 2, * FROM l)
),
d AS (SELECT DISTINCT server, name FROM ({CURRENT_CATALOG_SQL}) WHERE lower(name) <> 'tempdb')
SELECT d.server, d.name AS database_name, coalesce(a.step, 0) AS step, a.backup_set_id, a.type,
  a.physical_device_name, a.finished AS backup_finish_date
FROM d LEFT JOIN a ON a.server = d.server AND a.db = lower(d.name)
"""

LAST_BACKUP_PER_DATABASE_SQL = f"""
WITH cur AS ({CURRENT_CATALOG_SQL}),
sets AS (SELECT DISTINCT * FROM backup_history),
newest AS (
  SELECT c.server, c.name,
    (SELECT max(s.backup_start_date) FROM sets s WHERE s.server = c.server
       AND lower(s.database_name) = lower(c.name) AND s.type <> 'L') AS nb
  FROM cur c
)
SELECT n.server, n.name AS database_name, s.backup_set_id, s.backup_start_date, s.type
FROM newest n LEFT JOIN sets s ON s.server = n.server AND lower(s.database_name) = lower(n.name)
  AND s.backup_start_date = n.nb
"""

BACKUP_RUN_DURATIONS_SQL = """
WITH r AS (
  SELECT server, run_id,
    min(marked_at) FILTER (WHERE lower(mark) = 'start') AS s,
    max(marked_at) FILTER (WHERE lower(mark) = 'end') AS e
  FROM backup_run_marks GROUP BY server, run_id
)
SELECT server, run_id, CAST(s AS DATE) AS run_date, strftime(s, '%H:%M:%S') AS start_time,
  strftime(e, '%H:%M:%S') AS end_time,
  CAST(epoch(date_trunc('second', e)) - epoch(date_trunc('second', s)) AS BIGINT) AS seconds
FROM r WHERE s IS NOT NULL
"""

BACKUP_DURATIONS_ROLLING_SQL = f"""
SELECT * FROM ({BACKUP_RUN_DURATIONS_SQL}) d
WHERE (SELECT min(marked_at) FROM backup_run_marks m WHERE m.server = d.server AND m.run_id = d.run_id
       AND lower(m.mark) = 'start') >= TIMESTAMP '{{now}}' - INTERVAL 14 DAY
"""

_PATHS_SQL = """
SELECT f.server, regexp_replace(replace(
    (SELECT max(a.value) FROM admin_config a WHERE a.server = f.server AND a.kind = 'setting'
       AND lower(a.definition) = 'backuplw'), '\\Backup\\Backup', '\\Backup'), '\\\\+$', '') AS p
FROM fleet_servers f
"""

BACKUP_FOLDER_STATUS_SQL = f"""
WITH p AS ({_PATHS_SQL})
SELECT p.server,
  CASE WHEN EXISTS (SELECT 1 FROM folder_listing l WHERE l.server = p.server AND lower(l.parent) = lower(p.p)
                    AND NOT l.is_dir AND lower(l.name) = 'savenow') THEN 'not_collected'
       WHEN EXISTS (SELECT 1 FROM folder_listing l WHERE l.server = p.server AND lower(l.parent) = lower(p.p)
                    AND NOT l.is_dir AND lower(l.name) LIKE '%.bak') THEN 'ok'
       ELSE 'empty' END AS status,
  TIMESTAMP '{{now}}' AS checked_at
FROM p
"""

UNCOLLECTED_FOLDERS_SQL = f"""
WITH p AS ({_PATHS_SQL})
SELECT DISTINCT p.server, p.p || '\\' || l.name AS folder
FROM p JOIN folder_listing l ON l.server = p.server AND lower(l.parent) = lower(p.p)
WHERE lower(l.name) LIKE 'nonetworkbackup%'
"""

BACKUP_GAP_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT server, lower(database_name) AS database_name, backup_start_date AS ts
  FROM (SELECT DISTINCT * FROM backup_history) WHERE type IN ('D', 'I') AND NOT is_copy_only
), g AS (
  SELECT *, lead(ts) OVER (PARTITION BY server, database_name ORDER BY ts) AS nxt FROM t
)
SELECT server, database_name, count(*) AS backups, max(ts) AS last_backup,
  max(epoch(coalesce(nxt, TIMESTAMP '{now}')) - epoch(ts)) / 3600.0 AS max_gap_hours,
  (epoch(TIMESTAMP '{now}') - epoch(max(ts))) / 3600.0 AS open_gap_hours
FROM g GROUP BY server, database_name
"""

DAILY_BACKUP_VOLUME_SQL = """
SELECT server, CAST(backup_start_date AS DATE) AS day, type, count(*) AS backups,
  CAST(sum(backup_size) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE is_copy_only) AS copy_only,
  count(*) FILTER (WHERE backup_finish_date IS NULL) AS unfinished
FROM (SELECT DISTINCT * FROM backup_history) GROUP BY ALL
"""
