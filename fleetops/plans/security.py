"""Security jobs: error-log parsing, failed-login harvest and reports,
orphaned database users and unsafe assemblies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.functions.columns import client_address, ntz_micros, quoted_text, ts_literal
from fleetops.operators import security as ops
from fleetops.operators.catalog import current_rows
from fleetops.plans.common import STORED_AUDIT_LOG, append_new_events, log_failure, run_time
from fleetops.sources import errorlog, sinks
from fleetops.sources.schemas import schema
from fleetops.sources.tables import read_table


#: Session setting naming a folder of typed log records written by
#: :func:`parse_errorlog` for this fleet root; when set, the log reports read
#: it instead of parsing the raw lines again.
PARSED_LOG_CONF = "fleetops.parsed_errorlog"

#: An integrity check in the log: the database's name, then the result.
CHECKDB_PATTERN = r"(?is)^CHECKDB for database '(.*)' finished (.*)$"

#: A failed or successful login that names its user in quotes.
LOGIN_PATTERN = r"(?i)^login (failed|succeeded) for user[^']*'[^']*'"

#: Columns of the typed log records.
PARSED_LOG = schema("server string, file_name string, line_no bigint, log_date timestamp_ntz, "
                    "process_info string, log_text string")


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed log records: parsed once per night into the folder the session
    setting ``fleetops.parsed_errorlog`` names, or parsed from the raw lines
    when it is unset."""
    path = spark.conf.get(PARSED_LOG_CONF, None)
    if path:
        return spark.read.schema(PARSED_LOG).parquet(path)
    return errorlog.parse_errorlog(read_table(spark, root, "errorlog_lines"))


def parse_errorlog(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed log records from the raw harvested lines; with ``quarantine``,
    malformed lines are written there (server, file_name, line_no, line)."""
    lines = read_table(spark, root, "errorlog_lines")
    if quarantine:
        sinks.write_new_location(errorlog.malformed_lines(lines), quarantine)
    return errorlog.parse_errorlog(lines)


def failed_logins(spark: SparkSession, root: str, actor: str = ops.DEFAULT_ACTOR) -> DataFrame:
    """Failed-login lines in the audit-log shape, one row per line."""
    return ops.as_audit_rows(ops.failed_login_lines(parsed_log(spark, root)), actor)


def harvest_failed_logins(spark: SparkSession, root: str, audit_log: str | None = None,
                          actor: str = ops.DEFAULT_ACTOR, now: dt.datetime | None = None) -> DataFrame:
    """Nightly harvest: failed-login events not yet in the audit log.

    An event is ``(server, log_date, process_info, log_text)``: identical
    lines at the same instant count once, and reruns add nothing even after
    line numbers restart at rotation.  With ``audit_log`` the new events are
    appended there (compared only against the logged days of this batch);
    a failure writes one error row to the log instead.
    """
    events = ops.as_audit_rows(ops.failed_login_events(parsed_log(spark, root)), actor,
                               with_proc_id=True)
    if not audit_log:
        return events
    try:
        return append_new_events(events, audit_log)
    except Exception as error:
        log_failure(spark, audit_log, ops.FAILED_LOGIN_SOURCE, None, error,
                    run_time(spark, root, now), actor)
        raise


def number_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines numbered from 1 per server and day in time order."""
    return ops.number_log_lines(parsed_log(spark, root)).select(
        "server", "log_date", "process_info", "log_text", "line_number")


def failed_login_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_login_events(parsed_log(spark, root))


def failed_logins_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily failed-login count per server and login name (NULL when the
    message names no login)."""
    ev = failed_login_events(spark, root)
    return (ev.groupBy("server", F.to_date("log_date").alias("day"),
                       quoted_text("log_text").alias("login_name"))
            .agg(F.count("*").alias("failures")))


def peak_failed_logins(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Per server and day: the failed-login events and the busiest
    ``minutes``-long window (aligned like the burst alert's windows) with its
    count; on a tie the earliest window.  Window counts are a map-side
    combined aggregate; the peak is then a ``max_by`` over at most a day's
    windows per server, so no server's events are ever ranked in one task.
    """
    ev = failed_login_events(spark, root)
    per = (ev.groupBy("server", F.to_date("log_date").alias("day"),
                      F.window("log_date", f"{minutes} minutes").alias("w"))
           .agg(F.count("*").alias("n")))
    first_on_tie = F.struct(F.col("n"), -ntz_micros(F.col("w.start")))
    peak = per.groupBy("server", "day").agg(
        F.sum("n").alias("failures"), F.max_by(F.col("w"), first_on_tie).alias("peak"),
        F.max("n").alias("peak_failures"))
    return peak.select("server", "day", F.col("failures").cast("bigint").alias("failures"),
                       F.col("peak.start").alias("peak_start"), F.col("peak.end").alias("peak_end"),
                       "peak_failures")


def errorlog_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Is each server's error log cycled daily?

    Per server, from its parsed lines: the log files kept, the first and last
    day they cover, the files whose lines span more than one day (a missed
    cycle) and the days in that range without any line (a gap, e.g. files
    already deleted or a server that was down).  Everything is map-side
    combined aggregates over (server, file) and (server, day).
    """
    lines = parsed_log(spark, root).select("server", "file_name", F.to_date("log_date").alias("day"))
    files = (lines.groupBy("server", "file_name")
             .agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
             .groupBy("server")
             .agg(F.count("*").alias("files"), F.min("_first").alias("first_day"),
                  F.max("_last").alias("last_day"),
                  F.count(F.when(F.col("_last") > F.col("_first"), True)).alias("multi_day_files")))
    days = lines.select("server", "day").distinct().groupBy("server").agg(F.count("*").alias("_days"))
    out = files.join(days, "server")
    return out.select(
        "server", "files", "first_day", "last_day", "multi_day_files",
        (F.date_diff("last_day", "first_day") + 1 - F.col("_days")).cast("bigint").alias("days_without_lines"),
        (F.col("multi_day_files") > 0).alias("rotation_missed"))


#: The same for checks that found errors too.  A name may hold quotes itself.
CHECKED_NAME = r"(?s)^CHECKDB for database '(.*)' (?:finished|found) "


def integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Database integrity checks as the error log reports them.

    Per server and database named in ``CHECKDB for database '<name>' ...``
    lines (each distinct event once): the checks logged, the last one's time
    and duration in minutes, whether it finished without errors, the longest
    duration and the checks that found errors.  On equal times the longer
    duration and a failed result win, so the answer never depends on order.
    """
    ev = (parsed_log(spark, root).where(F.col("log_text").rlike(CHECKED_NAME))
          .select("server", "log_date", "process_info", "log_text").distinct())
    text = F.col("log_text")
    minutes = (F.regexp_extract(text, r"Elapsed: (\d+) hours", 1).try_cast("int") * 60
               + F.regexp_extract(text, r"hours (\d+) minutes", 1).try_cast("int"))
    checks = ev.select(
        "server", F.regexp_extract(text, CHECKED_NAME, 1).alias("database_name"),
        "log_date", minutes.alias("minutes"),
        (~text.contains("finished without errors")).cast("int").alias("_failed"))
    agg = checks.groupBy("server", "database_name").agg(
        F.count("*").alias("checks"),
        F.max(F.struct("log_date", "minutes")).alias("_last"),
        F.max(F.struct("log_date", "_failed")).alias("_last_result"),
        F.max("minutes").alias("max_minutes"),
        F.sum("_failed").cast("bigint").alias("checks_with_errors"))
    return agg.select("server", "database_name", "checks", F.col("_last.log_date").alias("last_check"),
                      F.col("_last.minutes").alias("last_minutes"),
                      (F.col("_last_result._failed") == 0).alias("last_clean"),
                      "max_minutes", "checks_with_errors")


def overdue_integrity_checks(spark: SparkSession, root: str, now: dt.datetime | None = None,
                             days: int = 7) -> DataFrame:
    """Online databases and their last integrity checks, clean or not.

    ``is_overdue`` flags a database without a clean check in the last ``days``
    days.  A database's name may hold quotes; it ends at the last
    ``' finished`` of the line.  Names are compared without case.
    """
    cutoff = ts_literal(run_time(spark, root, now) - dt.timedelta(days=days))
    dbs = (current_rows(read_table(spark, root, "database_observations"))
           .where((F.upper("state_desc") == "ONLINE") & (F.lower("name") != "tempdb"))
           .select("server", F.col("name").alias("database_name"), F.lower("name").alias("_db")).distinct())
    lines = read_table(spark, root, "checkdb_lines").select(
        "server", "line", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))
    text = F.col("log_text")
    checks = (errorlog.parse_errorlog(lines).where(text.rlike(CHECKDB_PATTERN))
              .groupBy("server", F.lower(F.regexp_extract(text, CHECKDB_PATTERN, 1)).alias("_db"))
              .agg(F.max("log_date").alias("last_check"),
                   F.max(F.when(F.lower(F.regexp_extract(text, CHECKDB_PATTERN, 2)).startswith("without errors"),
                                F.col("log_date"))).alias("last_clean_check")))
    return dbs.join(checks, ["server", "_db"], "left").select(
        "server", "database_name", "last_check", "last_clean_check",
        (F.col("last_clean_check").isNull() | (F.col("last_clean_check") < cutoff)).alias("is_overdue"))


def logins_after_failures(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Successful logins that follow at least ``threshold`` failures of the
    same login since its previous success: the mark of a guessed password.

    Each event counts once.  Failures at the very time of a success belong to
    the next one.  Series are closed within a day first.  Only what may go on
    from one day to another, two rows per login and day at most, is then
    joined up over the days, so a login under attack is not one task.
    """
    # One pattern finds the events: each reference to the text in a filter cuts it out of the line anew.
    events = (parsed_log(spark, root).where(F.col("server").isNotNull() & F.col("log_text").rlike(LOGIN_PATTERN))
              .select("server", "log_date", "process_info", "log_text").distinct())
    failed = F.lower("log_text").startswith("login failed")
    login = ["server", "login_name"]
    times = (events.groupBy("server", quoted_text("log_text").alias("login_name"), F.to_date("log_date").alias("_day"), "log_date")
             .agg(F.count_if(failed).alias("_failed"), F.max(F.when(~failed, F.col("log_date"))).alias("_success")))
    day = Window.partitionBy(*login, "_day")
    later = day.orderBy(F.desc("log_date")).rowsBetween(Window.unboundedPreceding, -1)
    marks = (times.withColumn("_next", F.last("_success", ignorenulls=True).over(later))
             .withColumn("_first", F.min("_success").over(day)))
    # A success closes its series; failures count for the next one.
    part = F.explode(F.array(
        F.struct(F.col("_next").alias("succeeded_at"), F.col("_failed").alias("failures"),
                 F.when(F.col("_failed") > 0, F.col("log_date")).alias("failed_at")),
        F.struct(F.col("_success").alias("succeeded_at"), F.lit(0).cast("bigint").alias("failures"),
                 F.lit(None).cast("timestamp_ntz").alias("failed_at"))))
    totals = [F.sum("failures").alias("failures"), F.min("failed_at").alias("failed_at")]
    # A series that began after the day's first success is whole already.
    whole = F.when(F.col("succeeded_at") > F.col("_first"), F.col("succeeded_at"))
    series = (marks.select(*login, "_day", "_first", part.alias("p")).select(*login, "_day", "_first", "p.*")
              .groupBy(*login, "_day", "succeeded_at", whole.alias("_whole")).agg(*totals)
              .where(F.col("_whole").isNull() | (F.col("failures") >= threshold)))
    later_days = (Window.partitionBy(*login, "_whole").orderBy(F.desc("_day"), F.asc_nulls_first("succeeded_at"))
                  .rowsBetween(Window.unboundedPreceding, 0))
    return (series.withColumn("succeeded_at", F.last("succeeded_at", ignorenulls=True).over(later_days))
            .groupBy(*login, "_whole", "succeeded_at").agg(*totals)
            .where(F.col("succeeded_at").isNotNull() & (F.col("failures") >= threshold))
            .select(*login, "succeeded_at", "failures", F.col("failed_at").alias("first_failure")))


def top_failed_login_clients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with the most failed-login events.

    Counts are combined map-side per client; the top ``k`` is taken with a
    per-partition top-k and a final merge of ``k`` rows per partition, so
    only those rows are ever ranked in one place.
    """
    ev = failed_login_events(spark, root).withColumn("client", client_address("log_text"))
    per_client = (ev.where(F.col("client").isNotNull()).groupBy("client")
                  .agg(F.count("*").alias("failures"), F.count_distinct("server").alias("servers")))
    top = per_client.orderBy(F.desc("failures"), F.asc("client")).limit(k)
    w = Window.orderBy(F.desc("failures"), F.asc("client"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client",
                      "failures", "servers")


def approx_failed_login_users(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct login names with failed logins per server.

    An HLL sketch per server (relative standard error about 0.8% at
    ``lg_config_k`` 14) that counts small sets exactly; the sketches are
    mergeable, so per-day results can be rolled up later.
    """
    ev = failed_login_events(spark, root).withColumn("login_name", quoted_text("log_text"))
    return (ev.where(F.col("login_name").isNotNull()).groupBy("server")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("login_name", lg_config_k))
                 .cast("bigint").alias("distinct_users")))


def orphaned_users(spark: SparkSession, root: str, target: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Users of online databases whose SID maps to no login on the same
    server, by each server's release rule; published per server."""
    current = current_rows(read_table(spark, root, "database_observations"))
    out = ops.orphaned_users(read_table(spark, root, "principals"),
                             read_table(spark, root, "fleet_servers"),
                             ops.readable_databases(current))
    if target:
        reporting = read_table(spark, root, "principals").select("server").distinct()
        sinks.publish_slices(out, target, reporting, sinks.new_version(run_time(spark, root, now)))
    return out


def unsafe_assemblies(spark: SparkSession, root: str, assemblies: DataFrame) -> DataFrame:
    """User-defined assemblies of readable databases whose permission set is
    not safe, from an assembly inventory (``server, db_name, name,
    permission_set_desc, is_user_defined``)."""
    readable = ops.readable_databases(current_rows(read_table(spark, root, "database_observations")))
    inv = assemblies.join(readable.select("server", F.col("name").alias("db_name")),
                          ["server", "db_name"], "left_semi")
    return ops.unsafe_assemblies(inv)


def security_audit(spark: SparkSession, root: str, assemblies: DataFrame | None = None,
                   target: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Nightly security findings per server: orphaned users and, when an
    assembly inventory is supplied, unsafe user assemblies.

    Columns: ``server, finding, db_name, object_name, detail``.
    """
    users = orphaned_users(spark, root).select(
        "server", F.lit("orphaned_user").alias("finding"), "db_name",
        F.col("user_name").alias("object_name"), F.hex("sid").alias("detail"))
    out = users
    if assemblies is not None:
        out = out.unionByName(unsafe_assemblies(spark, root, assemblies).select(
            "server", F.lit("unsafe_assembly").alias("finding"), "db_name",
            F.col("name").alias("object_name"), F.col("permission_set_desc").alias("detail")))
    if target:
        reporting = read_table(spark, root, "fleet_servers").select("server")
        sinks.publish_slices(out, target, reporting, sinks.new_version(run_time(spark, root, now)))
    return out


# Check queries (DuckDB).  Lines are parsed with DuckDB's regex engine and
# its timestamp cast, independently of the Spark parser.

PARSED_LOG_SQL = r"""
SELECT server, file_name, line_no, collected_at,
  try_cast(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\.\d{2}) ', 1) AS TIMESTAMP) AS log_date,
  regexp_extract(line, '(?s)^\S+ \S+ ([^ ]+) +(.*)$', 1) AS process_info,
  regexp_extract(line, '(?s)^\S+ \S+ ([^ ]+) +(.*)$', 2) AS log_text
FROM errorlog_lines
WHERE regexp_matches(line, '(?s)^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\.\d{2} [^ ]+ +.*$')
"""

PARSE_ERRORLOG_SQL = f"""
SELECT server, file_name, line_no, log_date, process_info, log_text FROM ({PARSED_LOG_SQL})
WHERE log_date IS NOT NULL
"""

_FAILED_SQL = f"""
SELECT * FROM ({PARSE_ERRORLOG_SQL}) WHERE lower(log_text) LIKE 'login failed%'
"""

FAILED_LOGINS_SQL = f"""
SELECT server, log_date AS action_time, process_info AS db, log_text AS message, 78999 AS errnr,
  'WARNING' AS type, 'LOGON_ERRORS' AS source, 'CORP\\collector' AS loginame, 'CORP\\collector' AS usrname
FROM ({_FAILED_SQL})
"""

HARVEST_FAILED_LOGINS_SQL = f"SELECT DISTINCT * FROM ({FAILED_LOGINS_SQL})"

NUMBER_LOG_LINES_SQL = f"""
SELECT server, log_date, process_info, log_text,
  row_number() OVER (PARTITION BY server, CAST(log_date AS DATE)
                     ORDER BY log_date, file_name, line_no, log_text, process_info) AS line_number
FROM ({PARSE_ERRORLOG_SQL})
"""

_EVENTS_SQL = f"SELECT DISTINCT server, log_date, process_info, log_text FROM ({_FAILED_SQL})"

FAILED_LOGINS_BY_USER_DAY_SQL = f"""
SELECT server, CAST(log_date AS DATE) AS day,
  CASE WHEN regexp_matches(log_text, '''[^'']*''') THEN regexp_extract(log_text, '''([^'']*)''', 1) END AS login_name,
  count(*) AS failures
FROM ({_EVENTS_SQL}) GROUP BY ALL
"""

PEAK_FAILED_LOGINS_SQL = f"""
WITH w AS (
  SELECT server, CAST(log_date AS DATE) AS day, time_bucket(INTERVAL 10 MINUTE, log_date) AS ws,
    count(*) AS n
  FROM ({_EVENTS_SQL}) GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY server, day ORDER BY n DESC, ws) AS rk,
    sum(n) OVER (PARTITION BY server, day) AS total
  FROM w
)
SELECT server, day, CAST(total AS BIGINT) AS failures, ws AS peak_start,
  ws + INTERVAL 10 MINUTE AS peak_end, n AS peak_failures
FROM r WHERE rk = 1
"""

ERRORLOG_ROTATION_SQL = f"""
WITH l AS (SELECT server, file_name, CAST(log_date AS DATE) AS day FROM ({PARSE_ERRORLOG_SQL})),
f AS (SELECT server, file_name, min(day) AS d0, max(day) AS d1 FROM l GROUP BY ALL),
s AS (
  SELECT server, count(*) AS files, min(d0) AS first_day, max(d1) AS last_day,
    count(*) FILTER (WHERE d1 > d0) AS multi_day_files
  FROM f GROUP BY ALL
)
SELECT s.*,
  CAST(date_diff('day', first_day, last_day) + 1
       - (SELECT count(DISTINCT day) FROM l WHERE l.server = s.server) AS BIGINT) AS days_without_lines,
  multi_day_files > 0 AS rotation_missed
FROM s
"""

OVERDUE_INTEGRITY_CHECKS_SQL = f"""
WITH errorlog_lines AS (
  SELECT server, '' AS file_name, 1 AS line_no, line, collected_at FROM checkdb_lines
),
c AS (
  SELECT server, log_date,
    regexp_extract(lower(log_text), '(?s)^checkdb for database ''(.*)'' finished (.*)$', ['db', 'result']) AS m
  FROM ({PARSE_ERRORLOG_SQL}) WHERE regexp_matches(lower(log_text), '(?s)^checkdb for database ''.*'' finished ')
),
d AS (
  SELECT DISTINCT server, name FROM database_observations o
  WHERE observed_at = (SELECT max(observed_at) FROM database_observations x WHERE x.server = o.server)
    AND upper(state_desc) = 'ONLINE' AND lower(name) <> 'tempdb'
)
SELECT d.server, d.name AS database_name, max(log_date) AS last_check,
  max(log_date) FILTER (starts_with(m.result, 'without errors')) AS last_clean_check,
  coalesce(max(log_date) FILTER (starts_with(m.result, 'without errors'))
           < TIMESTAMP '{{now}}' - INTERVAL 7 DAY, true) AS is_overdue
FROM d LEFT JOIN c ON c.server = d.server AND m.db = lower(d.name) GROUP BY d.server, d.name
"""

LOGINS_AFTER_FAILURES_SQL = f"""
WITH e AS (
  SELECT DISTINCT server, log_date, process_info, log_text, regexp_extract(log_text, '''([^'']*)''', 1) AS login_name,
    lower(log_text) LIKE 'login failed for user%' AS failed
  FROM ({PARSE_ERRORLOG_SQL})
  WHERE regexp_matches(lower(log_text), '^login (failed|succeeded) for user') AND regexp_matches(log_text, '''[^'']*''')
),
s AS (SELECT DISTINCT server, login_name, log_date FROM e WHERE NOT failed),
p AS (SELECT *, lag(log_date) OVER (PARTITION BY server, login_name ORDER BY log_date) AS previous FROM s)
SELECT p.server, p.login_name, p.log_date AS succeeded_at, count(*) AS failures, min(e.log_date) AS first_failure
FROM p JOIN e ON e.failed AND e.server = p.server AND e.login_name = p.login_name AND e.log_date < p.log_date
  AND (p.previous IS NULL OR e.log_date >= p.previous)
GROUP BY ALL HAVING count(*) >= 5
"""

INTEGRITY_CHECKS_SQL = f"""
WITH e AS (
  SELECT DISTINCT server, log_date, process_info, log_text FROM ({PARSE_ERRORLOG_SQL})
  WHERE regexp_matches(log_text, '(?s)^CHECKDB for database ''.*'' (finished|found) ')
),
c AS (
  SELECT server, regexp_extract(log_text, '(?s)^CHECKDB for database ''(.*)'' (finished|found) ', 1) AS database_name,
    log_date,
    TRY_CAST(regexp_extract(log_text, 'Elapsed: ([0-9]+) hours', 1) AS INTEGER) * 60
      + TRY_CAST(regexp_extract(log_text, 'hours ([0-9]+) minutes', 1) AS INTEGER) AS minutes,
    CASE WHEN contains(log_text, 'finished without errors') THEN 0 ELSE 1 END AS failed
  FROM e
),
g AS (
  SELECT server, database_name, count(*) AS checks, max(log_date) AS last_check,
    max(minutes) AS max_minutes, CAST(sum(failed) AS BIGINT) AS checks_with_errors
  FROM c GROUP BY ALL
)
SELECT g.server, g.database_name, g.checks, g.last_check,
  (SELECT max(minutes) FROM c WHERE c.server = g.server AND c.database_name = g.database_name
     AND c.log_date = g.last_check) AS last_minutes,
  (SELECT max(failed) FROM c WHERE c.server = g.server AND c.database_name = g.database_name
     AND c.log_date = g.last_check) = 0 AS last_clean,
  g.max_minutes, g.checks_with_errors
FROM g
"""

TOP_FAILED_LOGIN_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY failures DESC, client) AS INTEGER) AS rank, client, failures, servers
FROM (
  SELECT regexp_extract(log_text, '\\[CLIENT: ([^\\]]*)\\]', 1) AS client, count(*) AS failures,
    count(DISTINCT server) AS servers
  FROM ({_EVENTS_SQL}) WHERE regexp_matches(log_text, '\\[CLIENT: ([^\\]]*)\\]')
  GROUP BY 1
) ORDER BY failures DESC, client LIMIT 10
"""

APPROX_FAILED_LOGIN_USERS_SQL = f"""
SELECT server, count(DISTINCT regexp_extract(log_text, '''([^'']*)''', 1)) AS distinct_users
FROM ({_EVENTS_SQL}) WHERE regexp_matches(log_text, '''[^'']*''') GROUP BY server
"""

ORPHANED_USERS_SQL = """
WITH cur AS (
  SELECT DISTINCT d.server, d.name FROM database_observations d
  WHERE upper(d.state_desc) = 'ONLINE' AND d.observed_at =
    (SELECT max(x.observed_at) FROM database_observations x WHERE x.server = d.server)
), u AS (
  SELECT p.*, (SELECT try_cast(split_part(s.product_version, '.', 1) AS INTEGER) FROM fleet_servers s
               WHERE s.server = p.server AND s.product_version LIKE '%.%') AS major
  FROM principals p
  WHERE p.scope = 'DATABASE' AND EXISTS (SELECT 1 FROM cur c WHERE c.server = p.server
                                          AND lower(c.name) = lower(p.db_name))
)
SELECT DISTINCT server, db_name, name AS user_name, sid FROM u
WHERE CASE WHEN major IS NULL OR major >= 11 THEN authentication_type_desc = 'INSTANCE'
           ELSE coalesce(issqluser, false) AND sid IS NOT NULL AND sid <> '\\x00'::BLOB AND octet_length(sid) <= 16 END
  AND NOT EXISTS (SELECT 1 FROM principals l WHERE l.scope = 'SERVER' AND l.server = u.server AND l.sid = u.sid)
"""


def audit_log_warnings(spark: SparkSession, root: str, audit_log: str | None = None,
                     now: dt.datetime | None = None, actor: str = ops.DEFAULT_ACTOR) -> DataFrame:
    """Append the night's warnings to the shared audit log and return them as
    stored: new failed logins (``LOGON_ERRORS``) and databases whose last
    backup is stale (``BACKUP_CHECK``); columns a source lacks are NULL."""
    from fleetops.plans import backups
    from fleetops.plans.common import append_audit_log as append, audit_rows
    from fleetops.session import scratch_path
    now = run_time(spark, root, now)
    audit_log = audit_log or scratch_path(spark, "audit_log")
    harvest_failed_logins(spark, root, audit_log, actor, now)
    stale = backups.backup_coverage(spark, root, now).where(F.col("is_stale")).select(
        "server", F.lit(now).cast("timestamp_ntz").alias("action_time"), F.col("database_name").alias("db"),
        F.concat(F.lit("no backup since "), F.coalesce(F.col("last_backup").cast("string"), F.lit("ever")))
        .alias("message"))
    append(audit_rows(stale, source="BACKUP_CHECK", type_="WARNING", errnr=78998, actor=actor), audit_log)
    return spark.read.schema(STORED_AUDIT_LOG).parquet(audit_log).drop("log_day")
