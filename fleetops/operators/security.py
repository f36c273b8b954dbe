"""Failed logins, log-line numbering, orphaned users and unsafe assemblies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.columns import FAILED_LOGIN_PREFIX, major_version

#: Audit-log constants of a failed-login event.
FAILED_LOGIN_ERRNR = 78999
FAILED_LOGIN_TYPE = "WARNING"
FAILED_LOGIN_SOURCE = "LOGON_ERRORS"
#: The account the harvest runs as; it is recorded as the audit row's user.
DEFAULT_ACTOR = "CORP\\collector"

EVENT_KEY = ["server", "log_date", "process_info", "log_text"]


def is_failed_login(text="log_text"):
    return F.lower(F.col(text)).startswith(FAILED_LOGIN_PREFIX)


def failed_login_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose message starts with 'Login failed' (any case)."""
    return parsed.where(is_failed_login())


def failed_login_events(parsed: DataFrame) -> DataFrame:
    """Distinct failed-login events ``(server, log_date, process_info,
    log_text)``, with ``proc_id``: the event's first line number in its file
    (files rotate daily, so this numbers lines within server and day)."""
    return (failed_login_lines(parsed).groupBy(*EVENT_KEY)
            .agg(F.min("line_no").cast("int").alias("proc_id")))


def as_audit_rows(events: DataFrame, actor: str = DEFAULT_ACTOR, with_proc_id: bool = False) -> DataFrame:
    cols = ["server", F.col("log_date").alias("action_time"), F.col("process_info").alias("db"),
            F.col("log_text").alias("message"),
            F.lit(FAILED_LOGIN_ERRNR).cast("int").alias("errnr"),
            F.lit(FAILED_LOGIN_TYPE).alias("type"), F.lit(FAILED_LOGIN_SOURCE).alias("source"),
            F.lit(actor).alias("loginame"), F.lit(actor).alias("usrname")]
    if with_proc_id:
        cols.append("proc_id")
    return events.select(*cols)


def new_log_entries(events: DataFrame, logged: DataFrame) -> DataFrame:
    """Events not in the audit log yet.

    The audit log is partitioned by ``log_day``; joining on the batch's days
    first lets dynamic partition pruning read only those days of the log.
    """
    days = events.select(F.to_date("action_time").alias("log_day")).distinct()
    relevant = logged.join(days, "log_day", "left_semi")
    return events.join(relevant, ["server", "action_time", "db", "message"], "left_anti")


#: Copies of one log line that are numbered together; every group of identical
#: lines is dealt out to tasks in chunks of this size.
NUMBERING_CHUNK = 1 << 16


def number_log_lines(parsed: DataFrame,
                     order=("log_date", "file_name", "line_no", "log_text", "process_info"),
                     chunk: int = NUMBERING_CHUNK) -> DataFrame:
    """Number lines from 1 per server and day in time order.

    A plain window over ``(server, day)`` would put a busy server's whole day
    into one task.  Instead:

    * lines are counted per second, and running offsets are taken over at
      most 86,400 seconds per server-day; no text is moved for that;
    * identical lines (copies) are counted, combined map-side, so a group of
      copies is one row however large it is;
    * only distinct lines within the same second are ordered by a window,
      which gives each the number of its first copy;
    * each distinct line is expanded back into its copies with consecutive
      numbers, ``chunk`` copies at a time, and these chunks are spread over
      tasks before expanding.

    Since time leads the order, this equals one global row_number.  The
    process token breaks the last ties, so the numbers do not depend on how
    the rows are partitioned.
    """
    cols = parsed.columns
    time = F.col("log_date")
    second = (F.unix_date(F.to_date(time)).cast("bigint") * 86_400
              + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)).alias("_sec")
    counts = parsed.groupBy("server", second).agg(F.count("*").alias("_n"))
    running = Window.partitionBy("server", F.floor(F.col("_sec") / 86_400)).orderBy("_sec").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("server", "_sec", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    lines = parsed.groupBy(*cols).agg(F.count("*").alias("_n")).select("*", second)
    within = Window.partitionBy("server", "_sec").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = (lines.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              .join(offsets, ["server", "_sec"])
              .withColumn("_first", F.col("_offset") + F.col("_before") + 1)
              .withColumn("_last", F.col("_first") + F.col("_n") - 1))
    spread = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (firsts.withColumn("_from", F.explode(F.sequence("_first", "_last", F.lit(chunk).cast("bigint"))))
              .select(*cols, "_from", F.least(F.col("_last") - F.col("_from") + 1, F.lit(chunk)).alias("_copies"))
              .repartition(spread, "server", "_from"))
    copies = chunks.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
    return copies.select(*cols, (F.col("_from") + F.col("_k")).cast("int").alias("line_number"))


def readable_databases(current: DataFrame) -> DataFrame:
    """Online databases of the current catalog (no replica data is collected,
    so no database is excluded as a non-readable secondary)."""
    return current.where(F.upper("state_desc") == "ONLINE").select("server", "name").distinct()


def orphaned_users(principals: DataFrame, servers: DataFrame, readable: DataFrame) -> DataFrame:
    """Database users whose SID maps to no login of the same server.

    Release 2012 and later (or unknown): users authenticated by the instance.
    Older releases: SQL users with a real SID (not NULL, not 0x00, at most 16
    bytes).  Distinct ``(server, db_name, user_name, sid)``.
    """
    users = principals.where(F.col("scope") == "DATABASE")
    users = users.join(readable, (users["server"] == readable["server"])
                       & (F.lower(users["db_name"]) == F.lower(readable["name"])), "left_semi")
    logins = principals.where(F.col("scope") == "SERVER").select("server", "sid").distinct()
    major = servers.select("server", major_version("product_version").alias("_major"))
    users = users.join(major, "server", "left")
    modern = F.col("_major").isNull() | (F.col("_major") >= 11)
    rule = F.when(modern, F.col("authentication_type_desc") == "INSTANCE").otherwise(
        F.coalesce(F.col("issqluser"), F.lit(False)) & F.col("sid").isNotNull()
        & (F.col("sid") != F.unhex(F.lit("00"))) & (F.length("sid") <= 16))
    candidates = users.where(rule)
    orphans = candidates.join(logins, ["server", "sid"], "left_anti")
    return orphans.select("server", "db_name", F.col("name").alias("user_name"), "sid").distinct()


def unsafe_assemblies(assemblies: DataFrame) -> DataFrame:
    """User-defined assemblies with a permission set other than SAFE_ACCESS.

    An assembly whose permission set is unknown is not reported.
    """
    return (assemblies.where(F.col("is_user_defined") & (F.upper("permission_set_desc") != "SAFE_ACCESS"))
            .select("server", "db_name", "name", "permission_set_desc").distinct())
