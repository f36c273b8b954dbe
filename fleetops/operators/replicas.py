"""Availability groups: what each server may do with its databases, and who is
the primary of a group.

A server reports one entry for each database and replica that it sees
(``server, group_id, database_name, role, is_local, is_database_joined``).
Role 1 is the primary, 2 a secondary; a local entry is about the server itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.columns import SYSTEM_DATABASES, name_key

#: Roles as servers report them.
PRIMARY, SECONDARY = 1, 2


def _sees(role: int, local: bool) -> Column:
    """The entry says that this server (``local``) or another one has the role."""
    return F.coalesce((F.coalesce("is_local", F.lit(False)) == local) & (F.col("role") == role), F.lit(False))


def secondary_databases(replicas: DataFrame) -> DataFrame:
    """Databases that a server holds as a secondary replica, each once:
    ``server``, ``database_name``, ``group_id`` and whether it has joined.

    A joined secondary cannot be read.
    """
    return (replicas.where(_sees(SECONDARY, local=True) & F.col("database_name").isNotNull())
            .groupBy("server", name_key("database_name").alias("_name"), "group_id")
            .agg(F.min("database_name").alias("database_name"),
                 F.bool_or(F.coalesce("is_database_joined", F.lit(False))).alias("is_joined"))
            .select("server", "database_name", "group_id", "is_joined"))


def database_roles(current: DataFrame, replicas: DataFrame, exclusions: DataFrame) -> DataFrame:
    """What the nightly jobs may do with each database of the ``current`` catalog.

    ``role`` is ``primary``, ``secondary``, ``unknown`` (only other servers'
    replicas are seen, or no role) or ``none`` (not in a group).  Online databases
    are readable unless they are joined secondaries.  Indexes may be rebuilt
    on a primary, whatever else holds, and in online writable user databases
    outside groups that are not on the no-rebuild list (``exclusions``).  Rows of
    one database that differ count if one of them fits.
    """
    seen = replicas.groupBy("server", name_key("database_name").alias("_name")).agg(
        F.bool_or(_sees(PRIMARY, local=True)).alias("_primary"), F.bool_or(_sees(SECONDARY, local=True)).alias("_held"))
    closed = secondary_databases(replicas).where("is_joined").select(
        "server", name_key("database_name").alias("_name"), F.lit(True).alias("_closed")).distinct()
    excluded = exclusions.select("server", F.col("_excluded").alias("_name"), F.lit(True).alias("_listed")).distinct()
    online = F.coalesce(F.col("state") == 0, F.lit(False))
    databases = current.groupBy("server", "name").agg(
        F.bool_or(online).alias("_online"), F.bool_or(online & ~F.coalesce("is_read_only", F.lit(False))).alias("_writable"))
    j = databases.withColumn("_name", name_key("name"))
    for other in (seen, closed, excluded):
        j = j.join(other, ["server", "_name"], "left")
    role = (F.when(F.col("_primary"), "primary").when(F.col("_held"), "secondary")
            .when(F.col("_primary").isNotNull(), "unknown").otherwise("none"))
    listed = F.col("_listed").isNotNull()
    return j.select("server", F.col("name").alias("database_name"), role.alias("role"),
                    (F.col("_online") & F.col("_closed").isNull()).alias("is_readable"), listed.alias("is_excluded"),
                    ((role == "primary") | ((role == "none") & F.col("_writable") & ~listed
                                            & ~F.col("_name").isin(SYSTEM_DATABASES))).alias("may_rebuild"))


def group_primaries(replicas: DataFrame) -> DataFrame:
    """Which server is the primary of each group, as far as all reports agree.

    ``status`` is ``ok``, ``conflict`` if several servers claim the group,
    ``not collected`` if servers see a primary that does not report itself, or
    ``none``.
    """
    claims = F.count_distinct(F.when(_sees(PRIMARY, local=True), F.col("server")))
    elsewhere = F.bool_or(_sees(PRIMARY, local=False))
    return replicas.where("group_id is not null").groupBy("group_id").agg(
        F.count_distinct("server").alias("servers"), claims.alias("primaries"),
        F.when(claims == 1, F.min(F.when(_sees(PRIMARY, local=True), F.col("server")))).alias("primary_server"),
        F.when(claims > 1, "conflict").when(claims == 1, "ok").when(elsewhere, "not collected").otherwise("none").alias("status"))


def _with_next(rows: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """``rows`` with ``next``: the key's next later time.  Times are distinct.

    A key's rows are handled day by day, so one key may have any number.
    """
    rows = rows.withColumn("_day", F.to_date(ts))
    days = rows.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"))
    days = days.withColumn("_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day"))).drop("_first")
    within = F.lead(ts).over(Window.partitionBy(*keys, "_day").orderBy(ts))
    return (rows.withColumn("next", within).join(days, [*keys, "_day"])
            .withColumn("next", F.coalesce("next", "_later")).drop("_later", "_day"))


def primary_periods(reports: DataFrame, valid_hours: int = 48, handover_hours: int = 2) -> DataFrame:
    """Who was the primary of each group when, from timed reports.

    ``reports`` has ``group_id``, ``server``, ``reported_at`` and ``role``.  A
    report holds until the server's next one for the group, for ``valid_hours``
    at most; of several at one time, one as primary is enough.  Returns one row
    for each longest period with the same set of primaries, from the group's
    first report to ``valid_hours`` after its last.  ``status`` is ``ok`` or
    ``none``, and with several primaries ``handover`` if the period lasts at most
    ``handover_hours``, else ``conflict``.  Reports with a NULL do not count.
    """
    after = lambda c: F.timestamp_add("HOUR", F.lit(valid_hours), F.col(c))
    times = (reports.where("group_id is not null and server is not null and reported_at is not null and role is not null")
             .groupBy("group_id", "server", F.col("reported_at").alias("at")).agg((F.min("role") == 1).alias("primary")))
    spans = _with_next(times, ["group_id", "server"], "at").where("primary").withColumn("until", F.least("next", after("at")))
    turn = lambda at, sign: spans.select("group_id", F.col(at).alias("at"), F.lit(sign).alias("change"),
                                         F.xxhash64("server").alias("who"), F.lit(False).alias("edge"))
    ends = times.groupBy("group_id").agg(F.min("at").alias("start"), F.max("at").alias("last"))
    edges = ends.select("group_id", F.explode(F.array("start", after("last"))).alias("at"), F.lit(0).alias("change"),
                        F.lit(0).cast("bigint").alias("who"), F.lit(True).alias("edge"))
    # A server that stays primary ends and starts at one time, which cancels out.
    changes = turn("at", 1).unionByName(turn("until", -1)).unionByName(edges).groupBy("group_id", "at").agg(
        F.sum("change").alias("change"), F.bit_xor("who").alias("who"), F.bool_or("edge").alias("edge")).where("who <> 0 or edge")

    # The set of primaries at a time: all changes of earlier days, then those of the day.
    changes = changes.withColumn("day", F.to_date("at"))
    days = changes.groupBy("group_id", "day").agg(F.sum("change").alias("change"), F.bit_xor("who").alias("who"))
    earlier = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("group_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.bit_xor("who").over(earlier), F.lit(0)).alias("who_before"))
    today = Window.partitionBy("group_id", "day").orderBy("at")
    sets = (changes.withColumns({"change": F.sum("change").over(today), "who": F.bit_xor("who").over(today)})
            .join(days, ["group_id", "day"])
            .select("group_id", "at", (F.col("change") + F.col("before")).alias("primaries"),
                    F.col("who").bitwiseXOR(F.col("who_before")).alias("who")))
    periods = _with_next(sets, ["group_id"], "at").where("next is not null")
    names = times.select(F.col("server").alias("primary_server"), F.xxhash64("server").alias("who")).distinct()
    brief = F.col("next") <= F.timestamp_add("HOUR", F.lit(handover_hours), F.col("at"))
    status = (F.when(F.col("primaries") == 1, "ok").when(F.col("primaries") == 0, "none")
              .when(brief, "handover").otherwise("conflict"))
    return periods.join(names, "who", "left").select(
        "group_id", F.col("at").alias("started_at"), F.col("next").alias("ended_at"), status.alias("status"), "primaries",
        F.when(F.col("primaries") == 1, F.col("primary_server")).alias("primary_server"))
