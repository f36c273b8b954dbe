"""Current catalog state, exclusion lists and per-server admin settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.functions.columns import name_key
from fleetops.operators.history import latest_run

#: Defaults of the per-server admin settings when a server has none.
SETTING_DEFAULTS = {"frag": 30.0}


def current_rows(observations: DataFrame, ts: str = "observed_at") -> DataFrame:
    """A server's current state: its rows at its latest collection, each
    distinct row once (collectors sometimes deliver a row twice)."""
    return latest_run(observations, ts).distinct()


def exclusion_list(admin_config: DataFrame, kind: str) -> DataFrame:
    """``(server, _excluded)``: names on a server's no-backup or no-rebuild
    list, normalised for comparison without case and trailing blanks."""
    return (admin_config.where(F.col("kind") == kind)
            .select("server", name_key("definition").alias("_excluded"))
            .distinct())


def flag_exclusions(databases: DataFrame, exclusions: DataFrame, name_col: str = "name",
                    flag: str = "is_excluded") -> DataFrame:
    """Add a boolean ``flag``: the database is on the server's list.

    The list is small (a handful of names per server) but grows with the
    fleet, so the join strategy is left to adaptive execution, which
    broadcasts it when its measured size allows.
    """
    ex = exclusions.withColumn(flag, F.lit(True))
    joined = databases.join(
        ex, (databases["server"] == ex["server"]) & (name_key(databases[name_col]) == ex["_excluded"]),
        "left").drop(ex["server"]).drop("_excluded")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def apply_exclusions(databases: DataFrame, exclusions: DataFrame, name_col: str = "name") -> DataFrame:
    """Remove databases on the server's exclusion list (anti join)."""
    return databases.join(
        exclusions,
        (databases["server"] == exclusions["server"])
        & (name_key(databases[name_col]) == exclusions["_excluded"]),
        "left_anti")


def resolve_settings(servers: DataFrame, admin_config: DataFrame) -> DataFrame:
    """One row per server with its admin settings as columns.

    ``datalw, log01, backuplw, pit`` as stored, ``frag`` as a number (30 when
    absent or not numeric) and ``data_paths``, the number of distinct
    ``DataNN file path`` settings.  Names match without regard to case; when
    a setting repeats, the greatest value in string order wins.
    """
    s = (admin_config.where(F.col("kind") == "setting")
         .select("server", F.lower("definition").alias("d"), "value"))
    per_name = s.groupBy("server", "d").agg(F.max("value").alias("value"))
    wide = per_name.groupBy("server").agg(
        *[F.max(F.when(F.col("d") == n, F.col("value"))).alias(n)
          for n in ("datalw", "log01", "backuplw", "pit", "frag")],
        F.count(F.when(F.col("d").rlike("^data[0-9]{2} file path$"), True)).alias("data_paths"))
    out = servers.select("server").distinct().join(wide, "server", "left")
    return out.select(
        "server", "datalw", "log01", "backuplw", "pit",
        F.coalesce(F.col("frag").try_cast("double"), F.lit(SETTING_DEFAULTS["frag"])).alias("frag"),
        F.coalesce(F.col("data_paths"), F.lit(0)).cast("bigint").alias("data_paths"))


def backup_path(settings: DataFrame) -> DataFrame:
    """``(server, backup_path)``: the backup folder, with a doubled
    ``\\Backup\\Backup`` collapsed and trailing backslashes removed."""
    p = F.replace(F.col("backuplw"), F.lit("\\Backup\\Backup"), F.lit("\\Backup"))
    return settings.select("server", F.regexp_replace(p, r"\\+$", "").alias("backup_path"))
