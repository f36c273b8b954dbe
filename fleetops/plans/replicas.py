"""Jobs on availability groups, from the replica lists that servers report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.operators import replicas as ops
from fleetops.operators.catalog import current_rows, exclusion_list
from fleetops.sources.tables import read_table, server_entries


def database_roles(spark: SparkSession, root: str) -> DataFrame:
    """What the nightly jobs may do with each database: read it, and rebuild its indexes."""
    return ops.database_roles(current_rows(read_table(spark, root, "database_observations")),
                              server_entries(spark, root, "replicas"),
                              exclusion_list(read_table(spark, root, "admin_config"), "rebuild"))


def replica_groups(spark: SparkSession, root: str) -> DataFrame:
    """The primary server of each availability group, with groups that several
    servers claim or nobody does."""
    return ops.group_primaries(server_entries(spark, root, "replicas"))


def secondary_databases(spark: SparkSession, root: str) -> DataFrame:
    """Databases held as secondary replicas, and the server that has the primary."""
    entries = server_entries(spark, root, "replicas")
    primaries = ops.group_primaries(entries).select("group_id", "primary_server", "status")
    return ops.secondary_databases(entries).join(primaries, "group_id", "left").select(
        "server", "database_name", "group_id", "is_joined", "primary_server", "status")


# Check queries (DuckDB).

_REPLICAS_SQL = "SELECT server, unnest(replicas, recursive := true) FROM server_details"

DATABASE_ROLES_SQL = f"""
WITH e AS (SELECT server, lower(rtrim(database_name)) AS n, role, coalesce(is_local, false) AS mine, is_database_joined AS joined
           FROM ({_REPLICAS_SQL})),
d AS (SELECT DISTINCT server, name, lower(rtrim(name)) AS n, state = 0 AS up, NOT is_read_only AS writable
      FROM database_observations d
      WHERE observed_at = (SELECT max(x.observed_at) FROM database_observations x WHERE x.server = d.server)),
r AS (SELECT d.*, CASE
        WHEN EXISTS (SELECT 1 FROM e WHERE e.server = d.server AND e.n = d.n AND mine AND role = 1) THEN 'primary'
        WHEN EXISTS (SELECT 1 FROM e WHERE e.server = d.server AND e.n = d.n AND mine AND role = 2) THEN 'secondary'
        WHEN EXISTS (SELECT 1 FROM e WHERE e.server = d.server AND e.n = d.n) THEN 'unknown' ELSE 'none' END AS role,
      EXISTS (SELECT 1 FROM e WHERE e.server = d.server AND e.n = d.n AND mine AND role = 2 AND joined) AS closed,
      EXISTS (SELECT 1 FROM admin_config a WHERE a.server = d.server AND kind = 'rebuild'
              AND lower(rtrim(definition)) = d.n) AS is_excluded
      FROM d)
SELECT server, name AS database_name, any_value(role) AS role, bool_or(up AND NOT closed) AS is_readable,
  any_value(is_excluded) AS is_excluded,
  bool_or(role = 'primary' OR (role = 'none' AND up AND writable AND NOT is_excluded
          AND n NOT IN ('master', 'model', 'msdb', 'tempdb', 'distribution'))) AS may_rebuild
FROM r GROUP BY server, name
"""

REPLICA_GROUPS_SQL = f"""
WITH e AS ({_REPLICAS_SQL}),
c AS (SELECT DISTINCT group_id, server FROM e WHERE is_local AND role = 1)
SELECT g.group_id, g.servers, count(c.server) AS primaries, CASE WHEN count(c.server) = 1 THEN min(c.server) END AS primary_server,
  CASE WHEN count(c.server) > 1 THEN 'conflict' WHEN count(c.server) = 1 THEN 'ok'
       WHEN any_value(g.seen) THEN 'not collected' ELSE 'none' END AS status
FROM (SELECT group_id, count(DISTINCT server) AS servers, coalesce(bool_or(role = 1 AND NOT coalesce(is_local, false)), false) AS seen
      FROM e WHERE group_id IS NOT NULL GROUP BY group_id) g
LEFT JOIN c ON c.group_id = g.group_id GROUP BY g.group_id, g.servers
"""

SECONDARY_DATABASES_SQL = f"""
SELECT s.server, s.database_name, s.group_id, s.is_joined, g.primary_server, g.status
FROM (SELECT server, min(database_name) AS database_name, group_id, bool_or(coalesce(is_database_joined, false)) AS is_joined
      FROM ({_REPLICAS_SQL}) WHERE is_local AND role = 2 AND database_name IS NOT NULL
      GROUP BY server, lower(rtrim(database_name)), group_id) s
LEFT JOIN ({REPLICA_GROUPS_SQL}) g ON g.group_id = s.group_id
"""
