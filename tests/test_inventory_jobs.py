"""Jobs that take an inventory the nightly collection does not hold
(assemblies, services and cubes, rebuild attempts, filegroups, procedure
deployments), run over small frames against a real fleet root."""

import datetime as dt

from pyspark.sql import functions as F

from fleetops.operators.catalog import current_rows
from fleetops.plans import backups, security
from fleetops.sources.tables import read_table

NOW = dt.datetime(2026, 12, 1)


def _online_database(spark, root):
    row = (current_rows(read_table(spark, root, "database_observations"))
           .where(F.upper("state_desc") == "ONLINE").orderBy("server", "name").first())
    return row.server, row.name


def test_unsafe_assemblies_of_readable_databases(spark, sf001):
    server, db = _online_database(spark, sf001)
    rows = [
        (server, db, "a1", "UNSAFE_ACCESS", True),
        (server, db, "a1", "UNSAFE_ACCESS", True),      # delivered twice
        (server, db, "a2", "SAFE_ACCESS", True),
        (server, db, "a3", None, True),                 # unknown permission set
        (server, db, "a4", "safe_access", True),
        (server, "no_such_db", "a5", "UNSAFE_ACCESS", True),
        (server, db, "Vendor.Geometry", "UNSAFE_ACCESS", False),
    ]
    inv = spark.createDataFrame(rows, "server string, db_name string, name string, "
                                      "permission_set_desc string, is_user_defined boolean")
    got = sorted((r.name, r.permission_set_desc) for r in security.unsafe_assemblies(spark, sf001, inv).collect())
    assert got == [("a1", "UNSAFE_ACCESS")]


def test_cube_backup_assignments(spark, sf001):
    servers = read_table(spark, sf001, "fleet_servers")
    s = servers.where(~F.col("is_clustered") & F.col("server").contains("\\")).orderBy("server").first()
    host, name = s.host, s.server.split("\\", 1)[1]
    services = spark.createDataFrame([
        (host, f"MSSQL${name}", "Running"),
        (host, f"MSSQLFDLauncher${name}", "Running"),
        (host, f"MSOLAP${name}", "Running"),
        (host, "MSOLAP$OTHER", "Running"),
        (host, "MSOLAP$IDLE", "Stopped"),
    ], "host string, name string, status string")
    cubes = spark.createDataFrame([
        (host, s.server, "sales"),
        (host, f"{host}\\OTHER", "hr"),
        (host, f"{host.lower()}\\other", "finance"),    # instance names differ in case
        (host, f"{host}\\IDLE", "stock"),
    ], "host string, instance string, cube_name string")
    got = {r.cube_name: r for r in backups.cube_backup_assignments(spark, sf001, services, cubes, NOW).collect()}
    assert set(got) == {"sales", "hr", "finance"}
    assert {r.server for r in got.values()} == {s.server}
    assert {r.status for r in got.values()} == {"ok"}
    assert got["sales"].file_name == f"{host}_{name}--sales--01_12_2026_0000.abf"
