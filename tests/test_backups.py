import os

import pytest
from helpers import assert_same, rows_of

from fleetops.plans import backups
from fleetops.sources import sinks
from fleetops.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_backup_coverage(spark, root):
    n = assert_same(backups.backup_coverage(spark, root), root, backups.BACKUP_COVERAGE_SQL)
    assert n > 0


def test_restore_sequence(spark, root):
    assert_same(backups.restore_sequence(spark, root), root, backups.RESTORE_SEQUENCE_SQL)


def test_deletable_backups(spark, root):
    assert assert_same(backups.deletable_backups(spark, root), root, backups.DELETABLE_BACKUPS_SQL) > 0


def test_restores_do_not_need_the_deletable_backups(spark, sf001, tmp_path):
    left = tmp_path / "fleet"
    left.mkdir()
    for name in os.listdir(sf001):
        if name != "backup_history.parquet":
            os.symlink(os.path.join(sf001, name), left / name)
    gone = backups.deletable_backups(spark, sf001, kept_path=str(tmp_path / "kept"))
    kept = sinks.read_published(spark, str(tmp_path / "kept"))
    kept.write.parquet(str(left / "backup_history.parquet"))
    freed = {r.server: r.bytes for r in backups.freed_by_server(gone).collect()}
    assert sum(freed.values()) == sum(r.backup_size for r in gone.collect()) > 0
    assert kept.select("backup_set_id").distinct().count() + gone.count() == (
        read_table(spark, sf001, "backup_history").select("backup_set_id").distinct().count())
    assert rows_of(backups.restore_sequence(spark, str(left))) == rows_of(backups.restore_sequence(spark, sf001))
    assert backups.deletable_backups(spark, str(left)).isEmpty()


def test_last_backup_per_database(spark, root):
    assert_same(backups.last_backup_per_database(spark, root), root,
                backups.LAST_BACKUP_PER_DATABASE_SQL)


def test_log_backup_lag(spark, root):
    assert_same(backups.log_backup_lag(spark, root), root, backups.LOG_BACKUP_LAG_SQL)


def test_log_backup_lag_ignores_copy_only_and_log_copies(spark, tmp_path, sf001):
    # Made-up backup rows for one full-recovery database of the real catalog:
    # a copy-only log backup is newer than the chain's last log backup, and
    # the chain's last one is delivered twice.
    import datetime as dt
    import shutil

    from pyspark.sql import functions as F

    from fleetops.operators.catalog import current_rows
    from fleetops.sources.schemas import TABLES
    from fleetops.sources.tables import read_table

    root = tmp_path / "fleet"
    root.mkdir()
    for name in ("fleet_servers", "database_observations", "admin_config"):
        shutil.copy(f"{sf001}/{name}.parquet", root / f"{name}.parquet")
    db = (current_rows(read_table(spark, sf001, "database_observations"))
          .where((F.col("state_desc") == "ONLINE") & (F.col("recovery_model_desc") == "FULL")
                 & (F.col("database_id") > 4))
          .orderBy("server", "name").first())
    chain = dt.datetime(2026, 11, 30, 21, 0)
    rows = [(9_000_001, db.server, db.name, "L", chain, chain, 1, "x", False),
            (9_000_001, db.server, db.name, "L", chain, chain, 1, "x", False),
            (9_000_002, db.server, db.name.upper(), "L", chain + dt.timedelta(hours=2),
             chain + dt.timedelta(hours=2), 1, "y", True)]
    extra = spark.createDataFrame(rows, TABLES["backup_history"])
    merged = read_table(spark, sf001, "backup_history").where(
        (F.col("server") != db.server) | (F.lower("database_name") != db.name.lower())).unionByName(extra)
    merged.write.parquet(str(root / "backup_history.parquet"))
    got = [r for r in backups.log_backup_lag(spark, str(root)).collect()
           if r.server == db.server and r.database_name == db.name]
    assert len(got) == 1
    assert got[0].last_log_backup == chain
    assert not got[0].is_late


def test_backup_run_durations(spark, root):
    assert_same(backups.backup_run_durations(spark, root), root, backups.BACKUP_RUN_DURATIONS_SQL)


def test_backup_durations_rolling(spark, root):
    assert_same(backups.backup_durations_rolling(spark, root), root,
                backups.BACKUP_DURATIONS_ROLLING_SQL)


def test_backup_folder_status(spark, root):
    assert_same(backups.backup_folder_status(spark, root), root,
                backups.BACKUP_FOLDER_STATUS_SQL, ["server", "status", "checked_at"])


def test_uncollected_folders(spark, root):
    assert_same(backups.uncollected_folders(spark, root), root, backups.UNCOLLECTED_FOLDERS_SQL)


def test_backup_gap_report(spark, root):
    assert_same(backups.backup_gap_report(spark, root), root, backups.BACKUP_GAP_REPORT_SQL)


def test_daily_backup_volume(spark, root):
    assert_same(backups.daily_backup_volume(spark, root), root, backups.DAILY_BACKUP_VOLUME_SQL)


def test_backup_duration_p95_rank_bounds(spark, sf001):
    from pyspark.sql import functions as F
    from fleetops.functions.columns import ntz_micros
    got = {(r.server, r.type): r for r in backups.backup_duration_p95(spark, sf001).collect()}
    sets = backups.read_table(spark, sf001, "backup_history").dropDuplicates(["backup_set_id"]) \
        .where(F.col("backup_finish_date").isNotNull())
    d = (ntz_micros("backup_finish_date") - ntz_micros("backup_start_date")) / 1e6
    groups = sets.groupBy("server", "type").agg(F.sort_array(F.collect_list(d)).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.server, g.type)]
        n = len(g.v)
        assert r.sets == n
        ranks = [i + 1 for i, x in enumerate(g.v) if abs(x - r.p95_seconds) < 1e-9]
        assert any(abs(rk - 0.95 * n) <= max(1, 0.01 * n) for rk in ranks)


def test_backup_run_report_counts_cube_backups(spark, sf001):
    servers = [r.server for r in backups.read_table(spark, sf001, "fleet_servers").collect()]
    host, inst = servers[0].split("\\")[0], servers[0]
    name = "MSSQL$" + inst.split("\\")[1] if "\\" in inst else "MSSQLSERVER"
    cube_service = "MSOLAP$" + inst.split("\\")[1] if "\\" in inst else "MSSQLServerOLAPService"
    services = spark.createDataFrame([(host, name, "Running"), (host, cube_service, "Running")],
                                     "host string, name string, status string")
    cubes = spark.createDataFrame([(host, inst, "sales"), (host, inst, "stock")],
                                  "host string, instance string, cube_name string")
    report = {r.server: r for r in backups.backup_run_report(spark, sf001, services=services,
                                                             cubes=cubes).collect()}
    assert report[inst].cube_backups == 2
    assert len(report) == len(servers)


def test_backup_size_trend_matches_least_squares(spark, root):
    import datetime as dt

    import numpy as np
    import pandas as pd

    now = dt.datetime(2026, 12, 1)
    h = pd.read_parquet(f"{root}/backup_history.parquet")
    h = h[["backup_set_id", "server", "database_name", "type", "backup_start_date", "backup_size"]].drop_duplicates()
    h = h[(h["type"] == "D") & (h["backup_start_date"] >= now - dt.timedelta(days=30))
          & (h["backup_start_date"] < now)].copy()
    h["db"] = h["database_name"].str.lower()
    h["x"] = (h["backup_start_date"] - pd.Timestamp("1970-01-01")) / pd.Timedelta(days=1)
    want = {}
    for (server, db), g in h.groupby(["server", "db"]):
        x, y = g["x"].to_numpy(), g["backup_size"].to_numpy(dtype=float)
        slope = None if len(g) < 2 or np.var(x) == 0 else float(np.cov(x, y, bias=True)[0, 1] / np.var(x))
        last = g.sort_values(["backup_start_date", "backup_size"]).iloc[-1]
        want[(server, db)] = (len(g), int(last["backup_size"]), slope)
    got = {(r.server, r.database_name): r
           for r in backups.backup_size_trend(spark, root, now=now).collect()}
    assert set(got) == set(want) and want
    for key, (n, last, slope) in want.items():
        r = got[key]
        assert (r.backups, r.last_size) == (n, last)
        if slope is None:
            assert r.bytes_per_day is None
        else:
            assert r.bytes_per_day == pytest.approx(slope, rel=1e-6, abs=1e-3)
            assert r.projected_size == pytest.approx(last + 30 * slope, rel=1e-6, abs=1e-3)
