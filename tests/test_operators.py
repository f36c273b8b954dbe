"""Hand-worked cases for the building blocks, on small frames built here."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetops.operators import history, security
from fleetops.sources import errorlog, sinks

T = dt.datetime


def test_latest_per_key_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame([("s", "a", 1, T(2026, 1, 1)), ("s", "a", 2, T(2026, 1, 2)),
                                ("s", "a", 3, T(2026, 1, 2)), ("s", None, 4, T(2026, 1, 3))],
                               "server string, name string, v int, changedate timestamp_ntz")
    got = sorted(r.v for r in history.latest_per_key(df, ["server", "name"]).collect())
    assert got == [2, 3]


def test_snapshot_diff_is_distinct_and_null_safe(spark):
    schema = "server string, name string, v int"
    latest = spark.createDataFrame([("s", "a", 1), ("s", "b", None), ("s", "c", 3)], schema)
    current = spark.createDataFrame([("s", "a", 2), ("s", "b", None), ("s", "d", 4), ("s", "d", 4)], schema)
    got = sorted((r.name, r.v) for r in history.snapshot_diff(current, latest, ["server", "name", "v"]).collect())
    assert got == [("a", 2), ("d", 4)]


def test_change_points_values(spark):
    vals = [1, 1, 2, None, None, 1]
    df = spark.createDataFrame([("s", "k", v, T(2026, 1, i + 1)) for i, v in enumerate(vals)],
                               "server string, name string, v int, observed_at timestamp_ntz")
    got = [r.v for r in history.change_points(df, ["server", "name"], ["v"], "observed_at")
           .orderBy("observed_at").collect()]
    assert got == [1, 2, None, 1]


def test_track_expiry_at_cutoff(spark):
    now = T(2026, 12, 1)
    schema = "server string, name string, v int, changedate timestamp_ntz"
    hist = spark.createDataFrame([("s", "a", 1, now - dt.timedelta(days=90)),
                                  ("s", "b", 1, now - dt.timedelta(days=91))], schema)
    snap = spark.createDataFrame([("s", "a", 1), ("s", "b", 1)], "server string, name string, v int")
    _, changes, latest = history.track(hist, snap, ["server", "name"], ["v"], now, 90)
    assert [r.name for r in changes.collect()] == ["b"]
    _, again, _ = history.track(hist.unionByName(changes), snap, ["server", "name"], ["v"], now, 90)
    assert again.count() == 0


def test_parse_errorlog_rejects_malformed_lines(spark):
    # Log lines made up for the test.
    lines = ["2026-09-02 00:16:17.88 Logon        Login failed for user 'x'. [CLIENT: 10.0.0.1]",
             "\tcontinuation of the previous message",
             "2026-09-02 Logon no time",
             "2026-02-30 00:00:00.00 Logon   invalid day",
             "2026-09-02 00:16:17.8 Logon   one fractional digit",
             "2026-09-02 00:16:17.88 spid53 Ünïcode text  kept  ",
             "2026-09-02 00:16:17.88 Server"]
    df = spark.createDataFrame([("s", "ERRORLOG", i + 1, ln, T(2026, 9, 3)) for i, ln in enumerate(lines)],
                               "server string, file_name string, line_no bigint, line string, "
                               "collected_at timestamp_ntz")
    good = errorlog.parse_errorlog(df).orderBy("line_no").collect()
    assert [(r.process_info, r.log_text) for r in good] == [
        ("Logon", "Login failed for user 'x'. [CLIENT: 10.0.0.1]"), ("spid53", "Ünïcode text  kept  ")]
    assert good[0].log_date == T(2026, 9, 2, 0, 16, 17, 880000)
    assert errorlog.malformed_lines(df).count() == 5


def test_number_log_lines_equals_plain_window(spark):
    rows = [("s", T(2026, 1, 1, 0, 0, i % 7, (i * 7919) % 1000000), "ERRORLOG", i % 5, f"m{i % 3}")
            for i in range(400)]
    rows += [("s", T(2026, 1, 2, 0, 0, 1), "ERRORLOG", 1, "dup")] * 3
    df = spark.createDataFrame(rows, "server string, log_date timestamp_ntz, file_name string, "
                                     "line_no bigint, log_text string").withColumn("process_info", F.lit("p"))
    got = security.number_log_lines(df)
    w = Window.partitionBy("server", F.to_date("log_date")).orderBy("log_date", "file_name", "line_no", "log_text")
    want = df.withColumn("line_number", F.row_number().over(w).cast("int"))
    cols = ["server", "log_date", "file_name", "line_no", "log_text", "line_number"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == want.count()


def test_number_log_lines_with_missing_values_and_old_times(spark):
    noon, old = T(2026, 1, 1, 12, 0, 0, 500000), T(1969, 12, 31, 23, 59, 59, 900000)
    rows = [("s", noon, "b", 1, "x"), ("s", noon, None, None, "x"), ("s", noon, None, None, "x"), ("s", noon, "b", 1, None),
            (None, noon, "a", 1, "x"), ("s", old, "a", 2, "x"), ("s", T(1970, 1, 1), "a", 3, "x")]
    df = spark.createDataFrame(rows, "server string, log_date timestamp_ntz, file_name string, "
                                     "line_no bigint, log_text string").withColumn("process_info", F.lit("p"))
    got = [(r.log_date, r.line_no, r.log_text, r.line_number) for r in security.number_log_lines(df).collect()]
    # A line without a server has no number; missing values come first.
    assert sorted(got, key=lambda r: (r[0], r[3])) == [
        (old, 2, "x", 1), (T(1970, 1, 1), 3, "x", 1),
        (noon, None, "x", 1), (noon, None, "x", 2), (noon, 1, None, 3), (noon, 1, "x", 4)]


def test_orphaned_user_rules(spark):
    sid = bytes.fromhex
    principals = spark.createDataFrame([
        ("new", "SERVER", None, "l1", sid("aa"), None, None),
        ("new", "DATABASE", "DB", "u1", sid("bb"), "INSTANCE", True),
        ("new", "DATABASE", "db", "u2", sid("cc"), "DATABASE", True),
        ("new", "DATABASE", "db", "u3", sid("dd"), "INSTANCE", True),
        ("new", "DATABASE", "db", "u4", sid("aa"), "INSTANCE", True),
        ("other", "SERVER", None, "l2", sid("dd"), None, None),
        ("old", "DATABASE", "db", "n", None, "NONE", True),
        ("old", "DATABASE", "db", "z", sid("00"), "NONE", True),
        ("old", "DATABASE", "db", "long", sid("ab" * 28), "NONE", True),
        ("old", "DATABASE", "db", "ok16", sid("ab" * 16), "NONE", True)],
        "server string, scope string, db_name string, name string, sid binary, "
        "authentication_type_desc string, issqluser boolean")
    servers = spark.createDataFrame([("new", "13.0.1"), ("old", "10.50.1"), ("other", "13.0.1")],
                                    "server string, product_version string")
    readable = spark.createDataFrame([("new", "db"), ("old", "DB")], "server string, name string")
    got = sorted((r.server, r.user_name) for r in security.orphaned_users(principals, servers, readable).collect())
    assert got == [("new", "u1"), ("new", "u3"), ("old", "ok16")]


def test_unsafe_assemblies(spark):
    df = spark.createDataFrame([("s", "db", "a", "SAFE_ACCESS", True), ("s", "db", "b", "UNSAFE_ACCESS", True),
                                ("s", "db", "c", "EXTERNAL_ACCESS", False)],
                               "server string, db_name string, name string, permission_set_desc string, "
                               "is_user_defined boolean")
    assert [r.name for r in security.unsafe_assemblies(df).collect()] == ["b"]


def test_publish_slices_writes_reporting_servers_only(spark, tmp_path):
    path, schema = str(tmp_path / "published"), "server string, v int"
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    current = lambda: sorted((r.server, r.v) for r in sinks.read_published(spark, path).collect())
    sinks.publish_slices(frame(), path, ["a"], "v0")
    assert current() == []
    sinks.publish_slices(frame(("a", 1), ("0042", 2), ("c", 3), ("not reporting", 9)), path, ["a", "0042", "c"], "v1")
    sinks.publish_slices(frame(("a", 5), ("a", 6)), path, ["a"], "v2")
    assert current() == [("0042", 2), ("a", 5), ("a", 6), ("c", 3)]
    assert [p.name for p in (tmp_path / "published" / "slices" / "version=v2").iterdir() if p.is_dir()] == ["server=a"]
    sinks.publish_slices(frame(), path, ["0042", "a", "c"], "v3")
    assert current() == [] and sinks.read_published(spark, path).columns == ["server", "v"]


def test_publish_slices_clears_empty_reporting_slice(spark, tmp_path):
    path = str(tmp_path / "pub")
    schema = "server string, v int"
    sinks.publish_slices(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, ["a", "b"], "v1")
    sinks.publish_slices(spark.createDataFrame([], schema), path, ["a"], "v2")
    got = sorted((r.server, r.v) for r in sinks.read_published(spark, path).collect())
    assert got == [("b", 2)]


def test_upsert_versions_keeps_created(spark):
    reg = spark.createDataFrame([("s", "p", "1.0", T(2025, 1, 1), None, "a")],
                                "server string, tab_proc_name string, version string, created timestamp_ntz, "
                                "modified timestamp_ntz, procvers string")
    dep = spark.createDataFrame([("s", "p", "2.0", "b"), ("s", "q", "1.0", "c")],
                                "server string, tab_proc_name string, version string, procvers string")
    got = {r.tab_proc_name: r for r in sinks.upsert_versions(reg, dep, T(2026, 12, 1)).collect()}
    assert (got["p"].version, got["p"].created, got["p"].procvers) == ("1.0", T(2025, 1, 1), "b")
    assert got["p"].modified == T(2026, 12, 1)
    assert (got["q"].version, got["q"].created) == ("1.0", T(2026, 12, 1))


def test_upsert_versions_registered_name_without_dates(spark):
    # A registered procedure whose version and creation time were never
    # filled in is still known: it keeps its empty version.
    reg = spark.createDataFrame([("s", "p", None, None, None, "a")],
                                "server string, tab_proc_name string, version string, created timestamp_ntz, "
                                "modified timestamp_ntz, procvers string")
    dep = spark.createDataFrame([("s", "p", "2.0", "b")],
                                "server string, tab_proc_name string, version string, procvers string")
    (row,) = sinks.upsert_versions(reg, dep, T(2026, 12, 1)).collect()
    assert (row.version, row.created, row.modified, row.procvers) == (None, None, T(2026, 12, 1), "b")

def test_init_history_writes_once(spark, tmp_path):
    path = str(tmp_path / "h")
    snap = spark.createDataFrame([("s", 1)], "server string, v int")
    assert sinks.init_history(snap, path, T(2026, 12, 1))
    assert not sinks.init_history(snap.union(snap), path, T(2026, 12, 2))
    assert spark.read.parquet(path).count() == 1


def test_published_names_survive_reading_back(spark, tmp_path):
    path = str(tmp_path / "published")
    rows = lambda *r: spark.createDataFrame(list(r), "server string, release string, name string")
    sinks.publish_by_release(rows(("0042", "2014", "a"), ("S2", "2016", "b")), path, ["0042", "S2"], "1")
    sinks.publish_by_release(rows(("S3", "unknown", "c")), path, ["S3"], "2")
    got = {(r.server, r.release, r.name) for r in sinks.read_published(spark, path).collect()}
    assert got == {("0042", "2014", "a"), ("S2", "2016", "b"), ("S3", "unknown", "c")}
