import pytest
from helpers import assert_same

from fleetops.plans import security


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (security.parse_errorlog, security.PARSE_ERRORLOG_SQL),
    (security.failed_logins, security.FAILED_LOGINS_SQL),
    (security.number_log_lines, security.NUMBER_LOG_LINES_SQL),
    (security.failed_logins_by_user_day, security.FAILED_LOGINS_BY_USER_DAY_SQL),
    (security.top_failed_login_clients, security.TOP_FAILED_LOGIN_CLIENTS_SQL),
    (security.peak_failed_logins, security.PEAK_FAILED_LOGINS_SQL),
    (security.errorlog_rotation, security.ERRORLOG_ROTATION_SQL),
    (security.integrity_checks, security.INTEGRITY_CHECKS_SQL),
    (security.overdue_integrity_checks, security.OVERDUE_INTEGRITY_CHECKS_SQL),
    (security.logins_after_failures, security.LOGINS_AFTER_FAILURES_SQL),
    (security.approx_failed_login_users, security.APPROX_FAILED_LOGIN_USERS_SQL),
    (security.orphaned_users, security.ORPHANED_USERS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_against_check_query(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def test_harvest(spark, root):
    cols = ["server", "action_time", "db", "message", "errnr", "type", "source", "loginame", "usrname"]
    assert_same(security.harvest_failed_logins(spark, root), root,
                security.HARVEST_FAILED_LOGINS_SQL, cols)


def test_harvest_rerun_adds_nothing(spark, sf001, tmp_path):
    log = str(tmp_path / "audit")
    first = security.harvest_failed_logins(spark, sf001, audit_log=log).count()
    assert first > 0
    assert security.harvest_failed_logins(spark, sf001, audit_log=log).count() == 0
    assert spark.read.parquet(log).count() == first


def test_number_log_lines_spreads_large_groups_of_copies(spark):
    # Made-up log lines: one line delivered ten times, another twice in the
    # same second, an earlier line, one on the next day and another server.
    import datetime as dt

    from fleetops.operators.security import number_log_lines

    t = dt.datetime(2026, 11, 30, 10, 0, 0, 100000)
    rows = ([("s", "ERRORLOG", 1, t, "spid5", "same")] * 10
            + [("s", "ERRORLOG", 2, t, "spid5", "other")] * 2
            + [("s", "ERRORLOG", 3, dt.datetime(2026, 11, 30, 9, 59, 59), "spid1", "earlier"),
               ("s", "ERRORLOG", 4, dt.datetime(2026, 12, 1, 0, 0, 1), "spid1", "next day"),
               ("t", "ERRORLOG", 1, t, "spid5", "same")])
    df = spark.createDataFrame(rows, "server string, file_name string, line_no bigint, "
                                     "log_date timestamp_ntz, process_info string, log_text string")
    want = []
    for server in ("s", "t"):
        mine = [r for r in rows if r[0] == server]
        for day in sorted({r[3].date() for r in mine}):
            ordered = sorted((r for r in mine if r[3].date() == day), key=lambda r: (r[3], r[1], r[2], r[5]))
            want += [(server, r[2], n) for n, r in enumerate(ordered, 1)]
    for chunk in (3, 1 << 20):
        got = sorted((r.server, r.line_no, r.line_number) for r in number_log_lines(df, chunk=chunk).collect())
        assert got == sorted(want), chunk


def test_logins_after_failures_follows_series_over_days(spark, tmp_path):
    # Made-up log lines.
    import datetime as dt

    from fleetops.sources.schemas import TABLES

    def lines(server, user, *marks):
        """A mark is a day, an hour and F, a failure, or S, a success."""
        for day, hour, kind in marks:
            at = dt.datetime(2026, 11, day, hour)
            text = f"Login {'FAILED' if kind == 'F' else 'succeeded'} for user {user}."
            yield (server, "ERRORLOG", 1, f"{at:%Y-%m-%d %H:%M:%S}.00 Logon        {text}", at)

    rows = [
        # Failures of three days; the third has no success, and the last success no failure on its day.
        *lines("s", "'a'", (1, 1, "F"), (1, 2, "S"), (1, 3, "F"), (1, 4, "F"), (2, 1, "F"), (4, 1, "S"), (4, 2, "S")),
        # A whole series within a day, of which one failure came with the success before; then one too short.
        *lines("s", "'b'", (1, 1, "S"), (1, 1, "F"), (1, 2, "F"), (1, 3, "F"), (1, 4, "S"), (1, 5, "F"), (2, 1, "F"), (2, 2, "S")),
        # No success afterwards, no name, an unfinished name, no server.
        *lines("s", "'c'", (1, 1, "F"), (1, 2, "F"), (1, 3, "F")),
        *[line for server, user in (("s", "x"), ("s", "'x"), (None, "'a'"))
          for line in lines(server, user, (1, 1, "F"), (1, 2, "F"), (1, 3, "F"), (1, 4, "S"))]]
    spark.createDataFrame(rows * 2, TABLES["errorlog_lines"]).write.parquet(str(tmp_path / "errorlog_lines.parquet"))
    got = sorted(tuple(r) for r in security.logins_after_failures(spark, str(tmp_path), threshold=3).collect())
    at = lambda day, hour: dt.datetime(2026, 11, day, hour)
    assert got == [("s", "a", at(4, 1), 3, at(1, 3)), ("s", "b", at(1, 4), 3, at(1, 1))]


def test_peak_failed_logins_takes_the_earliest_window_on_a_tie(spark, tmp_path):
    # Made-up error-log lines: two ten-minute windows with two failures each,
    # one with a single failure, a repeated line and a line that is no failure.
    import datetime as dt

    from fleetops.sources.schemas import TABLES

    def line(ts, user):
        return f"2026-11-30 {ts} Logon        Login failed for user '{user}'. [CLIENT: 10.0.0.1]"

    texts = [line("10:01:00.00", "a"), line("10:09:59.99", "b"), line("09:00:00.00", "c"),
             line("09:05:00.00", "d"), line("09:05:00.00", "d"), line("11:00:00.00", "e"),
             "2026-11-30 11:30:00.00 spid12       Starting up database 'x'."]
    rows = [("s", "ERRORLOG", n, text, dt.datetime(2026, 11, 30, 23)) for n, text in enumerate(texts, 1)]
    root = tmp_path / "fleet"
    spark.createDataFrame(rows, TABLES["errorlog_lines"]).write.parquet(str(root / "errorlog_lines.parquet"))
    (row,) = security.peak_failed_logins(spark, str(root)).collect()
    assert (row.failures, row.peak_failures) == (5, 2)
    assert (row.peak_start, row.peak_end) == (dt.datetime(2026, 11, 30, 9), dt.datetime(2026, 11, 30, 9, 10))


def test_errorlog_rotation_flags_missed_cycles_and_gaps(spark, tmp_path):
    # Made-up log lines: ERRORLOG.2 covers two days (a missed cycle) and no
    # file has a line on 2026-11-27.
    import datetime as dt

    from fleetops.sources.schemas import TABLES

    lines = [("ERRORLOG", "2026-11-30 01:00:00.00 spid9        Log was backed up."),
             ("ERRORLOG.1", "2026-11-29 01:00:00.00 spid9        Log was backed up."),
             ("ERRORLOG.2", "2026-11-28 01:00:00.00 spid9        Log was backed up."),
             ("ERRORLOG.2", "2026-11-28 23:59:59.99 spid9        Log was backed up."),
             ("ERRORLOG.2", "2026-11-26 08:00:00.00 spid9        Log was backed up."),
             ("ERRORLOG.2", "\tcontinuation line")]
    rows = [("s", name, n, text, dt.datetime(2026, 11, 30, 23)) for n, (name, text) in enumerate(lines, 1)]
    root = tmp_path / "fleet"
    spark.createDataFrame(rows, TABLES["errorlog_lines"]).write.parquet(str(root / "errorlog_lines.parquet"))
    (row,) = security.errorlog_rotation(spark, str(root)).collect()
    assert (row.files, row.multi_day_files, row.days_without_lines, row.rotation_missed) == (3, 1, 1, True)
    assert (row.first_day, row.last_day) == (dt.date(2026, 11, 26), dt.date(2026, 11, 30))


def test_integrity_checks_last_result_and_errors(spark, tmp_path):
    # Made-up log lines: a clean check delivered twice, then a check that
    # found errors, and a clean check of another database.
    import datetime as dt

    from fleetops.sources.schemas import TABLES

    clean = "2026-11-29 01:00:00.00 spid60       CHECKDB for database 'a' finished without errors. Elapsed: 0 hours 50 minutes"
    failed = ("2026-11-30 01:10:00.00 spid61       CHECKDB for database 'a' found 2 allocation errors and "
              "1 consistency errors. Elapsed: 1 hours 5 minutes")
    other = "2026-11-30 02:00:00.00 spid62       CHECKDB for database 'o'b' finished without errors. Elapsed: 0 hours 7 minutes"
    rows = [("s", "ERRORLOG", n, text, dt.datetime(2026, 11, 30, 23))
            for n, text in enumerate([clean, clean, failed, other], 1)]
    root = tmp_path / "fleet"
    spark.createDataFrame(rows, TABLES["errorlog_lines"]).write.parquet(str(root / "errorlog_lines.parquet"))
    got = {r.database_name: r for r in security.integrity_checks(spark, str(root)).collect()}
    a, b = got["a"], got["o'b"]
    assert (a.checks, a.last_check, a.last_minutes, a.last_clean, a.max_minutes, a.checks_with_errors) == (
        2, dt.datetime(2026, 11, 30, 1, 10), 65, False, 65, 1)
    assert (b.checks, b.last_minutes, b.last_clean, b.checks_with_errors) == (1, 7, True, 0)


def test_reports_read_a_parsed_log_written_once(spark, sf001, tmp_path):
    from helpers import rows_of

    parsed = str(tmp_path / "parsed")
    security.parse_errorlog(spark, sf001).write.parquet(parsed)
    jobs = [security.number_log_lines, security.failed_logins_by_user_day, security.peak_failed_logins,
            security.errorlog_rotation, security.integrity_checks, security.harvest_failed_logins]
    direct = [rows_of(job(spark, sf001)) for job in jobs]
    spark.conf.set(security.PARSED_LOG_CONF, parsed)
    try:
        via_table = [rows_of(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.unset(security.PARSED_LOG_CONF)
    assert via_table == direct and all(direct)
