"""Streaming jobs over small landing folders built here: micro-batches with
a restart must end with the batch result; late rows are handled as stated."""

import datetime as dt
import os
import time

import pandas as pd
import pytest

from fleetops.operators import history
from fleetops.sources.schemas import CONFIG_OBSERVATIONS, TABLES
from fleetops.sources.tables import read_stream
from fleetops.streaming import failed_logins, state
from fleetops.streaming.common import batch_writer, run

T = dt.datetime


def _land(spark, landing, rows, i):
    spark.createDataFrame(rows, CONFIG_OBSERVATIONS).coalesce(1).write.parquet(f"{landing}/part{i}")
    time.sleep(0.05)


def _obs(day, server, name, value):
    return (server, name, value, value, T(2026, 9, day, 1))


FILES = [
    [_obs(1, "s", "a", "1"), _obs(1, "s", "a", "1"), _obs(1, "s", "b", None), _obs(2, "s", "a", "1")],
    [_obs(3, "s", "a", "2"), _obs(3, "s", "b", None), _obs(4, "s", "a", "2"), _obs(4, "s", "a", "3")],
    [_obs(5, "s", "a", None), _obs(6, "s", "a", "1"), _obs(6, "t", "a", "1")],
]


def _key(row):
    return tuple((v is None, v) for v in row)


def _stream(spark, landing):
    return read_stream(spark, f"{landing}/*", "config_observations", max_files_per_trigger=1)


def test_config_changes_with_restart_equal_backfill(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(FILES[:2]):
        _land(spark, landing, rows, i)
    run(state.config_changes_stream(_stream(spark, landing), out, ckpt))
    _land(spark, landing, FILES[2], 2)
    run(state.config_changes_stream(_stream(spark, landing), out, ckpt))
    got = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=_key)
    batch = spark.createDataFrame([r for f in FILES for r in f], CONFIG_OBSERVATIONS)
    want = sorted((tuple(r) for r in history.change_points(
        batch, ["server", "name"], ["value", "value_in_use"], "observed_at").collect()), key=_key)
    assert got == want
    # A late observation older than the key's stored time changes nothing.
    _land(spark, landing, [_obs(2, "s", "a", "9")], 3)
    run(state.config_changes_stream(_stream(spark, landing), out, ckpt))
    assert sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=_key) == want


class _State:
    """The state of one key, kept in this process."""

    hasTimedOut, exists, get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def test_config_changes_of_a_key_need_no_data_frame_per_time(monkeypatch):
    """Grouping a key's rows in pandas costs a data frame for each observation time."""
    monkeypatch.setattr(pd.DataFrame, "groupby", lambda *_, **__: pytest.fail("a data frame for each time"))
    frame = lambda *rows: pd.DataFrame(rows, columns=["_us", "value", "value_in_use"])
    key, kept = ("s", "a"), _State()

    def changed(*frames):
        return [(r.value, r.value_in_use, r.changedate.value // 1000)
                for out in state._changes(key, iter(frames), kept) for r in out.itertuples()]

    # Out of order over two frames, with copies, missing values and two payloads at one time.
    assert changed(frame((3, "2", "2"), (1, None, "1"), (1, None, "1")), frame((2, None, "1"), (3, None, "1"), (3, "2", "2"))) == [
        (None, "1", 1), ("2", "2", 3)]
    # More rows of the newest time, an older row, then a payload that left and one that stayed.
    assert changed(frame((3, "3", None), (2, "9", "9"))) == [("3", None, 3)]
    assert changed(frame()) == [] and kept.get[0] == 3
    assert changed(frame((4, "2", "2"), (5, "3", None))) == [("3", None, 5)]


@pytest.mark.parametrize("merge_every", [1, 2, 3, 100])
def test_publish_latest_with_restart(spark, tmp_path, merge_every):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, FILES[0], 0)
    _land(spark, landing, FILES[1], 1)
    run(state.publish_latest_stream(_stream(spark, landing), out, ckpt, merge_every=merge_every))
    _land(spark, landing, FILES[2], 2)
    # A row older than its key's newest observation arrives last, and a copy of the newest.
    _land(spark, landing, [_obs(2, "s", "b", "late"), _obs(6, "t", "a", "1")], 3)
    run(state.publish_latest_stream(_stream(spark, landing), out, ckpt, merge_every=merge_every))
    got = sorted(((r.server, r.name, r.value, r.observed_at.day)
                  for r in state.current_settings(spark, out).collect()), key=_key)
    assert got == [("s", "a", "1", 6), ("s", "b", None, 3), ("t", "a", "1", 6)]
    # Running the last batch again, as after a failure, changes nothing.
    write = batch_writer(out, state._latest_settings, merge_every)
    write(spark.createDataFrame([_obs(2, "s", "b", "late"), _obs(6, "t", "a", "1")], CONFIG_OBSERVATIONS), 3)
    assert got == sorted(((r.server, r.name, r.value, r.observed_at.day)
                          for r in state.current_settings(spark, out).collect()), key=_key)
    # A batch writes no more than its own rows.
    if merge_every == 100:
        assert [spark.read.parquet(f"{out}/since/none/{b}").count() for b in sorted(os.listdir(f"{out}/since/none"))] == [2, 3, 2, 2]


def _line(server, at, text, late_by=0):
    line = f"{at:%Y-%m-%d %H:%M:%S}.00 Logon        {text}"
    return (server, "ERRORLOG", 1, line, at + dt.timedelta(days=late_by))


def test_bursts_by_each_servers_own_limit_with_restart(spark, tmp_path):
    # Made-up log lines.
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    fail = lambda server, minute, n, late=0: [_line(server, T(2026, 9, 1, 8, minute, i), f"Login failed for user '{i}'.", late) for i in range(n)]
    other = lambda day: [_line("x", T(2026, 9, day), "Server is ready.")]
    batches = [fail("two", 1, 1) * 3 + fail("none", 1, 4) + fail("zero", 1, 5), fail("two", 9, 2, 3) + fail("none", 1, 5, 3) + fail("two", 10, 1),
               other(7), other(20), fail("two", 30, 9, 20) + other(21), other(22)]
    limits = spark.createDataFrame([("two", 3), ("zero", 0), ("null", None)], "server string, login_burst_threshold int")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TABLES["errorlog_lines"]).coalesce(1).write.parquet(f"{landing}/part{i}")
        if i in (1, 3, 5):
            lines = read_stream(spark, f"{landing}/*", "errorlog_lines", max_files_per_trigger=1)
            run(failed_logins.bursts_stream(lines, out, ckpt, thresholds=limits))
    # Copies count once, late lines within a week count, later ones do not, and each window comes once.
    assert sorted((r.server, r.window_start.minute, r.window_end.minute, r.failures, r.threshold) for r in spark.read.parquet(out).collect()) == [
        ("none", 0, 10, 5, 5), ("two", 0, 10, 3, 3), ("zero", 0, 10, 5, 5)]
