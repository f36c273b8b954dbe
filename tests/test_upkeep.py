"""Our own tables with a file list, and their upkeep."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetops.plans.upkeep import REWRITE_LOG, maintain_tables
from fleetops.sources import filelists, sinks

ROWS = "day string, hour int, server string, value double"


def _table(spark, path, rows):
    filelists.append_rows(spark.createDataFrame(rows, ROWS), path, F.col("day"), F.col("hour"))


def _files(spark, path):
    return {(r.part, r.file) for r in filelists.listed_files(spark, path).collect()}


def _rows(spark, path):
    return Counter(map(tuple, filelists.read_rows(spark, path).collect()))


@pytest.fixture
def rows():
    days = ["2026-01-01", "a b:c/d%e", None, "0042"]
    rows = [(d, h, f"S{i % 3}", None if i % 5 == 0 else float(i % 7)) for d in days for h in range(4) for i in range(20)]
    return rows + [("one file", 3, "S", 1.0)] * 5


def test_upkeep_rewrites_only_fragmented_parts(spark, tmp_path, rows):
    table, other, log = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "log")
    _table(spark, table, rows)
    _table(spark, other, rows)
    before, files = _rows(spark, table), _files(spark, table)
    assert before == Counter(rows) and len(files) == 17
    stood = {f: os.stat(f.removeprefix("file:")).st_mtime_ns for _, f in _files(spark, other) if "%" not in f}
    report = maintain_tables(spark, {"t": table, "o": other}, excluded=["o"], log_path=log)
    found = {(r.table_name, r.part): (r.files, r.fragmentation, r.action, r.row_count) for r in report.collect()}
    assert found == {(t, d): (4, 75.0, "excluded" if t == "o" else "rewritten", 80) for t in "to" for d, *_ in rows if d != "one file"} | {
        ("t", "one file"): (1, 0.0, "kept", 5), ("o", "one file"): (1, 0.0, "excluded", 5)}
    assert _rows(spark, table) == before and _rows(spark, other) == before
    after = _files(spark, table)
    assert {p for p, _ in after} == {d for d, *_ in rows} and len(after) == 5
    assert after & files == {(p, f) for p, f in files if p == "one file"}
    assert stood == {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in stood}
    logged = sinks.read_published(spark, log, REWRITE_LOG).collect()
    assert len(logged) == 4 and all(r.ende >= r.start and r.dauer >= 0 and (r.files_before, r.files_after) == (4, 1) for r in logged)
    # Nothing is left to do, and the log only keeps young rows.
    again = maintain_tables(spark, {"t": table}, log_path=log)
    assert again.where("action <> 'kept'").isEmpty() and len(sinks.read_published(spark, log).collect()) == 4
    maintain_tables(spark, {"t": table}, log_path=log, log_days=0)
    assert sinks.read_published(spark, log).isEmpty()


def test_large_parts_get_several_files(spark, tmp_path):
    path = str(tmp_path / "t")
    _table(spark, path, [("d", h, f"server {i}", float(i * h)) for h in range(12) for i in range(400)])
    before = _rows(spark, path)
    size = sum(r.bytes for r in filelists.listed_files(spark, path).collect())
    maintain_tables(spark, {"t": path}, target_file_bytes=size // 4 + 1)
    assert len(_files(spark, path)) == 4 and _rows(spark, path) == before


def test_a_rewrite_with_other_rows_does_not_count(spark, tmp_path, rows, monkeypatch):
    path = str(tmp_path / "t")
    _table(spark, path, rows)
    files, write = _files(spark, path), filelists._write
    monkeypatch.setattr(filelists, "_write", lambda r, p: write(r.limit(30), p))
    with pytest.raises(RuntimeError):
        maintain_tables(spark, {"t": path})
    assert _files(spark, path) == files


def test_later_writes_may_add_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    for columns in ("day string, a int", "day string, a int, b timestamp_ntz"):
        row = ("d", 1, dt.datetime(2026, 1, 1))[:columns.count(",") + 1]
        filelists.append_rows(spark.createDataFrame([row], columns), path, F.col("day"))
    maintain_tables(spark, {"t": path})
    assert _rows(spark, path) == Counter([("d", 1, None), ("d", 1, dt.datetime(2026, 1, 1))])
