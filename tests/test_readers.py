import datetime as dt

import pytest

from fleetops.sources import readers
from fleetops.sources.errorlog import parse_errorlog
from fleetops.sources.schemas import schema


def test_read_errorlog_files_utf16(spark, tmp_path):
    folder = tmp_path / "server=DB1"
    folder.mkdir()
    # Log lines made up for the test.
    text = ("2026-09-02 00:16:17.88 Logon        Login failed for user 'ä'.\r\n"
            "\tcontinued\r\n"
            "2026-09-02 00:17:00.00 spid5  Ünïcode\r\n")
    (folder / "ERRORLOG.1").write_bytes(text.encode("utf-16"))
    lines = readers.read_errorlog_files(spark, str(tmp_path / "server=*" / "ERRORLOG*"),
                                        collected_at=dt.datetime(2026, 9, 3))
    got = sorted((r.server, r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got[0] == ("DB1", "ERRORLOG.1", 1, "2026-09-02 00:16:17.88 Logon        Login failed for user 'ä'.")
    assert [g[2] for g in got] == [1, 2, 3]
    parsed = parse_errorlog(lines).collect()
    assert [p.log_text for p in parsed] == ["Login failed for user 'ä'.", "Ünïcode"]


@pytest.mark.parametrize("encoding", ["UTF-16LE", "UTF-8"])
def test_large_errorlog_files_are_read_in_parts(spark, tmp_path, encoding):
    # Log lines made up for the test; some are empty, equal or long.
    texts = {f"ERRORLOG.{n}": [f"{i % 7} Ċ日本 line {'x' * (i * n % 90)}" if i % 11 else "" for i in range(700 * n)] for n in (1, 2, 3)}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\r\n".join([*lines, "last"]).encode(encoding))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1777")
    try:
        found = readers.read_errorlog_files(spark, str(tmp_path / "ERRORLOG*"), encoding=encoding)
        got = {(r.file_name, r.line_no, r.line) for r in found.collect()}
        assert found.count() == len(got)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i, line) for name, lines in texts.items() for i, line in enumerate([*lines, "last"], 1) if line or i == 1}


def test_gather_keeps_origin_and_duplicates(spark, tmp_path):
    s = schema("name string, value string")
    for server, db in (("a", "x"), ("a", "y"), ("b", "x")):
        spark.createDataFrame([("n", "1"), ("n", "1")], s).write.parquet(
            str(tmp_path / f"server={server}" / f"database={db}"))
    out = readers.gather(spark, str(tmp_path), s)
    assert out.count() == 6
    assert sorted({(r.server, r.database) for r in out.collect()}) == [("a", "x"), ("a", "y"), ("b", "x")]


def test_read_listing_splits_paths(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text("server,full_path,is_dir,listed_at\n"
                    "a,F:\\Backup\\savenow,false,2026-11-30 08:00:00\n"
                    "a,F:\\Backup\\noNetworkBackup01-12-26,true,2026-11-30 08:00:00\n")
    got = sorted((r.parent, r.name, r.is_dir) for r in readers.read_listing(spark, str(path)).collect())
    assert got == [("F:\\Backup", "noNetworkBackup01-12-26", True), ("F:\\Backup", "savenow", False)]
