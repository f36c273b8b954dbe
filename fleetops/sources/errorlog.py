"""Error-log lines harvested from the fleet, parsed into typed records.

A well-formed line is ``yyyy-MM-dd HH:mm:ss.ff``, one blank, the process
token (no blanks), a run of blanks, then the message, which is kept exactly
as written.  Everything else (continuation lines starting with a tab, dates
without a time, invalid dates) is set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layout of a well-formed error-log line (DOTALL: a message may hold any
#: character, including Unicode line separators).
LINE_PATTERN = r"(?s)^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d\.\d{2}) ([^ ]+) +(.*)$"


def _fields(line: Column) -> tuple[Column, Column, Column]:
    """``log_date, process_info, log_text`` cut at fixed positions (the
    timestamp is always 22 characters); meaningful for well-formed lines."""

    def num(pos: int, length: int, type_: str = "int") -> Column:
        return F.substring(line, pos, length).try_cast(type_)

    ts = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
                                  num(18, 5, "decimal(8,6)"))
    rest = F.substr(line, F.lit(24), F.length(line))
    token = F.substring_index(rest, " ", 1)
    text = F.ltrim(F.substr(rest, F.length(token) + 1, F.length(rest)))
    return ts, token, text


def well_formed(line: str = "line") -> Column:
    """True for a line with the layout and a valid date and time."""
    line = F.col(line)
    ts, _, _ = _fields(line)
    return line.rlike(LINE_PATTERN) & ts.isNotNull()


def parse_errorlog(lines: DataFrame) -> DataFrame:
    """Well-formed lines as ``(server, file_name, line_no, log_date,
    process_info, log_text)``; repeated lines are kept.  The layout is
    checked once, in the filter; the kept lines are then only cut."""
    ts, token, text = _fields(F.col("line"))
    return lines.where(well_formed()).select(
        "server", "file_name", "line_no", ts.alias("log_date"), token.alias("process_info"),
        text.alias("log_text"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, for the quarantine table."""
    return (lines.where(~F.coalesce(well_formed(), F.lit(False)))
            .select("server", "file_name", "line_no", "line"))
