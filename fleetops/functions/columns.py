"""Column expressions used across the jobs.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; there is no Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or", "name_key", "release_label", "major_version", "pages_to_mb",
    "max_size_text", "growth_text", "quoted_text", "client_address",
    "ntz_micros", "ntz_to_instant", "instant_to_ntz", "ts_literal", "hhmmss_seconds",
    "yyyymmdd_date", "seconds_between", "ieq", "RELEASE_PREFIXES",
    "SYSTEM_DATABASES", "FAILED_LOGIN_PREFIX",
]

#: Product-version prefixes and the release each denotes, newest first.
RELEASE_PREFIXES = [
    ("13.0", "2016"),
    ("12.0", "2014"),
    ("11.0", "2012"),
    ("10.", "2008"),
    ("9.0", "2005"),
]

#: System databases that maintenance jobs never touch.
SYSTEM_DATABASES = ["master", "model", "msdb", "tempdb", "distribution"]

#: A failed login is a log message that starts with this text, case ignored.
FAILED_LOGIN_PREFIX = "login failed"

_EPOCH = dt.datetime(1970, 1, 1)


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Object names compared without regard to case and trailing blanks."""
    return F.lower(F.rtrim(col_or(c)))


def ieq(a: str | Column, b: str | Column) -> Column:
    """Case-insensitive equality of two strings."""
    return F.lower(col_or(a)) == F.lower(col_or(b))


def release_label(version: str | Column) -> Column:
    """Release label ('2016' ... '2005') from a product version, else NULL."""
    v = col_or(version)
    expr = None
    for prefix, label in RELEASE_PREFIXES:
        cond = v.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def major_version(version: str | Column) -> Column:
    """Integer before the first '.' of a product version; NULL if none."""
    v = col_or(version)
    return F.when(v.contains("."), F.substring_index(v, ".", 1).try_cast("int"))


def pages_to_mb(pages: str | Column) -> Column:
    """8 KB pages to whole megabytes, truncating toward zero, in 64 bits."""
    p = col_or(pages).cast("bigint")
    # Java remainder keeps the sign, so this truncates toward zero: -1 -> 0.
    return ((p - p % 128) / 128).cast("bigint")


def max_size_text(max_size: str | Column) -> Column:
    """'unlimited' for -1, else the maximum in whole megabytes as text."""
    m = col_or(max_size)
    return F.when(m == -1, F.lit("unlimited")).otherwise(pages_to_mb(m).cast("string"))


def growth_text(growth: str | Column, is_percent: str | Column) -> Column:
    """'<n> %' for percent growth, else '<mb> mb'."""
    g, p = col_or(growth), col_or(is_percent)
    return F.when(p, F.concat(g.cast("string"), F.lit(" %"))).otherwise(
        F.concat(pages_to_mb(g).cast("string"), F.lit(" mb")))


def quoted_text(text: str | Column) -> Column:
    """Text between the first pair of single quotes; NULL if there is none."""
    t = col_or(text)
    return F.when(t.rlike("'[^']*'"), F.regexp_extract(t, "'([^']*)'", 1))


def client_address(text: str | Column) -> Column:
    """The address after '[CLIENT: ' up to the next ']'; NULL if absent."""
    t = col_or(text)
    pattern = r"\[CLIENT: ([^\]]*)\]"
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal."""
    return F.lit(value).cast("timestamp_ntz")


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Built from the date and time-of-day fields, which never involve the
    session time zone (casting to ``timestamp`` would, and would shift
    across daylight-saving changes).
    """
    t = col_or(c)
    days = F.date_diff(F.to_date(t), F.lit(_EPOCH.date()))
    secs = F.date_part(F.lit("SECOND"), t)
    return (days.cast("bigint") * 86_400_000_000 + F.hour(t).cast("bigint") * 3_600_000_000
            + F.minute(t).cast("bigint") * 60_000_000 + (secs * 1_000_000).cast("bigint"))


def ntz_to_instant(c: str | Column) -> Column:
    """Read a wall-clock time as the same instant in UTC, whatever the session
    time zone; streaming watermarks and ``window`` need ``timestamp``."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_or(c)), ts_literal(_EPOCH))


def hhmmss_seconds(c: str | Column) -> Column:
    """Integer time ``hhmmss`` without leading zeros (3000 is 00:30:00) to
    seconds after midnight."""
    t = col_or(c)
    return (t / 10000).cast("int") * 3600 + ((t / 100).cast("int") % 100) * 60 + t % 100


def yyyymmdd_date(c: str | Column) -> Column:
    """Integer date ``yyyymmdd`` to a date; NULL if not a valid date."""
    return F.try_to_date(F.lpad(col_or(c).cast("string"), 8, "0"), "yyyyMMdd")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: both are truncated
    to whole seconds first, so 23:59:59.9 to 00:00:00.1 is one second."""
    s, e = ntz_micros(start), ntz_micros(end)
    return F.floor(e / 1_000_000) - F.floor(s / 1_000_000)
