"""Availability groups: roles of databases, agreement on primaries, failovers."""

import datetime as dt

import pytest
from helpers import assert_same

from fleetops.operators import replicas as ops
from fleetops.plans import replicas

ENTRY = "server string, group_id string, database_name string, role int, is_local boolean, is_database_joined boolean"


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", [(replicas.database_roles, replicas.DATABASE_ROLES_SQL),
                                     (replicas.replica_groups, replicas.REPLICA_GROUPS_SQL),
                                     (replicas.secondary_databases, replicas.SECONDARY_DATABASES_SQL)],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_against_check_query(spark, data_dir, tables, job, sql):
    root = f"{data_dir}/{tables}"
    assert_same(job(spark, root), root, sql)


def test_roles(spark):
    entries = spark.createDataFrame(
        [("s", "g", "A ", 2, True, True), ("s", "g", "b", None, True, True), ("s", "g", "c", 2, True, False), ("s", "g", "d", 1, True, None),
         ("s", "g", "d", 2, False, True), ("s", "g", "e", 1, False, True), ("s", None, None, 1, True, True), ("t", "g", "f", 2, True, True)], ENTRY)
    current = spark.createDataFrame(
        [("s", n, 0, n == "r") for n in "Abcefrx"] + [("s", "d", 6, True), ("s", "off", 1, False), ("s", "off", 0, False), ("s", "MSDB", 0, False)],
        "server string, name string, state int, is_read_only boolean")
    listed = spark.createDataFrame([("s", "x"), ("s", "d"), ("t", "f")], "server string, _excluded string")
    found = {r.database_name: tuple(r)[2:] for r in ops.database_roles(current, entries, listed).collect()}
    assert found == {
        "A": ("secondary", False, False, False), "b": ("unknown", True, False, False), "c": ("secondary", True, False, False),
        "d": ("primary", False, True, True), "e": ("unknown", True, False, False), "f": ("none", True, False, True),
        "r": ("none", True, False, False), "x": ("none", True, True, False), "off": ("none", True, False, True),
        "MSDB": ("none", True, False, False)}


def test_two_servers_claim_a_group(spark):
    entries = spark.createDataFrame(
        [("s", "both", "a", 1, True, True), ("s", "both", "b", 1, True, True), ("t", "both", "a", 1, True, True),
         ("s", "one", "a", 1, True, True), ("t", "one", "a", 2, True, True), ("t", "far", "a", 1, False, True), ("t", "far", "a", 2, True, True),
         ("t", "lost", "a", None, True, True), ("t", None, "a", 1, True, True)], ENTRY)
    assert {r.group_id: tuple(r)[1:] for r in ops.group_primaries(entries).collect()} == {
        "both": (2, 2, None, "conflict"), "one": (2, 1, "s", "ok"), "far": (1, 0, None, "not collected"), "lost": (1, 0, None, "none")}


def test_periods_of_primaries(spark):
    at = lambda hours: dt.datetime(2026, 1, 1, 22) + dt.timedelta(hours=hours)
    reports = [("g", "a", 0, 1), ("g", "a", 0, 2), ("g", "b", 0, 2), ("g", "a", 20, 1), ("g", "b", 30, 1), ("g", "a", 31, 2), ("g", "b", 60, 1),
               ("g", "a", 70, 1), ("g", "a", 73, 2), ("g", "b", 200, 2), ("h", "a", 5, 2), (None, "a", 5, 1), ("h", None, 5, 1), ("h", "b", 6, None)]
    frame = spark.createDataFrame([(g, s, at(h), r) for g, s, h, r in reports],
                                  "group_id string, server string, reported_at timestamp_ntz, role int")
    found = sorted((r.group_id, r.started_at, r.ended_at, r.status, r.primaries, r.primary_server)
                   for r in ops.primary_periods(frame).collect())
    assert found == [
        ("g", at(0), at(30), "ok", 1, "a"), ("g", at(30), at(31), "handover", 2, None), ("g", at(31), at(70), "ok", 1, "b"),
        ("g", at(70), at(73), "conflict", 2, None), ("g", at(73), at(108), "ok", 1, "b"), ("g", at(108), at(248), "none", 0, None),
        ("h", at(5), at(53), "none", 0, None)]
    assert ops.primary_periods(frame.limit(0)).isEmpty()
