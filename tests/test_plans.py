"""Plan checks: batch jobs run as JVM-side DataFrame plans without Python
evaluation, Cartesian products, nested-loop joins or unpartitioned windows."""

import pytest

from fleetops.plans import backups, security

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_ranks_only_its_k_rows(spark, sf001):
    plan = _plan(security.top_failed_login_clients(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    for node in FORBIDDEN:
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(security.failed_logins_by_user_day(spark, sf001))
    assert "ReadSchema: struct<server:string,line:string>" in plan
    plan = _plan(backups.daily_backup_volume(spark, sf001))
    assert "physical_device_name" not in plan
    # Numbering counts the lines of each second without moving their text.
    plan = _plan(security.number_log_lines(spark, sf001))
    assert "ReadSchema: struct<server:string,line:string>" in plan
    assert sum("Exchange hashpartitioning" in line and "log_text" in line for line in plan.splitlines()) == 1


def test_logins_after_failures_reads_the_log_once(spark, sf001):
    plan = _plan(security.logins_after_failures(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan
