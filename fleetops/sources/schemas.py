"""Declared schemas of the tables collected from the fleet.

Every table carries ``server`` (the instance name, ``HOST`` or
``HOST\\INSTANCE``).  Timestamps are wall-clock ``timestamp_ntz`` as the
servers report them.  Reading with these schemas instead of inferring them
keeps jobs stable when a collector adds a column, and lets the Parquet reader
prune everything a job does not select.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "boolean": BooleanType(), "binary": BinaryType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def schema(ddl: str) -> StructType:
    """``"a string, b bigint"`` to a nullable StructType, without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

FLEET_SERVERS = schema(
    "server string, host string, product_version string, edition string, "
    "is_clustered boolean, environment string, database_count int, "
    "collected_at timestamp_ntz")

CONFIG_OBSERVATIONS = schema(
    "server string, name string, value string, value_in_use string, "
    "observed_at timestamp_ntz")

DATABASE_OBSERVATIONS = schema(
    "server string, database_id bigint, name string, state int, state_desc string, "
    "is_read_only boolean, compatibility_level int, recovery_model_desc string, "
    "collation_name string, observed_at timestamp_ntz")

FILE_OBSERVATIONS = schema(
    "server string, database_id bigint, file_id int, type int, type_desc string, "
    "data_space_id int, name string, physical_name string, size bigint, "
    "max_size bigint, growth bigint, is_percent_growth boolean, "
    "observed_at timestamp_ntz")

BACKUP_HISTORY = schema(
    "backup_set_id bigint, server string, database_name string, type string, "
    "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, "
    "backup_size bigint, physical_device_name string, is_copy_only boolean")

BACKUP_RUN_MARKS = schema(
    "run_id bigint, server string, mark string, marked_at timestamp_ntz")

FOLDER_LISTING = schema(
    "server string, parent string, name string, is_dir boolean, "
    "listed_at timestamp_ntz")

ERRORLOG_LINES = schema(
    "server string, file_name string, line_no bigint, line string, "
    "collected_at timestamp_ntz")

INDEX_STATS = schema(
    "server string, database_id bigint, object_id bigint, table_schema string, "
    "table_name string, table_type string, index_id int, index_name string, "
    "index_type_desc string, is_disabled boolean, partition_number int, "
    "avg_fragmentation_in_percent double, page_count bigint, "
    "measured_at timestamp_ntz")

PRINCIPALS = schema(
    "server string, scope string, db_name string, name string, sid binary, "
    "type_desc string, authentication_type_desc string, issqluser boolean")

AGENT_SCHEDULES = schema(
    "server string, copy string, job_id string, job_name string, schedule_id int, "
    "schedule_name string, schedule_uid string, enabled int, freq_type int, "
    "freq_interval int, freq_subday_type int, freq_subday_interval int, "
    "freq_relative_interval int, freq_recurrence_factor int, "
    "active_start_date int, active_end_date int, active_start_time int, "
    "active_end_time int, date_created timestamp_ntz")

ADMIN_CONFIG = schema(
    "server string, kind string, definition string, value string, "
    "inserted_by string, inserted_at timestamp_ntz")

#: Shared audit-log shape that jobs append errors, warnings and findings to.
AUDIT_LOG = schema(
    "server string, proc_id int, loginame string, usrname string, "
    "action_time timestamp_ntz, db string, message string, errnr int, "
    "type string, source string")

#: Registry of deployed procedure versions.
VERSION_REGISTRY = schema(
    "server string, tab_proc_name string, version string, created timestamp_ntz, "
    "modified timestamp_ntz, procvers string")

INDEX_MAINTENANCE = schema(
    "server string, db string, table_schema string, tablename string, indexname string, mode string, "
    "fragmentation double, error_message string, started_at timestamp_ntz, ended_at timestamp_ntz")

CHECKDB_LINES = schema("server string, line string, collected_at timestamp_ntz")

SIZING_REQUESTS = schema(
    "request_id bigint, server string, mode string, db_name string, tier string, service string, "
    "description string, creator string, requested_at timestamp_ntz")

#: What a server reports about its databases, as lists.
SERVER_DETAILS = StructType([
    StructField("server", StringType()),
    StructField("login_burst_threshold", IntegerType()),
    StructField("replicas", ArrayType(schema(
        "group_id string, database_name string, role int, is_local boolean, is_database_joined boolean"))),
    StructField("filegroups", ArrayType(schema(
        "database string, name string, is_default boolean, is_system boolean, "
        "is_autogrow_all_files boolean, observed_at timestamp_ntz"))),
    StructField("assemblies", ArrayType(schema(
        "db_name string, name string, permission_set_desc string, is_user_defined boolean"))),
])

TABLES: dict[str, StructType] = {
    "index_maintenance": INDEX_MAINTENANCE,
    "sizing_requests": SIZING_REQUESTS,
    "checkdb_lines": CHECKDB_LINES,
    "fleet_servers": FLEET_SERVERS,
    "server_details": SERVER_DETAILS,
    "config_observations": CONFIG_OBSERVATIONS,
    "database_observations": DATABASE_OBSERVATIONS,
    "file_observations": FILE_OBSERVATIONS,
    "backup_history": BACKUP_HISTORY,
    "backup_run_marks": BACKUP_RUN_MARKS,
    "folder_listing": FOLDER_LISTING,
    "errorlog_lines": ERRORLOG_LINES,
    "index_stats": INDEX_STATS,
    "principals": PRINCIPALS,
    "agent_schedules": AGENT_SCHEDULES,
    "admin_config": ADMIN_CONFIG,
}
