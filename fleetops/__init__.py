"""fleetops: fleet-wide database operations analytics on Apache Spark.

The package turns tables collected from a fleet of database servers (catalog
snapshots, error logs, backup records, index statistics, agent schedules and
admin settings) into the reports a DBA team runs every night: change history
and current state, backup coverage and durations, failed-login and orphaned-
user audits, index-maintenance worklists, file-capacity gaps and schedule
drift.  Every job is a DataFrame plan keyed on ``server``; nothing loops over
servers on the driver.

Layout
------
``sources``    declared schemas, table readers, error-log parsing, sinks
``functions``  column expressions shared by the jobs
``operators``  DataFrame -> DataFrame building blocks (history, backups, ...)
``plans``      end-to-end jobs of the form ``job(spark, root, ...)``
``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
