"""End-to-end jobs.  Each ``job(spark, root, ...)`` reads the fleet tables
under ``root`` and returns its result as a DataFrame; optional target paths
make it publish or append the way the nightly job does."""
