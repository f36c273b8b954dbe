"""Readers for the fleet tables.

A fleet root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  ``read_table`` always
applies the declared schema, so column pruning and filter pushdown reach the
scan and type drift fails loudly instead of silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def server_entries(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The entries of one list in ``server_details``, such as ``assemblies``,
    as rows with their ``server``."""
    return read_table(spark, root, "server_details").select("server", F.inline(name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files of one fleet table as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
