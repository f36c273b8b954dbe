"""Tables of our own that grow by appends and keep a list of their current files.

A table is a folder with ``files/``, where every write has a folder of its own,
and ``list/``, whose newest version names the files that count, with their
part of the table (such as a day), size and rows.  Rewriting a part writes new
files and then a new list; all other files stay as they are, and readers of the
old list are not disturbed.  One job at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetops.sources import sinks
from fleetops.sources.schemas import schema

FILE_LIST = schema("part string, file string, bytes bigint, rows bigint, written_ms bigint")

#: Columns that the folders below ``files/`` stand for.
_FOLDERS = ["_write", "_part", "_file"]


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """The current files of a table; none if it does not exist yet."""
    return sinks.read_published(spark, f"{path}/list", FILE_LIST)


def _scan(spark: SparkSession, path: str, files: list[str], columns: StructType | None = None) -> DataFrame:
    """Rows of the files, with the values that their folders stand for."""
    if columns is None:
        # Files of later writes may have further columns.
        columns = (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
                   .parquet(*files).schema if files else StructType())
    # Declared as strings, so that no part is taken for a number or a date.
    full = StructType([*columns.fields, *[StructField(c, StringType()) for c in _FOLDERS]])
    return spark.read.schema(full).option("basePath", f"{path}/files").parquet(*files) if files \
        else spark.createDataFrame([], full)


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write one file for each ``_part`` and ``_file`` of ``rows``, and return
    the entries of the new files.  The table does not hold them yet."""
    folder = f"{path}/files/_write={sinks.new_version()}"
    (rows.repartition("_part", "_file").write.mode("errorifexists")
     .partitionBy("_part", "_file").parquet(folder))
    # Spark reports a path with escapes and takes it without them.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # No column is read, so the row counts come from the files' ends.
    return _scan(rows.sparkSession, path, [folder], rows.drop("_part", "_file").schema).groupBy(
        F.col("_part").alias("part"), file.alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
        F.unix_millis("_metadata.file_modification_time").alias("written_ms")).agg(
        F.count("*").alias("rows")).select(*FILE_LIST.names)


def append_rows(rows: DataFrame, path: str, part: Column, file: Column | None = None) -> None:
    """Add ``rows`` to a table, creating it if need be.

    Each ``part`` gets one new file, or one for each of its ``file`` values.
    """
    file = F.lit(0) if file is None else file
    added = _write(rows.withColumns({"_part": part.cast("string"), "_file": file.cast("string")}), path)
    sinks.write_version(listed_files(rows.sparkSession, path).unionByName(added), f"{path}/list", sinks.new_version())


def read_rows(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """The rows of a table, or of some of its listed ``files``.

    The paths pass through the driver, which plans the scan of any table from
    such a list.
    """
    files = listed_files(spark, path) if files is None else files
    return _scan(spark, path, [r.file for r in files.select("file").toLocalIterator()]).drop(*_FOLDERS)


def rewrite_parts(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """Write some parts of a table anew, each into as many files as ``parts``
    (``part``, ``needed``) says, and return the entries of the new files.

    A row's file follows from where the row stood, so a task that runs again
    deals its rows out as before.  The new files only take effect if every part
    has as many rows as it had.
    """
    listed = listed_files(spark, path)
    old = listed.join(parts, listed["part"].eqNullSafe(parts["part"]), "left_semi")
    rows = _scan(spark, path, [r.file for r in old.select("file").toLocalIterator()])
    columns = [c for c in rows.columns if c not in _FOLDERS]
    rows = rows.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    new = _write(rows.join(parts, rows["_part"].eqNullSafe(parts["part"]))
                 .select(*columns, "_part", F.pmod("_place", "needed").cast("string").alias("_file")), path)
    counts = lambda files, sign: files.select("part", (F.col("rows") * sign).alias("rows"))
    if not counts(old, 1).unionByName(counts(new, -1)).groupBy("part").agg(F.sum("rows").alias("n")).where("n <> 0").isEmpty():
        raise RuntimeError(f"{path}: a rewritten part has other rows than before; the table stays as it was")
    kept = listed.join(parts, listed["part"].eqNullSafe(parts["part"]), "left_anti")
    sinks.write_version(kept.unionByName(new), f"{path}/list", sinks.new_version())
    return new
