"""Readers for what collectors deliver besides the Parquet tables: catalog
exports in other formats or over JDBC, per-database exports laid out by
folder, raw error-log files in any encoding, and folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetops.sources.schemas import ERRORLOG_LINES
from fleetops.sources.sinks import align_schema


def read_catalog(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """A catalog relation from Parquet, CSV or JSON files, with a declared
    schema (no inference)."""
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
                      properties: dict[str, str] | None = None, server: str | None = None) -> DataFrame:
    """A catalog relation read over JDBC, aligned to ``schema`` and tagged with
    the server it came from."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    if server is not None and "server" not in df.columns:
        df = df.withColumn("server", F.lit(server))
    return align_schema(df, schema)


def gather(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one relation exported by every database of every server, laid out
    as ``root/server=<s>/database=<d>/``; rows keep their origin in
    ``server`` and ``database`` and duplicates are kept."""
    full = StructType([f for f in schema.fields if f.name not in ("server", "database")])
    full = full.add("server", "string").add("database", "string")
    return (spark.read.schema(full).option("basePath", root).format(fmt)
            .load(root.rstrip("/") + "/server=*/database=*"))


def read_errorlog_files(spark: SparkSession, path: str, server_from_path: str = r"server=([^/]+)",
                        encoding: str = "UTF-16LE", collected_at=None) -> DataFrame:
    """Raw error-log files as ``errorlog_lines`` rows.

    Files of any size are read in parts, cut at line ends, and decoded line by
    line (server error logs are usually UTF-16, little end first).  Lines are
    numbered from 1 in their file: a line's place in its part, after the lines
    of the parts before.  The server is taken from the file's path; the file
    name is the log's name (``ERRORLOG.n``).  Empty lines are numbered and left
    out, except for a first one.
    """
    encoding = {"UTF-16": "UTF-16LE"}.get(encoding.upper(), encoding)
    found = (spark.read.option("lineSep", "\n").option("encoding", encoding).text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
                     F.col("_metadata.file_modification_time").alias("modified"), "value",
                     F.monotonically_increasing_id().alias("place")))  # consecutive within a part
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    parts = parts.select("path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    line = F.decode(F.col("value").cast("binary"), encoding)
    lines = found.join(parts, ["path", "part"]).select(
        F.regexp_extract("path", server_from_path, 1).alias("server"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.coalesce(F.lit(collected_at), F.col("modified")).cast("timestamp_ntz").alias("collected_at"),
        (F.col("place") + F.col("shift") + 1).alias("line_no"),
        F.regexp_replace(line, "^\ufeff|\r$", "").alias("line"))
    return align_schema(lines.where("line <> '' or line_no = 1"), ERRORLOG_LINES)


def read_listing(spark: SparkSession, manifest: str, fmt: str = "csv") -> DataFrame:
    """Folder entries from a listing manifest of ``server, full_path, is_dir,
    listed_at``, split into ``parent`` and ``name`` (empty marker files are
    listed like any other entry)."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "server", "type": "string", "nullable": True, "metadata": {}},
        {"name": "full_path", "type": "string", "nullable": True, "metadata": {}},
        {"name": "is_dir", "type": "boolean", "nullable": True, "metadata": {}},
        {"name": "listed_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})
    m = read_catalog(spark, manifest, schema, fmt)
    return m.select("server", F.regexp_extract("full_path", r"^(.*)\\[^\\]*$", 1).alias("parent"),
                    F.regexp_extract("full_path", r"([^\\]*)$", 1).alias("name"), "is_dir", "listed_at")
