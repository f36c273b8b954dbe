"""What the text operators share: tables, intermediate results, identities."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetops.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    The result has no lineage: a lost executor costs only its running tasks,
    and every use reads the stored rows instead of computing them anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_pair(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` that meets ``condition``.

    Both must be stored: each task reads its part of either one again.  So
    nothing is copied for a shuffle or a broadcast, and neither side has to fit
    the driver or one task.
    """
    return left.join(right.hint("shuffle_replicate_nl"), condition)


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``gone`` names by ``doc_key``.

    The keys are stored first.  Spark then knows their size before it plans the
    join: up to its broadcast limit they go to the texts, which stay in place.
    """
    keys = saved(gone.select(F.col("doc_key").alias("__key")).distinct(), "gone")
    return documents.join(keys, F.xxhash64(documents["doc_id"], documents["text"]) == keys["__key"], "left_anti")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents.

    Rows without an id or label are left out, and so is a document with two
    different labels.  The sample follows a hash of the id.  Its bound makes
    it safe to broadcast, so no text is shuffled to find the labelled ones.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(
        F.broadcast(known.select("doc_id", "label")), "doc_id").select("text", "label")


def numbered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with ``position``: 1, 2 ... within ``key`` in this order, nulls first.

    The rows are dealt out by range, so one key may hold any share of them.
    Rows without a key must be left out before.  The result is stored.
    """
    by = [key, *order, "__row"]
    dealt = (rows.withColumn("__row", F.monotonically_increasing_id())  # keeps many equal rows from one range
             .repartitionByRange(*by).sortWithinPartitions(*by).drop("__row")
             .withColumn("__part", F.spark_partition_id()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            keys = batch.column(key)
            new = np.ones(len(keys), bool)
            new[1:] = np.asarray(pc.not_equal(keys[1:], keys[:-1])) if len(keys) > 1 else []
            at = np.arange(len(keys)) + 1
            start = np.maximum.accumulate(np.where(new, at, 0))
            position = at - start + 1
            if len(keys) and keys[0].as_py() == last:
                position[start == 1] += seen
            if len(keys):
                last, seen = keys[-1].as_py(), int(position[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position, pa.int64())],
                                             names=[*batch.schema.names, "position"])
    schema = StructType(dealt.schema.fields + [StructField("position", LongType())])
    stored = saved(dealt.mapInArrow(count, schema), "numbered")
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # Keys that go on from one range to the next: fewer than there are ranges.
    before = (stored.groupBy(key, "__part").agg(F.max("position").alias("n"))
              .withColumn("__before", F.sum("n").over(earlier)).where("__before > 0").drop("n"))
    return (stored.join(F.broadcast(before), [key, "__part"], "left")
            .withColumn("position", F.col("position") + F.coalesce("__before", F.lit(0)))
            .select(*rows.columns, "position"))
