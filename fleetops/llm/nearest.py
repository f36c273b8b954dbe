"""Exact top-k search by inner product over whole-number vectors.

A vector is summed up by the mean and the deviation of each of its segments.
The squared distance of two vectors is at least the sum over segments of
``length * (mean - mean)^2 + (deviation - deviation)^2``, which turns into an upper
bound of their inner product.  Few long segments rule most candidates out,
more and shorter ones the next, and the rest is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.llm.common import each_pair, saved, table

#: Vectors stored and compared together, and queries that meet them at once.
BLOCK, QUERY_BLOCK = 2_048, 1_024

#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16)


def _blocks(vectors: DataFrame, scale: int, size: int, every: int | None) -> DataFrame:
    """Valid vectors as whole numbers, packed in blocks of equal dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = row = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}

        def full(width: int) -> pa.RecordBatch:
            nonlocal block
            rows, ids, values = zip(*held.pop(width))
            block += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([width], pa.int32()), pa.array([np.array(rows).tobytes()]),
                 pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.stack(values).tobytes()])],
                names=["block", "width", "rows", "ids", "values"])
        for batch in batches:
            column = batch.column("embedding")
            flat = np.asarray(column.values.cast(pa.float64()).fill_null(np.nan))
            ends, there = column.offsets.to_numpy(), np.asarray(column.is_valid())
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                row += 1
                x = flat[ends[i]:ends[i + 1]]
                if vec_id is None or not there[i] or every and vec_id % every or not np.isfinite(x).all():
                    continue
                mine = held.setdefault(len(x), [])
                mine.append((row, vec_id, np.floor(x * scale).astype(np.int64)))
                if len(mine) == size:
                    yield full(len(x))
        for width in list(held):
            yield full(width)
    return vectors.select("vec_id", "embedding").mapInArrow(
        run, "block bigint, width int, rows binary, ids binary, values binary")


def _summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Per vector: each segment's mean and deviation, so that products bound."""
    parts = []
    for part in np.array_split(x, min(segments, max(x.shape[1], 1)), axis=1):
        size = max(part.shape[1], 1)
        mean = part.sum(axis=1) / size
        parts += [mean * np.sqrt(size), np.sqrt(np.maximum(((part - mean[:, None]) ** 2).sum(axis=1), 0))]
    return np.stack(parts, axis=1)


def best_matches(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, order: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its ``k`` best vectors.

    ``own`` is the place of a query among the vectors or -1; ``order`` breaks ties.
    """
    exact = float(max(np.abs(queries).max(initial=0), 1)) * max(np.abs(vectors).max(initial=0), 1) * max(queries.shape[1], 1)
    kind = np.float64 if exact < 2 ** 52 else np.int64
    q, x = queries.astype(kind), vectors.astype(kind)
    levels = [(_summaries(queries.astype(float), m), _summaries(vectors.astype(float), m)) for m in SEGMENTS]
    coarse = levels[0][0] @ levels[0][1].T
    slack = 1e-9 * (1 + exact)
    first = min(4 * k, len(x) - 1)
    for i in range(len(q)):
        bound = coarse[i]
        if own[i] >= 0:
            bound[own[i]] = -np.inf
        # The most promising vectors give a score that others must reach.
        start = np.argpartition(-bound, first)[:first + 1] if first < len(x) - 1 else np.arange(len(x))
        start = start[start != own[i]]
        scores = x[start] @ q[i]
        least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
        left = np.flatnonzero(bound >= least - slack)
        for a, b in levels[1:]:
            left = left[b[left] @ a[i] >= least - slack]
        left = left[left != own[i]]
        scores = (x[left] @ q[i]).astype(np.int64)
        best = np.lexsort((order[left], -scores))[:k]
        yield i, left[best], scores[best]


def top_matches(vectors: DataFrame, every: int, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors for each vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``; a component ``x`` counts as
    ``floor(scale * x)``.  Rows without an id, and vectors that are null or hold
    null or non-finite components, take no part; only vectors of equal length
    are compared.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    inner product ``score``; ties go to the smaller ``vec_id``.  Rows that share
    an id are separate queries and candidates.
    """
    every_block = saved(_blocks(vectors, scale, BLOCK, None), "vector-blocks")
    asked = saved(_blocks(vectors, scale, QUERY_BLOCK, every), "query-blocks")
    # Each block of queries meets each block of vectors once.
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns])
    pairs = each_pair(every_block, asked, F.col("width") == F.col("q_width"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                numbers = lambda name: np.frombuffer(r[name], np.int64)
                rows, ids, q_rows, q_ids = (numbers(x) for x in ("rows", "ids", "q_rows", "q_ids"))
                at = {x: i for i, x in enumerate(rows.tolist())}
                own = np.array([at.get(x, -1) for x in q_rows.tolist()])
                found = list(best_matches(numbers("q_values").reshape(len(q_rows), -1),
                                          numbers("values").reshape(len(rows), -1), own, ids, k))
                each = [len(places) for _, places, _ in found]
                places = np.concatenate([p for _, p, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q_rows, each)), pa.array(np.repeat(q_ids, each)), pa.array(ids[places]),
                     pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_row", "query_id", "vec_id", "score"])
    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.select("rows", "ids", "values", "q_rows", "q_ids", "q_values")
            .mapInArrow(run, "query_row bigint, query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return top_matches(table(spark, root, "embeddings"), every=50, k=5)
