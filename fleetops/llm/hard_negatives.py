"""Hard negatives for contrastive training: similar vectors with another label.

Vectors lie in buckets of similar length.  A bucket holds, for each coordinate,
its members in the order of that coordinate (of the vector at length one).  A
score that must be reached turns into an angle to the anchor, and the angle
into a range of values for each coordinate.  The anchor's largest coordinates
have the narrowest ranges; only vectors inside all of them are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetops.llm.common import each_pair, saved

#: Vectors of a bucket, and anchors that meet it at once.
BUCKET, ANCHORS = 4_096, 1_024

#: Beyond any score.
_ANY = 1 << 62

#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 5


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with components ``floor(scale * x)`` and a number each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("embedding")
            flat = np.asarray(column.values.cast(pa.float64()).fill_null(np.nan))
            ends, there = column.offsets.to_numpy(), np.asarray(column.is_valid())
            out = []
            for i, (vec_id, label) in enumerate(zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist())):
                x = flat[ends[i]:ends[i + 1]] if there[i] else None
                row += 1
                if x is not None and vec_id is not None and label is not None and np.isfinite(x).all():
                    x = np.floor(x * scale)
                    out.append((row, vec_id, label, len(x), float(np.sqrt(x @ x)), x.astype(np.int64).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*out)], names=["row", "vec_id", "label", "width", "length", "x"])
    return vectors.select("vec_id", F.col("label").cast("bigint"), "embedding").mapInArrow(
        run, "row bigint, vec_id bigint, label bigint, width bigint, length double, x binary")


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """``rows`` in blocks of equal width and similar length, longest first.

    A block has each column's values one after the other, as bytes.
    """
    names = [c for c in rows.columns if c not in ("width", "length")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def full() -> pa.RecordBatch:
            first = held[0]
            values = [b"".join(r[c] if isinstance(r[c], bytes) else np.array(r[c], np.int64).tobytes() for r in held)
                      for c in names]
            out = [first["row"], first["width"], first["length"], *values]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in out],
                                              names=[prefix + c for c in ("block", "width", "length", *names)])
        for batch in batches:
            for r in batch.to_pylist():
                if held and (len(held) == size or held[0]["width"] != r["width"]):
                    yield full()
                held.append(r)
        if held:
            yield full()
    # Every row has a place of its own in this order, however many vectors are alike.
    order = ["width", F.col("length").desc(), "row"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"{prefix}block bigint, {prefix}width bigint, {prefix}length double, "
             + ", ".join(f"{prefix}{c} binary" for c in names))


@dataclass
class Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    @cached_property
    def length(self) -> np.ndarray:
        return np.sqrt((self.x.astype(float) ** 2).sum(axis=1))

    @cached_property
    def unit(self) -> np.ndarray:
        """Coordinate by vector, at length one."""
        return np.ascontiguousarray((self.x / np.maximum(self.length, 1e-300)[:, None]).T)

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.unit, axis=1)

    @cached_property
    def lists(self) -> np.ndarray:
        return np.take_along_axis(self.unit, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors whose product with ``anchor`` may reach ``least``."""
        size, everything = float(np.sqrt(anchor @ anchor)), np.arange(len(self.x))
        longest = self.length.max()
        if least <= 0 or not size or not longest:
            return everything if least <= 0 else everything[:0]
        angle = least / (size * longest)
        if angle > 1 + 1e-9:
            return everything[:0]
        angle = np.arccos(min(angle, 1.0))
        unit = anchor / size
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-7
        high = np.cos(np.maximum(own - angle, 0)) + 1e-7
        start = [np.searchsorted(self.lists[f], v) for f, v in zip(focus, low)]
        stop = [np.searchsorted(self.lists[f], v, side="right") for f, v in zip(focus, high)]
        by_size = np.argsort(np.subtract(stop, start))
        first = by_size[0]
        left = self.order[focus[first], start[first]:stop[first]]
        for i in by_size[1:]:
            values = self.unit[focus[i], left]
            left = left[(values >= low[i]) & (values <= high[i])]
        return left


def _search(anchors: DataFrame, buckets: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors for every band of every anchor.

    ``anchors`` has ``row``, ``vec_id``, ``label``, ``width``, ``length``, ``x`` and
    ``low`` and ``high``: lists with the least and greatest score of each band.
    All anchors have equally many bands.
    """
    asked = saved(_blocks(anchors, ANCHORS, "a_"), "anchor-blocks")
    pairs = each_pair(buckets, asked, F.col("width") == F.col("a_width"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket = None, None
        for batch in batches:
            for r in batch.to_pylist():
                numbers = lambda name: np.frombuffer(r[name], np.int64)
                rows = numbers("row")
                if r["block"] != last:
                    last, bucket = r["block"], Bucket(rows, numbers("vec_id"), numbers("label"),
                                                      numbers("x").reshape(len(rows), -1))
                a_rows, a_ids, a_labels = (numbers(x) for x in ("a_row", "a_vec_id", "a_label"))
                x, low, high = (numbers(c).reshape(len(a_rows), -1) for c in ("a_x", "a_low", "a_high"))
                found = []
                for i in range(len(a_rows)):
                    near = bucket.candidates(x[i].astype(float), low[i].min())
                    near = near[((bucket.labels[near] == a_labels[i]) == same_label) & (bucket.rows[near] != a_rows[i])]
                    if not len(near):
                        continue
                    scores = bucket.x[near] @ x[i]
                    best = np.lexsort((bucket.ids[near], -scores))
                    near, scores = near[best], scores[best]
                    for band in range(low.shape[1]):
                        # Scores fall, so those of a band stand together.
                        a = np.searchsorted(-scores, -high[i, band])
                        b = min(np.searchsorted(-scores, -low[i, band], side="right"), a + k)
                        if a < b:
                            found.append((i, band, near[a:b], scores[a:b]))
                if found:
                    each = [len(f[2]) for f in found]
                    at = np.repeat([f[0] for f in found], each)
                    near = np.concatenate([f[2] for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a_rows[at]), pa.array(a_ids[at]), pa.array(np.repeat([f[1] for f in found], each)),
                         pa.array(bucket.ids[near]), pa.array(np.concatenate([f[3] for f in found]))],
                        names=["row", "anchor_id", "band", "vec_id", "score"])
    best = Window.partitionBy("row", "band").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.mapInArrow(run, "row bigint, anchor_id bigint, band bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _best(anchors: DataFrame, buckets: DataFrame, same_label: bool, k: int) -> DataFrame:
    """As :func:`_search`, after the longest vectors have shown which scores can be had."""
    longest = saved(buckets.orderBy(F.col("length").desc(), "block").limit(1), "longest-bucket")
    reached = (_search(anchors, longest, same_label, k).where(F.col("rank") == k)
               .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("reached")))
    raised = F.transform("low", lambda low, i: F.greatest(low, F.try_element_at("reached", i.cast("bigint"))))
    anchors = anchors.join(reached, "row", "left").withColumn("low", raised).drop("reached")
    return saved(_search(anchors, buckets, same_label, k), "best-vectors")


def mine_negatives(vectors: DataFrame, every: int, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for each vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a component ``x`` counts
    as ``floor(scale * x)``, and a score is an inner product, which must fit 64
    bits.  An anchor's positives are its ``positives`` best other vectors of the
    same label.  For each of them come the ``negatives`` best vectors of other
    labels that score from ``least`` to ``most`` percent of the positive's score.
    Ties go to the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite components, take no part; only vectors of equal length are
    compared.  Repeated rows are vectors of their own.  Other columns are
    ignored, and an empty table gives an empty one.
    """
    rows = saved(_whole_numbers(vectors, scale), "vectors")
    buckets = saved(_blocks(rows, BUCKET, ""), "vector-buckets")
    band = lambda low, high: (F.array(low).alias("low"), F.array(high).alias("high"))
    anchors = rows.where(F.col("vec_id") % every == 0)
    good = _best(anchors.select("*", *band(F.lit(-_ANY), F.lit(_ANY))), buckets, True, positives)

    # A positive with a score below zero has an empty range.
    score = F.col("score")
    ranges = (good.where(score >= 0)
              .select("row", F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                      F.expr(f"({least} * score + 99) div 100").alias("low"),
                                      F.expr(f"({most} * score) div 100").alias("high")).alias("positive"))
              .groupBy("row").agg(F.array_sort(F.collect_list("positive")).alias("positives")))
    filled = lambda name, empty: F.slice(F.concat(f"positives.{name}", F.array_repeat(F.lit(empty), positives)), 1, positives)
    asked = anchors.join(ranges, "row").select(*anchors.columns, filled("low", _ANY).alias("low"),
                                               filled("high", -_ANY).alias("high"))
    positive = F.try_element_at("positives", (F.col("band") + 1).cast("int"))
    return (_best(asked, buckets, False, negatives).join(ranges, "row")
            .select("anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score")))
