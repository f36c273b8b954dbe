"""Text quality by Bradley-Terry ranking of labelled documents.

Each pair of a good and a bad document says that the first is preferred.  The
chance of that is the sigmoid of the difference of their scores, so the weights
come from logistic loss on feature differences.  Features are how a text is
written, not what it says: shares of letters, signs and repeated words, each
cut into ranges so that a score may favour a middle range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import labelled_sample, saved, table
from fleetops.llm.text import buffers, parts, words

#: Labelled documents that the ranking is learned from, and pairs drawn from them.
TRAINING_ROWS, PAIRS = 20_000, 20_000

#: Ranges that each feature is cut into.
RANGES = 12

#: The score at which a document passes.
PASSING = 0.3

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\r\v\f", "line": b"\n",
          "full stop": b".", "comma": b",", "exclamation": b"!?", "bar": b"|", "markup": b"<>{}[]=/\\_",
          "sign": b"#$%&*+@^~", "quote": b"\"'`:;()-"}


def _statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    found, n = words(raw, offsets), len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    counts = np.maximum(np.diff(found.first), 1)
    text = np.repeat(np.arange(n), np.diff(found.first))
    shares = []
    raw, start = raw[offsets[0]:offsets[-1]], offsets - offsets[0]
    for signs in _KINDS.values():
        of_kind = np.zeros(256, dtype=np.int64)
        of_kind[list(signs)] = 1
        total = np.concatenate([[0], np.cumsum(of_kind[raw])])
        shares.append((total[start[1:]] - total[start[:-1]]) / size)

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes per text and the most frequent one's count."""
        order = np.lexsort((hashes, owner))
        h, o = hashes[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])])[:len(h)])
        most = np.zeros(n)
        np.maximum.at(most, o[new], np.diff(np.append(new, len(h))))
        return np.bincount(o[new], minlength=n), most
    different, most = distinct(found.hashes, text)
    again = np.zeros(n)
    if len(text) > 1:
        same = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
        again = np.bincount(text[1:][same], minlength=n)
    pairs, first = found.ngrams(2)
    pair_text = np.repeat(np.arange(n), np.diff(first))
    length = np.bincount(text, weights=found.end - found.start, minlength=n) / counts
    # A longer text repeats more words anyway: compare with the square root law.
    return np.stack([*shares, np.log1p(np.diff(found.first)), length, different / counts,
                     different / np.sqrt(counts), most / counts, again / counts,
                     distinct(pairs, pair_text)[0] / np.maximum(np.diff(first), 1)], axis=1)


@dataclass
class QualityModel:
    edges: np.ndarray  # feature by range: where the next range starts
    weights: np.ndarray
    threshold: float  # raw score that maps to PASSING

    def ranges(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.edges[j], x[:, j], side="right") + j * (RANGES + 1)
                         for j in range(x.shape[1])], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = self.weights[self.ranges(x)].sum(axis=1) - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(PASSING / (1 - PASSING)), -30, 30)))


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Learn the ranking from ``text`` and ``label`` (1 good, 0 bad) of a bounded sample.

    The passing score is the quantile of the sample's scores that leaves out as
    large a share as its bad documents have.  Without documents of both kinds
    every text gets the same score and passes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                x = _statistics(raw, offsets[a:b + 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(a, b - a).cast(pa.int32()), pa.array(list(x), pa.list_(pa.float64()))],
                    names=["label", "x"])
    rows = labelled.mapInArrow(run, "label int, x array<double>").toPandas()
    width = len(_KINDS) + 7
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, width))
    good = rows["label"].to_numpy(np.int64) > 0
    model = QualityModel(np.zeros((width, RANGES)), np.zeros(width * (RANGES + 1)), -1.0)
    if good.all() or not good.any():
        return model
    # Half of the ranges follow the bad documents, which may be few.
    share = np.linspace(0.02, 0.98, RANGES // 2)
    model.edges = np.sort(np.concatenate([np.quantile(x[good], share, axis=0), np.quantile(x[~good], share, axis=0)]), axis=0).T
    cells = model.ranges(x)
    draw = np.random.default_rng(seed)
    better, worse = draw.choice(np.flatnonzero(good), PAIRS), draw.choice(np.flatnonzero(~good), PAIRS)
    weights, speed = np.zeros_like(model.weights), np.full(len(model.weights), 1e-8)
    for _ in range(300):
        margin = weights[cells[better]].sum(axis=1) - weights[cells[worse]].sum(axis=1)
        error = 1 / (1 + np.exp(np.clip(margin, -50, 50)))
        pull = np.repeat(error, width)
        slope = (np.bincount(cells[worse].ravel(), pull, len(weights))
                 - np.bincount(cells[better].ravel(), pull, len(weights))) / PAIRS + 1e-3 * weights
        speed = speed + slope ** 2
        weights = weights - 0.2 * slope / np.sqrt(speed)
    model.weights = weights
    raw = np.sort(weights[cells].sum(axis=1))
    cut = int((~good).sum())
    model.threshold = float((raw[cut - 1] + raw[cut]) / 2)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(model.score(_statistics(raw, offsets[a:b + 1])))],
                    names=["doc_id", "score"])
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the training."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(saved(labelled_sample(documents, labels.where(~held_out), "quality", TRAINING_ROWS),
                              "rated-texts"))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= PASSING).cast("int").alias("predicted"))
