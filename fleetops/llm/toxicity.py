"""Severity of abusive language by ordinal regression on sparse text features.

A text's features are its words and the beginnings of its longer words.  Those
that labelled texts of some grade have far more often than chance get a
weight.  One weight vector serves all grades: the chance that a text is worse
than grade ``k`` is ``sigmoid(score - threshold[k])``, and the sum of these
chances is its expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import labelled_sample, saved, table
from fleetops.llm.text import ALPHANUMERIC, Words, buffers, parts, words

#: Labelled documents that the model is fitted on, and features it may weigh.
TRAINING_ROWS, MOST_FEATURES = 20_000, 4_096

#: Bytes of a word's beginning that are a feature of their own.
BEGINNINGS = (5, 6)

#: Log-likelihood ratio from which a feature is told from chance (p about 1e-4).
LEAST_EVIDENCE = 15.0


@dataclass
class SeverityModel:
    features: np.ndarray  # hashes in ascending order
    weights: np.ndarray
    thresholds: np.ndarray  # of grade 0 against worse, and so on
    cut: float  # the score that best tells grade 0 from worse

    def severity(self, score: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))).sum(axis=1)


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of some texts and the text of each, repeated ones too."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    hashes, owners = [found.hashes], [text]
    for size in BEGINNINGS:
        start, at = found.prefixes(size)
        hashes.append(start)
        owners.append(text[at])
    return np.concatenate(hashes), np.concatenate(owners)


def _distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _known(features: np.ndarray):
    """A quick test which hashes are among ``features``, and where."""
    table_ = np.zeros(1 << 20, dtype=bool)
    table_[features >> np.uint64(44)] = True

    def find(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = table_[hashes >> np.uint64(44)]
        hashes, owners = _distinct(hashes[near], owners[near])
        at = np.minimum(np.searchsorted(features, hashes), max(len(features) - 1, 0))
        hit = features[at] == hashes if len(features) else np.zeros(len(hashes), bool)
        return at[hit], owners[hit]
    return find


def _telling_features(labelled: DataFrame) -> np.ndarray:
    """The features that are more frequent in texts above grade 0 than chance allows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            bad = batch.column("label").to_numpy(zero_copy_only=False) > 0
            for a, b in parts(offsets):
                hashes, owners = _distinct(*_features(words(raw, offsets[a:b + 1], ALPHANUMERIC)))
                found, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
                worse = np.bincount(at, weights=bad[a:b][owners], minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n), pa.array(worse.astype(np.int64))],
                    names=["feature", "n", "bad"])

    total = labelled.agg(F.count("*"), F.sum((F.col("label") > 0).cast("long"))).first()
    if not total[1] or total[0] == total[1]:
        return np.empty(0, np.uint64)
    rate = total[1] / total[0]
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), F.col("n") * rate) + part(F.col("n") - F.col("bad"), F.col("n") * (1 - rate)))
    rows = (labelled.mapInArrow(count, "feature bigint, n bigint, bad bigint")
            .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
            .where(F.col("bad") > F.col("n") * rate).withColumn("evidence", evidence)
            .where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.col("evidence").desc(), "feature").limit(MOST_FEATURES).select("feature").toPandas())
    return np.sort(rows["feature"].to_numpy(np.int64).view(np.uint64))


def fit_severity(labelled: DataFrame, grades: int | None = None) -> SeverityModel:
    """Fit the model to texts with an integer ``label`` from 0 (harmless) upwards.

    Where labels only tell harmless from abusive, ``grades`` splits the abusive
    texts into so many grades of equal size by how many telling features they
    have.  ``labelled`` must be a bounded sample; its few telling features are
    fitted on the driver.  Without texts of both kinds nothing is abusive.
    """
    features = _telling_features(labelled)
    find = _known(features)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                at, owners = find(*_features(words(raw, offsets[a:b + 1], ALPHANUMERIC)))
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(a, b - a).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(at[order].astype(np.int64)))],
                    names=["label", "found"])

    rows = labelled.mapInArrow(hits, "label bigint, found array<bigint>").toPandas()
    grade = rows["label"].to_numpy(np.int64)
    each = rows["found"].map(len).to_numpy(np.int64)
    if not len(features) or not len(rows):
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([30.0]), 1.0)
    if grades and grade.max() == 1:
        cuts = np.quantile(each[grade > 0], np.arange(1, grades) / grades)
        grade = np.where(grade > 0, 1 + (each[:, None] > cuts[None, :]).sum(axis=1), 0)
    column = np.concatenate([np.asarray(x, np.int64) for x in rows["found"]]) if each.sum() else np.empty(0, np.int64)
    row = np.repeat(np.arange(len(rows)), each)
    worse = (grade[:, None] > np.arange(grade.max())[None, :]).astype(float)
    weights, thresholds = np.zeros(len(features)), np.linspace(1, 3, worse.shape[1])
    speed, speed_t = np.full(len(features), 1e-8), np.full(worse.shape[1], 1e-8)
    for _ in range(800):
        score = np.bincount(row, weights=weights[column], minlength=len(rows))
        error = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50))) - worse
        slope = np.bincount(column, weights=error.sum(axis=1)[row], minlength=len(features)) / len(rows) + 1e-5 * weights
        slope_t = -error.mean(axis=0)
        speed, speed_t = speed + slope ** 2, speed_t + slope_t ** 2
        weights = weights - slope / np.sqrt(speed)
        thresholds = thresholds - 0.3 * slope_t / np.sqrt(speed_t)
    score = np.bincount(row, weights=weights[column], minlength=len(rows))
    order = np.argsort(score)
    # Mistakes if the texts up to each place in this order pass as harmless.
    wrong = np.cumsum(np.where(grade[order] > 0, 1, -1))
    last = np.append(np.diff(score[order]) > 1e-9, True)
    at = np.flatnonzero(last)[np.argmin(wrong[last])]
    above = score[order][min(at + 1, len(rows) - 1)]
    return SeverityModel(features, weights, np.sort(thresholds), float(score[order][at] + above) / 2)


def _scorer(model: SeverityModel):
    """Scores of the whole texts in a column, as a function for tasks."""
    find = _known(model.features)

    def scores(texts: pa.Array) -> np.ndarray:
        raw, offsets = buffers(texts)
        out = [np.empty(0)]
        for a, b in parts(offsets):
            at, owners = find(*_features(words(raw, offsets[a:b + 1], ALPHANUMERIC)))
            out.append(np.bincount(owners, weights=model.weights[at], minlength=b - a))
        return np.concatenate(out)
    return scores


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``doc_key``, ``severity`` and ``toxic`` of every whole text.

    ``severity`` is the expected grade; ``toxic`` says that the text scores
    above the cut with the fewest mistakes among the labelled texts.  Null and empty texts have no features and score as
    such.  ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    scores = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_key"),
                 pa.array(model.severity(score)), pa.array(score > model.cut)],
                names=["doc_id", "doc_key", "severity", "toxic"])
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key")).mapInArrow(
        run, f"doc_id {kind}, doc_key bigint, severity double, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` without those that :func:`score_severity` calls toxic.

    All columns stay as they are.  Each row is judged where it is read, so
    nothing is shuffled.  Null and empty texts stay.
    """
    scores = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text")) <= model.cut))
    return documents.mapInArrow(run, documents.schema)


def fitted_on(documents: DataFrame, labels: DataFrame, grades: int = 3) -> SeverityModel:
    """The model for ``documents``, of which ``labels`` marks some as ``toxic``."""
    return fit_severity(saved(labelled_sample(documents, labels, "toxic", TRAINING_ROWS), "labelled-texts"), grades)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of abusive language in every document."""
    documents = table(spark, root, "documents")
    return score_severity(documents, fitted_on(documents, table(spark, root, "labels"))).drop("doc_key")
