"""Quality rules that read a document line by line.

A linear-chain conditional random field marks each line as content or
boilerplate.  A line's signs (how much of it is letters, figures, marks or
repeated words) speak for one label; the labels of neighbouring lines speak for
each other.  Viterbi decoding finds the most likely labels of all lines
together, and a document stays if enough of its words are content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetops.llm.common import labelled_sample, saved, table
from fleetops.llm.text import LINES, SPACED, buffers, parts, words

#: Labelled documents that the model is fitted on.
TRAINING_ROWS = 4_000

#: Lines of a training sequence; a longer document gives several.
SEQUENCE = 32

#: Ranges that each sign of a line is cut into.
RANGES = 10

#: Share of a document's words that must be content.
LEAST_CONTENT = 0.5

#: Fewer words, or a larger percentage of words in repeated passages, fail a document.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Words of a passage that counts as repeated.
PASSAGE = 5

_SYMBOLS = b"#*$%&|<>"
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|", b"#$%&*+@^~", b"<>{}[]=/\\_")
_SIGNS = len(_KINDS) + 5


def _running(of_kind: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(of_kind, dtype=np.int64)])


def _among(signs: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(signs)] = True
    return out


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of the same owner, and which equal any other."""
    order = np.lexsort((hashes, owner))  # stable: equal items keep their order
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, shared = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


@dataclass
class _Read:
    """Counts of some texts, and the lines with a word that they have."""

    counts: dict[str, np.ndarray]
    first: np.ndarray  # text i has lines first[i]:first[i + 1]
    words: np.ndarray  # of each line
    signs: np.ndarray  # line by sign


def _read(raw: np.ndarray, offsets: np.ndarray) -> _Read:
    n = len(offsets) - 1
    found, lines = words(raw, offsets, SPACED, cased=True), words(raw, offsets, LINES, cased=True)
    raw = raw[offsets[0]:offsets[-1]]
    n_words = np.diff(found.first)
    text = np.repeat(np.arange(n), n_words)

    passages, first = found.ngrams(PASSAGE)
    counts = np.diff(first)
    _, shared = _repeats(passages, np.repeat(np.arange(n), counts))
    at = (np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], counts))[shared]
    change = np.zeros(len(text) + PASSAGE + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + PASSAGE, -1)
    repeated = np.cumsum(change)[:len(text)] > 0

    starts = _running(np.bincount(found.start, minlength=len(raw)))
    of_line = starts[lines.end] - starts[lines.start]
    filled = of_line > 0
    owner = np.repeat(np.arange(n), np.diff(lines.first))[filled]
    start, end, of_line = lines.start[filled], lines.end[filled], of_line[filled]
    again, _ = _repeats(lines.hashes[filled], owner)

    total = lambda of_kind, a, b: (x := _running(of_kind))[b] - x[a]
    letters = SPACED[raw] & ((raw & 0xC0) != 0x80)  # one byte of each character
    size, count = np.maximum(end - start, 1), np.maximum(of_line, 1)
    word = starts[start]
    in_passages = _running(repeated)
    last = raw[np.maximum(end - 1, 0)] if len(raw) else np.empty(0, np.uint8)
    signs = [total(_among(kind)[raw], start, end) / size for kind in _KINDS]
    signs += [np.log1p(of_line), total(letters, start, end) / count, again.astype(float),
              (in_passages[word + of_line] - in_passages[word]) / count, _among(b".!?:\"')")[last].astype(float)]
    return _Read(
        {"n_words": n_words, "word_chars": total(letters, found.text_start[:-1], found.text_start[1:]),
         "n_symbols": total(_among(_SYMBOLS)[raw], found.text_start[:-1], found.text_start[1:]),
         "n_dup_lines": np.bincount(owner[again], minlength=n),
         "n_repeat_words": np.bincount(text[repeated], minlength=n)},
        np.searchsorted(owner, np.arange(n + 1)), of_line, np.stack(signs, axis=1))


@dataclass
class LineModel:
    """Scores in favour of content; ``pairs[a, b]`` is for label ``a`` before ``b``."""

    edges: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    def cells(self, signs: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.edges[j], signs[:, j], side="right") + j * (RANGES + 1)
                         for j in range(_SIGNS)], axis=1)

    def labels(self, scores: list[float]) -> list[bool]:
        """The most likely labels (true: content) of one document's lines together."""
        (bb, bc), (cb, cc) = self.pairs.tolist()
        content = boilerplate = 0.0
        came = []
        for i, score in enumerate(scores):
            if i:
                # Whether the line before is content, if this one is boilerplate and if it is content.
                came.append((content + cb > boilerplate + bb, content + cc >= boilerplate + bc))
                content, boilerplate = max(content + cc, boilerplate + bc), max(content + cb, boilerplate + bb)
            content += score
        label = content >= boilerplate
        out = [label]
        for step in reversed(came):
            label = step[label]
            out.append(label)
        return out[::-1]


def _marginals(scores: np.ndarray, there: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content per line, and the expected number of each pair of labels.

    ``scores`` has a row per sequence; ``there`` is false beyond its end.
    """
    n, length = scores.shape
    own = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -30, 30)], axis=2))
    step = np.exp(pairs)
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    for t in range(length):
        x = own[:, t] * (ahead[t - 1] @ step if t else 1.0)
        ahead[t] = np.where(there[:, t, None], x / x.sum(axis=1, keepdims=True), ahead[t - 1] if t else 0.5)
    expected = np.zeros((2, 2))
    for t in range(length - 1, 0, -1):
        after = own[:, t] * back[t]
        both = ahead[t - 1][:, :, None] * step[None] * after[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True))[there[:, t]].sum(axis=0)
        x = after @ step.T
        back[t - 1] = np.where(there[:, t, None], x / x.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    return (both[:, :, 1] / both.sum(axis=2)).T, expected


def fit_lines(labelled: DataFrame) -> LineModel:
    """Fit the random field to documents with ``text`` and ``label`` (1 good, 0 bad).

    The lines of good documents count as content, those of bad ones as
    boilerplate.  ``labelled`` must be a bounded sample.  Without documents of
    both kinds every line is content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            label = batch.column("label").cast(pa.int32())
            for a, b in parts(offsets):
                read = _read(raw, offsets[a:b + 1])
                yield pa.RecordBatch.from_arrays(
                    [label.slice(a, b - a), pa.ListArray.from_arrays(
                        pa.array((read.first * _SIGNS).astype(np.int32)), pa.array(read.signs.ravel()))],
                    names=["label", "signs"])
    rows = labelled.mapInArrow(run, "label int, signs array<double>").toPandas()
    pieces = []
    for label, signs in zip(rows["label"], rows["signs"]):
        lines = np.asarray(signs, float).reshape(-1, _SIGNS)
        pieces += [(label, lines[i:i + SEQUENCE]) for i in range(0, len(lines), SEQUENCE)]
    good = np.array([label > 0 for label, _ in pieces], dtype=bool)
    model = LineModel(np.zeros((_SIGNS, RANGES)), np.zeros(_SIGNS * (RANGES + 1)), np.zeros((2, 2)))
    if good.all() or not good.any():
        return model
    size = np.array([len(x) for _, x in pieces])
    signs, line_good = np.concatenate([x for _, x in pieces]), np.repeat(good, size)
    share = np.linspace(0.02, 0.98, RANGES // 2)
    model.edges = np.sort(np.concatenate([np.quantile(signs[line_good], share, axis=0),
                                          np.quantile(signs[~line_good], share, axis=0)]), axis=0).T
    cells = model.cells(signs)
    there = np.arange(SEQUENCE)[None, :] < size[:, None]
    seen = np.diag([(size[~good] - 1).sum(), (size[good] - 1).sum()]).astype(float)
    speed, pair_speed = np.full(len(model.weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(200):
        scores = np.zeros(there.shape)
        scores[there] = model.weights[cells].sum(axis=1)
        chance, expected = _marginals(scores, there, model.pairs)
        error = chance[there] - line_good
        slope = (np.bincount(cells.ravel(), np.repeat(error, _SIGNS), len(model.weights)) / len(signs)
                 + 1e-3 * model.weights)
        pair_slope = (expected - seen) / len(signs) + 1e-2 * model.pairs
        speed, pair_speed = speed + slope ** 2, pair_speed + pair_slope ** 2
        model.weights = model.weights - 0.2 * slope / np.sqrt(speed)
        model.pairs = model.pairs - 0.1 * pair_slope / np.sqrt(pair_speed)
    return model


def judge_lines(documents: DataFrame, model: LineModel) -> DataFrame:
    """Counts and verdict for every row of ``documents`` (``doc_id``, ``text``).

    Words are runs without white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the signs ``# * $ % & | < >``, ``n_dup_lines`` lines with a
    word that equal an earlier line, and ``n_repeat_words`` the words in
    passages of five words that the text has twice or more.  ``base_failed``
    says that a text is too short or repeats itself too much.  Others are
    ``kept`` if at least half of their words stand in lines labelled as content
    (``content_share``).

    Null texts count as empty; those fail.  Long texts are read whole.  Each row
    is judged by itself, so repeated rows get the same result twice; other
    columns are ignored, and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                read = _read(raw, offsets[a:b + 1])
                scores = model.weights[model.cells(read.signs)].sum(axis=1).tolist()
                content = np.zeros(len(scores), bool)
                for i, j in zip(read.first[:-1].tolist(), read.first[1:].tolist()):
                    if i < j:
                        content[i:j] = model.labels(scores[i:j])
                total = _running(read.words * content)
                n, repeated = read.counts["n_words"], read.counts["n_repeat_words"]
                share = (total[read.first[1:]] - total[read.first[:-1]]) / np.maximum(n, 1)
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), *[pa.array(x.astype(np.int64)) for x in read.counts.values()],
                     pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT)), pa.array(share)],
                    names=["doc_id", *read.counts, "base_failed", "kept", "content_share"])
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the line rules keep, learned from the rated ones."""
    documents = table(spark, root, "documents")
    rated = labelled_sample(documents, table(spark, root, "labels"), "quality", TRAINING_ROWS)
    return judge_lines(documents, fit_lines(saved(rated, "rated-lines")))
