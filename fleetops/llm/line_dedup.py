"""Remove lines that repeat an earlier line, up to one changed word.

Equal lines meet on their hash.  Lines one word apart meet in their deletion
neighbourhoods: a line with one word left out equals another such line, or
the whole of a shorter line.  Each shared variant is compared with the
earliest line that has it, so a variant with a million lines costs a million
comparisons and not their square.

Two lines one word apart always agree in their first or their second half.
Only lines that share such a half with another line get a neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import saved, table
from fleetops.llm.text import _INVERSE, Words, _power_size, _powers, buffers, mix, parts, words

#: Shorter lines are left alone; from NEAR_WORDS on one word may differ.
LEAST_WORDS, NEAR_WORDS = 5, 10


class _Lines:
    """The lines of some texts and the hashes of any run of their words."""

    def __init__(self, raw: np.ndarray, found: Words):
        breaks = np.flatnonzero(raw == 0x0A)
        n = len(found.hashes)
        text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        line = np.searchsorted(breaks, found.start)
        new = np.ones(n, dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        self.first = np.flatnonzero(new)
        self.end = np.append(self.first[1:], n)
        self.text = text[self.first]
        before = np.searchsorted(breaks, found.text_start[:-1])
        self.number = line[self.first] - before[self.text]
        self.up, self.down = _powers(_power_size(n + 1))
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(found.hashes * self.up[:n], dtype=np.uint64, out=self.total[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def without(self, at: np.ndarray, start: int, end: int) -> np.ndarray:
        """Hashes of one line with the words ``at`` left out, one at a time."""
        rest = (self.total[at] - self.total[start]) + (self.total[end] - self.total[at + 1]) * _INVERSE
        return mix(rest * self.down[start])

    def halves(self) -> np.ndarray:
        """Four hashes a line: for the shorter length of a pair, each half."""
        out = []
        for length in (self.end - self.first, self.end - self.first - 1):
            half = length // 2
            out.append(mix(self.run(self.first, self.first + half) + (length * 2).astype(np.uint64)))
            out.append(mix(self.run(self.end - (length - half), self.end) + (length * 2 + 1).astype(np.uint64)))
        return np.stack(out, axis=1)


def _occurrences(documents: DataFrame) -> DataFrame:
    """Every line of enough words: where it is, its hash, length and halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            ids = batch.select(["doc_id", "doc_key"])
            for a, b in parts(offsets):
                lines = _Lines(raw[offsets[a]:offsets[b]], words(raw, offsets[a:b + 1]))
                length = lines.end - lines.first
                keep = np.flatnonzero(length >= LEAST_WORDS)
                near = (length >= NEAR_WORDS)[keep]
                halves = lines.halves()[keep][near] if len(keep) else np.empty((0, 4), np.uint64)
                ends = np.concatenate([[0], np.cumsum(near * 4)]).astype(np.int32)
                # Only the ids are repeated for each line, never the whole text.
                rows = ids.slice(a, b - a).take(pa.array(lines.text[keep]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("doc_key"), pa.array(lines.number[keep].astype(np.int32)),
                     pa.array(lines.run(lines.first, lines.end)[keep].view(np.int64)),
                     pa.array(length[keep].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(halves.ravel().view(np.int64)))],
                    names=["doc_id", "doc_key", "line", "hash", "n_words", "halves"])
    kind = dict(documents.dtypes)["doc_id"]
    return documents.mapInArrow(run, f"doc_id {kind}, doc_key bigint, line int, hash bigint, "
                                     "n_words int, halves array<bigint>")


def _neighbourhoods(documents: DataFrame) -> DataFrame:
    """The wanted ``lines`` of each text: their rank, words and variants."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                wanted = [{x["line"]: x["rank"] for x in row} for row in batch.column("lines").slice(a, b - a).to_pylist()]
                found = words(raw, offsets[a:b + 1])
                lines = _Lines(raw[offsets[a]:offsets[b]], found)
                short = found.hashes.astype(np.uint32).view(np.int32)
                out = {"rank": [], "words": [], "variants": []}
                for text, number, start, end in zip(*(x.tolist() for x in (
                        lines.text, lines.number, lines.first, lines.end))):
                    if (rank := wanted[text].get(number)) is not None:
                        out["rank"].append(rank)
                        out["words"].append(short[start:end])
                        out["variants"].append(lines.without(np.arange(start, end), start, end).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["rank"], pa.int64()), pa.array(out["words"], pa.list_(pa.int32())),
                     pa.array(out["variants"], pa.list_(pa.int64()))], names=list(out))
    return documents.mapInArrow(run, "rank bigint, words array<int>, variants array<bigint>")


def _one_word_apart(pairs: DataFrame) -> DataFrame:
    """Of pairs of lines, those whose words really differ by one edit at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("words").to_pylist(), batch.column("other").to_pylist()):
                short = min(len(x), len(y))
                head = next((i for i in range(short) if x[i] != y[i]), short)
                tail = next((i for i in range(short - head) if x[-1 - i] != y[-1 - i]), short - head)
                keep.append(max(len(x), len(y)) - head - tail <= 1)
            yield pa.RecordBatch.from_arrays([batch.column("rank").filter(pa.array(keep, pa.bool_()))], names=["rank"])
    return pairs.select("rank", "words", "other").mapInArrow(run, "rank bigint")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Which lines of which documents repeat an earlier line.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Lines end at line feeds; their words are split at white space and compared
    without the case of A-Z.  Earlier means a smaller ``doc_id`` and, within a
    document, a smaller line number; rows without an id come last.  Lines of
    fewer than 5 words are never removed.  From 10 words on, a line also
    repeats an earlier one if one word is added, missing or different; that one
    may go as a repeat itself.

    Returns one row per document that has such lines: ``doc_key`` (the hash
    ``xxhash64(doc_id, text)``) and ``lines``, their numbers from 0.  Rows with
    the same id and text count as one document.  Null and empty texts have no
    lines to remove.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    found = saved(_occurrences(keyed), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", "line")
    classes = saved(found.groupBy("hash", "n_words").agg(F.min(place).alias("place"), F.first("halves").alias("halves")),
                    "distinct-lines")
    halves = classes.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("half")
    near = halves.join(shared, "half").select("hash").distinct()
    # From here on a line is known by its rank: an earlier line has a smaller one.
    ranked = saved(classes.select("hash", "place").join(near, "hash").orderBy("place")
                   .withColumn("rank", F.monotonically_increasing_id()), "ranked-lines")
    wanted = ranked.groupBy(F.col("place.doc_key").alias("doc_key")).agg(
        F.collect_list(F.struct("place.line", "rank")).alias("lines"))
    # The list of wanted lines grows with the corpus, so the join never counts on its being small.
    lines = saved(_neighbourhoods(keyed.join(wanted.hint("merge"), "doc_key").select("text", "lines")), "neighbourhoods")

    # One word differs: the same place left out of lines of the same length.
    # All such lines are one word apart, so each is held against the earliest.
    left_out = (lines.select("rank", F.size("words").alias("n"), F.posexplode("variants").alias("at", "variant"))
                .select("rank", F.xxhash64("n", "at", "variant").alias("key")))
    earliest = left_out.groupBy("key").agg(F.min("rank").alias("by"), F.max("rank").alias("last")).where("by < last")
    changed = left_out.join(earliest.select("key", "by"), "key").where("by < rank").select("rank", "by")
    # One word more: the rest of the longer line is the whole of the other.
    longer = lines.select("rank", F.explode(F.array_distinct("variants")).alias("hash"))
    added = longer.join(ranked.select("hash", F.col("rank").alias("by")), "hash").select(
        F.greatest("rank", "by").alias("rank"), F.least("rank", "by").alias("by"))
    texts = lines.select("rank", "words")
    gone = (_one_word_apart(changed.union(added).distinct().join(texts, "rank").join(
        texts.select(F.col("rank").alias("by"), F.col("words").alias("other")), "by")).distinct()
        .join(ranked.select("rank", "hash"), "rank").select("hash"))

    judged = saved(classes.select("hash", "n_words", "place")
                   .join(gone.withColumn("near", F.lit(True)), "hash", "left"), "judged-lines")
    again = (F.col("place.doc_key") != F.col("doc_key")) | (F.col("place.line") != F.col("line"))
    return (found.select("doc_key", "hash", "n_words", "line").join(judged, ["hash", "n_words"])
            .where(F.coalesce("near", F.lit(False)) | again)
            .groupBy("doc_key").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that :func:`repeated_lines` names.

    All columns stay.  A document of which only white space is left goes; texts
    without a line to remove stay as they are, null and empty ones too.
    """
    gone = repeated_lines(documents).select(F.col("doc_key").alias("__key"), F.col("lines").alias("__lines"))
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (x, i) -> not array_contains(__lines, i)), '\\n')")
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(kept)
    return (documents.join(gone, F.xxhash64("doc_id", "text") == F.col("__key"), "left").withColumn("text", text)
            .where(F.col("__lines").isNull() | F.col("text").rlike(r"\S")).select(*[F.col(f"`{c}`") for c in documents.columns]))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the numbers of its lines that repeat an earlier line."""
    documents = table(spark, root, "documents")
    found = repeated_lines(documents).withColumnRenamed("lines", "repeated")
    return (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
                             F.when(F.col("text") == "", 0).otherwise(
                                 F.coalesce(F.size(F.split("text", "\n")), F.lit(0))).alias("n_lines"))
            .join(found, "doc_key", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))
