"""Find passages of benchmark items inside documents by winnowing.

Of every few neighbouring ``gram``-word sequences of a text, the one with the
smallest hash is a fingerprint.  Two texts with a common run of ``span`` words
always share a fingerprint inside it, at the same place of the run.  The
fingerprints of documents and items are joined, and each hit is extended word
by word to both sides; it counts if ``span`` words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetops.llm.common import saved, table
from fleetops.llm.text import ALPHANUMERIC, Words, buffers, parts, words

#: Bits of the filter that holds the items' fingerprints (1 MB for any number
#: of items).  It only spares documents' fingerprints the join; it decides nothing.
FILTER_BITS = 23

_MARKS = ("n_words bigint, marks array<struct<print: bigint, start: int, length: int, "
          "before: array<bigint>, after: array<bigint>>>")


def _winnowed(found: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of each fingerprint: the last smallest of its window."""
    hashes, first = found.ngrams(gram)
    width = span - gram + 1
    windows = np.maximum(np.diff(first) - (width - 1), 0)
    at = np.arange(windows.sum()) + np.repeat(first[:-1] - (np.cumsum(windows) - windows), windows)
    chosen = at.copy()
    for j in range(1, width):
        chosen = np.where(hashes[at + j] <= hashes[chosen], at + j, chosen)
    chosen = np.unique(chosen)
    text = np.searchsorted(first, chosen, side="right") - 1
    return text, chosen - first[text] + found.first[text], hashes[chosen]


def _whole(found: Words, length: int, items: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for items of only ``length`` words, or all places they may have in a document."""
    hashes, first = found.ngrams(length)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(len(hashes)) - first[text] + found.first[text]
    keep = np.diff(found.first)[text] == length if items else slice(None)
    return text[keep], start[keep], hashes[keep]


def _around(found: Words, text: np.ndarray, start: np.ndarray, reach: int, step: int) -> pa.ListArray:
    """Up to ``reach`` words of the text from each ``start``, going by ``step``."""
    room = start - found.first[text] + 1 if step < 0 else found.first[text + 1] - start
    counts = np.clip(room, 0, reach)
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(
        found.hashes[np.repeat(start, counts) + step * place].view(np.int64)))


def _fingerprints(texts: DataFrame, keys: list[str], span: int, gram: int, short: list[int],
                  known: np.ndarray | None = None) -> DataFrame:
    """Per text: its number of words and its fingerprints with the words around them.

    With ``known`` the texts are documents, and only fingerprints in that filter stay.
    """
    kept = texts.select(*keys, "text")
    schema = StructType(kept.select(*keys).schema.fields + StructType.fromDDL(_MARKS).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                found = words(raw, offsets[a:b + 1], ALPHANUMERIC)
                sides = []
                for length, reach, (text, start, mark) in [
                        (gram, span - gram, _winnowed(found, span, gram)),
                        *((n, 0, _whole(found, n, known is None)) for n in short)]:
                    if known is not None:
                        keep = known[mark >> np.uint64(64 - FILTER_BITS)]
                        text, start, mark = text[keep], start[keep], mark[keep]
                    sides.append((text, pa.StructArray.from_arrays(
                        [pa.array(mark.view(np.int64)), pa.array((start - found.first[text]).astype(np.int32)),
                         pa.array(np.full(len(text), length, np.int32)), _around(found, text, start - 1, reach, -1),
                         _around(found, text, start + length, reach, 1)],
                        names=["print", "start", "length", "before", "after"])))
                text = np.concatenate([x for x, _ in sides])
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(b - a + 1)).astype(np.int32)
                marks = pa.concat_arrays([x for _, x in sides]).take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(a, b - a) for k in keys), pa.array(np.diff(found.first).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), marks)], names=[*keys, "n_words", "marks"])

    return kept.mapInArrow(run, schema)


def _filter(marks: DataFrame) -> np.ndarray:
    """Which leading bits the items' fingerprints have: a table of fixed size."""
    slot = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    rows = (marks.select((slot / 32).cast("int").alias("cell"),
                         F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) % 32 as int))").alias("bit"))
            .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas())
    cells = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    cells[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(cells.view(np.uint8), bitorder="little").astype(bool)


def _agreeing(ours: str, theirs: str) -> Column:
    """How many words agree before the first that differs or is missing."""
    same = F.zip_with(ours, theirs, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def benchmark_overlap(documents: DataFrame, items: DataFrame, span: int = 10, gram: int = 8) -> DataFrame:
    """Per document: how many of its words lie in passages of which items.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of digits, letters and
    characters beyond ASCII, compared without the case of A-Z.  A passage is
    any ``span`` consecutive words of an item, or a whole item that has fewer.

    Returns one row per row of ``documents``: ``doc_id``, ``doc_key`` (the hash
    ``xxhash64(doc_id, text)``), ``n_words``, ``n_hit`` (words inside passages)
    and ``items`` (ids of the items, sorted as strings).  Null and empty texts
    have no words and no hits, and without items nothing has; an item without
    an id still marks words.  Rows that share an id are judged each by its own
    text, and texts of any length are read whole.

    A longer ``gram`` gives more fingerprints, of which fewer meet by chance.
    """
    lengths = _fingerprints(items, ["item_id"], span, gram, [])
    short = sorted(r[0] for r in lengths.where(f"n_words between 1 and {span - 1}")
                   .select("n_words").distinct().collect())
    # Items that share a passage share its row, and documents meet that row once.
    passages = saved(_fingerprints(items, ["item_id"], span, gram, short)
                     .select("item_id", "n_words", F.explode("marks").alias("m"))
                     .groupBy("m.print", "m.before", "m.after", F.least("n_words", F.lit(span)).alias("least"))
                     .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
                     .withColumn("owners", F.xxhash64("items")), "passages")
    owners = passages.groupBy("owners").agg(F.first("items").alias("items"))
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    marked = saved(_fingerprints(keyed, ["doc_id", "doc_key"], span, gram, short, _filter(passages)), "document-marks")

    met = (marked.where(F.size("marks") > 0).select("doc_key", F.explode("marks").alias("m"))
           .select("doc_key", "m.print", "m.start", "m.length", F.col("m.before").alias("left"), F.col("m.after").alias("right"))
           .join(passages.drop("items"), "print")
           .select("doc_key", "owners", "least", (F.col("start") - _agreeing("left", "before")).alias("start"),
                   (F.col("start") + F.col("length") + _agreeing("right", "after")).alias("end"))
           .where("end - start >= least"))
    hits = saved(met.groupBy("doc_key").agg(F.collect_set(F.struct("start", "end")).alias("found"),
                                            F.collect_set("owners").alias("owners")), "hits")
    inside = F.size(F.array_distinct(F.flatten(F.transform("found", lambda r: F.sequence(r["start"], r["end"] - 1)))))
    named = (hits.select("doc_key", F.explode("owners").alias("owners")).join(owners, "owners")
             .groupBy("doc_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.select("doc_id", "doc_key", "n_words")
            .join(hits.select("doc_key", inside.cast("long").alias("n_hit")).join(named, "doc_key"), "doc_key", "left")
            .select("doc_id", "doc_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items whose passages it repeats."""
    found = benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
