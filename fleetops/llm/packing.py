"""Pack tokenized documents into training sequences of fixed length.

Pieces are dealt to groups that each fit one task.  Within a group every piece,
longest first, goes to the sequence with the least room that still holds it.
A local search then takes the emptiest sequences apart: their pieces move to
others, or are exchanged there for one or two shorter ones.  Every step makes
full sequences fuller, so the squared fill grows until a sequence is empty.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import saved, table

#: Pieces packed together; each group leaves about one sequence partly empty.
GROUP = 16_384

#: Words whose ids a task keeps at hand, and texts that it encodes at once.
KNOWN_WORDS, TEXTS_AT_ONCE = 500_000, 256

#: Byte-pair ranks of the tokenizer, looked up in the folder TOKENIZER_DIR, and
#: the pattern by which it splits texts before pairs are joined.
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The marker that is one token wherever a text has it, and its id.
MARKER, MARKER_ID = "<|endoftext|>", 50256


@lru_cache(maxsize=1)
def _encoder(path: str):
    """A function from a text to its packed 32-bit ids and a closing id 0.

    The vocabulary never joins what stands before a blank with what follows, so
    a text is encoded blank by blank and known words are looked up.  Texts with
    two white-space characters in a row, which it may join, go in whole.  What
    stands between markers is encoded as a text of its own.  The function is
    kept, with the words it knows, for the next tasks of a process.
    """
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    double, known = re.compile(r"\s\s"), {}

    def pack_ids(text: str) -> bytes:
        ids = whole(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_part(text: str) -> bytes:
        if double.search(text):
            return pack_ids(text)
        if len(known) > KNOWN_WORDS:
            known.clear()
        first, *rest = text.split(" ")
        for word in set(rest).difference(known):
            known[word] = pack_ids(" " + word)
        return pack_ids(first) + b"".join(map(known.__getitem__, rest))

    def encode(text: str) -> bytes:
        return struct.pack("<I", MARKER_ID).join(map(encode_part, text.split(MARKER))) + b"\0\0\0\0"
    return encode


def token_pieces(documents: DataFrame, length: int, vocabulary: str) -> DataFrame:
    """Cut every document's ids into pieces of at most ``length``.

    Only longer documents are cut; then all pieces but the first are full.
    ``row`` numbers the pieces of the whole table, in no particular order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = _encoder(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            for a in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(a, TEXTS_AT_ONCE)
                out = {"at": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text or "")
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                    for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                        for to, x in zip(out.values(), (i, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end]))):
                            to.append(x)
                n = len(out["at"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(out["at"], pa.int64())), pa.array(out["piece"], pa.int32()),
                     *(pa.array(out[x], pa.int64()) for x in ("start", "length", "ids_crc32")),
                     pa.array(np.arange(row, row + n))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "row"])
                row += n
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, row bigint")


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """Give every piece, longest first, the fullest bin that still holds it."""
    order = np.argsort(-sizes, kind="stable")
    bins, free, mask, count = np.empty(len(sizes), np.int64), [[] for _ in range(room + 1)], 0, 0
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fits = mask >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = free[left].pop()
            if not free[left]:
                mask ^= 1 << left
        else:
            left, at, count = room, count, count + 1
        bins[i] = at
        if left > size:
            free[left - size].append(at)
            mask |= 1 << (left - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, room: int, patience: int = 2_000) -> np.ndarray:
    """Exchange pieces between bins so that some become empty.

    The emptiest bin gives a piece to another bin, against nothing, one or two
    shorter pieces from there.  ``patience`` bounds the exchanges of a group.
    """
    bins, fill = bins.copy(), np.bincount(bins, weights=sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // room)
    while patience > 0 and (fill > 0).sum() > least:
        source = int(np.argmin(np.where(fill > 0, fill, room + 1)))
        mine, others = np.flatnonzero(bins == source), np.flatnonzero((bins != source) & (fill[bins] < room))
        others = others[np.argsort(bins[others], kind="stable")]
        back, taken = [np.zeros(len(fill), np.int64), sizes[others]], [None, (others,)]
        target = [np.arange(len(fill)), bins[others]]
        for apart in range(1, 5):  # pairs of pieces in one bin
            x, y = others[:-apart], others[apart:]
            same = bins[x] == bins[y]
            back.append((sizes[x] + sizes[y])[same])
            taken.append((x[same], y[same]))
            target.append(bins[x][same])
        best = (0, None)
        for piece in mine.tolist():
            for give, what, to in zip(back, taken, target):
                gain = sizes[piece] - give
                gain = np.where((gain > 0) & (gain <= room - fill[to]) & (to != source) & (fill[to] > 0), gain, 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(np.argmax(gain))
                    best = (int(gain[at]), (piece, int(to[at]), [int(w[at]) for w in what or ()]))
        if best[1] is None:
            break
        piece, to, returned = best[1]
        bins[piece], bins[returned] = to, source
        fill[to], fill[source] = fill[to] + best[0], fill[source] - best[0]
        patience -= 1
    return bins


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``row`` and ``length``."""
    whole, rest = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    groups = max(1, -(-rest.count() // GROUP))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        sizes = rows["length"].to_numpy()
        bins = empty_bins(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        number = (rows["group"].to_numpy().astype(np.int64) << 20) + bins
        return rows.drop(["group"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset))

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    packed = (rest.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
              .groupBy("group").applyInArrow(place, f"{fields}, sequence_id bigint, offset bigint"))
    # A full piece is a sequence of its own; those have negative numbers.
    return packed.union(whole.withColumns({"sequence_id": -F.col("row") - 1, "offset": F.lit(0).cast("long")}))


def packed_sequences(documents: DataFrame, length: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens stand in sequences of at most ``length``.

    ``vocabulary`` is a file of byte-pair ranks that every executor can read; the
    default is in the folder that TOKENIZER_DIR names.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Null and empty
    texts are the closing id alone.  Repeated rows are packed each.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = saved(token_pieces(documents, length, vocabulary), "token-pieces")
    return pack(pieces, length).drop("row")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as the packing finds."""
    return packed_sequences(table(spark, root, "documents"))
