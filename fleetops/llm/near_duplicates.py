"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents that agree enough must share some of their rarest shingles, so
only those *prefixes* are compared.  A longer prefix costs more postings but
lets the join demand more common shingles before a pair is verified; each
document gets the length with the least estimated cost.

Only shingles that occur in two different texts can ever match.  They are found by
one exact count over all documents, and a document whose prefix has none of
them leaves at once.  Groups of many near copies are not compared pair by
pair: every posting list first links its members to its most central document
(the hub), and afterwards only members of different groups are paired, where
their overlaps with the hub still allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import partitions, saved, table, without
from fleetops.llm.graph import components
from fleetops.llm.text import buffers, mix, parts, words

#: Shingles that a task counts and sends on together, and the most documents
#: among them, since those are numbered in 16 bits.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 1 << 20, 1 << 16

#: The most common shingles that a prefix may demand, and what verifying a
#: candidate costs, in postings read.
LONGEST_DEMAND, VERIFY_COST = 4, 8.0


def _shingles(found, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order of text and hash, and their owners.

    A text of fewer than ``k`` words, but not none, is one shingle as a whole.
    """
    counts = np.diff(found.first)
    hashes, owners = [], []
    for length in range(1, k + 1):
        grams, first = found.ngrams(length)
        owner = np.repeat(np.arange(len(counts)), np.diff(first))
        if length < k:
            grams, owner = grams[counts[owner] == length], owner[counts[owner] == length]
        hashes.append(grams)
        owners.append(owner)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _identity(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers for each set of shingles, whatever their order."""
    def summed(x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x) + 1, dtype=np.uint64)
        np.cumsum(x, dtype=np.uint64, out=total[1:])
        return total[first[1:]] - total[first[:-1]]
    return mix(summed(mix(hashes))), mix(summed(mix(hashes ^ np.uint64(0x5555555555555555))))


def _sets(documents: DataFrame, k: int) -> DataFrame:
    """Per document: the size of its shingle set and the set's identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                hashes, owners = _shingles(words(raw, offsets[a:b + 1]), k)
                first = np.searchsorted(owners, np.arange(b - a + 1))
                low, high = _identity(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("doc_key").slice(a, b - a),
                     pa.array(np.diff(first)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64))],
                    names=["doc_id", "doc_key", "n_shingles", "node", "check"])
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key")).mapInArrow(
        run, f"doc_id {kind}, doc_key bigint, n_shingles bigint, node bigint, check bigint")


def _squeezed(numbers: np.ndarray) -> bytes:
    """Ascending 16-bit numbers as steps, low bytes first, which compress well."""
    return np.diff(numbers, prepend=numbers[:1]).astype(np.uint16).view(np.uint8).reshape(-1, 2).T.tobytes() \
        + numbers[:1].tobytes()


def _unsqueezed(packed: pa.ChunkedArray) -> np.ndarray:
    out = [np.empty(0, np.uint16)]
    for row in packed.to_pylist():
        steps = np.frombuffer(row, np.uint8, len(row) - 2).reshape(2, -1).T.copy().view(np.uint16).ravel()
        out.append(np.cumsum(steps, dtype=np.uint16) + np.frombuffer(row, np.uint16, 1, len(row) - 2))
    return np.concatenate(out)


_PACKED = "bucket int, chunk bigint, sets boolean, hashes binary, owners binary, counts binary"


def _packed(documents: DataFrame, k: int, buckets: int) -> DataFrame:
    """All shingles, packed by chunk of documents and by bucket of the hash.

    Within a chunk documents are numbered; one further row a chunk holds their
    identities and sizes.  Equal sets of one task are sent once.  The numbers
    follow the order of rows, so ``documents`` should be a scan of stored files.
    """
    def pack(chunk, hashes, owners, nodes, sizes):
        hashes, owners = np.concatenate(hashes), np.concatenate(owners).astype(np.uint16)
        bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        hashes, owners = hashes[order], owners[order]
        used = np.flatnonzero(np.diff(edges))
        cut = lambda x: [x[edges[i]:edges[i + 1]] for i in used]
        rows = len(used) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), chunk % buckets], pa.int32()), pa.array([chunk] * rows, pa.int64()),
             pa.array([False] * (rows - 1) + [True]),
             pa.array([*(x.tobytes() for x in cut(hashes)), np.concatenate(nodes).tobytes()], pa.binary()),
             pa.array([*map(_squeezed, cut(owners)), np.concatenate(sizes).astype(np.int64).tobytes()], pa.binary()),
             pa.array([None] * rows, pa.binary())],
            names=["bucket", "chunk", "sets", "hashes", "owners", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        seen: set[int] = set()
        held, n_shingles, n_documents = ([], [], [], []), 0, 0
        for batch in batches:
            raw, offsets = buffers(batch.column("text"))
            for a, b in parts(offsets):
                hashes, owners = _shingles(words(raw, offsets[a:b + 1]), k)
                first = np.searchsorted(owners, np.arange(b - a + 1))
                node, _ = _identity(hashes, first)
                size = np.diff(first)
                new = np.zeros(b - a, dtype=bool)
                for i, x in enumerate(node.tolist()):
                    if size[i] and x not in seen:
                        seen.add(x)
                        new[i] = True
                if n_documents + int(new.sum()) > CHUNK_DOCUMENTS:
                    yield pack(chunk, *held)
                    chunk, held, n_shingles, n_documents = chunk + 1, ([], [], [], []), 0, 0
                keep = new[owners]
                number = np.cumsum(new) - 1 + n_documents
                for to, x in zip(held, (hashes[keep], number[owners[keep]], node[new], size[new])):
                    to.append(x)
                n_shingles, n_documents = n_shingles + int(keep.sum()), n_documents + int(new.sum())
                if n_shingles >= CHUNK_SHINGLES:
                    yield pack(chunk, *held)
                    chunk, held, n_shingles, n_documents = chunk + 1, ([], [], [], []), 0, 0
        if n_documents:
            yield pack(chunk, *held)

    return documents.select("text").mapInArrow(run, _PACKED)


def _column(rows: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of packed arrays, and how many each row has."""
    data, offsets = buffers(rows[name])
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // np.dtype(kind).itemsize


def _count(rows: pa.Table) -> pa.Table:
    """Of one bucket, the shingles that two texts have, back to their chunks."""
    sets = rows.filter(rows["sets"])
    rows = rows.filter(pa.compute.invert(rows["sets"]))
    hashes, each = _column(rows, "hashes", np.uint64)
    owners = _unsqueezed(rows["owners"])
    chunks = np.repeat(rows["chunk"].to_numpy(), each)
    order = np.argsort(hashes)
    ordered = hashes[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    count = np.repeat(np.diff(np.append(start, len(ordered))), np.diff(np.append(start, len(ordered))))
    order, count = order[count > 1], np.minimum(count[count > 1], 65_535)
    back = np.lexsort((owners[order], chunks[order]))
    order, count = order[back], count[back].astype(np.uint16)
    chunk, at = np.unique(chunks[order], return_index=True)
    ends = np.append(at, len(order))
    cut = lambda x, write=np.ndarray.tobytes: pa.array([write(x[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.binary())
    n = len(chunk)
    found = pa.table({"bucket": pa.array([0] * n, pa.int32()), "chunk": pa.array(chunk, pa.int64()),
                      "sets": pa.array([False] * n), "hashes": cut(hashes[order]),
                      "owners": cut(owners[order], _squeezed), "counts": cut(count)})
    return pa.concat_tables([found, sets.cast(found.schema)])


def _prefixes(percent: int):
    """Per document of one chunk: its shared shingles, rarest first, and its prefix."""
    def run(rows: pa.Table) -> pa.Table:
        sets = rows.filter(rows["sets"])
        rows = rows.filter(pa.compute.invert(rows["sets"]))
        node, sizes = _column(sets, "hashes", np.int64)[0], _column(sets, "owners", np.int64)[0]
        hashes, owners = _column(rows, "hashes", np.uint64)[0], _unsqueezed(rows["owners"])
        counts = _column(rows, "counts", np.uint16)[0]
        order = np.lexsort((hashes, counts, owners))
        hashes, owners, counts = hashes[order].view(np.int64), owners[order], counts[order]
        ends = np.searchsorted(owners, np.arange(len(node) + 1))
        out = {x: [] for x in ("node", "size", "demand", "prefix", "weight", "shingles")}
        for i, size in enumerate(sizes.tolist()):
            a, b = ends[i], ends[i + 1]
            # Prefix length when one common shingle is demanded, without the
            # shingles that no other text has: those come first.
            least = size - (percent * size + 99) // 100 + 1 - (size - int(b - a))
            if least < 1:
                continue
            reach = np.cumsum(counts[a:b] - 1.0)
            most = min(LONGEST_DEMAND, b - a - least + 1)
            cost = [reach[least + j - 1] * (1 + VERIFY_COST / (j + 1)) for j in range(most)]
            demand = int(np.argmin(cost)) + 1
            for name, x in zip(out, (node[i], size, demand, least + demand - 1,
                                     float(reach[-1]) / size, hashes[a:b])):
                out[name].append(x)
        return pa.table({"node": pa.array(out["node"], pa.int64()), "size": pa.array(out["size"], pa.int64()),
                         "demand": pa.array(out["demand"], pa.int32()),
                         "prefix": pa.array(out["prefix"], pa.int32()),
                         "weight": pa.array(out["weight"], pa.float64()),
                         "shingles": pa.array(out["shingles"], pa.list_(pa.int64()))})
    return run


def _links(found: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect every group of documents that agree enough."""
    agree = lambda common, sizes: 100 * common >= percent * (sizes - common)
    texts = found.select("node", "size", "shingles")
    posts = found.select("node", "size", "demand", "weight", F.size("shingles").alias("shared"),
                         F.explode(F.expr("slice(shingles, 1, prefix)")).alias("shingle"))
    hubs = saved(posts.groupBy("shingle").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"),
                                              F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    posts = saved(posts.join(hubs, "shingle"), "postings")

    def verified(pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with both sizes together and the common shingles."""
        one = texts.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("s_a"))
        two = texts.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("s_b"))
        return pairs.join(one, "a").join(two, "b").select(
            "a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"),
            F.size(F.array_intersect("s_a", "s_b")).cast("long").alias("common"))

    near = saved(verified(posts.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
                          .distinct()), "hub-overlaps")
    first = near.where(agree(F.col("common"), F.col("sizes"))).select("a", "b")
    groups = components(first)

    # What a document has in common with the hub, and what it shares with
    # others beyond the hub, bounds its overlap with every other member.
    posts = (posts.join(near.select(F.col("a").alias("node"), F.col("b").alias("hub"), "common"),
                        ["node", "hub"], "left")
             .join(groups, "node", "left")
             .withColumn("common", F.coalesce("common", F.col("shared").cast("long")))
             .select("shingle", "node", "size", "demand", "common",
                     (F.col("shared") - F.col("common")).alias("beyond"),
                     F.coalesce("label", "node").alias("label")))
    posts = saved(posts, "grouped-postings")
    lists = posts.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.min("size").alias("least"), F.max("beyond").alias("most"))
    # The fewest common shingles that two sets of these sizes need for a link.
    need = lambda sizes: percent * sizes / (100 + percent) - 1e-6
    smallest = F.greatest(F.col("least"), F.floor(percent * F.col("size") / 100))
    open_posts = (posts.join(lists.where("low < high"), "shingle")
                  .where(F.col("common") + F.least("beyond", "most") >= need(F.col("size") + smallest))
                  .drop("low", "high", "least", "most"))
    open_posts = saved(open_posts, "open-postings")
    x, y = open_posts.alias("x"), open_posts.alias("y")
    pairs = (x.join(y, F.expr("x.shingle = y.shingle and x.node < y.node and x.label <> y.label")
                    & (F.least("x.common", "y.common") + F.least("x.beyond", "y.beyond")
                       >= need(F.col("x.size") + F.col("y.size")))
                    & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")))
             .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
             .agg(F.count("*").alias("n"), F.first(F.least("x.demand", "y.demand")).alias("demand"))
             .where("n >= demand").select("a", "b"))
    second = verified(pairs).where(agree(F.col("common"), F.col("sizes"))).select("a", "b")
    return first.union(second)


def near_duplicates(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles agree in ``percent`` of their union.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Words are split at white space and compared without the case of A-Z.

    Returns one row per row of ``documents``: ``doc_id``, ``doc_key`` (the hash
    ``xxhash64(doc_id, text)``), ``n_shingles``, ``component_id``, the smallest
    ``doc_id`` reachable by links, and ``group``, a number of the group that
    tells groups apart even where ids repeat.  Null and
    empty texts have no shingles and are linked with nothing; a text shorter
    than ``k`` words is one shingle.  Equal sets are linked whatever their
    order.  Rows without an id are grouped but never name a group.
    """
    buckets = 4 * partitions(documents.sparkSession)
    sets = saved(_sets(documents, k), "shingle-sets")
    found = (_packed(documents, k, buckets).groupBy("bucket").applyInArrow(_count, _PACKED)
             .groupBy("chunk").applyInArrow(_prefixes(percent), "node bigint, size bigint, demand int, "
                                            "prefix int, weight double, shingles array<bigint>")
             .dropDuplicates(["node"]))
    groups = components(_links(saved(found, "prefixes"), percent))
    classes = (sets.where("n_shingles > 0").groupBy("node", "check").agg(F.min("doc_id").alias("least"))
               .join(groups, "node", "left").withColumn("label", F.coalesce("label", "node")))
    classes = saved(classes, "classes")
    names = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    classes = saved(classes.join(names, "label").select("node", "check", "component_id", "label"), "named-classes")
    return (sets.join(classes, ["node", "check"], "left")
            .select("doc_id", "doc_key", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), F.col("label").alias("group")))


def one_of_each(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays; of repeated rows, one.  Documents
    without words all stay, as they are linked with nothing.
    """
    groups = saved(near_duplicates(documents, k, percent).where("n_shingles > 0"), "groups")
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key"))["doc_key"].alias("kept"))
    judged = saved(groups.groupBy("doc_key").agg(F.first("group").alias("group"), F.count("*").alias("n"))
                   .join(first, "group")
                   .select("doc_key", "n", (F.col("kept") == F.col("doc_key")).alias("stays")), "judged")
    single = without(documents, judged.where("not stays or n > 1"))
    again = saved(judged.where("stays and n > 1").select("doc_key"), "repeated-rows")
    if again.isEmpty():
        return single
    return single.union(documents.join(
        again, F.xxhash64(documents["doc_id"], documents["text"]) == again["doc_key"], "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents: 3-word shingles, 90 percent in common."""
    return near_duplicates(table(spark, root, "documents"), k=3, percent=90).drop("doc_key", "group")
