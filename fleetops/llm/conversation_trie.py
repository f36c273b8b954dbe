"""A prefix trie of conversations, kept as a table of its branching points.

Conversations that begin with the same turns share the nodes for these turns.
The trie is stored compacted: a row is a node where conversations part or end,
with the chain of turns that leads to it from the node above.  As in a z-fast
trie, each row can be found by one depth of its chain, the one divisible by the
largest power of two (its handle).  A new conversation looks up a few such
depths, halving the rest each time, until it knows the last stored node on its
way.  Conversations go in by batches that grow with the trie.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.llm.common import numbered, saved

#: Turns of a conversation that go in as one string; the next ones follow below its last node.
SEGMENT = 256

#: Strings of the first batch, and how many times larger the trie may get with each later one.
FIRST_BATCH, GROWTH = 4_096, 32

#: Conversation ids hashed from one row.
IDS_IN_PIECE = 5_000

#: The key of the root.  Others are hashes of all turns down to a node.
ROOT = ""

_WORD = r"[^\x20\x09-\x0D]+"
_NODE = "key string, depth bigint, above bigint, above_key string, before bigint, path array<string>, words array<bigint>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``key`` of the turns so far, and their ``words`` in all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = numbered(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("n")), "conv_id", "turn", "a", "b")
    # A turn counts with its place, so the sum (exclusive or) of hashes tells orders apart.
    rows = rows.select("conv_id", "position", F.expr(f"(position - 1) div {SEGMENT}").alias("segment"),
                       F.xxhash64("a", "b", "position").alias("a"), F.xxhash64("position", "b", "a").alias("b"), "n")
    so_far = Window.partitionBy("conv_id", "segment").orderBy("position")
    rows = rows.select("conv_id", "position", "segment", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"],
                       F.sum("n").over(so_far).alias("words"))
    rows = saved(rows, "turns")
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.where(F.col("position") % SEGMENT == 0).select(
        "conv_id", (F.col("segment") + 1).alias("segment"), *[F.bit_xor(c).over(earlier).alias(f"{c}0") for c in "ab"],
        F.sum("words").over(earlier).alias("words0"))
    part = lambda c: F.hex(F.col(c).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))))
    return rows.join(ends, ["conv_id", "segment"], "left").select(
        "conv_id", "position", "segment", F.concat_ws("-", part("a"), part("b")).alias("key"),
        (F.col("words") + F.coalesce("words0", F.lit(0))).alias("words"))


def _strings(prefixes: DataFrame) -> DataFrame:
    """Each different segment once: its keys (``path``), and where it starts."""
    last = prefixes.where(F.col("position") % SEGMENT == 0).select(
        "conv_id", (F.col("segment") + 1).alias("segment"), F.col("key").alias("above_key"), F.col("words").alias("before"))
    turn = F.array_sort(F.collect_list(F.struct("position", "key", "words")))
    strings = prefixes.groupBy("conv_id", "segment").agg(turn.alias("t")).join(last, ["conv_id", "segment"], "left")
    return strings.select(
        F.element_at("t.key", -1).alias("key"), (F.col("segment") * SEGMENT).alias("above"),
        F.coalesce("above_key", F.lit(ROOT)).alias("above_key"), F.coalesce("before", F.lit(0)).alias("before"),
        F.col("t.key").alias("path"), F.col("t.words").alias("words")).dropDuplicates(["key"])


def _handle(low: Column, high: Column) -> Column:
    """The depth in ``(low, high]`` that the largest power of two divides."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _located(strings: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """``strings`` with ``leave``, the depth at which each leaves the trie.

    If that is within the chain of a stored node, ``split`` is the node's key.
    """
    handles = trie.select(
        F.element_at("path", (_handle(F.col("above"), F.col("depth")) - F.col("above")).cast("int")).alias("handle"),
        F.col("key").alias("h_key"), F.col("depth").alias("h_depth"), F.col("above").alias("h_above"))
    at = lambda depth: F.try_element_at("path", (depth - F.col("above")).cast("int"))
    low, high = F.col("low"), F.col("high")
    found = strings.withColumns({"low": F.col("above"), "high": F.col("above") + F.size("path")})
    for _ in range(longest.bit_length()):
        probe = F.when(low < high, _handle(low, high))
        on_path = F.when(F.col("h_depth") <= F.col("above") + F.size("path"), at(F.col("h_depth")) == F.col("h_key"))
        found = (found.withColumn("probe", probe).withColumn("handle", F.when(low < high, at(F.col("probe"))))
                 .join(handles, "handle", "left")
                 .withColumn("on_path", F.coalesce(on_path, F.lit(False)))
                 .select(*strings.columns,
                         F.when(F.col("h_key").isNull(), low).when(F.col("on_path"), F.col("h_depth"))
                         .otherwise(F.col("h_above")).alias("low"),
                         F.when(F.col("probe").isNull() | F.col("on_path"), high)
                         .when(F.col("h_key").isNull(), F.col("probe") - 1).otherwise(F.col("h_above")).alias("high")))
    chains = trie.select(F.element_at("path", 1).alias("next"), F.col("key").alias("split"), F.col("path").alias("chain"))
    shared = F.size(F.array_intersect("path", "chain"))
    return (found.withColumn("next", at(low + 1)).join(chains, "next", "left")
            .select(*strings.columns, "split", (low + F.when(F.col("split").isNull(), 0).otherwise(shared)).alias("leave")))


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New nodes for strings in the order of their paths, each with its depth ``leave``."""
    names = [x.split()[0] for x in _NODE.split(", ")]
    last, open_ = None, []  # the last string, and the depths of its nodes that are not written yet
    out: list[tuple] = []

    def close(depth: int) -> None:
        """Write the open nodes below ``depth``, where the next string branches off."""
        start = last["above"]
        while len(open_) > 1 and open_[-1] > depth:
            end = open_.pop()
            top = max(open_[-1], depth)
            a, b = top - start, end - start
            out.append((last["path"][b - 1], end, top, last["path"][a - 1] if a else last["above_key"],
                        last["words"][a - 1] if a else last["before"], last["path"][a:b], last["words"][a:b]))
            if top > open_[-1]:
                open_.append(top)

    def written() -> pa.RecordBatch:
        kinds = [pa.string(), *[pa.int64()] * 2, pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        batch = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=names)
        out.clear()
        return batch
    for batch in batches:
        for row in batch.to_pylist():
            if last is not None:
                both = min(len(last["path"]), len(row["path"]))
                # Keys stand for all turns so far: once they differ, they always do.
                same = bisect_left(range(both), True, key=lambda i: last["path"][i] != row["path"][i])
                close(max(last["above"] + same, open_[0]) if same else open_[0])
            if last is None or len(open_) == 1:
                open_ = [row["leave"]]
            open_.append(row["above"] + len(row["path"]))
            last = row
        if out:
            yield written()
    if last is not None:
        close(open_[0])
        yield written()


def _with_cuts(trie: DataFrame, cuts: DataFrame) -> DataFrame:
    """``trie`` with the chains of some nodes cut at the depths that ``cuts`` names."""
    cuts = cuts.groupBy(F.col("split").alias("key")).agg(F.collect_set("leave").alias("cuts"))
    ends = F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<bigint>")), F.array("depth")))
    pieces = (trie.join(cuts, "key", "left").withColumn("ends", ends)
              .select("*", F.posexplode("ends").alias("i", "end"))
              .withColumn("start", F.coalesce(F.try_element_at("ends", F.when(F.col("i") > 0, F.col("i"))), "above")))
    a, b = [(F.col(c) - F.col("above")).cast("int") for c in ("start", "end")]
    above = lambda name, first: F.when(a > 0, F.try_element_at(name, F.when(a > 0, a))).otherwise(F.col(first))
    return pieces.select(F.element_at("path", b).alias("key"), F.col("end").alias("depth"), F.col("start").alias("above"),
                         above("path", "above_key").alias("above_key"), above("words", "before").alias("before"),
                         F.slice("path", a + 1, b - a).alias("path"), F.slice("words", a + 1, b - a).alias("words"))


def build_trie(strings: DataFrame) -> DataFrame:
    """The compacted trie of ``strings``, one row for each node but the root."""
    spark = strings.sparkSession
    total, longest = strings.agg(F.count("*"), F.coalesce(F.max(F.size("path")), F.lit(0))).first()
    share = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40) * total
    trie, start, stop = spark.createDataFrame([], _NODE), 0, FIRST_BATCH
    while start < total:
        # A batch is a random part.  Strings that share many turns have some in the
        # trie already, so that few of a batch begin with the same new turn.
        batch = strings.where((share >= start) & (share < stop))
        if start:
            batch = saved(_located(batch, trie, longest), "located")
            old = _with_cuts(trie, batch.where("split is not null"))
        else:
            batch, old = batch.withColumn("leave", F.col("above")), trie
        new = (batch.where(F.col("leave") < F.col("above") + F.size("path"))
               .repartition(F.element_at("path", (F.col("leave") - F.col("above") + 1).cast("int")))
               .sortWithinPartitions("path")
               .select("above", "above_key", "before", "path", "words", "leave").mapInArrow(_grown, _NODE))
        trie = saved(old.unionByName(new), "trie")
        start, stop = stop, stop * GROWTH
    return trie


def _id_digests(ends: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of the ascending ids that end at each node.

    Any number of conversations may end at one node.  Their ids are joined in
    pieces on all tasks; the pieces then pass through one running hash.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                              names=["key", "first", "ids"])
        for batch in batches:
            pieces = []
            for k, i in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (k != key or len(ids) == IDS_IN_PIECE):
                    pieces.append(piece())
                    ids = []
                key = k
                ids.append(i)
            if pieces:
                yield pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
        if ids:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            keys, digests = [], []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    running.update(b",")
                else:
                    if running:
                        keys.append(key)
                        digests.append(running.hexdigest())
                    key, running = k, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())],
                                             names=["key", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])
    pieces = (ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(join, "key string, first bigint, ids string"))
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, ends_sha256 string")


def _subtrees(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """For each stored node and the root, sums over all that lies below it.

    Each round adds the sums of nodes twice as far below as the round before,
    so the rounds grow with the logarithm of the trie's height.
    """
    own = ends.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                  F.sum("words").alias("all_words"))
    children = trie.groupBy(F.col("above_key").alias("key")).agg(F.count("*").alias("n_children"))
    root = trie.sparkSession.createDataFrame([(ROOT, None, 0)], "key string, up string, node_words bigint")
    nodes = trie.select("key", F.col("above_key").alias("up"), (F.element_at("words", -1) - F.col("before")).alias("node_words"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    nodes = saved(root.unionByName(nodes).join(own, "key", "left").join(children, "key", "left").select(
        "key", "up", "node_words", count("n_convs"), "conv_id", count("all_words"), count("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("n_leaves")), "subtrees")
    sums = ["n_convs", "all_words", "node_words", "n_leaves"]
    while not nodes.where("up is not null").isEmpty():
        below = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            *[F.sum(c).alias(f"{c}_below") for c in sums], F.min("conv_id").alias("conv_id_below"))
        farther = nodes.select(F.col("key").alias("up"), F.col("up").alias("farther"))
        nodes = saved(nodes.join(below, "key", "left").join(farther, "up", "left").select(
            "key", F.col("farther").alias("up"), "n_children", F.least("conv_id", "conv_id_below").alias("conv_id"),
            *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in sums]), "subtrees")
    return nodes.drop("up")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    name further ``conv_id`` that have no turns.  A node stands for the first
    ``depth`` turns (role and text) of its members; the root stands for none.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above,
    ``n_convs`` counts members, ``n_children`` the nodes right below and ``n_leaves``
    the ends of branches.  ``saved_tokens`` are the words that need not be stored
    or computed again in the node's subtree because conversations share them.
    ``ends_sha256`` is the digest of the ids of the conversations that end here.

    Turns go by ``turn``, nulls first; equal ones by a hash of their content, and
    repeated rows are repeated turns.  Null roles and texts count as empty, rows
    without ``conv_id`` are left out and so are other columns.  Texts of any
    length are read once and then stand as hashes.  Without conversations there
    are no nodes.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("position", "key", "words")).alias("end")).select(
        "conv_id", "end.key", "end.words")
    if conversations is not None:
        empty = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct().join(
            ends, "conv_id", "left_anti")
        ends = ends.unionByName(empty.select("conv_id", F.lit(ROOT).alias("key"), F.lit(0).cast("bigint").alias("words")))
    ends = saved(ends, "ends")
    trie = build_trie(saved(_strings(prefixes), "strings"))
    sums = _subtrees(trie, ends)

    root = sums.where(F.col("key") == ROOT).where("n_convs > 0").select(
        "key", F.lit(0).cast("bigint").alias("depth"), "conv_id", F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("all_words") - F.col("node_words")).alias("saved_tokens"))
    above = sums.select(F.col("key").alias("above_key"), F.col("conv_id").alias("above_conv_id"))
    chain = (trie.join(sums, "key").join(above, "above_key")
             .select("*", F.posexplode("path").alias("i", "node"))
             .withColumn("last", F.col("i") == F.size("path") - 1)
             .withColumn("words_before", F.when(F.col("i") == 0, F.col("before")).otherwise(
                 F.try_element_at("words", F.when(F.col("i") > 0, F.col("i"))))))
    # Members' words from this node on, less those of every node in the subtree once.
    saved_words = (F.col("all_words") - F.col("n_convs") * F.col("words_before")
                   - (F.col("node_words") - (F.col("words_before") - F.col("before"))))
    chain = chain.select(
        F.col("node").alias("key"), (F.col("above") + F.col("i") + 1).alias("depth"), "conv_id",
        F.when(F.col("i") == 0, F.col("above_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(F.col("last"), F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        saved_words.alias("saved_tokens"))
    return (root.unionByName(chain).join(_id_digests(ends), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
