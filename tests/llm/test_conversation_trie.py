"""The trie of conversations against one built turn by turn."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetops.llm import conversation_trie
from fleetops.llm.common import numbered, table

COLUMNS = "conv_id bigint, turn bigint, role string, text string, key string, depth int"


def _plain(rows, extra=()):
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    for conv_id in extra:
        talks.setdefault(conv_id, [])
    talks = {c: tuple((role, text) for _, role, text in sorted(turns, key=lambda t: t[0])) for c, turns in talks.items()}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, words = Counter(), Counter()
    for node, convs in members.items():
        cost = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            words[node[:d]] += cost
    return Counter((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                    words[node], hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode()).hexdigest())
                   for node, convs in members.items())


def _found(nodes):
    return Counter(map(tuple, nodes.collect()))


def _talks(seed):
    """Made-up conversations that share beginnings of all lengths."""
    draw = random.Random(seed)
    talks = [[]]
    for _ in range(250):
        start = draw.choice(talks)
        talks.append(start[:draw.randint(0, len(start))] + [(draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", None, ""]))
                                                            for _ in range(draw.choice([0, 1, 1, 2, 5, 12]))])
    rows = [(i, t if t else None, role, text) for i, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    rows += [(None, 1, "user", "x"), (400, None, "user", "again"), (400, None, "user", "again"), (401, 7, "user", "word " * 50_000)]
    return [(*row, "x", 1) for row in rows]


@pytest.mark.parametrize("first,growth,segment", [(4_096, 32, 256), (5, 3, 256), (4, 4, 3), (1, 2, 1)])
def test_nodes_for_any_batches(spark, monkeypatch, first, growth, segment):
    monkeypatch.setattr(conversation_trie, "FIRST_BATCH", first)
    monkeypatch.setattr(conversation_trie, "GROWTH", growth)
    monkeypatch.setattr(conversation_trie, "SEGMENT", segment)
    rows = _talks(first)
    extra = [3, 900, 901]
    nodes = conversation_trie.conversation_nodes(spark.createDataFrame(rows, COLUMNS).repartition(3),
                                                 spark.createDataFrame([(i,) for i in extra], "conv_id bigint"))
    assert _found(nodes) == _plain(rows, extra)


def test_nodes_of_conversations(spark, data_dir):
    turns = table(spark, os.path.join(data_dir, "sf0.1"), "conversations")
    assert _found(conversation_trie.conversation_nodes(turns)) == _plain(turns.select("conv_id", "turn", "role", "text").collect())


def test_no_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert conversation_trie.conversation_nodes(none).isEmpty()
    alone = conversation_trie.conversation_nodes(none, spark.createDataFrame([(4,), (9,)], "conv_id int"))
    assert _found(alone) == _plain([], [4, 9])


def test_many_copies_of_one_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_IN_PIECE", 7)
    rows = [(i, t, "user", f"turn {t}", "x", 1) for i in range(300) for t in range(2 if i % 3 else 3)]
    assert _found(conversation_trie.conversation_nodes(spark.createDataFrame(rows, COLUMNS))) == _plain(rows)


def test_numbers_go_on_across_ranges(spark):
    rows = spark.range(5_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 10).alias("k"), (F.col("id") % 50).alias("v"), "id")
    by_key = defaultdict(list)
    for r in numbered(rows, "k", "v").collect():
        by_key[r.k].append((r.position, r.v))
    assert sum(map(len, by_key.values())) == 5_000
    for found in by_key.values():
        found.sort()
        assert [p for p, _ in found] == list(range(1, len(found) + 1))
        assert [v for _, v in found] == sorted(v for _, v in found)
