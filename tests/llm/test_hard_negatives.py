"""Hard negatives against a plain search over all vectors."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetops.llm import hard_negatives
from fleetops.llm.common import table

COLUMNS = "vec_id bigint, embedding array<double>, label int, row string, low int"


def _plain(rows, every, scale=256):
    valid = [(i, np.array([math.floor(scale * x) for x in e]), label) for i, e, label, *_ in rows
             if None not in (i, e, label) and all(x is not None and math.isfinite(x) for x in e)]
    out = Counter()
    for n, (anchor, x, label) in enumerate(valid):
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i, other == label) for m, (i, y, other) in enumerate(valid) if m != n and len(y) == len(x))
        for s, positive, _ in [r for r in scored if r[2]][:5]:
            fit = [r for r in scored if not r[2] and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out.update((anchor, positive, k, r[1], -s, -r[0]) for k, r in enumerate(fit, 1))
    return out


def _found(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.mark.parametrize("bucket", [50, 4_096])
def test_negatives_of_odd_vectors(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (draw.choice([0.2, 1, 1, 3]) * (centres[i % 6] + draw.normal(size=12))).tolist(), int(draw.integers(0, 4)), "x", 1)
            for i in range(400)]
    rows += [rows[10], rows[10], rows[20]]  # repeated rows, one of them an anchor
    rows += [(i, [1.0] * 12, i % 2, "x", 1) for i in range(500, 540)]  # ties
    rows += [(600, None, 1, "x", 1), (None, [1.0] * 12, 1, "x", 1), (610, [1.0] * 12, None, "x", 1), (620, [], 1, "x", 1),
             (630, [math.nan] + [1.0] * 11, 1, "x", 1), (640, [None] + [1.0] * 11, 1, "x", 1), (650, [math.inf] * 12, 1, "x", 1),
             (660, [0.0] * 12, 1, "x", 1), (670, [0.0] * 12, 1, "x", 1), (680, [1.0, 2.0], 1, "x", 1), (690, [2.0, 1.0], 1, "x", 1),
             (691, [1.0, 1.0], 2, "x", 1), (700, [-5.0] * 12, 77, "x", 1), (710, [5.0] * 12, 77, "x", 1)]
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(3)
    assert _found(hard_negatives.mine_negatives(vectors, 10)) == _plain(rows, 10)
    assert hard_negatives.mine_negatives(vectors.limit(0), 10).isEmpty()


def test_negatives_of_embeddings(spark, data_dir):
    vectors = table(spark, os.path.join(data_dir, "odd"), "embeddings").select("vec_id", "embedding", "label")
    found = _found(hard_negatives.mine_negatives(vectors, 50))
    assert found and found == _plain([tuple(r) for r in vectors.collect()], 50)


def test_search_sends_no_vectors_to_the_driver(spark, monkeypatch):
    plans, saved = [], hard_negatives.saved

    def noted(frame, name):
        if name == "best-vectors":
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return saved(frame, name)
    monkeypatch.setattr(hard_negatives, "saved", noted)
    vectors = spark.createDataFrame([(i, [i / 8, 1.0], i % 2) for i in range(100)], "vec_id bigint, embedding array<double>, label int")
    hard_negatives.mine_negatives(vectors, 10)
    assert len(plans) == 2 and all("CartesianProduct" in p and "Broadcast" not in p for p in plans)


def test_buckets_leave_out_only_what_cannot_reach():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3_000, 6))
    x = (x * draw.uniform(900, 1_000, size=(3_000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.int64)
    bucket = hard_negatives.Bucket(np.arange(3_000), np.arange(3_000), np.zeros(3_000), x)
    for anchor in x[:50].astype(float):
        scores = x @ anchor
        for share in (0.2, 0.5, 0.9):
            least = share * scores.max()
            near = bucket.candidates(anchor, least)
            assert set(np.flatnonzero(scores >= least)) <= set(near.tolist())
    assert len(near) < 1_000
