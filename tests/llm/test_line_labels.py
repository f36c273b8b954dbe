"""The line rules against plain versions, and on documents they were not fitted to."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetops.llm import line_labels
from fleetops.llm.common import labelled_sample, table

WORD = r"[^\x20\x09-\x0d]+"


def _plain(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = table(spark, root, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return line_labels.fit_lines(labelled_sample(table(spark, root, "documents"), labels, "quality", 1_000))


def test_counts_on_odd_texts(spark, model):
    texts = [None, "", " \n\t", "a b c d e", "a b c d e\na b c d e", "x " * 40, "A b c d e a b c d e A b c d e", "é#ü | <b>\r\n\n",
             "same line\nsame line\n same line\nSame line\nsame line", "\n".join("one two three %d" % (i % 7) for i in range(50)),
             "word " * 70_000 + "end", "a\x0bb\x0cc\x00d e f g"]
    rows = [(i, t, True, 1) for i, t in enumerate(texts)] + [(3, texts[3], None, 2), (None, texts[4], None, 3)]
    found = line_labels.judge_lines(spark.createDataFrame(rows, "doc_id int, text string, kept boolean, n_words int"), model)
    want = Counter((r[0], *_plain(r[1])) for r in rows)
    assert Counter(tuple(r)[:7] for r in found.drop("kept", "content_share").collect()) == want
    assert found.where("base_failed and kept").isEmpty()
    assert line_labels.judge_lines(spark.createDataFrame([], "doc_id int, text string"), model).isEmpty()


def test_counts_on_documents(spark, data_dir, model):
    documents = table(spark, os.path.join(data_dir, "odd"), "documents")
    found = line_labels.judge_lines(documents, model).drop("kept", "content_share")
    assert Counter(map(tuple, found.collect())) == Counter((r.doc_id, *_plain(r.text)) for r in documents.collect())


def test_decoding_finds_the_best_labels():
    draw = np.random.default_rng(5)
    for _ in range(50):
        model = line_labels.LineModel(np.empty(0), np.empty(0), draw.normal(size=(2, 2)))
        scores = draw.normal(size=draw.integers(1, 8)).tolist()

        def value(labels):
            return (sum(s for s, x in zip(scores, labels) if x)
                    + sum(model.pairs[int(a), int(b)] for a, b in itertools.pairwise(labels)))
        best = max(map(value, itertools.product([False, True], repeat=len(scores))))
        assert value(model.labels(scores)) == pytest.approx(best)


def test_chances_sum_over_all_labellings():
    draw = np.random.default_rng(6)
    scores, pairs, size = draw.normal(size=(2, 5)), draw.normal(size=(2, 2)), [5, 3]
    chance, expected = line_labels._marginals(scores, np.arange(5) < np.array(size)[:, None], pairs)
    seen = np.zeros((2, 2))
    for i, n in enumerate(size):
        weight, content, counts = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product([0, 1], repeat=n):
            w = np.exp(scores[i, :n] @ labels + sum(pairs[a, b] for a, b in itertools.pairwise(labels)))
            weight, content = weight + w, content + w * np.array(labels)
            for a, b in itertools.pairwise(labels):
                counts[a, b] += w
        assert chance[i, :n] == pytest.approx(content / weight)
        seen += counts / weight
    assert expected == pytest.approx(seen)


def test_verdict_on_held_out_documents(spark, data_dir, model):
    root = os.path.join(data_dir, "sf0.1")
    found = (line_labels.judge_lines(table(spark, root, "documents"), model).where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
             .join(table(spark, root, "labels"), "doc_id"))
    counts = {(r.quality, r.kept): r["count"] for r in found.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.005 * counts[1, True]
    assert counts.get((0, True), 0) < 0.1 * counts[0, False]


def test_without_ratings_everything_is_content(spark):
    model = line_labels.fit_lines(spark.createDataFrame([("a b", 1)], "text string, label int"))
    text = " ".join(map(str, range(30)))
    assert line_labels.judge_lines(spark.createDataFrame([(1, text)], "doc_id int, text string"), model).first().kept
