"""The trained operators: accuracy on texts that they were not trained on."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetops.llm import main_text, quality, toxicity
from fleetops.llm.common import table
from fleetops.llm.page_blocks import blocks, training_page


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_quality_of_held_out_documents(spark, root):
    found = quality.document_quality(spark, root).where("held_out").join(table(spark, root, "labels"), "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.97


def test_severity_of_held_out_documents(spark, root):
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fitted_on(documents, labels.where(~held_out))
    found = toxicity.score_severity(documents, model).withColumnRenamed("toxic", "said").join(labels.where(held_out), "doc_id")
    counts = {(r.toxic, r.said): r["count"] for r in found.groupBy("toxic", "said").count().collect()}
    assert counts[1, True] > 0.8 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.01 * counts[0, False]


def test_models_without_labels(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id int, text string")
    none = spark.createDataFrame([], "text string, label int")
    assert [r.toxic for r in toxicity.score_severity(texts, toxicity.fit_severity(none)).collect()] == [False] * 3
    assert all(r.score >= quality.PASSING for r in quality.score_quality(texts, quality.fit_quality(none)).collect())


def test_toxic_documents_go_with_all_columns_kept(spark, root):
    documents = table(spark, root, "documents").withColumn("toxic", F.lit("x")).withColumn("doc_key", F.array(F.col("lang")))
    model = toxicity.fitted_on(documents, table(spark, root, "labels"))
    kept = toxicity.without_toxic(documents, model)
    clean = toxicity.score_severity(documents, model).where("not toxic")
    assert kept.schema == documents.schema
    assert 0 < kept.count() == clean.count() < documents.count()
    assert kept.join(clean, "doc_id", "left_anti").isEmpty()


def test_main_text_of_unseen_pages(spark):
    draw = random.Random(77)
    pages = [training_page(draw) for _ in range(150)]
    rows = [(i, "u", page) for i, page in enumerate(pages)] + [(900, None, None), (901, "u", ""), (902, "u", "<p")]
    found = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    want = ["\n\n".join(b.text for b in blocks(page) if b.main) for page in pages]
    assert sum(found[i].text == text for i, text in enumerate(want)) > 0.9 * len(pages)
    assert all(r.n_chars == len(r.text) for r in found.values()) and found[900].text == found[901].text == ""


def test_articles_keep_all_their_paragraphs(spark, root):
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages).join(pages.drop("url"), "page_id").where("html like '%<article%'").collect()
    inner = lambda page: "\n\n".join(b.text for b in blocks(re.search(r"<article\b.*?</article>", page, re.S)[0]))
    assert found and sum(r.text == inner(r.html) for r in found) >= 0.999 * len(found)


def test_blocks_decode_and_close():
    page = "<body><ul><li>a<li>b&amp;c</ul><p>x <b>y<br>z</b><p>&eacute;\n\t w<script>if (a<b) '</p>'</script></body>"
    assert [b.text for b in blocks(page)] == ["a", "b&c", "x y z", "é w"]


def test_pipeline_over_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    docs = before = table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), f"test-{name}")
        assert docs.columns == before.columns
    assert 0.8 * before.count() < docs.count() < before.count()
