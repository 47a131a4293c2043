"""Every stage of the corpus pipeline on odd rows: missing values, empty and long texts, repeated rows, clashing columns, no rows.

All texts are made up for the test; "zorgh" stands for an insult and "qqq" for junk.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, class_id string, epoch int, tokens string"
PLAIN, TOXIC, JUNK = range(0, 200), range(200, 300), range(300, 400)


def text_of(i):
    words = [f"w{k}" for k in np.random.default_rng(i).integers(0, 400, 40)]
    for place in range(0, 40, 8):
        words[place] = "zorgh" if i in TOXIC else "qqq##" if i in JUNK else words[place]
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: text_of(i) for i in range(400)}
    texts |= {400: None, 401: "", 402: text_of(7), 403: text_of(8) + " end", 404: " ".join(text_of(i) for i in range(150)) * 20}
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 2}", len(t or ""), 0.5, "mine", 3, None) for i, t in texts.items()]
    rows += [rows[5], (None, text_of(1000), None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in JUNK), int(i in TOXIC)) for i in range(400)] + [(1, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, after = docs, stage(spark, docs, corpus)
        path = f"{corpus}/{name.replace(' ', '-')}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name == "toxicity":
            assert len(ids & set(TOXIC)) <= 3 and len(ids & {*PLAIN, *JUNK}) >= 297
        elif name == "quality":
            assert len(ids & set(JUNK)) <= 3 and len(ids & set(PLAIN)) >= 197
        elif name == "near copies":
            assert docs.count() == docs.dropDuplicates(["doc_id"]).count() and not ids & {402, 403} and {7, 8} <= ids
        else:
            assert ids == {r["doc_id"] for r in before.select("doc_id").collect()}
        if name != "tokens":
            assert docs.columns == before.columns
    assert docs.where(~F.col("intact")).count() == 0


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
