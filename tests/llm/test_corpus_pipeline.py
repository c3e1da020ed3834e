"""Every stage of the corpus pipeline on small made-up rows with columns that clash with its own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import WORDS


def _prose(seed, length=150):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(length)).capitalize()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 good texts and 20 of junk with labels, and a benchmark of one item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [_prose(i) for i in range(60)] + [" ".join(f"{w}$$$" for w in _prose(i).split()) for i in range(60, 80)]
    rows = [(i, text, None, "kept", i, i) for i, text in enumerate(texts)]
    rows += [(90, None, "x", "", 1, 1), (91, "", "x", "", 1, 1), (92, texts[3], "x", "", 1, 1), (93, _prose(600) + " " + _prose(500, 30), "x", "", 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, hex string, kept string, counts long, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _prose(500, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == {*range(60), 92, 93}
    single = stages["near duplicates"](spark, docs, folder)
    assert single.columns == docs.columns and ids(docs) - ids(single) == {92}
    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(docs) - ids(clean) == {93}
    hidden = stages["secrets"](spark, docs.withColumn("text", F.concat("text", F.lit(" password = hunter22x"))), folder)   # made up for this test
    assert hidden.columns == docs.columns and hidden.where("text like '%hunter22x%'").count() == 0 and ids(hidden) == ids(docs)
    assert {r.kept for r in hidden.where("doc_id < 9").collect()} == {"kept"}


def test_all_stages(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in tokens.collect()} == set(range(60)) and tokens.where("not intact").count() == 0
