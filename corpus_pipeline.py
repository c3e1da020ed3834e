"""A corpus from raw documents to token ids, in stages that each write a table.

Every stage takes a session, the documents that its predecessor kept and the
folder of the other tables, and works on all of them. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.llm import (corpus_jobs, decontamination, near_duplicates, quality_forest, rule_statistics,
                           secret_scan)
from bytetally.llm.staging import Workspace
from bytetally.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else in one column, so that no stage meets a name it uses itself."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, fitted on the labels of ``folder``."""
    counted = Workspace(spark, "quality").keep(rule_statistics.with_counts(_packed(docs)), "counts")
    rules = quality_forest.fit_rules(counted.select("doc_id", "counts"), read_table(spark, folder, "labels"))
    return _unpacked(quality_forest.judge(counted, rules).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item of ``folder``, also with other numbers and names."""
    found = decontamination.with_leaks(_packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    masked = _unpacked(secret_scan.mask_secrets(secret_scan.scan_secrets(_packed(docs))), docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    return corpus_jobs.encode_checked(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
