"""Jobs on the corpus tables of a folder; each takes a session and the folder.

``documents(doc_id, text)``, ``labels(doc_id, quality)``, ``pages(page_id, url,
html)`` and ``benchmark(item_id, text)`` are Parquet tables. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytetally.llm import (byte_pairs, collocations, decontamination, licence_scan, main_text, near_duplicates,
                           quality_forest, rule_statistics, secret_scan, sharding, token_alignment, token_files, url_rules,
                           warc)
from bytetally.llm.staging import Workspace
from bytetally.sources.tables import read_table

SHARDS = 24
#: Verdicts on hosts and the start of their paths; subdomains follow their domain.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}

#: Phrases that name a licence wherever they stand.
LICENCE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` or else in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = Workspace(spark, "quality").keep(rule_statistics.with_counts(docs).drop("text"), "counts")
    rules = quality_forest.fit_rules(counted, read_table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_forest.judge(counted, rules).select(
        "doc_id", *[F.col("counts")[name].alias(name) for name in names], "base_failed", "kept", "anomaly")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards hold about equally many bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", F.col("doc_id").alias("key"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the fixed rules or else by mined ones.

    The number in a page's path names the document it shows; a URL counts as bad
    if that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    bad = F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(bad)
    shown = F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})(?:[./?#]|$)", 1), F.lit("9" * 18)).cast("long")
    labelled = pages.withColumn("doc_id", shown).join(labels, "doc_id").select("url", "bad")
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_rules(labelled)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, and where all of them are."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.transform("spans", lambda s: s["kind"])
    count = lambda kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document and digest what the files hold."""
    work = Workspace(spark, "tokens")
    path = work.folder("ids")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    rows = token_files.read_token_files(spark, path).select(
        "doc_id", "file", "place", token_files.token_digest(F.col("ids")).alias("found")).select("doc_id", "file", "place", "found.*")
    return token_files.token_offsets(rows, work).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85, width=3)


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids and digest both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ("n_tokens", "ids_sha256", "decoded_sha256"))


def encode_checked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids`` and ``intact``: whether decoding gives the text back."""
    return byte_pairs.encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), ("ids", "intact"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read all records back through the index."""
    path = Workspace(spark, "archives").folder("warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how many slots changed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (decontamination.with_leaks(docs, read_table(spark, folder, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` the places of the fixed phrases and all licences found."""
    found = licence_scan.scan_licences(docs.select("doc_id", "text"), LICENCE_PHRASES)
    fixed = F.filter("licences", lambda x: x["exact"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    starts = F.transform(fixed, lambda x: x["start"].cast("long"))
    score = F.coalesce(F.array_max(F.transform("licences", lambda x: x["share"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(fixed).alias("base_labels"),
                        labels("licences").alias("labels"), score.alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_report(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
