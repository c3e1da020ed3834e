"""Corpus jobs on whole tables with nulls and repeated rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from bytetally.llm import corpus_jobs, secret_scan, sharding, token_files, warc
from bytetally.llm.staging import Workspace

BIG_ID = 9007199254740993   # the first whole number that a float can't hold


@pytest.fixture(scope="module")
def documents(spark, odd):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(repeated))


def test_quality_counts(spark, odd, documents):
    rows = corpus_jobs.document_quality(spark, odd).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert found == Counter((doc_id, *_quality_counts(text)) for doc_id, text in documents)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_shards_of_documents(spark, odd, documents):
    rows = corpus_jobs.document_shards(spark, odd).collect()
    sizes = [(doc_id, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc_id, text in documents]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(sizes)
    slots, totals = {}, Counter()
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
        totals[row.shard] += row.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert max(totals.values()) - min(totals.values()) <= 2 * max(size for _, size, _ in sizes)


def test_token_files_of_documents(spark, odd, documents):
    tokenizer, expected, start = _tokenizer(), Counter(), {}
    encoded = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        encoded.append((doc_id, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
    rows = corpus_jobs.document_token_files(spark, odd).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(encoded)
    end = 0
    ordered = sorted(rows, key=lambda r: r.start)
    for row in ordered:
        assert row.start == end
        end += row.n_tokens
    ids = [r.doc_id for r in ordered if r.doc_id is not None]
    assert ids == sorted(ids)


def test_token_files_keep_ids_beside_nulls_and_places_of_repeated_ids(spark, tmp_path):
    rows = [(BIG_ID, "one two three"), (None, "four"), (7, "a"), (7, "b c d e f"), (7, None), (7, "a")]
    tokenizer = _tokenizer()
    path = str(tmp_path / "ids")
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, place int, ids string")
    token_files.write_token_files(docs.coalesce(1), tokenizer.to_str(), path)
    written = token_files.read_token_files(spark, path)
    placed = token_files.token_offsets(written.selectExpr("*", "cast(size(ids) as long) as n_tokens"), Workspace(spark, "test"))
    found = sorted(placed.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)) for doc_id, text in rows)
    in_files = [x for r in sorted(written.collect(), key=lambda r: (r.file, r.place)) for x in r.ids]
    assert all(in_files[r.start:r.start + r.n_tokens] == r.ids for r in found)


def test_archives_of_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for page_id, payload in pages:
        if page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    expected = Counter()
    for page_id, payload in pages:
        holder = first.get(payload) if len(payload) >= 100 else page_id
        revisit = holder is not None and holder != page_id
        expected[page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                 holder if revisit else None] += 1
    assert Counter(map(tuple, corpus_jobs.page_archives(spark, odd).collect())) == expected


def test_archives_keep_ids_beside_nulls(spark, tmp_path):
    html = "<p>" + "word " * 40
    rows = spark.createDataFrame([(BIG_ID, "u", html), (None, "u", html), (BIG_ID + 2, "v", html)],
                                 "page_id long, url string, html string").coalesce(1)
    index = warc.write_archives(rows, str(tmp_path / "w"))
    ids = {BIG_ID, None, BIG_ID + 2}
    assert {r.page_id for r in index.collect()} == ids
    assert {(r.page_id, r.refers_to) for r in warc.read_records(index).collect()} == {
        (BIG_ID, None), (None, BIG_ID), (BIG_ID + 2, BIG_ID)}


def test_columns_named_like_intermediate_ones_stay(spark):
    # The password is made up for this test.
    names = ["hex", "assign", "access", "known", "random", "rest", "_hit"]
    rows = spark.createDataFrame([("password = hunter22x", *names)], ["text", *names])
    found = secret_scan.scan_secrets(rows).first()
    assert [found[name] for name in names] == names and [s.kind for s in found.spans] == ["assign"]
    names = ["bytes_before", "rows_before", "tie", "given", "first"]
    rows = spark.createDataFrame([(None, 5, *names), (2, 9, *names)], "key long, size long, " + ", ".join(f"{n} string" for n in names))
    for table, count in ((rows, 2), (rows.limit(0), 0)):
        placed = sharding.assign_shards(table, 2)
        assert placed.columns == ["key", "size", *names, "range", "shard", "slot"]
        found = placed.collect()
        assert len(found) == count and all([r[name] for name in names] == names for r in found)
