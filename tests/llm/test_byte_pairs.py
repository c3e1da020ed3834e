"""Byte pairs against the tiktoken library, and decoding back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from bytetally.llm import byte_pairs


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as file:
        return file.read()


def _check(docs, rank_file):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(rank_file), special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    rows = docs.collect()
    found = byte_pairs.encode_texts(docs.select("doc_id", "text"), rank_file, ("ids", "n_tokens", "ids_sha256", "decoded_sha256", "intact"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(r.doc_id, ids, len(ids), digest(" ".join(map(str, ids)).encode()), digest((r.text or "").encode()), True)
         for r in rows for ids in [library.encode_ordinary(r.text or "")]], key=str)


def test_odd_texts(spark, rank_file):
    """A word of 10,000 letters, white space of all kinds, special strings, and ids that floats can't hold."""
    rng = random.Random(3)
    texts = [None, "", " ", "a", "  two  spaces \n\n", "it's we'll\t12345", "<|endoftext|>", "漢字 é 🙂", "a\x1cb !\x1c  c", "no\xa0break　x",
             "".join(rng.choices("abcdefgh", k=10_000)), "ab" * 3000, *("".join(rng.choices("ab é'!\n \t9漢", k=80)) for _ in range(60))]
    rows = [(9007199254740993 + i, text) for i, text in enumerate(texts)] + [(None, "a"), (None, "a")]
    _check(spark.createDataFrame(rows, "doc_id long, text string"), rank_file)


def test_documents(spark, rank_file, odd):
    _check(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"), rank_file)


def test_clashing_columns_and_no_rows(spark, rank_file):
    rows = spark.createDataFrame([("x", "hello", 3.5)], "ids string, text string, word double")
    found = byte_pairs.encode_texts(rows, rank_file)
    assert found.columns == ["word", "ids"] and found.first().word == 3.5
    assert byte_pairs.encode_texts(rows.limit(0), rank_file).count() == 0
