"""Linked tokens against the two libraries on whole texts and a plain comparison of ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from bytetally.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _expected(rows, files):
    a, b = token_alignment.byte_level_tokenizer(files[0]), token_alignment.piece_tokenizer(files[1])
    links, docs = defaultdict(Counter), []
    for doc_id, text in rows:
        sides = [a.read(" " + text), b.read(" " + text)] if text else [None]
        if any(ids is None for ids in sides):
            docs.append((doc_id, 0, 0, [], ""))
            continue
        ends = []
        for ids, tokenizer in zip(sides, (a, b)):
            place, found = 0, {}
            for number, token in enumerate(ids.tolist()):
                place += len(tokenizer.tokens[token])
                found[place] = (number, token)
            ends.append(found)
        common = [(ends[0][end], ends[1][end]) for end in ends[0] if end in ends[1]]
        groups, before = [], (0, 0)
        for (i, x), (j, y) in common:
            groups.append("|".join(",".join(map(str, ids[start:end + 1].tolist())) for ids, start, end in zip(sides, before, (i, j))))
            before = i + 1, j + 1
            links[y][x] += 1
        docs.append((doc_id, len(sides[0]), len(sides[1]), [(x, y) for (_, x), (_, y) in common],
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return sorted(((doc_id, n_a, n_b, len(found), len(found), sum(links[y][x] == max(links[y].values()) for x, y in found),
                    sum(links[y][x] for x, y in found), digest) for doc_id, n_a, n_b, found, digest in docs), key=str)


def _found(docs, files):
    rows = token_alignment.align_tokens(docs, *files)
    return sorted(map(tuple, rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
                      .collect()), key=str)


def test_odd_texts(spark, files, monkeypatch):
    """White space of all kinds, special strings, broken words, and texts that a tokenizer alters."""
    monkeypatch.setattr(token_alignment, "BLOCK", 400)
    texts = [None, "", " ", "  \n ", "a", "Hello world", " Hello  world \n", "tab\tand\x0bfeed\r\n  more", "<|endoftext|> <s> </s> <0x41>",
             "under▁score", "ﬁne Å é ñ 漢字 🙂🙂", "it's we'll 12345 3.14", "x" * 3000, "a\x1cb !\x1c c  d", "nul \0 byte", "no\xa0break　space  ",
             "word. " * 200]
    rng = random.Random(1)
    texts += ["".join(rng.choices("ab é'!\n \t9漢", k=60)) for _ in range(40)]
    rows = [*enumerate(texts), (None, "Hello world"), (5, "Hello world")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_a int")
    assert _found(docs, files) == _expected(rows, files)


def test_documents(spark, files, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    found = _found(docs, files)
    assert found == _expected([tuple(row) for row in docs.collect()], files) and len({row[-1] for row in found}) > 500


def test_no_documents(spark, files):
    assert _found(spark.createDataFrame([], "doc_id long, text string"), files) == []
