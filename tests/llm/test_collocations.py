"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from bytetally.llm import collocations


def _expected(rows, top, least):
    """All phrases of all languages, counted and ranked by the definition."""
    counts, result = {}, []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        n = sum(a for p, a in found.items() if len(p) == 1)
        inside = {q for p, b in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  for q in [p[i:i + k]] if 100 * b >= 80 * found[q]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        result += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_phrases_of_made_up_texts(spark, monkeypatch):
    """Ties, fixed phrases, overlaps, odd white space, nulls, an empty text and a clashing column."""
    monkeypatch.setattr(collocations, "BLOCK", 900)
    monkeypatch.setattr(collocations, "SECTION", 2000)
    rng = random.Random(2)
    vocabulary = ["the", "of", "a b", "New York", "é ü", "x x x", "in the long run", ".", ", ", "\n", "\t", "Z\rz", "in the", "ß"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(vocabulary, k=60))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("fr", "only a few words"), ("en", "x " * 500)] + rows[:3]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    for top in (2000, 7):
        found = sorted(map(tuple, collocations.collocations(table, top, 12).collect()))
        assert found == _expected(rows, top, 12)
    assert len(found) == 21


def test_phrases_of_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert found == _expected([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 2000, 30) and found


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_packed_numbers_come_back():
    for numbers in ([], [0], [2 ** 62, -1, 7, 7]):
        assert collocations.unpack(collocations.pack(np.array(numbers, dtype=np.int64))).tolist() == numbers


def test_dense_tiles_count_like_sorted_pairs():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.geometric(0.002, 400_000), 5000).astype(np.int64) for _ in range(2))
    found = dict(zip(*map(np.ndarray.tolist, collocations.count_pairs(first, second))))
    assert found == Counter((first << 32 | second).tolist())
