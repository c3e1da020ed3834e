"""Licence notices against a plain search of all words."""

from __future__ import annotations

import re

from bytetally.llm import licence_scan
from bytetally.llm.corpus_jobs import LICENCE_PHRASES, licence_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(text):
    """Words, places of the fixed phrases, first, last and labels by the definition."""
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    places = [(i, label) for label, phrase in LICENCE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def _found(rows):
    return {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licence_report(rows).collect()}


def test_phrases_in_made_up_texts(spark):
    texts = [None, "", " \n", "under the MIT license", "Under the mit-LICENSE under the MIT License, Apache License (Version 2.0)",
             "cc by cc by-nc, CC BY NC", "é under the mit license ünder", "the mit license", "license " * 3000 + "cc by nc",
             "under the mit licensK", "under the mİt license", "under_the_mit_license"]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(0, None)], "doc_id long, text string")
    assert _found(rows) == {i: _expected(text) for i, text in enumerate(texts)}


def test_phrases_in_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    expected = {r.doc_id: _expected(r.text) for r in docs.collect()}
    assert _found(docs) == expected and any(n for _, n, *_ in expected.values())


def test_notices_with_changed_words(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.",
             "all rights under GNU General Public License version 2 only", "the general public of version 3",
             "Copyright: permission is hereby granted, free of charge, to every person obtaining a copy of this software",
             "Released under the MIT License.", "a license for the public"]
    rows = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, words string, hits int")
    found = {r.doc_id: (r.labels, r.score) for r in licence_report(rows).collect()}
    assert {i: labels for i, (labels, _) in found.items()} == {0: "gpl-3", 1: "gpl-2", 2: "", 3: "mit", 4: "mit", 5: ""}
    assert found[0][1] == 1 and 0 < found[3][1] < 1 and found[5][1] == 0
    assert licence_scan.scan_licences(rows, {}).columns == ["doc_id", "words", "hits", "n_words", "licences"]
    assert licence_scan.scan_licences(rows.limit(0), LICENCE_PHRASES).count() == 0
