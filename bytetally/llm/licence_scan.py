"""Licence notices in texts, found by an index of rare words and their positions.

Every notice is filed under its words of highest IDF, measured on the texts
themselves, with their positions in the notice. A text looks up only the words that
it shares with this index. Each hit says where the notice would have to start; where
hits agree, the notice's mandatory key phrase must stand at its place. Only DataFrame
functions run here, no Python on the executors, and texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label, mandatory key phrase and wording of common licence notices.
NOTICES = (
    ("agpl-3", "affero general public license", "under the terms of the GNU Affero General Public License, version 3"),
    ("apache-2", "apache license version 2", "Licensed under the Apache License, Version 2.0; you may not use this file "
     "except in compliance with the License"),
    ("boost-1", "boost software license", "Distributed under the Boost Software License, Version 1.0"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with "
     "or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution 4", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "licensed under a Creative Commons "
     "Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "creative commons attribution sharealike", "licensed under a Creative Commons "
     "Attribution-ShareAlike 4.0 International License"),
    ("gpl-2", "gnu general public license version 2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "gnu general public license version 3", "licensed under the GNU General Public License, version 3"),
    ("isc", "with or without fee is hereby granted", "Permission to use, copy, modify, and/or distribute this software "
     "for any purpose with or without fee is hereby granted"),
    ("lgpl-3", "gnu lesser general public license", "under the terms of the GNU Lesser General Public License, version 3"),
    ("mit", "the mit license", "Released under the MIT License"),
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person "
     "obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mpl-2", "mozilla public license", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain"),
)
RARE_WORDS = 4      # of a notice, under which it is filed
AGREEING = 2        # of them that must point to the same start

_GAPS = r"[\x00-/:-`{-\x7F]+"
_KELVIN = "\u212a"    # the only character besides K whose lower case is an ASCII letter


def text_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII; none for null."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(_KELVIN), F.lit("ĸ")))
    return F.array_remove(F.split(lower, _GAPS), "")


def _cut(text: str) -> list[str]:
    return [word for word in re.split(_GAPS, text.lower()) if word]


@dataclass
class Notice:
    """A wording to find; ``key`` must stand ``at`` words after its start."""

    label: str
    words: list[str]
    key: list[str]
    at: int
    exact: bool

    @classmethod
    def read(cls, label: str, key: str, text: str, exact: bool = False) -> Notice:
        words, key_words = _cut(text), _cut(key)
        at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
        return cls(label, words, key_words, at, exact)


def document_frequency(words: DataFrame, vocabulary: Iterable[str]) -> dict[str, int]:
    """In how many rows of ``words(words)`` each word of the small ``vocabulary`` occurs."""
    known = F.array_distinct(F.filter("words", lambda w: w.isin(*vocabulary)))
    return {row.word: row["count"] for row in words.select(F.explode(known).alias("word")).groupBy("word").count().collect()}


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once however often later expressions read it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _postings(notices: list[Notice], frequency: Mapping[str, int]) -> dict[str, list[tuple[int, int]]]:
    """For the rarest words of each notice, the notices that they file with their positions there.

    Words that no text holds can't be looked up, so they don't count.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        known = set(notice.words) & frequency.keys()
        rarest = sorted(known, key=lambda w: (frequency[w], w))[:1 if notice.exact else RARE_WORDS]
        for word in rarest:
            places = [i for i, other in enumerate(notice.words) if other == word]
            index.setdefault(word, []).extend((number, i) for i in (places[:1] if notice.exact else places))
    return index


def scan_licences(docs: DataFrame, phrases: Mapping[str, str], notices: Iterable[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licences``, in place of ``text``.

    ``phrases`` maps labels to phrases of which every place is listed; ``notices`` holds
    labels, key phrases and wordings that may stand in a text with some words changed.
    ``licences`` lists ``label``, ``start`` (a word's number, from 0; for a notice whose
    first words are missing it can be below 0), ``exact`` (one of ``phrases``) and
    ``share``, the part of the wording that stands in its place.

    Null and empty texts have no words. Columns called ``n_words`` or ``licences`` are
    replaced; all others stay, whatever their names.
    """
    templates = [Notice.read(label, text, text, exact=True) for label, text in phrases.items()]
    templates += [Notice.read(*notice) for notice in notices]
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_words", "licences")])
    rows = _once(docs.select(others.alias("row"), "text"), "words", text_words(F.col("text"))).drop("text")
    index = _postings(templates, document_frequency(rows.select("words"), {w for t in templates for w in t.words}))

    literal = lambda values: F.array(*map(F.lit, values))
    postings = F.create_map(*[x for word, found in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in found]))]).cast("map<string,array<struct<notice:int,at:int>>>")
    column = lambda value: F.array(*[value(t) for t in templates])
    table = F.struct(column(lambda t: F.lit(t.label)).alias("label"), column(lambda t: literal(t.words)).alias("words"),
                     column(lambda t: literal(t.key)).alias("key"), column(lambda t: F.lit(t.at)).alias("at"),
                     column(lambda t: F.lit(t.exact)).alias("exact"))

    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*index), i)), lambda i: i.isNotNull())
    rows = _once(rows, "places", places)
    starts = F.flatten(F.transform("places", lambda i: F.transform(
        postings[F.col("words")[i]], lambda p: F.struct(p["notice"].alias("notice"), (i - p["at"]).alias("start")))))
    rows = _once(rows, "hits", F.when(F.size("places") > 0, F.array_sort(starts)).otherwise(F.array().cast(
        "array<struct<notice:int,start:int>>")))

    hits = F.col("hits")
    first = lambda hit, i: (i == 0) | (F.get(hits, i - 1) != hit)
    enough = lambda hit, i: table["exact"][hit["notice"]] | (F.get(hits, i + (AGREEING - 1)) == hit)

    def stands(hit: Column) -> Column:
        start, key = hit["start"] + table["at"][hit["notice"]], table["key"][hit["notice"]]
        return (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size(key)) == key)

    def share(hit: Column) -> Column:
        wording = table["words"][hit["notice"]]
        right = F.filter(F.transform(wording, lambda w, i: F.when(hit["start"] + i >= 0, F.get("words", hit["start"] + i)) == w),
                         lambda same: same)
        return F.size(right) / F.size(wording)

    agreed = F.filter(F.filter(hits, lambda hit, i: first(hit, i) & enough(hit, i)), stands)
    found = F.transform(agreed, lambda hit: F.struct(
        table["label"][hit["notice"]].alias("label"), hit["start"].alias("start"),
        table["exact"][hit["notice"]].alias("exact"), share(hit).alias("share")))
    return _once(rows, "licences", found).select("row.*", F.size("words").cast("long").alias("n_words"), "licences")
