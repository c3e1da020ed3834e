"""Phrases of two to four words that occur together more often than apart.

Words are numbered by frequency, so a pair of neighbours is a cell in a table whose
corner near zero is crowded. Crowded tiles are counted as dense arrays that the
pair addresses directly, all others as sorted coordinates. Frequent pairs are then
numbered by frequency in their turn: two overlapping pairs side by side are a
phrase of three words, and so on. A phrase can't be frequent unless its parts are,
so each step counts only what can still matter, and all counts are exact.

Pairs leave a block as sorted, packed lists, one for each section of the table of all
pairs, and are summed and numbered section by section. A pair stands once in a block, so
the most frequent one adds no more to its section than one entry for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bytetally.llm.lookups import block_ids, gather, look_up, number_by
from bytetally.llm.staging import Workspace

LONGEST = 4             # words of a phrase
LEAST = 30              # occurrences of a phrase
ABSORBED = 80           # percent of a phrase's occurrences inside one longer phrase that make it redundant
NO_LANGUAGE = "und"
BLOCK = 1 << 20         # words of one language that are numbered together
TILE = 1 << 10          # ranks along one side of a tile
DENSE_SIDE = 4          # tiles along one side of the corner that may be dense
SALTS = 64
SECTION = 1 << 21       # words of the corpus for each section of the table of pairs
_SPREAD = np.uint64(0x9E3779B97F4A7C15)     # 2^64 over the golden ratio, for multiplicative hashing

_BREAK = b"."
_SEPARATORS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _SEPARATORS,
                        b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_SEPARATORS))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words of a UTF-8 text, with ``.`` wherever a phrase ends."""
    return text.translate(_FOLD).replace(b"\n", b" . ").split()


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)], dtype=np.int32), np.concatenate(values))


class _Words:
    """Words of one language as numbers in order of appearance; 0 is a break."""

    def __init__(self) -> None:
        self.number: defaultdict = defaultdict(count().__next__)
        self.number[_BREAK]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.number.__getitem__, words), dtype=np.int32, count=len(words)))
        self.parts.append(np.zeros(1, dtype=np.int32))
        self.size += len(words) + 1


def _cut_blocks(docs: DataFrame) -> DataFrame:
    """``(block, lang, words, counts, ids)``: the words of a block and its text as places in ``words``."""
    schema = "block long, lang string, words array<string>, counts array<long>, ids array<int>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, by_lang = block_ids(), {}

        def row(lang: str) -> pa.RecordBatch:
            words = by_lang.pop(lang)
            ids = np.concatenate(words.parts)
            texts = pa.array(list(words.number), pa.binary()).cast(pa.string())
            return pa.record_batch({
                "block": pa.array([next(blocks)], pa.int64()), "lang": pa.array([lang], pa.string()),
                "words": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts),
                "counts": _lists([np.bincount(ids, minlength=len(texts))]), "ids": _lists([ids])})

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = by_lang.setdefault(lang, _Words())
                words.add(split_words(text.as_py() or b""))
                if words.size >= BLOCK:
                    yield row(lang)
                elif len(by_lang) > 1 and sum(words.size for words in by_lang.values()) >= 4 * BLOCK:
                    yield row(max(by_lang, key=lambda name: by_lang[name].size))
        for lang in list(by_lang):
            yield row(lang)

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, schema)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ranks, as ``first << 32 | second``, and how often each occurs."""
    corner = TILE * DENSE_SIDE
    tile = np.where((first < corner) & (second < corner), first // TILE * DENSE_SIDE + second // TILE, DENSE_SIDE ** 2)
    filled = np.bincount(tile, minlength=DENSE_SIDE ** 2 + 1)
    codes, counts, sparse = [], [], np.ones(len(first), dtype=bool)
    for number in np.flatnonzero(filled[:-1] * 8 >= TILE * TILE):
        inside = tile == number
        sparse &= ~inside
        cells = np.bincount(first[inside] % TILE * TILE + second[inside] % TILE)
        full = np.flatnonzero(cells)
        codes.append((number // DENSE_SIDE * TILE + full // TILE) << 32 | (number % DENSE_SIDE * TILE + full % TILE))
        counts.append(cells[full])
    rest, times = np.unique(first[sparse] << 32 | second[sparse], return_counts=True)
    return np.concatenate([*codes, rest]), np.concatenate([*counts, times])


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their equal high bytes side by side."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


def _in_sections(pairs: np.ndarray, counts: np.ndarray, sections: int) -> list[dict]:
    """The pairs of a block, packed for each section of the table of all pairs."""
    section = ((pairs.astype(np.uint64) * _SPREAD) >> np.uint64(33)).astype(np.int64) % sections
    order = np.lexsort((pairs, section))
    numbers, starts = np.unique(section[order], return_index=True)
    return [{"section": number, "pairs": _pack_sorted(pairs[rows]), "counts": pack(counts[rows])}
            for number, rows in zip(numbers.tolist(), np.split(order, starts[1:]))]


def _rank_again(blocks: DataFrame, of_pairs: bool, sections: int) -> DataFrame:
    """Replace the words, or pairs of neighbours, of a block by their ranks and count the new pairs.

    ``blocks(block, ids, found)`` holds the ranks of what is frequent; the rest becomes
    0. Returns ``(block, ids, tiles)``, with the packed pairs and counts of each section.
    """
    tile = pa.struct({"section": pa.int64(), "pairs": pa.binary(), "counts": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column(1)[row].values.to_numpy().astype(np.int64)
                found = batch.column(2)[row].values
                if of_pairs:
                    keys = np.concatenate([_unpack_sorted(x.as_py()) for x in found.field("pairs")])
                    ranks = np.concatenate([unpack(x.as_py()) for x in found.field("ids")])
                    ids = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << 32 | ids[1:], 0)
                else:
                    keys, ranks = (found.field(name).to_numpy() for name in ("place", "id"))
                order = np.argsort(keys)
                keys, ranks = keys[order], ranks[order]
                place = np.minimum(np.searchsorted(keys, ids), len(keys) - 1)
                ids = np.where(keys[place] == ids, ranks[place], 0)
                both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
                pairs, counts = count_pairs(ids[both], ids[both + 1])
                yield pa.record_batch({"block": batch.column(0).slice(row, 1), "ids": _lists([ids.astype(np.int32)]),
                                       "tiles": pa.array([_in_sections(pairs, counts, sections)], pa.list_(tile))})

    return blocks.select("block", "ids", "found").mapInArrow(
        read, "block long, ids array<int>, tiles array<struct<section: long, pairs: binary, counts: binary>>")


def _sum_sections(blocks: DataFrame, least: int, sections: int) -> DataFrame:
    """The frequent pairs of each section, and for each block those that it holds.

    Returns ``(section, block, pairs, places, counts)``: one row a section without ``block``,
    whose ``places`` are the pairs, and a row with packed ``pairs`` for each block.
    """
    schema = pa.schema({"section": pa.int64(), "block": pa.int64(), "pairs": pa.binary(),
                        "places": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})

    def add(key: tuple, tiles: pa.Table) -> pa.Table:
        section = key[0].as_py()
        pairs = [_unpack_sorted(x.as_py()) for x in tiles["pairs"]]
        counts = np.concatenate([unpack(x.as_py()) for x in tiles["counts"]])
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)      # exact up to 2^53
        frequent = sums >= least
        rows = [(section, None, None, distinct[frequent], sums[frequent])]
        kept_pairs = np.split(frequent[place], np.cumsum([*map(len, pairs)])[:-1])
        for block, held, kept in zip(tiles["block"].to_pylist(), pairs, kept_pairs):
            if kept.any():
                rows.append((section, block, _pack_sorted(held[kept]), None, None))
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return (blocks.select("block", F.explode("tiles").alias("tile")).select("block", "tile.*").repartition(sections, "section")
            .groupBy("section").applyInArrow(add, "section long, block long, pairs binary, places array<long>, counts array<long>"))


def _send_back(frequent: DataFrame, ranked: DataFrame, sections: int, blocks: int) -> DataFrame:
    """``(block, found)``: the packed pairs of each block that are frequent, and their ranks."""
    schema = pa.schema({"block": pa.int64(), "pairs": pa.binary(), "ids": pa.binary()})

    def find(held: pa.Table, ranks: pa.Table) -> pa.Table:
        places, ids = ranks["place"].to_numpy(), ranks["id"].to_numpy()
        order = np.argsort(places)
        places, ids = places[order], ids[order]
        found = [pack(ids[np.searchsorted(places, _unpack_sorted(x.as_py()))]) for x in held["pairs"]]
        return pa.table([held["block"], held["pairs"], pa.array(found, pa.binary())], schema=schema)

    held = frequent.where("block is not null").select("section", "block", "pairs").repartition(sections, "section")
    ranks = ranked.select("section", "place", "id").repartition(sections, "section")
    found = held.groupBy("section").cogroup(ranks.groupBy("section")).applyInArrow(find, "block long, pairs binary, ids binary")
    return gather(found, ["pairs", "ids"], blocks)


def _join_parts(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Phrases one word longer than ``units``, from pairs of overlapping ones.

    ``heads`` and ``tails`` hold the counts of the phrase's first and last 1, 2, ... words.
    """
    left = units.select(F.col("id").alias("first"), "lang", "phrase", "heads")
    right = units.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
    return (pairs.withColumn("first", F.shiftright("place", 32)).withColumn("second", F.col("place").bitwiseAND(0xFFFFFFFF))
            .join(left, "first").join(right, "second")
            .select("id", "place", "first", "second", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n",
                    F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails")))


def frequent_phrases(docs: DataFrame, work: Workspace, least: int = LEAST) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and for 1 to 4 words the phrases that occur ``least`` times or more."""
    blocks = work.keep(_cut_blocks(docs), "blocks")
    asked = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
             .where("place > 0").select("block", "place", "lang", F.col("word.words").alias("word"), F.col("word.counts").alias("n")))
    totals = work.keep(asked.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    # words are dealt out once, for the sum and for what goes back to the blocks
    asked = work.keep(asked.withColumn("n", F.sum("n").over(Window.partitionBy("lang", "word"))).where(F.col("n") >= least), "frequent-1")
    ranked = number_by(asked.select("lang", "word", "n").distinct(), [F.desc("n"), F.xxhash64("lang", "word")], work, "ranked-1")
    counts = F.array("n")
    levels = [ranked.select("id", "lang", F.col("word").alias("phrase"), "n", counts.alias("heads"), counts.alias("tails"))]
    n_blocks = blocks.count()
    found = look_up(asked, ranked, ["lang", "word"], ["id"], n_blocks)
    sections = (totals.agg(F.sum("n")).first()[0] or 0) // SECTION + 1
    for length in range(2, LONGEST + 1):
        blocks = work.keep(_rank_again(blocks.select("block", "ids").join(found, "block"), length > 2, sections), f"blocks-{length}")
        frequent = work.keep(_sum_sections(blocks, least, sections), f"frequent-{length}")
        pairs = (frequent.where("block is null").select("section", F.explode(F.arrays_zip("places", "counts")).alias("pair"))
                 .select("section", F.col("pair.places").alias("place"), F.col("pair.counts").alias("n")))
        ranked = number_by(pairs, [F.desc("n"), F.xxhash64("place")], work, f"ranked-{length}")
        levels.append(work.keep(_join_parts(ranked, levels[-1]), f"phrases-{length}"))
        if length < LONGEST:
            found = _send_back(frequent, ranked, sections, n_blocks)
    return totals, levels


def _weakest_cut(length: int):
    """The lowest score of all cuts of a phrase, and the counts of the parts there.

    Products are decimals, as they may pass 64 bits.
    """
    def cut(k: int):
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.expr(f"cast(cast(n as decimal(20,0)) * 2000000 div "
                       f"(cast(heads[{k - 1}] as decimal(20,0)) + cast(tails[{length - k - 1}] as decimal(20,0))) as long)")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, length)]))


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)``.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; words are what
    blanks and tabs separate. A phrase scores two million times its count over the sum
    of the counts of its two parts, at the cut where that is lowest. Phrases that
    mostly occur inside a longer one are left out. Returns ``lang``, ``rank`` from 1,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, ``n`` words of
    the language, and ``score``.

    Null texts are empty, null languages are ``und``; other columns are ignored, and
    without frequent phrases the result is empty.
    """
    work = Workspace(docs.sparkSession, "collocations")
    totals, levels = frequent_phrases(docs, work, least)
    found = []
    for length, phrases in enumerate(levels[1:], 2):
        rows = phrases.withColumn("cut", _weakest_cut(length))
        if length < LONGEST:    # a phrase inside a much longer one is also inside one that is a word longer
            inside = (levels[length].select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("longer"))
                      .groupBy("id").agg(F.max("longer").alias("longer")))
            share = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * ABSORBED
            rows = rows.join(inside, "id", "left").where(F.col("longer").isNull() | ~share)
        found.append(rows.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    rows = reduce(DataFrame.unionByName, found).withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "salt"], ["lang"]):   # the best of each part first, as one language may hold most phrases
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return (rows.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
