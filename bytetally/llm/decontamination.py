"""Finding benchmark questions in a corpus, with other numbers and names too.

Texts become templates: numbers, names and units are replaced by typed
placeholders, other words are lower-cased and lose their punctuation. As capitals
don't always tell a name, every text is read with and without names. Windows of
template words are joined by hash to those of the benchmark. An item counts as
leaked where most of its words or a long quote of it stand in a document and its
slots are filled consistently: a value that the item repeats must be replaced by one value.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import in_small_batches
from bytetally.llm.words import windows
from bytetally.llm.worker_tables import kept_in_worker

WIDTH = 5
SHARE = 0.8         # of an item's words that must stand in a text
WHOLE = 8           # an item of up to so many words must stand there whole
QUOTE = 30          # or words in one unbroken quote of a longer item
LEAST_ORDINARY = 2  # words besides slots in a window where sentences may start with names
BLOCK_CHARS = 20_000_000    # benchmark text that is sent to the tasks at once
TOKENS_KEPT = 700_000
LEAKS = "array<struct<item_id: long, share: double, changed_slots: int>>"
_LEAKS = pa.list_(pa.struct({"item_id": pa.int64(), "share": pa.float64(), "changed_slots": pa.int32()}))
UNITS = set("""mm cm m km in ft mi mg g kg lb oz ml l s ms min h hr hrs hour hours minute minutes second seconds day days
week weeks month months year years percent dollar dollars euro euros cent cents meter meters metre metres kilometer
kilometers mile miles inch inches foot feet gram grams kilogram kilograms pound pounds liter liters litre litres mph kmh
degree degrees""".split())
NUMBER, UNIT, NAME = (np.uint64(n) for n in (1, 2, 3))
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|[^\W\d]*)")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


class Templates:
    """Template words of texts; each distinct word is analysed once."""

    def __init__(self) -> None:
        self._place: defaultdict = defaultdict(count().__next__)
        self._known = np.zeros(1 << 12, dtype=[("hash", np.uint64), ("capital", bool), ("ends", bool)])

    def _analyse(self, words: list[str], start: int) -> None:
        """Fill the table from ``start`` on; it doubles when full, so a text costs what is new in it."""
        rows = []
        for word in words:
            bare = _EDGES.sub("", word)
            number = _NUMBER.fullmatch(bare)
            if number:
                kind = int(NUMBER)
            elif bare.lower() in UNITS:
                kind = int(UNIT)
            else:
                kind = int.from_bytes(_digest(bare.lower()), "little")
            capital = not number and len(bare) > 1 and bare[0].isupper() and not bare.isupper()
            rows.append((kind, capital, word[-1] in ".!?:\"”»"))
        end = start + len(rows)
        if end > len(self._known):
            self._known = np.resize(self._known, max(end, 2 * len(self._known)))
        self._known[start:end] = rows

    def read(self, words: list[str]) -> list[np.ndarray]:
        """A hash per word in three readings; slots have the hash of their type.

        The first takes no word for a name, so it finds copies in other capitals.
        The second takes capitalised words inside a sentence for names, the third
        those that start one as well. Words in capitals only are ordinary words, as
        whole texts may be written so.
        """
        if len(self._place) > TOKENS_KEPT:
            self.__init__()
        known = len(self._place)
        places = np.fromiter(map(self._place.__getitem__, words), dtype=np.int64, count=len(words))
        new = len(self._place) - known
        if new:
            self._analyse(list(islice(reversed(self._place), new))[::-1], known)
        found = self._known[places]
        inside = np.zeros(len(words), dtype=bool)
        inside[1:] = ~found["ends"][:-1]
        return [found["hash"], np.where(found["capital"] & inside, NAME, found["hash"]),
                np.where(found["capital"], NAME, found["hash"])]


def _digest(word: str) -> bytes:
    import xxhash

    return xxhash.xxh64_digest(word.encode())


@kept_in_worker
def _templates() -> Templates:
    return Templates()


def _bare(word: str) -> str:
    return _EDGES.sub("", word).lower()


class Benchmark:
    """Items with the windows of all their readings in one sorted array, for joining by hash."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(item, text.split()) for item, text in items]
        self.templates = [_templates().read(words) for _, words in self.items]
        self.widths = sorted({min(WIDTH, len(words)) for _, words in self.items})
        rows = [np.zeros((4, 0), dtype=np.uint64)]
        for number, readings in enumerate(self.templates):
            width = min(WIDTH, len(readings[0]))
            for reading, template in enumerate(readings):
                found = windows(template, width)
                places = np.arange(len(found))
                if reading == 2:    # windows of hardly more than slots would fit any text
                    ordinary = np.concatenate([[0], np.cumsum(template > NAME)])
                    places = places[ordinary[width:] - ordinary[:-width] >= LEAST_ORDINARY]
                rows.append(np.stack([found[places], *(np.broadcast_to(np.uint64(x), len(places)) for x in (number, reading)),
                                      places.astype(np.uint64)]))
        hashes, item, reading, place = np.concatenate(rows, axis=1)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item, self.reading, self.place = (x[order].astype(np.int64) for x in (item, reading, place))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def _matches(self, readings: list[np.ndarray]) -> np.ndarray:
        """Rows of item, place in it, place in the text, and whether a word that starts a sentence is taken for a name."""
        rows = [np.zeros((4, 0), dtype=np.int64)]
        for width in self.widths:
            for reading, template in enumerate(readings):
                found = windows(template, width)
                at = np.flatnonzero(self.maybe[(found >> np.uint64(42)).astype(np.int64)])
                if not len(at):
                    continue
                first = np.searchsorted(self.hashes, found[at], "left")
                times = np.searchsorted(self.hashes, found[at], "right") - first
                hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                rows.append(np.stack([self.item[hit], self.place[hit], np.repeat(at, times),
                                      (self.reading[hit] == 2) | (reading == 2)]))
        return np.concatenate(rows, axis=1)

    def leaks(self, text: str | None) -> list[dict]:
        """Items that stand in ``text``, with the share of their words found."""
        words = (text or "").split()
        readings = _templates().read(words)
        matches = self._matches(readings)
        if not matches.shape[1]:
            return []
        matches = matches[:, np.argsort(matches[0], kind="stable")]
        leaked = []
        for group in np.split(matches, np.flatnonzero(np.diff(matches[0])) + 1, axis=1):
            item = int(group[0, 0])
            for reading, pairs in ((1, group[1:3, group[3] == 0]), (2, group[1:3])):
                share = self._share(item, pairs)
                changed = self._changed_slots(item, reading, words, readings[2], pairs) if share else None
                if changed is not None:
                    leaked.append({"item_id": self.items[item][0], "share": share, "changed_slots": changed})
                    break
        return leaked

    def _share(self, item: int, pairs: np.ndarray) -> float:
        """Share of the item's words in windows found, or 0 if that is too little for a leak."""
        length = len(self.items[item][1])
        width = min(WIDTH, length)
        covered = np.zeros(length, dtype=bool)
        for offset in range(width):
            covered[pairs[0] + offset] = True
        share = float(covered.mean())
        if share >= SHARE and covered.sum() >= min(length, WHOLE):
            return share
        if covered.sum() < QUOTE:
            return 0.0
        shift = pairs[1] - pairs[0]
        order = np.lexsort((pairs[0], shift))
        place, shift = pairs[0][order], shift[order]
        breaks = np.flatnonzero((np.diff(shift) != 0) | (np.diff(place) > 1)) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(place)) - 1
        return share if (place[ends] - place[starts]).max() + width >= QUOTE else 0.0

    def _changed_slots(self, item: int, reading: int, words: list[str], template: np.ndarray,
                       pairs: np.ndarray) -> int | None:
        """Slots filled otherwise than in the item, or None if one value became several.

        Each copy of the item in the text is looked at by itself; one consistent
        copy is enough.
        """
        original, slots = self.items[item][1], self.templates[item][reading]
        offsets = np.arange(min(WIDTH, len(slots)))
        best = None
        shifts, sizes = np.unique(pairs[1] - pairs[0], return_counts=True)
        for shift in shifts[2 * sizes >= sizes.max()].tolist():
            values: dict[str, set[str]] = {}
            found = np.unique(np.add.outer(pairs[0][pairs[1] - pairs[0] == shift], offsets))
            for place in found[slots[found] <= NAME].tolist():
                value, filled = _bare(original[place]), _bare(words[place + shift])
                if template[place + shift] == slots[place] or value == filled:
                    values.setdefault(value, set()).add(filled)
            if all(len(filled) == 1 for filled in values.values()):
                changed = sum(filled != {value} for value, filled in values.items())
                best = changed if best is None else min(best, changed)
        return best


def with_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items in each text.

    ``items`` needs ``item_id`` and ``text``; null and empty items match nothing.
    The benchmark reaches the tasks in blocks of up to ``BLOCK_CHARS`` characters,
    and every block is compared with every whole text. A column called ``leaks``
    is replaced; null texts have none.
    """
    spark = docs.sparkSession
    items = items.where("trim(text) != ''").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars * 5 // (BLOCK_CHARS * 4) + 1
    docs = in_small_batches(docs).withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = spark.sparkContext.broadcast([tuple(row) for row in some.collect()])
        docs = docs.withColumn("leaks", F.concat("leaks", _finder(rows)("text")))
    return docs


def _finder(rows: Broadcast):
    """A column function from texts to the leaks of one block of items."""

    @F.arrow_udf(LEAKS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = Benchmark(rows.value)
        for texts in batches:
            yield pa.array([benchmark.leaks(text.as_py()) for text in texts], _LEAKS)

    return find
