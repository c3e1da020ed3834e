"""Encoding texts piece by piece, so that a tokenizer sees each piece once.

Byte-level tokenizers split a text into words, each with its leading space, and
encode every word by itself. A text can therefore be cut wherever a space
follows a character that isn't white, and a piece that was encoded before needs no
tokenizer again. The table of known pieces is emptied when full, so memory is
bounded whatever the vocabulary of the corpus.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, islice

import numpy as np

TABLE_SIZE = 250_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")     # spaces only, as tokenizers don't take all that Python calls white for white


def split_pieces(text: str) -> list[str | tuple[str]]:
    """Pieces of ``text`` that a byte-level tokenizer encodes independently.

    A plain string stands for a space and the string, which spares a copy of
    nearly every piece; a tuple holds a piece as it is.
    """
    if _SPACE_AFTER_SPACE.search(text):
        return [(piece,) for piece in _CUT.split(text)]
    pieces = text.split(" ")
    if pieces[0]:
        pieces[0] = (pieces[0],)
        return pieces
    return pieces[1:]


_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"             # of ASCII, without the apostrophe of contractions
_WORD_OR_REST = re.compile(
    rf"[ \n]?[{_LETTERS}]++(?=[{_MARKS}]*+(?:[ \n]|\Z))"
    r"|\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+\Z")


def split_words(text: str) -> list[str]:
    """Pieces of ``text``, cut before spaces and line feeds and between a word and the marks after it.

    Words repeat far more often than words with their punctuation. The cuts suit
    tokenizers that keep letters and marks apart, as GPT-2's pattern does.
    """
    return _WORD_OR_REST.findall(text)


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class IdTable:
    """Token ids of strings, asked for once and then looked up.

    ``encode`` takes a list of new keys and returns their ids in one array and the
    number of ids of each key. The table is emptied once it holds ``size`` keys.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], size: int = TABLE_SIZE) -> None:
        self._encode = encode
        self._size = size
        self._forget()

    def _forget(self) -> None:
        self._place: defaultdict = defaultdict(count().__next__)  # numbers new keys in order
        self._ids = np.zeros(0, dtype=np.uint32)
        self._lengths = np.zeros(0, dtype=np.int64)

    def look_up(self, lists: Iterable[list]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each list of keys, all its ids and the number of ids of each key."""
        if len(self._place) >= self._size:
            self._forget()
        known = len(self._place)
        number = self._place.__getitem__
        places = [np.fromiter(map(number, keys), dtype=np.int64, count=len(keys)) for keys in lists]
        new = list(islice(self._place, known, None))
        if new:
            ids, lengths = self._encode(new)
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._lengths = np.concatenate([self._lengths, lengths])
        starts = np.cumsum(self._lengths) - self._lengths
        return [(take_runs(self._ids, starts[p], self._lengths[p]), self._lengths[p]) for p in places]


class PieceEncoder:
    """Turns texts into token ids with ``encode``, which gets each new piece once."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self._table = IdTable(lambda pieces: encode(
            [piece[0] if isinstance(piece, tuple) else " " + piece for piece in pieces]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, as unsigned 32-bit integers."""
        return [ids for ids, _ in self._table.look_up(map(split_pieces, texts))]


def in_groups(texts: Iterable, characters: int = 1 << 20):
    """``texts`` (or other sequences) in runs of about so many characters, to bound what is done at once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
