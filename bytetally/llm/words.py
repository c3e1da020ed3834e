"""Words and shingles of UTF-8 text as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Texts are
hashed in blocks cut at white space, so memory stays bounded for any length.
"""

from __future__ import annotations

import re

import numpy as np

BLOCK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2, ... modulo 2**64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, 1 << 14), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that the smallest ones are a random sample."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _blocks(data: bytes):
    start = 0
    while start < len(data):
        end = start + BLOCK
        if end < len(data):
            gap = _GAP.search(data, end)
            end = gap.start() if gap else len(data)
        yield data[start:end]
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of ``data``, in order; equal words have equal hashes."""
    found = []
    for block in _blocks(data):
        codes = np.frombuffer(block, dtype=np.uint8)
        space = np.ones(len(codes) + 2, dtype=bool)
        space[1:-1] = _SPACE[codes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[codes] * _power_table(_BASE, len(codes))[:len(codes)], out=sums[1:])
        inverse = _power_table(_INVERSE, len(codes) + 1)
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
    if not found:
        return np.zeros(0, dtype=np.uint64)
    return found[0] if len(found) == 1 else np.concatenate(found)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; none if there are fewer."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    for offset in range(width):
        total = total * np.uint64(_BASE) + words[offset:offset + count]
    return mix(total)


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of the lower-cased (A-Z) text.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    words = word_hashes(data.lower())
    if not len(words):
        return words
    return np.unique(windows(words, min(width, len(words))))
