"""Line, word and character statistics of whole texts, the input of quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import in_small_batches
from bytetally.llm.words import windows, word_hashes
from bytetally.llm.worker_tables import release

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_lines", "n_letters", "n_upper", "n_marks")


def _repeated_words(words: np.ndarray, width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs at least twice."""
    runs = windows(words, width)
    if not len(runs):
        return 0
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(times[place] > 1)
    for offset in range(width):
        covered[starts + offset] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    lines = text.split("\n")
    full = [line for line in lines if line.strip(SPACES)]
    codes = np.frombuffer(data, dtype=np.uint8)
    upper = int(((codes >= 65) & (codes <= 90)).sum())
    lower = int(((codes >= 97) & (codes <= 122)).sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(full) - len(set(full)), _repeated_words(words), len(text), len(full),
            upper + lower, upper, sum(map(text.count, "!?")))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``counts``; a column of that name is replaced."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for texts in batches:
            rows = np.array([text_counts(text.as_py()) for text in texts], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)

    return in_small_batches(docs).withColumn("counts", count("text"))
