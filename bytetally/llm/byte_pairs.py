"""Byte-level BPE encoding and decoding as relational queries.

Each Spark task runs DuckDB in its own process. Encoding keeps a row for every
token position of every new word. A recursive query joins neighbouring positions
to the merge table and contracts the leftmost pair of minimum rank in each word,
until no pair is left to merge. Decoding joins ids to the vocabulary and
aggregates their bytes in order. A word that was encoded before is looked up.
"""

from __future__ import annotations

import base64
import hashlib
import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from bytetally.llm.pieces import IdTable, PieceEncoder, in_groups, take_runs
from bytetally.llm.staging import in_small_batches
from bytetally.llm.worker_tables import kept_in_worker

#: The split pattern published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: ``words(word, symbols)`` holds the ids of the bytes of each word. A step looks up
#: every pair of neighbours and merges the pair of lowest rank, the leftmost of equal
#: ones; rank and place are packed into one number (1099511627776 is 2 to the 40th).
ENCODE_SQL = """
WITH RECURSIVE steps(word, symbols) AS (
    SELECT word, symbols FROM words
    UNION ALL
    SELECT s.word, s.symbols[:best % 1099511627776 - 1] || [best // 1099511627776]
                   || s.symbols[best % 1099511627776 + 2:]
    FROM steps s JOIN (
        SELECT word, min(m.id * 1099511627776 + p.place) AS best
        FROM (SELECT word, unnest(range(1, len(symbols))) AS place,
                     unnest(symbols[:-2]) AS first, unnest(symbols[2:]) AS second FROM steps) p
        JOIN merges m ON m.pair = p.first * 4294967296 + p.second
        GROUP BY word
    ) b USING (word)
)
SELECT word, arg_min(symbols, len(symbols)) AS ids FROM steps GROUP BY word ORDER BY word
"""
#: The same for long words: only the last state of each is kept, which is slower but bounds the memory.
ENCODE_LONG_SQL = (ENCODE_SQL.replace("steps(word, symbols) AS", "steps(word, symbols) USING KEY (word) AS")
                   .replace("UNION ALL", "UNION"))
LONG = 400              # bytes of a word
AT_ONCE = 1 << 19       # bytes to encode or ids to decode in one query

DECODE_SQL = """
SELECT t.doc, array_to_string(list(v.hex ORDER BY t.place), '') AS hex
FROM (SELECT doc, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM lists) t
JOIN vocabulary v USING (id)
GROUP BY t.doc
"""


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


def _take(values: pa.Array, places: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of ``values[places]`` one after another, and where each ends."""
    taken = values.take(pa.array(places))
    return memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], dtype=np.int64)[1:]


class Codec:
    """Encodes and decodes with the tables of one rank file; a worker keeps what it learnt."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        import duckdb
        import regex

        self._ranks = ranks = read_ranks(rank_file)
        self._split = regex.compile(pattern)
        self._duckdb = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": tempfile.gettempdir()})
        self._duckdb.execute("SET preserve_insertion_order = false")
        pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        self._fill("merges", {name: np.array(column) for name, column in zip(("pair", "id"), zip(*pairs))})
        self._fill("vocabulary", {"id": pa.array(ranks.values(), pa.int32()), "hex": [token.hex() for token in ranks]})
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._names = pa.array([b"%d " % rank for rank in range(max(ranks.values()) + 1)], pa.large_binary())
        self._words = IdTable(self._encode_words)
        self._pieces = PieceEncoder(self._encode_pieces)

    def _fill(self, name: str, columns: dict) -> None:
        self._duckdb.register("given", pa.table(columns))
        self._duckdb.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._duckdb.unregister("given")

    def _contract(self, places: np.ndarray, words: list[bytes], sql: str) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([0, *map(len, words)])
        symbols = self._of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        self._duckdb.register("words", pa.table({"word": places, "symbols": pa.LargeListArray.from_arrays(ends, symbols)}))
        found = self._duckdb.sql(sql).to_arrow_table()["ids"].combine_chunks()
        return found.flatten().to_numpy(), found.value_lengths().to_numpy()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array and the number of each."""
        data = [word.encode() for word in words]
        whole = np.fromiter((self._ranks.get(word, -1) for word in data), dtype=np.int64, count=len(data))
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        ids, lengths = [whole], np.ones(len(data), dtype=np.int64)
        starts = np.arange(len(data))
        for chosen, sql in ((sizes < LONG, ENCODE_SQL), (sizes >= LONG, ENCODE_LONG_SQL)):
            rest = np.flatnonzero(chosen & (whole < 0))
            for some in in_groups([data[i] for i in rest], AT_ONCE):
                now, rest = rest[:len(some)], rest[len(some):]
                before = sum(map(len, ids))
                merged, lengths[now] = self._contract(now, some, sql)
                starts[now] = before + np.cumsum(lengths[now]) - lengths[now]
                ids.append(merged)
        return take_runs(np.concatenate(ids), starts, lengths), lengths

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._split.findall(piece) for piece in pieces]
        ids, lengths = self._words.look_up([[word for some in found for word in some]])[0]
        ends = np.cumsum([len(some) for some in found])
        return ids, np.diff(np.cumsum(lengths)[ends - 1], prepend=0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        return self._pieces.encode(texts)

    def decode(self, lists: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for; long lists are decoded in parts."""
        parts = [(doc, ids[start:start + AT_ONCE]) for doc, ids in enumerate(lists) for start in range(0, len(ids), AT_ONCE)]
        decoded = []
        for some in in_groups([ids for _, ids in parts], AT_ONCE):
            ends = np.cumsum([0, *map(len, some)])
            self._duckdb.register("lists", pa.table({
                "doc": range(len(some)), "ids": pa.LargeListArray.from_arrays(ends, np.concatenate(some).view(np.int32))}))
            decoded += [bytes.fromhex(text) for _, text in sorted(self._duckdb.execute(DECODE_SQL).fetchall())]
        texts = [[] for _ in lists]
        for (doc, _), part in zip(parts, decoded):
            texts[doc].append(part)
        return [b"".join(some) for some in texts]

    def id_digests(self, lists: list[np.ndarray]) -> list[str]:
        """SHA-256 of the decimal ids of each list, joined by spaces."""
        content, ends = _take(self._names, np.concatenate(lists))
        last = np.cumsum([len(ids) for ids in lists])
        stops = np.concatenate([[0], ends])[last].tolist()
        return [hashlib.sha256(content[start:max(start, stop - 1)]).hexdigest() for start, stop in zip([0, *stops], stops)]


@kept_in_worker
def _codec(rank_file: str, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


#: What can be returned about each text, with its types in Spark and Arrow.
_OUTPUTS = {
    "ids": (ArrayType(IntegerType()), pa.list_(pa.int32())),
    "n_tokens": (LongType(), pa.int64()),
    "ids_sha256": (StringType(), pa.string()),
    "decoded_sha256": (StringType(), pa.string()),
    "intact": (BooleanType(), pa.bool_()),
}


def _outputs(codec: Codec, texts: list[str], names: Sequence[str]) -> list[pa.Array]:
    lists = codec.encode(texts)
    decoded = codec.decode(lists) if {"decoded_sha256", "intact"} & set(names) else []
    values = {
        "ids": lambda: pa.ListArray.from_arrays(np.cumsum([0, *map(len, lists)], dtype=np.int32), np.concatenate(lists).view(np.int32)),
        "n_tokens": lambda: [len(ids) for ids in lists],
        "ids_sha256": lambda: codec.id_digests(lists),
        "decoded_sha256": lambda: [hashlib.sha256(data).hexdigest() for data in decoded],
        "intact": lambda: [data == text.encode() for data, text in zip(decoded, texts)],
    }
    return [pa.array(values[name](), _OUTPUTS[name][1]) for name in names]


def encode_texts(docs: DataFrame, rank_file: str, outputs: Sequence[str] = ("ids",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``outputs`` about each whole text in place of ``text``.

    ``rank_file`` is the content of a rank file; it travels with the tasks. Each match
    of ``pattern`` is encoded by itself, without special tokens. Outputs are ``ids``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces),
    ``decoded_sha256`` (of the bytes that the ids decode to) and ``intact`` (whether
    those are the text). All are computed in one task, so ids leave it only if asked for.

    Null texts are empty. Columns named like an output are replaced; all others stay.
    """
    kept = in_small_batches(docs).select(*[c for c in docs.columns if c not in (*outputs, "text")], "text")
    names = [*kept.columns[:-1], *outputs]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in batches:
            done = 0
            for texts in in_groups(text.as_py() or "" for text in batch.column(batch.num_columns - 1)):
                others = batch.slice(done, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, *_outputs(codec, texts, outputs)], names)
                done += len(texts)

    added = [StructField(name, _OUTPUTS[name][0]) for name in outputs]
    return kept.mapInArrow(read, StructType([*kept.schema.fields[:-1], *added]))
