"""Which tokens of one tokenizer go with which tokens of another.

Two tokenizers cut the same bytes at different places; where both cut, their tokens
are linked. Both encode a text word by word, so each distinct piece of a block of
texts is aligned once, as a small document of its own: its tokens are flattened with
the number of their piece, running sums give the bytes at which they end, and a hash
join on piece and end finds the common cuts. Links are counted per block with Arrow
and added up by Spark, and the sums go back to the blocks that asked for them.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.llm.lookups import block_ids, look_up
from bytetally.llm.pieces import split_pieces, take_runs
from bytetally.llm.staging import Workspace
from bytetally.llm.worker_tables import kept_in_worker

BLOCK = 1 << 21         # characters of text whose links are counted together
SECTION = 50_000        # characters that a tokenizer gets at once
_FIRST = " a"           # stands before the pieces of a section, as texts begin with a space
_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_DOC_NAMES = [field.split()[0] for field in _DOC.split(", ")]


class Tokenizer:
    """Ids of a text and the bytes of each id."""

    def __init__(self, encode, tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.names = [str(number).encode() for number in range(len(tokens))]

    def read(self, text: str) -> np.ndarray | None:
        """The ids of ``text``, or None if their bytes are not those of the text."""
        ids = self.encode(text)
        return np.array(ids, dtype=np.int64) if b"".join(map(self.tokens.__getitem__, ids)) == text.encode() else None


def byte_level_tokenizer(content: str) -> Tokenizer:
    """A byte-level tokenizer of the tokenizers library, from its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer as Library

    tokenizer = Library.from_str(content)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token)
    return Tokenizer(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, tokens)


def piece_tokenizer(content: bytes) -> Tokenizer:
    """A tokenizer of the sentencepiece library, from its model file; it adds the first space itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
              for number, piece in ((number, model.id_to_piece(number)) for number in range(model.get_piece_size()))]
    return Tokenizer(lambda text: model.encode(text[1:], num_threads=1), tokens)


def _sections(pieces: list[str]) -> Iterator[list[int]]:
    """Places of pieces that may be encoded in one text; blanks at the end of a text stay alone."""
    some, size = [], 0
    for place, piece in enumerate(pieces):
        if piece[-1].isspace():
            yield [place]
            continue
        some.append(place)
        size += len(piece)
        if size >= SECTION:
            yield some
            some, size = [], 0
    if some:
        yield some


def _read_section(pieces: list[str], places: list[int], a: Tokenizer, b: Tokenizer):
    """``(places, ids of a, ids of b)`` of a section, cut in halves until what can't be read stands alone."""
    text = _FIRST + "".join(pieces[place] for place in places)
    ids = a.read(text), b.read(text)
    if ids[0] is not None and ids[1] is not None:
        yield places, *ids
    elif len(places) > 1:
        half = len(places) // 2
        yield from _read_section(pieces, places[:half], a, b)
        yield from _read_section(pieces, places[half:], a, b)


def _tokens(name: str, sections: list, which: int, tokenizer: Tokenizer, sizes: np.ndarray) -> pa.Table:
    """A row per token: its piece, the byte of the piece at which it ends, and its id."""
    flat = np.concatenate([section[which] for section in sections])
    ends = np.cumsum(tokenizer.sizes[flat])
    lengths = [np.concatenate([[len(_FIRST)], sizes[section[0]]]) for section in sections]
    piece_ends = np.cumsum(np.concatenate(lengths))
    pieces = np.concatenate([np.concatenate([[-1], section[0]]) for section in sections])
    place = np.searchsorted(piece_ends, ends)
    real = pieces[place] >= 0
    starts = piece_ends - np.concatenate(lengths)
    return pa.table({"piece": pieces[place][real], "end": (ends - starts[place])[real], name: flat[real],
                     f"{name}_row": np.arange(real.sum())})


class Alignment:
    """Pieces of texts with their tokens: ``n_a``, ``n_b`` and ``n_links`` per piece, -1 if they can't be read.

    ``links`` holds the linked ids of one piece after another as ``a << 32 | b``, and
    ``written`` the piece's groups of ids as text, each with a semicolon at its end.
    """

    def __init__(self, pieces: list[str], a: Tokenizer, b: Tokenizer) -> None:
        self.n_a = self.n_b = self.n_links = np.full(len(pieces), -1)
        self.links = np.zeros(0, dtype=np.int64)
        self.written = pa.array([b""] * len(pieces), pa.large_binary())
        sections = [read for places in _sections(pieces) for read in _read_section(pieces, places, a, b)]
        if not sections:
            return
        sizes = np.fromiter((len(piece.encode()) for piece in pieces), dtype=np.int64, count=len(pieces))
        known = np.zeros(len(pieces), dtype=bool)
        known[np.concatenate([places for places, *_ in sections])] = True
        first, second = (_tokens(name, sections, which, tokenizer, sizes) for name, which, tokenizer in (("a", 1, a), ("b", 2, b)))
        links = first.join(second, ["piece", "end"], join_type="inner").sort_by([("a_row", "ascending"), ("b_row", "ascending")])
        column = lambda table, name: table[name].to_numpy()
        per_piece = lambda table: np.where(known, np.bincount(column(table, "piece"), minlength=len(pieces)), -1)
        self.n_a, self.n_b, self.n_links = per_piece(first), per_piece(second), per_piece(links)
        order = np.argsort(column(links, "piece"), kind="stable")
        self.links = (column(links, "a") << 32 | column(links, "b"))[order]
        self.written = self._write(first, second, links, a, b, len(pieces))

    @staticmethod
    def _write(first: pa.Table, second: pa.Table, links: pa.Table, a: Tokenizer, b: Tokenizer, pieces: int) -> pa.Array:
        """The groups of each piece: ids of the first tokenizer, a bar, ids of the second."""
        last_a, last_b = (np.unique(links[name].to_numpy()) for name in ("a_row", "b_row"))
        ids_a, ids_b = first["a"].to_numpy(), second["b"].to_numpy()
        ends_a, ends_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        # A token's row among all is its own row and what the other side has in the groups before it.
        rows_a = np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]
        rows_b = np.arange(len(ids_b)) + (last_a + 1)[group_b]
        names = [x + end for tokenizer, ends in ((a, b",|"), (b, b",;")) for end in map(bytes, zip(ends)) for x in tokenizer.names]
        codes = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64)
        codes[rows_a] = ids_a + len(a.names) * ends_a
        codes[rows_b] = ids_b + len(b.names) * ends_b + 2 * len(a.names)
        piece = np.zeros(len(codes), dtype=np.int64)
        piece[rows_a], piece[rows_b] = first["piece"].to_numpy(), second["piece"].to_numpy()
        text = pa.array(names, pa.large_binary()).take(pa.array(codes))
        order = np.argsort(piece, kind="stable")
        text = text.take(pa.array(order))
        tokens = np.concatenate([[0], np.cumsum(np.bincount(piece, minlength=pieces))])
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:][tokens]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), pieces, [None, pa.py_buffer(offsets), text.buffers()[2]])


@kept_in_worker
def _tokenizers(byte_level: str, pieces: bytes) -> tuple[Tokenizer, Tokenizer]:
    return byte_level_tokenizer(byte_level), piece_tokenizer(pieces)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, by a running sum cut at the ends of the runs."""
    ends = np.cumsum(lengths)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - lengths]


def _list(values) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _align_block(doc_ids: list, places: list[np.ndarray], number: dict, block: int, a: Tokenizer, b: Tokenizer) -> pa.RecordBatch:
    """One row for the documents whose pieces are ``places`` in ``number``."""
    found = Alignment([piece[0] if isinstance(piece, tuple) else " " + piece for piece in number], a, b)
    readable = [len(some) > 0 and found.n_a[some].min() >= 0 for some in places]
    places = [some if ok else some[:0] for some, ok in zip(places, readable)]
    lengths, flat = np.fromiter(map(len, places), dtype=np.int64), np.concatenate(places)
    written = found.written.take(pa.array(flat))
    content, offsets = memoryview(written.buffers()[2] or b""), np.frombuffer(written.buffers()[1], dtype=np.int64)
    ends = np.cumsum(lengths)
    digests = [hashlib.sha256(content[offsets[end - length]:offsets[end] - 1]).hexdigest() if length else ""
               for end, length in zip(ends.tolist(), lengths.tolist())]
    n_links = _sums(found.n_links[flat], lengths)
    docs = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), *(pa.array(_sums(x[flat], lengths)) for x in (found.n_a, found.n_b)),
         pa.array(n_links), pa.array(n_links), pa.array(digests, pa.string())], _DOC_NAMES)
    per_piece = np.maximum(found.n_links, 0)
    times = np.repeat(np.bincount(flat, minlength=len(per_piece)), per_piece)
    pairs = (pa.table({"pair": found.links, "n": times}).group_by("pair").aggregate([("n", "sum")])
             .filter(pc.field("n_sum") > 0).combine_chunks())
    named = pairs["pair"].combine_chunks()
    link = pc.fill_null(pc.index_in(pa.array(found.links), named), -1)
    return pa.record_batch({
        "block": pa.array([block], pa.int64()), "docs": _list(docs), "lengths": _list(lengths), "places": _list(flat),
        "links": _list(link.cast(pa.int32())), "n_links": _list(per_piece), "pairs": _list(named),
        "counts": _list(pairs["n_sum"].combine_chunks())})


def _align_blocks(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """A row per block: its documents, their pieces, the links of each piece and the count of each pair of ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)     # a task has one core
        tokenizers, blocks = _tokenizers(byte_level, pieces), block_ids()
        doc_ids, places, number, size = [], [], defaultdict(count().__next__), 0

        def row() -> pa.RecordBatch:
            nonlocal doc_ids, places, number, size
            done = _align_block(doc_ids, places, number, next(blocks), *tokenizers)
            doc_ids, places, number, size = [], [], defaultdict(count().__next__), 0
            pa.default_memory_pool().release_unused()
            return done

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                some = split_pieces(" " + text) if text else []
                doc_ids.append(doc_id)
                places.append(np.fromiter(map(number.__getitem__, some), dtype=np.int32, count=len(some)))
                size += len(text or "")
                if size >= BLOCK:
                    yield row()
        if doc_ids:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(read, (
        f"block long, docs array<struct<{_DOC}>>, lengths array<long>, places array<int>, links array<int>, "
        "n_links array<long>, pairs array<long>, counts array<long>"))


def _score_documents(blocks: DataFrame) -> DataFrame:
    """A row per document, with the corpus counts in ``found`` added up over its links."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs, lengths, places, links, n_links, found = (column[row].values for column in batch.columns)
                lengths, places, links, n_links = (x.to_numpy() for x in (lengths, places, links, n_links))
                values = []
                for name in ("n", "best"):
                    of_pair = np.zeros(len(found) + 1, dtype=np.int64)      # the last one is for links of unread texts
                    of_pair[found.field("place").to_numpy()] = found.field(name).to_numpy()
                    values.append(_sums(_sums(of_pair[links], n_links)[places], lengths))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), *map(pa.array, values)],
                                                 _DOC_NAMES + ["count_sum", "n_best"])

    return blocks.select("docs", "lengths", "places", "links", "n_links", "found").mapInArrow(
        read, _DOC + ", count_sum long, n_best long")


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Tokens and links of each text of ``docs(doc_id, text)`` under two tokenizers.

    ``byte_level`` is the content of a JSON file of the tokenizers library and gets a
    space before the text, ``pieces`` that of a sentencepiece model, which adds one.
    Returns per row ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` between
    common cuts, ``n_links``, ``n_best`` (links that no other partner of the second
    token beats in the corpus), ``count_sum`` (over links, how often the corpus links
    that pair) and ``groups_sha256``, a digest of the ids in their groups.

    Null and empty texts, and texts that a tokenizer alters, have no tokens: zeros and
    an empty digest. Repeated and null ids are kept; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "alignment")
    blocks = work.keep(_align_blocks(docs, byte_level, pieces), "blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    asked = asked.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    total = work.keep(asked.groupBy("pair").agg(F.sum("n").alias("n")), "pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = total.groupBy("b").agg(F.max("n").alias("highest"))
    facts = total.join(highest, "b").withColumn("best", (F.col("n") == F.col("highest")).cast("long"))
    found = look_up(asked.select("block", "place", "pair"), facts, ["pair"], ["n", "best"], blocks.count())
    none = F.array().cast("array<struct<place:int,n:bigint,best:bigint>>")
    return _score_documents(blocks.join(found, "block", "left").withColumn("found", F.coalesce("found", none)))
