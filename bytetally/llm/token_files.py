"""Token ids in ORC files, in document order.

Documents are range-partitioned by id and sorted, so each file and stripe covers
a narrow range of ids. ORC stores the ids with its integer run-length encoding
and keeps row indexes and a Bloom filter on ``doc_id``: readers skip stripes by
metadata, and large files are read stripe by stripe in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytetally.llm.pieces import IdTable, in_groups, split_words, take_runs
from bytetally.llm.staging import Workspace
from bytetally.llm.worker_tables import kept_in_worker

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
END_ID = 0
KNOWN_PIECES = 1_000_000   # that a worker remembers
TOKEN_ROWS = "doc_id long, place long, ids array<int>"


@kept_in_worker
def _piece_ids(tokenizer_json: str) -> IdTable:
    """Encodes pieces with the tokenizers library, many in one call; a worker keeps it.

    Pieces of white space and a word are joined to one text, which the library splits
    at the same places; the number of bytes behind each id tells them apart again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def run(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.int64) for x in found]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [piece[0] in " \n" and not piece[-1].isspace() for piece in pieces]
        groups = list(in_groups([piece for piece, joins in zip(pieces, joined) if joins], 100_000))
        ids = np.concatenate([run(["".join(group)])[0] for group in groups] or [np.zeros(0, dtype=np.int64)])
        ends = np.cumsum([len(piece.encode()) for group in groups for piece in group])
        last = np.searchsorted(np.cumsum(n_bytes[ids]), ends) + 1
        alone = run([piece for piece, joins in zip(pieces, joined) if not joins])
        lengths = np.zeros(len(pieces), dtype=np.int64)
        where = np.array(joined)
        lengths[where] = np.diff(last, prepend=0)
        lengths[~where] = [len(x) for x in alone]
        starts = np.zeros(len(pieces), dtype=np.int64)
        starts[where] = last - lengths[where]
        starts[~where] = len(ids) + np.cumsum(lengths[~where]) - lengths[~where]
        return take_runs(np.concatenate([ids, *alone]), starts, lengths), lengths

    return IdTable(encode, KNOWN_PIECES)


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, place, ids)``: the token ids of every whole text and ``end_id`` after them.

    ``place`` numbers the rows of a partition, and so those of the file it becomes.

    ``tokenizer_json`` is the content of a byte-level tokenizer file of the
    tokenizers library; it travels with the tasks. Strings of special tokens in a
    text count as ordinary text. Null texts are empty, so only the end id is left.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, place = _piece_ids(tokenizer_json), 0
        for batch in batches:
            done = 0
            for texts in in_groups([text or "" for text in batch.column(1).to_pylist()]):
                ids = [np.append(x, np.uint32(end_id)).view(np.int32) for x, _ in table.look_up(map(split_words, texts))]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(done, len(texts)),
                    "place": pa.array(np.arange(place, place + len(texts))),
                    "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))})
                done, place = done + len(texts), place + len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, TOKEN_ROWS)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` into ORC files whose names follow the order of ``doc_id``.

    Texts are put in order before they are encoded, since finding the ranges reads
    all rows once more and would encode every text twice.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, tokenizer_json, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``file``, the name of the file that holds each."""
    return (spark.read.schema(TOKEN_ROWS).orc(path)
            .withColumn("file", F.col("_metadata.file_name")))


def token_offsets(rows: DataFrame, work: Workspace) -> DataFrame:
    """Add ``start``, the number of ids before each row in file order.

    ``rows`` needs ``file``, ``place`` and ``n_tokens``. Files are summed first, so
    a running sum never spans more than one file.
    """
    rows = work.keep(rows, "counts")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).toPandas().sort_values("file")
    files["before"] = files["tokens"].cumsum() - files["tokens"]
    before = rows.sparkSession.createDataFrame(files[["file", "before"]], "file string, before long")
    order = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
            .join(before, "file").withColumn("start", F.col("before") + F.col("within")))


def token_digest(ids: Column) -> Column:
    """Length of an id list and the CRC-32 of its ids as little-endian 32-bit integers."""

    @F.pandas_udf("struct<n_tokens: long, ids_crc32: long>")
    def digest(lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"n_tokens": lists.map(len), "ids_crc32": lists.map(
            lambda x: zlib.crc32(np.asarray(x, dtype="<i4").tobytes()))})

    return digest(ids)
