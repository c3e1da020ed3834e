"""Web pages as WARC archives with an index for reading any selection of records.

Tasks write archives of gzip members, one per record, and an index row for each:
file, offset, length, URL and digest. A page whose payload was archived before is
a revisit record without payload. Reading starts from the index: the selected
ranges are sorted, neighbouring ones are fetched in one read, and whole archives
are never scanned. Files go through pyarrow's file systems, as a record is found
by a byte offset, which Spark's own readers don't offer.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace

LEAST_REVISIT = 100         # bytes; smaller payloads are stored each time
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20        # neighbouring records fetched in one read
TASK_BYTES = 64 << 20       # archived bytes that one task reads
GAP_BYTES = 64 << 10        # unwanted bytes between two records worth reading over
INDEX = "page_id long, url string, file string, offset long, length long, digest string"
RECORD = ("page_id long, url string, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary")


def _file_system(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under ``path`` and return the index.

    Of pages with equal payloads the one with the smallest page_id holds it; rows
    that repeat its id hold it again. Null html is an empty payload, a null url
    leaves the target out, and pages without an id never hold for others. Files
    of tasks that failed are not in the index.
    """
    work = Workspace(pages.sparkSession, "warc-index")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    repeated = work.keep(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1 and first_id is not null").drop("pages"), "repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    # ids travel as text, since pandas turns whole numbers beside nulls into floats
    rows = rows.join(repeated, "digest", "left").select(F.col("page_id").cast("string"), "url", "payload", "digest",
                                                        refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _file_system(path)
        store.create_dir(folder, recursive=True)
        out, offset, name = None, 0, ""
        for batch in batches:
            index = []
            for page_id, url, data, digest, first in batch.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, offset = store.open_output_stream(f"{folder}/{name}", compression=None), 0
                page = int(page_id) if page_id else None
                member = gzip.compress(warc_record(page, url, data, digest, int(first) if first else None, date),
                                       compresslevel=4, mtime=0)
                out.write(member)
                index.append((page, url, f"{path}/{name}", offset, len(member), digest))
                offset += len(member)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
        if out:
            out.close()

    return work.keep(rows.mapInPandas(write, INDEX), "index")


def parse_record(record: bytes) -> tuple:
    """The ``RECORD`` fields of one record; a revisit has no payload."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"),
            size, digest, payload)


def _runs(index: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Index rows, sorted by file and offset, in runs that one read can fetch."""
    start = 0
    places = list(zip(index["file"], index["offset"], index["length"]))
    for i in range(1, len(places) + 1):
        if i < len(places):
            (name, offset, length), (last, at, size) = places[i], places[i - 1]
            if name == last and offset - at - size <= GAP_BYTES and offset + length - places[start][1] <= READ_BYTES:
                continue
        yield index.iloc[start:i]
        start = i


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, in no particular order."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source = "", None
        for batch in batches:
            for run in _runs(batch):
                name, first = run["file"].iloc[0], int(run["offset"].iloc[0])
                if name != opened:
                    store, file = _file_system(name)
                    opened, source = name, store.open_input_file(file)
                data = source.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - first, first)
                records = [parse_record(gzip.decompress(data[at - first:at - first + size]))
                           for at, size in zip(run["offset"], run["length"])]
                found = pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)
                yield found if with_payload else found.assign(payload=None)

    order = ["file", "offset"]
    archived = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return (index.select("file", "offset", "length").repartitionByRange(archived // TASK_BYTES + 1, *order).sortWithinPartitions(*order)
            .mapInPandas(read, RECORD))
