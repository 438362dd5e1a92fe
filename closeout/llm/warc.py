"""WARC archives of web pages: written as one gzip stream, then normalised record by record.

A crawl archive that is one long gzip stream can only be read from its start. The normaliser
inflates such a file once, front to back, writes every record as a gzip member of its own and
keeps each member's offset and length in a sidecar index. Any record can then be read alone.

Among pages of at least 1000 bytes with equal payloads, the one with the largest id is stored as
a response and the others as revisits that refer to it. Null pages have an empty payload. A page
without an id gets a record with a random name, and equal ids are all written. No pages give no
records. Files are written under a temporary name and renamed, so
a repeated task leaves one complete file.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.frames import partitions, staged, table
from closeout.session import run_dir

MIN_REVISIT_BYTES = 1000
BLOCK = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, page_id bigint, offset bigint, length bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, dated `date`; a revisit has no block but names its payload's digest and length."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    name = f"uuid:{uuid.uuid4()}" if page_id is None else f"page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {date}",
            "Content-Type: text/html", f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(record_: bytes) -> tuple[dict[str, str], int]:
    """A record's headers and where its block begins."""
    end = record_.index(b"\r\n\r\n")
    lines = record_[:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def records_in(stream: BinaryIO) -> Iterator[bytes]:
    """Whole records of an inflated stream, reading on only as far as the next record needs."""
    held = bytearray()
    while True:
        end = held.find(b"\r\n\r\n")
        size = end + 8 + int(headers(held[:end + 4])[0]["Content-Length"]) if end >= 0 else len(held) + 1
        if len(held) >= size:
            yield bytes(held[:size])
            del held[:size]
            continue
        more = stream.read(max(BLOCK, size - len(held)))
        if not more:
            return
        held += more


def page_of(uri: str | None) -> int | None:
    """The page that a record's name stands for; a page without an id has a random name."""
    return int(uri.strip("<>").rpartition(":")[2]) if uri and uri.startswith("<urn:page:") else None


def finish(store: fs.FileSystem, draft: str, final: str) -> None:
    store.move(draft, final)


def with_originals(pages: DataFrame) -> DataFrame:
    """The pages with their payload's digest and, for revisits, the page to refer to.

    Only digests that repeat are joined, from a stored table, so that the many copies of one page
    can be split over tasks.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = staged(keyed.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc_repeated")
    return keyed.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition's pages as one gzip stream, dated now; returns the archives' names."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        final = f"{base}/crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        draft = f"{final}.{uuid.uuid4().hex}"
        with store.open_output_stream(draft, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as packed:
            for batch in batches:
                for page_id, url, html, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    packed.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), refers_to.as_py(), date))
        finish(store, draft, final)
        yield pa.RecordBatch.from_pydict({"archive": [final.rpartition("/")[2]]})

    return staged(pages.mapInArrow(write, "archive string"), "warc_archives")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite whole-stream archives with a gzip member for each record; returns the offset index.

    The index also lies beside each archive, as a CSV file with the ending .idx.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_store, read_base = fs.FileSystem.from_uri(source)
        store, base = fs.FileSystem.from_uri(target)
        store.create_dir(base, recursive=True)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows, offset, mark = [], 0, uuid.uuid4().hex
                with (read_store.open_input_stream(f"{read_base}/{name}", compression=None) as packed,
                      gzip.GzipFile(fileobj=packed) as stream,
                      store.open_output_stream(f"{base}/{name}.{mark}", compression=None) as out):
                    for one in records_in(stream):
                        member = gzip.compress(one, 6, mtime=0)
                        out.write(member)
                        rows.append({"archive": name, "page_id": page_of(headers(one)[0].get("WARC-Record-ID")),
                                     "offset": offset, "length": len(member)})
                        offset += len(member)
                finish(store, f"{base}/{name}.{mark}", f"{base}/{name}")
                with store.open_output_stream(f"{base}/{name}.idx.{mark}") as out:
                    out.write("".join(f"{r['page_id']},{r['offset']},{r['length']}\n" for r in rows).encode())
                finish(store, f"{base}/{name}.idx.{mark}", f"{base}/{name}.idx")
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("archive", pa.string()), ("page_id", pa.int64()),
                                                                         ("offset", pa.int64()), ("length", pa.int64())]))

    spread = archives.repartition(partitions(archives.sparkSession), "archive")
    return staged(spread.mapInArrow(normalise, INDEX), "warc_index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read each indexed record by its offset and check its payload against its digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for one in batch.to_pylist():
                if one["archive"] != name:
                    name, file = one["archive"], store.open_input_file(f"{base}/{one['archive']}")
                file.seek(one["offset"])
                plain = zlib.decompress(file.read(one["length"]), 31)
                head, begin = headers(plain)
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and hashlib.sha1(plain[begin:-4]).hexdigest() != digest:
                    raise ValueError(f"{name} at {one['offset']}: the payload does not match its digest")
                rows.append((page_of(head.get("WARC-Record-ID")), int(head["X-Payload-Length"]), digest, head["WARC-Type"],
                             page_of(head.get("WARC-Refers-To"))))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                                             names=[c.split()[0] for c in RECORDS.split(", ")])

    return index.mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives and list every record as read back."""
    folder = run_dir(spark, "warc")
    archives = write_archives(with_originals(table(spark, root, "pages")), f"{folder}/crawl")
    index = normalise_archives(archives, f"{folder}/crawl", f"{folder}/records")
    return read_records(index, f"{folder}/records")
