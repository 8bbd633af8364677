"""Sharded web archives: WARC files written in page order, and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.order import range_of, weighted_splitters
from spark_ledger.session import fresh_path

#: Payload bytes of a shard in an archive of one; with more, shards and their size grow alike.
SHARD_BYTES = 1 << 16
#: Compressed bytes after which a shard's next file begins.
FILE_BYTES = 1 << 28
#: Payload bytes that a reader passes on at once.
READ_BYTES = 1 << 24
#: Archived copies carry this date: the input has none, and a date of the run would change the files.
RECORD_DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Record ids are UUIDs (version 8) that end in the page's id; the first half says if it has one.
_WITH_ID, _WITHOUT_ID = 0x5741524350418000, 0x5741524350418001
_HALF = 1 << 64

_FILES = "shard long, number long, written string, final string, n_records long, bytes long"


def record_id(page_id: int | None) -> str:
    value = (_WITHOUT_ID * _HALF + (1 << 63)) if page_id is None else _WITH_ID * _HALF + page_id % _HALF
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_of(record: str) -> int | None:
    high, low = divmod(uuid.UUID(record.strip("<>")).int, _HALF)
    return None if high == _WITHOUT_ID else low - _HALF * (low >> 63)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record: a response, or a revisit without payload if ``refers_to`` is given.

    The headers are made anew from the page. White space in a URL is percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += [
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, HTTP headers and payload of each record of an open, uncompressed WARC stream."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['warc-record-id']} has another length than it says")
        http, _, payload = block.partition(b"\r\n\r\n")
        yield headers, http, payload


def base32_digest(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def _write(folder: str, file_bytes: int) -> Callable:
    """Write the rows of each shard, which come in order, to files of about ``file_bytes``.

    A row with ``refers_to`` has no payload of its own: it says that the pages after it with the same
    id and digest are revisits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        attempt = uuid.uuid4().hex
        shard, number, out, name, n_records, size = None, 0, None, "", 0, 0
        link, target = None, None

        def closed() -> pa.RecordBatch:
            out.close()
            row = (shard, number, f"{name}.{attempt}.open", name, n_records, size)
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [c.split()[0] for c in _FILES.split(", ")])

        for batch in batches:
            columns = (batch.column(c) for c in ("shard", "page_id", "url", "payload", "sha1", "refers_to"))
            for own, page_id, url, payload, sha1, refers_to in zip(*columns):
                page = page_id.as_py(), sha1.as_py()
                if refers_to.is_valid:
                    link, target = page, refers_to.as_py()
                    continue
                if out and (own.as_py() != shard or size >= file_bytes):
                    yield closed()
                    number, out = number + 1, None
                if own.as_py() != shard:
                    shard, number = own.as_py(), 0
                if not out:
                    name, n_records, size = f"part-{shard:06d}-{number:04d}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}.{attempt}.open", compression=None)
                record = warc_record(page[0], url.as_py(), payload.as_py(), base32_digest(page[1]), target if page == link else None)
                out.write(record)
                n_records, size = n_records + 1, size + len(record)
        if out:
            yield closed()

    return run


def _publish(folder: str) -> Callable:
    """Give finished files their final names; a file that has it already is left as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for written, final in zip(batch.column("written").to_pylist(), batch.column("final").to_pylist()):
                if system.get_file_info(f"{root}/{written}").type != pyarrow.fs.FileType.NotFound:
                    system.move(f"{root}/{written}", f"{root}/{final}")
                elif system.get_file_info(f"{root}/{final}").type == pyarrow.fs.FileType.NotFound:
                    raise FileNotFoundError(f"{root}/{written}")
            yield batch

    return run


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to a new folder; returns the manifest.

    Records lie in the order of page ids, cut into shards of near-equal payload, and each
    shard into files of about ``file_bytes``. The same pages always give the same files. Of
    pages with equal html, the one with the smallest id holds it and the others refer to it. Tasks
    write under names of their own; when all have finished, the files get their final names, and
    last of all ``manifest`` lists them. Files that it does not list are left from lost tasks.

    A null html is an empty payload. Null ids come first. Rows that repeat an id each get a record;
    those of the first page with a payload are all responses. No pages give an empty manifest.
    """
    spark = pages.sparkSession
    system, root = pyarrow.fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    key = F.coalesce("page_id", F.lit(-(1 << 63)))
    digests = stored(
        rows.select("page_id", key.alias("key"), "sha1", (F.octet_length("payload") + 400).cast("long").alias("size")), "page-digests"
    )
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    links = digests.join(first, "sha1").filter("not page_id <=> refers_to and refers_to is not null")
    links = links.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "sha1", "refers_to")
    n_shards = math.ceil(math.sqrt((digests.agg(F.sum("size")).first()[0] or 0) / SHARD_BYTES))
    shard = range_of(key, weighted_splitters(digests, "key", "size", n_shards)).cast("long")
    # Payloads move once: what a page refers to travels beside them and sorts before its page. Each shard
    # has a task of its own; hashed shards would meet by chance, in ever larger tasks.
    placed = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(links).withColumn("shard", shard)
    placed = placed.repartitionById(max(n_shards, 1), F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "sha1", F.desc_nulls_last("refers_to"), "url")
    written = stored(placed.mapInArrow(_write(folder, file_bytes), _FILES), "archive-files")
    written.mapInArrow(_publish(folder), _FILES).drop("written").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read(folder: str) -> Callable:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def row(head: dict[str, str], http: bytes, payload: bytes) -> tuple:
        refers_to = page_of(head["warc-refers-to"]) if "warc-refers-to" in head else None
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        length = next(int(x[15:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
        if head["warc-type"] == "revisit":
            payload = None
        elif base32_digest(hashlib.sha1(payload).hexdigest()) != digest:
            raise ValueError(f"record {head['warc-record-id']} does not have its digest")
        return page_of(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], refers_to, digest, length, payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("final").to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        rows.append(row(*record))
                        size += len(record[2])
                        if size >= READ_BYTES:
                            yield made(rows)
                            rows, size = [], 0
                    if rows:
                        yield made(rows)

    return run


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive that ``write_archive`` wrote; ``payload`` is null for revisits."""
    files = spark.read.parquet(f"{folder}/manifest")
    n_shards = (files.agg(F.max("shard")).first()[0] or 0) + 1
    kinds = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    # A stated number of tasks: file names alone are so small that they would all be read by one.
    return files.repartitionByRange(n_shards, "shard", "number").select("final").mapInArrow(_read(folder), kinds)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archive's records say of them."""
    archive = fresh_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
