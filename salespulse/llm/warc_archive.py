"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

Each archive file begins with a skippable frame that holds a dictionary built
from its own first records, so that a reader needs nothing but the file. Every
record is a frame of its own and can be read alone by its offset. Pages with
equal content are stored once: the others are revisit records that name the
one with the content.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.staging import staged, with_group_totals
from salespulse.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that .warc.zst files keep their dictionary in
DICTIONARY_BYTES = 64 << 10
# Records up to this size in all are held back to build a file's dictionary.
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 1 << 30
LEAST_SHARED_BYTES = 100
LEVEL = 3


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record of the HTTP response with this payload; a revisit has its page's digest and length only.

    A page without an address is its own target.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c > " ") or f"urn:page:{page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def http_body(block: bytes) -> bytes:
    """What follows the HTTP header of a response."""
    return block.partition(b"\r\n\r\n")[2]


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the records; too few to train on serve as raw content themselves."""
    samples = [r[:DICTIONARY_BYTES] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, steps=1)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], out) -> int:
    """Write records until they are used up or the file is full; returns how many."""
    held, size, n, written = [], 0, 0, 0
    compressor = None

    def begin() -> zstandard.ZstdCompressor:
        dictionary = build_dictionary(held)
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)

    for data in records:
        n += 1
        if compressor is None:
            held.append(data)
            size += len(data)
            if size < SAMPLE_BYTES:
                continue
            compressor = begin()
            written += sum(out.write(compressor.compress(r)) for r in held)
        else:
            written += out.write(compressor.compress(data))
        if written >= FILE_BYTES:
            return n
    if compressor is None and held:
        compressor = begin()
        for r in held:
            out.write(compressor.compress(r))
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive file, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    data = source.read(size)
    kind = zstandard.DICT_TYPE_FULLDICT if data[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind))
    left = b""
    while True:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = left or source.read(1 << 20)
            if not chunk:
                if parts:
                    raise ValueError("the archive ends inside a record")
                return
            left = b""
            parts.append(frame.decompress(chunk))
        left = frame.unused_data
        yield parse_record(b"".join(parts))


def shared_payloads(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to for pages whose payload a page with a smaller id holds already."""
    digests = staged(pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
                     .select(F.col("page_id").cast("long"), _payload_digest().alias("digest")), "payload_digests")
    firsts = with_group_totals(digests, ["digest"], {"lowest": F.min("page_id")}, {"first_id": F.min("lowest")})
    return firsts.where("page_id > first_id").select("page_id", "digest", F.col("first_id").alias("refers_to")).distinct()


def _payload_digest():
    return F.unhex(F.sha2(F.coalesce(F.col("html"), F.lit("")).cast("binary"), 256))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every page (page_id, url, html) under `folder`; returns the files written.

    Payloads are the html in UTF-8, empty for null. Of equal payloads of at
    least 100 bytes the page with the smallest id holds the content. Attempts
    of a task write files of their own, and only finished ones are returned;
    an empty table gives none. All records carry the time of this call.
    """
    date = f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)

        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    payload = (html.as_py() or "").encode()
                    yield record(page_id.as_py(), url.as_py(), payload, hashlib.sha256(payload).hexdigest(), refers_to.as_py(), date)

        left, names = records(), []
        while (first := next(left, None)) is not None:
            names.append(f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst")
            with store.open_output_stream(f"{place}/{names[-1]}", compression=None) as out:
                write_archive(_chained(first, left), out)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["file"])

    referred = staged(shared_payloads(pages), "shared_payloads")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", _payload_digest().alias("digest"))
    rows = rows.join(referred, ["page_id", "digest"], "left")
    return staged(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string"), "archive_files")


def _chained(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archive files: its page, payload size and digest, type and what it refers to.

    The digest and size of a response are computed from its content; those of
    a revisit are of the payload it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        number = lambda name: None if name == "<urn:page:None>" else int(name.strip("<>").rpartition(":")[2])
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for file in batch["file"]:
                rows = []
                with store.open_input_stream(f"{place}/{file}", compression=None) as source:
                    for fields, block in read_archive(source):
                        revisit, payload = fields["WARC-Type"] == "revisit", http_body(block)
                        rows.append((
                            number(fields["WARC-Record-ID"]),
                            int(fields["Payload-Length"]) if revisit else len(payload),
                            fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                            fields["WARC-Type"],
                            number(fields["WARC-Refers-To"]) if revisit else None,
                        ))
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list every record as the archives hold it."""
    folder = run_dir(spark, "archives")
    return read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), folder)
