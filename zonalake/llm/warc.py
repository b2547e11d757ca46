"""Write pages to Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds the dictionary trained on
its first payloads; every record follows as a frame of its own, so a reader
needs to hold one record at a time. A page whose payload another page already
has is written as a revisit, with headers only.

Tasks write each archive under a new name and report it when it is complete.
Only reported archives are read, so what a lost or repeated task left behind
is never counted.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import islice
from re import sub
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.session import new_shared_folder
from zonalake.sources.tables import read_table

# Magic number of the frame that carries the dictionary in a WARC archive.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32_768
SAMPLES = 200
SAMPLE_BYTES = 20_000
CHUNK = 1 << 20
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORDS = ("page_id bigint, record_id string, url string, record_type string, refers_to bigint, refers_to_id string, "
           "payload binary, payload_bytes bigint, payload_digest string, problem string")
BATCH_BYTES = 1 << 24


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without a payload it is a revisit of `refers_to`."""
    revisit = payload is None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    headers = {"WARC-Type": "revisit" if revisit else "response",
               "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": len(block)}
    if url is not None:
        headers["WARC-Target-URI"] = sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the payloads, or none where there is too little to learn."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:SAMPLE_BYTES] for p in payloads if p], d=8, k=256)
    except zstandard.ZstdError:
        return None


def write_archive(records: Iterator[tuple[bytes, bytes | None]], out) -> int:
    """Write (record, payload) pairs to a stream; returns the number of records."""
    first = list(islice(records, SAMPLES))
    trained = _dictionary([p for _, p in first if p])
    if trained:
        data = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    press = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    count = 0
    for part in (first, records):
        for whole, _ in part:
            out.write(press.compress(whole))
            count += 1
    return count


def _from_next_frame(data: bytes, stream) -> bytes:
    """What follows from the next frame on, after the damaged one that `data` begins with."""
    at = data.find(ZSTD_FRAME, 1)
    while at < 0:
        more = stream.read(CHUNK)
        if not more:
            return b""
        data = data[-len(ZSTD_FRAME) + 1:] + more
        at = data.find(ZSTD_FRAME)
    return data[at:]


def _frames(stream) -> Iterator[bytes | None]:
    """The content of each frame of an archive; None for each damaged one.

    What was stored in a damaged frame can look like frames too, so reading
    goes on at the next frame that begins a record.
    """
    rest = stream.read(8)
    kept = None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_FRAME:
        data = stream.read(struct.unpack("<I", rest[4:])[0])
        kept = zstandard.ZstdCompressionDict(zstandard.decompress(data) if data[:4] == ZSTD_FRAME else data)
        rest = b""
    reader = zstandard.ZstdDecompressor(dict_data=kept)
    damaged = False
    while rest := rest or stream.read(CHUNK):
        frame, parts, taken = reader.decompressobj(), [], []
        try:
            while rest:
                taken.append(rest)
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else stream.read(CHUNK)
                if frame.eof:
                    break
        except zstandard.ZstdError:
            parts = None
        if parts is None or not frame.eof:
            yield None
            damaged, rest = True, _from_next_frame(b"".join(taken), stream)
            continue
        content = b"".join(parts)
        if not damaged or content.startswith(b"WARC/"):
            damaged = False
            yield content


def _id(text: str | None) -> str | None:
    return None if text is None else text.strip().removeprefix("<").removesuffix(">")


def _number(record_id: str | None) -> int | None:
    """The page id in a record id that `record` wrote; null for those of other writers."""
    digits = (record_id or "").removeprefix(RECORD_ID)
    return int(digits) if digits.removeprefix("-").isdigit() else None


def parse_record(whole: bytes | None) -> tuple:
    """A row of `RECORDS`; `problem` says what is wrong with a record, or is null."""
    if whole is None:
        return *[None] * RECORDS.count(","), "damaged frame"
    head, _, block = whole.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    missing = [h for h in NEEDED if h not in headers]
    kind, digest = headers.get("WARC-Type"), headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    http, payload = b"", block.removesuffix(b"\r\n\r\n")
    if headers.get("Content-Type", "application/http").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    said = [line[15:].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    size = int(said[0]) if said and said[0].isdigit() else None
    problem = None
    if not version.startswith("WARC/1."):
        problem = "no WARC version"
    elif missing:
        problem = "missing " + ", ".join(missing)
    elif headers["Content-Length"] != str(len(block) - 4) or not block.endswith(b"\r\n\r\n"):
        problem = "wrong length"
    elif kind == "response" and (size != len(payload) or digest_of(payload) != digest):
        problem = "payload differs from its length or digest"
    own, other = _id(headers.get("WARC-Record-ID")), _id(headers.get("WARC-Refers-To"))
    stored = None if kind == "revisit" else payload
    return (_number(own), own, headers.get("WARC-Target-URI"), kind, _number(other), other,
            stored, size if stored is None else len(stored), digest, problem)


def _batches(rows: Iterable[tuple], payload: int) -> Iterator[list[tuple]]:
    """Lists of up to 1000 rows that end once their payloads reach `BATCH_BYTES`."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload] or b"")
        if len(held) == 1000 or size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def write_warc(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> list[str]:
    """Write `pages` (`page_id`, `url`, `html`) to archives in `folder`; returns their paths.

    Of pages with equal payloads of at least `min_bytes` bytes the smallest
    `page_id` is a response and others revisit it; repeated rows of that id are
    responses too, as are pages of a payload that no page with an id has. A
    null html is an empty payload. Other columns are not stored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = (rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = rows.join(shared, "digest", "left").withColumn("revisits", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")), F.lit(False))
                                                          & F.col("first").isNotNull())
    rows = rows.select("page_id", "url", F.when(~F.col("revisits"), F.encode("html", "UTF-8")).alias("payload"), "size", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[bytes, bytes | None]]:
            for batch in batches:
                for columns in zip(*(c.to_pylist() for c in batch.columns)):
                    page_id, url, payload, size, digest, first = columns
                    yield record(page_id, url, payload, size, b32encode(bytes.fromhex(digest)).decode(), first, date), payload
        found = records()
        start = next(found, None)
        if start is None:
            return
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"{uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            count = write_archive(_chained(start, found), out)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
    return [r["path"] for r in rows.mapInArrow(write, "path string, records bigint").collect()]


def _chained(first: tuple, rest: Iterable[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_warc(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A row for each record of the archives, with the columns of `RECORDS`.

    Each archive is read by one task, record by record. `payload` has the bytes
    of the page, or of the whole block where a record is not of HTTP; a revisit
    has none, and `refers_to_id` names the record that does. Damaged records
    keep what can be read of them and say in `problem` what is wrong.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as stream:
                for found in _batches(map(parse_record, _frames(stream)), names.index("payload")):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [{"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[c.split()[1]] for c in RECORDS.split(", ")]
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.repartition(max(1, len(paths)), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new shared folder and list the records read back."""
    paths = write_warc(read_table(spark, root, "pages"), new_shared_folder(spark, "warc"))
    return read_warc(spark, paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")
