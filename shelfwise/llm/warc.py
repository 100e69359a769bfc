"""Web archives: WARC records in Zstandard frames, written and read by Spark.

An archive starts with a skippable frame that holds a compression dictionary;
each further frame holds one record, so a reader can start at any frame.
Spark's text writer puts an empty skippable frame, which decoders ignore,
where a text file has its line ends.  Archives thus reach any storage that
Spark can write, with its protection against lost tasks.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
LEAST_SHARED_BYTES = 100
SAMPLE_PAGES = 500
SAMPLE_CHARS = 8_192
DICTIONARY_BYTES = 32_768
MUST_HAVE = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)
COLUMNS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def compression_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the beginnings of at most SAMPLE_PAGES pages, chosen by a hash of their id.

    The ids are chosen first, so that only the text of chosen pages leaves the
    tasks; of rows that repeat an id, one counts.
    """
    keyed = pages.select(F.xxhash64("page_id").alias("key"), "html")
    last = keyed.select("key").distinct().orderBy("key").limit(SAMPLE_PAGES).agg(F.max("key")).first()[0]
    rows = (keyed.where((F.col("key") <= F.lit(last).cast("bigint")) & (F.col("html") != ""))
            .groupBy("key").agg(F.min(F.substring("html", 1, SAMPLE_CHARS)).alias("html")).collect())
    samples = [r.html.encode() for r in sorted(rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few pages to train on: their text itself serves
        return b"".join(samples)[:DICTIONARY_BYTES]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None,
           date: str) -> bytes:
    """A response record, or a revisit record without payload if ``first_id`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    head = [f"WARC-Type: {'response' if first_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&' + chr(39) + '()*+,;=%~')}")
    if first_id is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first_id}>"]
    head.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _frames(dictionary: bytes, date: str):
    def run(batches):
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        first = True
        for whole in batches:
            for at in range(0, len(whole), 512):
                frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if first and dictionary else []
                first = False
                for page in whole.slice(at, 512).to_pylist():
                    payload = (page["html"] or "").encode()
                    frames.append(packer.compress(record(page["page_id"], page["url"], payload, page["digest"], page["first_id"], date)))
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """One record per row of ``pages`` (page_id, url, html), in archives below ``path``.

    Of pages with the same payload of at least LEAST_SHARED_BYTES bytes, that
    with the smallest page_id keeps it (rows that repeat this id too); the
    others, and those without an id, become revisits of it.  If none has an
    id, all keep it.  Null html is an empty payload.  Each partition becomes
    one archive.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    shared = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select(digest.alias("digest"), "page_id")
              .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = pages.withColumn("digest", digest).join(shared, "digest", "left").withColumn("first_id", again)
    (rows.mapInArrow(_frames(compression_dictionary(pages), date), "frame binary")
     .select(F.col("frame").cast("string")).write.text(path, lineSep=EMPTY_FRAME))


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame; the dictionary is read from the leading skippable frame."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(view[8:8 + size])
                if content[:4] == b"\x28\xb5\x2f\xfd":
                    content = unpacker.decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(view[at:at + 16_384]))
            at = min(at + 16_384, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def parse(content: bytes) -> dict:
    """The columns of one record; raises ValueError if headers or lengths are wrong."""
    found = RECORD.match(content)
    if not found:
        raise ValueError("no WARC record")
    head = dict(line.split(": ", 1) for line in found[1].decode().split("\r\n"))
    if missing := [name for name in MUST_HAVE if name not in head]:
        raise ValueError(f"record without {', '.join(missing)}")
    block = content[found.end():-4]
    if content[-4:] != b"\r\n\r\n" or len(block) != int(head["Content-Length"]):
        raise ValueError(f"{head['WARC-Record-ID']}: the block has {len(block)} bytes, not {head['Content-Length']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    if head["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{head['WARC-Record-ID']}: the payload differs from its length or digest")
    number = lambda name: int(n) if (n := head.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {"page_id": number("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": payload if head["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives below ``path``; ``payload`` (null for revisits) on request."""
    names = [c.split()[0] for c in COLUMNS.split(", ")] + ["payload"] * payloads
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for frame in frames(archive.as_buffer()):
                    rows.append(parse(frame))
                    size += len(frame)
                    if size > 1 << 24:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInArrow(run, COLUMNS + ", payload binary" * payloads))
