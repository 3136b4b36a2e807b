"""Web archives in WARC 1.1, zstandard-compressed with a shared dictionary.

A file opens with a skippable frame that holds the dictionary; then comes one frame
per record. Pages with equal payloads are stored once: the page with the largest id
is the response and the others are revisit records that point to it and keep
only its HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from strata.llm.components import _saved
from strata.llm.shared_files import new_file, open_file
from strata.session import scratch_path

_DICT_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, page: int | None, url: str | None, payload: bytes, response: int | None = None) -> bytes:
    """One WARC record; a revisit leaves the payload out and keeps its length and digest."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + _HEAD_END
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Anything that could end a header line is percent-encoded.
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if kind == "revisit":
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{response}>"}
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + _HEAD_END


def _headers(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """page id, payload bytes, payload digest, record type, page referred to; raises ValueError if damaged."""
    head, found, rest = data.partition(_HEAD_END)
    fields = _headers(head)
    if not found or not head.startswith(b"WARC/1.1\r\n") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError("not a WARC record")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(_HEAD_END):
        raise ValueError("the record's length differs from its header")
    http, _, payload = rest[:-4].partition(_HEAD_END)
    length, digest, kind = int(_headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError("the payload differs from its length or digest")
    page_of = lambda urn: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn)) else None
    return page_of(fields["warc-record-id"]), length, digest, kind, page_of(fields.get("warc-refers-to", ""))


def read_frames(source, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed records of an archive, read in pieces."""
    data, words = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICT_FRAME:
        words, data = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", data[4:])[0])), b""
    reader = zstandard.ZstdDecompressor(**({"dict_data": words} if words else {}))
    while data := data or source.read(chunk):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(chunk)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, sample: int = 500, size: int = 64 * 1024) -> bytes:
    """A compression dictionary from the records of at most ``sample`` pages; empty if they hold too little."""
    texts = [record("response", 0, url, (html or "")[:20_000].encode("utf-8", "replace")) for url, html in pages.select("url", "html").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes() if len(texts) > 7 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (integer ``page_id``, ``url``, ``html``) into archives.

    A NULL html is an empty payload. Equal payloads keep one response, that of the largest
    page_id; if rows share that id, each of them is a response. A NULL page_id never becomes
    the one referred to unless all ids of the payload are NULL, when all are responses.
    Returns the archives: ``file`` and ``n_records``.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archives")
    shared = train_dictionary(pages)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    hashed = pages.withColumn("digest", F.unhex(F.sha1("html")))
    # Stored, so that the join can split a payload that many pages share.
    latest = _saved(hashed.groupBy("digest").agg(F.max("page_id").alias("response")), "responses")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        first, n = next(rows, None), 0
        if first is None:
            return
        words = {"dict_data": zstandard.ZstdCompressionDict(shared)} if shared else {}
        compress = zstandard.ZstdCompressor(level=3, **words).compress
        with new_file(folder, ".warc.zst") as (name, out):
            if shared:
                out.write(struct.pack("<II", _DICT_FRAME, len(shared)) + shared)
            for n, (page, url, html, response) in enumerate(chain([first], rows), 1):
                kind = "response" if response is None or page == response else "revisit"
                out.write(compress(record(kind, page, url, html.encode("utf-8", "replace"), response)))
        yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    placed = hashed.join(latest.hint("merge"), "digest").select("page_id", "url", "html", "response")
    placed.mapInArrow(run, "file string, n_records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """Read and check every record of the listed archives.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()})

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name in part.column("file").to_pylist():
                with open_file(name) as source:
                    rows = [dict(zip(schema.names, parse_record(data))) for data in read_frames(source)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(F.col("file")).mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
