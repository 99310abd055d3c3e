"""Web archives in the WARC format, compressed with Zstandard (``.warc.zst``), written and read in parallel.

An archive starts with a skippable frame that holds its compression dictionary. Each record is a frame of its own, so a
reader needs memory for one record only.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratavault.llm.tables import saved
from stratavault.session import work_root

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DATE = "2025-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """A response record, or a revisit record that leaves the payload out and names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    url = "".join(c for c in url or "" if c not in "\r\n")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Writer:
    """Writes one archive; the dictionary is trained on the first records, ``sample``."""

    def __init__(self, out: BinaryIO, sample: list[bytes], dictionary_bytes: int = 1 << 16):
        self.out, dictionary = out, None
        try:
            dictionary = zstandard.train_dictionary(dictionary_bytes, [s[:1 << 16] for s in sample])
        except zstandard.ZstdError:  # too few or too small records to learn from: the archive has no dictionary
            pass
        if dictionary:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)

    def write(self, data: bytes) -> None:
        self.out.write(self.compressor.compress(data))


def frames(source: BinaryIO, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The decoded frames of an archive, one after the other. A frame that is cut short raises ValueError."""
    data, dictionary = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        content = source.read(size)
        if len(content) < size:
            raise ValueError("the archive ends inside its dictionary")
        if content[:4] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(chunk):
        frame, out = decoder.decompressobj(), io.BytesIO()
        while True:
            out.write(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(chunk)):
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield out.getvalue()


def _headers(lines: list[bytes], strict: bool = True) -> dict[str, str]:
    parted = [line.decode("utf-8", "replace").partition(":") for line in lines]
    if strict and not all(colon for _, colon, _ in parted):
        raise ValueError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in parted}


def _page(record_id: str | None) -> int | None:
    """The page number in a record id that this module wrote; None for ids of other writers."""
    number = (record_id or "").removeprefix("urn:page:")
    return int(number) if number != record_id and number else None


def parsed(data: bytes) -> dict:
    """Fields of one record. Wrong versions, missing headers, lengths or digests that don't agree raise ValueError.

    The payload of an HTTP response or request is its body, that of any other record (``warcinfo``, ``metadata``,
    ``resource``) the whole block. A SHA-1 digest in base 32 is compared with the payload unless the record is truncated or
    its body was sent in chunks; without one, the digest is computed.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    if not version.startswith(b"WARC/1."):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"missing headers: {sorted(missing)}")
    length, kind = int(headers["content-length"]), headers["warc-type"]
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the block has not {length} bytes")
    payload, http = rest[:length], {}
    if headers.get("content-type", "").replace(" ", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(top.split(b"\r\n")[1:], strict=False)
    size, digest = len(payload), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        told = http.get("content-length", "")
        size, payload = int(told) if told.isdecimal() else None, None
    elif len(digest) != 32 or "warc-truncated" in headers or "transfer-encoding" in http:
        digest = payload_digest(payload)
    elif payload_digest(payload) != digest:
        raise ValueError(f"{headers['warc-record-id']}: the payload doesn't agree with its digest")
    record_id, refers_to = (headers[n].strip("<>") if n in headers else None for n in ("warc-record-id", "warc-refers-to"))
    return {"page_id": _page(record_id), "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or None,
            "record_type": kind, "refers_to": _page(refers_to), "record_id": record_id, "refers_to_record": refers_to, "payload": payload}


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Spark's names for S3 are ``s3a`` and ``s3n``."""
    scheme, colon, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else uri)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a record to archives in ``folder``; returns their paths.

    Of equal payloads of at least ``least_bytes`` bytes, the smallest page_id is stored and the others revisit it. Rows
    repeated with that id are stored too. NULL ids revisit; with only NULL ids, all are stored. A NULL html is an empty
    payload. Each task writes archives of about ``archive_bytes`` (before compression) under new names, and only the
    paths of tasks that ended well are returned, so a repeated task leaves nothing twice. ``folder`` has to be on storage
    that all workers share.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    stored = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    linked = rows.join(stored, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        out = writer = name = None
        written = 0
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                records = [record(r["page_id"], r["url"], r["payload"], r["refers_to"]) for r in part.to_pylist()]
                if not out:
                    store.create_dir(root, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out, written = store.open_output_stream(f"{root}/{name}", compression=None), 0
                    writer = Writer(out, records)
                for data in records:
                    writer.write(data)
                    written += len(data)
                if written > archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return saved(linked.mapInArrow(run, "path string"), "archives")


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``; each archive is read by one task, record by record.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to, record_id, refers_to_record and, if wanted,
    payload. Archives of other writers can be read too; their records have ids as text only, so page_id and refers_to are NULL.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("record_id", pa.string()), ("refers_to_record", pa.string())]
                       + [("payload", pa.binary())] * payloads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = _storage(path)
            with store.open_input_stream(name, compression=None) as source:
                rows, held = [], 0
                for data in frames(source):
                    rows.append(parsed(data))
                    held += len(data) if payloads else 300
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
               "record_id string, refers_to_record string")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, columns + ", payload binary" * payloads)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the session's shared work folder."""
    return f"{work_root(spark)}/stratavault/archives-{uuid.uuid4().hex[:12]}"
