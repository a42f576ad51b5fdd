"""Web archives: WARC records in Zstandard frames, with the dictionary in front.

An archive starts with a skippable frame that holds a compression dictionary, followed by one frame per record, so
records can be read one by one and small pages still compress well. A page whose payload another page already has is
stored as a revisit: its HTTP headers and a reference, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import new_folder, open_store, staged, write_file
from playledger.llm.textbatch import slices

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_FRAME = 0xFD2FB528
#: A dictionary is trained on the first payloads of its archive: so many at most, and so much of each.
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 4096, 16 << 10
#: An archive is closed once its payloads reach this size.
ARCHIVE_BYTES = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive or one of its records breaks the format."""


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(html))])
    block = http if revisit else http + html
    address = None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", REVISIT if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def archive_frames(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, unless the records are too few to train one, then the records."""
    dictionary = None
    try:
        samples = [x[:SAMPLE_BYTES] for x in records[:SAMPLES]]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
        content = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    except zstandard.ZstdError:  # too few samples, or nothing that they share
        dictionary = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def frame_end(raw: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, by the sizes of its blocks."""
    try:
        end = at + zstandard.frame_header_size(raw[at : at + 18])
        last = False
        while not last:
            block = int.from_bytes(raw[end : end + 3], "little")
            if end + 3 > len(raw):
                raise DamagedArchive("archive is cut short")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)  # a run-length block stores one byte
    except zstandard.ZstdError as error:
        raise DamagedArchive(str(error)) from error
    end += 4 * (raw[at + 4] >> 2 & 1)  # checksum
    if end > len(raw):
        raise DamagedArchive("archive is cut short")
    return end


def _skipped(raw: bytes, at: int) -> int:
    """Where the skippable frame that starts at ``at`` ends."""
    end = at + 8 + struct.unpack_from("<I", raw, at + 4)[0] if len(raw) - at >= 8 else len(raw) + 1
    if end > len(raw):
        raise DamagedArchive("archive is cut short")
    return end


def read_records(raw: bytes) -> Iterator[bytes]:
    """The records of an archive, one per frame."""
    view, at, dictionary = memoryview(raw), 0, None
    if raw[:4] == struct.pack("<I", DICTIONARY_FRAME):
        at = _skipped(raw, 0)
        content = raw[8:at]
        if content[:4] == struct.pack("<I", ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(raw):
        if len(raw) - at >= 4 and struct.unpack_from("<I", raw, at)[0] in SKIPPABLE:
            at = _skipped(raw, at)
            continue
        end = frame_end(view, at)
        try:
            yield reader.decompressobj().decompress(view[at:end])
        except zstandard.ZstdError as error:
            raise DamagedArchive(str(error)) from error
        at = end


def _parse_headers(raw: bytes, first: str) -> tuple[dict[str, str], bytes]:
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not lines[0].startswith(first):
        raise DamagedArchive(f"record has no {first} headers")
    fields = [line.partition(":") for line in lines[1:]]
    if any(not colon for _, colon, _ in fields):
        raise DamagedArchive("header line without a colon")
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _page(name: str | None) -> int | None:
    value = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def parse_record(raw: bytes) -> dict:
    """Check one record's headers, lengths and payload digest, and return what it holds."""
    warc, rest = _parse_headers(raw, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - warc.keys()
    if missing:
        raise DamagedArchive(f"record lacks {', '.join(sorted(missing))}")
    block = rest[: int(warc["content-length"])]
    if len(block) < int(warc["content-length"]) or rest[len(block) :] != b"\r\n\r\n":
        raise DamagedArchive("record length differs from its header")
    http, payload = _parse_headers(block, "HTTP/")
    size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or _base32(hashlib.sha1(payload).digest()) != digest):
        raise DamagedArchive("payload differs from its length or digest")
    return {
        "page_id": _page(warc["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": _page(warc.get("warc-refers-to")),
        "url": warc.get("warc-target-uri"),
        "payload": None if revisit else payload,
    }


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html; a null html is empty) and list the archives.

    Of the pages whose equal payloads have ``min_bytes`` at least, the one with the smallest page_id is the response
    and the others revisit it; all smaller payloads are responses. Rows that repeat the response's page_id are
    responses too. A page without id revisits an equal one that has an id.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("sha1")
    )
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    own = F.col("page_id").eqNullSafe(F.col("first")) | (F.octet_length("html") < min_bytes)
    rows = rows.join(first, "sha1").select("page_id", "url", "html", "sha1", F.when(~own, F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/pages-{part:06d}-{piece:04d}.warc.zst"
            write_file(path, archive_frames(held))
            return pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(held)]})

        for batch in batches:
            for some in slices(batch, "html"):
                for row in some.to_pylist():
                    payload = row["html"].encode()
                    digest = _base32(bytes.fromhex(row["sha1"]))
                    held.append(_record(row["page_id"], row["url"], payload, digest, row["refers_to"], date))
                    size += len(payload)
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    piece, held, size = piece + 1, [], 0
        if held:
            yield flush()

    return staged(rows.mapInArrow(write, "path string, n_records long"))


_ROW = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, each checked; a damaged one fails the read.

    So does an archive that doesn't hold ``n_records`` records, if ``archives`` has this column.

    Returns page_id, payload_bytes and payload_digest (both of the full payload, also for revisits), record_type,
    refers_to and, if asked for, url and payload (null for revisits).
    """
    schema = _ROW + ", url string, payload binary" * with_payload
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_records in zip(batch["path"].to_pylist(), batch["n_records"].to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    raw = file.read()
                try:
                    rows = [{k: v for k, v in parse_record(x).items() if k in fields.names} for x in read_records(raw)]
                    if n_records is not None and len(rows) != n_records:
                        raise DamagedArchive(f"{len(rows)} of {n_records} records")
                except DamagedArchive as error:
                    raise DamagedArchive(f"{path}: {error}") from error
                yield pa.RecordBatch.from_pylist(rows, fields)

    n_records = F.col("n_records") if "n_records" in archives.columns else F.lit(None).cast("long").alias("n_records")
    return archives.select("path", n_records).repartition(archives.count() or 1, "path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold for each."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_folder(spark, "warc")), with_payload=False)
