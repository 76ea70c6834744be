"""Web archives in WARC format: written with an index, read back by byte ranges.

Writing makes one index row per record with its file, offset, length, url and digest.
Readers select records on that index, sort them by file and offset, and fetch neighbours
with one read, so that a small selection never reads whole archives.  Every record is a
gzip member of its own, as the format recommends.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables

RESPONSE, REVISIT = "response", "revisit"
FILE_BYTES = 256 << 20
# Records this close together are fetched with one read, which ends at so many bytes.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20
# Bytes of records, as stored, that one task reads.
TASK_BYTES = 16 << 20

_INDEX = "id bigint, url string, record_type string, refers_to bigint, digest string, path string, offset bigint, length bigint"
_RECORDS = "id bigint, url string, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _one_line(text: str | None) -> str:
    """Header values end at a line break, so breaks and percent signs are written as escapes."""
    return (text or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _as_given(text: str) -> str:
    return text.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record_bytes(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that holds the http headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {RESPONSE if refers_to is None else REVISIT}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {_one_line(url)}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join([*fields, "", ""]).encode("utf-8") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; the payload of a revisit is null, its size is known."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    revisit = fields["WARC-Type"] == REVISIT
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "id": page("WARC-Record-ID"),
        "url": _as_given(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": sizes[0] if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _file_system(spark_path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(spark_path if "://" in spark_path or spark_path.startswith("file:") else f"file://{spark_path}")


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (id, url, payload) under ``folder`` and return the written index.

    Of records with equal payloads, the one with the smallest id holds it as a response;
    the others are revisits that refer to it.  A null payload is empty.  Rows that
    repeat the smallest id are responses too.  Ids must not be null.

    Tasks write files under names of their own and report only what they finished, so a
    repeated task leaves an unused file but never a wrong index.  Texts are shuffled
    once at most, by id, so that a payload shared by very many pages stays spread out.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    digests = tables.stored(pages.select("id", F.sha1(payload).alias("sha")), "payload-digests")
    first = digests.groupBy("sha").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = digests.join(tables.stored(first, "shared-payloads"), "sha").where("id != refers_to")
    copies = tables.stored(copies.select("id", "sha", "refers_to").distinct(), "revisits")
    rows = pages.select("id", "url", payload.alias("payload"), F.sha1(payload).alias("sha"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["sha"])).decode("ascii")
                record = record_bytes(row["id"], row["url"], row["payload"], digest, row["refers_to"], date)
                packer = zlib.compressobj(4, wbits=31)
                packed = packer.compress(record) + packer.flush()
                out.write(packed)
                kind = RESPONSE if row["refers_to"] is None else REVISIT
                index.append((row["id"], row["url"], kind, row["refers_to"], digest, f"{folder}/{name}", at, len(packed)))
                at += len(packed)
            yield from _batch(index, _INDEX)
        if out is not None:
            out.close()

    joined = rows.join(copies, ["id", "sha"], "left").select("id", "url", "payload", "sha", "refers_to")
    return tables.stored(joined.mapInArrow(write, _INDEX), "archive-index")


def _batch(rows: list[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [c.split() for c in columns.split(", ")]
    if rows:
        arrays = [pa.array(values, types[kind]) for values, (_, kind) in zip(zip(*rows), fields)]
        yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def coalesced(ranges: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Groups of (path, offset, length), given in order, that one read can fetch."""
    group: list[tuple[str, int, int]] = []
    for path, offset, length in ranges:
        if group:
            last = group[-1]
            near = path == last[0] and offset - last[1] - last[2] <= MAX_GAP
            if not near or offset + length - group[0][1] > MAX_READ:
                yield group
                group = []
        group.append((path, offset, length))
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Records that ``index`` (path, offset, length) selects, parsed from the archives.

    Returns id, url, record_type, refers_to, digest (of the payload as read), payload_bytes
    and payload; a revisit has its payload's size and digest, but not the payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opened = None, None
        for batch in batches:
            selected = zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length")))
            for group in coalesced(selected):
                path, start, _ = group[0]
                if held != path:
                    system, inner = _file_system(path)
                    held, opened = path, system.open_input_file(inner)
                data = opened.read_at(group[-1][1] + group[-1][2] - start, start)
                records = [parse_record(zlib.decompress(data[o - start:o - start + n], wbits=31)) for _, o, n in group]
                yield from _batch([tuple(r.values()) for r in records], _RECORDS)

    # Tasks get their share of the records' bytes: the index alone is too small to tell their number.
    size = index.agg(F.sum("length")).first()[0] or 0
    ordered = index.select("path", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "path", "offset")
    return ordered.sortWithinPartitions("path", "offset").mapInArrow(read, _RECORDS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read every record back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url.
    """
    pages = tables.read(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")
    )
    index = write_archives(pages, tables.new_folder(spark, "archives"))
    return read_records(index).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to", "url",
    )
