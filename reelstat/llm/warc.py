"""Web pages as WARC records in ZIP packages: written by tasks, found through the ZIP directories, read by byte ranges.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/records.idx`` (offset and length of each record), both stored
uncompressed, so any record can be read from the package without unpacking it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import scratch_path
from reelstat.sources.tables import open_store

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.idx"
PACKAGE_BYTES = 1 << 28
"""A package is closed after this many payload bytes."""
SLICE_BYTES = 4 << 20
"""Records are read back in runs of about this many compressed bytes."""
TASK_SLICES = 16
"""Slices that one task reads, where there are more than enough for all cores."""
SMALLEST_REVISIT = 100
_TAIL = 22 + (1 << 16) + 20


def format_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` that keeps the HTTP header with the payload's size but no payload."""
    revisit = first is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{first}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_record(record: bytes) -> dict:
    """The fields of one record. A response's payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if found != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page_number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": payload, "payload_bytes": size, "payload_digest": digest, "refers_to": _page_number(fields.get("WARC-Refers-To"))}


def find_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file, from its central directory and that of ZIP64."""
    length = file.size()
    tail_at = max(0, length - _TAIL)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    size, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        size, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = file.read_at(size, start), 0, {}
    while at < len(directory):
        method, packed, full, name_size, extra_size, note_size = struct.unpack_from("<10xH8xIIHHH", directory, at)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, place = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while place + 4 <= len(extra):
            kind, held = struct.unpack_from("<HH", extra, place)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, place + 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            place += 4 + held
        if method == 0:
            members[name] = (offset, packed)
        at += 46 + name_size + extra_size + note_size
    for name, (offset, packed) in members.items():
        name_size, extra_size = struct.unpack("<HH", file.read_at(4, offset + 26))
        members[name] = (offset + 30 + name_size + extra_size, packed)
    return members


def _write_package(store: fs.FileSystem, path: str, rows: Iterator[tuple], date: str) -> int:
    """Write one package from the rows that come, up to its size limit, and return its number of records."""
    index, at, held = [], 0, 0
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as archive:
            for page_id, url, html, size, digest, first in rows:
                payload = (html or "").encode("utf-8", "replace")
                packed = gzip.compress(format_record(page_id, url, payload, size, digest, first, date), 3, mtime=0)
                archive.write(packed)
                index.append((at, len(packed)))
                at, held = at + len(packed), held + len(payload)
                if held >= PACKAGE_BYTES:
                    break
        package.writestr(INDEX, np.array(index, "<u8").tobytes())
    return len(index)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page into ZIP packages below ``folder``; returns their ``path`` and ``records``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id holds the payload and the others refer to it. Rows that repeat
    this id and payload, and rows without an id, hold their payload. NULL html
    is an empty payload. Every attempt of a task writes under names of its own,
    and only those of finished tasks are returned.
    """
    spark = pages.sparkSession
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
                         F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    copies_path, listed_path = scratch_path(spark, "page-copies"), scratch_path(spark, "packages")
    (keyed.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
     .where("pages > 1 AND first IS NOT NULL").select("digest", "first").write.parquet(copies_path))
    first = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = (keyed.join(spark.read.parquet(copies_path), "digest", "left")
            .select("page_id", "url", F.when(first.isNull(), F.col("html")).alias("html"), "size", "digest", first.alias("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        records = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for row in records:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            written = _write_package(store, f"{root}/{name}", chain([row], records), date)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([written], pa.int64())})

    rows.mapInArrow(write, "path string, records long").write.parquet(listed_path)
    return spark.read.parquet(listed_path)


def read_packages(packages: DataFrame) -> DataFrame:
    """Read the records of all packages named in ``path``: ids, url, type, payload with size and digest, and what a revisit refers to.

    The number of tasks follows the archives' bytes, not the size of the small table that says where they lie.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = find_members(file)
                index = np.frombuffer(file.read_at(members[INDEX][1], members[INDEX][0]), "<u8").reshape(-1, 2).astype(np.int64)
            runs = np.split(index, np.flatnonzero(np.diff(index[:, 0] // SLICE_BYTES)) + 1)
            yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "offset": pa.array([int(r[0, 0]) + members[RECORDS][0] for r in runs], pa.int64()),
                                              "sizes": pa.array([r[:, 1].tolist() for r in runs], pa.list_(pa.int64()))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    packed, at, found = file.read_at(sum(sizes), offset), 0, []
                for size in sizes:
                    found.append(parse_record(gzip.decompress(packed[at:at + size])))
                    at += size
                yield pa.RecordBatch.from_pylist(found, schema=fields)

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    spark, slices_path = packages.sparkSession, scratch_path(packages.sparkSession, "archive-slices")
    packages.select("path").mapInArrow(locate, "path string, offset long, sizes array<long>").write.parquet(slices_path)
    slices = spark.read.parquet(slices_path)
    found = slices.count()
    tasks = max(min(found, 4 * spark.sparkContext.defaultParallelism), found // TASK_SLICES, 1)
    return slices.repartition(tasks, "path", "offset").mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
