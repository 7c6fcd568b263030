"""Web pages in WARC records, packed in ZIP files that are read by byte range.

A package is a ZIP file with two members, both stored without further compression:
`archive/data.warc.gz`, one gzip member a record, and `indexes/index.cdxj`, a line a record with
its place in the archive.  A reader takes the directory at the package's end (ZIP64 or not),
finds the members, reads the index and fetches the wanted records' bytes alone.

Tasks read and write packages by URI (`file:`, `hdfs:`, `s3:`, ...) in storage they all share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalflow.session import new_work_dir, saved

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A package is closed at the first record that takes its archive over this size.
PACKAGE_BYTES = 32 << 20
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 4 << 20

RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
PLACES = "package string, record_id string, record_type string, at long, length long"


def assign_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """`pages` with payload_bytes, payload_digest and refers_to.

    Among equal payloads of `least_bytes` or more, every page but that with the smallest `key`
    refers to it; refers_to is null for the others.  A null payload counts as empty.
    Only keys and digests are grouped; one payload that many pages share is no hot spot.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.withColumns({"payload_bytes": F.octet_length(body).cast("long"), "payload_digest": F.sha2(body, 256)})
    light = pages.where(F.col("payload_bytes") >= least_bytes).select(key, "payload_digest")
    first = light.groupBy("payload_digest").agg(F.min(key).alias("refers_to"), F.max(key).alias("last"))
    first = first.where("refers_to < last").drop("last")
    revisits = light.join(first, "payload_digest").where(F.col(key) > F.col("refers_to")).distinct()
    return pages.join(revisits, [key, "payload_digest"], "left")


def _record(row: dict, written: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, with the full payload's length, and no payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Date": written,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": PROFILE if revisit else "",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else "",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for every row of `pages` (as assign_revisits returns them) to packages in `folder`.

    Returns the packages (package, records), as a written table: of a task that ran twice, it
    names one attempt's packages, so readers see each record once.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row:
            name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row and at < PACKAGE_BYTES:
                        record = gzip.compress(_record(row, written), compresslevel=1, mtime=0)
                        archive.write(record)
                        place = {"id": row["record_id"], "type": "response" if row["refers_to"] is None else "revisit", "offset": at, "length": len(record)}
                        index.append(f"{row['record_id']} {json.dumps(place)}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["package", "records"])

    rows = pages.select(
        F.col(key).cast("string").alias("record_id"), F.col(url).alias("url"), F.col("refers_to").cast("string").alias("refers_to"),
        "payload_bytes", "payload_digest", F.when(F.col("refers_to").isNull(), F.col(payload).cast("binary")).alias("payload"),
    )
    return saved(rows.mapInArrow(write, "package string, records long"), "warc-packages")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if tail[max(0, end - 20) : end][:4] == b"PK\x06\x07":
        (at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, length, start = struct.unpack("<QQQ", file.read_at(56, at)[32:56])
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, note_size, local = struct.unpack("<10xH8xLLHHH8xL", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, in this order, for the fields that are all ones
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, local))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            found[name] = local + 30 + sum(struct.unpack("<HH", file.read_at(4, local + 26))), packed
        at += 46 + name_size + extra_size + note_size
    return found


def list_records(packages: DataFrame) -> DataFrame:
    """The place of every record of `packages` (column package), from the indexes alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch.column("package").to_pylist()):
            store, path = fs.FileSystem.from_uri(package)
            with store.open_input_file(path) as file:
                found = members(file)
                lines = file.read_at(found[INDEX][1], found[INDEX][0]).decode().splitlines()
            places = [json.loads(line[line.index("{") :]) for line in lines]
            columns = [[package] * len(places), *([p[k] for p in places] for k in ("id", "type")), [found[ARCHIVE][0] + p["offset"] for p in places], [p["length"] for p in places]]
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["package", "record_id", "record_type", "at", "length"])

    return packages.select("package").mapInArrow(read, PLACES)


def _parsed(data: bytes) -> dict:
    """Fields of one record; the digest of a payload that is there must be the header's."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    name = lambda field: fields[field][len("<urn:page:") : -1] if field in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {name('WARC-Record-ID')}: the payload isn't that which its headers describe")
    return {
        "record_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_records(places: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records at `places`, any part of what list_records returns, by byte range.

    Returns their headers' fields and, if wanted, the payload (null for revisits).
    """
    schema = RECORDS + (", payload binary" if with_payload else "")
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)
        for batch in batches:
            wanted = sorted(zip(*(batch.column(c).to_pylist() for c in ("package", "at", "length"))))
            while wanted:
                package, start, _ = wanted[0]
                n = next((i for i, (p, at, length) in enumerate(wanted) if i and (p != package or at + length - start > FETCH_BYTES)), len(wanted))
                near, wanted = wanted[:n], wanted[n:]
                store, path = fs.FileSystem.from_uri(package)
                with store.open_input_file(path) as file:
                    data = file.read_at(near[-1][1] + near[-1][2] - start, start)
                yield table([_parsed(data[at - start : at - start + length]) for _, at, length in near])

    return places.mapInArrow(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page in packages under the shared work folder, and read all records back."""
    marked = assign_revisits(pages.select("page_id", "url", "html"), "page_id", "html")
    packages = write_packages(marked, new_work_dir(pages.sparkSession, "warc"))
    records = read_records(list_records(packages), with_payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )
