"""Read and write WARC records packaged in ZIP files using the WACZ layout.

A package contains WARC files under `archive/` as stored (uncompressed) ZIP members, and CDXJ indexes under
`indexes/` with each record's offset and length. Records can therefore be read by byte range: no extraction is
needed, many tasks can read one package in parallel, and records filtered out of the index are skipped.

Tasks open files through Arrow, so paths may be local, `hdfs://`, `s3://`, `s3a://`, `gs://` or `abfs://`.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.workspace import workspace
from curbflow.llm.zip_directory import STORED, ArchiveError, read_directory
from curbflow.storage import stored

# Split size in bytes. Records that start in the same split of a package are read by one task.
READ_RANGE_BYTES = 4 << 20
# Reads of requested records are coalesced unless the gap between them exceeds this size.
_MAX_GAP_BYTES = 64 << 10

_GZIP_WBITS = zlib.MAX_WBITS | 16
_WARC_NAME = "data.warc.gz"
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?\d+):")

_INDEX_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("url", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`, and return the `path` and `n_records` of each package.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a response
    record and the others as revisit records. A package is closed once it reaches `archive_bytes`. Each task attempt
    writes its own files and only those from successful attempts are returned, so use the result instead of listing
    the directory.

    Null HTML becomes an empty payload, a null URL is omitted from its record, and spaces and control characters in
    URLs are percent-encoded. A page with a null ID is never the target of a revisit. Duplicate rows each get a
    record of the same type. Empty input writes nothing, and extra columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = unhex(sha2(payload, 256)).alias("digest")
    pages_df = pages_df.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), digest
    )
    write_partition = partial(
        _write_packages,
        folder=folder,
        captured=captured or datetime.now(UTC),
        limit=archive_bytes,
    )
    with workspace(pages_df.sparkSession) as store:
        duplicates_df = store(
            pages_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        records_df = pages_df.join(duplicates_df, "digest", "left")
        records_df = records_df.select(
            "page_id",
            "url",
            "payload",
            nullif("original", "page_id").alias("refers_to"),
        )
        return stored(
            records_df.mapInArrow(write_partition, "path string, n_records long")
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.wacz` file under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("path"))


def read_index(archives_df: DataFrame) -> DataFrame:
    """Read the index of the package at each `path`, returning each record's `url`, `offset` and `length`.

    Offsets are relative to the package. Null paths are skipped, and duplicate paths are read once per occurrence.
    A package that is corrupt, has no index, or applies ZIP compression to its WARC files raises an `ArchiveError`.
    """
    paths_df = archives_df.select("path").where(col("path").isNotNull())
    partitioned_df = paths_df.repartition(
        archives_df.sparkSession.sparkContext.defaultParallelism
    )
    return partitioned_df.mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(
    index_df: DataFrame, *, payloads: bool = True, stretch_bytes: int = READ_RANGE_BYTES
) -> DataFrame:
    """Read the records referenced by rows from `read_index`.

    Returns `page_id`, `url`, `record_type`, `record_id`, `refers_to`, `payload`, `payload_bytes` and
    `payload_digest` (base32 SHA-1). Revisit records have no payload, but carry the size and digest of the original.
    Page IDs are null in packages written by other tools. A payload digest mismatch raises an `ArchiveError`.
    If `payloads` is false, payloads are still read and verified but are not returned.
    """
    splits_df = index_df.select(
        "path", "offset", "length", expr(f"offset div {stretch_bytes}").alias("stretch")
    )
    # Set the partition count explicitly: index rows are small, so AQE would coalesce too many into one task.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits_df = splits_df.repartition(
        num_partitions, "path", "stretch"
    ).sortWithinPartitions("path", "offset")
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    return splits_df.mapInArrow(
        partial(_read_record_batches, schema=schema), from_arrow_schema(schema)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _sha1(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _write_packages(
    batches: Iterator[pa.RecordBatch], folder: str, captured: datetime, limit: int
) -> Iterator[pa.RecordBatch]:
    warc_date, cdx_timestamp = (
        f"{captured.astimezone(UTC):{fmt}}"
        for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y%m%d%H%M%S")
    )
    records = (_encode_record(**page, date=warc_date) for page in _rows(batches))
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        index_lines = []
        offset = 0
        checksum = hashlib.sha256()
        with filesystem.open_output_stream(fs_path) as output, zipfile.ZipFile(
            output, "w"
        ) as package:
            with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
                for url, record in chain([first_record], records):
                    entry = {
                        "url": url,
                        "offset": offset,
                        "length": len(record),
                        "filename": _WARC_NAME,
                    }
                    index_lines.append(
                        f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n"
                    )
                    offset += member.write(record)
                    checksum.update(record)
                    if offset >= limit:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
            resources = [
                _build_resource_entry(
                    f"archive/{_WARC_NAME}", offset, checksum.hexdigest()
                ),
                _build_resource_entry(
                    "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
                ),
            ]
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))
        yield pa.record_batch({"path": [path], "n_records": [len(index_lines)]})


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _surt_key(url: str | None) -> str:
    """Return the SURT sort key for CDXJ indexes: the URL with its host labels reversed."""
    host, _, path = (url or "").lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str | None, bytes]:
    """Return the escaped URL and the WARC record, compressed as a standalone gzip member."""
    url = url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    digest = _sha1(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:uuid:{uuid.uuid4()}>"
            if page_id is None
            else f"<urn:page:{page_id}:{digest}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}:{digest}>"
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_text.encode(),
        len(block),
        block,
    )
    return url, zlib.compress(record, 1, _GZIP_WBITS)


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in map(itemgetter("path"), _rows(batches)):
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            try:
                for entries in batched(_read_index_entries(file), 10_000):
                    yield pa.record_batch(
                        [[path] * len(entries), *zip(*entries)], schema=_INDEX_SCHEMA
                    )
            except (ValueError, KeyError, zlib.error) as error:
                raise ArchiveError(f"{path}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = read_directory(file)
    warc_ranges = {
        member.name.removeprefix("archive/"): (
            member.data_offset(file),
            member.packed_size,
        )
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
    ]
    if not indexes:
        raise ArchiveError("there is no index")
    for index in indexes:
        chunks = (
            _decompress_gzip(index.chunks(file))
            if index.name.endswith(".gz")
            else index.chunks(file)
        )
        for line in _iter_lines(chunks):
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[-1])
                offset = int(entry["offset"])
                length = int(entry["length"])
                warc_start, warc_size = warc_ranges.get(entry["filename"], (0, 0))
                if not 0 <= offset < offset + length <= warc_size:
                    raise ArchiveError(
                        f"no stored member {entry['filename']} holds a record at {offset}"
                    )
                yield entry.get("url"), warc_start + offset, length


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for (path, _), entries in groupby(_rows(batches), itemgetter("path", "stretch")):
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            try:
                records = [_decode_record(data) for data in _ranges(file, entries)]
            except (ValueError, KeyError, zlib.error) as error:
                raise ArchiveError(f"{path}: {error}") from error
        yield pa.RecordBatch.from_pylist(records, schema)


def _ranges(file: pa.NativeFile, entries: Iterable[dict]) -> Iterator[bytes]:
    """Yield the bytes of each entry, coalescing nearby ranges into one read. Entries must be sorted by offset."""
    range_groups: list[list[tuple[int, int]]] = []
    for entry in entries:
        if (
            not range_groups
            or entry["offset"] > range_groups[-1][-1][1] + _MAX_GAP_BYTES
        ):
            range_groups.append([])
        range_groups[-1].append((entry["offset"], entry["offset"] + entry["length"]))
    for group in range_groups:
        base_offset = group[0][0]
        data = file.read_at(max(end for _, end in group) - base_offset, base_offset)
        yield from (
            data[start - base_offset : end - base_offset] for start, end in group
        )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _decode_record(data: bytes) -> dict:
    data = data if data.startswith(b"WARC/") else zlib.decompress(data, _GZIP_WBITS)
    headers, body = _split_headers_and_body(data)
    length = int(headers["content-length"])
    if not data.startswith(b"WARC/") or len(body) < length:
        raise ArchiveError("a record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(body[:length]) if is_http else ({}, body[:length])
    )

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm == "sha1" and len(declared_digest) == 32
        else None
    )
    if headers["warc-type"] == "revisit":
        size = http_headers.get("content-length", "")
        payload = None
        size = int(size) if size.isdecimal() else None
        digest = declared_digest
    else:
        size, digest = len(payload), _sha1(payload)
        if declared_digest not in (None, digest):
            raise ArchiveError(
                f"the payload of {headers['warc-record-id']} fails its digest"
            )
    page_id_match, refers_to_match = (
        _PAGE_RECORD_ID.match(headers.get(name, ""))
        for name in ("warc-record-id", "warc-refers-to")
    )
    return {
        "page_id": page_id_match and int(page_id_match[1]),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to_match and int(refers_to_match[1]),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
