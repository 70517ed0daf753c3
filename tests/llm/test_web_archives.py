"""Tests for ZIP directory parsing and for round-tripping pages through packaged WARC files."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from curbflow.llm import plans
from curbflow.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    write_archives,
)
from curbflow.llm.zip_directory import ArchiveError, read_directory
from tests.llm.support import index_by_id, read_table_rows, with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_third_party_package(path, compression=zipfile.ZIP_STORED):
    """Write a package of two plain WARC files and a gzipped index. The second record is deliberately corrupted."""
    index_lines = []
    with zipfile.ZipFile(path, "w") as package:
        for name, body in (("good", "hello"), ("bad", "jello")):
            headers = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{name}>\r\nContent-Length: 5\r\n"
            record = f"{headers}WARC-Payload-Digest: sha1:{digest('hello')}\r\n\r\n{body}\r\n\r\n"
            package.writestr(f"archive/{name}.warc", f"padding{record}", compression)
            entry = {
                "url": name,
                "offset": "7",
                "length": str(len(record)),
                "filename": f"{name}.warc",
            }
            index_lines.append(
                gzip.compress(f"{name} 20240101000000 {json.dumps(entry)}\n".encode())
            )
        package.writestr("indexes/index.cdx.gz", b"".join(index_lines))


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    contents = {
        "first": b"x" * 100,
        "dir/é": random.Random(1).randbytes(3 << 20),
        "small": b"y",
        "empty": b"",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06 looks like the end record, but is a comment"
        for index, (name, data) in enumerate(contents.items()):
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if index % 2 else zipfile.ZIP_STORED
            )
    file = pa.BufferReader(buffer.getvalue())
    assert (b"PK\x06\x06" in buffer.getvalue()[-300:]) == zip64
    assert {
        member.name: b"".join(member.chunks(file)) for member in read_directory(file)
    } == contents
    for truncated in (buffer.getvalue()[:-5], b"PK", b""):
        with pytest.raises(ArchiveError):
            read_directory(pa.BufferReader(truncated))


def test_edge_case_pages_round_trip(spark, tmp_path):
    special_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    large_html = random.Random(1).randbytes(1 << 20).hex()
    rows = [
        (5, "http://a/x y\r\n", special_html),
        (-3, None, special_html),
        (None, "u", special_html),
        (7, "é", None),
        (8, "u", ""),
    ]
    rows += [(9, "u", large_html), (10, "u", "twice"), (10, "u", "twice")]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "digest", "original"
    ).coalesce(1)
    archives_df = write_archives(
        pages_df, f"{tmp_path}/with space", archive_bytes=1_000
    )
    actual = read_records(read_index(archives_df), stretch_bytes=300).collect()
    assert archives_df.count() > 1
    assert Counter(
        (r.page_id, r.url, r.record_type, r.refers_to, r.payload and r.payload.decode())
        for r in actual
    ) == {
        (5, "http://a/x%20y%0D%0A", "revisit", -3, None): 1,
        (-3, None, "response", None, special_html): 1,
        (None, "u", "revisit", -3, None): 1,
        (7, "é", "response", None, b""): 1,
        (8, "u", "revisit", 7, None): 1,
        (9, "u", "response", None, large_html): 1,
        (10, "u", "response", None, "twice"): 2,
    }
    expected_metadata = {
        (page_id, len((html or "").encode()), digest(html)) for page_id, _, html in rows
    }
    assert {
        (row.page_id, row.payload_bytes, row.payload_digest) for row in actual
    } == expected_metadata
    assert read_index(list_archives(spark, str(tmp_path))).count() == len(rows)


def test_packages_open_with_standard_tools_and_respect_min_revisit_bytes(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = b""
    for path in Path(tmp_path).iterdir():
        with zipfile.ZipFile(path) as package:
            records += gzip.decompress(package.read("archive/data.warc.gz"))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    assert (
        records.count(b"WARC-Type: response"),
        records.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "other.wacz")
    index_df = read_index(list_archives(spark, str(tmp_path)))
    (record,) = read_records(index_df.filter("url = 'good'")).collect()
    assert (record.page_id, record.record_type, record.payload) == (
        None,
        "resource",
        b"hello",
    )
    with pytest.raises(PythonException, match="fails its digest"):
        read_records(index_df).collect()


def test_rejects_package_without_range_read_support(spark, tmp_path):
    write_third_party_package(tmp_path / "packed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="no stored member"):
        read_index(list_archives(spark, str(tmp_path))).collect()


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        read_records(
            read_index(
                write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
            )
        ).collect()
        == []
    )


def test_stored_pages_round_trip(spark, medium_dir):
    actual = index_by_id(plans.archived_pages(spark, medium_dir), "page_id")
    first_id_by_html = {}
    pages = sorted(
        read_table_rows(medium_dir, "pages"), key=lambda page: page["page_id"]
    )
    assert len(actual) == len(pages)
    for page_id, _, html in (page.values() for page in pages):
        type_and_ref = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        assert tuple(actual[page_id].values()) == (
            page_id,
            len(html.encode()),
            digest(html),
            *type_and_ref,
        )
