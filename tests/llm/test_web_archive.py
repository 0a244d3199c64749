"""Test ZIP central directory parsing and WARC record reads and writes in WACZ packages. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gramsieve.llm import queries, queries_sql
from gramsieve.llm.formats.archive_reader import read_index, read_records
from gramsieve.llm.formats.archive_writer import write_archives
from gramsieve.llm.formats.zip_directory import read_central_directory
from tests.helpers import make_arrow_table, assert_rows_equal, frame
from tests.llm.corpora import NO_BROADCAST_SETTINGS

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, original string"
PAYLOAD_WITH_ARCHIVE_MARKERS = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\x00"
)
ROWS = [
    (*row, "own", "own")
    for row in [
        *[(i, f"https://example.org/{i}", "é" * 500) for i in range(40)],
        *[(i, "https://example.org/short", "x" * 999) for i in (50, 51)],
        *[(60, "https://example.org/twice", "y" * 2000)] * 2,
        (59, "https://example.org/a b\r\nWARC-Type: revisit", "y" * 2000),
        (None, "", "y" * 2000),
        (70, None, None),
        (71, "no url at all", ""),
        (72, "https://example.org/漢", PAYLOAD_WITH_ARCHIVE_MARKERS),
        (73, "https://example.org/long", "long " * 500_000),
    ]
]


def make_zip_bytes(members, method=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            zip_file.writestr(
                name, data, zipfile.ZIP_STORED if name.endswith("a.warc") else method
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_central_directory_locates_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    members = {"first": b"tiny", "é/second": b"content" * 9, "empty": b""}
    zip_bytes = make_zip_bytes(members, comment=b"PK\x05\x06" + b"not the end" * 4)
    assert (b"PK\x06\x06" in zip_bytes) == zip64
    entries = read_central_directory(pa.BufferReader(zip_bytes))
    assert {
        entry.name: zip_bytes[entry.offset :][: entry.n_bytes] for entry in entries
    } == members
    for truncated in (b"", zip_bytes[:-1], zip_bytes[5:]):
        with pytest.raises(ValueError):
            list(read_central_directory(pa.BufferReader(truncated)))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_round_trip_matches_reference_sql(spark, configure, tmp_path, rows):
    configure(NO_BROADCAST_SETTINGS)
    pq.write_table(make_arrow_table(PAGES_SCHEMA, rows), tmp_path / "pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "pages.parquet")).create_view("pages")
    expected = connection.sql(queries_sql.WEB_ARCHIVE_ROUND_TRIP).fetchall()
    assert_rows_equal(queries.web_archive_round_trip(spark, str(tmp_path)), expected)


def test_packages_are_readable_by_standard_tools(spark, tmp_path):
    packages = write_archives(
        frame(spark, PAGES_SCHEMA, ROWS[:42]).coalesce(1),
        str(tmp_path),
        package_records=16,
    ).collect()
    assert sorted(row.n_records for row in packages) == [10, 16, 16]
    for path, n_records in packages:
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == n_records
            )
            index = package.read("indexes/index.cdxj").splitlines()
            assert index == sorted(index) and index[0].startswith(b"org,example)/")


def write_third_party_package(
    spark,
    folder,
    index_name="indexes/index.cdxj",
    method=zipfile.ZIP_STORED,
    archive="a.warc",
):
    """Write a package of uncompressed records, as a third-party tool might, and return a DataFrame of paths."""
    records, index_lines = b"", ["!meta 0 {}"]
    for i in range(30):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{i}\r\nContent-Length: {i}\r\n\r\n"
        record = header.encode() + b"\xff" * i + b"\r\n\r\n"
        index_entry = {
            "url": f"urn:{i}",
            "filename": archive,
            "offset": len(records),
            "length": len(record),
        }
        index_lines.append(f"urn:{i} 20250101000000 {json.dumps(index_entry)}")
        records += record
    index = "\n".join(index_lines).encode()
    members = {
        f"archive/{archive}": records,
        index_name: gzip.compress(index) if index_name.endswith("gz") else index,
    }
    (folder / "foreign.wacz").write_bytes(make_zip_bytes(members, method))
    return frame(
        spark, "path string", [(f"file:{folder}/foreign.wacz",)] * 2 + [(None,)]
    )


@pytest.mark.parametrize(
    "index_name, method",
    [
        ("indexes/index.cdxj", zipfile.ZIP_STORED),
        ("indexes/index.cdx.gz", zipfile.ZIP_DEFLATED),
    ],
)
def test_reads_filtered_records_from_third_party_package(
    spark, tmp_path, monkeypatch, index_name, method
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    index_df = read_index(
        write_third_party_package(spark, tmp_path, index_name, method), split_bytes=11
    )
    records_df = read_records(index_df.filter("url != 'urn:7'")).select(
        "url", "record_type", "payload"
    )
    assert_rows_equal(
        records_df, [(f"urn:{i}", "resource", b"\xff" * i) for i in range(30) if i != 7]
    )


def test_missing_index_or_deflated_archive_fails_job(spark, tmp_path):
    with pytest.raises(PySparkException, match="no CDXJ index"):
        read_index(write_third_party_package(spark, tmp_path, "notes.txt"))
    with pytest.raises(PySparkException, match="no stored archive"):
        read_index(
            write_third_party_package(
                spark, tmp_path, method=zipfile.ZIP_DEFLATED, archive="b.warc"
            )
        ).collect()
