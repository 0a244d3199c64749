"""Write pages as WARC 1.1 records in ZIP packages that follow the WACZ layout.

Each package contains ``archive/data.warc.gz`` (one gzip member per record), a sorted CDXJ index of the records, a
page list and ``datapackage.json``. Members are stored without ZIP compression, so a record can be read directly by
its offset.
"""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import Batches, map_batches
from gramsieve.llm.formats.byte_ranges import create_file
from gramsieve.plans.staging import stage_table
from gramsieve.sources.hadoop import HadoopPath
from gramsieve.sources.store import VersionedStore, Table

PACKAGES = Table("package_list", "path string, n_records bigint")
PAGE_ID_FIELD = "Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGES_HEAD = json.dumps(
    {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
)
_GZIP_LEVEL = 4


def write_archives(
    pages: DataFrame,
    output: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return ``path, n_records`` for each package.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as
    the ``response``, and the others as ``revisit`` records without the payload. Rows that tie for the largest ID,
    such as duplicate rows, are all written as responses; null IDs sort lowest. A null ``html`` becomes an empty
    payload, a null or blank ``url`` becomes ``about:blank``, and whitespace or control characters in a URL are
    replaced with ``%20``.

    The packages are committed atomically to ``output``, replacing any existing ones. Only the digests of duplicate
    payloads are joined to the pages, so the pages are shuffled only if those digests are too many to broadcast.
    """
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.nullif(F.trim(F.make_valid_utf8("url")), F.lit("")), r"[\x00-\x20\x7F]", "%20"
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.concat(F.lit("sha1:"), F.sha1(payload)).alias("digest"),
    )
    originals = (
        normalized_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .filter(F.col("n_pages") > 1)
    )
    records = _build_records(
        normalized_pages.join(stage_table(originals, "originals"), "digest", "left"),
        capture_time,
    )
    with VersionedStore(pages.sparkSession, output).commit() as transaction:
        folder = HadoopPath(
            pages.sparkSession, transaction.new_folder("packages")
        ).qualified()
        write_partition = partial(
            _write_packages, folder=folder, package_records=package_records
        )
        transaction.replace(
            PACKAGES, map_batches(records, write_partition, PACKAGES.schema)
        )
        return transaction.read(PACKAGES)


def _build_records(pages: DataFrame, capture_time: datetime) -> DataFrame:
    """Build the serialized WARC record, CDXJ index line and page list line for each page.

    The index line omits the length, offset and filename, which are added when the record is written.
    """
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    record_id = _record_id("page_id", "url")
    date = F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}")
    http_head = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    pages = pages.withColumn(
        "block", F.when(is_revisit, http_head).otherwise(F.concat(http_head, "payload"))
    )
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    blank_line = F.lit(b"\r\n\r\n")
    mime = F.when(is_revisit, "warc/revisit").otherwise("text/html")
    index_json = F.to_json(
        F.struct("url", mime.alias("mime"), F.lit("200").alias("status"), "digest")
    )
    return pages.select(
        F.concat(warc_header, blank_line, "block", blank_line).alias("record"),
        F.concat_ws(
            " ", _surt_key(), F.lit(f"{capture_time:%Y%m%d%H%M%S}"), index_json
        ).alias("index_line"),
        F.to_json(F.struct(record_id.alias("id"), "url", date.alias("ts"))).alias(
            "page_line"
        ),
    )


def _record_id(page_id: str, url: str) -> Column:
    """Return a deterministic, name-based UUID, so a revisit can derive its response's ID without reading that record."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, url, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _surt_key() -> Column:
    """Return the URL in SURT form, used as the CDXJ sort key: ``org,example)/path``."""
    url_pattern = r"^(?:[^:/]*://)?([^/?#]*)([^#]*)"
    host, path = (
        F.regexp_extract(F.lower("url"), url_pattern, group) for group in (1, 2)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path
    )


def _write_packages(batches: Batches, folder: str, package_records: int) -> Batches:
    records = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        n_records = _write_package(
            path, chain([first_record], islice(records, package_records - 1))
        )
        yield pa.record_batch({"path": [path], "n_records": [n_records]})


def _write_package(path: str, records: Iterator[list]) -> int:
    index_lines = []
    page_lines = [_PAGES_HEAD]
    archive_hash = hashlib.sha256()
    offset = 0
    with create_file(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for record, index_line, page_line in records:
                gzip_member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
                location_json = json.dumps(
                    {
                        "length": str(len(gzip_member)),
                        "offset": str(offset),
                        "filename": _ARCHIVE_NAME,
                    }
                )
                index_lines.append(
                    f"{index_line.removesuffix('}')},{location_json.removeprefix('{')}"
                )
                page_lines.append(page_line)
                archive_hash.update(gzip_member)
                offset += archive.write(gzip_member)
        resources = [
            _build_resource_descriptor(
                f"archive/{_ARCHIVE_NAME}", archive_hash.hexdigest(), offset
            )
        ]
        for name, lines in {
            "indexes/index.cdxj": sorted(index_lines),
            "pages/pages.jsonl": page_lines,
        }.items():
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(name, content)
            resources.append(
                _build_resource_descriptor(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_resource_descriptor(path: str, sha256: str, n_bytes: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": n_bytes,
    }
