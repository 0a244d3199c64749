"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting the packages.

Each stage produces a DataFrame: the ZIP members listed in the central directories, the CDXJ index entries, and the
records that those entries point to. Entries can be filtered before any record is read, and they are repartitioned
so that a single large package is read by many tasks.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.llm.common.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    get_num_partitions,
)
from gramsieve.llm.formats.byte_ranges import repartition_ranges, open_file, read_ranges
from gramsieve.llm.formats.zip_directory import DEFLATED, STORED, read_central_directory
from gramsieve.plans.staging import stage_table

INDEX_SPLIT_BYTES = 32 * 1024 * 1024

_ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
_INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_LINES_PER_BATCH = 10_000


def list_members(packages: DataFrame) -> DataFrame:
    """Return ``path, name, method, offset, n_bytes`` for each ZIP member of each distinct package.

    The input ``path`` column must hold fully qualified paths.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_num_partitions(packages), "path")
        .distinct()
    )
    return map_batches(
        paths,
        _list_members,
        "path string, name string, method bigint, offset bigint, n_bytes bigint",
    )


def read_index(packages: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES) -> DataFrame:
    """Return ``url, captured, mime, status, digest, path, offset, n_bytes`` for each indexed record.

    Uncompressed indexes are read in parallel splits; compressed indexes are streamed. To avoid silently dropping
    records, the job fails if a package has no index or an entry does not fall within an archive that is stored
    without ZIP compression.
    """
    members = stage_table(list_members(packages), "members")
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    splits = (
        members.filter(
            F.col("name").rlike(_INDEX_NAME_PATTERN) & (F.col("n_bytes") > 0)
        )
        .withColumn("step", F.when(is_splittable, split_bytes))
        .withColumn(
            "start",
            F.explode(F.expr("sequence(0L, n_bytes - 1, coalesce(step, n_bytes))")),
        )
        .repartition(get_num_partitions(packages))
    )
    lines = map_batches(splits, _read_index_lines, "path string, line string")
    fields = F.split("line", " ", 3)
    json_fields = F.inline(F.array(F.from_json(fields[2], _INDEX_ENTRY_SCHEMA)))
    entries = lines.select("path", fields[1].alias("captured"), json_fields)

    archives = members.filter(
        F.col("name").rlike(_ARCHIVE_NAME_PATTERN) & (F.col("method") == STORED)
    ).select(
        "path",
        F.regexp_replace("name", "^archive/", "").alias("filename"),
        F.col("offset").alias("base"),
        F.col("n_bytes").alias("archive_bytes"),
    )
    start = F.col("offset").cast("bigint")
    n_bytes = F.col("length").cast("bigint")
    error_message = F.format_string(
        "%s has no stored archive that holds the record of %s", "path", "url"
    )
    offset = F.when(
        start.between(0, F.col("archive_bytes") - n_bytes), F.col("base") + start
    )
    return entries.join(archives, ["path", "filename"], "left").select(
        *["url", "captured", "mime", "status", "digest", "path"],
        offset.otherwise(F.raise_error(error_message)).alias("offset"),
        n_bytes.alias("n_bytes"),
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC record for each index entry returned by :func:`read_index`.

    Returns ``record_id, record_type, url, refers_to_record, headers, http_head, payload``. ``headers`` maps
    lowercase WARC field names to their values. ``payload`` is the raw content block after any HTTP headers. It is
    empty for revisit records; use :func:`resolve_revisits` to look up the original payload.
    """
    byte_ranges = repartition_ranges(entries.select("path", "offset", "n_bytes"))
    headers = F.col("headers")
    return map_batches(
        byte_ranges,
        _read_records,
        "headers map<string, string>, http_head string, payload binary",
    ).select(
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to_record"),
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, taken from the record itself or, for a revisit, the referenced record.

    ``original`` is null if the referenced record is missing. Only revisits and the records they reference are
    joined. ``records`` is staged so that the archives are read only once, so select just the required columns first.
    """
    records = stage_table(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_struct = F.struct(*columns)
    revisits = records.filter(is_revisit).drop("original")
    non_revisits = records.filter(~is_revisit)
    referenced = non_revisits.select(
        F.col("record_id").alias("refers_to_record"), original_struct.alias("original")
    ).join(
        stage_table(revisits.select("refers_to_record").distinct(), "revisited"),
        "refers_to_record",
        "left_semi",
    )
    originals = stage_table(
        referenced.dropDuplicates(["refers_to_record"]), "originals"
    )
    return non_revisits.withColumn("original", original_struct).unionByName(
        revisits.join(originals, "refers_to_record", "left")
    )


def _list_members(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            try:
                members = list(read_central_directory(file))
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
        if not any(re.search(_INDEX_NAME_PATTERN, member.name) for member in members):
            raise ValueError(f"{path} has no CDXJ index")
        yield pa.RecordBatch.from_pylist(
            [{"path": path, **member._asdict()} for member in members]
        )


def _read_index_lines(batches: Batches) -> Batches:
    for split in (split for batch in batches for split in batch.to_pylist()):
        entries = (
            line.decode(errors="replace")
            for line in _iter_split_lines(**split)
            if line.strip() and line[:1] != b"!"
        )
        for chunk in batched(entries, _LINES_PER_BATCH):
            yield pa.record_batch(
                {"path": pa.repeat(split["path"], len(chunk)), "line": list(chunk)}
            )


def _iter_split_lines(
    path: str,
    name: str,
    method: int,
    offset: int,
    n_bytes: int,
    step: int | None,
    start: int,
) -> Iterator[bytes]:
    """Yield the lines of a ZIP member that start within the given split, or all lines if ``step`` is None."""
    with open_file(path) as file:
        position = max(start - 1, 0)
        stream = file.get_stream(offset + position, n_bytes - position)
        if method == DEFLATED:
            stream = _InflateStream(stream)
        elif method != STORED:
            raise ValueError(f"{path}: {name} is packed by the unknown method {method}")
        reader = io.BufferedReader(
            gzip.open(stream) if name.endswith(".gz") else stream, SLICE_BYTES
        )
        if start:
            position += len(reader.readline())
        while (step is None or position < start + step) and (line := reader.readline()):
            position += len(line)
            yield line


class _InflateStream(io.RawIOBase):
    """Readable stream that incrementally decompresses a deflated ZIP member."""

    def __init__(self, compressed_stream: pa.NativeFile):
        self._packed = compressed_stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = b""
        while not chunk and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                SLICE_BYTES
            )
            chunk = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or chunk or self._inflater.eof):
                raise EOFError("A deflated member is cut off")
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _read_records(batches: Batches) -> Batches:
    schema = pa.schema(
        {
            "headers": pa.map_(pa.string(), pa.string()),
            "http_head": pa.string(),
            "payload": pa.binary(),
        }
    )
    for _, raw_records in read_ranges(batches):
        yield pa.record_batch(
            list(map(list, zip(*map(_parse_record, raw_records)))), schema=schema
        )


def _parse_record(stored: bytes) -> tuple[dict[str, str], str | None, bytes]:
    record = gzip.decompress(stored) if stored.startswith(_GZIP_MAGIC) else stored
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_size = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= block_size <= len(body):
        raise ValueError(
            f"An index entry points to {record[:40]!r}, which is not a whole WARC record"
        )
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, body[:block_size]
    http_head, _, payload = body[:block_size].partition(_BLANK_LINE)
    return headers, http_head.decode("latin-1"), payload
