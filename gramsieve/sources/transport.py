"""Executor-side file I/O for local and mounted disks, HDFS, S3, GCS and read-only HTTP."""

import re
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_LOCATION = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_WEB_PREFIXES = ("http://", "https://")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ATOMIC_UPLOADS = ("s3", "gcs")
_RETRY_PAUSES_SECONDS = (1, 5, 25)
_TIMEOUT_SECONDS = 60
_PIECE_BYTES = 32 * 1024 * 1024
_FETCHED_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


class FetchResult(NamedTuple):
    """Result of reading a file. ``problem`` is ``absent``, ``unreadable`` or None; servers may omit ``modified_at``."""

    problem: str | None
    modified_at: datetime | None = None
    content: bytes | None = None


def is_http_url(uri: str) -> bool:
    """Return whether ``uri`` is an HTTP(S) URL rather than a file system path."""
    return uri.startswith(_WEB_PREFIXES)


class Transport:
    """Reads and writes fully qualified URIs, caching one connection per file system."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def inspect(self, uri: str) -> FetchResult:
        """Check that a file can be opened and get its modification time, without reading its content."""
        return (
            _request_with_retries(uri, "HEAD")._replace(content=None)
            if is_http_url(uri)
            else self._open(uri, 0)
        )

    def read(self, uri: str, decompress: bool = False) -> FetchResult:
        """Read an entire file, optionally decompressing it based on its extension."""
        return (
            _request_with_retries(uri, "GET")
            if is_http_url(uri)
            else self._open(uri, None, decompress)
        )

    def write(self, uri: str, content: bytes | None) -> None:
        """Write a file atomically, even with concurrent task attempts. Create a directory if ``content`` is None."""
        filesystem, path = self.resolve(uri)
        if content is None:
            filesystem.create_dir(path)
            return
        write_path = path
        if filesystem.type_name not in _ATOMIC_UPLOADS:
            parent_dir = path.rpartition("/")[0]
            filesystem.create_dir(parent_dir)
            write_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != path:
            filesystem.move(write_path, path)

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        uri_parts = _LOCATION.fullmatch(uri)
        root_uri = f"{_ARROW_SCHEMES.get(uri_parts['scheme'], uri_parts['scheme'])}://{uri_parts['authority'] or ''}/"
        if root_uri not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._systems[root_uri]
        return filesystem, base_path.rstrip("/") + uri_parts["path"]

    def _open(
        self, uri: str, n_bytes: int | None, decompress: bool = False
    ) -> FetchResult:
        filesystem, path = self.resolve(uri)
        try:
            info = filesystem.get_file_info(path)
            if not info.is_file:
                return FetchResult(
                    "absent" if info.type == fs.FileType.NotFound else "unreadable"
                )
            with filesystem.open_input_stream(
                path, compression="detect" if decompress else None
            ) as stream:
                return FetchResult(None, info.mtime, stream.read(n_bytes))
        except PermissionError:
            return FetchResult("unreadable")


def fetch_arrow_arrays(
    path_arrays: Iterable[pa.Array], fetch: Callable[[Transport, str], FetchResult]
) -> Iterator[pa.Array]:
    """Yield Arrow arrays with one ``FetchResult`` struct per path, flushing by size to limit memory use."""
    transport = Transport()
    for paths in path_arrays:
        buffer, buffered_bytes = [], 0
        for n_fetched, path in enumerate(paths.to_pylist(), start=1):
            buffer.append(fetch(transport, path))
            buffered_bytes += len(buffer[-1].content or b"")
            if buffered_bytes >= _PIECE_BYTES or n_fetched == len(paths):
                yield pa.array(buffer, _FETCHED_TYPE)
                buffer, buffered_bytes = [], 0


def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path`` and yield the written paths."""
    transport = Transport()
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            transport.write(path.as_py(), content.as_py())
        yield batch.select(["path"])


def _request_with_retries(url: str, method: str) -> FetchResult:
    for delay in _RETRY_PAUSES_SECONDS:
        try:
            return _request_once(url, method)
        except OSError:
            time.sleep(delay)
    return _request_once(url, method)


def _request_once(url: str, method: str) -> FetchResult:
    parts = _LOCATION.fullmatch(url)
    request = urllib.request.Request(
        f"{parts['scheme']}://{parts['authority']}{quote(parts['path'])}", method=method
    )
    try:
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            last_modified = response.headers.get("Last-Modified")
            return FetchResult(
                None,
                parsedate_to_datetime(last_modified) if last_modified else None,
                response.read(),
            )
    except HTTPError as error:
        if error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
            return FetchResult("absent")
        if error.code in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
            return FetchResult("unreadable")
        raise
