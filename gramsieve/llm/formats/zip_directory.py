"""Locate the members of a ZIP file from its central directory, without reading their content."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED = 0
DEFLATED = 8

# Signature and struct layout of each ZIP record type. Pad bytes (x) skip unused fields.
_END_OF_CENTRAL_DIRECTORY = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIRECTORY = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG = 0x1
_UTF8_FLAG = 0x800


class ZipMember(NamedTuple):
    """A ZIP member's name, compression ``method``, and the byte range (``offset``, ``n_bytes``) of its content."""

    name: str
    method: int
    offset: int
    n_bytes: int


def read_central_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file. Raise ``ValueError`` if it is corrupt, multi-disk or encrypted."""
    disk_number, n_entries, size, offset = _locate_central_directory(file)
    if disk_number:
        raise ValueError("The ZIP file is split over several disks")
    directory = file.read_at(size, offset)
    position = 0
    for _ in range(n_entries):
        entry = _unpack_record(_DIRECTORY_ENTRY, directory, position)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        name_start = position + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + name_len
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The member {name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_start : extra_start + extra_len],
        )
        yield ZipMember(
            name, method, _read_content_offset(file, header_offset), compressed_size
        )
        position = extra_start + extra_len + comment_len


def _read_content_offset(file: pa.NativeFile, header_offset: int) -> int:
    """Return the offset of a member's content, computed from its local header.

    The local header repeats the file name, and its extra field may differ in length from the central directory's.
    """
    header_size = _LOCAL_HEADER[1].size
    name_len, extra_len = _unpack_record(
        _LOCAL_HEADER, file.read_at(header_size, header_offset)
    )
    return header_offset + header_size + name_len + extra_len


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the disk number and the central directory's entry count, size and offset."""
    (signature, eocd_layout), locator_size = (
        _END_OF_CENTRAL_DIRECTORY,
        _ZIP64_LOCATOR[1].size,
    )
    tail_size = min(file.size(), locator_size + eocd_layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    position = tail.rfind(
        signature, 0, max(0, tail_size - eocd_layout.size + len(signature))
    )
    while (
        position >= 0
        and position
        + eocd_layout.size
        + _unpack_record(_END_OF_CENTRAL_DIRECTORY, tail, position)[-1]
        != tail_size
    ):
        position = tail.rfind(signature, 0, position)
    if position < 0:
        raise ValueError("The file does not end like a ZIP file")
    if position >= locator_size and tail.startswith(
        _ZIP64_LOCATOR[0], position - locator_size
    ):
        (zip64_eocd_offset,) = _unpack_record(
            _ZIP64_LOCATOR, tail, position - locator_size
        )
        return _unpack_record(
            _ZIP64_END_OF_CENTRAL_DIRECTORY,
            file.read_at(_ZIP64_END_OF_CENTRAL_DIRECTORY[1].size, zip64_eocd_offset),
        )
    return _unpack_record(_END_OF_CENTRAL_DIRECTORY, tail, position)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values, stored in order in the ZIP64 extra field."""
    position = 0
    while position + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, position)
        if field_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(_ZIP64_SENTINEL)}Q", extra, position + 4
                )
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return values


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, position) or len(data) < position + layout.size:
        raise ValueError(f"A ZIP record that begins with {signature!r} is missing")
    return layout.unpack_from(data, position)
