"""Locate ZIP file members from the central directory using only byte-range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_READ_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or cannot be read with range reads."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"a record with the signature {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct formats. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc: int
    packed_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. The local header's length can differ from the directory entry's."""
        size = _LOCAL_HEADER.size
        return (
            self.header_offset
            + size
            + sum(_LOCAL_HEADER.fields(file.read_at(size, self.header_offset)))
        )

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's uncompressed content in chunks, then verify its CRC."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} is packed by the unsupported method {self.method}"
            )
        start = self.data_offset(file)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        crc = 0
        for offset in range(0, self.packed_size, _READ_CHUNK_BYTES):
            chunk = file.read_at(
                min(_READ_CHUNK_BYTES, self.packed_size - offset), start + offset
            )
            chunk = decompressor.decompress(chunk) if self.method == DEFLATED else chunk
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ArchiveError(f"{self.name} fails its checksum")


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Parse the central directory of a ZIP or ZIP64 file and return its members."""
    entry_count, size, offset = _locate_central_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(entry_count):
        (
            flags,
            method,
            crc,
            packed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _ENTRY.fields(directory, pos)
        extra_pos = pos + _ENTRY.size + name_size
        name = directory[extra_pos - name_size : extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, packed_size, header_offset = _apply_zip64_extra(
            [file_size, packed_size, header_offset],
            directory[extra_pos : extra_pos + extra_size],
        )
        members.append(Member(name, method, crc, packed_size, header_offset))
        pos = extra_pos + extra_size + comment_size
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment, so only accept a record whose comment ends at EOF.
    pos = tail.rfind(
        _END.signature, 0, max(tail_size - _END.size + len(_END.signature), 0)
    )
    while pos >= 0 and pos + _END.size + _END.fields(tail, pos)[-1] != tail_size:
        pos = tail.rfind(_END.signature, 0, pos)
    if pos < 0:
        raise ArchiveError("there is no end of a central directory")
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (offset,) = _ZIP64_LOCATOR.fields(tail, pos - _ZIP64_LOCATOR.size)
        return _ZIP64_END.fields(file.read_at(_ZIP64_END.size, offset))
    return _END.fields(tail, pos)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only overflowed values."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID and len(extra) >= 4 + 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
