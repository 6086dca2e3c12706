"""List the members of a ZIP or ZIP64 file from its central directory without extracting them."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class Member(NamedTuple):
    """The name, compression method and byte range of a ZIP member."""

    name: str
    method: int
    offset: int
    size: int


class _RecordFormat(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError(
                f"The ZIP record {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.fields, data, len(self.signature))


# ZIP record layouts. Unused fields are skipped as pad bytes.
_EOCD = _RecordFormat(b"PK\x05\x06", "<H4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<12xI12xQQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<22xHH")


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a seekable ZIP file. Raises ``ValueError`` if it is corrupt."""
    entry_count, size, offset = _locate_central_directory(file)
    directory = pa.BufferedInputStream(file.get_stream(offset, size), 1 << 16)
    for _ in range(entry_count):
        fields = _CENTRAL_HEADER.parse(directory.read(_CENTRAL_HEADER.size))
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name = directory.read(name_size).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory.read(extra_size),
        )
        directory.read(comment_size)
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")

        # The local header has its own name and extra field, which may differ in length.
        local_field_sizes = _LOCAL_HEADER.parse(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_field_sizes),
            compressed_size,
        )


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        disk_number, *directory_info, comment_size = _EOCD.parse(tail[pos:])
        if pos + _EOCD.size + comment_size == len(tail):
            break
    else:
        raise ValueError("There is no ZIP directory at the end of the file")

    if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
    ):
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.parse(
            tail[pos - _ZIP64_EOCD_LOCATOR.size :]
        )
        disk_number, *directory_info = _ZIP64_EOCD.parse(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    if disk_number:
        raise ValueError("The ZIP file spans several disks")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
