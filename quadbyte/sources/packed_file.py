"""Locate, read and write a packed file from within a single task.

A packed file is a contiguous sequence of records with no header. Large files are written in
parallel, with each task writing its own *extent*. On a mounted file system, all tasks write to one
regular file. HDFS and object stores do not support this, so the file is stored there as a directory
of fixed-size *pieces* that are concatenated in name order.
"""

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileInfo

from quadbyte.functions.codec import bytes_to_record_count
from quadbyte.functions.sizes import MIB
from quadbyte.sources import storage, versions

SUFFIX = ".u32"

_PIECE_PATTERN = re.compile(r"piece-\d{10}" + re.escape(SUFFIX))


def _piece_name(piece_no: int) -> str:
    return f"piece-{piece_no:010d}{SUFFIX}"


class PackedFile(NamedTuple):
    """Location and size of a packed file. ``piece_bytes`` is 0 for a regular file."""

    path: str
    size_bytes: int
    piece_bytes: int

    def read(self, start: int, end: int) -> bytes:
        """Read exactly the byte range ``[start, end)``; raise if the file has been truncated."""
        if start >= end:
            return b""
        if not self.piece_bytes:
            return _read_exactly(self.path, start, end)
        chunks = []
        for piece_no in range(
            start // self.piece_bytes, (end - 1) // self.piece_bytes + 1
        ):
            piece_offset = piece_no * self.piece_bytes
            bounds = max(start - piece_offset, 0), min(
                end - piece_offset, self.piece_bytes
            )
            chunks.append(
                _read_exactly(f"{self.path}/{_piece_name(piece_no)}", *bounds)
            )
        return b"".join(chunks)


def _read_exactly(uri: str, start: int, end: int) -> bytes:
    filesystem, path = storage.resolve(uri)
    with filesystem.open_input_file(path) as file:
        data = file.read_at(end - start, start)
    if len(data) != end - start:
        raise OSError(f"{uri} changed while it was read: it ends before byte {end}")
    return data


def locate(uri: str) -> PackedFile | None:
    """Look up the packed file at ``uri`` without reading its data; return None if not found."""
    file_info = storage.info(uri)
    if file_info.is_file:
        return PackedFile(uri, file_info.size, 0)
    folder = versions.get_current(uri) or uri
    return _from_pieces(folder, storage.list_entries(folder))


def _from_pieces(folder: str, entries: list[FileInfo]) -> PackedFile | None:
    pieces = [entry for entry in entries if _PIECE_PATTERN.fullmatch(entry.base_name)]
    if not pieces:
        return None
    *full_pieces, last_piece = pieces
    piece_bytes = max(pieces[0].size, 1)
    if (
        last_piece.base_name != _piece_name(len(entries) - 1)
        or len(pieces) != len(entries)
        or last_piece.size > piece_bytes
        or any(piece.size != piece_bytes for piece in full_pieces)
    ):
        raise OSError(
            f"{folder} is damaged: a piece is missing, foreign or of the wrong size"
        )
    return PackedFile(
        folder, piece_bytes * len(full_pieces) + last_piece.size, piece_bytes
    )


def iter_packed_files(uri: str) -> Iterator[tuple[str, PackedFile]]:
    """Yield the name and location of each packed file at or under ``uri``.

    Directories are traversed depth-first in name order. Only hidden entries, whose names start
    with ``_`` or ``.``, are skipped. Published outputs are resolved through their version pointer.
    """
    if not storage.exists(uri):
        raise FileNotFoundError(f"No such file or folder: {uri}")
    for name, file in _walk(uri, storage.info(uri), ""):
        yield name or posixpath.basename(uri), file


def _walk(
    uri: str, file_info: FileInfo, relative_path: str
) -> Iterator[tuple[str, PackedFile]]:
    if file_info.is_file:
        yield relative_path, PackedFile(uri, file_info.size, 0)
        return
    for folder in versions.list_published(uri) or [uri]:
        entries = storage.list_entries(folder)
        if file := _from_pieces(folder, entries):
            yield relative_path, file
            continue
        for entry in entries:
            if entry.is_file or not versions.is_version(entry.base_name):
                child_path = posixpath.join(relative_path, entry.base_name)
                yield from _walk(f"{folder}/{entry.base_name}", entry, child_path)


def open_at_offset(uri: str, offset: int) -> BinaryIO:
    """Open a file on a mounted file system for writing at ``offset``, without truncating it."""
    _, path = storage.resolve(uri)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    file = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    file.seek(offset)
    return file


@dataclass(frozen=True)
class Layout:
    """Storage layout options for writing packed files.

    ``pieces`` forces a directory of pieces even on a mounted file system. Enable it for mounts
    that do not support random-access writes, such as an object store mounted through FUSE.
    """

    extent_bytes: int = 64 * MIB
    pieces: bool = False

    def __post_init__(self) -> None:
        bytes_to_record_count(self.extent_bytes, "extent_bytes")

    def in_pieces(self, uri: str) -> bool:
        """Return whether a file at ``uri`` is written as a directory of pieces."""
        return self.pieces or not storage.is_mounted(uri)

    def open_extent(self, uri: str, extent_no: int) -> AbstractContextManager[BinaryIO]:
        """Open one extent of a new file for writing. A retried task can safely rewrite it."""
        if self.in_pieces(uri):
            # A killed speculative attempt may treat partial input as complete, so keep the longer.
            return storage.atomic_output(
                f"{uri}/{_piece_name(extent_no)}", keep_longer=True
            )
        return open_at_offset(uri, extent_no * self.extent_bytes)


DEFAULT_LAYOUT = Layout()
