"""File system helpers built on ``pyarrow.fs``, usable on executors.

Arrow ignores Spark's Hadoop configuration and reads credentials from each node's environment.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

# These prefixes mark temporary or metadata files, never data files.
HIDDEN_PREFIXES = ("_", ".")

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(
    r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?(?=/|$))?(.*)", re.DOTALL
)
_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to its file system and path, without URL-decoding the path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    if (scheme, authority) not in _filesystem_cache:
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(root_uri)
    filesystem, root = _filesystem_cache[scheme, authority]
    return filesystem, root.rstrip("/") + path


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a local or network mount, which allows random-access writes."""
    return isinstance(resolve(uri)[0], fs.LocalFileSystem)


def is_hidden(name: str) -> bool:
    """Return whether ``name`` is a hidden entry that readers should skip."""
    return name.startswith(HIDDEN_PREFIXES)


def info(uri: str) -> fs.FileInfo:
    """Return the type and size of the entry at ``uri``."""
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path)


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    return info(uri).type != fs.FileType.NotFound


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List non-hidden entries sorted by name; return an empty list if ``folder`` is missing."""
    filesystem, path = resolve(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    visible_entries = (entry for entry in entries if not is_hidden(entry.base_name))
    return sorted(visible_entries, key=lambda entry: entry.base_name)


def make_folder(uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = resolve(uri)
    filesystem.create_dir(path)


def rename(source: str, target: str) -> None:
    """Rename a file within the same file system."""
    filesystem, path = resolve(source)
    filesystem.move(path, resolve(target)[1])


@contextmanager
def atomic_output(uri: str, keep_longer: bool = False) -> Iterator[pa.NativeFile]:
    """Open an output stream that is atomically committed to ``uri`` when closed without error.

    With ``keep_longer``, an existing file is kept if it is larger than the new one.
    """
    filesystem, path = resolve(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
            size = stream.tell()
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    if keep_longer and (info(uri).size or 0) > size:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


def write_text(uri: str, text: str) -> None:
    """Write a small metadata file atomically."""
    with atomic_output(uri) as stream:
        stream.write(text.encode())


def read_text(uri: str) -> str | None:
    """Read a small metadata file, or return None if it does not exist."""
    filesystem, path = resolve(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read().decode()
