"""Replace outputs atomically using versioned directories.

A job writes to a new version directory and then points ``_CURRENT`` at it. Readers see either the
old output or the new one, never a mix or a partial write, and a failed run publishes nothing.

Each run (one Python process) deletes only its own superseded versions. Versions from earlier runs
are left in place and can be listed with ``leftovers``.
"""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quadbyte.sources import storage
from quadbyte.workspace import qualify_path

VERSION_PREFIX = "v-"

_POINTER_FILE = "_CURRENT"
_VERSION_PATTERN = re.compile(VERSION_PREFIX + r"[-\da-fTx]+")

# Unique run ID, used as a suffix to identify the versions created by this run.
_RUN = uuid.uuid4().hex[:16]


def generate_version_name() -> str:
    """Return a unique version directory name containing a UTC timestamp and the run ID."""
    now = datetime.now(timezone.utc)
    return f"{VERSION_PREFIX}{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:4]}-{_RUN}"


def is_version(name: str) -> bool:
    """Return whether ``name`` is a version directory name, published or not."""
    return bool(_VERSION_PATTERN.fullmatch(name))


def publish(*version_paths: str) -> None:
    """Publish one or more sibling directories, in order, as their parent's current versions."""
    names = "\n".join(map(posixpath.basename, version_paths))
    storage.write_text(f"{posixpath.dirname(version_paths[0])}/{_POINTER_FILE}", names)


def list_published(folder: str) -> list[str]:
    """Return the published version paths of ``folder``. There are several after an append."""
    names = storage.read_text(f"{folder}/{_POINTER_FILE}") or ""
    return [f"{folder}/{name}" for name in names.split()]


def get_current(folder: str) -> str | None:
    """Return the latest published version of ``folder``, or None if there is none."""
    return next(reversed(list_published(folder)), None)


def remove_unused(folder: str, in_use: Collection[str]) -> None:
    """Delete the versions of ``folder`` created by this run, except those listed in ``in_use``."""
    for entry in storage.list_entries(folder):
        name = entry.base_name
        if (
            is_version(name)
            and name.endswith(f"-{_RUN}")
            and f"{folder}/{name}" not in in_use
        ):
            storage.resolve(folder)[0].delete_dir(entry.path)


@contextmanager
def replacing(folder: str) -> Iterator[str]:
    """Yield a new version path under ``folder`` and publish it if the block succeeds."""
    version_path = f"{folder}/{generate_version_name()}"
    yield version_path
    storage.make_folder(version_path)
    publish(version_path)
    remove_unused(folder, [version_path])


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite the Parquet table at ``folder`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    with replacing(qualify_path(spark, folder)) as version_path:
        rows.write.parquet(version_path)
    return spark.read.schema(rows.schema).parquet(version_path)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    version_path = get_current(qualify_path(spark, folder))
    if version_path is None:
        raise FileNotFoundError(f"No table has been published at {folder}")
    return spark.read.parquet(version_path)
