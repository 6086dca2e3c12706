"""Merge-on-read Parquet tables whose write cost is proportional to the size of the change."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadbyte.sources import storage, versions
from quadbyte.workspace import qualify_path

# A layer is compacted with all newer layers once their combined size reaches this multiple of its
# own. Size counts input rows, so a layer shrunk by compaction is not recompacted on every append.
COMPACTION_RATIO = 4

_MANIFEST = "_LAYERS.json"

Transform = Callable[[DataFrame], DataFrame]


def as_is(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


def _read_manifest(folder: str) -> dict:
    text = storage.read_text(f"{folder}/{_MANIFEST}")
    return json.loads(text) if text else {"layers": [], "batch_id": -1}


def list_layer_folders(folder: str) -> list[str]:
    """Return the layer paths of the change log at ``folder``, oldest first."""
    return [f"{folder}/{name}" for name, _ in _read_manifest(folder)["layers"]]


class ChangeLog:
    """A table that appends each change as a layer and merges layers on read using ``fold``.

    Layers are compacted whenever the newer ones outgrow the one before them, so both layer count
    and write amplification are logarithmic in the number of changes. ``fold`` must produce the same
    result even if first applied to arbitrary subsets of the rows. Layers are sorted by ``keys`` to
    enable data skipping when filtering on them.

    A small manifest tracks the layers and the last streaming batch applied, which makes batch
    replays idempotent. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fold: Transform = as_is,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.fold = fold

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the streaming batch ``batch_id`` has already been applied."""
        return (
            batch_id is not None and batch_id <= _read_manifest(self.folder)["batch_id"]
        )

    def row_count(self) -> int:
        """Return the total input row count from the manifest, without scanning the layers."""
        return sum(rows for _, rows in _read_manifest(self.folder)["layers"])

    def changes(self) -> DataFrame:
        """Read the rows of all layers without merging them."""
        return self._read(_read_manifest(self.folder)["layers"])

    def read(self, key_filter: Transform = as_is) -> DataFrame:
        """Read the merged table, optionally restricted to the keys selected by ``key_filter``."""
        return self.fold(key_filter(self.changes()))

    def append(
        self, rows: DataFrame, batch_id: int | None = None, row_count: int | None = None
    ) -> None:
        """Append a change atomically, unless its batch has already been applied.

        If ``row_count`` is omitted, the new layer is read back to count its rows.
        """
        if self.has_batch(batch_id):
            return
        layers = _read_manifest(self.folder)["layers"]
        for i, (_, layer_rows) in enumerate(layers):
            if (
                total_rows := sum(count for _, count in layers[i:])
            ) >= COMPACTION_RATIO * layer_rows:
                compacted = self._write(
                    self.fold(self._read(layers[i:])).sort(*self.keys)
                )
                layers[i:] = [(name, total_rows) for name, _ in compacted]
                break
        self._commit(
            layers + self._write(rows.sortWithinPartitions(*self.keys), row_count),
            batch_id,
        )

    def clear(self) -> None:
        """Truncate the log once its changes have been merged into another table."""
        self._commit([], None)

    def _read(self, layers: list) -> DataFrame:
        folders = (f"{self.folder}/{name}" for name, _ in layers)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, row_count: int | None = None) -> list:
        """Write ``rows`` as a layer and return ``[(name, row_count)]``, or ``[]`` if empty."""
        name = versions.generate_version_name()
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows.select(*columns).write.parquet(f"{self.folder}/{name}")
        if row_count is None:
            row_count = self._read([(name, None)]).count()
        return [(name, row_count)] if row_count else []

    def _commit(self, layers: list, batch_id: int | None) -> None:
        manifest = _read_manifest(self.folder) | {"layers": layers}
        old_folders = list_layer_folders(self.folder)
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        storage.write_text(f"{self.folder}/{_MANIFEST}", json.dumps(manifest))

        # Retain replaced layers until the next commit so in-flight reads can finish.
        versions.remove_unused(
            self.folder, {*old_folders, *list_layer_folders(self.folder)}
        )
