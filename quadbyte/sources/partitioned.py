"""Parquet tables with partition-level updates."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadbyte.sources import storage
from quadbyte.sources.versions import generate_version_name
from quadbyte.workspace import qualify_path

MAX_PARTITIONS = 4096

_MANIFEST = "_MANIFEST.json"
_PARTITION_COLUMN = "part"

# Delta encoding compresses ascending positions very well; dictionary encoding does not.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def id_range_partition(column: Column | str, bits: int) -> Column:
    """Partition by ranges of ``2**bits`` IDs, wrapping around to cap the partition count."""
    return F.pmod(F.shiftright(column, bits), F.lit(MAX_PARTITIONS))


def _read_manifest(folder: str) -> dict:
    text = storage.read_text(f"{folder}/{_MANIFEST}")
    return json.loads(text) if text else {"partitions": {}, "batch_id": -1}


def get_partition_folders(folder: str) -> dict[int, str]:
    """Return the current directory of each partition of the table at ``folder``."""
    versions = _read_manifest(folder)["partitions"]
    return {
        int(part): f"{folder}/{v}/{_PARTITION_COLUMN}={part}"
        for part, v in versions.items()
    }


class PartitionedTable:
    """A Parquet table with atomic dynamic partition overwrite.

    Spark's built-in overwrite deletes a partition before moving the new one in, so a failure in
    between loses data. This class writes updated partitions to a new version directory and tracks
    each partition's version in a small manifest. The manifest also records the last committed
    streaming batch, which makes replays idempotent. Concurrent writers are not supported.

    ``partition`` is a low-cardinality integer expression, such as a day number or
    :func:`id_range_partition`. Rows are shuffled by it before writing so that tasks do not each
    write a small file to every partition. Set ``clustered`` if the input is already grouped by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        clustered: bool = False,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self.clustered = clustered

    def partitions(self) -> list[int]:
        """List the non-empty partitions."""
        return sorted(get_partition_folders(self.folder))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """List the distinct partition values in ``df``."""
        return sorted(df.agg(F.collect_set(self.partition)).first()[0])

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the streaming batch ``batch_id`` has already been committed."""
        return (
            batch_id is not None and batch_id <= _read_manifest(self.folder)["batch_id"]
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        folders = get_partition_folders(self.folder)
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        df = self.spark.read.schema(self.schema).parquet(
            *map(folders.get, sorted(selected))
        )
        return df.select(*self.schema.names)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) and any partitions present in ``df``."""
        version = generate_version_name()
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        partitioned_df = df.select(*columns, self.partition.alias(_PARTITION_COLUMN))
        if not self.clustered:
            # Unlike repartition, rebalance can split a skewed partition across several tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        writer = partitioned_df.write.options(**_PARQUET_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(f"{self.folder}/{version}")

        manifest = _read_manifest(self.folder)
        for part in self.partitions() if partitions is None else partitions:
            manifest["partitions"].pop(str(part), None)
        for entry in storage.list_entries(f"{self.folder}/{version}"):
            manifest["partitions"][
                entry.base_name.removeprefix(f"{_PARTITION_COLUMN}=")
            ] = version
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        storage.write_text(f"{self.folder}/{_MANIFEST}", json.dumps(manifest))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[int]:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Returns the affected partitions. ``changes_df`` is evaluated more than once, so cache it
        first if it is expensive. It is evaluated even for an already committed batch, because a
        streaming query only saves its state when the batch is computed.
        """
        affected = self.partitions_of(changes_df)
        if affected and not self.has_batch(batch_id):
            self.overwrite(
                merge_fn(self.read(affected), changes_df), affected, batch_id
            )
        return affected
