"""The ``u32be`` data source for packed files, used via ``spark.read`` and ``DataFrame.write``.

After :func:`register`::

    spark.read.format("u32be").option("with_index", True).load(path)
    values.write.format("u32be").mode("overwrite").save(path)

A path is one packed file, or a folder tree whose files are read in name order as one sequence. On
a cluster, use a fully qualified URI. The read options are:

``with_index``
    Add ``idx``, each record's position in the sequence. Default false.
``on_partial``
    How to handle a trailing partial record: raise an ``error`` (the default) or ``drop`` it.
``start``, ``end``
    Read only the records that begin in this byte range of the sequence.
``partition_bytes``
    Maximum bytes read per task. Default 128 MiB.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import IntegralType, StructType

from quadbyte.functions.codec import RECORD_BYTES, RECORD_DTYPE, bytes_to_record_count
from quadbyte.functions.sizes import MIB
from quadbyte.sources import storage, versions
from quadbyte.sources.packed_file import SUFFIX, PackedFile, iter_packed_files
from quadbyte.sources.reader import should_drop_fragments
from quadbyte.sources.spans import checked_cast_u32

FORMAT = "u32be"
PARTITION_BYTES = 128 * MIB

_BATCH_RECORDS = MIB


def register(spark: SparkSession) -> None:
    """Register the ``u32be`` data source with a session."""
    # Spark looks formats up in the calling thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(PackedDataSource)


class PackedDataSource(DataSource):
    """Exposes packed unsigned 32-bit big-endian integers as the column ``value``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        with_index = self.options.get("with_index", "false").lower() == "true"
        return "idx bigint, value bigint" if with_index else "value bigint"

    def reader(self, schema: StructType) -> "PackedReader":
        return PackedReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "PackedWriter":
        if "value" not in schema.names or not isinstance(
            schema["value"].dataType, IntegralType
        ):
            raise ValueError(
                f"The {FORMAT} format writes an integer column named value"
            )
        return PackedWriter(self.options["path"].rstrip("/"), overwrite)


class _RecordRange(NamedTuple):
    """Global record indices ``[first, after)`` in a file whose first record is at ``base``."""

    file: PackedFile
    base: int
    first: int
    after: int


@dataclass
class _RangePartition(InputPartition):
    value: list[_RecordRange] = field(default_factory=list)


class PackedReader(DataSourceReader):
    """Reads records in equal-sized partitions, splitting large files and combining small ones."""

    def __init__(self, options: Mapping[str, str], columns: Sequence[str]):
        start = int(options.get("start", 0))
        if start < 0 or start % RECORD_BYTES:
            raise ValueError(f"start must be a non-negative multiple of 4, not {start}")
        self.path = options["path"]
        self.columns = list(columns)
        self.drop_fragments = should_drop_fragments(options.get("on_partial", "error"))
        self.first = start // RECORD_BYTES
        self.after = -(-int(options.get("end", 2**63)) // RECORD_BYTES)
        partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.partition_records = bytes_to_record_count(
            partition_bytes, "partition_bytes"
        )

    def partitions(self) -> list[_RangePartition]:
        partitions = [_RangePartition()]
        base = 0
        for _, file in iter_packed_files(self.path):
            record_count, trailing_bytes = divmod(file.size_bytes, RECORD_BYTES)
            if trailing_bytes and not self.drop_fragments:
                raise ValueError(
                    f"{file.path} is truncated: it ends in {trailing_bytes} stray bytes"
                )
            start = max(base, self.first)
            end = min(base + record_count, self.after)
            while start < end:
                capacity = self.first + len(partitions) * self.partition_records - start
                if capacity == 0:
                    partitions.append(_RangePartition())
                    continue
                partitions[-1].value.append(
                    _RecordRange(file, base, start, min(start + capacity, end))
                )
                start += capacity
            base += record_count
        return partitions

    def read(self, partition: _RangePartition) -> Iterator[pa.RecordBatch]:
        for file, base, start, end in partition.value:
            for batch_start in range(start, end, _BATCH_RECORDS):
                batch_end = min(batch_start + _BATCH_RECORDS, end)
                data = file.read(
                    (batch_start - base) * RECORD_BYTES,
                    (batch_end - base) * RECORD_BYTES,
                )
                columns = {"value": np.frombuffer(data, RECORD_DTYPE).astype(np.int64)}
                if "idx" in self.columns:
                    columns["idx"] = np.arange(batch_start, batch_end, dtype=np.int64)
                yield pa.record_batch(columns).select(self.columns)


@dataclass
class _PartCommitMessage(WriterCommitMessage):
    name: str
    size_bytes: int


class PackedWriter(DataSourceArrowWriter):
    """Writes one part file per partition. Reading the parts in name order preserves row order.

    Tasks write to a new, unpublished version of the folder. Files are named by partition ID, so a
    retry overwrites the earlier attempt. The commit moves no files and only updates the version
    pointer: ``overwrite`` publishes just the new version, and ``append`` adds it after earlier ones.
    """

    def __init__(self, folder: str, overwrite: bool):
        if storage.info(folder).is_file:
            raise ValueError(
                f"{folder} is a single file; replace it with quadbyte.write_u32be"
            )
        for entry in storage.list_entries(folder):
            if entry.is_file or not versions.is_version(entry.base_name):
                raise ValueError(
                    f"{entry.path} is foreign to this output, and would be hidden"
                )
        self.folder = folder
        self.kept = [] if overwrite else versions.list_published(folder)
        self.version = f"{folder}/{versions.generate_version_name()}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _PartCommitMessage:
        name = (
            f"part-{len(self.kept):06d}-{TaskContext.get().partitionId():010d}{SUFFIX}"
        )
        first_batch = next(filter(len, iterator), None)
        if first_batch is None:
            return _PartCommitMessage(name, 0)
        with storage.atomic_output(f"{self.version}/{name}") as stream:
            for batch in chain([first_batch], iterator):
                stream.write(checked_cast_u32(batch["value"]).astype(RECORD_DTYPE))
            return _PartCommitMessage(name, stream.tell())

    def commit(self, messages: list[_PartCommitMessage]) -> None:
        expected_sizes = {
            part.name: part.size_bytes for part in messages if part.size_bytes
        }
        if expected_sizes != {
            entry.base_name: entry.size for entry in storage.list_entries(self.version)
        }:
            raise OSError(
                f"{self.version} does not hold exactly the parts that tasks reported"
            )
        storage.make_folder(self.version)
        versions.publish(*self.kept, self.version)
        versions.remove_unused(self.folder, [*self.kept, self.version])
