"""Load packed files into a Parquet table with one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.integers import to_exact_decimal, quotient
from quadbyte.parallel.joins import LookupTable
from quadbyte.sources.partitioned import PartitionedTable, id_range_partition
from quadbyte.sources.reader import (
    ROW_RANGE_BYTES,
    range_spans,
    trailing_fragments,
    with_full_file_range,
)
from quadbyte.sources.spans import span_values
from quadbyte.workspace import materialize, task_count

_FILE_PARTITION_BITS = 10
_RECORDS_SCHEMA = "file_id bigint, idx bigint, value bigint"
_QUARANTINE_SCHEMA = "file_id bigint, byte_offset bigint, fragment binary"

# Position-weighted sums over this many records do not overflow 64 bits.
_RECORDS_PER_BATCH = 2**15


class RecordStore:
    """A ``records`` table of loaded files and a ``quarantine`` table of their trailing fragments."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = id_range_partition("file_id", _FILE_PARTITION_BITS)
        self.records = PartitionedTable(
            spark, f"{folder}/records", _RECORDS_SCHEMA, partition_expr, clustered=True
        )
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, partition_expr
        )

    def load(self, files: DataFrame) -> None:
        """Load located files, replacing existing rows with the same ``file_id`` in both tables."""
        input_files = files.filter(F.col("file").isNotNull())
        input_files = materialize(input_files.select("file_id", "file", "size_bytes"))
        affected_partitions = self.records.partitions_of(input_files)
        if not affected_partitions:
            return
        for table, rows in (
            (self.records, self._decode(input_files, affected_partitions)),
            (
                self.quarantine,
                trailing_fragments(input_files).drop("file", "size_bytes"),
            ),
        ):
            if set(affected_partitions) & set(table.partitions()):
                input_ids = LookupTable(
                    input_files.select("file_id"), ["file_id"], stored=True
                )
                rows = input_ids.join_to(
                    table.read(affected_partitions), "anti"
                ).unionByName(rows)
            table.overwrite(rows, affected_partitions)

    def _decode(self, files: DataFrame, partitions: list[int]) -> DataFrame:
        """Decode files in dedicated tasks per table partition to avoid shuffling decoded rows."""
        tasks_per_partition = -(-task_count(files.sparkSession) // len(partitions))
        partition_idx = F.array_position(
            F.lit(partitions).cast("array<long>"), self.records.partition
        )
        task_id = partition_idx * tasks_per_partition + F.pmod(
            F.hash("file_id"), F.lit(tasks_per_partition)
        )
        spans = range_spans(with_full_file_range(files), ROW_RANGE_BYTES, home=task_id)
        return span_values(spans, ["file_id"])

    def report(self, files: DataFrame) -> DataFrame:
        """Return the row count, checksum and quarantined fragment of each ``file_id`` in ``files``.

        The checksum ``weighted_total`` is the sum of ``(idx + 1) * value``, so it is order-sensitive.
        """
        idx = F.col("idx")
        batch_totals = (
            self.records.read()
            .groupBy("file_id", quotient(idx, _RECORDS_PER_BATCH).alias("stretch"))
            .agg(
                F.count("*").alias("rows"),
                F.sum("value").alias("plain"),
                F.sum((idx % _RECORDS_PER_BATCH + 1) * F.col("value")).alias(
                    "weighted"
                ),
            )
        )
        offset_correction = to_exact_decimal(
            F.col("stretch") * _RECORDS_PER_BATCH
        ) * F.col("plain")
        file_totals = batch_totals.groupBy("file_id").agg(
            F.sum("rows").alias("rows"),
            F.sum(offset_correction + F.col("weighted")).alias("weighted"),
        )
        return (
            files.select("file_id")
            .join(file_totals, "file_id", "left")
            .join(self.quarantine.read(), "file_id", "left")
            .select(
                "file_id",
                F.coalesce("rows", F.lit(0)).alias("row_count"),
                F.coalesce("weighted", to_exact_decimal(0)).alias("weighted_total"),
                F.hex("fragment").alias("fragment_hex"),
            )
        )
