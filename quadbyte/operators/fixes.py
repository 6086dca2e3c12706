"""Apply late-arriving corrections to a stored sequence of integers and its chunk summaries.

Fixes are deduplicated per ``idx`` by the latest ``fixed_at``, then the highest ``fix_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.codec import bytes_to_record_count
from quadbyte.functions.summary import SUMMARY_SCHEMA
from quadbyte.operators.aggregates import chunk_index, summarize_chunks
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.pruning import covering_ranges, build_range_filter
from quadbyte.sources import storage
from quadbyte.sources.change_log import ChangeLog
from quadbyte.sources.partitioned import PartitionedTable, id_range_partition
from quadbyte.sources.tables import SCHEMAS

# A row is a merge candidate if it shares a bucket of 2**_IDX_BUCKET_BITS positions with a fix.
_IDX_BUCKET_BITS = 6

_COMPACTION_SHARE = 1 / 8


def _latest_fix() -> Column:
    """Aggregate to the latest fix. Nulls sort first, so any fix supersedes an uncorrected row."""
    return F.max(
        F.struct("fixed_at", "fix_id", "is_delete", "dataset_id", "value")
    ).alias("newest")


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each ``idx``."""
    return fixes.groupBy("idx").agg(_latest_fix()).select("idx", "newest.*")


class ValueTable:
    """A merge-on-read table of ``idx``, ``dataset_id`` and ``value`` with upserts and deletes.

    Corrected rows retain their fix metadata and deleted rows remain as tombstones, so applying
    fixes is idempotent and order-independent, even across calls. Fixes are appended to a change
    log. Once it reaches an eighth of the table's size, the affected partitions (ranges of
    ``2**partition_bits`` positions) are rewritten, so the amortized cost is a few rows per fix.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_bits: int = 18):
        self._stretch = F.shiftright("idx", partition_bits)
        self._table = PartitionedTable(
            spark,
            folder,
            "idx bigint, was_loaded boolean, fixed_at timestamp_ntz, fix_id bigint, "
            "is_delete boolean, dataset_id bigint, value bigint",
            id_range_partition("idx", partition_bits),
            clustered=True,
        )
        self._fixes = ChangeLog(
            spark, f"{folder}/fixes", SCHEMAS["value_fixes"], ["idx"], latest_fixes
        )
        self._size_note = f"{self._table.folder}/_ROWS"

    def load(self, values: DataFrame) -> None:
        """Overwrite the table with uncorrected rows. An interrupted load must be rerun."""
        defaults = {
            "was_loaded": True,
            "fixed_at": None,
            "fix_id": None,
            "is_delete": False,
        }
        rows = values.repartition(self._stretch)
        self._table.overwrite(
            rows.withColumns({k: F.lit(v) for k, v in defaults.items()})
        )
        self._start_log()

    def apply(self, fixes: DataFrame) -> None:
        """Merge updates, inserts and deletes into the table."""
        self._fixes.append(latest_fixes(fixes))
        stored_row_count = int(storage.read_text(self._size_note) or 0)
        if self._fixes.row_count() >= stored_row_count * _COMPACTION_SHARE:
            self.compact()

    def compact(self) -> None:
        """Merge logged fixes into their partitions. If interrupted, they are safely replayed."""
        self._table.merge(self._fixes.changes(), self._with_fixes)
        self._start_log()

    def read(self) -> DataFrame:
        """Return the rows with their ``origin``: ``kept``, ``updated`` or ``inserted``."""
        origin = (
            F.when(F.col("fix_id").isNull(), "kept")
            .when(F.col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        rows = self._with_fixes(self._table.read(), self._fixes.changes()).filter(
            "NOT is_delete"
        )
        return rows.select("idx", "dataset_id", "value", origin.alias("origin"))

    def _start_log(self) -> None:
        self._fixes.clear()
        storage.write_text(self._size_note, str(self._table.read().count()))

    def _with_fixes(self, stored: DataFrame, fixes: DataFrame) -> DataFrame:
        """Merge in the fixes. If there are few, rows in unaffected buckets skip the shuffle."""
        bucket = F.shiftright("idx", _IDX_BUCKET_BITS).alias("vicinity")
        affected_buckets = LookupTable(fixes.select(bucket).distinct(), ["vicinity"])
        if not affected_buckets.is_small:
            return self._newest_rows(stored, fixes)
        candidates, unaffected = (
            affected_buckets.join_to(stored.select("*", bucket), how).drop("vicinity")
            for how in ("semi", "anti")
        )
        return unaffected.unionByName(self._newest_rows(candidates, fixes))

    def _newest_rows(self, stored: DataFrame, fixes: DataFrame) -> DataFrame:
        """Keep the latest row per ``idx``, using one shuffle that also partitions the output."""
        rows = stored.unionByName(
            latest_fixes(fixes).withColumn("was_loaded", F.lit(False))
        )
        return (
            rows.withColumn("stretch", self._stretch)
            .repartition("stretch")
            .groupBy("idx", "stretch")
            .agg(F.bool_or("was_loaded").alias("was_loaded"), _latest_fix())
            .select("idx", "was_loaded", "newest.*")
        )


class ChunkSummaryTable:
    """Stored chunk summaries; ``touched`` marks those recomputed after a correction."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunk_bytes: int,
        partition_bits: int = 16,
    ):
        self.chunk_bytes = chunk_bytes
        self._table = PartitionedTable(
            spark,
            folder,
            f"chunk_id bigint, value_count bigint, {SUMMARY_SCHEMA}, touched boolean",
            id_range_partition("chunk_id", partition_bits),
        )

    def load(self, values: DataFrame) -> None:
        """Overwrite the table with the summaries of uncorrected rows."""
        self._table.overwrite(self._summarize(values, touched=False))

    def refresh(self, values: DataFrame, fixes: DataFrame) -> None:
        """Recompute the chunks affected by ``fixes`` and drop any that become empty.

        ``fixes`` must contain every correction not yet applied to ``values``. Min and max are not
        invertible, so each affected chunk is recomputed from its rows. Range filters covering those
        chunks are pushed down to the scan, so only nearby rows are read if they are stored sorted.
        """
        chunk_id = chunk_index(F.col("idx"), self.chunk_bytes).alias("chunk_id")
        affected_chunks = LookupTable(fixes.select(chunk_id).distinct(), ["chunk_id"])
        chunk_records = bytes_to_record_count(self.chunk_bytes, "chunk_bytes")
        ranges = [
            (
                max(first * chunk_records, -(2**63)),
                min((last + 1) * chunk_records, 2**63) - 1,
            )
            for first, last in covering_ranges(affected_chunks.rows, "chunk_id")
        ]
        pruned = values.filter(build_range_filter("idx", ranges))
        unchanged = affected_chunks.join_to(
            pruned.select("idx", "value", chunk_id), "semi"
        ).join(fixes.select("idx").distinct(), "idx", "anti")
        upserts = latest_fixes(fixes).filter(~F.col("is_delete"))
        corrected = unchanged.select("idx", "value").union(
            upserts.select("idx", "value")
        )
        recomputed = self._summarize(corrected, touched=True)
        self._table.merge(
            affected_chunks.rows,
            lambda stored, chunks: stored.join(chunks, "chunk_id", "anti").unionByName(
                recomputed
            ),
        )

    def read(self) -> DataFrame:
        """Return the stored summaries."""
        return self._table.read()

    def _summarize(self, values: DataFrame, touched: bool) -> DataFrame:
        summaries = summarize_chunks(values, self.chunk_bytes).drop(
            "start_byte", "end_byte"
        )
        return summaries.withColumn("touched", F.lit(touched))
