"""Summarize files as they become complete on a stream of blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.summary import SUMMARY_SCHEMA
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.pruning import KeyFilter, covering_ranges, build_range_filter
from quadbyte.sources.blocks import block_spans, exceeds_segment_limit
from quadbyte.streaming.job import RowStreamJob
from quadbyte.workspace import materialize_with_metrics

_FILE_KEYS = ["file_id"]


class CompletedFiles(RowStreamJob):
    """Appends each file's summary exactly once, in the micro-batch that completes the file.

    A file is complete when it has every block from 0 to its lowest closing block. Payloads are
    buffered in a spool table rather than streaming state, where an unbounded file would exhaust a
    task's memory. Small progress rows identify files that may be complete, and only their blocks
    are reread. Both tables are change logs that drop completed files during compaction.
    """

    source = "file_blocks"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._completed = self._log(
            "completed",
            f"file_id bigint, size_bytes bigint, {SUMMARY_SCHEMA}",
            _FILE_KEYS,
        )
        self._spool = self._log(
            "spool",
            "file_id bigint, block_no bigint, payload binary",
            ["file_id", "block_no"],
            self._unfinished,
        )
        self._progress = self._log(
            "progress",
            "file_id bigint, closing_block bigint, arrivals bigint, arrived_bytes bigint",
            _FILE_KEYS,
            lambda df: self._unfinished(_merge_progress(df)),
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        if self._completed.has_batch(batch_id):
            return
        blocks = batch.filter(F.col("block_no") >= 0)
        closing_block = F.when(F.col("is_last"), F.col("block_no"))
        block_progress = blocks.withColumns(
            {
                "closing_block": closing_block,
                "arrivals": F.lit(1),
                "arrived_bytes": F.length("payload"),
            }
        )
        batch_progress, (file_count, block_count) = materialize_with_metrics(
            _merge_progress(block_progress),
            F.count("*"),
            F.zeroifnull(F.sum("arrivals")),
        )
        self._spool.append(blocks, batch_id, block_count)
        self._progress.append(batch_progress, batch_id, file_count)

        file_filter = KeyFilter(batch_progress.select(*_FILE_KEYS))
        progress = _merge_progress(file_filter(self._progress.changes()))
        candidates = progress.filter(F.col("arrivals") > F.col("closing_block"))
        candidates = candidates.join(
            self._completed.read(file_filter), _FILE_KEYS, "anti"
        )
        self._completed.append(self._summarize_complete(candidates), batch_id)

    def result(self) -> DataFrame:
        return self._completed.read()

    def pending(self) -> DataFrame:
        """Return the files that have been only partially received."""
        return self._progress.read().select("file_id", "closing_block")

    def _unfinished(self, df: DataFrame) -> DataFrame:
        completed_ids = self._completed.read(KeyFilter(df.select(*_FILE_KEYS))).select(
            *_FILE_KEYS
        )
        return LookupTable(completed_ids, _FILE_KEYS).join_to(df, "anti")

    def _summarize_complete(self, candidates: DataFrame) -> DataFrame:
        """Summarize complete candidates, skipping false positives caused by duplicate blocks."""
        is_large = exceeds_segment_limit(F.col("arrivals"), F.col("arrived_bytes"))
        candidates, (min_id, max_id, any_large) = materialize_with_metrics(
            candidates, F.min("file_id"), F.max("file_id"), F.bool_or(is_large)
        )
        closing_blocks = LookupTable(
            candidates.select("file_id", "closing_block"), _FILE_KEYS, stored=True
        )
        range_filter = build_range_filter(
            "file_id", covering_ranges(candidates, "file_id", (min_id, max_id))
        )
        blocks = closing_blocks.join_to(self._spool.changes().filter(range_filter))
        blocks = blocks.filter(F.col("block_no") <= F.col("closing_block"))

        # Each candidate now ends with its closing block, so it is complete if it has no gaps.
        large_file_ranges = (
            covering_ranges(candidates.filter(is_large), "file_id") if any_large else []
        )
        spans = block_spans(
            blocks,
            gapless=True,
            may_be_long=build_range_filter("file_id", large_file_ranges),
        )
        return summarize_spans(spans, ["file_id", "size_bytes"])


def _merge_progress(progress: DataFrame) -> DataFrame:
    """Aggregate progress to one row per file. Block and byte counts include duplicates."""
    return progress.groupBy(*_FILE_KEYS).agg(
        F.min("closing_block").alias("closing_block"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("arrived_bytes").alias("arrived_bytes"),
    )
