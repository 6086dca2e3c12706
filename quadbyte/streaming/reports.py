"""Incrementally maintain archive summaries from a stream of chunk reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.operators.reports import (
    SUBTOTAL_SCHEMA,
    select_effective_reports,
    merge_subtotals,
    chunk_subtotal_aggregates,
)
from quadbyte.parallel.pruning import KeyFilter
from quadbyte.sources.tables import SCHEMAS
from quadbyte.streaming.job import RowStreamJob

_ARCHIVE_KEYS = ["archive_id"]
_SECTION_KEYS = ["archive_id", "section"]


class ArchiveSummaries(RowStreamJob):
    """Merges reports incrementally; a retry supersedes the chunk's previous report.

    A superseded min or max cannot be retracted, so each chunk's effective report is stored. Chunks
    are pre-aggregated into sections of ``2**section_bits`` chunks, so a new report for a large
    archive recomputes one section rather than the entire archive. All three tables are change
    logs: a batch writes one row for each affected chunk, section and archive.
    """

    source = "chunk_reports"
    arrival = "reported_at"

    def __init__(self, spark: SparkSession, folder: str, section_bits: int = 12):
        super().__init__(spark, folder)
        self._section = F.shiftright("chunk_id", section_bits).alias("section")
        self._chunks = self._log(
            "chunks",
            f"{SCHEMAS['chunk_reports']}, section bigint",
            _SECTION_KEYS,
            self._counting,
        )
        self._sections = self._log(
            "sections",
            f"archive_id bigint, section bigint, batch_id bigint, {SUBTOTAL_SCHEMA}",
            _SECTION_KEYS,
            partial(_get_latest_rows, keys=_SECTION_KEYS),
        )
        self._archives = self._log(
            "archives",
            "archive_id bigint, batch_id bigint, chunk_count bigint, pending_chunks bigint, "
            "total string, min_value bigint, max_value bigint",
            _ARCHIVE_KEYS,
            partial(_get_latest_rows, keys=_ARCHIVE_KEYS),
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        batch_columns = {"batch_id": F.lit(batch_id)}
        self._chunks.append(self._counting(batch), batch_id)

        section_filter = KeyFilter(batch.select("archive_id", self._section))
        subtotals = (
            self._chunks.read(section_filter)
            .groupBy(*_SECTION_KEYS)
            .agg(*chunk_subtotal_aggregates())
        )
        self._sections.append(subtotals.withColumns(batch_columns), batch_id)

        sections = self._sections.read(
            KeyFilter(section_filter.keys.rows.select(*_ARCHIVE_KEYS))
        )
        self._archives.append(
            merge_subtotals(sections).withColumns(batch_columns), batch_id
        )

    def result(self) -> DataFrame:
        return self._archives.read().drop("batch_id")

    def _counting(self, reports: DataFrame) -> DataFrame:
        return select_effective_reports(reports).select("*", self._section)


def _get_latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    latest_row = F.max_by(F.struct(*rows.drop(*keys).columns), "batch_id")
    return rows.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")
