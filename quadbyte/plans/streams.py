"""Streaming jobs, backfilled from stored tables in several batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession

from quadbyte.plans.common import (
    DATASETS_SQL,
    FEED_SQL,
    SUMMARY_SQL,
    cast_totals_to_string,
)
from quadbyte.sources.tables import load_table
from quadbyte.streaming.blocks import CompletedFiles
from quadbyte.streaming.feed import HourlySummary, PackedFeed, RunningSummary
from quadbyte.streaming.folder import FolderSummary
from quadbyte.streaming.reports import ArchiveSummaries
from quadbyte.workspace import output_folder


def stream_running_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each dataset's exact sum, minimum and maximum from the feed."""
    job = RunningSummary(spark, output_folder(spark, output, "running-summary"))
    return cast_totals_to_string(
        job.backfill(load_table(spark, tables, "feed_records"))
    )


FEED_SUMMARIES_SQL = f"""
WITH {FEED_SQL}
SELECT dataset_id, count(value) AS record_count, count(*) - count(value) AS dropped_count,
       {SUMMARY_SQL}
FROM feed
GROUP BY dataset_id
"""


def stream_hourly_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate the feed by event-time hour, updating past hours when late records arrive."""
    job = HourlySummary(spark, output_folder(spark, output, "hourly-summary"))
    return cast_totals_to_string(
        job.backfill(load_table(spark, tables, "feed_records"))
    )


HOURLY_SUMMARIES_SQL = f"""
WITH {FEED_SQL}
SELECT dataset_id, made_at::DATE AS event_date, hour(made_at)::INTEGER AS event_hour,
       count(*) AS record_count,
       count(*) FILTER (received_at > produced_at + INTERVAL 1 HOUR) AS late_count, {SUMMARY_SQL}
FROM (SELECT *, coalesce(produced_at, received_at) AS made_at FROM feed WHERE value IS NOT NULL)
GROUP BY dataset_id, event_date, event_hour
"""


def stream_pack_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append the feed's complete records to packed files exactly once, partitioned by day."""
    job = PackedFeed(spark, output_folder(spark, output, "packed-feed"))
    return cast_totals_to_string(
        job.backfill(load_table(spark, tables, "feed_records"))
    )


PACKED_DAYS_SQL = f"""
WITH {FEED_SQL}
SELECT received_at::DATE AS load_date, 4 * count(*) AS size_bytes, {SUMMARY_SQL}
FROM feed
WHERE value IS NOT NULL
GROUP BY load_date
"""


def stream_folder_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Watch a folder for new packed files and incrementally update the daily summaries."""
    job = FolderSummary(spark, output_folder(spark, output, "folder-summary"))
    catalog = load_table(spark, tables, "data_files")
    return cast_totals_to_string(
        job.backfill(catalog, load_table(spark, tables, "file_blocks"))
    )


FILE_DATE_SUMMARIES_SQL = f"""
WITH {DATASETS_SQL}
SELECT modified_at::DATE AS file_date, count(DISTINCT file_id) AS file_count,
       count(value) AS record_count, {SUMMARY_SQL}
FROM members JOIN files USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY file_date
"""


def stream_completed_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarize each file as soon as all its blocks have arrived, in any order."""
    job = CompletedFiles(spark, output_folder(spark, output, "completed-files"))
    return cast_totals_to_string(job.backfill(load_table(spark, tables, "file_blocks")))


COMPLETED_FILES_SQL = f"""
WITH blocks AS (
    SELECT *, min(block_no) FILTER (is_last) OVER (PARTITION BY file_id) AS closing
    FROM (SELECT DISTINCT file_id, block_no, payload, is_last FROM file_blocks WHERE block_no >= 0)
),
complete AS (
    SELECT file_id, string_agg(hex(payload), '' ORDER BY block_no) AS digits
    FROM blocks
    WHERE block_no <= closing
    GROUP BY file_id, closing
    HAVING count(*) - 1 = closing
),
records AS (
    SELECT file_id, ('0x' || unnest(regexp_extract_all(digits, '.{{8}}')))::BIGINT AS value
    FROM complete
)
SELECT file_id, size_bytes, {SUMMARY_SQL}
FROM (SELECT file_id, length(digits) // 2 AS size_bytes FROM complete)
LEFT JOIN records USING (file_id)
GROUP BY file_id, size_bytes
"""


def stream_merge_summaries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each archive's merged summary as reports and retries arrive."""
    job = ArchiveSummaries(spark, output_folder(spark, output, "archive-summaries"))
    return job.backfill(load_table(spark, tables, "chunk_reports"))
