"""Streaming jobs over raw records with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, try_decode
from quadbyte.functions.summary import SUMMARY_COLUMNS, SUMMARY_SCHEMA, summary_aggs
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.operators.daily_load import load_date
from quadbyte.operators.export import pack_sequences
from quadbyte.operators.records import drop_partial_records
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, SUFFIX, Layout
from quadbyte.sources.partitioned import id_range_partition
from quadbyte.sources.reader import (
    file_spans,
    list_files,
    list_subfolders,
    create_path_df,
)
from quadbyte.sources.writer import StagingArea, write_spans
from quadbyte.streaming.first_deliveries import deduplicate_stream
from quadbyte.streaming.job import RowStreamJob, upsert_summaries
from quadbyte.workspace import cached

# Placeholder for malformed records during stateful deduplication, which does not support nulls.
_NULL_SENTINEL = -1


class RunningSummary(RowStreamJob):
    """Maintains a running summary and a malformed record count for each dataset."""

    source = "feed_records"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._summaries = self._table(
            "summaries",
            f"dataset_id bigint, record_count bigint, dropped_count bigint, {SUMMARY_SCHEMA}",
            id_range_partition("dataset_id", 16),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        value = F.coalesce(try_decode(F.col("record")), F.lit(_NULL_SENTINEL)).alias(
            "value"
        )
        deduplicated = deduplicate_stream(stream.select("idx", "dataset_id", value))
        return deduplicated.withColumn(
            "value", F.nullif("value", F.lit(_NULL_SENTINEL))
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        value = F.col("value")
        updates = batch.groupBy("dataset_id").agg(
            F.count(value).alias("record_count"),
            F.count_if(value.isNull()).alias("dropped_count"),
            *summary_aggs(value),
        )
        upsert_summaries(self._summaries, updates, ["dataset_id"], batch_id)

    def result(self) -> DataFrame:
        return self._summaries.read()


class HourlySummary(RowStreamJob):
    """Summarizes each dataset by event-time hour.

    Aggregates are stored in a date-partitioned table rather than streaming state, so late records
    always update their own hour. Only the partitions affected by a batch are rewritten.
    """

    source = "feed_records"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self._table(
            "hours",
            "dataset_id bigint, event_date date, event_hour int, record_count bigint, "
            f"late_count bigint, {SUMMARY_SCHEMA}",
            id_range_partition(F.unix_date("event_date"), 0),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.coalesce("produced_at", "received_at")
        is_late = F.col("received_at") - F.expr("INTERVAL 1 HOUR") > event_time
        records = drop_partial_records(stream).select(
            "idx",
            "dataset_id",
            F.unix_date(event_time.cast("date")).alias("day"),
            F.hour(event_time).alias("event_hour"),
            is_late.alias("is_late"),
            try_decode(F.col("record")).alias("value"),
        )
        return deduplicate_stream(records)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["dataset_id", "event_date", "event_hour"]
        hourly_groups = batch.withColumn(
            "event_date", F.date_from_unix_date("day")
        ).groupBy(*keys)
        updates = hourly_groups.agg(
            F.count("*").alias("record_count"),
            F.count_if("is_late").alias("late_count"),
            *summary_aggs(F.col("value")),
        )
        upsert_summaries(self._hours, updates, keys, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


class PackedFeed(RowStreamJob):
    """Appends each complete record exactly once to the packed files in ``days/<arrival date>``.

    Each batch writes one file per day, named by batch ID and sorted by ``idx``. Replays are
    therefore idempotent: they overwrite the batch's files with identical bytes.
    """

    source = "feed_records"

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, folder)
        self.days = f"{self.folder}/days"
        self.layout = layout

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = drop_partial_records(stream).select(
            "idx",
            F.unix_date(load_date()).alias("day"),
            try_decode(F.col("record")).alias("value"),
        )
        return deduplicate_stream(records)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        staging = StagingArea(self.days, F.lit(batch_id), self.layout)
        day = F.date_from_unix_date("day").cast("string")
        target_path = F.concat(
            F.lit(f"{self.days}/"), day, F.lit(f"/batch-{batch_id:010d}{SUFFIX}")
        )
        with cached(batch):
            spans = pack_sequences(batch, ["day"])
            staged_files = write_spans(
                spans, ["day"], staging.draft_of(target_path), self.layout
            )
        staging.publish(staged_files, target_path)

    def result(self) -> DataFrame:
        """Read the output files and return each day's size and summary."""
        day = F.col("folder_name").cast("date").alias("load_date")
        files = list_files(
            list_subfolders(create_path_df(self.spark, self.days)).select(day, "path")
        )
        size_bytes = (F.col("record_count") * RECORD_BYTES).alias("size_bytes")
        summaries = summarize_spans(file_spans(files, "error"), ["load_date"])
        return summaries.select("load_date", size_bytes, *SUMMARY_COLUMNS)
