"""Incrementally load a feed of raw records by arrival date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadbyte.functions.codec import try_decode
from quadbyte.functions.summary import SUMMARY_COLUMNS, SUMMARY_SCHEMA, summary_aggs
from quadbyte.operators.records import drop_partial_records, record_status
from quadbyte.sources import storage
from quadbyte.sources.partitioned import PartitionedTable
from quadbyte.workspace import qualify_path

_EPOCH = date(1970, 1, 1)
_ROW_SCHEMA = "load_date date, dataset_id bigint, idx bigint"
_SUMMARIES_SCHEMA = (
    "dataset_id bigint, load_date date, accepted bigint, rejected bigint, "
    f"that_day struct<{SUMMARY_SCHEMA}>, {SUMMARY_SCHEMA}"
)


def load_date() -> Column:
    """Return the UTC date on which a feed record arrived."""
    return F.col("received_at").cast("date")


class DailyLoad:
    """Manage the date-partitioned ``landed``, ``accepted``, ``quarantine`` and summary tables.

    A bookmark, updated at the end of each run, tracks which days are fully loaded. An interrupted
    run is safe to retry, since loading a day overwrites its partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(
            name: str, schema: str, clustered: bool = False
        ) -> PartitionedTable:
            partition_expr = F.unix_date("load_date")
            return PartitionedTable(
                spark, f"{folder}/{name}", schema, partition_expr, clustered
            )

        # The feed is already ordered by arrival time, so it can be written without a shuffle.
        self.landed = make_table(
            "landed", f"{_ROW_SCHEMA}, record binary", clustered=True
        )
        self.accepted = make_table("accepted", f"{_ROW_SCHEMA}, value bigint")
        self.quarantine = make_table(
            "quarantine", f"{_ROW_SCHEMA}, record binary, reason string"
        )
        self._summaries = make_table("summaries", _SUMMARIES_SCHEMA)
        self._bookmark = qualify_path(spark, f"{folder}/_LOADED_THROUGH")

    def loaded_through(self) -> date | None:
        """Return the latest day that was complete when it was loaded."""
        day = storage.read_text(self._bookmark)
        return date.fromisoformat(day) if day else None

    def land(self, feed: DataFrame) -> None:
        """Write raw feed rows in a single pass, overwriting the affected date partitions."""
        self.landed.overwrite(feed.withColumn("load_date", load_date()), partitions=[])

    def landed_days(self) -> list[date]:
        """List the dates in the ``landed`` table, in order."""
        return [_EPOCH + timedelta(day) for day in self.landed.partitions()]

    def run(self, since: date | None = None, through: date | None = None) -> None:
        """Load the landed days after :meth:`loaded_through`, or backfill from ``since``.

        ``through`` is the last day to load, and must be complete. Without it, the latest day is
        treated as partial and is reloaded by the next run. Days outside the range are not read.
        """
        bookmark = self.loaded_through()
        start = since or (bookmark + timedelta(1) if bookmark else date.min)
        end = through or date.max
        epoch_days = [
            (day - _EPOCH).days for day in self.landed_days() if start <= day <= end
        ]
        if not epoch_days:
            return

        raw_df = self.landed.read(epoch_days)
        record = F.col("record")
        accepted_df = (
            drop_partial_records(raw_df)
            .withColumn("value", try_decode(record))
            .drop("record")
        )
        rejected_df = raw_df.withColumn("reason", record_status(record)).filter(
            F.col("reason") != "ok"
        )
        self.accepted.overwrite(accepted_df.distinct(), epoch_days)
        self.quarantine.overwrite(rejected_df.distinct(), epoch_days)
        self._update_summaries(epoch_days)

        last_full_day = through or _EPOCH + timedelta(epoch_days[-1] - 1)
        storage.write_text(
            self._bookmark, max(last_full_day, bookmark or last_full_day).isoformat()
        )

    def summaries(self) -> DataFrame:
        """Return each dataset's daily counts and its cumulative summary through each day."""
        return self._summaries.read().drop("that_day")

    def _update_summaries(self, epoch_days: list[int]) -> None:
        """Summarize the given days and update running aggregates using the stored daily summaries."""
        rejected_df = self.quarantine.read(epoch_days).select("dataset_id", "load_date")
        value = F.col("value")
        new_summaries = (
            self.accepted.read(epoch_days)
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("dataset_id", "load_date")
            .agg(
                F.count(value).alias("accepted"),
                F.count_if(value.isNull()).alias("rejected"),
                F.struct(*summary_aggs(value)).alias("that_day"),
            )
        )
        stored_summaries = self._summaries.read(
            set(self._summaries.partitions()) - set(epoch_days)
        )

        running_window = Window.partitionBy("dataset_id").orderBy("load_date")
        cumulative = new_summaries.unionByName(
            stored_summaries.drop(*SUMMARY_COLUMNS)
        ).withColumns(
            {
                "total": F.sum("that_day.total").over(running_window),
                "min_value": F.min("that_day.min_value").over(running_window),
                "max_value": F.max("that_day.max_value").over(running_window),
            }
        )
        self._summaries.overwrite(
            cumulative.filter(F.unix_date("load_date") >= min(epoch_days)), epoch_days
        )
