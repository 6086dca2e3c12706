"""Base classes and helpers for starting, restarting and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadbyte.functions.sizes import GIB
from quadbyte.functions.summary import SUMMARY_COLUMNS, merge_summary_aggs
from quadbyte.sources.change_log import ChangeLog, Transform, as_is
from quadbyte.sources.partitioned import PartitionedTable
from quadbyte.sources.tables import SCHEMAS
from quadbyte.workspace import cached, qualify_path

NUM_ARRIVAL_WINDOWS = 3
MAX_BATCH_BYTES = 256 * GIB


class StreamJob(ABC):
    """A streaming job that commits its micro-batches to tables in ``folder``.

    Spark replays a batch if the query stopped before recording it in the checkpoint's commit log,
    so :meth:`commit` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    @abstractmethod
    def watch(self, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame of the data arriving in ``input_dir``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as stateful operators, ahead of the sink."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result as of the last committed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, on a stream with :meth:`watch`'s schema.

        With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it
        processes all currently available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.commit)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, input_dir: str) -> None:
        """Process all available data in ``input_dir``, then stop."""
        self.start(self.watch(input_dir)).awaitTermination()

    def _table(self, name: str, schema: str, partition: Column) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/{name}", schema, partition)

    def _log(
        self, name: str, schema: str, keys: Sequence[str], merge_fn: Transform = as_is
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, keys, merge_fn)


class RowStreamJob(StreamJob):
    """A streaming job over the input table ``source``; ``arrival`` names its arrival time column."""

    source: ClassVar[str]
    arrival: ClassVar[str] = "received_at"

    def watch(self, input_dir: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(input_dir)

    def backfill(self, df: DataFrame, waves: int = NUM_ARRIVAL_WINDOWS) -> DataFrame:
        """Replay historical rows through the stream in arrival order and return the result.

        Each of the ``waves`` arrival windows is appended to the input directory and processed by
        a new run of the query.
        """
        input_dir = f"{self.folder}/inbox"
        for window_filter in build_arrival_filters(df, self.arrival, waves):
            df.filter(window_filter).write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.result()


def build_arrival_filters(df: DataFrame, arrival_col: str, waves: int) -> list[Column]:
    """Return filters that split the time range of ``arrival_col`` into ``waves`` equal windows."""
    arrival_time = F.col(arrival_col)
    epoch = F.lit("1970-01-01").cast(df.schema[arrival_col].dataType)
    min_max_aggs = (
        F.timestamp_diff("SECOND", epoch, ts)
        for ts in (F.min(arrival_time), F.max(arrival_time))
    )
    min_seconds, max_seconds = df.agg(*map(F.zeroifnull, min_max_aggs)).first()

    # The min and max were truncated to whole seconds, so pad the range by one second on each side.
    window_seconds = (max_seconds - min_seconds + 2) // waves + 1
    offsets = (
        F.lit(min_seconds - 1 + i * window_seconds).cast("long")
        for i in range(waves + 1)
    )
    bounds = [F.timestamp_add("SECOND", offset, epoch) for offset in offsets]
    return [
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(bounds)
    ]


def upsert_summaries(
    table: PartitionedTable, updates: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Idempotently upsert a batch's summaries. Any other non-key columns are summed as counts."""
    count_cols = [
        name for name in updates.columns if name not in (*keys, *SUMMARY_COLUMNS)
    ]

    def merge_summaries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy(*keys)
            .agg(*merge_summary_aggs(*count_cols))
        )

    with cached(updates):
        table.merge(updates, merge_summaries, batch_id)
