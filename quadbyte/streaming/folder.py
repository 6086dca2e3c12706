"""Watch a folder for deliveries of packed files.

Files land in an input directory as ``<delivery>/<date>/<file>``. Packed files have no header or
footer to indicate completion, so the producer writes the entire delivery and then a marker file,
``<delivery>.ready``, containing the delivery name. Spark's file source tracks only the markers.
Tasks list and read the data files, which can be of any size, including empty.

Each folder is listed by a single task, so split high-volume dates across several folders:
``2025-03-03.0``, ``2025-03-03.1``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.summary import SUMMARY_SCHEMA, merge_summary_aggs
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.operators.catalog import catalog_file_name
from quadbyte.parallel.joins import LookupTable
from quadbyte.sources import storage
from quadbyte.sources.blocks import compute_block_offsets
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, Layout
from quadbyte.sources.reader import file_spans, list_files, list_subfolders
from quadbyte.sources.writer import write_segments
from quadbyte.streaming.job import (
    NUM_ARRIVAL_WINDOWS,
    StreamJob,
    upsert_summaries,
    build_arrival_filters,
)
from quadbyte.workspace import materialize, qualify_path

_READY_SUFFIX = ".ready"
_FILES_PER_FOLDER = 100_000


def mark_delivery_ready(input_dir: str, delivery: str) -> None:
    """Write the ready marker for ``input_dir/delivery``. The folder must not change afterwards."""
    storage.write_text(f"{input_dir}/{delivery}{_READY_SUFFIX}", delivery)


class FolderSummary(StreamJob):
    """Maintains a running summary of the files delivered for each date.

    Temporary files are skipped, empty files are counted and trailing partial records are dropped.
    A file outside a date folder has no date and fails the stream until it is moved into one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = self._table(
            "days",
            f"file_date date, file_count bigint, record_count bigint, {SUMMARY_SCHEMA}",
            F.year("file_date"),
        )

    def watch(self, input_dir: str) -> DataFrame:
        """Return a stream with the ``path`` of each delivery that is marked ready."""
        input_dir = qualify_path(self.spark, input_dir)
        markers = self.spark.readStream.text(f"{input_dir}/*{_READY_SUFFIX}")
        return markers.select(F.concat(F.lit(f"{input_dir}/"), "value").alias("path"))

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        file_date = (
            F.substring_index("folder_name", ".", 1).cast("date").alias("file_date")
        )
        files = list_files(list_subfolders(batch).select(file_date, "path"))
        spans = file_spans(files.withColumn("path", F.col("file.path")))
        updates = (
            summarize_spans(spans, ["file_date", "path"])
            .groupBy("file_date")
            .agg(F.count("*").alias("file_count"), *merge_summary_aggs("record_count"))
        )
        upsert_summaries(self._days, updates, ["file_date"], batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    def backfill(
        self,
        catalog: DataFrame,
        blocks: DataFrame,
        waves: int = NUM_ARRIVAL_WINDOWS,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> DataFrame:
        """Replay catalog files in order of their latest block arrival and return the result.

        Each of the ``waves`` arrival windows becomes one delivery, written after the previous run
        and processed by a new run of the query. Files are dated by ``modified_at``, so a late file
        updates a date from an earlier window. Calling this again resumes an interrupted backfill
        without duplicating deliveries.
        """
        input_dir = f"{self.folder}/inbox"
        arrival_times = blocks.groupBy("file_id").agg(
            F.max("received_at").alias("received_at")
        )
        rel_path = F.concat_ws(
            "/", _date_folder_bucket(catalog.count()), catalog_file_name()
        )
        manifest = materialize(
            catalog.select("file_id", rel_path.alias("place")).join(
                arrival_times, "file_id"
            )
        )
        for index, window_filter in enumerate(
            build_arrival_filters(blocks, "received_at", waves)
        ):
            delivery = f"backfill-{index}"
            if not storage.exists(f"{input_dir}/{delivery}{_READY_SUFFIX}"):
                files = manifest.filter(window_filter).drop("received_at")
                file_lookup = LookupTable(
                    files.select("file_id"), ["file_id"], stored=True
                )
                candidate_blocks = (
                    file_lookup.join_to(blocks, "semi")
                    if file_lookup.is_small
                    else blocks
                )
                path = F.concat(F.lit(f"{input_dir}/{delivery}/"), "place")
                write_segments(
                    compute_block_offsets(candidate_blocks, files),
                    files.columns,
                    path,
                    input_dir,
                    layout,
                )
                mark_delivery_ready(input_dir, delivery)
            self.catch_up(input_dir)
        return self.result()


def _date_folder_bucket(file_count: int) -> Column:
    """Hash each file to a ``<date>.<bucket>`` folder, with enough buckets if all share one date."""
    bucket = F.pmod(F.hash("file_id"), F.lit(file_count // _FILES_PER_FOLDER + 1))
    return F.concat_ws(".", F.col("modified_at").cast("date"), bucket)
