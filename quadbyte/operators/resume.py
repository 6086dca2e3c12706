"""A checkpointed summary job that can be stopped and resumed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, bytes_to_record_count
from quadbyte.functions.integers import ceil_div, quotient
from quadbyte.functions.summary import (
    SUMMARY_SCHEMA,
    merge_summary_aggs,
    coalesce_summary,
)
from quadbyte.operators.aggregates import SPAN_SUMMARY_SCHEMA, span_summary
from quadbyte.parallel.prefix import (
    KEY_TOTAL,
    SUM,
    bucket_by_range,
    with_prefix_aggregates,
)
from quadbyte.sources.partitioned import PartitionedTable
from quadbyte.sources.reader import FILE_TYPE, RANGE_BYTES, range_spans, record_bytes
from quadbyte.sources.spans import map_spans

NUM_BATCHES = 16

_WORK_SCHEMA = (
    f"installment bigint, file {FILE_TYPE.simpleString()}, size_bytes bigint, "
    "start_byte bigint, end_byte bigint"
)
_RANGES_SCHEMA = f"installment bigint, resumed boolean, range_no bigint, record_count bigint, {SUMMARY_SCHEMA}"


class ResumableSummary:
    """Summarizes located files by byte range, checkpointing completed ranges in ``store``.

    The first run splits all ranges into equal batches (``installments``) of consecutive ranges and
    persists that plan. Each batch is committed atomically, so a range is stored exactly once
    wherever a run stops, and later runs read only the pending batches. A store is tied to one set
    of files, which must not change between runs.
    """

    def __init__(
        self,
        files: DataFrame,
        store: str,
        range_bytes: int = RANGE_BYTES,
        installments: int = NUM_BATCHES,
    ):
        bytes_to_record_count(range_bytes, "range_bytes")
        if installments < 1:
            raise ValueError(f"installments must be positive, not {installments}")
        self.files = files
        self.range_bytes = range_bytes
        self.installments = installments
        make_table = partial(
            PartitionedTable,
            files.sparkSession,
            partition=F.col("installment"),
            clustered=True,
        )
        key_schema = f"file_id {dict(files.dtypes)['file_id']}"
        self._work = make_table(f"{store}/work", f"{key_schema}, {_WORK_SCHEMA}")
        self._ranges = make_table(f"{store}/ranges", f"{key_schema}, {_RANGES_SCHEMA}")

    def run(self, stop_after: int | None = None) -> int:
        """Process pending batches, at most ``stop_after`` if given, and return how many remain."""
        if not self._work.partitions():
            self._work.overwrite(self._divide())
        completed = self._ranges.partitions()
        pending = sorted(set(self._work.partitions()) - set(completed))
        scheduled = pending[:stop_after]
        for batch_id in scheduled:
            summaries = self._summarize(batch_id).withColumn(
                "resumed", F.lit(bool(completed))
            )
            self._ranges.overwrite(summaries, [batch_id])
        return len(pending) - len(scheduled)

    def range_summaries(self) -> DataFrame:
        """Return the checkpointed ranges; ``resumed`` is false for those from the first run."""
        return self._ranges.read()

    def file_summaries(self) -> DataFrame:
        """Run the job to completion and merge the range summaries per file.

        ``reused_ranges`` counts the ranges computed by the first run.
        """
        self.run()
        count_cols = ["range_count", "reused_ranges"]
        merged = (
            self.range_summaries()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("range_count"),
                F.count_if(~F.col("resumed")).alias("reused_ranges"),
                *merge_summary_aggs("record_count"),
            )
        )
        files = self.files.join(merged, "file_id", "left")
        is_covered = F.zeroifnull("record_count") * RECORD_BYTES == record_bytes()
        error_message = F.format_string(
            "File %s has changed since this store was begun", "file_id"
        )
        validated = files.filter(F.assert_true(is_covered, error_message).isNull())
        return validated.select("file_id", *count_cols, *coalesce_summary()).fillna(
            0, count_cols
        )

    def _divide(self) -> DataFrame:
        """Number the ranges across all files and assign consecutive ranges to each batch."""
        size = F.col("size_bytes")
        range_count = F.col("ranges")
        range_offset = F.col("ranges_before")
        files = self.files.filter(size > 0).select(
            "file_id", "file", size, ceil_div(size, self.range_bytes).alias("ranges")
        )
        with_offsets = with_prefix_aggregates(
            bucket_by_range(files, [], ["file_id"]),
            ranges_before=(SUM, "ranges"),
            all_ranges=(KEY_TOTAL, "ranges"),
        )
        batch_size = ceil_div(F.col("all_ranges"), self.installments)
        batch_ids = F.sequence(
            quotient(range_offset, batch_size),
            quotient(range_offset + range_count - 1, batch_size),
        )
        first_range = F.col("installment") * batch_size - range_offset
        return with_offsets.withColumn("installment", F.explode(batch_ids)).withColumns(
            {
                "start_byte": F.greatest(first_range, F.lit(0)) * self.range_bytes,
                "end_byte": F.least(
                    (first_range + batch_size) * self.range_bytes, size
                ),
            }
        )

    def _summarize(self, batch_id: int) -> DataFrame:
        spans = range_spans(self._work.read([batch_id]), self.range_bytes).withColumns(
            {
                "range_no": quotient(F.col("start_byte"), self.range_bytes),
                "end_byte": F.least("end_byte", record_bytes()),
            }
        )
        keys = ["installment", "file_id", "range_no"]
        return map_spans(spans, keys, span_summary, SPAN_SUMMARY_SCHEMA)
