"""Sort all records by value using a table of value counts.

The table has one row per bucket of 2**19 consecutive values. Each row holds the bucket's distinct
``values`` in ascending order and their ``counts``, both as packed arrays. There are only 2**32
possible values, so the table's size is bounded regardless of the record count, and even a value
that makes up a third of the data takes a single entry.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadbyte.functions.codec import DOMAIN_SIZE, RECORD_BYTES, RECORD_DTYPE
from quadbyte.parallel.joins import salted_join
from quadbyte.parallel.slices import distribute_slices
from quadbyte.sources import arrow
from quadbyte.sources.spans import BATCH_BYTES, Columns, SpanBatch, map_spans
from quadbyte.workspace import materialize

SLICE_RECORDS = BATCH_BYTES // RECORD_BYTES

_BUCKET_BITS = 19
_VALUE_COUNTS_SCHEMA = "bucket bigint, records bigint, values binary, counts binary"

# Multiplying by an odd number permutes the 32-bit values. This one is 2**32 over the golden ratio.
_HASH_MULTIPLIER = 2654435769
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, DOMAIN_SIZE)


def _pack_value_counts(values: np.ndarray, counts: np.ndarray) -> Columns:
    """Pack sorted distinct ``uint32`` values and their ``int64`` counts into one row per bucket."""
    buckets = values >> _BUCKET_BITS
    starts = _find_group_starts(buckets)
    row_lengths = np.diff(starts, append=len(values))
    return {
        "bucket": buckets[starts].astype(np.int64),
        "records": np.add.reduceat(counts, starts),
        "values": arrow.binary_column(values, row_lengths * values.itemsize),
        "counts": arrow.binary_column(counts, row_lengths * counts.itemsize),
    }


def _unpack_value_counts(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack bucket rows into flat values, flat counts and the number of entries per row."""
    values = np.frombuffer(arrow.get_data_buffer(rows["values"]), np.uint32)
    counts = np.frombuffer(arrow.get_data_buffer(rows["counts"]), np.int64)
    return values, counts, arrow.byte_lengths(rows["values"]) // values.itemsize


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def count_values(spans: DataFrame) -> DataFrame:
    """Count the occurrences of each value across all spans.

    Each batch is pre-aggregated before the shuffle, which limits skew from frequent values. A dense
    bucket could still overload a task, so the large shuffle uses hashed values, which distribute
    evenly. Only the merged counts, bounded in size, are then repartitioned by the original values.
    """

    def count_hashed_values(batch: SpanBatch) -> Columns:
        return _pack_value_counts(
            *np.unique(batch.values * _HASH_MULTIPLIER, return_counts=True)
        )

    def merge_and_invert_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _merge_buckets(batches):
            hashes, counts, _ = _unpack_value_counts(rows)
            yield _sum_counts_by_value(hashes * _HASH_MULTIPLIER_INVERSE, counts)

    value_counts = map_spans(spans, [], count_hashed_values, _VALUE_COUNTS_SCHEMA)
    for merge_func in (merge_and_invert_hash, _merge_buckets):
        partitioned = value_counts.repartition("bucket").sortWithinPartitions("bucket")
        value_counts = partitioned.mapInArrow(merge_func, _VALUE_COUNTS_SCHEMA)
    return value_counts


def _sum_counts_by_value(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sort values and sum their counts. Sorting (value, index) pairs is faster than argsort."""
    pairs = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    values = (pairs >> 32).astype(np.uint32)
    order = pairs.astype(np.uint32)
    starts = _find_group_starts(values)
    return pa.record_batch(
        _pack_value_counts(values[starts], np.add.reduceat(counts[order], starts))
    )


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows that are sorted by bucket, buffering only the last bucket between batches."""
    buffered: list[pa.RecordBatch] = []
    for rows in batches:
        values, counts, _ = map(
            np.concatenate, zip(*map(_unpack_value_counts, [*buffered, rows]))
        )
        buckets = _sum_counts_by_value(values, counts)
        yield buckets[:-1]
        buffered = [buckets[-1:]]
    yield from buffered


def sort_spans(spans: DataFrame, slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Sort the records of all spans into one ascending sequence of spans without keys.

    This is a counting sort whose only global window is over the 8,192 buckets. The output is split
    into equal slices first, so expanding a very frequent value is distributed across many tasks.
    """
    buckets = materialize(count_values(spans))
    running_total = F.sum("records").over(Window.orderBy("bucket"))
    bucket_offsets = buckets.select(
        "bucket",
        (running_total - F.col("records")).alias("base_idx"),
        running_total.alias("end_idx"),
    ).withColumn("first_idx", F.col("base_idx"))
    slices = distribute_slices(bucket_offsets, "first_idx", "end_idx", slice_records)
    slices_with_counts = salted_join(slices, buckets, ["bucket"])
    return slices_with_counts.mapInArrow(
        _expand_value_counts, "first_idx bigint, data binary"
    )


def _expand_value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sizes = (
            rows["end_idx"].to_numpy() - rows["first_idx"].to_numpy()
        ) * RECORD_BYTES
        for start, end in arrow.split_by_size(sizes, BATCH_BYTES):
            data = arrow.binary_column(_expand_slice(rows[start:end]), sizes[start:end])
            yield pa.record_batch(
                {"first_idx": rows["first_idx"][start:end], "data": data}
            )


def _expand_slice(rows: pa.RecordBatch) -> np.ndarray:
    """Expand each row's value counts into records, clipped to the row's slice of the output."""
    values, counts, row_lengths = _unpack_value_counts(rows)
    record_counts, base_idx, first_idx, end_idx = (
        rows[name].to_numpy()
        for name in ("records", "base_idx", "first_idx", "end_idx")
    )
    run_ends = np.cumsum(counts) + np.repeat(
        base_idx - (np.cumsum(record_counts) - record_counts), row_lengths
    )
    bounds = np.repeat(first_idx, row_lengths), np.repeat(end_idx, row_lengths)
    repeats = np.clip(run_ends, *bounds) - np.clip(run_ends - counts, *bounds)
    return np.repeat(values.astype(RECORD_DTYPE), repeats)


def unused_ranges(spans: DataFrame, places: int = 100) -> DataFrame:
    """Rank the ``places`` widest ranges of unused values, breaking ties by lowest value.

    Gaps within a bucket that cannot make the ranking are pruned locally. That leaves at most
    ``places + 1`` used ranges for each of the 8,192 buckets, few enough for a global window.
    """
    used_ranges = count_values(spans).mapInArrow(
        partial(_find_used_ranges, places=places), "low long, high long"
    )
    sentinels = spans.sparkSession.range(
        -1, DOMAIN_SIZE + 1, DOMAIN_SIZE + 1, numPartitions=1
    )
    gaps = used_ranges.union(sentinels.select("id", "id")).select(
        (F.lag("high").over(Window.orderBy("low")) + 1).alias("low_value"),
        (F.col("low") - 1).alias("high_value"),
    )
    width = F.col("high_value") - F.col("low_value") + 1
    rank = F.row_number().over(Window.orderBy(width.desc(), "low_value"))
    ranked = gaps.filter(width > 0).select(
        rank.alias("place"), "*", width.alias("width")
    )
    return ranked.filter(F.col("place") <= places)


def _find_used_ranges(
    batches: Iterator[pa.RecordBatch], places: int
) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        values, _, row_lengths = _unpack_value_counts(rows)
        values = values.astype(np.int64)
        bucket_ends = np.cumsum(row_lengths) - 1
        widths = np.diff(values, append=0)
        widths[bucket_ends] = 0
        sort_key = values - widths * DOMAIN_SIZE
        widest_gaps = np.argpartition(sort_key, min(places, len(values)) - 1)[:places]
        ends = np.union1d(bucket_ends, widest_gaps)
        yield pa.record_batch(
            {"low": values[np.append(0, ends[:-1] + 1)], "high": values[ends]}
        )
