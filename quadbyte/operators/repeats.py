"""Find ranges of records that duplicate an earlier sequence in any file.

Reused seeds, short generator cycles and replayed writes all produce such ranges. A sequence starts
at every record, so shuffling one row per sequence would move many times the size of the files.
Instead, spans are partitioned into *groups* of a few megabytes, whose records are read on demand.
Each group hash-partitions its distinct sequences into *buckets*, in two phases:

1. It sends a four-byte fingerprint per sequence, and learns which fingerprints are duplicated.
2. It sends only those candidates in full, and learns which first occur in another group.

Sequences are compared byte for byte, so hash collisions cannot cause false positives. Each group
deduplicates before the shuffle, so even a sequence that fills whole files does not skew a bucket.
All entries for one (group, bucket) pair are packed into a single row of arrays, a *packet*.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, RECORD_DTYPE
from quadbyte.functions.integers import quotient
from quadbyte.functions.sizes import MIB
from quadbyte.operators.aggregates import POSITION_BITS
from quadbyte.parallel.prefix import MAX, bucket_by_position, with_prefix_aggregates
from quadbyte.sources import arrow
from quadbyte.sources.reader import ROW_RANGE_BYTES, file_spans, record_bytes
from quadbyte.sources.spans import Columns, SpanBatch, read_ranges
from quadbyte.workspace import materialize_with_metrics, task_count

SEQUENCE_RECORDS = 8

# Approximate size of a group's fully expanded sequences. Bounds the memory used per task.
GROUP_BYTES = 32 * MIB

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_ranges(
    files: DataFrame, length: int = SEQUENCE_RECORDS, range_bytes: int = ROW_RANGE_BYTES
) -> DataFrame:
    """Return the record ranges of located files that are covered by repeated sequences.

    A sequence is ``length`` consecutive records of one file. Its origin is its first occurrence,
    ordered by ``file_id`` and then position, and every later occurrence is a repeat. Each range is
    maximal and includes the origin of its first sequence.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    spans, num_groups = _assign_span_groups(files, length, range_bytes)
    intervals, (min_idx, max_idx) = materialize_with_metrics(
        _find_repeated_intervals(spans, num_groups, length), F.min("idx"), F.max("idx")
    )

    # An interval starts a new range unless it overlaps or is adjacent to an earlier interval.
    bucketed = bucket_by_position(
        intervals, ["file_id"], "idx", POSITION_BITS, (min_idx, max_idx)
    )
    with_prev_end = with_prefix_aggregates(bucketed, reached=(MAX, "end_idx"))
    is_start = F.coalesce(F.col("reached") < F.col("idx"), F.lit(True))
    flagged = bucketed._replace(
        rows=with_prev_end.withColumn("opening", F.when(is_start, F.col("idx")))
    )
    start = F.coalesce("opening", "last_opening").alias("start_idx")
    ranges = with_prefix_aggregates(flagged, last_opening=(MAX, "opening")).groupBy(
        "file_id", start
    )
    return ranges.agg(
        (F.max("end_idx") - F.min("idx")).alias("record_count"),
        F.min_by("origin_file_id", "idx").alias("origin_file_id"),
        F.min_by("origin_idx", "idx").alias("origin_idx"),
    )


def _assign_span_groups(
    files: DataFrame, length: int, range_bytes: int
) -> tuple[DataFrame, int]:
    """Split files into overlapping spans so that each sequence is contained in one span.

    Returns the spans with a ``group`` column, and the number of groups.
    """
    distinct_files = files.select("file_id", "file", "size_bytes").distinct()
    end = F.least(F.col("end_byte") + (length - 1) * RECORD_BYTES, record_bytes())
    span_bytes = F.col("end_byte") - F.col("start_byte")
    spans, (total_bytes,) = materialize_with_metrics(
        file_spans(distinct_files, range_bytes=range_bytes)
        .select("file_id", "first_idx", "file", "start_byte", end.alias("end_byte"))
        .filter(span_bytes >= length * RECORD_BYTES),
        F.coalesce(F.sum(span_bytes), F.lit(1)),
    )
    parallelism = min(task_count(files.sparkSession), total_bytes / range_bytes)
    num_groups = math.ceil(max(total_bytes * length / GROUP_BYTES, parallelism))
    round_robin_idx = F.hash("file_id") + quotient(F.col("start_byte"), range_bytes)
    return (
        spans.withColumn(
            "group", F.pmod(round_robin_idx, F.lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _find_repeated_intervals(
    spans: DataFrame, num_groups: int, length: int
) -> DataFrame:
    """Return the intervals ``[idx, end_idx)`` covered by each span's repeated sequences."""

    def group_by(key: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(num_groups, key).groupBy(key)

    def cogroup_with_spans(
        func: Callable, answers: DataFrame, schema: str
    ) -> DataFrame:
        def apply_to_group(group_spans: pa.Table, packets: pa.Table) -> pa.Table:
            return func(_SequenceGroup(group_spans, length), packets.sort_by("bucket"))

        return (
            group_by("group", spans)
            .cogroup(group_by("group", answers))
            .applyInArrow(apply_to_group, schema)
        )

    id_type = spans.schema["file_id"].dataType.simpleString()
    key_schema = "group int, bucket int"
    location_schema = (
        f"{key_schema}, number array<int>, file_id array<{id_type}>, idx array<bigint>"
    )

    fingerprints = group_by("group", spans).applyInArrow(
        lambda group_spans: _emit_fingerprints(
            _SequenceGroup(group_spans, length), buckets=num_groups
        ),
        f"{key_schema}, fingerprint array<int>",
    )
    duplicate_flags = group_by("bucket", fingerprints).applyInArrow(
        _find_duplicate_fingerprints, f"{key_schema}, shared array<boolean>"
    )
    candidates = cogroup_with_spans(
        partial(_emit_candidate_sequences, buckets=num_groups),
        duplicate_flags,
        f"{location_schema}, records array<int>",
    )
    origins = group_by("bucket", candidates).applyInArrow(
        _find_first_occurrences, location_schema
    )
    interval_schema = f"file_id {id_type}, idx bigint, end_idx bigint"
    return cogroup_with_spans(
        _merge_repeated_sequences,
        origins,
        f"{interval_schema}, origin_file_id {id_type}, origin_idx bigint",
    )


class _SequenceGroup:
    """The sequences in one group's spans, as rows of ``records`` ordered by file and position."""

    def __init__(self, spans: pa.Table, length: int):
        (rows,) = (
            spans.take(_argsort_by_location(spans, "first_idx"))
            .combine_chunks()
            .to_batches()
        )
        self.id = rows["group"][0]
        self.batch = batch = SpanBatch(
            keys={"file_id": rows["file_id"]},
            first_idx=rows["first_idx"].to_numpy(),
            counts=(rows["end_byte"].to_numpy() - rows["start_byte"].to_numpy())
            // RECORD_BYTES,
            values=np.frombuffer(read_ranges(rows), RECORD_DTYPE).astype(np.uint32),
        )
        span_ends = batch.spread(batch.starts() + batch.counts)
        self.starts = np.flatnonzero(np.arange(len(batch.values)) + length <= span_ends)
        self.records = sliding_window_view(batch.values, length)[self.starts]
        self.hashes, self.firsts, self.numbers = _factorize_rows(self.records)

    def places(self, sequence_indices: np.ndarray) -> Columns:
        """Return the ``file_id`` and ``idx`` of the given sequences."""
        span_indices, idx = self.batch.locate(self.starts[sequence_indices])
        return {**self.batch.keys_of(span_indices), "idx": idx}

    def send(self, hashes: np.ndarray, buckets: int, entries: Columns) -> pa.Table:
        """Hash-partition entries into one packet per bucket. ``hashes`` must be sorted."""
        bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int32)
        unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
        packet_keys = {
            "group": pa.repeat(self.id, len(unique_buckets)),
            "bucket": unique_buckets,
        }
        return _build_packets(packet_keys, counts, entries)


def _emit_fingerprints(group: _SequenceGroup, buckets: int) -> pa.Table:
    """Emit the low 32 bits of each distinct sequence's hash; the high bits select the bucket."""
    return group.send(
        group.hashes, buckets, {"fingerprint": group.hashes.astype(np.int32)}
    )


def _find_duplicate_fingerprints(packets: pa.Table) -> pa.Table:
    """Flag the fingerprints that occur more than once, preserving input order."""
    fingerprints = _unpack_column(packets, "fingerprint").to_numpy()
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    packet_sizes = pc.list_value_length(packets["fingerprint"]).to_numpy()
    return _build_packets(packets, packet_sizes, {"shared": counts[inverse] > 1})


def _emit_candidate_sequences(
    group: _SequenceGroup, answers: pa.Table, buckets: int
) -> pa.Table:
    """Emit the records and first location of distinct sequences with duplicate fingerprints."""
    codes = np.flatnonzero(_unpack_column(answers, "shared").to_numpy()).astype(
        np.int32
    )
    first_indices = group.firsts[codes]
    records = group.records[first_indices].view(np.int32)
    entries = {"number": codes, **group.places(first_indices), "records": records}
    return group.send(group.hashes[codes], buckets, entries)


def _find_first_occurrences(packets: pa.Table) -> pa.Table:
    """Return the location of the first occurrence of each repeated sequence."""
    locations = _unpack_locations(packets)
    order = _argsort_by_location(locations, "idx")
    records = (
        _unpack_column(packets, "records")
        .to_numpy()
        .view(np.uint32)
        .reshape(len(order), -1)
    )
    _, first_indices, codes = _factorize_rows(records[order])
    origins = np.empty_like(order)
    origins[order] = order[first_indices[codes]]

    repeats = np.flatnonzero(origins != np.arange(len(order)))
    packet_ends = np.cumsum(pc.list_value_length(packets["number"]).to_numpy())
    entries = {
        "number": _unpack_column(packets, "number").to_numpy()[repeats],
        "file_id": locations["file_id"].take(origins[repeats]).combine_chunks(),
        "idx": locations["idx"].to_numpy()[origins[repeats]],
    }
    return _build_packets(
        packets, np.diff(np.searchsorted(repeats, packet_ends), prepend=0), entries
    )


def _merge_repeated_sequences(group: _SequenceGroup, answers: pa.Table) -> pa.Table:
    """Merge each span's repeats into intervals, each with the origin of its first sequence."""
    remote_codes = _unpack_column(answers, "number").to_numpy()
    is_repeat = np.ones(len(group.starts), bool)
    is_repeat[np.delete(group.firsts, remote_codes)] = False
    repeats = np.flatnonzero(is_repeat)
    span_indices, idx = group.batch.locate(group.starts[repeats])
    end_idx = idx + group.records.shape[1]
    is_start = np.diff(span_indices, prepend=-1) != 0
    is_start[1:] |= end_idx[:-1] < idx[1:]

    # The origin is the first occurrence in this group, unless a bucket reported an earlier one.
    locations = pa.concat_tables(
        [pa.table(group.places(group.firsts)), _unpack_locations(answers)]
    )
    origin_rows = np.arange(len(group.firsts))
    origin_rows[remote_codes] = len(origin_rows) + np.arange(len(remote_codes))
    origins = locations.take(origin_rows[group.numbers[repeats[is_start]]])
    return pa.table(
        {
            **group.places(repeats[is_start]),
            "end_idx": end_idx[np.roll(is_start, -1)],
            "origin_file_id": origins["file_id"],
            "origin_idx": origins["idx"],
        }
    )


def _hash_rows(records: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for column in records.T:
        hashes ^= hashes >> 29
        hashes += column
        hashes *= _MULTIPLIER
    return hashes


def _factorize_rows(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an integer code to each distinct row of a matrix, in hash order.

    Returns the hash and first index of each distinct row, and the code of every input row.
    """
    hashes = _hash_rows(records)
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    ties = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1

    def detect_collisions(order: np.ndarray) -> np.ndarray:
        return (records[order[ties]] != records[order[ties - 1]]).any(axis=1)

    is_first = np.ones(len(order), bool)
    is_first[ties] = detect_collisions(order)
    if is_first[ties].any():
        # Hash collision: also sort by record values so that equal rows are adjacent.
        order = np.lexsort((*records.T, hashes))
        is_first[ties] = detect_collisions(order)

    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_first) - 1
    return (
        sorted_hashes[is_first],
        np.minimum.reduceat(order, np.flatnonzero(is_first)),
        codes,
    )


def _argsort_by_location(rows: pa.Table, position_col: str) -> np.ndarray:
    sort_keys = [("file_id", "ascending"), (position_col, "ascending")]
    return (
        pc.sort_indices(rows, sort_keys, null_placement="at_start")
        .to_numpy()
        .astype(np.int64)
    )


def _build_packets(
    packet_keys: Columns | pa.Table, counts: np.ndarray, entries: Columns
) -> pa.Table:
    """Split columns into packets of ``counts`` entries. Each row of a matrix is one entry."""
    packets = {"group": packet_keys["group"], "bucket": packet_keys["bucket"]}
    for name, values in entries.items():
        if isinstance(values, np.ndarray) and values.ndim == 2:
            packets[name] = arrow.list_column(values.ravel(), counts * values.shape[1])
        else:
            packets[name] = arrow.list_column(values, counts)
    return pa.table(packets)


def _unpack_column(packets: pa.Table, name: str) -> pa.ChunkedArray:
    return pc.list_flatten(packets[name])


def _unpack_locations(packets: pa.Table) -> pa.Table:
    return pa.table(
        {name: _unpack_column(packets, name) for name in ("file_id", "idx")}
    )
