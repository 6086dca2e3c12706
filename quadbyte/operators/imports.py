"""Import integers that are stored as decimal text or in other binary layouts.

A file is a sequence of *items*: fixed-width integers, or text tokens delimited by commas and
whitespace. Files are read in byte ranges, and an item belongs to the range in which it begins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_DTYPE, U32_MAX
from quadbyte.functions.integers import to_exact_decimal
from quadbyte.functions.sizes import MIB, records_for_bytes
from quadbyte.functions.summary import SUMMARY_COLUMNS, merge_summary_aggs
from quadbyte.operators.aggregates import SPAN_SUMMARY_SCHEMA, span_summary
from quadbyte.operators.catalog import file_path
from quadbyte.parallel.prefix import SUM, bucket_by_position, with_prefix_aggregates
from quadbyte.parallel.slices import distribute_slices
from quadbyte.sources import arrow
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, Layout, PackedFile
from quadbyte.sources.reader import file_spans, locate_files
from quadbyte.sources.spans import Columns, SpanBatch, map_spans
from quadbyte.sources.versions import replacing, write_table
from quadbyte.sources.writer import write_spans
from quadbyte.workspace import materialize, qualify_path

# The NumPy dtype of each binary layout, followed by all supported import layouts.
BINARY_LAYOUTS = {"u32be": ">u4", "u32le": "<u4", "u64be": ">u8"}
LAYOUTS = (*BINARY_LAYOUTS, "text")

RANGE_BYTES = 2 * MIB

# Tasks report rejections as error codes: a 1-based index into this tuple, or 0 for a valid item.
REJECT_REASONS = ("out_of_range", "not_a_number", "fragment")
_OUT_OF_RANGE, _NOT_A_NUMBER, _FRAGMENT = 1, 2, 3

_WHITESPACE_TO_COMMAS = bytes.maketrans(b" \t\r\n", b",,,,")
_MAX_DIGITS = len(str(U32_MAX))
_PEEK_BYTES = 4096
_BUCKET_BITS = 12

# For each item: its starting byte offset, its value, and the error code assigned so far.
_ParsedItems = tuple[np.ndarray, np.ndarray, np.ndarray]


def import_files(
    files: DataFrame,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Overwrite ``folder``/files with a packed file per located file with a supported ``layout``.

    Items that are not unsigned 32-bit integers go to the table ``folder``/quarantine, with their
    ``file_id``, ``byte_offset`` and ``reason``. Reads the output back to return each file's counts,
    summary and ``weighted_total``: the sum of each value times its 1-based position.
    """
    if range_bytes <= 0 or range_bytes % 8:
        raise ValueError(
            f"range_bytes must be a positive multiple of 8, not {range_bytes}"
        )
    folder = qualify_path(files.sparkSession, folder)
    supported_files = files.filter(
        F.col("layout").isin(*LAYOUTS) & F.col("file").isNotNull()
    )
    bounds = F.lit(0).cast("long").alias("start"), F.col("size_bytes").alias("end")
    ranges = supported_files.select("file_id", "layout", "file", *bounds)
    parsed = distribute_slices(ranges, "start", "end", range_bytes).mapInArrow(
        partial(_parse_ranges, range_bytes=range_bytes),
        "file_id bigint, range_no bigint, data binary, offsets array<bigint>, faults array<int>",
    )
    parsed = materialize(parsed)

    rejected = parsed.select("file_id", F.inline(F.arrays_zip("offsets", "faults")))
    reason = F.element_at(F.lit(list(REJECT_REASONS)), F.col("faults")).alias("reason")
    rejected = rejected.select("file_id", F.col("offsets").alias("byte_offset"), reason)
    quarantine = write_table(rejected, f"{folder}/quarantine")

    join_keys = ["file_id", "range_no"]
    counts = parsed.select(
        *join_keys, records_for_bytes(F.length("data")).alias("records")
    )
    bucketed = bucket_by_position(counts, ["file_id"], "range_no", _BUCKET_BITS)
    spans = parsed.join(
        with_prefix_aggregates(bucketed, first_idx=(SUM, "records")), join_keys
    )
    with replacing(f"{folder}/files") as version:
        written = write_spans(spans, ["file_id"], file_path(version), layout)
    return _build_import_report(locate_files(written), quarantine)


def _parse_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["start"].to_numpy()
        for lo, hi in arrow.split_by_size(
            batch["end"].to_numpy() - starts, range_bytes
        ):
            sub_batch = batch[lo:hi]
            ranges = sub_batch.drop_columns("file_id").to_pylist()
            data, offsets, error_codes = zip(*(_parse_range(**row) for row in ranges))
            reject_counts = np.array([len(codes) for codes in error_codes])
            columns = {
                "file_id": sub_batch["file_id"],
                "range_no": starts[lo:hi] // range_bytes,
                "data": pa.array(data, pa.binary()),
                "offsets": arrow.list_column(np.concatenate(offsets), reject_counts),
                "faults": arrow.list_column(
                    np.concatenate(error_codes).astype(np.int32), reject_counts
                ),
            }
            yield pa.record_batch(columns)


def _parse_range(
    layout: str, file: dict, start: int, end: int
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a range's valid items as packed records, plus its rejects' offsets and error codes."""
    if layout in BINARY_LAYOUTS:
        items = _parse_binary_items(
            PackedFile(**file), start, end, np.dtype(BINARY_LAYOUTS[layout])
        )
    else:
        items = _parse_text_items(PackedFile(**file), start, end)
    offsets, values, error_codes = items
    error_codes = np.maximum(error_codes, (values > U32_MAX) * _OUT_OF_RANGE)
    valid = error_codes == 0
    return (
        values[valid].astype(RECORD_DTYPE).tobytes(),
        offsets[~valid],
        error_codes[~valid],
    )


def _parse_binary_items(
    file: PackedFile, start: int, end: int, dtype: np.dtype
) -> _ParsedItems:
    offsets = np.arange(start, end, dtype.itemsize)
    data = file.read(start, end).ljust(len(offsets) * dtype.itemsize)
    return (
        offsets,
        np.frombuffer(data, dtype),
        (offsets + dtype.itemsize > end) * _FRAGMENT,
    )


def _parse_text_items(file: PackedFile, start: int, end: int) -> _ParsedItems:
    # Read one byte before the range to detect an item that continues from the previous range.
    text = (file.read(start - 1, end) if start else b"," + file.read(0, end)).translate(
        _WHITESPACE_TO_COMMAS
    )
    prefix, _, body = text.partition(b",")
    complete_items, comma, last_item = body.rpartition(b",")
    body = (
        complete_items + comma + (last_item and _read_to_item_end(last_item, file, end))
    )
    chars = np.frombuffer(body, np.uint8)

    boundaries = np.flatnonzero(np.diff(chars != ord(","), prepend=False, append=False))
    item_starts = boundaries[::2]
    item_ends = boundaries[1::2]
    digits = chars - np.uint8(ord("0"))
    values = np.zeros(len(item_starts), np.int64)
    for exponent in range(_MAX_DIGITS):
        pos = item_ends - 1 - exponent
        values += (
            (pos >= item_starts)
            * digits.take(pos, mode="clip")
            * np.int64(10**exponent)
        )

    cum_nonzero = np.cumulative_sum(digits != 0, include_initial=True)
    cum_nondigit = np.cumulative_sum(digits > 9, include_initial=True)
    too_long = (
        cum_nonzero[np.maximum(item_ends - _MAX_DIGITS, item_starts)]
        > cum_nonzero[item_starts]
    )
    error_codes = np.where(
        cum_nondigit[item_ends] > cum_nondigit[item_starts],
        _NOT_A_NUMBER,
        too_long * _OUT_OF_RANGE,
    )
    return start + len(prefix) + item_starts, values, error_codes


def _read_to_item_end(item: bytes, file: PackedFile, offset: int) -> bytes:
    """Read the rest of an arbitrarily long item; return a short form that parses the same way."""
    while item.isdigit() and offset < file.size_bytes:
        lookahead = file.read(
            offset, min(offset + _PEEK_BYTES, file.size_bytes)
        ).translate(_WHITESPACE_TO_COMMAS)
        suffix, comma, _ = lookahead.partition(b",")
        item = (item.lstrip(b"0") or b"0")[: _MAX_DIGITS + 1] + suffix
        offset = file.size_bytes if comma else offset + len(lookahead)
    return item


def _weighted_summary(batch: SpanBatch) -> Columns:
    """Add position-weighted sums, split into high and low 16 bits to avoid 64-bit overflow."""
    weight = batch.positions() - batch.spread(batch.first_idx) + 1
    high, low = np.divmod(batch.values, 2**16)
    return {
        **span_summary(batch),
        "high": batch.sum(weight * high),
        "low": batch.sum(weight * low),
    }


def _build_import_report(written: DataFrame, quarantine: DataFrame) -> DataFrame:
    schema = f"{SPAN_SUMMARY_SCHEMA}, high bigint, low bigint"
    partials = map_spans(
        file_spans(written, "error"), ["file_id"], _weighted_summary, schema
    )
    offset_term = to_exact_decimal(F.col("first_idx")) * F.col("total")
    weighted_total = F.sum(
        offset_term + to_exact_decimal(F.col("high")) * 2**16 + F.col("low")
    ).alias("weighted_total")
    summaries = partials.groupBy("file_id").agg(
        *merge_summary_aggs("record_count"), weighted_total
    )
    rejected_count = F.zeroifnull("count").alias("rejected_count")
    return summaries.join(
        quarantine.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id", "record_count", rejected_count, *SUMMARY_COLUMNS, "weighted_total"
    )
