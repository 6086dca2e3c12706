"""Spans: the DataFrame representation of packed records.

One row per four-byte record would be several times larger than the data, so each row is a *span*,
a contiguous range of complete records. A span has key columns, ``first_idx`` (the position of its
first record) and either

* ``data``, the packed bytes stored inline, or
* ``file``, ``start_byte`` and ``end_byte``, which reference a byte range. These rows are cheap to
  filter, join and shuffle, and their bytes are read lazily by the task that uses them.

:func:`map_spans` decodes either form and passes NumPy arrays to a small *kernel*, which usually
reduces each span to one row. Spark then groups, joins and merges those rows. Span boundaries are
arbitrary and never affect results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadbyte.functions.codec import RECORD_BYTES, RECORD_DTYPE
from quadbyte.functions.integers import quotient
from quadbyte.functions.sizes import MIB
from quadbyte.functions.summary import EMPTY_MAX, EMPTY_MIN, EMPTY_TOTAL
from quadbyte.sources import arrow
from quadbyte.sources.packed_file import PackedFile

BATCH_BYTES = 8 * MIB

Columns = Mapping[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class SpanBatch:
    """A batch of decoded spans. ``values`` holds their records, concatenated in span order."""

    keys: Mapping[str, pa.Array]
    first_idx: np.ndarray
    counts: np.ndarray
    values: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each span in ``values``."""
        return np.cumsum(self.counts) - self.counts

    def spread(self, per_span: np.ndarray) -> np.ndarray:
        """Repeat each per-span value once for every record in that span."""
        return np.repeat(per_span, self.counts)

    def owners(self) -> np.ndarray:
        """Return each record's span index."""
        return self.spread(np.arange(len(self.counts)))

    def positions(self) -> np.ndarray:
        """Return each record's position in its sequence."""
        return self.spread(self.first_idx - self.starts()) + np.arange(len(self.values))

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and sequence position for each offset into ``values``."""
        starts = self.starts()
        span_indices = np.searchsorted(starts, offsets, side="right") - 1
        return (
            span_indices,
            self.first_idx[span_indices] + offsets - starts[span_indices],
        )

    def keys_of(self, span_indices: np.ndarray) -> dict[str, pa.Array]:
        """Return the key columns with one output row per given span index."""
        return {name: column.take(span_indices) for name, column in self.keys.items()}

    def reduce(
        self, ufunc: np.ufunc, per_record: np.ndarray, fill_value: int
    ) -> np.ndarray:
        """Reduce per-record values to one value per span, using ``fill_value`` for empty spans."""
        non_empty = self.counts > 0
        result = np.full(len(non_empty), fill_value, np.int64)
        result[non_empty] = ufunc.reduceat(per_record, self.starts()[non_empty])
        return result

    def sum(self, per_record: np.ndarray) -> np.ndarray:
        """Sum values of up to 32 bits within each span. Spans are too short to overflow 64 bits."""
        return self.reduce(np.add, per_record, EMPTY_TOTAL)

    def summary(self, values: np.ndarray, prefix: str = "") -> dict[str, np.ndarray]:
        """Return the sum, minimum and maximum of the per-record values in each span."""
        return {
            f"{prefix}total": self.sum(values),
            f"{prefix}min_value": self.reduce(np.minimum, values, EMPTY_MIN),
            f"{prefix}max_value": self.reduce(np.maximum, values, EMPTY_MAX),
        }

    def histogram(self, bin_indices: np.ndarray, num_bins: int) -> np.ndarray:
        """Return one row of bin counts per span, given per-record indices below ``num_bins``."""
        flat_idx = self.spread(np.arange(len(self.counts)) * num_bins)
        flat_idx += bin_indices
        return np.bincount(flat_idx, minlength=len(self.counts) * num_bins).reshape(
            -1, num_bins
        )

    def packed(self, values: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Encode per-record values as spans with inline data."""
        data = arrow.binary_column(
            values.astype(RECORD_DTYPE), self.counts * RECORD_BYTES
        )
        return {**self.keys, "first_idx": self.first_idx, "data": data}

    def cut(self, page_size: int) -> "SpanBatch":
        """Split the spans at every record position that is a multiple of ``page_size``."""
        end_idx = self.first_idx + self.counts
        first_page = self.first_idx // page_size
        npages = np.maximum(-(-end_idx // page_size) - first_page, 1)
        span = np.repeat(np.arange(len(npages)), npages)
        page = np.repeat(first_page - (np.cumsum(npages) - npages), npages) + np.arange(
            len(span)
        )
        first_idx = np.maximum(page * page_size, self.first_idx[span])
        counts = np.minimum((page + 1) * page_size, end_idx[span]) - first_idx
        return SpanBatch(self.keys_of(span), first_idx, counts, self.values)


def map_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[SpanBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to size-limited batches of spans.

    The kernel must return the ``keys`` columns and the columns in ``schema``. Adjacent rows with
    equal keys and contiguous positions are merged into a single span first.
    """
    data_cols = (
        ["data"] if "data" in spans_df.columns else ["file", "start_byte", "end_byte"]
    )
    fields = [*(spans_df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    output_schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span_batch in _decode(batch, keys):
                columns = kernel(span_batch)
                arrays = [pa.array(columns[name]) for name in arrow_schema.names]
                yield pa.record_batch(arrays, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return spans_df.select(*keys, "first_idx", *data_cols).mapInArrow(
        apply_kernel, output_schema
    )


def _decode(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[SpanBatch]:
    has_inline_data = "data" in batch.schema.names
    if has_inline_data:
        sizes = arrow.byte_lengths(batch["data"])
    else:
        sizes = batch["end_byte"].to_numpy() - batch["start_byte"].to_numpy()

    for start, end in arrow.split_by_size(sizes, BATCH_BYTES):
        chunk = batch[start:end]
        data = (
            arrow.get_data_buffer(chunk["data"])
            if has_inline_data
            else read_ranges(chunk)
        )
        first_idx = chunk["first_idx"].to_numpy().astype(np.int64)
        counts = sizes[start:end] // RECORD_BYTES

        is_span_start = arrow.changes((chunk[key] for key in keys), len(chunk))
        is_span_start[1:] |= first_idx[1:] != (first_idx + counts)[:-1]
        span_starts = np.flatnonzero(is_span_start)
        yield SpanBatch(
            keys={key: chunk[key].take(span_starts) for key in keys},
            first_idx=first_idx[span_starts],
            counts=np.add.reduceat(counts, span_starts),
            values=np.frombuffer(data, RECORD_DTYPE).astype(np.uint32),
        )


def read_ranges(batch: pa.RecordBatch) -> bytes:
    """Read and concatenate the batch's byte ranges, coalescing adjacent ranges into one read."""
    starts = batch["start_byte"].to_numpy()
    ends = batch["end_byte"].to_numpy()
    is_run_start = arrow.changes([batch["file"].field("path")], len(batch))
    is_run_start[1:] |= starts[1:] != ends[:-1]
    files = batch["file"].filter(is_run_start).to_pylist()
    return b"".join(
        PackedFile(**file).read(int(starts[start_row]), int(ends[end_row - 1]))
        for file, (start_row, end_row) in zip(
            files, arrow.split_at_markers(is_run_start)
        )
        if file is not None
    )


def span_values(
    spans_df: DataFrame, keys: Sequence[str], with_index: bool = True
) -> DataFrame:
    """Decode spans to one row per record with ``keys``, an optional ``idx``, and ``value``."""

    def kernel(batch: SpanBatch) -> Columns:
        columns = batch.keys_of(batch.owners()) if keys else {}
        if with_index:
            columns["idx"] = batch.positions()
        return {**columns, "value": batch.values}

    schema = "idx bigint, value bigint" if with_index else "value bigint"
    return map_spans(spans_df, keys, kernel, schema)


def pack_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode rows of ``keys``, ``idx`` and ``value`` as spans; fail if a value is not a uint32.

    The result is correct for any row order, but only consecutive rows are merged into a span.
    """
    key_fields = [values_df.schema[key] for key in keys]
    output_schema = StructType(
        [*key_fields, *StructType.fromDDL("first_idx bigint, data binary")]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idx = batch["idx"].to_numpy()
            is_span_start = arrow.changes((batch[key] for key in keys), len(batch))
            is_span_start[1:] |= np.diff(idx) != 1
            span_starts = np.flatnonzero(is_span_start)
            span_batch = SpanBatch(
                keys={key: batch[key].take(span_starts) for key in keys},
                first_idx=idx[span_starts],
                counts=np.diff(span_starts, append=len(batch)),
                values=checked_cast_u32(batch["value"]),
            )
            yield pa.record_batch(span_batch.packed(span_batch.values))

    projected_df = values_df.select(*keys, F.col("idx").cast("long"), "value")
    return projected_df.mapInArrow(pack_batches, output_schema.toNullable())


def checked_cast_u32(column: pa.Array) -> np.ndarray:
    """Cast an integer column to uint32, raising on overflow, truncation or nulls."""
    if column.null_count:
        raise ValueError("A packed file cannot hold a null")
    try:
        return column.cast(pa.uint32()).to_numpy()
    except pa.ArrowInvalid as error:
        raise ValueError(f"A value does not fit 32 unsigned bits: {error}") from None


def split_bytes(df: DataFrame, chunk_bytes: int, chunk_col: str) -> DataFrame:
    """Split rows of ``start_byte`` and ``data`` at multiples of ``chunk_bytes``.

    Adds a column named by ``chunk_col`` with the index of the chunk each output row belongs to.
    """
    start = F.col("start_byte")
    last = start + F.greatest(F.length("data") - 1, F.lit(0))
    chunks_df = df.withColumn(
        chunk_col,
        F.explode(
            F.sequence(quotient(start, chunk_bytes), quotient(last, chunk_bytes))
        ),
    )
    new_start = F.greatest(start, F.col(chunk_col) * chunk_bytes)
    length = F.least((F.col(chunk_col) + 1) * chunk_bytes, last + 1) - new_start
    data = F.substring("data", (new_start - start + 1).cast("int"), length.cast("int"))
    return chunks_df.withColumns({"start_byte": new_start, "data": data})


def split_into_pages(
    spans_df: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Load span data, split it at multiples of ``page_size`` records and add ``page_no``."""

    def kernel(batch: SpanBatch) -> Columns:
        return batch.cut(page_size).packed(batch.values)

    split_df = map_spans(spans_df, keys, kernel, "first_idx bigint, data binary")
    return split_df.withColumn("page_no", quotient(F.col("first_idx"), page_size))


def regroup_by_page(
    spans_df: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Regroup spans into exactly one per key and ``page_no``, aligning sequences for a join."""
    return (
        split_into_pages(spans_df, keys, page_size)
        .groupBy(*keys, "page_no")
        .agg(F.expr("listagg(data) WITHIN GROUP (ORDER BY first_idx)").alias("data"))
        .withColumn("first_idx", F.col("page_no") * page_size)
    )
