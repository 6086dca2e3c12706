"""Export record sequences as packed files or fixed-size shards, and return output metadata."""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import (
    DOMAIN_SIZE,
    RECORD_BYTES,
    RECORD_DTYPE,
    is_u32,
    bytes_to_record_count,
)
from quadbyte.functions.integers import to_exact_decimal
from quadbyte.operators.aggregates import (
    POSITION_BITS,
    SPAN_SUMMARY_SCHEMA,
    span_summary,
)
from quadbyte.operators.records import filter_valid_values
from quadbyte.parallel.prefix import SUM, bucket_by_position, with_prefix_aggregates
from quadbyte.sources import arrow
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, SUFFIX, Layout
from quadbyte.sources.reader import RANGE_BYTES, file_spans, locate_files
from quadbyte.sources.spans import (
    Columns,
    SpanBatch,
    split_bytes,
    split_into_pages,
    map_spans,
)
from quadbyte.sources.versions import replacing, write_table
from quadbyte.sources.writer import write_bytes, write_spans
from quadbyte.workspace import materialize, qualify_path

SHARD_RECORDS = 16384


def pack_sequences(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each key's valid values into spans in ``idx`` order, closing any gaps in ``idx``.

    Each span is one bucket of adjacent positions. Its size is bounded because ``idx`` must be
    unique within a key. Only the bucket counts need a prefix sum.
    """
    bucket_keys = [*keys, "bucket"]
    bucketed = filter_valid_values(values).withColumn(
        "bucket", F.shiftright("idx", POSITION_BITS)
    )
    counts = materialize(bucketed.groupBy(*bucket_keys).count())
    offsets = with_prefix_aggregates(
        bucket_by_position(counts, keys, "bucket", POSITION_BITS),
        first_idx=(SUM, "count"),
    )

    # Encode the position within the bucket in the high bits, so entries sort by position.
    entry = F.pmod("idx", F.lit(2**POSITION_BITS)) * DOMAIN_SIZE + F.col("value")
    entries = bucketed.groupBy(*bucket_keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    with_offsets = entries.join(offsets.hint("merge"), bucket_keys).select(
        *keys, "first_idx", "entries"
    )
    schema = with_offsets.select(*keys, "first_idx", F.lit(b"").alias("data")).schema
    return with_offsets.mapInArrow(_pack_entries, schema.toNullable())


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["entries"].flatten().to_numpy() % DOMAIN_SIZE
        sizes = batch["entries"].value_lengths().to_numpy() * RECORD_BYTES
        data = arrow.binary_column(values.astype(RECORD_DTYPE), sizes)
        yield batch.drop_columns("entries").append_column("data", data)


def export_datasets(
    values: DataFrame, folder: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite ``folder``/files with one packed file per dataset; return the located files.

    Rows with null or out-of-range values go to the ``folder``/rejected table with a ``reason``.
    """
    folder = qualify_path(values.sparkSession, folder)
    value = F.col("value")
    reason = F.when(value.isNull(), "absent").otherwise("out_of_range")
    rejected_df = values.filter(value.isNull() | ~is_u32(value)).withColumn(
        "reason", reason
    )
    write_table(rejected_df, f"{folder}/rejected")

    spans = pack_sequences(values, ["dataset_id"])
    with replacing(f"{folder}/files") as version_dir:
        path = F.concat(
            F.lit(f"{version_dir}/dataset-"), F.col("dataset_id"), F.lit(SUFFIX)
        )
        return locate_files(write_spans(spans, ["dataset_id"], path, layout))


def page_digests(files: DataFrame, keys: Sequence[str], page_bytes: int) -> DataFrame:
    """Read located files page by page; return ``page_no``, ``size_bytes`` and ``md5_hex``."""
    page_records = bytes_to_record_count(page_bytes, "page_bytes")
    aligned_range_bytes = max(RANGE_BYTES // page_bytes, 1) * page_bytes
    spans = file_spans(files, "error", aligned_range_bytes)
    return split_into_pages(spans, keys, page_records).select(
        *keys,
        "page_no",
        F.length("data").cast("long").alias("size_bytes"),
        F.upper(F.md5("data")).alias("md5_hex"),
    )


def write_shards(
    spans: DataFrame,
    keys: Sequence[str],
    folder: Column,
    shard_records: int = SHARD_RECORDS,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each key's sequence as fixed-size shards named in record order, and read them back.

    ``folder`` is an expression over ``keys`` with a trailing slash. Returns ``keys``, ``shard_no``,
    ``record_count``, ``md5_hex`` and the summary, computed from the written bytes.
    """
    if shard_records < 1:
        raise ValueError(f"shard_records must be positive, not {shard_records}")
    shard_bytes = shard_records * RECORD_BYTES
    segments = spans.filter(F.length("data") > 0).select(
        *keys, (F.col("first_idx") * RECORD_BYTES).alias("start_byte"), "data"
    )
    parts = split_bytes(segments, shard_bytes, "shard_no")
    parts = parts.withColumn("start_byte", F.col("start_byte") % shard_bytes)
    path = F.concat(folder, F.lit("shard-"), F.lpad("shard_no", 15, "0"), F.lit(SUFFIX))
    shard_keys = [*keys, "shard_no"]
    shards = locate_files(write_bytes(parts, shard_keys, path, layout))

    shard_spans = file_spans(shards, "error", range_bytes=shard_bytes)
    schema = f"{SPAN_SUMMARY_SCHEMA}, md5_hex string"
    return map_spans(shard_spans, shard_keys, _summary_and_digest, schema).select(
        *shard_keys,
        "record_count",
        "md5_hex",
        to_exact_decimal(F.col("total")).alias("total"),
        "min_value",
        "max_value",
    )


def _summary_and_digest(batch: SpanBatch) -> Columns:
    spans = np.split(batch.values.astype(RECORD_DTYPE), batch.starts()[1:])
    digests = [
        hashlib.md5(span, usedforsecurity=False).hexdigest().upper() for span in spans
    ]
    return {**span_summary(batch), "md5_hex": pa.array(digests)}
