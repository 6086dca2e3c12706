"""Exact sum, min and max aggregates: global, per chunk, per zoom level and cumulative."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, is_u32, bytes_to_record_count
from quadbyte.functions.integers import to_exact_decimal, floor_div, sum_exactly
from quadbyte.functions.summary import (
    EMPTY_MAX,
    EMPTY_MIN,
    SUMMARY_COLUMNS,
    merge_summary_aggs,
    summary_aggs,
)
from quadbyte.operators.records import filter_valid_values
from quadbyte.parallel.prefix import (
    MAX,
    MIN,
    DECIMAL_SUM,
    bucket_by_position,
    with_prefix_aggregates,
)
from quadbyte.sources.spans import Columns, SpanBatch, map_spans
from quadbyte.workspace import materialize

# Rows are windowed in buckets of 2**POSITION_BITS consecutive positions.
POSITION_BITS = 15

# A pyramid node merges 2**PYRAMID_BITS nodes of the level below.
PYRAMID_BITS = 2

SPAN_SUMMARY_SCHEMA = "first_idx bigint, record_count bigint, total bigint, min_value bigint, max_value bigint"


def exact_sum(df: DataFrame, col: str = "value") -> DataFrame:
    """Count and sum the non-null values of any integer column; the sum may exceed 64 bits."""
    return df.agg(
        F.count(col).alias("value_count"), sum_exactly(F.col(col)).alias("total")
    )


def global_min(df: DataFrame, col: str = "value") -> DataFrame:
    """Return the minimum unsigned 32-bit value as ``min_value``, or null if there is none."""
    return filter_valid_values(df, col).agg(F.min(col).alias("min_value"))


def global_max(df: DataFrame, col: str = "value") -> DataFrame:
    """Return the maximum unsigned 32-bit value as ``max_value``, or null if there is none."""
    return filter_valid_values(df, col).agg(F.max(col).alias("max_value"))


def summarize(df: DataFrame, col: str = "value", sentinels: bool = True) -> DataFrame:
    """Summarize a column's unsigned 32-bit values and count the ignored rows in one pass.

    With no valid values, the minimum is 4294967296 and the maximum 0 so the result stays mergeable;
    ``sentinels=False`` returns nulls instead.
    """
    value = F.when(is_u32(F.col(col)), F.col(col))
    counts = F.count(value).alias("value_count"), F.count_if(value.isNull()).alias(
        "ignored_count"
    )
    summary = df.agg(*counts, *summary_aggs(value))
    return summary if sentinels else _nullify_sentinels(summary)


def merge_summaries(partials: DataFrame, sentinels: bool = True) -> DataFrame:
    """Merge rows of ``total``, ``min_value`` and ``max_value`` into one; see :func:`summarize`."""
    summary = partials.agg(*merge_summary_aggs())
    return summary if sentinels else _nullify_sentinels(summary)


def _nullify_sentinels(summary: DataFrame) -> DataFrame:
    has_values = (F.col("min_value") != EMPTY_MIN) | (F.col("max_value") != EMPTY_MAX)
    min_max_cols = {
        name: F.when(has_values, F.col(name)) for name in ("min_value", "max_value")
    }
    return summary.withColumns(min_max_cols)


def chunk_index(idx: Column, chunk_bytes: int) -> Column:
    """Return the index of the chunk containing the record at position ``idx``."""
    return floor_div(idx, bytes_to_record_count(chunk_bytes, "chunk_bytes"))


def summarize_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Summarize rows of ``idx`` and ``value`` per fixed-size chunk of their packed encoding.

    ``start_byte`` and ``end_byte`` bound the chunk's valid values.
    """
    chunks = filter_valid_values(df).groupBy(
        chunk_index(F.col("idx"), chunk_bytes).alias("chunk_id")
    )
    return chunks.agg(
        (F.min("idx") * RECORD_BYTES).alias("start_byte"),
        ((F.max("idx") + 1) * RECORD_BYTES).alias("end_byte"),
        F.count("*").alias("value_count"),
        *summary_aggs(F.col("value")),
    )


def span_summary(batch: SpanBatch) -> Columns:
    """Reduce each span to the columns of ``SPAN_SUMMARY_SCHEMA``; a ``map_spans`` kernel."""
    extent = {"first_idx": batch.first_idx, "record_count": batch.counts}
    return {**batch.keys, **extent, **batch.summary(batch.values)}


def summarize_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``record_count`` and the summary columns, grouped by ``keys``."""
    partials = map_spans(spans, keys, span_summary, SPAN_SUMMARY_SCHEMA)
    return partials.groupBy(*keys).agg(*merge_summary_aggs("record_count"))


def merge_levels(
    leaves: DataFrame, keys: Sequence[str], top_level: Column
) -> DataFrame:
    """Roll up summaries with a ``node_id`` and ``value_count``, four at a time, to ``top_level``.

    Each leaf is exploded to its ancestor at every level and combined map-side, so the whole pyramid
    takes one shuffle of leaf-sized rows instead of one shuffle per level.
    """
    levels = leaves.withColumn("level_no", F.explode(F.sequence(F.lit(0), top_level)))
    ancestor = F.call_function(
        "shiftright", F.col("node_id"), F.col("level_no") * PYRAMID_BITS
    )
    nodes = levels.groupBy(*keys, "level_no", ancestor.alias("node_id"))
    return nodes.agg(*merge_summary_aggs("value_count"))


def summary_pyramid(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Summarize rows of ``idx`` and ``value`` at every zoom level, from single chunks to the root.

    Negative positions are ignored. The top level is the first that has only one node.
    """
    chunks = summarize_chunks(df.filter(F.col("idx") >= 0), chunk_bytes)
    node_id = F.col("chunk_id").alias("node_id")
    leaves = materialize(chunks.select(node_id, "value_count", *SUMMARY_COLUMNS))
    min_node_id, max_node_id = leaves.agg(F.min("node_id"), F.max("node_id")).first()
    differing_bits = ((min_node_id or 0) ^ (max_node_id or 0)).bit_length()
    return merge_levels(leaves, [], F.lit(-(-differing_bits // PYRAMID_BITS)))


def running_summary(df: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """Compute the running total, min and max of the valid values per key, ordered by ``idx``."""
    values = filter_valid_values(df).select("idx", *keys, "value")
    exclusive_prefixes = with_prefix_aggregates(
        bucket_by_position(values, keys, "idx", POSITION_BITS),
        total=(DECIMAL_SUM, "value"),
        least=(MIN, "value"),
        greatest=(MAX, "value"),
    )
    return exclusive_prefixes.select(
        "idx",
        *keys,
        to_exact_decimal(F.col("total") + F.col("value")).alias("running_total"),
        F.least("least", "value").alias("running_min"),
        F.greatest("greatest", "value").alias("running_max"),
    )
