"""Detect and repair files that were written little-endian.

Real measurements change gradually, but jump when decoded in the wrong byte order. Each byte order
is therefore scored by its *roughness*, the sum of absolute differences between adjacent values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import swap_bytes
from quadbyte.functions.integers import to_exact_decimal
from quadbyte.functions.summary import SUMMARY_COLUMNS
from quadbyte.operators.neighbours import (
    SPAN_BOUNDARIES_SCHEMA,
    compute_absolute_diffs,
    get_span_boundaries,
    sum_adjacent_pairs,
    with_previous_value,
)
from quadbyte.sources.spans import Columns, SpanBatch, map_spans

MIN_RECORDS = 16
ROUGHNESS_RATIO = 4

_BYTE_ORDER_STATS_COLUMNS = ("roughness", *SUMMARY_COLUMNS)


def judge_byte_order(spans: DataFrame) -> DataFrame:
    """Flag little-endian files as ``swapped`` and summarize each file in its detected order."""
    stats_schema = ", ".join(
        f"{order}_{name} bigint"
        for order in ("big", "little")
        for name in _BYTE_ORDER_STATS_COLUMNS
    )
    partials = with_previous_value(
        map_spans(
            spans,
            ["file_id"],
            _summarize_both_byte_orders,
            f"{SPAN_BOUNDARIES_SCHEMA}, {stats_schema}",
        ),
        ["file_id"],
    )
    previous = F.col("previous_value")
    first = F.col("first_value")
    file_stats = partials.groupBy("file_id").agg(
        F.sum("record_count").alias("record_count"),
        _merge_byte_order_stats("big", first - previous),
        _merge_byte_order_stats("little", swap_bytes(first) - swap_bytes(previous)),
    )
    is_swapped = (F.col("record_count") >= MIN_RECORDS) & (
        F.col("big.roughness") > F.col("little.roughness") * ROUGHNESS_RATIO
    )
    selected_stats = F.when(is_swapped, F.col("little")).otherwise(F.col("big"))
    summary_cols = (selected_stats[name].alias(name) for name in SUMMARY_COLUMNS)
    return file_stats.select(
        "file_id", is_swapped.alias("swapped"), "record_count", *summary_cols
    )


def _summarize_both_byte_orders(batch: SpanBatch) -> Columns:
    columns = dict(get_span_boundaries(batch))
    for order, values in (("big", batch.values), ("little", batch.values.byteswap())):
        columns[f"{order}_roughness"] = sum_adjacent_pairs(
            batch, compute_absolute_diffs(values)
        )
        columns.update(batch.summary(values, prefix=f"{order}_"))
    return columns


def _merge_byte_order_stats(order: str, boundary_diff: Column) -> Column:
    roughness = F.col(f"{order}_roughness") + F.zeroifnull(F.abs(boundary_diff))
    return F.struct(
        F.sum(to_exact_decimal(roughness)).alias("roughness"),
        F.sum(to_exact_decimal(F.col(f"{order}_total"))).alias("total"),
        F.min(f"{order}_min_value").alias("min_value"),
        F.max(f"{order}_max_value").alias("max_value"),
    ).alias(order)


def reverse_byte_order(spans: DataFrame) -> DataFrame:
    """Byte-swap every record, preserving record positions."""
    return map_spans(
        spans,
        ["file_id"],
        lambda batch: batch.packed(batch.values.byteswap()),
        "first_idx bigint, data binary",
    )
