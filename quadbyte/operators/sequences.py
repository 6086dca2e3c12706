"""Order-dependent file statistics: positions of extremes, constant runs and serial correlation."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import DOMAIN_SIZE, RECORD_BYTES, U32_MAX
from quadbyte.functions.integers import covariance, to_exact_decimal
from quadbyte.operators.neighbours import (
    SPAN_BOUNDARIES_SCHEMA,
    get_span_boundaries,
    sum_adjacent_pairs,
    with_previous_value,
)
from quadbyte.parallel.prefix import MAX, bucket_by_position, with_prefix_aggregates
from quadbyte.sources.spans import Columns, SpanBatch, map_spans
from quadbyte.workspace import materialize

MIN_RUN_LENGTH = 8

_RUN_POSITION_BITS = 20


def locate_extremes(spans: DataFrame) -> DataFrame:
    """Return each file's minimum and maximum, how often they occur, and their first offsets."""
    span_extremes = map_spans(
        spans, ["file_id"], _locate_extremes, "value bigint, count bigint, idx bigint"
    )
    value_stats = span_extremes.groupBy("file_id", "value").agg(
        F.sum("count").alias("count"), (F.min("idx") * RECORD_BYTES).alias("offset")
    )
    return value_stats.groupBy("file_id").agg(
        *(
            agg_func(name, "value").alias(f"{prefix}_{name}")
            for prefix, agg_func in (("min", F.min_by), ("max", F.max_by))
            for name in ("value", "count", "offset")
        )
    )


def _locate_extremes(batch: SpanBatch) -> Columns:
    """Count and locate each span's minimum and maximum, emitting one row if they are equal."""
    summary = batch.summary(batch.values)
    min_values = summary["min_value"]
    max_values = summary["max_value"]
    is_max = batch.values == batch.spread(
        np.where(max_values > min_values, max_values, -1)
    )
    positions = np.flatnonzero(is_max | (batch.values == batch.spread(min_values)))
    span_indices, idx = batch.locate(positions)
    _, first, count = np.unique(
        2 * span_indices + is_max[positions], return_index=True, return_counts=True
    )
    extremes = {
        "value": batch.values[positions[first]],
        "count": count,
        "idx": idx[first],
    }
    return {**batch.keys_of(span_indices[first]), **extremes}


def constant_runs(spans: DataFrame, shortest: int = MIN_RUN_LENGTH) -> DataFrame:
    """Find maximal runs of a single value that are at least ``shortest`` records long.

    Each span emits its long runs and the runs at its edges. End and start markers with the same
    position and value cancel out, so a run crossing any number of spans keeps only its endpoints.
    """
    partial_runs = map_spans(
        spans,
        ["file_id"],
        partial(_find_partial_runs, shortest=shortest),
        "first_idx bigint, end_idx bigint, value bigint",
    )
    value = F.col("value")
    null_value = F.lit(None).cast("long")
    endpoints = F.array(
        F.struct(
            F.col("first_idx").alias("idx"),
            value.alias("opens"),
            null_value.alias("closes"),
        ),
        F.struct(
            F.col("end_idx").alias("idx"),
            null_value.alias("opens"),
            value.alias("closes"),
        ),
    )
    boundaries = materialize(
        partial_runs.select("file_id", F.inline(endpoints))
        .groupBy("file_id", "idx")
        .agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"))
        .filter(~F.col("opens").eqNullSafe(F.col("closes")))
    )
    bucketed = bucket_by_position(boundaries, ["file_id"], "idx", _RUN_POSITION_BITS)
    runs = with_prefix_aggregates(bucketed, start_idx=(MAX, "idx")).select(
        "file_id",
        "start_idx",
        (F.col("idx") - F.col("start_idx")).alias("run_length"),
        F.col("closes").alias("value"),
    )
    return runs.filter(value.isNotNull() & (F.col("run_length") >= shortest))


def _find_partial_runs(batch: SpanBatch, shortest: int) -> Columns:
    size = len(batch.values)
    is_span_edge = np.zeros(size + 1, bool)
    is_span_edge[batch.starts()] = is_span_edge[size] = True
    is_boundary = is_span_edge.copy()
    is_boundary[1:size] |= batch.values[1:] != batch.values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_candidate = (
        (lengths >= shortest) | is_span_edge[starts] | is_span_edge[boundaries[1:]]
    )
    span_indices, idx = batch.locate(starts[is_candidate])
    runs = {
        "first_idx": idx,
        "end_idx": idx + lengths[is_candidate],
        "value": batch.values[starts[is_candidate]],
    }
    return {**batch.keys_of(span_indices), **runs}


def serial_correlation(spans: DataFrame) -> DataFrame:
    """Compute each file's lag-1 autocorrelation and count its increasing adjacent pairs.

    All sums are exact integers, so the result stays accurate for large values with low variance.
    ``correlation`` is null if either side of the pairs has zero variance.
    """
    sums_schema = ", ".join(
        f"{name} bigint"
        for name in (
            "rises",
            "total",
            "square_high",
            "square_low",
            "product_high",
            "product_low",
        )
    )
    span_stats = with_previous_value(
        map_spans(
            spans,
            ["file_id"],
            _sum_squares_and_products,
            f"{SPAN_BOUNDARIES_SCHEMA}, {sums_schema}",
        ),
        ["file_id"],
    )
    previous, first, last = map(F.col, ("previous_value", "first_value", "last_value"))
    position = F.when(F.col("record_count") > 0, F.col("first_idx"))
    file_stats = span_stats.groupBy("file_id").agg(
        F.greatest(F.sum("record_count") - 1, F.lit(0)).alias("pair_count"),
        (F.sum("rises") + F.count_if(first > previous)).alias("rises"),
        F.sum(to_exact_decimal(F.col("total"))).alias("total"),
        F.sum(_combine_high_low("square")).alias("squares"),
        F.sum(
            _combine_high_low("product")
            + F.zeroifnull(to_exact_decimal(previous) * first)
        ).alias("products"),
        F.min_by(first, position).alias("first_value"),
        F.max_by(last, position).alias("last_value"),
    )

    pair_count = F.nullifzero("pair_count")
    sum_x = F.col("total") - last
    sum_y = F.col("total") - first
    covariances = file_stats.withColumns(
        {
            "xx": covariance(
                pair_count,
                sum_x,
                sum_x,
                F.col("squares") - to_exact_decimal(last) * last,
            ),
            "yy": covariance(
                pair_count,
                sum_y,
                sum_y,
                F.col("squares") - to_exact_decimal(first) * first,
            ),
            "xy": covariance(pair_count, sum_x, sum_y, F.col("products")),
        }
    )
    correlation = F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy")))
    return covariances.select(
        "file_id", "pair_count", "rises", correlation.alias("correlation")
    )


def _sum_squares_and_products(batch: SpanBatch) -> Columns:
    """Sum squares and products of adjacent values in 32-bit halves to avoid overflow."""
    values = batch.values.astype(np.uint64)
    squares = values * values
    products = values[:-1] * values[1:]
    return {
        **get_span_boundaries(batch),
        "rises": sum_adjacent_pairs(batch, values[1:] > values[:-1]),
        "total": batch.sum(values),
        "square_high": batch.sum(squares >> 32),
        "square_low": batch.sum(squares & U32_MAX),
        "product_high": sum_adjacent_pairs(batch, products >> 32),
        "product_low": sum_adjacent_pairs(batch, products & U32_MAX),
    }


def _combine_high_low(prefix: str) -> Column:
    return to_exact_decimal(F.col(f"{prefix}_high")) * DOMAIN_SIZE + F.col(
        f"{prefix}_low"
    )
