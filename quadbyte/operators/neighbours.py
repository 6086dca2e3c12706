"""Compare each record with the previous one, including across span boundaries.

A kernel handles the pairs within its spans and emits each span's first and last value. Pairs that
cross a boundary are then built from those small rows, so the records are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadbyte.sources.spans import Columns, SpanBatch

SPAN_BOUNDARIES_SCHEMA = (
    "first_idx bigint, record_count bigint, first_value bigint, last_value bigint"
)


def get_span_boundaries(batch: SpanBatch) -> Columns:
    """Return the keys and ``SPAN_BOUNDARIES_SCHEMA`` columns; empty spans have null values."""
    is_empty = batch.counts == 0
    values = batch.values if len(batch.values) else np.zeros(1, np.uint32)
    starts = batch.starts()
    return {
        **batch.keys,
        "first_idx": batch.first_idx,
        "record_count": batch.counts,
        "first_value": pa.array(values.take(starts, mode="clip"), mask=is_empty),
        "last_value": pa.array(
            values.take(starts + batch.counts - 1, mode="clip"), mask=is_empty
        ),
    }


def sum_adjacent_pairs(batch: SpanBatch, per_pair: np.ndarray) -> np.ndarray:
    """Sum, per span, pairwise results computed from ``values[:-1]`` and ``values[1:]``.

    Pairs that cross a span boundary are excluded.
    """
    per_record = np.zeros(len(batch.values), per_pair.dtype)
    per_record[1:] = per_pair
    per_record[batch.starts()[batch.counts > 0]] = 0
    return batch.sum(per_record)


def compute_absolute_diffs(values: np.ndarray) -> np.ndarray:
    """Return the absolute difference between each unsigned value and the next."""
    return np.maximum(values[1:], values[:-1]) - np.minimum(values[1:], values[:-1])


def with_previous_value(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_value``, the record before each span; it is null at a sequence's start."""
    endpoints = boundaries.withColumn(
        "is_end", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_end = F.col("is_end")
    position = F.col("first_idx") + F.when(is_end, F.col("record_count")).otherwise(0)
    previous = F.max(F.when(is_end, F.col("last_value"))).over(
        Window.partitionBy(*keys, position)
    )
    return (
        endpoints.withColumn("previous_value", previous).filter(~is_end).drop("is_end")
    )
