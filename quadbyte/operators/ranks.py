"""Compute exact order statistics (top-k values and quantiles) without a full sort."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadbyte.functions.integers import ceil_div
from quadbyte.operators.records import filter_valid_values
from quadbyte.parallel.joins import LookupTable

# Distinct values are windowed in buckets that are 2**VALUE_BITS wide.
VALUE_BITS = 20

_MAX_BUFFERED_CANDIDATES = 4096


def with_unit_weights(df: DataFrame) -> DataFrame:
    """Return each dataset's valid values with a ``weight`` of 1."""
    return filter_valid_values(df).select(
        "dataset_id", "value", F.lit(1).alias("weight")
    )


def top_values(df: DataFrame, places: int = 10) -> DataFrame:
    """Rank each dataset's top ``low`` and ``high`` values, breaking ties by the lower ``idx``.

    Each task keeps its top-k candidates while streaming through its batches, so no task sorts its
    full input and only the candidates are shuffled.
    """
    rows = filter_valid_values(df).select("dataset_id", "idx", "value")
    candidates = rows.mapInArrow(
        partial(_select_top_k_candidates, places=places), rows.schema
    )
    sides = candidates.withColumn(
        "side", F.explode(F.array(F.lit("low"), F.lit("high")))
    )
    sort_key = F.when(F.col("side") == "low", F.col("value")).otherwise(-F.col("value"))
    rank = F.row_number().over(
        Window.partitionBy("dataset_id", "side").orderBy(sort_key, "idx")
    )
    ranked = sides.select("dataset_id", "side", rank.alias("place"), "idx", "value")
    return ranked.filter(F.col("place") <= places)


def _select_top_k_candidates(
    batches: Iterator[pa.RecordBatch], places: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        dataset_id, idx, value = (column.to_numpy() for column in combined.columns)
        is_top_k = np.zeros(len(combined), bool)
        for sort_key in (value, -value):
            order = np.lexsort((idx, sort_key, dataset_id))
            rank = np.arange(len(combined)) - np.searchsorted(
                dataset_id[order], dataset_id[order]
            )
            is_top_k[order[rank < places]] = True
        buffer = [combined.filter(is_top_k)]
        if len(buffer[0]) >= _MAX_BUFFERED_CANDIDATES:
            yield buffer.pop()
    yield from buffer


def exact_quantiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return, per dataset and ``pct``, the value at rank ``max(1, ceil(n * pct / 100))``."""
    return weighted_quantiles(with_unit_weights(df), "dataset_id", percents).drop(
        "size"
    )


def rank_values_in_buckets(
    df: DataFrame, key: str, select_buckets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rank the distinct values in selected buckets of each key, in two passes.

    Each row represents ``weight`` equal values. The first pass sums weights per bucket of ``2**20``
    consecutive values, and ``select_buckets`` filters the buckets. The second sums weights per
    value in those buckets. Buckets and values both carry their ``weight``, the cumulative weight
    ``below`` them and the key's total, ``size``. The values' bit width bounds both window sizes.
    """
    df = df.withColumn("bucket", F.shiftright("value", VALUE_BITS))
    weight = F.sum("weight")
    key_window = Window.partitionBy(key)
    buckets = df.groupBy(key, "bucket").agg(
        weight.alias("weight"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    buckets = buckets.withColumns(
        {
            "size": weight.over(key_window),
            "below": weight.over(key_window.orderBy("bucket")) - F.col("weight"),
        }
    )
    selected = select_buckets(buckets).select(key, "bucket", "size", "below").distinct()
    values = (
        LookupTable(selected, [key, "bucket"])
        .join_to(df)
        .groupBy(*selected.columns, "value")
    )
    below_in_bucket = weight.over(
        Window.partitionBy("bucket", key).orderBy("value")
    ) - F.col("weight")
    return values.agg(weight.alias("weight")).withColumn(
        "below", F.col("below") + below_in_bucket
    )


def weighted_quantiles(df: DataFrame, key: str, percents: Sequence[int]) -> DataFrame:
    """Return the ``value`` at each ``pct``, treating ``weight`` as each row's frequency."""

    def filter_by_target_rank(groups: DataFrame) -> DataFrame:
        rank = F.greatest(ceil_div(F.col("size") * F.col("pct"), 100), F.lit(1))
        contains_rank = (rank - F.col("below")).between(1, F.col("weight"))
        return groups.withColumn("pct", F.explode(F.lit(list(percents)))).filter(
            contains_rank
        )

    quantiles = filter_by_target_rank(
        rank_values_in_buckets(df, key, filter_by_target_rank)
    )
    return quantiles.select(key, "pct", "size", "value")
