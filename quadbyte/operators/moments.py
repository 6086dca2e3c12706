"""Mean, standard deviation and sigma clipping, computed from exact integer sums."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import DOMAIN_SIZE, U32_MAX
from quadbyte.functions.integers import covariance, to_exact_decimal, sum_exactly
from quadbyte.functions.summary import SUMMARY_COLUMNS, merge_summary_aggs, summary_aggs
from quadbyte.operators.records import filter_valid_values
from quadbyte.parallel.joins import LookupTable
from quadbyte.workspace import materialize

CLIP_SIGMAS = 3
MAX_CLIP_PASSES = 10

_UNIFORM_VARIANCE = (DOMAIN_SIZE**2 - 1) / 12


def _power_sums(values: DataFrame) -> DataFrame:
    """Aggregate each dataset to ``value_count``, its summary and the exact sum of ``squares``."""
    value = F.col("value")
    high = F.shiftright(value, 16)
    low = value.bitwiseAND(0xFFFF)
    sum_squares = sum_exactly(value * high, bits=48) * 2**16 + sum_exactly(
        value * low, bits=48
    )
    return values.groupBy("dataset_id").agg(
        F.count("*").alias("value_count"),
        *summary_aggs(value),
        sum_squares.alias("squares"),
    )


def _population_stddev() -> Column:
    total = F.col("total")
    return F.sqrt(covariance(F.col("value_count"), total, total, F.col("squares")))


def value_moments(df: DataFrame) -> DataFrame:
    """Return each dataset's mean and population standard deviation.

    ``total_z`` is the z-score of the sum, assuming uniformly distributed random values.
    """
    count = F.col("value_count")
    total = F.col("total")
    deviation = (total * 2 - to_exact_decimal(count) * U32_MAX).cast("double") / 2
    return _power_sums(filter_valid_values(df)).select(
        "dataset_id",
        count,
        total,
        (total.cast("double") / count).alias("mean_value"),
        _population_stddev().alias("std_value"),
        (deviation / F.sqrt(count * _UNIFORM_VARIANCE)).alias("total_z"),
    )


def clipped_summary(
    df: DataFrame, sigmas: int = CLIP_SIGMAS, max_passes: int = MAX_CLIP_PASSES
) -> DataFrame:
    """Summarize each dataset after removing outliers by iterative sigma clipping.

    ``rounds`` counts the passes that removed values. The input is scanned only twice: once for
    the sums, and once for the per-value counts of the datasets that have outliers. Each pass
    then filters those counts by the dataset's clip bounds. A dataset has converged once its
    minimum and maximum are within bounds, and is excluded from further passes.
    """
    values = filter_valid_values(df).select("dataset_id", "value")
    stat_cols = [
        "dataset_id",
        "value_count",
        *SUMMARY_COLUMNS,
        _clip_bounds_column(sigmas),
    ]
    merge_aggs = merge_summary_aggs("value_count", "squares")
    is_in_bounds = (F.col("min_value") >= F.col("low")) & (
        F.col("max_value") <= F.col("high")
    )

    # Clamp the bounds to the remaining values' range so that removed values stay excluded.
    low = F.greatest("kept.low", "min_value").alias("low")
    high = F.least("kept.high", "max_value").alias("high")

    latest = history = materialize(_power_sums(values).select(*stat_cols))
    value_sums = None
    for _ in range(max_passes):
        unconverged = latest.select("*", low, high).filter(~is_in_bounds)
        bounds = unconverged.select("dataset_id", "low", "high")
        bounds_lookup = LookupTable(bounds, ["dataset_id"], stored=True)
        if bounds_lookup.is_empty:
            break
        if value_sums is None:
            value_sums = materialize(
                _sums_by_value(bounds_lookup.join_to(values, "semi"))
            )
        inliers = bounds_lookup.join_to(value_sums).filter(is_in_bounds)
        latest = materialize(
            inliers.groupBy("dataset_id").agg(*merge_aggs).select(*stat_cols)
        )
        history = history.unionByName(latest)

    return history.groupBy("dataset_id").agg(
        (F.count("*") - 1).cast("int").alias("rounds"),
        (F.max("value_count") - F.min("value_count")).alias("removed_count"),
        F.min("value_count").alias("kept_count"),
        *(F.min_by(name, "value_count").alias(name) for name in SUMMARY_COLUMNS),
    )


def _sums_by_value(values: DataFrame) -> DataFrame:
    """Return the columns of :func:`_power_sums` for each distinct value of each dataset."""
    value, count = F.col("value"), F.col("count")
    counts = values.groupBy("dataset_id", "value").count()
    return counts.select(
        "dataset_id",
        count.alias("value_count"),
        (to_exact_decimal(value) * count).alias("total"),
        value.alias("min_value"),
        value.alias("max_value"),
        (to_exact_decimal(value) * count * value).alias("squares"),
    )


def compute_clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return exact inclusive integer bounds within ``sigmas`` standard deviations of the mean."""
    scaled_margin = math.isqrt(sigmas**2 * (count * sum_squares - total * total))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_bounds_column(sigmas: int) -> Column:
    """Apply :func:`compute_clip_bounds` in a UDF, as its products can exceed Spark's 38 digits."""

    @F.arrow_udf("low bigint, high bigint")
    def clip_bounds_udf(
        count: pa.Array, total: pa.Array, sum_squares: pa.Array
    ) -> pa.Array:
        sums = zip(count.to_pylist(), total.to_pylist(), sum_squares.to_pylist())
        bounds = [compute_clip_bounds(*map(int, row), sigmas) for row in sums]
        return pa.array(bounds, pa.struct([("low", pa.int64()), ("high", pa.int64())]))

    return clip_bounds_udf("value_count", "total", "squares").alias("kept")
