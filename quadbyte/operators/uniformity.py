"""Statistical tests of whether values are uniformly distributed over the unsigned 32-bit range."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadbyte.functions.codec import DOMAIN_SIZE, RECORD_BITS, RECORD_BYTES
from quadbyte.functions.integers import sum_arrays
from quadbyte.functions.summary import merge_summary_aggs
from quadbyte.operators.ranks import with_unit_weights, rank_values_in_buckets
from quadbyte.operators.records import filter_valid_values
from quadbyte.sources import arrow
from quadbyte.sources.spans import Columns, SpanBatch, map_spans

# Chi-square test: bucket count, minimum sample size, and critical value at 0.1% significance.
CHI_SQUARE_BUCKETS = 16
CHI_SQUARE_MIN_RECORDS = 80
CHI_SQUARE_CRITICAL_VALUE = 37.697


def value_histogram(spans: DataFrame, bucket_bits: int = 8) -> DataFrame:
    """Summarize all records by their top ``bucket_bits`` bits, including empty buckets."""
    num_buckets = 2**bucket_bits
    lower_bounds = np.arange(num_buckets, dtype=np.uint32) << (
        RECORD_BITS - bucket_bits
    )

    def summarize_buckets(batch: SpanBatch) -> Columns:
        sorted_values = np.sort(batch.values)
        counts = np.diff(
            np.searchsorted(sorted_values, lower_bounds), append=len(sorted_values)
        )
        bucket_stats = SpanBatch({}, lower_bounds, counts, sorted_values).summary(
            sorted_values
        )
        return {
            "bucket_no": np.arange(num_buckets),
            "record_count": counts,
            **bucket_stats,
        }

    schema = "bucket_no int, record_count bigint, total bigint, min_value bigint, max_value bigint"
    all_buckets = spans.sparkSession.range(num_buckets, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket_no")
    )
    partials = map_spans(spans, [], summarize_buckets, schema).unionByName(
        all_buckets, allowMissingColumns=True
    )
    return partials.groupBy("bucket_no").agg(*merge_summary_aggs("record_count"))


def chi_square(spans: DataFrame) -> DataFrame:
    """Run a chi-square uniformity test on each file, using 16 equal-width buckets.

    The test results are null for files with too few records.
    """

    def count_by_bucket(batch: SpanBatch) -> Columns:
        buckets = batch.values // (DOMAIN_SIZE // CHI_SQUARE_BUCKETS)
        counts = arrow.matrix_column(batch.histogram(buckets, CHI_SQUARE_BUCKETS))
        return {**batch.keys, "record_count": batch.counts, "counts": counts}

    histograms = (
        map_spans(
            spans,
            ["file_id"],
            count_by_bucket,
            "record_count bigint, counts array<bigint>",
        )
        .groupBy("file_id")
        .agg(
            F.sum("record_count").alias("record_count"),
            sum_arrays("counts", CHI_SQUARE_BUCKETS),
        )
    )
    record_count = F.col("record_count")
    sum_of_squares = F.aggregate(
        "counts",
        F.lit(0.0),
        lambda acc, count: acc + (count * CHI_SQUARE_BUCKETS - record_count) ** 2,
    )
    statistic = F.when(
        record_count >= CHI_SQUARE_MIN_RECORDS,
        F.try_divide(sum_of_squares, record_count * CHI_SQUARE_BUCKETS),
    )
    results = histograms.select("file_id", record_count, statistic.alias("chi_square"))
    return results.withColumn(
        "suspect", F.col("chi_square") > CHI_SQUARE_CRITICAL_VALUE
    )


def count_set_bits(batch: SpanBatch) -> np.ndarray:
    """Count how often each bit is set, as a matrix with a row per span and a column per bit."""
    bit_lookup = (np.arange(256)[:, np.newaxis] >> np.arange(8)) & 1
    byte_columns = batch.values.astype("<u4").view(np.uint8).reshape(-1, RECORD_BYTES).T
    return np.hstack(
        [batch.histogram(column, 256) @ bit_lookup for column in byte_columns]
    )


def bit_balance(spans: DataFrame) -> DataFrame:
    """Count ones and zeros for each bit of each file; ``bias_z`` is near 0 for an unbiased bit."""

    def count_ones(batch: SpanBatch) -> Columns:
        ones = arrow.matrix_column(count_set_bits(batch))
        return {**batch.keys, "records": batch.counts, "ones": ones}

    record_count = F.col("records")
    ones = F.col("ones")
    return (
        map_spans(spans, ["file_id"], count_ones, "records bigint, ones array<bigint>")
        .filter(record_count > 0)
        .groupBy("file_id")
        .agg(F.sum(record_count).alias("records"), sum_arrays("ones", RECORD_BITS))
        .select("file_id", record_count, F.posexplode(ones).alias("bit_no", "ones"))
        .select(
            "file_id",
            "bit_no",
            ones,
            (record_count - ones).alias("zeros"),
            ((ones * 2 - record_count) / F.sqrt(record_count)).alias("bias_z"),
        )
    )


def uniformity_distance(df: DataFrame) -> DataFrame:
    """Return each dataset's exact Kolmogorov-Smirnov ``distance`` from the uniform distribution.

    The empirical and uniform CDFs differ most at or just before an observed value. A bucket's
    minimum and maximum give lower and upper bounds on its distance, so values are ranked
    individually only in buckets that could contain the largest distance.
    """
    ecdf_before = F.col("below") / F.col("size")
    ecdf_after = (F.col("below") + F.col("weight")) / F.col("size")

    def cdf_distance(low_col: str, high_col: str) -> Column:
        d_minus = F.col(low_col) / DOMAIN_SIZE - ecdf_before
        return F.greatest(d_minus, ecdf_after - (F.col(high_col) + 1) / DOMAIN_SIZE)

    def prune_buckets(buckets: DataFrame) -> DataFrame:
        lower_bound = F.max(cdf_distance("least", "greatest")).over(
            Window.partitionBy("dataset_id")
        )
        with_lower_bound = buckets.withColumn("reached", lower_bound)
        return with_lower_bound.filter(
            cdf_distance("greatest", "least") >= F.col("reached")
        )

    ranked = rank_values_in_buckets(with_unit_weights(df), "dataset_id", prune_buckets)
    return ranked.groupBy("dataset_id", F.col("size").alias("value_count")).agg(
        F.max(cdf_distance("value", "value")).alias("distance")
    )


def value_collisions(df: DataFrame) -> DataFrame:
    """Count each dataset's distinct and repeated values.

    ``expected_distinct`` is the expected distinct count of a uniform sample of the same size.
    """
    count = F.col("count")
    expected_coverage = -F.expm1(F.sum(count) * math.log1p(-1 / DOMAIN_SIZE))
    value_counts = filter_valid_values(df).groupBy("dataset_id", "value").count()
    return value_counts.groupBy("dataset_id").agg(
        F.sum(count).alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.count_if(count > 1).alias("repeated_values"),
        F.max(count).alias("most_repeats"),
        (expected_coverage * DOMAIN_SIZE).alias("expected_distinct"),
    )
