"""Jobs that compute statistics over the records in packed files."""

from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators import estimates, sequences, sorting, uniformity
from quadbyte.operators.catalog import dataset_spans
from quadbyte.plans.common import (
    RECORDS_SQL,
    SUMMARY_SQL,
    load_all_spans,
    cast_totals_to_string,
)
from quadbyte.sources.tables import load_table
from quadbyte.sources.versions import write_table
from quadbyte.workspace import output_folder


def locate_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first offset and occurrence count of each file's minimum and maximum."""
    return sequences.locate_extremes(load_all_spans(spark, tables))


FILE_EXTREMES_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_id,
       min_value, count(*) FILTER (value = min_value) AS min_count,
       4 * min(idx) FILTER (value = min_value) AS min_offset,
       max_value, count(*) FILTER (value = max_value) AS max_count,
       4 * min(idx) FILTER (value = max_value) AS max_offset
FROM records JOIN (SELECT file_id, {SUMMARY_SQL} FROM records GROUP BY file_id) USING (file_id)
GROUP BY file_id, min_value, max_value
"""


def value_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of all records over 256 equal-width buckets of the uint32 range."""
    return cast_totals_to_string(
        uniformity.value_histogram(load_all_spans(spark, tables))
    )


VALUE_HISTOGRAM_SQL = f"""
WITH {RECORDS_SQL}
SELECT bucket::INTEGER AS bucket_no, count(value) AS record_count, {SUMMARY_SQL}
FROM range(256) AS buckets(bucket) LEFT JOIN records ON value >> 24 = bucket
GROUP BY bucket
"""


def uniformity_chi_square(spark: SparkSession, tables: str) -> DataFrame:
    """Run a chi-square test on each file for uniformity over the uint32 range."""
    return uniformity.chi_square(load_all_spans(spark, tables))


CHI_SQUARE_SQL = f"""
WITH {RECORDS_SQL},
buckets AS (SELECT file_id, count(*) AS size FROM records GROUP BY file_id, value >> 28)
SELECT file_id, n::BIGINT AS record_count,
       CASE WHEN n >= 80 THEN (16 * squares - n * n) / n END AS chi_square,
       chi_square > 37.697::DOUBLE AS suspect
FROM (
    SELECT file_id, coalesce(sum(size), 0) AS n, sum(size * size) AS squares
    FROM files LEFT JOIN buckets USING (file_id)
    GROUP BY file_id
)
"""


def bit_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each of the 32 bits is set in each file, to detect stuck or biased bits."""
    return uniformity.bit_balance(load_all_spans(spark, tables))


BIT_BALANCE_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_id, bit::INTEGER AS bit_no, sum((value >> bit) & 1)::BIGINT AS ones,
       count(*) - ones AS zeros, (ones - zeros) / sqrt(count(*)) AS bias_z
FROM (SELECT *, unnest(range(32)) AS bit FROM records)
GROUP BY file_id, bit
"""


def serial_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lag-1 serial correlation of each file's records."""
    return sequences.serial_correlation(load_all_spans(spark, tables))


SERIAL_CORRELATION_SQL = f"""
WITH {RECORDS_SQL},
pairs AS (
    SELECT file_id, value::HUGEINT AS x,
           lead(value::HUGEINT) OVER (PARTITION BY file_id ORDER BY idx) AS y
    FROM records
    QUALIFY y IS NOT NULL
)
SELECT file_id, count(x) AS pair_count, count(*) FILTER (y > x) AS rises,
       (count(x) * sum(x * y) - sum(x) * sum(y)) / nullif(
           sqrt(count(x) * sum(x * x) - sum(x) * sum(x))
               * sqrt(count(x) * sum(y * y) - sum(y) * sum(y)),
           0
       ) AS correlation
FROM files LEFT JOIN pairs USING (file_id)
GROUP BY file_id
"""


def unused_value_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 100 widest ranges of uint32 values that do not occur in any record."""
    return sorting.unused_ranges(load_all_spans(spark, tables))


UNUSED_RANGES_SQL = f"""
WITH {RECORDS_SQL},
used AS (SELECT value FROM records UNION SELECT -1 UNION SELECT 4294967296),
gaps AS (
    SELECT value + 1 AS low_value, lead(value) OVER (ORDER BY value) - 1 AS high_value,
           high_value - low_value + 1 AS width
    FROM used
)
SELECT (row_number() OVER (ORDER BY width DESC, low_value))::INTEGER AS place, *
FROM gaps
WHERE width > 0
QUALIFY place <= 100
"""


def estimate_total_from_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each file's sum from a reproducible random sample of up to 1024 of its records."""
    blocks_df = load_table(spark, tables, "file_blocks")
    return estimates.estimate_totals(estimates.sampled_spans(blocks_df))


def approx_distinct_values(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a compact sketch per dataset, and estimate per-dataset and overall distinct counts."""
    spans_df = dataset_spans(
        load_table(spark, tables, "data_files"),
        load_table(spark, tables, "file_blocks"),
    )
    output_dir = output_folder(spark, output, "sketches")
    return estimates.distinct_estimates(
        write_table(estimates.distinct_sketches(spans_df), output_dir)
    )


def approx_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of all records, with a relative rank error of at most 0.05%."""
    return estimates.approx_quantiles(load_all_spans(spark, tables), range(1, 100))
