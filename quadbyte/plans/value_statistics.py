"""Jobs that compute statistics for each dataset in ``int_values``."""

from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators import bands, estimates, moments, ranks, uniformity
from quadbyte.plans.common import SUMMARY_SQL, VALID_SQL, cast_totals_to_string
from quadbyte.sources.tables import load_table

PERCENTS = (0, 1, 5, 25, 50, 75, 95, 99, 100)


def value_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each dataset's mean, standard deviation and the z-score of its sum under uniformity."""
    return cast_totals_to_string(
        moments.value_moments(load_table(spark, tables, "int_values"))
    )


VALUE_MOMENTS_SQL = f"""
WITH {VALID_SQL}
SELECT dataset_id, count(*) AS value_count, sum(value)::VARCHAR AS total,
       sum(value) / count(*) AS mean_value,
       sqrt(count(*) * sum(value::HUGEINT * value) - sum(value) * sum(value)) / count(*)
           AS std_value,
       sum(2 * value - 4294967295) / 2 / sqrt(count(*) * (pow(2, 64) - 1) / 12) AS total_z
FROM valid
GROUP BY dataset_id
"""


def clipped_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each dataset after removing outliers with iterative 3-sigma clipping."""
    return cast_totals_to_string(
        moments.clipped_summary(load_table(spark, tables, "int_values"))
    )


CLIPPED_SUMMARY_SQL = f"""
WITH RECURSIVE {VALID_SQL},
survivors AS (
    SELECT dataset_id, value, 0 AS pass_no FROM valid
    UNION ALL
    SELECT dataset_id, value, pass_no + 1
    FROM (
        SELECT *, (count(*) OVER whole)::HUGEINT AS n, sum(value) OVER whole AS s,
               sum(value::HUGEINT * value) OVER whole AS q
        FROM survivors
        WINDOW whole AS (PARTITION BY dataset_id)
    )
    WHERE pass_no < 10 AND (n * value - s) * (n * value - s) <= 9 * (n * q - s * s)
),
passes AS (SELECT dataset_id, pass_no, count(*) AS kept, {SUMMARY_SQL} FROM survivors GROUP BY ALL)
SELECT dataset_id, (count(DISTINCT kept) - 1)::INTEGER AS rounds,
       max(kept) - min(kept) AS removed_count, min(kept) AS kept_count,
       arg_max(total, pass_no) AS total, arg_max(min_value, pass_no) AS min_value,
       arg_max(max_value, pass_no) AS max_value
FROM passes
GROUP BY dataset_id
"""


def uniformity_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each dataset's exact Kolmogorov-Smirnov distance from the uniform distribution."""
    return uniformity.uniformity_distance(load_table(spark, tables, "int_values"))


UNIFORMITY_DISTANCE_SQL = f"""
WITH {VALID_SQL}
SELECT dataset_id, n AS value_count,
       max(greatest(abs(at_most - (value + 1) / 4294967296), abs(below / n - value / 4294967296)))
           AS distance
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n, cume_dist() OVER upward AS at_most,
           rank() OVER upward - 1 AS below
    FROM valid
    WINDOW upward AS (PARTITION BY dataset_id ORDER BY value)
)
GROUP BY dataset_id, n
"""


def value_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Count each dataset's distinct and duplicate values, compared with uniform sampling."""
    return uniformity.value_collisions(load_table(spark, tables, "int_values"))


VALUE_COLLISIONS_SQL = f"""
WITH {VALID_SQL}
SELECT dataset_id, sum(repeats)::BIGINT AS value_count, count(*) AS distinct_count,
       count(*) FILTER (repeats > 1) AS repeated_values, max(repeats) AS most_repeats,
       8589934592 / (1 - 1 / tanh(sum(repeats) * ln(1 - pow(2, -32)) / 2)) AS expected_distinct
FROM (SELECT dataset_id, count(*) AS repeats FROM valid GROUP BY dataset_id, value)
GROUP BY dataset_id
"""


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    """List the ten smallest and ten largest values of each dataset with their positions."""
    return ranks.top_values(load_table(spark, tables, "int_values"))


TOP_VALUES_SQL = f"""
WITH {VALID_SQL}
SELECT dataset_id, side,
       (row_number() OVER (
           PARTITION BY dataset_id, side ORDER BY if(side = 'low', value, -value), idx
       ))::INTEGER AS place,
       idx, value
FROM (SELECT *, unnest(['low', 'high']) AS side FROM valid)
QUALIFY place <= 10
"""


def exact_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each dataset's exact median and other percentiles."""
    return ranks.exact_quantiles(load_table(spark, tables, "int_values"), PERCENTS)


EXACT_QUANTILES_SQL = f"""
WITH {VALID_SQL}
SELECT dataset_id, pct, ascending[greatest(1, (len(ascending) * pct + 99) // 100)] AS value
FROM (
    SELECT dataset_id, list(value ORDER BY value) AS ascending, unnest({list(PERCENTS)}) AS pct
    FROM valid
    GROUP BY dataset_id
)
"""


def value_band_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize a dataset's values between two bounds, for every row of ``value_lookups``."""
    values = load_table(spark, tables, "int_values")
    return cast_totals_to_string(
        bands.summarize_bands(values, load_table(spark, tables, "value_lookups"))
    )


BAND_SUMMARIES_SQL = f"""
WITH {VALID_SQL}
SELECT lookup_id, count(value) AS value_count, {SUMMARY_SQL}
FROM value_lookups AS band
LEFT JOIN valid ON valid.dataset_id = band.dataset_id
    AND value BETWEEN coalesce(low_value, 0) AND coalesce(high_value, 4294967295)
GROUP BY lookup_id
"""


def frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find the values that make up 1% of their dataset or more, such as fill patterns."""
    return estimates.frequent_values(load_table(spark, tables, "int_values"))
