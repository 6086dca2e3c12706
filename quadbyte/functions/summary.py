"""Summary aggregates (exact sum, min and max). Partial summaries can be merged in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadbyte.functions.integers import (
    EXACT_DECIMAL_TYPE,
    to_exact_decimal,
    sum_exactly,
)

# The summary of an empty input, which is the identity element for merging.
EMPTY_TOTAL = 0
EMPTY_MIN = 4294967296
EMPTY_MAX = 0

SUMMARY_COLUMNS = ("total", "min_value", "max_value")
SUMMARY_SCHEMA = f"total {EXACT_DECIMAL_TYPE}, min_value bigint, max_value bigint"


def summary_aggs(value: Column) -> list[Column]:
    """Build the summary aggregates for unsigned 32-bit values, ignoring nulls."""
    return _fill_summary_defaults(
        sum_exactly(value, bits=32), F.min(value), F.max(value)
    )


def merge_summary_aggs(*count_cols: str) -> list[Column]:
    """Build aggregates that merge partial summaries and sum each of ``count_cols``."""
    return [
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        *_fill_summary_defaults(
            F.sum(to_exact_decimal(F.col("total"))),
            F.min("min_value"),
            F.max("max_value"),
        ),
    ]


def coalesce_summary() -> list[Column]:
    """Select the summary columns, filling nulls from an outer join with empty-summary defaults."""
    return _fill_summary_defaults(*map(F.col, SUMMARY_COLUMNS))


def null_unless(condition: Column, *col_names: str) -> list[Column]:
    """Select ``col_names``, setting them to null where ``condition`` is not true."""
    return [F.when(condition, F.col(name)).alias(name) for name in col_names]


def _fill_summary_defaults(
    total: Column, min_value: Column, max_value: Column
) -> list[Column]:
    return [
        F.coalesce(total, to_exact_decimal(EMPTY_TOTAL)).alias("total"),
        F.coalesce(min_value, F.lit(EMPTY_MIN)).alias("min_value"),
        F.coalesce(max_value, F.lit(EMPTY_MAX).cast("long")).alias("max_value"),
    ]
