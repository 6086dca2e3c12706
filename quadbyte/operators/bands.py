"""Batch range queries that summarize a dataset's values between two bounds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadbyte.functions.codec import DOMAIN_SIZE, U32_MAX
from quadbyte.functions.integers import to_exact_decimal, sum_exactly
from quadbyte.functions.summary import SUMMARY_COLUMNS, null_unless, coalesce_summary
from quadbyte.operators.ranks import VALUE_BITS
from quadbyte.operators.records import filter_valid_values
from quadbyte.parallel.joins import LookupTable, salted_join
from quadbyte.parallel.prefix import (
    MAX,
    NEXT,
    SUM,
    bucket_by_position,
    with_prefix_aggregates,
)
from quadbyte.workspace import materialize

# A cell covers 2**_CELL_BITS consecutive values.
_CELL_BITS = 16


def summarize_bands(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Summarize a dataset's values from ``low_value`` to ``high_value`` for each lookup.

    Avoids a range join between lookups and values. Values between adjacent endpoints are
    pre-aggregated, and each band is the difference of the prefix aggregates at its two endpoints.
    """
    low = _clamp(F.coalesce("low_value", F.lit(0)), 0, DOMAIN_SIZE)
    high_exclusive = _clamp(F.coalesce("high_value", F.lit(U32_MAX)), -1, U32_MAX) + 1
    endpoints = lookups.select(
        "lookup_id",
        "dataset_id",
        F.posexplode(F.array(low, high_exclusive)).alias("end_no", "value"),
    )
    endpoint_stats = salted_join(
        endpoints, _cumulative_stats_at(df, endpoints), ["dataset_id", "value"]
    )

    def get_stat(end_no: int, name: str) -> Column:
        return F.max(F.when(F.col("end_no") == end_no, F.col(name)))

    bands = endpoint_stats.groupBy("lookup_id").agg(
        F.greatest(
            get_stat(1, "count_below") - get_stat(0, "count_below"), F.lit(0)
        ).alias("value_count"),
        (get_stat(1, "total_below") - get_stat(0, "total_below")).alias("total"),
        get_stat(0, "least_from").alias("min_value"),
        get_stat(1, "greatest_below").alias("max_value"),
    )
    base_cols = ["lookup_id", "value_count"]
    summaries = bands.select(
        *base_cols, *null_unless(F.col("value_count") > 0, *SUMMARY_COLUMNS)
    )
    return summaries.select(*base_cols, *coalesce_summary())


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _cumulative_stats_at(df: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return each dataset's cumulative statistics at each distinct ``value`` in ``endpoints``."""
    intervals = materialize(_merge_between_endpoints(_summarize_points(df, endpoints)))
    bucketed = bucket_by_position(
        intervals, ["dataset_id"], "point", VALUE_BITS, (0, DOMAIN_SIZE)
    )
    cumulative = with_prefix_aggregates(
        bucketed,
        count_below=(SUM, "count"),
        total_below=(SUM, "total"),
        greatest_below=(MAX, "greatest"),
        least_above=(NEXT, "least"),
    )
    return cumulative.filter("is_end").select(
        "dataset_id",
        F.col("point").alias("value"),
        "count_below",
        "total_below",
        "greatest_below",
        F.least("least", "least_above").alias("least_from"),
    )


def _summarize_points(df: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Aggregate values as offsets from their bin start (``point``), and flag the endpoints.

    Where lookups are dense, most bins cover a single value. Their offsets are all 0, which adds
    almost nothing to the shuffle size.
    """
    offset = F.col("value") - F.col("point")
    return (
        _bin_between_endpoints(
            filter_valid_values(df).select("dataset_id", "value"), endpoints
        )
        .unionByName(
            endpoints.selectExpr("dataset_id", "value AS point"),
            allowMissingColumns=True,
        )
        .groupBy("dataset_id", "point")
        .agg(
            F.bool_or(offset.isNull()).alias("is_end"),
            F.count(offset).alias("count"),
            sum_exactly(offset, bits=32).alias("total_offset"),
            F.min(offset).alias("least_offset"),
            F.max(offset).alias("greatest_offset"),
        )
    )


def _merge_between_endpoints(points: DataFrame) -> DataFrame:
    """Merge each point into the nearest endpoint at or below it, or else into its bucket start."""
    point = F.col("point")
    bucket = F.shiftright(point, VALUE_BITS)
    bucket_window = Window.partitionBy("dataset_id", bucket).orderBy(point)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_endpoint = F.max(F.when(F.col("is_end"), point)).over(running_window)
    return (
        points.withColumn(
            "start", F.coalesce(last_endpoint, F.shiftleft(bucket, VALUE_BITS))
        )
        .groupBy("dataset_id", "start")
        .agg(
            F.bool_or("is_end").alias("is_end"),
            F.sum("count").alias("count"),
            F.sum(
                to_exact_decimal(point) * F.col("count") + F.col("total_offset")
            ).alias("total"),
            F.min(point + F.col("least_offset")).alias("least"),
            F.max(point + F.col("greatest_offset")).alias("greatest"),
        )
        .withColumnRenamed("start", "point")
    )


def _bin_between_endpoints(values: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add ``point``, a bin start shared by all values in a run of cells with no endpoint.

    Cells containing an endpoint are tracked in a fixed-size bitmap per dataset, regardless of the
    number of lookups. A run starts after a marked cell or at a word boundary of the bitmap.
    """
    cell = F.shiftright("value", _CELL_BITS)
    word = F.shiftright(cell, 6).alias("word")

    def shift_to_cell(bits: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(bits).cast("long"), (cell % 64).cast("int")
        )

    bitmap = endpoints.groupBy("dataset_id", word).agg(
        F.bit_or(shift_to_cell(1)).alias("marks")
    )
    joined = LookupTable(bitmap, ["dataset_id", "word"]).join_to(
        values.select("*", word), "left"
    )
    has_endpoint = F.col("marks").bitwiseAND(shift_to_cell(1)) != 0
    lower_bits = F.col("marks").bitwiseAND(F.bitwise_not(shift_to_cell(-1)))
    cells_before_run = F.when(lower_bits != 0, F.length(F.bin(lower_bits))).otherwise(0)
    run_start = F.shiftleft(F.col("word") * 64 + cells_before_run, _CELL_BITS)
    point = F.when(has_endpoint, F.col("value")).otherwise(run_start)
    return joined.select("dataset_id", "value", point.alias("point"))
