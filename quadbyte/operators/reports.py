"""Merge and validate worker reports on the byte ranges (chunks) of archives.

A report is complete if all three summary statistics are non-null. A chunk's effective report is
its latest complete one, with ties broken by the highest ``report_id``.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, U32_MAX
from quadbyte.functions.integers import (
    EXACT_DECIMAL_TYPE,
    to_exact_decimal,
    join_digits,
    split_digits,
)
from quadbyte.functions.sizes import records_for_bytes
from quadbyte.functions.summary import (
    EMPTY_MAX,
    EMPTY_MIN,
    EMPTY_TOTAL,
    SUMMARY_COLUMNS,
)
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.prefix import SUM, bucket_by_range, with_prefix_aggregates

SUBTOTAL_SCHEMA = (
    f"chunk_count bigint, pending_chunks bigint, total_high {EXACT_DECIMAL_TYPE}, total_low {EXACT_DECIMAL_TYPE}, "
    "min_value bigint, max_value bigint"
)


def _is_complete() -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in SUMMARY_COLUMNS))


def select_effective_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate to one row per chunk: its latest complete report, or nulls if there is none.

    The output has the same columns as the input, so it can be merged with new reports later.
    """
    report = F.struct(
        "reported_at", "report_id", "start_byte", "end_byte", *SUMMARY_COLUMNS
    )
    latest = F.max(F.when(_is_complete(), report)).alias("report")
    chunks = reports.groupBy("archive_id", "chunk_id").agg(latest)
    return chunks.select("archive_id", "chunk_id", "report.*")


def chunk_subtotal_aggregates() -> list[Column]:
    """Return aggregates that reduce :func:`select_effective_reports` rows to ``SUBTOTAL_SCHEMA``.

    Totals are used as reported and can have up to 38 digits, so their high and low halves are
    summed separately to avoid overflow.
    """
    high, low = split_digits(F.col("total"))
    return [
        F.count("report_id").alias("chunk_count"),
        F.count_if(F.col("report_id").isNull()).alias("pending_chunks"),
        F.sum(high).alias("total_high"),
        F.sum(low).alias("total_low"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge subtotals into one summary per archive, with ``total`` as a decimal string."""
    total = join_digits(F.sum("total_high"), F.sum("total_low"))
    return subtotals.groupBy("archive_id").agg(
        F.sum("chunk_count").alias("chunk_count"),
        F.sum("pending_chunks").alias("pending_chunks"),
        F.coalesce(total, F.lit(str(EMPTY_TOTAL))).alias("total"),
        F.coalesce(F.min("min_value"), F.lit(EMPTY_MIN)).alias("min_value"),
        F.coalesce(F.max("max_value"), F.lit(EMPTY_MAX)).alias("max_value"),
    )


def merge_reports(reports: DataFrame) -> DataFrame:
    """Merge each archive's effective reports.

    ``pending_chunks`` counts the chunks that have only incomplete reports.
    """
    chunks = select_effective_reports(reports)
    return merge_subtotals(
        chunks.groupBy("archive_id").agg(*chunk_subtotal_aggregates())
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Return a validation ``verdict`` for each report.

    ``disputed`` is true if the chunk's complete reports have conflicting summary statistics.
    """
    start = F.col("start_byte")
    end = F.col("end_byte")
    verdict = (
        F.when((start < 0) | (start % RECORD_BYTES != 0) | (start > end), "bad_range")
        .when(~_is_complete(), "failed")
        .when(_is_feasible_summary(records_for_bytes(F.try_subtract(end, start))), "ok")
        .otherwise("impossible")
    )
    chunk_keys = ["archive_id", "chunk_id"]
    has_conflict = reduce(or_, (F.min(name) != F.max(name) for name in SUMMARY_COLUMNS))
    conflicts = (
        reports.filter(_is_complete())
        .groupBy(*chunk_keys)
        .agg(has_conflict.alias("disputed"))
    )

    validated = reports.select(
        "report_id", *chunk_keys, verdict.alias("verdict")
    ).distinct()
    flagged = LookupTable(conflicts.filter("disputed"), chunk_keys).join_to(
        validated, "left"
    )
    return flagged.select("report_id", "verdict", "disputed").fillna(
        False, ["disputed"]
    )


def _is_feasible_summary(record_count: Column) -> Column:
    """Check whether ``record_count`` unsigned 32-bit values could produce the reported summary."""
    total, min_value, max_value = map(F.col, SUMMARY_COLUMNS)
    is_empty = (
        (total == EMPTY_TOTAL) & (min_value == EMPTY_MIN) & (max_value == EMPTY_MAX)
    )
    has_valid_bounds = (
        (min_value >= 0) & (min_value <= max_value) & (max_value <= U32_MAX)
    )
    other_count = to_exact_decimal(record_count - 1)
    has_feasible_total = total.between(
        other_count * min_value + max_value, other_count * max_value + min_value
    )
    return F.when(record_count == 0, is_empty).otherwise(
        has_valid_bounds & has_feasible_total
    )


def audit_coverage(reports: DataFrame) -> DataFrame:
    """Count the gap and overlap bytes in each archive's effective reports.

    Uses a sweep line over range endpoints: a running sum of starts (+1) and ends (-1) gives the
    number of ranges covering each byte, which avoids comparing ranges pairwise.
    """
    start = F.col("start_byte")
    end = F.col("end_byte")
    endpoint_events = F.array(
        F.struct(start.alias("byte"), F.lit(1).alias("step")),
        F.struct(end.alias("byte"), F.lit(-1).alias("step")),
    )
    placeholder_event = F.array(
        F.struct(F.lit(0).cast("long").alias("byte"), F.lit(0).alias("step"))
    )
    is_valid_range = (start >= 0) & (start < end)
    deltas = (
        select_effective_reports(reports)
        .select(
            "archive_id",
            F.inline(
                F.when(is_valid_range, endpoint_events).otherwise(placeholder_event)
            ),
        )
        .groupBy("archive_id", "byte")
        .agg(F.sum("step").alias("step"))
    )
    byte, depth_before = F.col("byte"), F.col("depth")
    depth_after = depth_before + F.col("step")

    # Drop boundaries between adjacent ranges (nearly all of them), where depth does not change.
    change_points = deltas.filter((F.col("step") != 0) | (byte == 0))
    with_depth = with_prefix_aggregates(
        bucket_by_range(change_points, ["archive_id"], ["byte"]), depth=(SUM, "step")
    )

    def count_covered_bytes(min_depth: int) -> Column:
        sign = (depth_before >= min_depth).cast("int") - (
            depth_after >= min_depth
        ).cast("int")
        return F.sum(to_exact_decimal(byte * sign)).cast("long")

    extent = F.max(byte)
    first_gap = F.when(F.min(byte) > 0, 0).otherwise(
        F.min(F.when(depth_after == 0, byte))
    )
    return with_depth.groupBy("archive_id").agg(
        extent.alias("extent_bytes"),
        (extent - count_covered_bytes(1)).alias("gap_bytes"),
        count_covered_bytes(2).alias("overlap_bytes"),
        F.when(first_gap < extent, first_gap).alias("first_gap_byte"),
    )
