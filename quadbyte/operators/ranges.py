"""Run batches of byte-range queries against packed files.

A request covers the whole records that begin at or after ``start_byte`` and before ``end_byte``.
It is valid if both bounds are non-null and it starts on a record boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.integers import ceil_div, quotient
from quadbyte.functions.sizes import records_for_bytes
from quadbyte.functions.summary import SUMMARY_COLUMNS, merge_summary_aggs, null_unless
from quadbyte.operators.aggregates import (
    PYRAMID_BITS,
    SPAN_SUMMARY_SCHEMA,
    merge_levels,
    span_summary,
)
from quadbyte.parallel.joins import salted_join
from quadbyte.sources.blocks import locate_block_records, fetch_spans
from quadbyte.sources.reader import ROW_RANGE_BYTES, range_spans
from quadbyte.sources.spans import map_spans, span_values
from quadbyte.workspace import materialize

PAGE_RECORDS = 1024

_FAN_OUT = 2**PYRAMID_BITS
_BOUNDARY_KEYS = ["file_id", "low", "high"]


def _is_valid_request() -> Column:
    start = F.col("start_byte")
    has_bounds = start.isNotNull() & F.col("end_byte").isNotNull()
    return has_bounds & (start >= 0) & (start % RECORD_BYTES == 0)


def _record_bounds() -> dict[str, Column]:
    """Return the positions ``[first, after)`` that a request covers in a file of ``size_bytes``."""
    requested_end = ceil_div(F.col("end_byte"), RECORD_BYTES)
    return {
        "first": records_for_bytes(F.col("start_byte")),
        "after": F.least(requested_end, records_for_bytes(F.col("size_bytes"))),
    }


def scan_ranges(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Read only the requested bytes of located files, as ``request_id``, ``idx`` and ``value``."""
    located = files.select("file_id", "file", "size_bytes").filter(
        F.col("file").isNotNull()
    )
    ranges = (
        salted_join(requests.filter(_is_valid_request()), located, ["file_id"])
        .withColumns(_record_bounds())
        .filter(F.col("first") < F.col("after"))
        .select(
            "request_id",
            "file",
            "start_byte",
            (F.col("after") * RECORD_BYTES).alias("end_byte"),
        )
    )
    return span_values(range_spans(ranges, ROW_RANGE_BYTES), ["request_id"])


def summarize_ranges(
    blocks: DataFrame, requests: DataFrame, page_records: int = PAGE_RECORDS
) -> DataFrame:
    """Summarize each requested range, at a cost that does not grow with the range's length.

    Files are pre-aggregated once by page and rolled up into a pyramid. Each request then merges a
    few pyramid nodes and at most two partial pages at its boundaries. Partial pages are joined to
    blocks on location metadata alone, so one payload shuffle serves both full and partial pages.
    ``status`` is ``invalid``, ``missing`` or ``ok``; the statistics are null unless it is ``ok``.
    """
    block_locations = materialize(locate_block_records(blocks))
    file_sizes = block_locations.select("file_id", "size_bytes").distinct()
    status = (
        F.when(~_is_valid_request(), "invalid")
        .when(F.col("size_bytes").isNull(), "missing")
        .otherwise("ok")
    )
    validated = materialize(
        salted_join(requests, file_sizes, ["file_id"], "left")
        .withColumns({"status": status, **_record_bounds()})
        .select("request_id", "file_id", "status", "first", "after")
    )
    is_ok = F.col("status") == "ok"
    nonempty_requests = validated.filter(is_ok & (F.col("first") < F.col("after")))
    unaligned = _unaligned_intervals(F.col("first"), F.col("after"), page_records)
    boundaries = nonempty_requests.select("request_id", "file_id", F.inline(unaligned))

    summaries = materialize(
        _summarize_pages_and_boundaries(
            blocks, block_locations, boundaries, page_records
        )
    )
    is_page = F.col("low").isNull()
    partials = _lookup_pyramid_nodes(
        summaries.filter(is_page), nonempty_requests, page_records
    )
    partials = partials.union(
        salted_join(boundaries, summaries.filter(~is_page), _BOUNDARY_KEYS).select(
            *partials.columns
        )
    )
    merged = (
        validated.select("request_id", "status")
        .unionByName(
            partials.withColumn("status", F.lit("ok")), allowMissingColumns=True
        )
        .groupBy("request_id", "status")
        .agg(*merge_summary_aggs("record_count"))
    )
    stat_cols = null_unless(is_ok, "record_count", *SUMMARY_COLUMNS)
    return merged.select("request_id", "status", *stat_cols)


def _unaligned_intervals(start: Column, end: Column, alignment: int) -> Column:
    """Return the unaligned head and tail intervals of ``[start, end)``, omitting empty ones."""
    left_end = F.least(end, ceil_div(start, alignment) * alignment)
    right_start = F.greatest(left_end, quotient(end, alignment) * alignment)
    intervals = F.array(
        F.struct(start.alias("low"), left_end.alias("high")),
        F.struct(right_start.alias("low"), end.alias("high")),
    )
    return F.filter(intervals, lambda interval: interval.low < interval.high)


def _summarize_pages_and_boundaries(
    blocks: DataFrame, places: DataFrame, boundaries: DataFrame, page_records: int
) -> DataFrame:
    """Summarize distinct boundary intervals, and pages (null bounds) of files with a full page."""
    block_start = F.col("first_idx")
    block_end = F.col("first_idx") + F.col("record_count")
    places = places.filter(block_start < block_end)
    pages = F.sequence(
        quotient(block_start, page_records), quotient(block_end - 1, page_records)
    )
    boundaries = (
        boundaries.select(*_BOUNDARY_KEYS)
        .distinct()
        .withColumn("page_no", quotient(F.col("low"), page_records))
    )
    overlaps = places.withColumn("page_no", F.explode(pages)).join(
        boundaries, ["file_id", "page_no"]
    )
    overlaps = overlaps.filter(
        (F.col("low") < block_end) & (block_start < F.col("high"))
    ).drop("page_no")
    page_blocks = places.filter(F.col("size_bytes") >= page_records * RECORD_BYTES)
    spans = fetch_spans(
        blocks, overlaps.unionByName(page_blocks, allowMissingColumns=True)
    )

    start = F.greatest("low", block_start)
    offset = ((start - block_start) * RECORD_BYTES).cast("int")
    length = ((F.least("high", block_end) - start) * RECORD_BYTES).cast("int")
    clipped = {"first_idx": start, "data": F.substring("data", offset + 1, length)}
    keys = [*_BOUNDARY_KEYS, "size_bytes"]
    partials = map_spans(
        spans.withColumns(clipped),
        keys,
        lambda batch: span_summary(batch.cut(page_records)),
        SPAN_SUMMARY_SCHEMA,
    )
    page_no = quotient(block_start, page_records).alias("page_no")
    return partials.groupBy(*keys, page_no).agg(*merge_summary_aggs("record_count"))


def _highest_level(page_count: Column) -> Column:
    """Return the highest pyramid level whose nodes cover at most ``page_count`` pages."""
    return quotient(F.length(F.bin(page_count)) - 1, PYRAMID_BITS).cast("int")


def _lookup_pyramid_nodes(
    summaries: DataFrame, requests: DataFrame, page_records: int
) -> DataFrame:
    """Look up the minimal set of pyramid nodes covering the full pages of each request."""
    leaves = summaries.withColumnsRenamed(
        {"page_no": "node_id", "record_count": "value_count"}
    )
    file_pages = quotient(F.col("size_bytes"), page_records * RECORD_BYTES)
    nodes = merge_levels(leaves, ["file_id"], _highest_level(file_pages))

    start, end = F.col("first"), F.col("after")
    page_count = quotient(end, page_records) - ceil_div(start, page_records)
    levels = requests.filter(page_count > 0).withColumn(
        "level_no", F.explode(F.sequence(F.lit(0), _highest_level(page_count)))
    )
    node_records = F.call_function(
        "shiftleft", F.lit(page_records).cast("long"), F.col("level_no") * PYRAMID_BITS
    )
    node_ranges = _unaligned_intervals(
        ceil_div(start, node_records), quotient(end, node_records), _FAN_OUT
    )
    node_keys = levels.select(
        "request_id", "file_id", "level_no", F.inline(node_ranges)
    ).select(
        "request_id",
        "file_id",
        "level_no",
        F.explode(F.sequence("low", F.col("high") - 1)).alias("node_id"),
    )
    joined = salted_join(node_keys, nodes, ["file_id", "level_no", "node_id"])
    return joined.select(
        "request_id", F.col("value_count").alias("record_count"), *SUMMARY_COLUMNS
    )
