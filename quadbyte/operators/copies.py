"""Compare copied files with their sources, record by record."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.integers import quotient
from quadbyte.functions.summary import SUMMARY_COLUMNS, null_unless
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.parallel.joins import salted_join
from quadbyte.parallel.slices import distribute_slices
from quadbyte.sources import arrow
from quadbyte.sources.spans import regroup_by_page
from quadbyte.workspace import materialize

PAGE_RECORDS = 16384


def get_copy_and_source_ids(catalog: DataFrame) -> DataFrame:
    """Return the ``file_id`` of every copy and source, the only files a comparison must read."""
    copies = catalog.filter(F.col("copy_of").isNotNull())
    return copies.select(
        F.explode(F.array("file_id", "copy_of")).alias("file_id")
    ).distinct()


def verify_copies(
    catalog: DataFrame, spans: DataFrame, page_records: int = PAGE_RECORDS
) -> DataFrame:
    """Compare each copy with the source file referenced by its ``copy_of``.

    ``status`` is ``same``, ``different`` or, if either file is absent, ``missing``. A position at
    which only one file has a record counts as a difference. ``same_summary`` indicates whether the
    two files have the same sum, minimum and maximum.
    """
    pages = materialize(regroup_by_page(spans, ["file_id"], page_records))
    file_summaries = summarize_spans(pages, ["file_id"]).select(
        "file_id", "record_count", F.struct(*SUMMARY_COLUMNS).alias("summary")
    )
    copies = catalog.filter(F.col("copy_of").isNotNull()).select("file_id", "copy_of")
    sources = file_summaries.toDF("copy_of", "source_count", "source_summary")
    pairs = materialize(
        salted_join(copies, sources, ["copy_of"], "left").join(
            file_summaries, "file_id", "left"
        )
    )

    count_diff = F.abs(F.col("record_count") - F.col("source_count"))
    both_exist = count_diff.isNotNull()
    overlap_count = F.least("record_count", "source_count")
    overlaps = pairs.filter(both_exist).select(
        "file_id", "copy_of", overlap_count.alias("after")
    )
    comparison = pairs.join(
        _diff_pages(overlaps, pages, page_records), "file_id", "left"
    )
    comparison = comparison.withColumns(
        {
            "differing_records": F.zeroifnull("differing_records") + count_diff,
            "first_difference": F.coalesce(
                "first_difference", F.when(count_diff > 0, overlap_count)
            ),
            "same_summary": F.col("summary") == F.col("source_summary"),
        }
    )
    status = (
        F.when(~both_exist, "missing")
        .when(F.col("differing_records") == 0, "same")
        .otherwise("different")
    )
    diff_cols = null_unless(
        both_exist, "differing_records", "first_difference", "same_summary"
    )
    return comparison.select("file_id", status.alias("status"), *diff_cols)


def _diff_pages(overlaps: DataFrame, pages: DataFrame, page_records: int) -> DataFrame:
    """Compare positions below ``after`` page by page, decoding only the pages that differ."""
    required_pages = distribute_slices(
        overlaps.withColumn("first_idx", F.lit(0).cast("long")),
        "first_idx",
        "after",
        page_records,
    ).select(
        "file_id",
        "copy_of",
        quotient(F.col("first_idx"), page_records).alias("page_no"),
    )
    source_pages = pages.select("file_id", "page_no", "data").toDF(
        "copy_of", "page_no", "was"
    )
    page_pairs = salted_join(required_pages, source_pages, ["copy_of", "page_no"]).join(
        pages.hint("merge"), ["file_id", "page_no"]
    )

    length = F.least(F.length("data"), F.length("was"))
    copy = F.substring("data", 1, length)
    source = F.substring("was", 1, length)
    mismatch = F.arrow_udf(_find_mismatches, "count bigint, first bigint")(copy, source)
    return (
        page_pairs.filter(copy != source)
        .withColumn("mismatch", mismatch)
        .groupBy("file_id")
        .agg(
            F.sum("mismatch.count").alias("differing_records"),
            F.min(F.col("first_idx") + F.col("mismatch.first")).alias(
                "first_difference"
            ),
        )
    )


def _find_mismatches(copy: pa.Array, source: pa.Array) -> pa.Array:
    """Return the number of mismatched records and the offset of the first for each page pair.

    The pages in a pair must have the same length and differ in at least one record.
    """
    record_counts = arrow.byte_lengths(copy) // RECORD_BYTES
    page_starts = np.cumsum(record_counts) - record_counts
    left, right = (
        np.frombuffer(arrow.get_data_buffer(side), np.uint32) for side in (copy, source)
    )
    mismatches = np.flatnonzero(left != right)
    first_indices = np.searchsorted(mismatches, page_starts)
    counts = np.diff(first_indices, append=len(mismatches))
    return pa.StructArray.from_arrays(
        [counts, mismatches[first_indices] - page_starts], ["count", "first"]
    )
