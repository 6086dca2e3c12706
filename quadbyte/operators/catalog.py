"""Datasets as folders of packed files, described by a catalog with one row per file.

Jobs look up a folder's files in the catalog instead of listing the folder. A listing runs in a
single task, and one dataset may hold a third of all files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.sizes import records_for_bytes
from quadbyte.functions.summary import merge_summary_aggs, coalesce_summary
from quadbyte.operators.files import summarize_files
from quadbyte.parallel.prefix import SUM, bucket_by_range, with_prefix_aggregates
from quadbyte.sources.blocks import (
    block_file_sizes,
    block_spans,
    distinct_blocks,
    compute_block_offsets,
)
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, SUFFIX, Layout
from quadbyte.sources.reader import ROW_RANGE_BYTES, file_spans, locate_files
from quadbyte.sources.spans import span_values
from quadbyte.sources.storage import HIDDEN_PREFIXES
from quadbyte.sources.versions import replacing
from quadbyte.sources.writer import write_segments
from quadbyte.workspace import qualify_path


def is_scratch() -> Column:
    """Return whether ``file_name`` marks a scratch file, which is excluded from its dataset."""
    return reduce(
        or_, (F.col("file_name").startswith(prefix) for prefix in HIDDEN_PREFIXES)
    )


def catalog_file_name(*prefix_cols: Column) -> Column:
    """Build a file's storage name from its id, since original names may collide or be unsafe."""
    hidden_prefix = F.when(is_scratch(), "_").otherwise("")
    return F.concat(
        hidden_prefix, *prefix_cols, F.lit("file-"), F.col("file_id"), F.lit(SUFFIX)
    )


def file_path(folder: str) -> Column:
    """Return a file's path in ``folder``, based only on its ``file_id``."""
    return F.concat(F.lit(f"{folder}/file-"), F.col("file_id"), F.lit(SUFFIX))


def dataset_folder(folder: str) -> Column:
    """Return the folder of each ``dataset_id`` under ``folder``, with a trailing slash."""
    return F.concat(F.lit(f"{folder}/dataset-"), F.col("dataset_id"), F.lit("/"))


def store_files(
    blocks: DataFrame,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    files: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``folder`` with one file per ``file_id`` in ``blocks``; return the located files.

    If given, ``files`` (one row per ``file_id``) selects the files to store, and its other columns
    are included in the result.
    """
    segments = compute_block_offsets(blocks, files)
    keys = segments.drop("start_byte", "data").columns
    with replacing(qualify_path(blocks.sparkSession, folder)) as version_dir:
        written_files = write_segments(
            segments, keys, file_path(version_dir), version_dir, layout
        )
    return locate_files(written_files)


def store_datasets(
    catalog: DataFrame,
    blocks: DataFrame,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    in_order: bool = True,
) -> DataFrame:
    """Overwrite ``folder`` with the catalog's files, one subfolder per dataset.

    With ``in_order``, each stored name is prefixed with the file's rank in its dataset, so any
    reader of the folder gets the records in dataset order. Sums and sizes do not need this step.
    Returns the catalog with each file located; files with no blocks are reported as missing.
    """
    named_files = catalog.withColumn("stored_name", catalog_file_name())
    if in_order:
        with_ones = catalog.withColumn("one", F.lit(1))
        bucketed = bucket_by_range(with_ones, ["dataset_id"], ["file_name", "file_id"])
        name = catalog_file_name(F.format_string("%012d-", "rank")).alias("stored_name")
        named_files = with_prefix_aggregates(bucketed, rank=(SUM, "one")).select(
            *catalog.columns, name
        )

    with replacing(qualify_path(blocks.sparkSession, folder)) as version_dir:
        keys = ["file_id", "dataset_id", "stored_name"]
        path = F.concat(dataset_folder(version_dir), "stored_name")
        write_segments(
            compute_block_offsets(blocks, named_files.select(*keys)),
            keys,
            path,
            version_dir,
            layout,
        )
    return locate_files(named_files.withColumn("path", path).drop("stored_name"))


def with_dataset_positions(files: DataFrame) -> DataFrame:
    """Drop scratch and missing files, and add each file's dataset record offset as ``base_idx``.

    A dataset consists of its files' complete records, ordered bytewise by ``file_name``, then by id.
    """
    data_files = files.filter(~is_scratch() & F.col("size_bytes").isNotNull())
    with_counts = data_files.withColumn(
        "records", records_for_bytes(F.col("size_bytes"))
    )
    bucketed = bucket_by_range(with_counts, ["dataset_id"], ["file_name", "file_id"])
    return with_prefix_aggregates(bucketed, base_idx=(SUM, "records")).select(
        *files.columns, "base_idx"
    )


def _in_dataset(spans: DataFrame) -> DataFrame:
    return spans.withColumn("first_idx", F.col("first_idx") + F.col("base_idx"))


def scan_datasets(files: DataFrame, on_partial: str = "drop") -> DataFrame:
    """Read located catalog files as rows of ``dataset_id``, ``idx``, ``file_id``, ``value``.

    ``idx`` is contiguous across the files of a dataset. With ``on_partial="error"``, a file that
    ends in a partial record fails the read.
    """
    files_with_offsets = with_dataset_positions(
        files.select("dataset_id", "file_id", "file_name", "file", "size_bytes")
    )
    spans = _in_dataset(
        file_spans(files_with_offsets.drop("file_name"), on_partial, ROW_RANGE_BYTES)
    )
    values = span_values(spans, ["dataset_id", "file_id"])
    return values.select("dataset_id", "idx", "file_id", "value")


def dataset_spans(catalog: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the spans of each dataset's files, with offsets relative to the file."""
    return block_spans(
        blocks, catalog.filter(~is_scratch()).select("file_id", "dataset_id")
    )


def dataset_sequences(catalog: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the spans of each dataset's files, with offsets relative to the dataset."""
    named_files = catalog.select("file_id", "dataset_id", "file_name")
    files_with_offsets = with_dataset_positions(
        named_files.join(block_file_sizes(blocks), "file_id")
    )
    return _in_dataset(
        block_spans(
            blocks, files_with_offsets.select("file_id", "dataset_id", "base_idx")
        )
    )


def summarize_datasets(datasets: DataFrame, files: DataFrame) -> DataFrame:
    """Add to each dataset a summary of its located files and counts of found and missing files."""
    count_cols = ["file_count", "missing_files", "record_count"]
    is_ok = F.col("status") == "ok"
    summaries = (
        summarize_files(
            files.filter(~is_scratch()), ["dataset_id", "file_id"], "parallel"
        )
        .groupBy("dataset_id")
        .agg(
            F.count_if(is_ok).alias("file_count"),
            F.count_if(~is_ok).alias("missing_files"),
            *merge_summary_aggs("record_count"),
        )
    )
    joined = datasets.join(summaries, "dataset_id", "left").fillna(0, count_cols)
    return joined.select(*datasets.columns, *count_cols, *coalesce_summary())


def audit_blocks(catalog: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a ``status`` for each file in either input: its first failed check, or ``ok``."""
    block_stats = (
        distinct_blocks(blocks)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("block_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.sum("block_bytes").alias("size_bytes"),
            F.min("block_no").alias("lowest"),
            F.max("block_no").alias("highest"),
            F.max_by("is_last", "block_no").alias("closed"),
        )
    )
    count_cols = ["block_count", "repeated_rows", "size_bytes"]
    status = (
        F.when(F.col("block_count") == 0, "missing")
        .when(F.col("listed").isNull(), "unlisted")
        .when(
            (F.col("lowest") != 0) | (F.col("highest") != F.col("block_count") - 1),
            "gap",
        )
        .when(~F.col("closed"), "unclosed")
        .when(F.col("size_bytes") % RECORD_BYTES != 0, "truncated")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    catalog_files = catalog.select("file_id", F.lit(True).alias("listed"))
    files = catalog_files.join(block_stats, "file_id", "full").fillna(0, count_cols)
    return files.select("file_id", status.alias("status"), *count_cols)
