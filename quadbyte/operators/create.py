"""Create packed files of uniform random records."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES, is_u32
from quadbyte.functions.sizes import (
    MIB,
    bytes_to_gib,
    records_for_gib,
    require_valid_size,
)
from quadbyte.functions.summary import SUMMARY_COLUMNS
from quadbyte.operators.files import summarize_files
from quadbyte.operators.generate import (
    DEFAULT_FILE_NAME,
    DEFAULT_SIZE_GIB,
    generate_salt,
    generate_requested,
    filter_valid_requests,
)
from quadbyte.parallel.slices import distribute_slices
from quadbyte.sources import storage
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, SUFFIX, Layout
from quadbyte.sources.reader import locate_files, create_path_df
from quadbyte.sources.spans import pack_values
from quadbyte.sources.versions import replacing
from quadbyte.sources.writer import StagingArea, for_each_row, write_spans
from quadbyte.workspace import materialize, qualify_path

_DRAW_BYTES = 8
_WRITE_BYTES = 4 * MIB

# Cross-check ranges are deliberately misaligned with both extents and the default ranges.
_CROSS_CHECK_RANGE_BYTES = MIB - RECORD_BYTES


def random_bytes(salt: int, start: int, end: int) -> Iterator[np.ndarray]:
    """Yield bytes ``[start, end)`` of the random stream seeded by ``salt``.

    PCG64 can jump to any point of its stream, so tasks write their parts independently.
    """
    for chunk_start in range(start, end, _WRITE_BYTES):
        size = min(_WRITE_BYTES, end - chunk_start)
        draw_offset, byte_offset = divmod(chunk_start, _DRAW_BYTES)
        generator = np.random.PCG64(salt % 2**64).advance(draw_offset)
        draws = generator.random_raw(-(-(byte_offset + size) // _DRAW_BYTES))
        yield draws.astype("<u8", copy=False).view(np.uint8)[
            byte_offset : byte_offset + size
        ]


def _write_random_files(files: DataFrame, folder: str, layout: Layout) -> None:
    """Write ``records`` values seeded by ``salt`` to each ``path``, without shuffling records."""
    staging = StagingArea(folder, F.concat_ws("x", "salt", "records"), layout)
    staged_files = files.select(
        staging.draft_of(F.col("path")).alias("path"),
        "salt",
        F.lit(0).cast("long").alias("start"),
        (F.col("records") * RECORD_BYTES).alias("end"),
    )

    def write_extent(path: str, salt: int, start: int, end: int) -> None:
        with layout.open_extent(path, start // layout.extent_bytes) as file:
            for chunk in random_bytes(salt, start, end):
                file.write(chunk)

    for_each_row(
        distribute_slices(staged_files, "start", "end", layout.extent_bytes),
        write_extent,
    )
    staging.publish(files, F.col("path"))


def create_file(
    spark: SparkSession,
    path: str = DEFAULT_FILE_NAME,
    size_gib: float = DEFAULT_SIZE_GIB,
    salt: int | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Create or replace one file of random records; return its ``path`` and actual size.

    The size is rounded down to whole records. The same salt produces the same bytes; without a
    salt, every call generates different values.
    """
    require_valid_size(size_gib)
    target = qualify_path(spark, path)
    if storage.exists(target) and storage.info(target).is_file == layout.in_pieces(
        target
    ):
        raise ValueError(
            f"{path} exists, and a file and a folder cannot replace each other"
        )
    file_df = create_path_df(spark, target).select(
        "path",
        F.lit(generate_salt() if salt is None else salt).cast("long").alias("salt"),
        records_for_gib(F.lit(float(size_gib))).alias("records"),
    )
    _write_random_files(file_df, target, layout)
    size = F.col("size_bytes")
    return locate_files(file_df).select(
        "path", size, bytes_to_gib(size).alias("size_gib")
    )


def stored_name(file_name: Column) -> Column:
    """Sanitize a requested name into a unique, non-hidden file name.

    Simple lowercase names are unchanged. Others could escape the folder, hide the file, be too
    long, or collide under case folding or Unicode normalization, so they become a digest and a slug.
    """
    slug = F.regexp_replace(F.lower(file_name), "[^a-z0-9.]+", "-").substr(1, 60)
    digest = F.sha2(file_name, 256).substr(1, 32)
    is_safe = file_name.rlike(r"\A[a-z0-9][a-z0-9._-]{0,99}\z")
    return F.when(is_safe, file_name).otherwise(F.concat(digest, F.lit("~"), slug))


def create_files(
    requests: DataFrame, folder: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Create the requested files in ``folder``, then read them back to report size and sum.

    The latest valid request for a ``file_name`` determines its content and atomically replaces any
    existing file of that name. Invalid requests are ignored.
    """
    folder = qualify_path(requests.sparkSession, folder)
    files = materialize(
        filter_valid_requests(requests)
        .groupBy("file_name")
        .agg(F.max(F.struct("request_id", "salt", "records")).alias("latest"))
        .select("file_name", "latest.*")
        .withColumn(
            "path", F.concat(F.lit(f"{folder}/"), stored_name(F.col("file_name")))
        )
    )
    _write_random_files(files, folder, layout)
    keys = ["file_name", "request_id"]
    size = F.col("size_bytes")
    summaries = summarize_files(locate_files(files), keys)
    return summaries.select(*keys, size, bytes_to_gib(size).alias("size_gib"), "total")


def create_and_verify(
    requests: DataFrame, folder: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write a file of MD5-derived values per valid request, read it back and return its summary.

    The files are published only if they pass :func:`summarize_and_verify`.
    """
    valid_requests = filter_valid_requests(requests).select("request_id", "records")
    empty_files = valid_requests.filter(F.col("records") == 0).select(
        "request_id", F.lit(0).alias("first_idx"), F.lit(b"").alias("data")
    )
    spans = pack_values(generate_requested(requests), ["request_id"]).unionByName(
        empty_files
    )
    with replacing(qualify_path(requests.sparkSession, folder)) as version_dir:
        path = F.format_string(
            f"%s/request-%d{SUFFIX}", F.lit(version_dir), "request_id"
        )
        write_spans(spans, ["request_id"], path, layout)
        return summarize_and_verify(valid_requests.withColumn("path", path))


def summarize_and_verify(files: DataFrame) -> DataFrame:
    """Summarize each ``request_id``'s ``path`` in both modes, and raise if validation fails.

    A file must contain exactly ``records`` records, all unsigned 32-bit values. The strict and
    parallel modes, which split the file at different offsets, must produce the same summary.
    """
    located_files = materialize(locate_files(files))
    strict_df = summarize_files(located_files, ["request_id", "records"], "strict")
    parallel_df = summarize_files(
        located_files, ["request_id"], "parallel", _CROSS_CHECK_RANGE_BYTES
    )
    summary = F.struct(*SUMMARY_COLUMNS)
    joined = strict_df.join(
        parallel_df.select("request_id", summary.alias("parallel")), "request_id"
    )

    expected_count = F.col("records")
    in_bounds = is_u32(F.col("min_value")) & is_u32(F.col("max_value"))
    failure_reason = (
        F.when(
            ~F.col("size_bytes").eqNullSafe(expected_count * RECORD_BYTES),
            "has the wrong size",
        )
        .when(summary != F.col("parallel"), "reads differently in the two modes")
        .when(
            (expected_count > 0) & ~in_bounds, "holds a value outside 32 unsigned bits"
        )
    )
    results = materialize(joined.withColumn("fault", failure_reason))
    if failed_row := results.filter(F.col("fault").isNotNull()).first():
        raise RuntimeError(
            f"The file of request {failed_row.request_id} {failed_row.fault}"
        )
    return results.select("request_id", "size_bytes", *SUMMARY_COLUMNS)
