"""Read packed files from a DataFrame of paths.

File discovery, range splitting and reading all run on the executors, so there is no limit on file
count or file size. Spark's ``binaryFile`` source is not used because it loads each file into a
single row, which fails at 2 GiB, and it omits empty files.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quadbyte.functions.codec import RECORD_BYTES, bytes_to_record_count
from quadbyte.functions.sizes import MIB, records_for_bytes
from quadbyte.parallel.slices import distribute_slices
from quadbyte.sources import arrow, packed_file, storage
from quadbyte.sources.spans import BATCH_BYTES, read_ranges
from quadbyte.workspace import qualify_path, task_count

RANGE_BYTES = BATCH_BYTES

# Decoding to one row per record costs far more per byte, so those reads use smaller ranges.
ROW_RANGE_BYTES = MIB

_LISTING_BATCH_SIZE = 10_000

# Type of the ``file`` column: a :class:`~quadbyte.sources.packed_file.PackedFile` as a struct.
FILE_TYPE = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("piece_bytes", LongType()),
    ]
)
_ARROW_FILE_TYPE = pa.struct(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("piece_bytes", pa.int64())]
)


def _locate(paths: pa.Array) -> pa.Array:
    files = [
        None if path is None else packed_file.locate(path) for path in paths.to_pylist()
    ]
    return pa.array(files, _ARROW_FILE_TYPE)


def locate_files(files_df: DataFrame) -> DataFrame:
    """Look up each ``path`` and add ``file`` and ``size_bytes``, both null for a missing file."""
    locate_udf = F.arrow_udf(_locate, FILE_TYPE).asNondeterministic()
    return (
        files_df.repartition(task_count(files_df.sparkSession), "path")
        .withColumn("file", locate_udf("path"))
        .withColumn("size_bytes", F.col("file.size_bytes"))
    )


def list_files(places: DataFrame) -> DataFrame:
    """Recursively list each row's ``path``, returning one row per packed file.

    Replaces ``path`` with ``file_name``, ``file`` and ``size_bytes``. Hidden files are skipped.
    Each directory tree is listed by a single task; for very large file counts, maintain a catalog
    and use :func:`locate_files` instead.
    """
    passthrough_df = places.drop("path")
    file_fields = [
        StructField("file_name", StringType()),
        StructField("file", FILE_TYPE),
    ]

    def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, path in enumerate(batch["path"].to_pylist()):
                listing = packed_file.iter_packed_files(path)
                while entries := list(islice(listing, _LISTING_BATCH_SIZE)):
                    names, files = zip(*entries)
                    yield (
                        batch.take([row_idx] * len(entries))
                        .append_column("file_name", pa.array(names, pa.string()))
                        .append_column("file", pa.array(files, _ARROW_FILE_TYPE))
                        .drop_columns("path")
                    )

    return (
        places.repartition(task_count(places.sparkSession), "path")
        .mapInArrow(expand_paths, StructType([*passthrough_df.schema, *file_fields]))
        .withColumn("size_bytes", F.col("file.size_bytes"))
    )


def _subfolder_names(paths: pa.Array) -> pa.Array:
    listings = [storage.list_entries(path) for path in paths.to_pylist()]
    if files := [entry for listing in listings for entry in listing if entry.is_file]:
        raise ValueError(f"{files[0].path} is misplaced: it should lie in a subfolder")
    names = [[entry.base_name for entry in listing] for listing in listings]
    return pa.array(names, pa.list_(pa.string()))


def list_subfolders(places: DataFrame) -> DataFrame:
    """List the non-hidden subdirectories of each ``path`` as ``folder_name`` and a new ``path``.

    Fails and reports any non-hidden file directly under ``path``, since it would never be read.
    """
    subfolder_names_udf = F.arrow_udf(
        _subfolder_names, "array<string>"
    ).asNondeterministic()
    subfolders_df = places.withColumn("folder_name", subfolder_names_udf("path"))
    subfolders_df = subfolders_df.withColumn("folder_name", F.explode("folder_name"))
    return subfolders_df.withColumn("path", F.concat_ws("/", "path", "folder_name"))


def create_path_df(spark: SparkSession, uri: str) -> DataFrame:
    """Return a single-row DataFrame with ``uri`` in its ``path`` column."""
    return spark.range(1, numPartitions=1).select(F.lit(uri).alias("path"))


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, failing fast if it does not exist."""
    uri = qualify_path(spark, path)
    if not storage.exists(uri):
        raise FileNotFoundError(f"No such file or folder: {path}")
    return uri


def list_path(spark: SparkSession, path: str) -> DataFrame:
    """Apply :func:`list_files` to a single file or directory."""
    return list_files(create_path_df(spark, resolve_existing_path(spark, path)))


def locate_named_files(spark: SparkSession, path: str) -> DataFrame:
    """Locate the files at or under ``path``, using each file's name as its ``file_id``."""
    return list_path(spark, path).withColumnRenamed("file_name", "file_id")


def should_drop_fragments(on_partial: str) -> bool:
    """Validate ``on_partial`` and return whether trailing partial records should be dropped."""
    if on_partial not in ("error", "drop"):
        raise ValueError(f"on_partial must be 'error' or 'drop', not {on_partial!r}")
    return on_partial == "drop"


def record_bytes(on_partial: str = "drop") -> Column:
    """Return the byte length of a located file's complete records, or 0 for a missing file."""
    size = F.coalesce("size_bytes", F.lit(0))
    remainder = size % RECORD_BYTES
    if should_drop_fragments(on_partial):
        return size - remainder
    message = F.format_string(
        "%s is truncated: it ends in %d stray bytes", "file.path", remainder
    )
    return F.when(remainder == 0, size).otherwise(F.raise_error(message))


def range_spans(
    ranges_df: DataFrame,
    range_bytes: int = RANGE_BYTES,
    partitions: int | None = None,
    home: Column | None = None,
) -> DataFrame:
    """Convert record-aligned ranges ``[start_byte, end_byte)`` of located files to spans.

    Large ranges are split and distributed by :func:`distribute_slices`. No file data is read yet.
    """
    bytes_to_record_count(range_bytes, "range_bytes")
    df = distribute_slices(
        ranges_df, "start_byte", "end_byte", range_bytes, partitions, home
    )
    return df.withColumn("first_idx", records_for_bytes(F.col("start_byte")))


def with_full_file_range(files_df: DataFrame, on_partial: str = "drop") -> DataFrame:
    """Add the byte range covering all complete records of each located file."""
    bounds = {"start_byte": F.lit(0).cast("long"), "end_byte": record_bytes(on_partial)}
    return files_df.withColumns(bounds)


def file_spans(
    files_df: DataFrame, on_partial: str = "drop", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Convert located files to spans. An empty or missing file produces one empty span."""
    return range_spans(with_full_file_range(files_df, on_partial), range_bytes)


def _read_bytes(file: pa.Array, start_byte: pa.Array, end_byte: pa.Array) -> pa.Array:
    batch = pa.record_batch(
        {"file": file, "start_byte": start_byte, "end_byte": end_byte}
    )
    return arrow.binary_column(
        read_ranges(batch), end_byte.to_numpy() - start_byte.to_numpy()
    )


def trailing_fragments(files_df: DataFrame) -> DataFrame:
    """Filter to located files ending in a partial record; add ``byte_offset`` and ``fragment``."""
    read_bytes_udf = F.arrow_udf(_read_bytes, "binary").asNondeterministic()
    return (
        files_df.filter(F.col("size_bytes") % RECORD_BYTES != 0)
        .withColumn("byte_offset", record_bytes())
        .withColumn("fragment", read_bytes_udf("file", "byte_offset", "size_bytes"))
    )
