"""Summarize, list, read and write packed files in storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.sizes import bytes_to_gib
from quadbyte.functions.summary import SUMMARY_COLUMNS, null_unless
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.sources import datasource, storage
from quadbyte.sources.reader import (
    RANGE_BYTES,
    resolve_existing_path,
    file_spans,
    list_path,
    range_spans,
    with_full_file_range,
)
from quadbyte.sources.writer import write_in_row_order
from quadbyte.workspace import materialize, qualify_path

# How each mode handles a trailing partial record. Both modes read ranges in parallel.
ON_PARTIAL_BY_MODE = {"strict": "error", "parallel": "drop"}


def _get_partial_record_policy(mode: str) -> str:
    if mode not in ON_PARTIAL_BY_MODE:
        raise ValueError(
            f"mode must be one of {list(ON_PARTIAL_BY_MODE)}, not {mode!r}"
        )
    return ON_PARTIAL_BY_MODE[mode]


def summarize_file(
    spark: SparkSession,
    path: str,
    mode: str = "strict",
    num_partitions: int | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return ``record_count`` and the exact sum, minimum and maximum of a file or a folder.

    A missing path is an error. A truncated file is an error in ``strict`` mode, while ``parallel``
    mode drops its one to three trailing bytes. Error messages identify the file.
    """
    files = with_full_file_range(
        list_path(spark, path), _get_partial_record_policy(mode)
    )
    return summarize_spans(range_spans(files, range_bytes, num_partitions), [])


def summarize_files(
    files: DataFrame,
    keys: Sequence[str],
    mode: str = "strict",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Summarize each located file, identified by ``keys``. A bad file affects only its own row.

    ``status`` is ``missing``, ``truncated`` (in ``strict`` mode only) or ``ok``. Files that are
    not ``ok`` are not read and have null statistics.
    """
    trailing_bytes = (F.col("size_bytes") % RECORD_BYTES).cast("int")
    status = (
        F.when(trailing_bytes.isNull(), "missing")
        .when(
            (trailing_bytes != 0) & F.lit(_get_partial_record_policy(mode) == "error"),
            "truncated",
        )
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    with_status = files.withColumn("status", status)
    masked_files = with_status.select(
        *keys, "status", *null_unless(is_ok, "file", "size_bytes")
    )
    group_cols = [*keys, "status", "size_bytes"]
    return summarize_spans(
        file_spans(masked_files, range_bytes=range_bytes), group_cols
    ).select(
        *group_cols,
        *null_unless(is_ok, "record_count"),
        trailing_bytes.alias("dropped_bytes"),
        *null_unless(is_ok, *SUMMARY_COLUMNS),
    )


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """List the packed files at ``path`` with their sizes, without reading them."""
    size = F.col("size_bytes")
    return list_path(spark, path).select(
        "file.path", size, bytes_to_gib(size).alias("size_gib")
    )


def scan_u32be(
    spark: SparkSession, path: str, with_index: bool = False, on_partial: str = "error"
) -> DataFrame:
    """Read a packed file, or a folder of them in name order, as one row per record."""
    return _load(spark, path, with_index=with_index, on_partial=on_partial)


def scan_u32be_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read ``idx`` and ``value`` of the complete records that start in bytes ``[start, end)``."""
    return _load(spark, path, with_index=True, on_partial="drop", start=start, end=end)


def _load(spark: SparkSession, path: str, **options: bool | int | str) -> DataFrame:
    datasource.register(spark)
    return (
        spark.read.format(datasource.FORMAT)
        .options(**options)
        .load(resolve_existing_path(spark, path))
    )


def write_u32be(
    df: DataFrame,
    path: str,
    order_by: str | None = None,
    num_files: int | None = None,
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with the ``value`` column as packed records.

    Records are sorted by ``order_by`` if given, and otherwise keep their row order. If
    ``single_file`` is set or ``path`` is an existing regular file, the output is one file written
    by multiple tasks. Otherwise it is a folder of part files named in record order, at most
    ``num_files`` if given. A null or a value outside the unsigned 32-bit range fails the job and
    leaves the previous output intact.
    """
    spark = df.sparkSession
    target = qualify_path(spark, path)
    single_file = single_file or storage.info(target).is_file
    if single_file and num_files not in (None, 1):
        raise ValueError(
            f"{path} is to be a single file, so it cannot have {num_files} parts"
        )
    repartition_args = [] if single_file or num_files is None else [num_files]
    if repartition_args and order_by is None:
        order_by = "place"
        df = materialize(
            df.select("value", F.monotonically_increasing_id().alias(order_by))
        )
    if order_by is not None:
        df = df.repartitionByRange(*repartition_args, order_by).sortWithinPartitions(
            order_by
        )

    if single_file:
        write_in_row_order(df.select("value"), target)
    else:
        datasource.register(spark)
        df.select("value").write.format(datasource.FORMAT).mode("overwrite").save(
            target
        )
