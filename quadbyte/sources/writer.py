"""Write packed files from rows of binary data, with multiple tasks writing each file in parallel.

Output paths must not already exist. Callers write to a new version directory or to staging paths
and publish afterwards, so an interrupted job never exposes a partially written file.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.parallel.prefix import SUM, bucket_by_range, with_prefix_aggregates
from quadbyte.sources import arrow, storage, versions
from quadbyte.sources.packed_file import DEFAULT_LAYOUT, Layout, open_at_offset
from quadbyte.sources.spans import split_bytes, pack_values
from quadbyte.workspace import materialize, task_count


class _ByteRun(NamedTuple):
    """Contiguous bytes within one extent. ``file`` holds the output file's keys and path."""

    file: dict[str, Any]
    extent: int
    start_byte: int
    data: pa.Buffer


def write_bytes(
    df: DataFrame, keys: Sequence[str], path: Column, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write one file per distinct value of ``keys`` from rows of ``start_byte`` and ``data``.

    ``path`` is an expression over ``keys``. A file's rows must cover it from byte 0 with no gaps or
    overlaps; a single zero-length row creates an empty file. Executes eagerly and returns the
    ``keys`` and ``path`` of each file written.
    """
    filtered_df = df.where((F.length("data") > 0) | (F.col("start_byte") == 0))
    extents_df = (
        split_bytes(
            filtered_df.select(*keys, "start_byte", "data"),
            layout.extent_bytes,
            "extent",
        )
        .repartition(*keys, "extent")
        .sortWithinPartitions(*keys, "start_byte", F.length("data"))
        .select(*keys, path.alias("path"), "extent", "start_byte", "data")
    )
    schema = extents_df.select(*keys, "path").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in batches
            for run in _iter_byte_runs(batch, arrow_schema.names)
        )
        files = []
        for (file, extent), extent_runs in groupby(
            runs, key=lambda run: (run.file, run.extent)
        ):
            _write_extent(file["path"], extent, extent_runs, layout)
            if extent == 0:
                files.append(file)
        yield pa.RecordBatch.from_pylist(files, arrow_schema)

    return materialize(extents_df.mapInArrow(write_partition, schema))


def _iter_byte_runs(
    batch: pa.RecordBatch, file_columns: list[str]
) -> Iterator[_ByteRun]:
    starts = batch["start_byte"].to_numpy()
    extents = batch["extent"].to_numpy()
    ends = starts + arrow.byte_lengths(batch["data"])
    is_run_start = arrow.changes([batch["path"], batch["extent"]], len(batch))
    is_run_start[1:] |= starts[1:] != ends[:-1]
    files = batch.select(file_columns).filter(is_run_start).to_pylist()
    for file, (start_row, end_row) in zip(files, arrow.split_at_markers(is_run_start)):
        data = arrow.get_data_buffer(batch["data"][start_row:end_row])
        yield _ByteRun(file, int(extents[start_row]), int(starts[start_row]), data)


def _write_extent(
    path: str, extent: int, runs: Iterator[_ByteRun], layout: Layout
) -> None:
    offset = extent * layout.extent_bytes
    with layout.open_extent(path, extent) as file:
        for run in runs:
            if run.start_byte != offset:
                raise ValueError(
                    f"The rows for {path} have a gap or overlap at byte {offset}"
                )
            file.write(run.data)
            offset += len(run.data)


def write_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    path: Column,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write spans with inline data using :func:`write_bytes`."""
    bytes_df = spans_df.withColumn("start_byte", F.col("first_idx") * RECORD_BYTES)
    return write_bytes(bytes_df, keys, path, layout)


def write_segments(
    df: DataFrame,
    keys: Sequence[str],
    path: Column,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Like :func:`write_bytes`, for rows in long contiguous runs with paths under ``folder``.

    Regular files support random-access writes, so each task writes its rows without a shuffle. Only
    the piece layout requires a shuffle, because each piece must be written by a single task.
    """
    if layout.in_pieces(folder):
        return write_bytes(df, keys, path, layout)
    bytes_df = df.select(
        *keys, path.alias("path"), F.lit(0).alias("extent"), "start_byte", "data"
    )
    schema = bytes_df.select(*keys, "path").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = list(_iter_byte_runs(batch, arrow_schema.names))
            for run in runs:
                with open_at_offset(run.file["path"], run.start_byte) as file:
                    file.write(run.data)
            files = [run.file for run in runs if run.start_byte == 0]
            yield pa.RecordBatch.from_pylist(files, arrow_schema)

    return materialize(bytes_df.mapInArrow(write_partition, schema)).distinct()


def write_in_row_order(
    values_df: DataFrame, uri: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Atomically overwrite the packed file at ``uri`` with the ``value`` column, in row order."""
    if storage.exists(uri) and storage.info(uri).is_file == layout.in_pieces(uri):
        raise ValueError(
            f"{uri} exists, and a file and a folder cannot replace each other"
        )

    # The IDs follow row order but have gaps between partitions; the prefix sum below closes them.
    indexed_df = values_df.withColumn("idx", F.monotonically_increasing_id())
    sentinel_df = values_df.sparkSession.range(-1, 0).withColumn("data", F.lit(b""))
    spans_df = materialize(
        pack_values(indexed_df, []).union(sentinel_df).toDF("place", "data")
    )
    sizes = spans_df.select("place", F.length("data").alias("size"))
    starts = with_prefix_aggregates(
        bucket_by_range(sizes, [], ["place"]), start_byte=(SUM, "size")
    )

    staging = StagingArea(uri, F.lit(uuid.uuid4().hex), layout)
    target = F.lit(uri)
    staged_df = write_bytes(
        spans_df.join(starts, "place"), [], staging.draft_of(target), layout
    )
    staging.publish(staged_df, target)


def for_each_row(df: DataFrame, row_fn: Callable[..., None]) -> None:
    """Call ``row_fn`` on the executors, passing each row's columns as keyword arguments.

    A row may be processed more than once. ``DataFrame.foreach`` is avoided because it starts a
    second pool of Python workers.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row_fn(**row)
        return iter(())

    df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


class StagingArea:
    """Stages individual files in a directory, hiding them from readers until they are complete.

    ``content`` is a fingerprint expression that is equal only when a file's bytes are equal.
    Staging paths are derived from it, so a rerun reuses the staged files of an interrupted run
    instead of orphaning them.
    """

    def __init__(self, folder: str, content: Column, layout: Layout = DEFAULT_LAYOUT):
        self._in_pieces = layout.in_pieces(folder)
        self._version = F.concat(F.lit(versions.VERSION_PREFIX), content)

    def draft_of(self, target: Column) -> Column:
        """Return the staging path for the file that will be published at ``target``."""
        if self._in_pieces:
            return F.concat(target, F.lit("/"), self._version)
        return F.concat(F.regexp_replace(target, "([^/]+)$", ".$1."), self._version)

    def publish(self, files_df: DataFrame, target: Column) -> None:
        """Publish each staged file to its target, atomically replacing any existing content."""
        moves_df = files_df.select(
            self.draft_of(target).alias("draft"), target.alias("target")
        )
        moves_df = moves_df.repartition(task_count(files_df.sparkSession), "target")
        if self._in_pieces:
            for_each_row(
                moves_df.select("draft"), lambda draft: versions.publish(draft)
            )
        else:
            for_each_row(moves_df, _rename_idempotent)


def _rename_idempotent(draft: str, target: str) -> None:
    """Rename a staged file, unless a previous attempt of the same task already did."""
    if storage.exists(draft) or not storage.exists(target):
        storage.rename(draft, target)
