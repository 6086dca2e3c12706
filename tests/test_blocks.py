import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quadbyte.operators.catalog import scan_datasets, store_datasets, store_files
from quadbyte.sources.blocks import _segments, block_spans, selected_block_spans
from quadbyte.sources.packed_file import Layout
from quadbyte.sources.reader import file_spans
from quadbyte.sources.spans import span_values
from quadbyte.sources.writer import write_bytes
from tests.helpers import (
    NOON,
    split_into_blocks,
    make_df,
    concat_files,
    pack,
    current_version_path,
    collect_sorted,
    unpack,
)

RNG = random.Random(4)
FILES = {
    file_id: RNG.randbytes(size) for file_id, size in enumerate([0, 3, 4, 17, 64, 331])
}


@pytest.fixture
def blocks(spark):
    """Return blocks of up to nine bytes, eight per segment, so records span multiple segments."""
    block_sizes = [1, *[0] * 9, 1, *[0] * 17, 1, 9, 2, 4, 7, 3, 8, 9, 6, 9]
    rows = [
        row
        for file in FILES.items()
        for row in split_into_blocks(*file, block_sizes, -1280, step=256)
    ]
    return make_df(spark, rows[::-1] + rows[::3], "file_blocks")


def records_of(file_ids):
    return [
        (file_id, *record)
        for file_id in file_ids
        for record in enumerate(unpack(FILES[file_id]))
    ]


@pytest.mark.parametrize("segment_bits", [6, 11, 20])
def test_reassembles_records_across_blocks_and_segments(blocks, segment_bits):
    spans_df = block_spans(blocks, segment_bits=segment_bits)
    assert collect_sorted(span_values(spans_df, ["file_id"])) == records_of(FILES)


@pytest.mark.usefixtures("either_join")
def test_reads_only_selected_files(spark, blocks):
    spans_df = selected_block_spans(
        blocks, make_df(spark, [(3,), (5,), (99,)], "file_id bigint")
    )
    assert collect_sorted(span_values(spans_df, ["file_id"])) == records_of([3, 5])


@pytest.mark.parametrize("copies", [1000, 10_000])
def test_deduplicates_heavily_repeated_block(spark, copies):
    rows = split_into_blocks(1, pack([1, 2, 3]), [5])
    duplicated_df = make_df(spark, rows + [rows[1]] * copies, "file_blocks")
    assert collect_sorted(span_values(block_spans(duplicated_df), [])) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("pieces", [False, True])
def test_stored_files_match_received_bytes(blocks, tmp_path, pieces):
    files_df = store_files(
        blocks, str(tmp_path), Layout(extent_bytes=32, pieces=pieces)
    )
    for file_id, data in FILES.items():
        path = current_version_path(tmp_path) / f"file-{file_id}.u32"
        assert (concat_files(path) if pieces else path.read_bytes()) == data
    actual_df = span_values(file_spans(files_df, range_bytes=20), ["file_id"])
    assert collect_sorted(actual_df) == records_of(FILES)


def test_dataset_scan_rejects_truncated_record_in_error_mode(spark, tmp_path):
    catalog_df = make_df(spark, [(1, 1, "a", None, NOON)], "data_files")
    blocks_df = make_df(spark, split_into_blocks(1, bytes(5), [5]), "file_blocks")
    with pytest.raises(PySparkException, match="file-1.u32 is truncated"):
        scan_datasets(
            store_datasets(catalog_df, blocks_df, str(tmp_path)), "error"
        ).collect()


def test_writer_rejects_gap_between_byte_ranges(spark, tmp_path):
    df = make_df(spark, [(0, b"abcd"), (8, b"efgh")], "start_byte bigint, data binary")
    with pytest.raises(PySparkException, match="gap or overlap at byte 4"):
        write_bytes(df, [], F.lit(str(tmp_path / "f")))


@pytest.mark.parametrize("segment_bytes", [1, 40])
def test_segment_size_is_bounded_for_large_blocks(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr("quadbyte.sources.blocks.SEGMENT_BYTES", segment_bytes)
    large_blocks_df = make_df(spark, split_into_blocks(5, FILES[5], [9]), "file_blocks")
    segments = _segments(large_blocks_df, 11)
    sizes_df = segments.rows.groupBy(*segments.group).sum("block_bytes")
    assert max(row[-1] for row in sizes_df.collect()) <= max(segment_bytes, 9)
    assert collect_sorted(
        span_values(block_spans(large_blocks_df), ["file_id"])
    ) == records_of([5])
