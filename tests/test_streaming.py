"""Streaming jobs count each record exactly once across duplicates, restarts and batch replays."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quadbyte.sources.blocks import _segments
from quadbyte.sources.packed_file import Layout
from quadbyte.streaming.blocks import CompletedFiles
from quadbyte.streaming.feed import HourlySummary, PackedFeed, RunningSummary
from quadbyte.streaming.folder import FolderSummary, mark_delivery_ready
from quadbyte.streaming.reports import ArchiveSummaries
from tests.helpers import (
    NOON,
    split_into_blocks,
    make_df,
    pack,
    collect_sorted,
    summary,
)

DAY = timedelta(days=1)
MONDAY = date(2025, 3, 3)
THURSDAY = date(2025, 3, 6)

INITIAL_ROWS = [(1, 1, pack([5]), NOON, NOON), (2, 1, b"?", NOON, NOON)]
ROWS_WITH_LATE_ARRIVALS = [
    *INITIAL_ROWS,
    (3, 1, pack([5]), NOON, NOON + 3 * DAY),
    (2**40, 1, pack([9]), None, NOON),
]


def crash_and_restart_query(job, inbox):
    """Fail the query after the job commits a batch but before Spark checkpoints it, then restart."""
    original_commit = job.commit

    def commit_and_crash(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(inbox)
    job.catch_up(inbox)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends rows to an inbox folder and returns its path."""
    inbox = str(tmp_path / "inbox")

    def append_rows(rows, table_name):
        make_df(spark, rows, table_name).write.mode("append").parquet(inbox)
        return inbox

    return append_rows


def packed_in_pieces(spark, folder):
    return PackedFeed(spark, folder, Layout(extent_bytes=4, pieces=True))


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (RunningSummary, [(1, 3, 1, 19, 5, 9)]),
        (HourlySummary, [(1, MONDAY, 12, 3, 1, 19, 5, 9)]),
        (PackedFeed, [(MONDAY, 8, 14, 5, 9), (THURSDAY, 4, 5, 5, 5)]),
        (packed_in_pieces, [(MONDAY, 8, 14, 5, 9), (THURSDAY, 4, 5, 5, 5)]),
    ],
)
def test_each_feed_position_is_counted_exactly_once(
    spark, tmp_path, send, make_job, expected
):
    job = make_job(spark, str(tmp_path / "job"))
    crash_and_restart_query(job, send(INITIAL_ROWS * 2, "feed_records"))
    job.catch_up(send(ROWS_WITH_LATE_ARRIVALS, "feed_records"))
    assert collect_sorted(job.result()) == expected


def test_file_is_summarized_once_all_blocks_arrive(spark, tmp_path, send):
    first, middle, last = split_into_blocks(1, pack([1, 2, 3]) + b"!", [5])
    complete_file_blocks = split_into_blocks(2, pack([7]), [4])
    job = CompletedFiles(spark, str(tmp_path / "job"))

    crash_and_restart_query(
        job, send([last, first, first, *complete_file_blocks], "file_blocks")
    )
    assert collect_sorted(job.result()) == [(2, 4, 7, 7, 7)]
    assert collect_sorted(job.pending()) == [(1, 2)]

    block_past_eof = (1, 3, pack([99]), True, NOON)
    job.catch_up(send([middle, block_past_eof, *complete_file_blocks], "file_blocks"))
    assert collect_sorted(job.result()) == [(1, 13, 6, 1, 3), (2, 4, 7, 7, 7)]
    assert collect_sorted(job.pending()) == []


def test_blocks_with_invalid_metadata_do_not_complete_file(spark, tmp_path):
    job = CompletedFiles(spark, str(tmp_path))
    # Synthetic malformed rows.
    invalid_index_blocks = [
        (1, -1, pack([9]), True, NOON),
        (1, None, pack([9]), True, NOON),
    ]
    null_metadata_blocks = [
        (None, 0, pack([9]), True, NOON),
        (2, 0, pack([9]), None, NOON),
    ]
    job.commit(make_df(spark, invalid_index_blocks, "file_blocks"), 0)
    assert collect_sorted(job.result()) == collect_sorted(job.pending()) == []

    job.commit(
        make_df(
            spark,
            [*null_metadata_blocks, *split_into_blocks(1, b"", [4]) * 2],
            "file_blocks",
        ),
        1,
    )
    assert collect_sorted(job.result()) == [(1, 0, 0, 2**32, 0)]
    assert collect_sorted(job.pending()) == [(2, None), (None, 0)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("records", [9, 3750])
def test_duplicates_do_not_mask_missing_block(spark, tmp_path, records):
    blocks_by_file = [
        split_into_blocks(file_id, pack(range(records)), [3]) for file_id in range(3)
    ]
    missing_blocks = [blocks_by_file[1].pop(0), blocks_by_file[2].pop(-2)]
    expected = [
        (file_id, 4 * records, *summary(range(records))) for file_id in range(3)
    ]
    job = CompletedFiles(spark, str(tmp_path))

    job.commit(
        make_df(
            spark,
            [block for blocks in blocks_by_file for block in blocks] * 2,
            "file_blocks",
        ),
        0,
    )
    assert collect_sorted(job.result()) == expected[:1]

    job.commit(make_df(spark, missing_blocks, "file_blocks"), 1)
    assert collect_sorted(job.result()) == expected


@pytest.mark.parametrize(("block_bytes", "block_count"), [(1, 3000), (1000, 20)])
def test_only_large_files_are_split_into_segments(
    spark, tmp_path, monkeypatch, block_bytes, block_count
):
    captured_segments = []

    def segments_spy(*args):
        captured_segments.append(_segments(*args))
        return captured_segments[-1]

    monkeypatch.setattr("quadbyte.sources.blocks.SEGMENT_BYTES", 16_000)
    monkeypatch.setattr("quadbyte.sources.blocks._segments", segments_spy)
    size_bytes = block_bytes * block_count
    large_file_blocks = split_into_blocks(2, bytes(size_bytes), [block_bytes])
    job = CompletedFiles(spark, str(tmp_path))
    job.commit(make_df(spark, large_file_blocks[:-1], "file_blocks"), 0)
    job.commit(
        make_df(
            spark,
            [large_file_blocks[-1], *split_into_blocks(1, pack([7]), [3])],
            "file_blocks",
        ),
        1,
    )

    assert collect_sorted(job.result()) == [(1, 4, 7, 7, 7), (2, size_bytes, 0, 0, 0)]
    segments_df = (
        captured_segments[-1].rows.select(*captured_segments[-1].group).distinct()
    )
    assert collect_sorted(segments_df) == [(1, 0), (2, 0), (2, 1)]


def test_retry_replaces_report_even_if_it_held_min_or_max(spark, tmp_path, send):
    job = ArchiveSummaries(spark, str(tmp_path / "job"), section_bits=1)
    reports = [
        (1, 1, 0, 0, 8, 100, 1, 99, NOON),
        (2, 1, 2, 8, 16, 10, 5, 5, NOON),
        (3, 1, 4, 16, 24, None, None, None, NOON),
    ]
    job.catch_up(send(reports, "chunk_reports"))
    assert collect_sorted(job.result()) == [(1, 2, 1, "110", 1, 99)]

    retry_report = (4, 1, 0, 0, 8, 13, 6, 7, NOON)
    stale_report = (5, 1, 2, 8, 16, 0, 0, 0, NOON - DAY)
    crash_and_restart_query(job, send([retry_report, stale_report], "chunk_reports"))
    assert collect_sorted(job.result()) == [(1, 2, 1, "23", 5, 7)]


def test_folder_summary_reads_only_deliveries_marked_ready(spark, tmp_path):
    files = {
        "one/2025-03-03/a": pack([1, 2]) + b"!",
        "one/2025-03-03/empty": b"",
        "one/2025-03-03/_scratch": pack([99]),
        "two/2025-03-03.1/a": pack([4]),
        "two/2025-03-06/b": b"",
    }
    for name, data in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(data)
    inbox = str(tmp_path / "inbox")
    job = FolderSummary(spark, str(tmp_path / "job"))

    mark_delivery_ready(inbox, "one")
    crash_and_restart_query(job, inbox)
    assert collect_sorted(job.result()) == [(MONDAY, 2, 2, 3, 1, 2)]

    mark_delivery_ready(inbox, "two")
    job.catch_up(inbox)
    assert collect_sorted(job.result()) == [
        (MONDAY, 3, 3, 7, 1, 4),
        (THURSDAY, 1, 0, 0, 2**32, 0),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    catalog_df = make_df(spark, [(1, 1, "a", None, NOON)], "data_files")
    blocks_df = make_df(spark, split_into_blocks(1, pack([4, 5]), [3]), "file_blocks")
    for _ in range(2):
        result_df = FolderSummary(spark, str(tmp_path)).backfill(
            catalog_df, blocks_df, waves=1
        )
        assert collect_sorted(result_df) == [(MONDAY, 1, 2, 9, 4, 5)]


def test_misplaced_file_fails_stream_until_moved(spark, tmp_path):
    date_folder = tmp_path / "inbox" / "one" / "2025-03-03"
    date_folder.mkdir(parents=True)
    (date_folder.parent / "stray.bin").write_bytes(pack([4]))
    inbox = str(tmp_path / "inbox")
    job = FolderSummary(spark, str(tmp_path / "job"))
    mark_delivery_ready(inbox, "one")
    with pytest.raises(StreamingQueryException, match="stray.bin is misplaced"):
        job.catch_up(inbox)
    (date_folder.parent / "stray.bin").rename(date_folder / "stray.bin")
    job.catch_up(inbox)
    assert collect_sorted(job.result()) == [(MONDAY, 1, 1, 4, 4, 4)]


def test_backfill_writes_files_incrementally_between_runs(spark, tmp_path, monkeypatch):
    catalog_df = make_df(
        spark, [(day, 1, "a", None, NOON) for day in range(3)], "data_files"
    )
    blocks = [(day, 0, pack([1]), True, NOON + day * DAY) for day in range(3)]
    job = FolderSummary(spark, str(tmp_path))
    file_counts = []
    monkeypatch.setattr(
        job, "catch_up", lambda _: file_counts.append(len([*tmp_path.rglob("*.u32")]))
    )
    job.backfill(catalog_df, make_df(spark, blocks, "file_blocks"))
    assert file_counts == [1, 2, 3]
