"""Test that incremental job I/O scales with the size of the change, not the size of the table."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quadbyte.operators.daily_load import DailyLoad
from quadbyte.operators.fixes import ChunkSummaryTable, ValueTable
from quadbyte.parallel.pruning import KeyFilter, covering_ranges
from quadbyte.sources import change_log
from quadbyte.sources.change_log import ChangeLog, list_layer_folders
from quadbyte.streaming.blocks import CompletedFiles
from quadbyte.streaming.reports import ArchiveSummaries
from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    NOON,
    split_into_blocks,
    make_df,
    pack,
    collect_sorted,
    list_visible,
    work_of,
)

BATCHES = 10


def get_write_counts_without_compaction(write_counts):
    """Return the distinct output row counts of equal-sized batches that triggered no compaction."""
    return {
        count
        for batch_id, count in enumerate(write_counts)
        if batch_id % change_log.COMPACTION_RATIO
    }


@pytest.fixture
def many_values(spark, tmp_path):
    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "id idx", "1L dataset_id", "7L value"
    )
    df.write.parquet(str(tmp_path / "values"))
    return spark.read.parquet(str(tmp_path / "values"))


def test_change_log_bounds_layer_count_and_write_amplification(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), "id bigint", ["id"])
    with work_of(spark) as metrics:
        for batch_id in [*range(18), 17, 3]:
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted(log.read()) == [(i,) for i in range(18)]
    assert metrics["outputRecords"] == 18 + 3 * 4 + 16
    assert len(list_layer_folders(str(tmp_path))) == len(list_visible(tmp_path)) == 3


@pytest.mark.usefixtures("either_join")
def test_key_filter_is_exact_with_bounded_range_count(spark):
    keys = [(LONG_MIN,), *((key**3,) for key in range(-200, 200)), (LONG_MAX,)]
    keys_df = make_df(spark, keys, "id bigint")
    assert len(covering_ranges(keys_df.filter("id BETWEEN -1e9 AND 1e9"), "id")) <= 65
    assert collect_sorted(KeyFilter(keys_df)(keys_df.union(spark.range(2, 8)))) == keys


def test_report_batch_writes_one_row_per_affected_key(spark, tmp_path):
    job = ArchiveSummaries(spark, str(tmp_path), section_bits=4)
    write_counts = []
    for batch_id in range(BATCHES):
        reports = [
            (batch_id, 1, 16 * batch_id + chunk, 0, 4, 3, 3, 3, NOON)
            for chunk in range(16)
        ]
        with work_of(spark) as metrics:
            job.commit(make_df(spark, reports, "chunk_reports").coalesce(1), batch_id)
        write_counts.append(metrics["outputRecords"])
    assert get_write_counts_without_compaction(write_counts) == {16 + 1 + 1}
    assert sum(write_counts) < 2 * 18 * BATCHES
    assert collect_sorted(job.result()) == [(1, 160, 0, "480", 3, 3)]


def test_completed_files_are_evicted_from_spool_and_add_no_write_cost(spark, tmp_path):
    job = CompletedFiles(spark, str(tmp_path))
    write_counts = []
    for batch_id in range(BATCHES):
        complete_file_blocks = [
            (100 * batch_id + i, 0, pack([5]), True, NOON) for i in range(1, 31)
        ]
        pending_block = (0, batch_id, pack([1]), False, NOON)
        with work_of(spark) as metrics:
            job.commit(
                make_df(
                    spark, [pending_block, *complete_file_blocks], "file_blocks"
                ).coalesce(1),
                batch_id,
            )
        write_counts.append(metrics["outputRecords"])
    assert get_write_counts_without_compaction(write_counts) == {31 + 31 + 30}
    assert sum(write_counts) < 1.5 * 92 * BATCHES
    assert job.result().count() == 30 * BATCHES
    assert collect_sorted(job.pending()) == [(0, None)]
    for name in ("spool", "progress"):
        stored_df = spark.read.parquet(*map(str, list_visible(tmp_path / name)))
        assert (
            stored_df.filter("file_id > 0").count() < 30 * change_log.COMPACTION_RATIO
        )


def create_parquet_blocks(spark, path, rows):
    """Return a Parquet-backed file_blocks DataFrame so that every scan appears in input metrics."""
    make_df(spark, rows, "file_blocks").coalesce(1).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_block_batch_is_scanned_once_to_aggregate_and_once_to_spool(spark, tmp_path):
    pending_blocks = [(i % 4, i, pack([1]), False, NOON) for i in range(4000)]
    batch_df = create_parquet_blocks(spark, tmp_path / "batch", pending_blocks)
    job = CompletedFiles(spark, str(tmp_path / "job"))
    with work_of(spark) as metrics:
        job.commit(batch_df, 0)
    assert metrics["inputRecords"] < 2.1 * len(pending_blocks)
    assert (job._spool.row_count(), job._progress.row_count()) == (4000, 4)
    assert collect_sorted(job.pending()) == [(file_id, None) for file_id in range(4)]


def test_small_files_are_read_from_spool_once(spark, tmp_path):
    complete_file_blocks = [
        block
        for file_id in range(4)
        for block in split_into_blocks(file_id, pack([1] * 1000), [4])
    ]
    batch_df = create_parquet_blocks(spark, tmp_path / "batch", complete_file_blocks)
    job = CompletedFiles(spark, str(tmp_path / "job"))
    with work_of(spark) as metrics:
        job.commit(batch_df, 0)
    assert metrics["inputRecords"] < 3.1 * len(complete_file_blocks)
    assert collect_sorted(job.result()) == [
        (file_id, 4000, 1000, 1, 1) for file_id in range(4)
    ]


def test_sparse_fixes_are_logged_without_rewriting_partitions(
    spark, tmp_path, many_values
):
    table = ValueTable(spark, str(tmp_path / "table"))
    write_counts = []
    table.load(many_values)
    for batch_id in range(BATCHES):
        fixes = [
            (batch_id, 50_000 * i + batch_id, 1, 8, False, NOON) for i in range(20)
        ]
        with work_of(spark) as metrics:
            table.apply(make_df(spark, fixes, "value_fixes"))
        write_counts.append(metrics["outputRecords"])
    assert write_counts == [20, 20, 20, 20, 100, 20, 20, 20, 100, 20]
    for _ in range(2):
        assert table.read().agg(F.sum("value")).first()[0] == 7_000_200
        table.compact()


def test_refresh_reads_only_values_near_fixes(spark, tmp_path, many_values):
    table = ChunkSummaryTable(spark, str(tmp_path / "table"), chunk_bytes=1024)
    table.load(many_values)
    fixes = [(1, 30_000, 1, 0, False, NOON), (2, 910_000, 1, 9, False, NOON)]
    with work_of(spark) as metrics:
        table.refresh(many_values, make_df(spark, fixes, "value_fixes"))
    assert metrics["inputRecords"] < 60_000
    recomputed_df = table.read().filter("touched").select("min_value", "max_value")
    assert collect_sorted(recomputed_df) == [(0, 7), (7, 9)]


def test_daily_load_reads_only_unprocessed_day(spark, tmp_path):
    feed = [
        (idx, 1, pack([idx]), None, NOON + timedelta(idx // 1000))
        for idx in range(12_000)
    ]
    load = DailyLoad(spark, str(tmp_path))
    load.land(make_df(spark, feed, "feed_records"))
    load.run(through=load.landed_days()[-2])
    with work_of(spark) as metrics:
        load.run()
    assert metrics["inputRecords"] < 3100
    assert load.summaries().agg(F.max("total")).first()[0] == sum(range(12_000))
