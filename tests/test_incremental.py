"""Tests for incremental jobs that resume from state persisted by an earlier run."""

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from quadbyte.operators.convert import RecordStore
from quadbyte.operators.daily_load import DailyLoad
from quadbyte.operators.fixes import ChunkSummaryTable, ValueTable
from quadbyte.operators.resume import ResumableSummary
from quadbyte.plans.common import RECORDS_SQL, SUMMARY_SQL
from quadbyte.plans.files import resume_file_summaries
from quadbyte.sources.reader import locate_files
from tests.helpers import NOON, assert_matches_sql, make_df, pack, collect_sorted

DAY = timedelta(days=1)


@pytest.fixture
def put_files(spark, tmp_path):
    def write_files(contents):
        for file_id, data in contents.items():
            (tmp_path / f"{file_id}.bin").write_bytes(data)
        paths = [(file_id, str(tmp_path / f"{file_id}.bin")) for file_id in contents]
        return locate_files(make_df(spark, paths, "file_id bigint, path string"))

    return write_files


def test_resumed_summary_matches_full_computation(spark, tables):
    result = resume_file_summaries(spark, tables)
    query = f"""
        WITH {RECORDS_SQL}
        SELECT file_id, (size_bytes + 4095) // 4096 AS range_count, {SUMMARY_SQL}
        FROM files LEFT JOIN records USING (file_id) GROUP BY file_id, size_bytes
    """
    assert_matches_sql(result.drop("reused_ranges"), tables, query)
    range_count, reused_count = (
        result.groupBy().sum("range_count", "reused_ranges").first()
    )
    assert range_count is None or 0 < reused_count < range_count


def test_resume_skips_completed_ranges(put_files, tmp_path):
    store_path = str(tmp_path / "store")
    files_df = put_files({1: pack([1, 2, 3]), 2: pack([4, 5]) + b"!", 3: b""})
    assert (
        ResumableSummary(files_df, store_path, range_bytes=8, installments=2).run(
            stop_after=1
        )
        == 1
    )

    put_files({1: pack([7, 7, 7])})
    job = ResumableSummary(files_df, store_path, range_bytes=8, installments=2)
    expected = [(1, 2, 2, 6, 1, 3), (2, 2, 0, 9, 4, 5), (3, 0, 0, 0, 2**32, 0)]
    assert collect_sorted(job.file_summaries()) == expected

    stored_df = job.range_summaries()
    assert collect_sorted(stored_df.select("file_id", "range_no")) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert job.run() == 0
    assert sorted(job.range_summaries().inputFiles()) == sorted(stored_df.inputFiles())


def test_resume_fails_when_file_size_has_changed(put_files, tmp_path):
    ResumableSummary(put_files({1: pack([1])}), str(tmp_path / "store")).run()
    resumed_job = ResumableSummary(
        put_files({1: pack([1, 2])}), str(tmp_path / "store")
    )
    with pytest.raises(SparkRuntimeException, match="File 1 has changed"):
        resumed_job.file_summaries().collect()


def test_reloading_file_replaces_its_rows(spark, put_files, tmp_path):
    store = RecordStore(spark, str(tmp_path / "store"))
    store.load(
        put_files({1: pack([1, 2]) + b"\xab", 2: pack([3]) + b"\xcd\xef", 3: pack([4])})
    )
    store.load(put_files({1: pack([9]), 3: b""}))
    assert collect_sorted(store.records.read()) == [(1, 0, 9), (2, 0, 3)]
    assert collect_sorted(store.quarantine.read()) == [(2, 4, b"\xcd\xef")]


def test_daily_load_resumes_from_stored_summaries_and_supports_backfill(
    spark, tmp_path
):
    day1, day2 = date(2025, 3, 3), date(2025, 3, 4)
    day1_rows = [(1, 1, pack([5]), None, NOON), (2, 1, b"?", None, NOON)] * 2
    day2_rows = [(3, 1, pack([2]), None, NOON + DAY), (4, 1, None, None, NOON + DAY)]
    feed_df = make_df(spark, day1_rows + day2_rows, "feed_records")
    DailyLoad(spark, str(tmp_path)).land(feed_df)
    DailyLoad(spark, str(tmp_path)).run(through=day1)

    load = DailyLoad(spark, str(tmp_path))
    assert load.loaded_through() == day1
    load.land(make_df(spark, day2_rows[:1], "feed_records"))
    load.run()
    for since in (None, None, day2):
        load.land(make_df(spark, day2_rows, "feed_records"))
        load.run(since)
        assert collect_sorted(load.summaries()) == [
            (1, day1, 1, 1, 5, 5, 5),
            (1, day2, 1, 1, 7, 2, 5),
        ]
    assert collect_sorted(load.quarantine.read().select("idx", "reason")) == [
        (2, "bad_length"),
        (4, "absent"),
    ]

    late_row = (5, 1, pack([9]), None, NOON)
    load.land(make_df(spark, [*day1_rows, late_row], "feed_records"))
    load.run(since=day1)
    assert collect_sorted(load.summaries()) == [
        (1, day1, 2, 1, 14, 5, 9),
        (1, day2, 1, 1, 16, 2, 9),
    ]
    assert collect_sorted(load.accepted.read().select("idx", "value")) == [
        (1, 5),
        (3, 2),
        (5, 9),
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("compaction_share", [0, 100])
def test_fixes_are_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch, compaction_share
):
    monkeypatch.setattr("quadbyte.operators.fixes._COMPACTION_SHARE", compaction_share)
    older = [
        (1, 0, 1, 50, False, NOON),
        (2, 1, 1, 51, False, NOON),
        (3, 9, 1, None, True, NOON),
    ]
    later = NOON + DAY
    newer = [
        (4, 0, 2, 60, False, later),
        (5, 1, 1, None, True, later),
        (6, 9, 1, 7, False, later),
    ]
    table = ValueTable(spark, str(tmp_path), partition_bits=1)
    table.load(make_df(spark, [(0, 1, 10), (1, 1, 11), (2, 1, None)], "int_values"))
    for fixes in (newer, older, newer):
        table.apply(make_df(spark, fixes, "value_fixes"))
        expected = [(0, 2, 60, "updated"), (2, 1, None, "kept"), (9, 1, 7, "inserted")]
        assert collect_sorted(table.read()) == expected


@pytest.mark.usefixtures("either_join")
def test_refresh_recomputes_only_affected_chunks(spark, tmp_path):
    values = [(0, 1, 10), (1, 1, 99), (2, 1, 20), (4, 1, 30)]
    fixes_df = make_df(
        spark, [(1, 1, 1, 11, False, NOON), (2, 2, 1, None, True, NOON)], "value_fixes"
    )
    table = ChunkSummaryTable(spark, str(tmp_path), chunk_bytes=8)
    table.load(make_df(spark, values, "int_values"))
    for _ in range(2):
        table.refresh(
            make_df(spark, [*values[:3], (4, 1, 1234)], "int_values"), fixes_df
        )
        assert collect_sorted(table.read()) == [
            (0, 2, 21, 10, 11, True),
            (2, 1, 30, 30, 30, False),
        ]
