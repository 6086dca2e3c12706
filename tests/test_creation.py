import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import quadbyte
from quadbyte.operators import create
from quadbyte.plans.creation import create_packed_files
from quadbyte.sources.packed_file import Layout
from quadbyte.sources.writer import StagingArea
from tests.helpers import (
    make_df,
    concat_files,
    pack,
    current_version_path,
    collect_sorted,
    run_sql,
    unpack,
    list_visible,
)

RECORD_GIB = 2**-28


@pytest.mark.parametrize(
    ("hash", "expected"),
    [
        ("md5", (140927077576665, 30956, 4294915053)),
        ("xxhash64", (140744434682326, 22324, 4294945463)),
    ],
)
def test_seeded_values_match_expected_summary(spark, hash, expected):
    values_df = quadbyte.generate_u32(spark, 65536, seed=42, hash=hash)
    assert collect_sorted(quadbyte.summarize(values_df)) == [(65536, 0, *expected)]


def test_unseeded_values_are_stable_across_actions_but_differ_per_call(spark):
    values_df = quadbyte.generate_u32(spark, 8)
    assert (
        collect_sorted(values_df)
        == collect_sorted(values_df)
        != collect_sorted(quadbyte.generate_u32(spark, 8))
    )


@pytest.mark.parametrize(
    ("size_gib", "rows"), [(2**-20, 256), (2.9 * RECORD_GIB, 2), (0, 0)]
)
def test_size_is_rounded_down_to_whole_records(spark, size_gib, rows):
    assert quadbyte.generate_u32(spark, size_gib=size_gib).count() == rows


@pytest.mark.parametrize("size_gib", [-1, math.nan, math.inf])
def test_rejects_invalid_size_without_modifying_target(spark, tmp_path, size_gib):
    (tmp_path / "data.bin").write_bytes(b"kept")
    with pytest.raises(ValueError, match="finite and not negative"):
        quadbyte.create_file(spark, str(tmp_path / "data.bin"), size_gib)
    assert (tmp_path / "data.bin").read_bytes() == b"kept"


def test_rejects_overwriting_directory_with_file(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot replace"):
        quadbyte.create_file(spark, str(tmp_path), 0)


@given(st.integers(-(2**63), 2**63 - 1), st.integers(0, 64), st.integers(0, 64))
def test_random_byte_range_matches_slice_of_full_stream(salt, start, end):
    full_stream = b"".join(create.random_bytes(salt, 0, 64))
    assert b"".join(create.random_bytes(salt, start, end)) == full_stream[start:end]


def test_content_depends_on_salt_not_layout(spark, tmp_path):
    def write_file(name, salt, layout):
        quadbyte.create_file(
            spark, str(tmp_path / name), 1001 * RECORD_GIB, salt, layout
        )
        return tmp_path / name

    baseline = write_file("whole", 7, Layout()).read_bytes()
    assert len(baseline) == 4004
    assert write_file("extents", 7, Layout(100)).read_bytes() == baseline
    assert (
        concat_files(
            current_version_path(write_file("pieces", 7, Layout(1000, pieces=True)))
        )
        == baseline
    )
    assert write_file("other", 8, Layout()).read_bytes() != baseline


@pytest.mark.parametrize("pieces", [False, True])
def test_file_overwrite_is_atomic(spark, tmp_path, monkeypatch, pieces):
    def write_file(num_records):
        path = str(tmp_path / "data.bin")
        quadbyte.create_file(
            spark, path, num_records * RECORD_GIB, 7, Layout(40, pieces)
        )

    def get_file_sizes():
        return collect_sorted(
            quadbyte.file_sizes(spark, str(tmp_path)).select("size_bytes")
        )

    write_file(50)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StagingArea, "publish", lambda *_: 1 / 0)
        write_file(20)
    assert get_file_sizes() == [(200,)]
    write_file(20)
    assert get_file_sizes() == [(80,)]
    assert [path.name for path in tmp_path.iterdir()] == ["data.bin"]


def test_uses_latest_valid_request_per_file(spark, tables, tmp_path):
    _, expected = run_sql(
        tables,
        """
        SELECT file_name, max(request_id), floor(arg_max(size_gib, request_id) * 268435456) * 4
        FROM create_requests WHERE isfinite(size_gib) AND size_gib >= 0 GROUP BY file_name
        """,
    )
    report = collect_sorted(create_packed_files(spark, tables, str(tmp_path)))
    assert [row[:3] for row in report] == sorted(expected)
    for _, _, size_bytes, size_gib, total in report:
        assert size_gib == round(size_bytes / 2**30, 2)
        assert abs(int(total) - size_bytes // 4 * 2147483647.5) <= 2**33 * math.sqrt(
            size_bytes // 4
        )

    contents = [path.read_bytes() for path in list_visible(tmp_path)]
    file_stats = sorted((len(data), str(sum(unpack(data)))) for data in contents)
    assert file_stats == sorted((row[2], row[4]) for row in report)


def test_files_without_valid_request_are_unchanged(spark, tmp_path):
    for name in ("a.bin", "b.bin", "c.bin"):
        (tmp_path / name).write_bytes(pack([1, 2, 3]))
    requests = [(1, "a.bin", RECORD_GIB, 5), (2, "b.bin", -1.0, 5)]
    create.create_files(make_df(spark, requests, "create_requests"), str(tmp_path))
    assert [path.stat().st_size for path in sorted(tmp_path.iterdir())] == [4, 12, 12]


@pytest.fixture
def one_record_file(spark, tmp_path):
    (tmp_path / "f").write_bytes(pack([1]))
    return make_df(spark, [(9, str(tmp_path / "f"))], "request_id bigint, path string")


def test_verification_fails_on_size_mismatch(one_record_file):
    with pytest.raises(RuntimeError, match="request 9 has the wrong size"):
        create.summarize_and_verify(one_record_file.withColumn("records", F.lit(2)))


def test_verification_fails_when_read_modes_disagree(one_record_file, monkeypatch):
    original_summarize = create.summarize_files

    def fake_summarize(files_df, keys, mode, *args):
        return original_summarize(files_df, keys, mode, *args).withColumn(
            "total", F.col("total") + len(mode)
        )

    monkeypatch.setattr(create, "summarize_files", fake_summarize)
    with pytest.raises(RuntimeError, match="reads differently"):
        create.summarize_and_verify(one_record_file.withColumn("records", F.lit(1)))
