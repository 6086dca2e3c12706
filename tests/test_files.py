from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, SparkRuntimeException
from pyspark.sql import functions as F

import quadbyte
from quadbyte.sources.datasource import PackedWriter
from quadbyte.sources.packed_file import iter_packed_files
from tests.helpers import (
    U32_MAX,
    make_df,
    concat_files,
    pack,
    current_version_path,
    collect_sorted,
    list_visible,
)

SEVEN_RECORDS = pack(range(1, 8))


def write_file(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


@pytest.fixture
def folder(tmp_path):
    contents = {
        "b 50%[1].bin": pack([3, 4, 5]) + b"\xff",
        "B.bin": pack([1, 2]),
        "empty": b"",
        "_scratch": pack([99]),
        ".hidden": pack([99]),
        "c/nested/deeper.gz": pack([6]),
        "_drafts/deeper": pack([99]),
    }
    for name, data in contents.items():
        write_file(tmp_path / name, data)
    return str(tmp_path)


@pytest.mark.parametrize(
    ("digits", "expected"),
    [
        ("00000000 00000001 7FFFFFFF 80000000 FFFFFFFF", (5, 8589934591, 0, U32_MAX)),
        ("00000001 00000100 00010000 01000000 01020304", (5, 33752069, 1, 16909060)),
        ("FFFFFFFF FFFFFFFF FFFFFFFF FFFFFFFF", (4, 17179869180, U32_MAX, U32_MAX)),
        ("00000000 00000000 00000000 00000000", (4, 0, 0, 0)),
        ("0000002A", (1, 42, 42, 42)),
        ("", (0, 0, 2**32, 0)),
    ],
)
def test_summary_of_literal_bytes(spark, tmp_path, digits, expected):
    path = write_file(tmp_path / "data.bin", bytes.fromhex(digits))
    assert collect_sorted(quadbyte.summarize_file(spark, path)) == [expected]


@pytest.mark.parametrize(
    ("mode", "tasks"), [("strict", 1), ("parallel", 4), ("parallel", 7)]
)
def test_summary_is_independent_of_partitioning(spark, tmp_path, mode, tasks):
    path = write_file(tmp_path / "data.bin", SEVEN_RECORDS)
    result = quadbyte.summarize_file(
        spark, path, mode, tasks, range_bytes=28 // tasks // 4 * 4
    )
    assert collect_sorted(result) == [(7, 28, 1, 7)]


def test_only_strict_mode_rejects_truncated_file(spark, tmp_path):
    path = write_file(tmp_path / "cut.bin", pack([1, 2, 3, 4]) + b"\xff\xff")
    assert collect_sorted(quadbyte.summarize_file(spark, path, "parallel")) == [
        (4, 10, 1, 4)
    ]
    with pytest.raises(SparkRuntimeException, match="cut.bin is truncated"):
        quadbyte.summarize_file(spark, path).collect()


@pytest.mark.parametrize(
    "read", [quadbyte.summarize_file, quadbyte.scan_u32be, quadbyte.file_sizes]
)
def test_missing_file_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="absent.bin"):
        read(spark, str(tmp_path / "absent.bin"))


def test_reads_file_larger_than_2_gib(spark, tmp_path):
    path = tmp_path / "sparse.bin"
    with path.open("wb") as file:
        file.write(pack([5]))
        file.seek(2**31)
        file.write(pack([U32_MAX, 7]))
    summary_df = quadbyte.summarize_file(spark, str(path))
    assert collect_sorted(summary_df) == [(2**29 + 2, U32_MAX + 12, 0, U32_MAX)]
    assert collect_sorted(quadbyte.file_sizes(spark, str(path))) == [
        (f"file:{path}", 2**31 + 8, 2.0)
    ]
    tail_df = quadbyte.scan_u32be_range(spark, str(path), 2**31, 2**40)
    assert collect_sorted(tail_df) == [(2**29, U32_MAX), (2**29 + 1, 7)]


def test_reads_visible_files_in_folder_recursively(spark, folder):
    assert collect_sorted(quadbyte.summarize_file(spark, folder, "parallel")) == [
        (6, 21, 1, 6)
    ]
    sizes_df = quadbyte.file_sizes(spark, folder).select("size_bytes")
    assert collect_sorted(sizes_df) == [(0,), (4,), (8,), (13,)]


@pytest.mark.parametrize(("partition_bytes", "tasks"), [(4, 6), (16, 2), (2**20, 1)])
def test_index_is_contiguous_across_files_in_name_order(
    spark, folder, partition_bytes, tasks
):
    quadbyte.register(spark)
    options = {
        "with_index": True,
        "on_partial": "drop",
        "partition_bytes": partition_bytes,
    }
    df = spark.read.format("u32be").options(**options).load(folder)
    assert collect_sorted(df) == list(enumerate(range(1, 7)))
    assert df.select(F.spark_partition_id()).distinct().count() == tasks


def test_scan_rejects_truncated_file_by_default(spark, folder):
    with pytest.raises(PySparkException, match=r"b 50%\[1\].bin is truncated"):
        quadbyte.scan_u32be(spark, folder).collect()


@pytest.mark.parametrize(
    ("start", "end", "values"),
    [(4, 12, [2, 3]), (4, 13, [2, 3, 4]), (20, 100, [6, 7]), (8, 8, []), (12, 4, [])],
)
def test_range_scan_returns_records_starting_in_range(
    spark, tmp_path, start, end, values
):
    path = write_file(tmp_path / "data.bin", SEVEN_RECORDS + b"\x01")
    result = quadbyte.scan_u32be_range(spark, path, start, end)
    assert collect_sorted(result) == [(value - 1, value) for value in values]


def test_range_scan_rejects_unaligned_start(spark, tmp_path):
    with pytest.raises(PySparkException, match="multiple of 4"):
        quadbyte.scan_u32be_range(
            spark, write_file(tmp_path / "data.bin", SEVEN_RECORDS), 2, 6
        ).collect()


def test_part_files_stay_ordered_across_overwrite_and_append(spark, tmp_path):
    df = make_df(
        spark, [(2, U32_MAX), (0, 1), (1, 16909060)], "idx bigint, value bigint"
    )
    quadbyte.write_u32be(df, str(tmp_path), order_by="idx", num_files=3)
    assert (
        concat_files(current_version_path(tmp_path)).hex() == "0000000101020304ffffffff"
    )

    quadbyte.write_u32be(
        df.filter("idx < 2"), str(tmp_path), order_by="idx", num_files=1
    )
    assert len(list_visible(current_version_path(tmp_path))) == 1
    df.filter("idx = 0").write.format("u32be").mode("append").save(str(tmp_path))
    result = quadbyte.scan_u32be(spark, str(tmp_path), with_index=True)
    assert collect_sorted(result) == [(0, 1), (1, 16909060), (2, 1)]


@pytest.mark.parametrize("value", [None, -1, U32_MAX + 1])
def test_invalid_value_leaves_existing_output_unchanged(spark, tmp_path, value):
    quadbyte.write_u32be(make_df(spark, [(7,)], "value bigint"), str(tmp_path))
    with pytest.raises(PySparkException, match="null|does not fit"):
        quadbyte.write_u32be(
            make_df(spark, [(1,), (value,)], "value bigint"), str(tmp_path)
        )
    assert concat_files(current_version_path(tmp_path)) == pack([7])


def read_part_files(folder):
    return b"".join(path.read_bytes() for path in sorted(folder.rglob("*.u32")))


def test_overwrite_removes_previously_appended_files(spark, tmp_path):
    quadbyte.register(spark)
    for start, end, mode, expected in [
        (1, 3, "append", [1, 2]),
        (3, 4, "append", [1, 2, 3]),
        (7, 9, "overwrite", [7, 8]),
        (0, 0, "overwrite", []),
    ]:
        spark.range(start, end).toDF("value").write.save(str(tmp_path), "u32be", mode)
        assert read_part_files(tmp_path) == pack(expected)
    assert quadbyte.scan_u32be(spark, str(tmp_path)).count() == 0


def test_write_rejects_and_preserves_folder_with_unmanaged_files(spark, tmp_path):
    write_file(tmp_path / "notes.txt", b"keep")
    with pytest.raises(PySparkException, match="notes.txt is foreign"):
        quadbyte.write_u32be(spark.range(3).toDF("value"), str(tmp_path))
    assert concat_files(tmp_path) == b"keep"


def test_overwriting_single_file_produces_single_file(spark, tmp_path):
    path = tmp_path / "data.bin"
    df = spark.range(30_000, numPartitions=5).toDF("value")
    quadbyte.write_u32be(df, str(path), single_file=True)
    assert path.read_bytes() == pack(range(30_000))
    quadbyte.write_u32be(
        df.selectExpr("value", "-value idx").filter("value < 3"), path, "idx"
    )
    assert path.read_bytes() == pack([2, 1, 0])
    with pytest.raises(PySparkException, match="does not fit"):
        quadbyte.write_u32be(df.selectExpr("value - 1 value"), str(path))
    assert path.read_bytes() == pack([2, 1, 0])
    quadbyte.write_u32be(df.filter("value < 0"), str(path))
    assert [(file.name, file.read_bytes()) for file in tmp_path.iterdir()] == [
        ("data.bin", b"")
    ]


@pytest.mark.parametrize("num_files", [1, 3, 6])
def test_write_with_num_files_preserves_row_order(spark, tmp_path, num_files):
    descending_df = spark.range(11, -1, -1, numPartitions=4).toDF("value")
    quadbyte.write_u32be(descending_df, str(tmp_path), num_files=num_files)
    assert read_part_files(tmp_path) == pack(range(11, -1, -1))
    assert len(list_visible(current_version_path(tmp_path))) == num_files


def test_retried_task_leaves_one_part_file_committed_in_place(tmp_path, monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 3))
    writer = PackedWriter(str(tmp_path), overwrite=True)
    writer.write(iter([pa.record_batch({"value": [1]})]))
    commit_message = writer.write(iter([pa.record_batch({"value": [1, 2]})]))
    (part_file,) = tmp_path.rglob("*.u32")
    assert not list(iter_packed_files(str(tmp_path)))
    with pytest.raises(OSError, match="exactly the parts"):
        writer.commit([])
    writer.commit([commit_message])
    assert list_visible(current_version_path(tmp_path)) == [part_file]
    assert part_file.read_bytes() == pack([1, 2])
