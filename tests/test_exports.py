"""Test the files and tables that export jobs write to storage."""

import quadbyte
from quadbyte.plans import exports, files
from quadbyte.sources.versions import read_table
from tests.helpers import (
    NOON,
    U32_MAX,
    split_into_blocks,
    pack,
    current_version_path,
    collect_sorted,
    list_visible,
    write_tables,
)


def read_visible_files(directory):
    return {path.name: path.read_bytes() for path in list_visible(directory)}


def test_export_quarantines_invalid_rows_and_overwrites_previous_output(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    previous_tables = write_tables(
        tmp_path / "earlier", int_values=[(0, 1, 5), (1, 2, 6)]
    )
    exports.write_u32be(spark, previous_tables, str(output_dir))
    rows = [(9, 1, U32_MAX), (2, 1, None), (0, 1, 256), (4, 1, -1), (5, 2, 2**32)]
    exports.write_u32be(
        spark, write_tables(tmp_path / "later", int_values=rows), str(output_dir)
    )

    assert read_visible_files(current_version_path(output_dir / "files")) == {
        "dataset-1.u32": pack([256, U32_MAX])
    }
    assert collect_sorted(read_table(spark, str(output_dir / "rejected"))) == [
        (2, 1, None, "absent"),
        (4, 1, -1, "out_of_range"),
        (5, 2, 2**32, "out_of_range"),
    ]


def test_compacted_shards_are_evenly_sized_and_ordered_by_file_name(spark, tmp_path):
    catalog = [(1, 7, "b", None, NOON), (2, 7, "a", None, NOON)]
    blocks = split_into_blocks(1, pack(range(3, 23)), [7]) + split_into_blocks(
        2, pack(range(3)) + b"!", [5]
    )
    tables = write_tables(tmp_path, data_files=catalog, file_blocks=blocks)
    exports.compact_dataset_files(spark, tables, str(tmp_path / "out"), shard_records=2)
    shards = read_visible_files(
        current_version_path(tmp_path / "out") / "dataset-7"
    ).values()
    assert list(shards) == [
        pack(range(23)[start : start + 2]) for start in range(0, 23, 2)
    ]
    assert collect_sorted(quadbyte.summarize_file(spark, str(tmp_path / "out"))) == [
        (23, 253, 0, 22)
    ]


def test_stored_directory_scan_matches_dataset_scan(spark, tmp_path):
    file_names = {1: "z", 2: "é", 3: "_scratch", 9: "a", 10: "a", 11: "B"}
    catalog = [(file_id, 7, name, None, NOON) for file_id, name in file_names.items()]
    blocks = [
        row
        for file_id in file_names
        for row in split_into_blocks(file_id, pack([file_id]), [3])
    ]
    tables = write_tables(tmp_path, data_files=catalog, file_blocks=blocks)
    dataset_df = files.scan_u32be(spark, tables, str(tmp_path / "out")).select(
        "idx", "value"
    )
    directory_df = quadbyte.scan_u32be(
        spark, str(current_version_path(tmp_path / "out") / "dataset-7"), True
    )
    assert (
        collect_sorted(directory_df)
        == collect_sorted(dataset_df)
        == list(enumerate([11, 9, 10, 1, 2]))
    )


def test_sort_rerun_removes_stale_shards(spark, tmp_path):
    tables = write_tables(
        tmp_path, file_blocks=split_into_blocks(1, pack([2**31, 5, 5, 0, 5]), [3])
    )
    unrelated_file = tmp_path / "out" / "v-20250303T120000-0a0a" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_bytes(b"keep")
    for shard_records in (1, 3):
        exports.sort_packed_values(spark, tables, str(tmp_path / "out"), shard_records)
    shards = [path.read_bytes() for path in sorted(tmp_path.rglob("*.u32"))]
    assert shards == [pack([0, 5, 5]), pack([5, 2**31])]
    assert unrelated_file.read_bytes() == b"keep"


def test_only_byte_swapped_files_are_rewritten_as_big_endian(spark, tmp_path):
    values = range(70_000, 70_050)
    blocks = split_into_blocks(1, pack(values, "<") + b"!", [7]) + split_into_blocks(
        2, pack(values), [7]
    )
    tables = write_tables(tmp_path, file_blocks=blocks)
    result_df = exports.repair_byte_order(spark, tables, str(tmp_path / "out"))
    assert collect_sorted(result_df.select("file_id", "swapped")) == [
        (1, True),
        (2, False),
    ]
    assert read_visible_files(current_version_path(tmp_path / "out")) == {
        "file-1.u32": pack(values)
    }
