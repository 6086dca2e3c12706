import pytest
from pyarrow import fs
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quadbyte.sources import storage, versions
from quadbyte.sources.leftovers import find_unreferenced_folders
from quadbyte.sources.packed_file import Layout, locate
from quadbyte.sources.partitioned import PartitionedTable, get_partition_folders
from quadbyte.sources.reader import file_spans, list_files, create_path_df
from quadbyte.sources.spans import span_values
from quadbyte.sources.writer import StagingArea, write_spans
from tests.helpers import make_df, current_version_path, collect_sorted, make_spans

SCHEMA = "id bigint, note string"


@pytest.fixture
def bucket(monkeypatch, tmp_path):
    """Return the URI of a fake object store backed by the local filesystem."""
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(
        storage._filesystem_cache, ("s3a", "made-up"), (filesystem, "made-up")
    )
    return "s3a://made-up"


def upsert(stored, new):
    return stored.join(new, "id", "anti").union(new)


def write_extents(uri, layout, extents):
    for extent_index, data in reversed(list(enumerate(extents))):
        with layout.open_extent(uri, extent_index) as file:
            file.write(data)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_resolve_preserves_special_characters_in_local_paths(prefix):
    assert storage.resolve(f"{prefix}/a b/50%25#?.bin")[1] == "/a b/50%25#?.bin"


def test_extents_are_written_to_single_file_on_local_filesystem(tmp_path):
    write_extents(str(tmp_path / "f"), Layout(extent_bytes=4), [b"abcd", b"efgh", b"i"])
    assert (tmp_path / "f").read_bytes() == b"abcdefghi"


def test_extents_are_written_as_pieces_on_object_store(bucket):
    write_extents(f"{bucket}/f", Layout(extent_bytes=4), [b"abcd", b"efgh", b"i"])
    file = locate(f"{bucket}/f")
    assert (file.size_bytes, file.piece_bytes) == (9, 4)
    for start in range(10):
        for end in range(10):
            assert file.read(start, end) == b"abcdefghi"[start:end]


def test_write_publish_read_round_trip_on_object_store(spark, bucket):
    target = F.lit(f"{bucket}/folder/data.bin")
    for content_id, values in enumerate([range(50), range(7, 20)]):
        staging = StagingArea(bucket, F.lit(content_id))
        spans = make_spans(spark, {1: values}, 3)
        staging.publish(
            write_spans(spans, [], staging.draft_of(target), Layout(16)), target
        )
    files_df = list_files(create_path_df(spark, f"{bucket}/folder"))
    assert collect_sorted(span_values(file_spans(files_df), [])) == list(
        enumerate(range(7, 20))
    )


@pytest.mark.parametrize("pieces", [False, True])
def test_partial_write_attempts_do_not_corrupt_file(tmp_path, pieces):
    for attempt in (b"a", b"abcd", b"ab"):
        write_extents(str(tmp_path / "f"), Layout(pieces=pieces), [attempt])
    assert locate(str(tmp_path / "f")).read(0, 4) == b"abcd"


@pytest.mark.parametrize(
    "pieces", [{0: b"abcd", 2: b"i"}, {0: b"abcd", 1: b"ef", 2: b"i"}]
)
def test_locate_raises_on_missing_or_truncated_piece(bucket, pieces):
    for extent_index, data in pieces.items():
        with Layout(extent_bytes=4).open_extent(f"{bucket}/f", extent_index) as file:
            file.write(data)
    with pytest.raises(OSError, match="damaged"):
        locate(f"{bucket}/f")


def test_read_raises_if_file_is_truncated_after_locate(tmp_path):
    (tmp_path / "f").write_bytes(bytes(8))
    file = locate(str(tmp_path / "f"))
    (tmp_path / "f").write_bytes(bytes(4))
    with pytest.raises(OSError, match="changed while it was read"):
        file.read(0, 8)


def test_failed_atomic_write_keeps_original_and_removes_temp_file(tmp_path):
    storage.write_text(str(tmp_path / "f"), "old")
    with pytest.raises(KeyError), storage.atomic_output(str(tmp_path / "f")) as stream:
        stream.write(b"half")
        raise KeyError
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("f", "old")
    ]


def test_table_overwrite_is_atomic(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, str(tmp_path))
    versions.write_table(spark.range(5), str(tmp_path))
    versions.write_table(spark.range(2), str(tmp_path))
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        versions.write_table(failing_df, str(tmp_path))
    assert collect_sorted(versions.read_table(spark, str(tmp_path))) == [(0,), (1,)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.col("id") % 2)
    table.overwrite(make_df(spark, [(0, "a"), (1, "b"), (3, "c")], SCHEMA))
    even_partition_files = table.read([0]).inputFiles()
    assert table.merge(make_df(spark, [(3, "new"), (5, "d")], SCHEMA), upsert) == [1]
    assert collect_sorted(table.read()) == [(0, "a"), (1, "b"), (3, "new"), (5, "d")]
    assert table.read([0]).inputFiles() == even_partition_files

    table.overwrite(make_df(spark, [], SCHEMA), [1])
    assert collect_sorted(table.read()) == [(0, "a")]


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, F.col("id") % 2)
    for batch_id in (0, 0, 1, 0):
        batch_df = make_df(spark, [(batch_id, "a")], SCHEMA)
        table.merge(batch_df, lambda stored, new: stored.union(new), batch_id)
    assert collect_sorted(table.read()) == [(0, "a"), (1, "a")]


def test_superseded_versions_from_previous_run_are_unreferenced(
    spark, tmp_path, monkeypatch
):
    versions.write_table(spark.range(1), str(tmp_path / "whole"))
    table = PartitionedTable(spark, str(tmp_path / "parts"), SCHEMA, F.col("id"))
    table.overwrite(make_df(spark, [(0, "a"), (1, "b")], SCHEMA))
    (tmp_path / "v-made-by-someone-else").mkdir()
    assert list(find_unreferenced_folders(str(tmp_path))) == []

    old_folders = [
        get_partition_folders(str(tmp_path / "parts"))[1],
        str(current_version_path(tmp_path / "whole")),
    ]
    monkeypatch.setattr(versions, "_RUN", "0" * 16)
    versions.write_table(spark.range(2), str(tmp_path / "whole"))
    table.merge(make_df(spark, [(1, "new")], SCHEMA), upsert)
    assert list(find_unreferenced_folders(str(tmp_path))) == old_folders
