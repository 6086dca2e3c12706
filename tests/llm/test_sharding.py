import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadbyte.llm import jobs, sharding
from quadbyte.sources.versions import read_table
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_table_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_published_algorithm(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.uint64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_adding_shards_moves_minimal_fraction_of_rows_to_new_shards(spark):
    moved_rows = sharding.rows_to_move(spark.range(50_000), 8, 10, key="id").toArrow()
    assert len(moved_rows) == pytest.approx(10_000, rel=0.03)
    assert set(moved_rows["grown_shard"].to_pylist()) == {8, 9}
    moves_by_source_shard = Counter(moved_rows["shard"].to_pylist())
    assert moves_by_source_shard == pytest.approx(
        dict.fromkeys(range(8), 1250), rel=0.12
    )


def test_edge_case_rows_get_unique_slots_and_equal_keys_share_a_shard(spark):
    input_rows = EDGE_CASE_ROWS + [(7, f"hot {i}") for i in range(30)]
    rows = sharding.assign_shards(make_documents(spark, input_rows), 3).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(input_rows))
    assert {(row.row, row.draw, row.part) for row in rows} == {("clash",) * 3}
    assert_contiguous_slots(rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(make_documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(make_documents(spark, []), 0)


def test_written_shards_are_independent_of_partitioning(spark, tmp_path):
    sharding.write_shards(spark.range(50, numPartitions=7), str(tmp_path), 4, key="id")
    stored_df = read_table(spark, str(tmp_path)).select("id", "shard", "slot")
    assert collect_sorted(stored_df) == collect_sorted(
        sharding.assign_shards(spark.range(50), 4, key="id")
    )


def test_job_shards_all_documents(spark, sample_tables):
    rows = jobs.shard_documents(spark, sample_tables).collect()
    text_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in text_by_id.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)
