"""Check that repeated sequence detection is exact and avoids shuffling one row per record."""

import random

import numpy as np
import pytest

from quadbyte.operators import repeats
from quadbyte.sources.reader import locate_named_files
from tests.helpers import U32_MAX, pack, collect_sorted, work_of

FILE_BYTES = 2**20

# Synthetic records chosen so that sequences differing only in these records have the same hash.
HASH_COLLISION_PAIR = [1, 0], [2971215074, 16187037]


def create_named_files(spark, folder, contents):
    for name, data in contents.items():
        (folder / name).write_bytes(data)
    return locate_named_files(spark, str(folder))


def brute_force_repeats(files, length):
    first_seen, ranges = {}, []
    for name, values in sorted(files.items()):
        for idx in range(len(values) - length + 1):
            origin = first_seen.setdefault(
                tuple(values[idx : idx + length]), (name, idx)
            )
            if origin == (name, idx):
                continue
            if not ranges or ranges[-1][0] != name or sum(ranges[-1][1:3]) < idx:
                ranges.append([name, idx, 0, *origin])
            ranges[-1][2] = idx + length - ranges[-1][1]
    return list(map(tuple, ranges))


def test_unique_sequences_are_not_shuffled_in_full(spark, tmp_path):
    rng = random.Random(5)
    data_a = rng.randbytes(FILE_BYTES)
    data_b = data_a[400:4400] + rng.randbytes(FILE_BYTES - 4000)
    files_df = create_named_files(spark, tmp_path, {"a": data_a, "b": data_b})
    with work_of(spark) as metrics:
        assert collect_sorted(repeats.find_repeated_ranges(files_df)) == [
            ("b", 0, 1000, "a", 100)
        ]
    assert metrics["shuffleWriteBytes"] < 1.5 * 2 * FILE_BYTES


def test_constant_files_require_minimal_shuffle(spark, tmp_path):
    files_df = create_named_files(
        spark, tmp_path, {"a": bytes(FILE_BYTES), "b": bytes(FILE_BYTES)}
    )
    record_count = FILE_BYTES // 4
    with work_of(spark) as metrics:
        result = collect_sorted(repeats.find_repeated_ranges(files_df))
    assert result == [
        ("a", 1, record_count - 1, "a", 0),
        ("b", 0, record_count, "a", 0),
    ]
    assert metrics["shuffleWriteBytes"] < 0.05 * 2 * FILE_BYTES


@pytest.mark.parametrize("range_bytes", [4, 2**20])
def test_hash_collisions_do_not_cause_false_matches(spark, tmp_path, range_bytes):
    seq_a, seq_b = ([*prefix, 3, 4, 5, 6, 7, 8] for prefix in HASH_COLLISION_PAIR)
    assert len(set(repeats._hash_rows(np.array([seq_a, seq_b], np.uint32)))) == 1

    contents = {
        "a": seq_a,
        "b": [9, *seq_b],
        "c": [10, 11, *seq_a],
        "d": [12, 13, 14, *seq_b],
    }
    files_df = create_named_files(
        spark, tmp_path, {name: pack(values) for name, values in contents.items()}
    )
    result = repeats.find_repeated_ranges(files_df, range_bytes=range_bytes)
    assert collect_sorted(result) == [("c", 2, 8, "a", 0), ("d", 3, 8, "b", 1)]


@pytest.mark.parametrize(("length", "range_bytes"), [(1, 40), (8, 4), (8, 200)])
def test_repeated_ranges_are_independent_of_partitioning(
    spark, tmp_path, length, range_bytes
):
    rng = random.Random(7)
    contents = {name: rng.choices([0, 1, U32_MAX], k=400) for name in "aBcD"}
    contents |= {
        "copy": contents["a"][50:],
        "cycle": [5, 6, 7] * 40,
        "empty": [],
        "short": [2] * 7,
    }
    files_df = create_named_files(
        spark, tmp_path, {name: pack(values) for name, values in contents.items()}
    )
    result = repeats.find_repeated_ranges(files_df.union(files_df), length, range_bytes)
    assert collect_sorted(result) == brute_force_repeats(contents, length)


def test_files_without_repeats_return_no_rows(spark, tmp_path):
    files_df = create_named_files(
        spark, tmp_path, {"a": pack(range(100)), "b": pack(range(93, 200))}
    )
    assert collect_sorted(repeats.find_repeated_ranges(files_df, range_bytes=64)) == []
