"""Small test cases with expected results calculated by hand, without Spark or SQL."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from quadbyte.plans.registry import JOBS
from tests.helpers import (
    NOON,
    U32_MAX,
    split_into_blocks,
    pack,
    collect_sorted,
    write_tables,
)

HALF, NOTHING = 2**31, ("0", 2**32, 0)


def values(*datasets):
    """Build int_values rows with consecutive indexes, assigning dataset IDs from 1."""
    rows = [
        (dataset_id, value)
        for dataset_id, dataset in enumerate(datasets, 1)
        for value in dataset
    ]
    return {"int_values": [(idx, *row) for idx, row in enumerate(rows)]}


def files(*contents):
    """Build file_blocks rows not aligned to record boundaries, assigning file IDs from 1."""
    payloads = (
        content if isinstance(content, bytes) else pack(content) for content in contents
    )
    return {
        "file_blocks": [
            row
            for file in enumerate(payloads, 1)
            for row in split_into_blocks(*file, [7])
        ]
    }


def make_chunk_reports(*rows):
    return {
        "chunk_reports": [
            (report_id, *row, NOON) for report_id, row in enumerate(rows, 1)
        ]
    }


def make_data_files(*rows):
    return {"data_files": [(*row, None, NOON) for row in rows]}


EXAMPLES = {
    "validate_chunk_reports": (
        make_chunk_reports(
            (1, 0, 0, 12, 7, 1, 5),
            (1, 0, 0, 12, 12, 1, 5),
            (1, 1, 2, 8, 1, 1, 1),
            (1, 2, 8, 11, 0, 2**32, 0),
            (1, 2, 8, 11, None, 1, 1),
        ),
        [
            (1, "ok", True),
            (2, "impossible", True),
            (3, "bad_range", False),
            (4, "ok", False),
            (5, "failed", False),
        ],
    ),
    "audit_chunk_coverage": (
        make_chunk_reports(
            (1, 0, 0, 99, 1, 1, 1),
            (1, 0, 0, 10, 1, 1, 1),
            (1, 1, 6, 12, 1, 1, 1),
            (1, 2, 8, 11, 1, 1, 1),
            (1, 3, 20, 30, 1, 1, 1),
            (2, 0, 0, 8, None, None, None),
        ),
        [(1, 30, 8, 5, 12), (2, 0, 0, 0, None)],
    ),
    "audit_file_blocks": (
        make_data_files(*((file_id, 1, "name") for file_id in (1, 3, 4, 5, 6, 7)))
        | {
            "file_blocks": [
                (2, 0, b"abcd", True, NOON),
                (3, 1, b"abcd", True, NOON),
                (4, 0, b"abcd", False, NOON),
                (5, 0, b"abcde", True, NOON),
                (6, 0, b"", True, NOON),
                *[(7, 0, b"a", False, NOON)] * 3,
                (7, 1, b"bcd", True, NOON),
            ]
        },
        [
            (1, "missing", 0, 0, 0),
            (2, "unlisted", 1, 0, 4),
            (3, "gap", 1, 0, 4),
            (4, "unclosed", 1, 0, 4),
            (5, "truncated", 1, 0, 5),
            (6, "empty", 1, 0, 0),
            (7, "ok", 2, 2, 4),
        ],
    ),
    "summarize_dataset_folders": (
        {"datasets": [(1, "full"), (2, "bare")]}
        | make_data_files(
            (1, 1, "a"), (2, 1, "a"), (3, 1, "_b"), (4, 1, "c"), (9, 1, "lost")
        )
        | files(pack([U32_MAX, 3]) + b"!", [], [1], [4], [2]),
        [
            (1, "full", 3, 1, 3, "4294967302", 3, U32_MAX),
            (2, "bare", 0, 0, 0, *NOTHING),
        ],
    ),
    "running_summary": (
        values([5, None, 2, -1, 9], [4]),
        [(0, 1, "5", 5, 5), (2, 1, "7", 2, 5), (4, 1, "16", 2, 9), (5, 2, "4", 4, 4)],
    ),
    "value_band_summaries": (
        values([1, 5, 5, 9, 2**32], [6])
        | {
            "value_lookups": [
                (1, 1, 5, 9),
                (2, 1, None, 4),
                (3, 1, 9, 1),
                (4, 1, -7, None),
            ]
        },
        [(1, 3, "19", 5, 9), (2, 1, "1", 1, 1), (3, 0, *NOTHING), (4, 4, "20", 1, 9)],
    ),
    "top_values": (
        values([7, 3, 7, None], [1] * 11),
        [
            (1, "high", 1, 0, 7),
            (1, "high", 2, 2, 7),
            (1, "high", 3, 1, 3),
            (1, "low", 1, 1, 3),
            (1, "low", 2, 0, 7),
            (1, "low", 3, 2, 7),
            *(
                (2, side, rank, 3 + rank, 1)
                for side in ("high", "low")
                for rank in range(1, 11)
            ),
        ],
    ),
    "exact_quantiles": (
        values([40, 10, 20, 20]),
        [(1, *pair) for pair in zip([0, 1, 5, 25, 50, 75], [10, 10, 10, 10, 20, 20])]
        + [(1, 95, 40), (1, 99, 40), (1, 100, 40)],
    ),
    "uniformity_distance": (
        values([HALF // 2 - 1], [3 * HALF // 2, U32_MAX]),
        [(1, 1, 0.75), (2, 2, 0.75)],
    ),
    "value_collisions": (
        values([8, 8, 8, 3, 3, 1], [8]),
        [(1, 6, 3, 2, 3, 6 - 15 / 2**32), (2, 1, 1, 0, 1, 1.0)],
    ),
    "value_moments": (
        values([HALF - 2, HALF + 1], [U32_MAX] * 3),
        [
            (1, 2, "4294967295", HALF - 0.5, 1.5, 0.0),
            (2, 3, "12884901885", U32_MAX, 0.0, 3.0),
        ],
    ),
    "clipped_summary": (
        values([0] * 10 + [11, 10**6], [0] * 9 + [10]),
        [(1, 2, 2, 10, "0", 0, 0), (2, 0, 0, 10, "10", 0, 10)],
    ),
    "locate_extremes": (
        files([5, 9, 2, 9, 2, 2], [4, 4], []),
        [(1, 2, 3, 8, 9, 2, 4), (2, 4, 2, 0, 4, 2, 0)],
    ),
    "constant_runs": (
        files([1] * 7 + [2] * 8 + [3] + [2] * 9, [2] * 7),
        [(1, 7, 8, 2), (1, 16, 9, 2)],
    ),
    "serial_correlation": (
        files([1, 2, 3, 1], [1, 3, 1, 3], [5, 5, 6], [7]),
        [(1, 3, 2, -0.5), (2, 3, 2, -1.0), (3, 2, 1, None), (4, 0, 0, None)],
    ),
    "value_histogram": (
        files([3, 2**24 - 1, 2**24], [3]),
        [(0, 3, "16777221", 3, 2**24 - 1), (1, 1, "16777216", 2**24, 2**24)]
        + [(bucket, 0, *NOTHING) for bucket in range(2, 256)],
    ),
    "uniformity_chi_square": (
        files([bucket << 28 for bucket in range(16)] * 5, [0] * 80, [0] * 79),
        [(1, 80, 0.0, False), (2, 80, 1200.0, True), (3, 79, None, None)],
    ),
    "bit_balance": (
        files([1, 1, 3, HALF + 2]),
        [(1, 0, 3, 1, 1.0), (1, 1, 2, 2, 0.0)]
        + [(1, bit, 0, 4, -2.0) for bit in range(2, 31)]
        + [(1, 31, 1, 3, -1.0)],
    ),
    "find_repeated_sequences": (
        files(range(20), [99, *range(10, 19), *range(8), 99, *range(7)], [5] * 10),
        [(2, 1, 17, 1, 10), (3, 1, 9, 3, 0)],
    ),
    "convert_layouts_to_packed": (
        files(
            b" 007,,-1\r\n4294967296\t2",
            b"\x01\0\0\0!",
            bytes(7) + b"\x03" + b"\x01" * 8,
            [1],
        )
        | {
            "file_labels": [
                (*row, False) for row in enumerate(["text", "u32le", "u64be", "x"], 1)
            ]
        },
        [
            (1, 2, 2, "9", 2, 7, "11"),
            (2, 1, 1, "1", 1, 1, "1"),
            (3, 1, 1, "3", 3, 3, "3"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since jobs on small tables spend most of their time waiting."""
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name):
        return collect_sorted(
            JOBS[name](spark, write_tables(folder / name, **EXAMPLES[name][0]))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    for actual_row, expected_row in zip(
        results[name].result(), EXAMPLES[name][1], strict=True
    ):
        for actual, expected in zip(actual_row, expected_row, strict=True):
            is_close = isinstance(actual, float) and math.isclose(
                actual, expected, abs_tol=1e-12
            )
            assert is_close or actual == expected, f"{actual_row} is not {expected_row}"
