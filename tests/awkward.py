"""Small input tables covering edge cases. All names and contents are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

from tests.helpers import LONG_MAX, LONG_MIN, NOON, U32_MAX, split_into_blocks, pack

HOUR = timedelta(hours=1)


def generate_edge_case_rows(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "datasets": [(1, "one"), (2, " two "), (-3, "drei ü"), (9, "nothing")],
        "data_files": _data_files(),
        "file_blocks": _with_duplicates(rng, _file_blocks(rng)),
        "file_labels": [(1, "u32be", False), (8, "u32le", False), (9, "u32be", True)],
        "range_requests": _range_requests(rng),
        "create_requests": _create_requests(),
        "int_values": _int_values(rng),
        "value_fixes": _with_duplicates(rng, _value_fixes(rng)),
        "value_lookups": _value_lookups(rng),
        "feed_records": _with_duplicates(rng, _feed_records(rng)),
        "chunk_reports": _with_duplicates(rng, _chunk_reports(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_values(rng: random.Random, count: int) -> list[int]:
    return [rng.getrandbits(32) for _ in range(count)]


def _data_files() -> list[tuple]:
    files = [
        (1, 1, "b.bin", None),
        (2, 1, "B.bin", None),
        (3, 1, "b.bin", 2),
        (4, 1, "", None),
        (5, 2, "🎲.bin", None),
        (6, 2, "ｚ.bin", 5),
        (7, 2, "../up/50%[1].bin", 7),
        (8, -3, "x" * 400, None),
        (9, -3, "_scratch", 1),
        (10, 77, "unknown dataset", 1),
        (11, 2, ".hidden", 404),
        (12, 1, "a", 13),
        (14, 2, " b", 1),
        (15, 2, "c", 4),
        (-16, 1, "negative id", None),
        (404, 1, "never came", 1),
        (405, 1, "_never came", None),
    ]
    midnight = datetime(2025, 3, 4)
    return [(*file, midnight - timedelta(microseconds=file[0] % 2)) for file in files]


def _file_blocks(rng: random.Random) -> list[tuple]:
    large = (
        _random_values(rng, 9000)
        + [0] * 9000
        + _random_values(rng, 20000)
        + [U32_MAX] * 8
    )
    modified = [*large[:17000], 5, *large[17001:33000], 6, *large[33001:35000]]
    runs = [7] * 8 + [9] * 7 + [7] * 40 + [1, 2] + [0] * 9
    near_max = [U32_MAX - rng.randrange(3) for _ in range(200)]
    blocks = [
        *split_into_blocks(
            1,
            pack(large) + b"\x01\x02",
            [0, 1, 801, 2, 1530],
            first=-40,
            step=1_000_003,
        ),
        *split_into_blocks(2, b"", [0]),
        *split_into_blocks(3, b"\xff\xfe\xfd", [1, 0]),
        *split_into_blocks(4, pack([42]), [1, 0, 0]),
        *split_into_blocks(5, pack(runs), [1, 2, 3, 5]),
        *split_into_blocks(6, pack(reversed(runs)), [64]),
        *split_into_blocks(7, pack(near_max) + b"\x00", [7, 13]),
        *split_into_blocks(8, pack(range(1000, 1400, 3), "<"), [5]),
        *split_into_blocks(9, pack(large), [10**6]),
        *split_into_blocks(10, pack(modified), [4096, 4097]),
        *split_into_blocks(11, pack([U32_MAX] * 1024) + b"\x09", [333]),
        *split_into_blocks(12, pack([5, 5, 5, 6]), [6]),
        *split_into_blocks(13, pack([5, 5, 5]), [3], first=1),
        *split_into_blocks(14, pack(large[:16384]), [30001], step=2),
        *split_into_blocks(15, pack([42, 1]), [8]),
        *split_into_blocks(15, pack([2]), [3], first=1),
        *split_into_blocks(-16, pack(range(15), "<"), [9], first=-1),
    ]
    return [(*block[:4], NOON + rng.randrange(100) * HOUR) for block in blocks]


def _range_requests(rng: random.Random) -> list[tuple]:
    bounds = [
        None,
        -4,
        0,
        2,
        4,
        13,
        4096,
        4097,
        16384,
        65540,
        LONG_MAX - 3,
        LONG_MAX,
        LONG_MIN,
    ]
    ranges = [(1, 0, LONG_MAX), (1, 0, LONG_MAX), (11, 0, 4096), (404, 0, 8), (2, 0, 8)]
    ranges += [
        (rng.choice([3, 7, 11, 14]), start, end) for start in bounds for end in bounds
    ]
    for _ in range(12):
        start = 4 * rng.randrange(38000)
        ranges.append((1, start, start + int(2 ** rng.uniform(0, 17))))
    return [(request_id, *request) for request_id, request in enumerate(ranges)]


def _create_requests() -> list[tuple]:
    record_gib = 2**-28
    requests = [
        ("data.bin", 100 * record_gib, 1),
        ("data.bin", 7.9 * record_gib, None),
        ("data.bin", -1.0, 2),
        ("Data.bin", 7 * record_gib, 42),
        ("data.bin ", 40001 * record_gib, LONG_MIN),
        ("café", 0.0, 3),
        ("café", -0.0, 3),
        ("../escape", 0.5 * record_gib, -3),
        ("_hidden/" + "long" * 100, 3 * record_gib, LONG_MAX),
        ("", record_gib, 0),
        ("nan", math.nan, 1),
        ("infinite", math.inf, 1),
        ("unsized", None, 1),
    ]
    return [(i - 2, *request) for i, request in enumerate(requests)]


def _int_values(rng: random.Random) -> list[tuple]:
    invalid_values = [None, -1, U32_MAX + 1, LONG_MAX, LONG_MAX, LONG_MAX, LONG_MIN]
    datasets = {
        1: _random_values(rng, 2500) + [0, U32_MAX] + invalid_values,
        2: [U32_MAX] * 30,
        -3: [U32_MAX - rng.randrange(2) for _ in range(300)] + [0],
        4: [0] * 9 + [10],
        5: [0] * 10 + [10],
        6: [rng.randrange(3) for _ in range(14)] + [5**power for power in range(1, 14)],
        7: invalid_values,
        8: [12345],
    }
    rows = [
        (dataset_id, value)
        for dataset_id, values in datasets.items()
        for value in values
    ]
    rng.shuffle(rows)
    indices = rng.sample(range(-300, 3500), len(rows) - 3) + [70_000, 2**33, 2**33 + 1]
    return [(idx, *row) for idx, row in zip(indices, rows)]


def _value_fixes(rng: random.Random) -> list[tuple]:
    values = [None, -5, 0, 17, U32_MAX, U32_MAX + 1]
    fixes = [(idx, 1, None, True, NOON) for idx in range(256, 512)]
    fixes += [(2**40, 2, 3, False, NOON), (2**41, 2, None, True, NOON)]
    for _ in range(300):
        fixed_at = NOON + rng.randrange(2) * HOUR
        fixes.append(
            (
                rng.randrange(-40, 60),
                2,
                rng.choice(values),
                rng.random() < 0.3,
                fixed_at,
            )
        )
    return [(fix_id, *fix) for fix_id, fix in enumerate(fixes)]


def _value_lookups(rng: random.Random) -> list[tuple]:
    bounds = [
        None,
        LONG_MIN,
        -1,
        0,
        10,
        65536,
        2**31,
        U32_MAX - 1,
        U32_MAX,
        2**32,
        LONG_MAX,
    ]
    lookups = [
        (rng.choice([1, 2, -3, 5, 7, 99]), low, high)
        for low in bounds
        for high in bounds
    ]
    lookups += [(1, *_random_values(rng, 2)) for _ in range(40)] + [
        (6, 25, 25),
        (6, 26, 124),
    ] * 2
    return [(lookup_id, *lookup) for lookup_id, lookup in enumerate(lookups)]


def _feed_records(rng: random.Random) -> list[tuple]:
    delays = [
        timedelta(0),
        HOUR,
        HOUR + timedelta(microseconds=1),
        -30 * HOUR,
        70 * HOUR,
    ]
    edge_timestamps = [
        None,
        datetime(1969, 12, 31, 23, 30),
        datetime(9999, 12, 31, 23, 59),
    ]
    malformed = [None, b"", b"\x01", b"\x00" * 8]
    rows = [
        (LONG_MAX, 4, None, None, NOON),
        (LONG_MIN, 5, pack([0]), NOON, NOON + 200 * HOUR),
    ]
    for idx in rng.sample(range(-70_000, 140_000), 400):
        received_at = NOON + rng.randrange(120) * HOUR
        produced_at = (
            rng.choice(edge_timestamps)
            if rng.random() < 0.1
            else received_at - rng.choice(delays)
        )
        record = (
            rng.choice(malformed)
            if rng.random() < 0.2
            else pack([rng.choice([9, U32_MAX])])
        )
        rows.append((idx, rng.choice([1, 1, 2, -3]), record, produced_at, received_at))
    return rows


def _chunk_reports(rng: random.Random) -> list[tuple]:
    max_decimal = 10**38 - 1
    reports = [
        *(
            (1, chunk_id, 8 * chunk_id, 8 * chunk_id + 8, max_decimal, 1, 2)
            for chunk_id in range(3)
        ),
        *((2, chunk_id, 16, 16, -max_decimal, 2**33, -1) for chunk_id in range(2)),
        (2, 2, 16, 19, 10**20 + 7, 2**32 + 1, -7),
        (3, 0, 0, 8, None, 1, 2),
        (4, LONG_MAX, 4, LONG_MAX, 2**61 * 5, 0, 9),
        (4, LONG_MIN, LONG_MIN, LONG_MAX, 0, 0, 0),
        (4, 0, 8, LONG_MAX, 0, 0, 0),
        (5, 0, 8, 11, 0, 2**32, 0),
        *((6, total, 0, 12, total, 1, 5) for total in (6, 7, 11, 12)),
    ]
    for _ in range(250):
        start = rng.choice([-4, 0, 2, *range(4, 200, 4)])
        value = rng.choice([None, 3, 3, 4])
        end = start + rng.choice([-4, 0, 4, 8, 40])
        chunk_id = rng.randrange(4) * 300_000
        reports.append(
            (rng.randrange(-3, 30) * 9000, chunk_id, start, end, value, 3, value)
        )
    return [
        (report_id, *report, NOON + rng.randrange(4) * HOUR)
        for report_id, report in enumerate(reports)
    ]
