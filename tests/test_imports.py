"""Import parsing and repeat detection do not depend on how files are split into ranges."""

import random
import re

import pytest

from quadbyte.operators import repeats
from quadbyte.operators.catalog import store_files
from quadbyte.operators.imports import import_files
from quadbyte.sources.versions import read_table
from tests.helpers import (
    U32_MAX,
    split_into_blocks,
    make_df,
    pack,
    current_version_path,
    collect_sorted,
    summary,
)

RNG = random.Random(13)
WORDS = [
    b"0",
    b"42",
    b"4294967295",
    b"4294967296",
    b"10000000001",
    b"-1",
    b"1.5",
    b"\xff",
    b"",
]
SEPARATORS = [b",", b" \t", b"\r\n"]

# Synthetic files, including items that are much longer than a byte range.
FILES = {
    1: (
        "text",
        b"".join(RNG.choice(WORDS) + RNG.choice(SEPARATORS) for _ in range(300)),
    ),
    2: ("text", b"0" * 9000 + b"17," + b"9" * 9000 + b" " + b"1" * 9000 + b"x 5"),
    3: ("text", b""),
    4: ("u32be", RNG.randbytes(43)),
    5: ("u32le", RNG.randbytes(40)),
    6: ("u64be", pack([0, 7, 1, 0, 0, U32_MAX, U32_MAX, 1, 0])),
}


def store_input_files(spark, folder, contents, files_df=None):
    blocks = [
        row for file in contents.items() for row in split_into_blocks(*file, [501])
    ]
    return store_files(
        make_df(spark, blocks, "file_blocks"), str(folder / "in"), files=files_df
    )


def items(layout, data):
    """Yield each item's byte offset with its parsed value or parse failure reason."""
    if layout == "text":
        for match in re.finditer(rb"[^, \t\r\n]+", data):
            digits = match[0].lstrip(b"0")[:20]
            yield match.start(), (
                int(b"0" + digits) if match[0].isdigit() else "not_a_number"
            )
        return
    width = int(layout[1:3]) // 8
    byteorder = "big" if layout.endswith("be") else "little"
    for pos in range(0, len(data), width):
        is_complete = pos + width <= len(data)
        yield pos, (
            int.from_bytes(data[pos : pos + width], byteorder)
            if is_complete
            else "fragment"
        )


@pytest.mark.parametrize("range_bytes", [8, 2**20])
def test_import_writes_valid_items_and_quarantines_invalid_items(
    spark, tmp_path, range_bytes
):
    labels = [(file_id, layout, False) for file_id, (layout, _) in FILES.items()]
    contents = {file_id: data for file_id, (_, data) in FILES.items()}
    files_df = store_input_files(
        spark, tmp_path, contents, make_df(spark, labels, "file_labels")
    )
    report = collect_sorted(import_files(files_df, str(tmp_path), range_bytes))

    rejected = []
    for (file_id, file), row in zip(FILES.items(), report, strict=True):
        parsed = list(items(*file))
        valid = [
            item for _, item in parsed if isinstance(item, int) and item <= U32_MAX
        ]
        weighted_sum = sum(position * value for position, value in enumerate(valid, 1))
        assert row == (
            file_id,
            len(valid),
            len(parsed) - len(valid),
            *summary(valid),
            weighted_sum,
        )
        assert (
            current_version_path(tmp_path / "files") / f"file-{file_id}.u32"
        ).read_bytes() == pack(valid)
        invalid = ((pos, item) for pos, item in parsed if item not in valid)
        rejected += [
            (file_id, pos, "out_of_range" if str(x).isdigit() else x)
            for pos, x in invalid
        ]
    assert collect_sorted(read_table(spark, str(tmp_path / "quarantine"))) == rejected


@pytest.mark.usefixtures("either_join")
def test_repeated_ranges_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "POSITION_BITS", 3)
    files = {
        1: RNG.choices(range(4), k=300),
        2: [0] * 70,
        3: RNG.choices(range(6), k=200),
        4: [1],
    }
    first_seen, expected = {}, []
    for file_id, values in files.items():
        for idx in range(len(values) - 3):
            origin = first_seen.setdefault(tuple(values[idx : idx + 4]), (file_id, idx))
            if origin == (file_id, idx):
                continue
            if (
                not expected
                or expected[-1][0] != file_id
                or sum(expected[-1][1:3]) < idx
            ):
                expected.append([file_id, idx, 0, *origin])
            expected[-1][2] = idx + 4 - expected[-1][1]

    files_df = store_input_files(
        spark,
        tmp_path,
        {file_id: pack(records) + b"!" for file_id, records in files.items()},
    )
    result = repeats.find_repeated_ranges(files_df, length=4, range_bytes=8)
    assert collect_sorted(result) == list(map(tuple, expected))
