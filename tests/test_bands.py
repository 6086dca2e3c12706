"""Test that band summaries are exact for any bounds and pre-aggregate values before the shuffle."""

import random

import pytest

from quadbyte.operators.bands import summarize_bands
from tests.helpers import U32_MAX, make_df, collect_sorted, summary, work_of

CELL = 2**16
SPREAD_VALUES = 200_000


@pytest.fixture
def spread_values(spark):
    """Return a single dataset of values distributed uniformly over the uint32 range."""
    df = spark.range(SPREAD_VALUES, numPartitions=2)
    return df.selectExpr("1L dataset_id", f"xxhash64(id) & {U32_MAX} value")


@pytest.mark.usefixtures("either_join")
def test_band_summaries_are_exact_at_cell_boundaries(spark):
    rng = random.Random(9)
    cells = [*range(130), *range(CELL - 66, CELL)]
    values = [cell * CELL + offset for cell in cells for offset in (0, 1, 1, CELL - 1)]
    endpoint_cells_by_dataset = [
        [0],
        [1],
        [63],
        [15, 16, 62, 64],
        [CELL - 1],
        cells[::3],
        cells[:62],
        cells,
    ]

    rows, lookups, expected = [], [], []
    for dataset_id, endpoint_cells in enumerate(endpoint_cells_by_dataset):
        rows += [(dataset_id, value) for value in values]
        endpoints = [
            cell * CELL + offset for cell in endpoint_cells for offset in (0, 1, 2)
        ]
        for low in endpoints:
            high = rng.choice(endpoints) - 1
            matches = [value for value in values if low <= value <= high]
            expected.append((len(lookups), len(matches), *summary(matches)))
            lookups.append((len(lookups), dataset_id, low, high))
        matches = [value for value in values if value >= endpoints[0]]
        expected.append((len(lookups), len(matches), *summary(matches)))
        lookups.append((len(lookups), dataset_id, endpoints[0], None))

    df = make_df(spark, rows, "dataset_id bigint, value bigint")
    assert (
        collect_sorted(summarize_bands(df, make_df(spark, lookups, "value_lookups")))
        == expected
    )


def test_handles_invalid_values_null_keys_and_duplicate_lookups(spark):
    rows = [
        (1, 5),
        (1, 5),
        (1, U32_MAX),
        (1, None),
        (1, -1),
        (1, 2**32),
        (2, None),
        (None, 7),
    ]
    unbounded_lookups = [
        (lookup_id, dataset_id, None, None)
        for lookup_id, dataset_id in enumerate([1, 2, 3, None])
    ]
    lookups_df = make_df(
        spark, [*unbounded_lookups * 2, (None, 1, 5, 5)], "value_lookups"
    )
    bands_df = summarize_bands(
        make_df(spark, rows, "dataset_id bigint, value bigint"), lookups_df
    )
    assert collect_sorted(bands_df) == [
        (0, 3, U32_MAX + 10, 5, U32_MAX),
        (1, 0, *summary([])),
        (2, 0, *summary([])),
        (None, 2, 10, 5, 5),
    ]


def test_values_far_from_endpoints_are_aggregated_before_shuffle(spark, spread_values):
    lookups_df = make_df(
        spark, [(1, 1, None, 10**9), (2, 1, 10**9 + 1, None)], "value_lookups"
    )
    with work_of(spark) as metrics:
        bands = summarize_bands(spread_values, lookups_df).collect()
    assert sum(band.value_count for band in bands) == SPREAD_VALUES
    assert metrics["shuffleWriteBytes"] < 2 * SPREAD_VALUES


def test_shuffle_bytes_per_value_are_bounded_with_dense_endpoints(spark, spread_values):
    dense_df = spread_values.selectExpr(
        "dataset_id", f"{2**31} + value % {256 * CELL} value"
    )
    lower_bounds = [2**31 + cell * CELL for cell in range(256)]
    lookups_df = make_df(
        spark, [(low, 1, low, low + CELL - 1) for low in lower_bounds], "value_lookups"
    )
    with work_of(spark) as metrics:
        bands = summarize_bands(dense_df, lookups_df).collect()
    assert sum(band.value_count for band in bands) == SPREAD_VALUES
    assert metrics["shuffleWriteBytes"] < 45 * SPREAD_VALUES
