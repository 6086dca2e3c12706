import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadbyte import (
    exact_sum,
    global_max,
    global_min,
    merge_summaries,
    summarize,
    summarize_chunks,
)
from quadbyte.functions.integers import covariance, join_digits, split_digits
from quadbyte.functions.summary import SUMMARY_SCHEMA
from quadbyte.operators.aggregates import summary_pyramid
from quadbyte.operators.moments import compute_clip_bounds
from tests.helpers import LONG_MAX, LONG_MIN, U32_MAX, make_df, collect_sorted, summary


def create_indexed_df(spark, values):
    return make_df(spark, enumerate(values), "idx bigint, value bigint")


@pytest.mark.parametrize("values", [[LONG_MAX] * 5 + [-1], [LONG_MIN] * 5 + [3], []])
def test_sum_is_exact_beyond_64_bits(spark, values):
    assert collect_sorted(exact_sum(create_indexed_df(spark, [*values, None]))) == [
        (len(values), sum(values))
    ]


def test_summary_skips_null_and_out_of_range_values(spark):
    values_df = create_indexed_df(spark, [1, None, 3, -1, U32_MAX + 1])
    assert collect_sorted(summarize(values_df)) == [(2, 3, 4, 1, 3)]
    assert collect_sorted(global_min(values_df)) == [(1,)]
    assert collect_sorted(global_max(values_df)) == [(3,)]


def test_summary_distinguishes_empty_input_from_zeros(spark):
    empty_df = create_indexed_df(spark, [])
    zeros_df = create_indexed_df(spark, [0, 0])
    assert collect_sorted(summarize(empty_df)) == [(0, 0, 0, 2**32, 0)]
    assert collect_sorted(summarize(empty_df, sentinels=False)) == [
        (0, 0, 0, None, None)
    ]
    assert collect_sorted(summarize(zeros_df, sentinels=False)) == [(2, 0, 0, 0, 0)]
    assert collect_sorted(merge_summaries(summarize(empty_df), sentinels=False)) == [
        (0, None, None)
    ]


def test_merged_total_does_not_overflow_int64(spark):
    large_summary = (2**31 * U32_MAX, U32_MAX, U32_MAX)
    partials_df = make_df(
        spark, [large_summary, large_summary, (7, 7, 7), summary([])], SUMMARY_SCHEMA
    )
    assert collect_sorted(merge_summaries(partials_df)) == [
        (18446744069414584327, 7, U32_MAX)
    ]


@pytest.mark.parametrize("chunk_bytes", [4, 60, 2**20])
def test_merged_chunk_summaries_match_global_summary(spark, chunk_bytes):
    values = random.Random(1).choices(range(2**32), k=100)
    chunks_df = summarize_chunks(create_indexed_df(spark, values), chunk_bytes)
    bounds = [
        (start, min(start + chunk_bytes, 400)) for start in range(0, 400, chunk_bytes)
    ]
    assert collect_sorted(chunks_df.select("start_byte", "end_byte")) == bounds
    assert collect_sorted(merge_summaries(chunks_df)) == [summary(values)]


@pytest.mark.parametrize("chunk_bytes", [0, -4, 6])
def test_rejects_non_positive_or_unaligned_chunk_size(spark, chunk_bytes):
    with pytest.raises(ValueError, match="positive multiple of 4"):
        summarize_chunks(create_indexed_df(spark, [1]), chunk_bytes)


@pytest.mark.parametrize(("positions", "top"), [([9], 0), ([4, 7], 1), ([15, 16], 3)])
def test_pyramid_stops_at_first_single_node_level(spark, positions, top):
    values_df = make_df(
        spark, [(idx, 1) for idx in positions], "idx bigint, value bigint"
    )
    assert (
        summary_pyramid(values_df, chunk_bytes=4).agg(F.max("level_no")).first()[0]
        == top
    )


def test_split_digits_sum_beyond_38_digits(spark):
    rng = random.Random(2)
    magnitudes = [
        10**digits - delta for digits in (20, 37, 38) for delta in (1, 10**20)
    ]
    groups = [
        rng.choices([*magnitudes, *(-magnitude for magnitude in magnitudes)], k=3)
        for _ in range(200)
    ]
    rows = [
        (group_id, number)
        for group_id, numbers in enumerate(groups)
        for number in numbers
    ]
    high, low = split_digits(F.col("number"))
    numbers_df = make_df(spark, rows, "id bigint, number decimal(38,0)")
    sums_df = numbers_df.groupBy("id").agg(join_digits(F.sum(high), F.sum(low)))
    assert collect_sorted(sums_df) == [
        (group_id, str(sum(numbers))) for group_id, numbers in enumerate(groups)
    ]


def test_variance_preserves_precision_for_trillions_of_near_equal_values(spark):
    count = 25 * 10**12
    total = count * U32_MAX - 1
    sum_squares = (count - 1) * U32_MAX**2 + (U32_MAX - 1) ** 2
    sums_df = make_df(
        spark,
        [(count, total, sum_squares)],
        "n bigint, s decimal(38,0), q decimal(38,0)",
    )
    variance = sums_df.select(
        covariance(sums_df.n, sums_df.s, sums_df.s, sums_df.q)
    ).first()[0]
    assert variance == pytest.approx((count - 1) / count**2, rel=1e-12, abs=0)


@given(st.lists(st.integers(0, 12) | st.integers(0, U32_MAX), min_size=1, max_size=40))
def test_clip_bounds_are_exact_at_three_standard_deviations(values):
    count = len(values)
    total = sum(values)
    sum_squares = sum(value**2 for value in values)

    def is_inlier(value):
        return (count * value - total) ** 2 <= 9 * (count * sum_squares - total**2)

    low, high = compute_clip_bounds(count, total, sum_squares, 3)
    assert [*map(is_inlier, (low - 1, low, high, high + 1))] == [
        False,
        True,
        True,
        False,
    ]
