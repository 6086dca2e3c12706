"""Span operators return the same results regardless of span boundaries and input order."""

import random

import pytest

from quadbyte.operators import (
    anomalies,
    byte_order,
    estimates,
    layouts,
    sequences,
    uniformity,
)
from quadbyte.operators.copies import verify_copies
from quadbyte.operators.ranges import summarize_ranges
from quadbyte.operators.sorting import sort_spans, unused_ranges
from quadbyte.sources.reader import file_spans, locate_files
from quadbyte.sources.spans import span_values
from tests.helpers import (
    NOON,
    U32_MAX,
    split_into_blocks,
    make_df,
    pack,
    collect_sorted,
    make_spans,
    summary,
)

RNG = random.Random(6)
FILES = {
    1: [RNG.getrandbits(32) for _ in range(300)] + [0] * 30 + [U32_MAX] * 7,
    2: [value << 24 for value in range(100)],
    3: [9] * 25,
    4: [1],
    5: [],
}


def chunk_traits(spans):
    return anomalies.extract_chunk_features(
        spans.withColumn("dataset_id", spans.file_id), chunk_bytes=64
    )


def sampled_totals(spans):
    return estimates.estimate_totals(spans, sample_size=16)


@pytest.mark.parametrize(
    "operator",
    [
        sequences.locate_extremes,
        sequences.constant_runs,
        sequences.serial_correlation,
        byte_order.judge_byte_order,
        uniformity.value_histogram,
        uniformity.chi_square,
        uniformity.bit_balance,
        layouts.layout_features,
        chunk_traits,
        sampled_totals,
    ],
    ids=lambda operator: operator.__name__,
)
def test_results_are_independent_of_span_size(spark, tmp_path, operator):
    for file_id, values in FILES.items():
        (tmp_path / str(file_id)).write_bytes(pack(values))
    paths = [(file_id, str(tmp_path / str(file_id))) for file_id in FILES]
    whole_file_spans = file_spans(
        locate_files(make_df(spark, paths, "file_id bigint, path string"))
    )
    assert collect_sorted(operator(make_spans(spark, FILES, 3))) == collect_sorted(
        operator(whole_file_spans)
    )


def test_summarize_ranges_is_exact_for_every_range(spark):
    values = FILES[1][:70]
    ranges = [(start, end) for start in range(72) for end in range(start, 72)]
    requests = [
        (request_id, 1, 4 * start, 4 * end)
        for request_id, (start, end) in enumerate(ranges)
    ]
    blocks_df = make_df(
        spark, split_into_blocks(1, pack(values), [21, 0, 2]) * 2, "file_blocks"
    )
    summaries_df = summarize_ranges(
        blocks_df, make_df(spark, requests, "range_requests"), page_records=3
    )
    assert collect_sorted(summaries_df) == [
        (request_id, "ok", len(values[start:end]), *summary(values[start:end]))
        for request_id, (start, end) in enumerate(ranges)
    ]


@pytest.fixture
def tiny_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 3)
    yield
    spark.conf.unset(conf_key)


@pytest.mark.usefixtures("tiny_batches")
def test_sort_spans_preserves_duplicates_in_skewed_data(spark):
    files = {**FILES, 6: [7] * 500}
    sorted_spans = sort_spans(make_spans(spark, files, 11), slice_records=16)
    expected = sorted(value for values in files.values() for value in values)
    assert collect_sorted(span_values(sorted_spans, [])) == list(enumerate(expected))
    assert max(len(span.data) for span in sorted_spans.collect()) == 64


def test_unused_ranges_ranks_gaps_within_and_between_buckets(spark):
    used_values = sorted(
        {*range(0, 2**32, 2**17), U32_MAX} - {2**17 * step for step in (1, 4, 9, 10)}
    )
    gaps = [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip(used_values, used_values[1:])
    ]
    largest_gaps = sorted(gaps, key=lambda gap: -gap[2])[:10]
    ranked_df = unused_ranges(make_spans(spark, {1: used_values}, 5000), places=10)
    assert collect_sorted(ranked_df) == [
        (rank, *gap) for rank, gap in enumerate(largest_gaps, 1)
    ]


def test_verify_copies_handles_many_copies_of_one_source(spark):
    source = FILES[1][:40]
    files = {
        100: source,
        **{idx: [*source[:idx], 1, *source[idx + 1 :]] for idx in range(40)},
    }
    catalog_df = make_df(
        spark, [(idx, 1, "copy", 100, NOON) for idx in range(40)], "data_files"
    )
    result_df = verify_copies(catalog_df, make_spans(spark, files, 5), page_records=8)
    assert collect_sorted(result_df) == [
        (idx, "different", 1, idx, False) for idx in range(40)
    ]
