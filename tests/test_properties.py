"""Property-based tests of executor-side helpers, checked against Python integer arithmetic."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadbyte.operators.neighbours import (
    compute_absolute_diffs,
    get_span_boundaries,
    sum_adjacent_pairs,
)
from quadbyte.operators.uniformity import count_set_bits
from quadbyte.sources import arrow
from quadbyte.sources.datasource import PackedReader
from quadbyte.sources.spans import SpanBatch
from tests.helpers import U32_MAX, pack, summary

VALUES = st.lists(
    st.sampled_from([0, 2**31, U32_MAX]) | st.integers(0, U32_MAX), max_size=12
)
SPANS = st.lists(st.tuples(st.integers(0, 2**45), VALUES), min_size=1, max_size=6)


def make_span_batch(spans):
    return SpanBatch(
        keys={"span": pa.array(range(len(spans)))},
        first_idx=np.array([first_idx for first_idx, _ in spans]),
        counts=np.array([len(values) for _, values in spans]),
        values=np.array([value for _, values in spans for value in values], np.uint32),
    )


@given(SPANS)
def test_spans_are_aggregated_independently(spans):
    batch = make_span_batch(spans)
    summaries = zip(*batch.summary(batch.values).values())
    abs_diff_sums = sum_adjacent_pairs(batch, compute_absolute_diffs(batch.values))
    results = zip(spans, summaries, abs_diff_sums, count_set_bits(batch), strict=True)
    for (_, values), span_summary, abs_diff_sum, bit_counts in results:
        assert span_summary == summary(values)
        assert abs_diff_sum == sum(
            abs(second - first) for first, second in pairwise(values)
        )
        assert list(bit_counts) == [
            sum(value >> bit & 1 for value in values) for bit in range(32)
        ]


@given(SPANS)
def test_span_boundaries_and_packed_bytes_match_input(spans):
    batch = make_span_batch(spans)
    boundaries = get_span_boundaries(batch)
    for name, idx in (("first_value", 0), ("last_value", -1)):
        assert boundaries[name].to_pylist() == [
            values[idx] if values else None for _, values in spans
        ]
    assert batch.packed(batch.values)["data"].to_pylist() == [
        pack(values) for _, values in spans
    ]


@given(SPANS, st.integers(1, 7))
def test_split_preserves_positions_and_respects_page_boundaries(spans, page_size):
    batch = make_span_batch(spans).cut(page_size)
    expected = [
        (span_id, first_idx + offset)
        for span_id, (first_idx, values) in enumerate(spans)
        for offset in range(len(values))
    ]
    assert (
        list(zip(batch.keys_of(batch.owners())["span"].to_pylist(), batch.positions()))
        == expected
    )
    assert all(batch.first_idx % page_size + batch.counts <= page_size)

    span_indices, positions = batch.locate(np.arange(len(batch.values)))
    assert (list(span_indices), list(positions)) == (
        list(batch.owners()),
        list(batch.positions()),
    )


@given(st.lists(st.binary(max_size=5), min_size=1), st.integers(0, 4))
def test_data_buffer_respects_array_slice_offset(values, offset):
    for dtype in (pa.binary(), pa.large_binary()):
        assert arrow.get_data_buffer(pa.array(values, dtype)[offset:]) == b"".join(
            values[offset:]
        )


@pytest.fixture(scope="module")
def counting_folder(tmp_path_factory):
    """Write files of varying length that together contain the values 0 to 29."""
    folder = tmp_path_factory.mktemp("counting")
    for file_id, (start, end) in enumerate(pairwise(accumulate([0, 1, 0, 17, 4, 8]))):
        (folder / str(file_id)).write_bytes(
            pack(range(start, end)) + bytes(file_id % 4)
        )
    return str(folder)


@given(st.sets(st.integers(0, 35)), st.integers(1, 40))
def test_adjacent_ranges_read_each_record_once(
    counting_folder, split_points, records_per_task
):
    rows = []
    for start, end in pairwise(sorted({0, 35, *split_points})):
        options = {
            "start": 4 * start,
            "end": 4 * end,
            "partition_bytes": 4 * records_per_task,
        }
        options |= {"path": counting_folder, "on_partial": "drop"}
        reader = PackedReader(options, ["idx", "value"])
        for partition in reader.partitions():
            partition_rows = [
                row for batch in reader.read(partition) for row in batch.to_pylist()
            ]
            assert len(partition_rows) <= records_per_task
            rows += partition_rows
    assert rows == [{"idx": idx, "value": idx} for idx in range(30)]
