"""Test that estimates stay within their documented error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadbyte.operators import estimates
from quadbyte.plans import file_statistics, value_statistics
from quadbyte.plans.common import DATASETS_SQL, VALID_SQL
from quadbyte.sources.reader import file_spans, locate_named_files
from tests.helpers import collect_sorted, run_sql, make_spans


def collect_values_by_key(tables, key, source):
    query = f"SELECT {key}, list(value) FROM {source} GROUP BY {key}"
    return dict(run_sql(tables, f"WITH {VALID_SQL}, {DATASETS_SQL} {query}")[1])


def assert_percentiles(result_df, values):
    sorted_values = sorted(values)
    rows = collect_sorted(result_df)
    assert [row[0] for row in rows] == (list(range(1, 100)) if values else [])
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    for pct, count, value in rows:
        lower_rank = bisect_left(sorted_values, value)
        upper_rank = bisect_right(sorted_values, value)
        assert count == len(sorted_values)
        assert lower_rank < upper_rank
        assert (
            lower_rank - estimates.RANK_ERROR * count <= count * pct / 100 <= upper_rank
        )


def assert_frequent(result_df, values_by_dataset):
    rows_by_key = {(row.dataset_id, row.value): row for row in result_df.collect()}
    for dataset_id, values in values_by_dataset.items():
        for value, count in Counter(values).items():
            if row := rows_by_key.pop((dataset_id, value), None):
                assert count >= 0.005 * len(values)
                assert abs(row.count_estimate - count) <= 0.001 * len(values)
                assert row.dataset_count == len(values)
            else:
                assert count < 0.01 * len(values)
    assert not rows_by_key


def test_sampled_totals(spark, tables):
    values_by_file = collect_values_by_key(tables, "file_id", "records")
    rows = collect_sorted(file_statistics.estimate_total_from_sample(spark, tables))
    assert [row[0] for row in rows] == sorted(values_by_file)
    for file_id, count, sample_size, estimate in rows:
        values = values_by_file[file_id]
        assert (count, sample_size) == (len(values), min(len(values), 1024))
        tolerance = (
            0 if count == sample_size else 0.11 * count * (max(values) - min(values))
        )
        assert estimate == pytest.approx(sum(values), rel=1e-12, abs=tolerance)


def test_sample_is_drawn_from_entire_file(spark):
    values = [0] * 45_000 + [1000] * 5000
    estimate = estimates.estimate_totals(make_spans(spark, {1: values}, 777)).first()
    assert estimate.estimated_total == pytest.approx(sum(values), rel=0.3)


def test_seek_based_estimate_matches_full_scan_estimate(spark, tmp_path):
    for name, num_records in (("long", 5000), ("short", 3), ("empty", 0)):
        (tmp_path / name).write_bytes(
            random.Random(num_records).randbytes(4 * num_records + 1)
        )
    files_df = locate_named_files(spark, str(tmp_path))
    seek_estimates = collect_sorted(estimates.estimate_file_totals(files_df))
    assert [row[:3] for row in seek_estimates] == [
        ("long", 5000, 1024),
        ("short", 3, 3),
    ]
    assert seek_estimates == collect_sorted(
        estimates.estimate_totals(file_spans(files_df))
    )


def test_distinct_estimates(spark, tables):
    values_by_dataset = collect_values_by_key(tables, "dataset_id", "sequences")
    distinct_values = {
        value for values in values_by_dataset.values() for value in values
    }
    rows = collect_sorted(file_statistics.approx_distinct_values(spark, tables))
    assert [row[:2] for row in rows] == sorted(
        (key, len(values)) for key, values in values_by_dataset.items()
    )
    for dataset_id, _, dataset_estimate, global_estimate in rows:
        assert dataset_estimate == pytest.approx(
            len(set(values_by_dataset[dataset_id])), rel=0.05, abs=2
        )
        assert global_estimate == pytest.approx(len(distinct_values), rel=0.05, abs=2)


def test_percentiles(spark, tables):
    file_values = collect_values_by_key(tables, "file_id", "records").values()
    result_df = file_statistics.approx_quantiles(spark, tables)
    assert_percentiles(result_df, [value for values in file_values for value in values])


def test_percentiles_of_heavily_downsampled_skewed_values(spark):
    rng = random.Random(7)
    values = [int(2 ** rng.uniform(0, 32)) for _ in range(200_000)] + [77] * 100_000
    spans_df = make_spans(spark, {1: values}, 70_001)
    assert_percentiles(estimates.approx_quantiles(spans_df, range(1, 100)), values)


def test_frequent_values(spark, tables):
    result_df = value_statistics.frequent_values(spark, tables)
    assert_frequent(result_df, collect_values_by_key(tables, "dataset_id", "valid"))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 100 == 0, 1)
        .when(id_col % 250 == 1, 2)
        .when(id_col >= 295_000, 3)
        .otherwise(id_col + 10)
    )
    columns = {"dataset_id": F.lit(1), "value": value_col}
    df = spark.range(300_000, numPartitions=24).withColumns(columns)
    assert_frequent(
        estimates.frequent_values(df), {1: df.toArrow()["value"].to_pylist()}
    )
