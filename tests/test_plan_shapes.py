"""Tests for the physical plan properties that determine whether a job scales."""

import random
import re

import pytest

from quadbyte.operators.estimates import estimate_totals, sampled_spans
from quadbyte.plans import file_statistics, files, reports, value_statistics, values
from quadbyte.sources.blocks import block_spans
from quadbyte.sources.tables import load_table
from tests.helpers import NOON, split_into_blocks, work_of, write_tables

PAYLOAD_BYTES = 2**23


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_summary_scans_one_column_and_shuffles_one_row_per_task(
    spark, sample_tables, plan_of
):
    plan = plan_of(values.summarize(spark, sample_tables))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<value:bigint>"]
    assert re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"]


def test_value_range_filter_is_pushed_down(spark, sample_tables, plan_of):
    plan = plan_of(value_statistics.value_moments(spark, sample_tables), "formatted")
    assert "GreaterThanOrEqual(value,0), LessThanOrEqual(value,4294967295)" in plan


def test_long_file_is_shuffled_once_by_bucket(spark, tmp_path, plan_of):
    tables = write_tables(
        tmp_path, file_blocks=split_into_blocks(1, bytes(64), [4], step=10**6)
    )
    plan = plan_of(file_statistics.serial_correlation(spark, tables), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    (partitioning,) = [
        args for columns, args in exchanges if re.search("payload|data#", columns)
    ]
    assert "_bucket" in partitioning


@pytest.mark.parametrize(
    "job",
    [
        value_statistics.value_band_summaries,
        reports.audit_chunk_coverage,
        values.running_summary,
    ],
    ids=lambda job: job.__name__,
)
def test_range_queries_avoid_quadratic_joins_and_python_udfs(
    spark, sample_tables, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(job(spark, sample_tables))
    )


@pytest.fixture(scope="module")
def long_file(tmp_path_factory):
    """Write tables with one 8 MiB file of random bytes and many range requests for it."""
    rng = random.Random(14)
    starts = [4 * rng.randrange(PAYLOAD_BYTES // 4) for _ in range(500)]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        data_files=[(1, 1, "long", None, NOON)],
        file_blocks=split_into_blocks(
            1, rng.randbytes(PAYLOAD_BYTES), [16_383], step=100
        ),
        range_requests=[
            (i, 1, start, start + 50_000) for i, start in enumerate(starts)
        ],
    )


@pytest.mark.parametrize("job", [files.summarize_byte_ranges, files.file_sizes])
def test_payloads_are_shuffled_once(spark, long_file, job):
    with work_of(spark) as metrics:
        job(spark, long_file).collect()
    assert 1 < metrics["shuffleWriteBytes"] / PAYLOAD_BYTES < 1.2


def test_only_sampled_blocks_are_shuffled(spark, long_file):
    blocks_df = load_table(spark, long_file, "file_blocks")
    with work_of(spark) as metrics:
        estimates = estimate_totals(sampled_spans(blocks_df, 32), 32).collect()
    assert metrics["shuffleWriteBytes"] / PAYLOAD_BYTES < 0.1
    assert estimates == estimate_totals(block_spans(blocks_df), 32).collect()


def test_requests_for_one_file_are_distributed_across_tasks(spark, long_file, plan_of):
    plan = plan_of(files.summarize_byte_ranges(spark, long_file), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    partitionings = [args for columns, args in exchanges if "request_id" in columns]
    assert partitionings and all(
        "_salt" in args or "request_id" in args for args in partitionings
    )
