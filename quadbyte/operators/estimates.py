"""Approximate aggregates with stated error bounds, for when exact results are too expensive."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.sizes import records_for_bytes
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.operators.ranks import weighted_quantiles
from quadbyte.operators.records import filter_valid_values
from quadbyte.sources import arrow
from quadbyte.sources.blocks import locate_block_records, fetch_spans
from quadbyte.sources.spans import Columns, SpanBatch, map_spans, span_values
from quadbyte.workspace import materialize

SAMPLE_SIZE = 1024
RANK_ERROR = 0.0005
MIN_SUPPORT = 0.01

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

# Per-task sketches are first merged in this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("merger")


def _sample_positions(seed: int, record_count: int, sample_size: int) -> np.ndarray:
    """Sample sorted positions uniformly without replacement; return all of them for a small file."""
    if record_count <= sample_size:
        return np.arange(record_count)
    return np.sort(
        np.random.default_rng(seed % 2**64).choice(
            record_count, sample_size, replace=False
        )
    )


def _sample_positions_by_span(
    seeds: pa.Array,
    file_records: pa.Array,
    first_idx: np.ndarray,
    counts: np.ndarray,
    sample_size: int,
) -> list[np.ndarray]:
    """Return the sampled positions in each span. Consecutive spans of a file reuse one sample."""
    samples = []
    for start, end in arrow.split_at_markers(
        arrow.changes([seeds, file_records], len(counts))
    ):
        positions = _sample_positions(
            seeds[start].as_py(), file_records[start].as_py(), sample_size
        )
        span_starts = first_idx[start:end]
        lows, highs = np.searchsorted(
            positions, [span_starts, span_starts + counts[start:end]]
        ).tolist()
        samples += (positions[low:high] for low, high in zip(lows, highs))
    return samples


def _with_file_seeds(df: DataFrame, seed: int) -> DataFrame:
    """Drop rows of files with no records; add the record count and a per-file ``seed``."""
    record_count = records_for_bytes(F.col("size_bytes"))
    file_seed = F.xxhash64("file_id", F.lit(seed).cast("long"))
    return df.filter(record_count > 0).withColumns(
        {"records": record_count, "seed": file_seed}
    )


def _extrapolate_totals(samples: DataFrame) -> DataFrame:
    sample_size = F.sum("record_count")
    estimate = F.sum("total") * (F.col("records") / sample_size)
    file_estimates = samples.groupBy("file_id", "records").agg(sample_size, estimate)
    return file_estimates.toDF(
        "file_id", "record_count", "sample_size", "estimated_total"
    )


def estimate_totals(
    spans: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate each file's sum from a sample of its records.

    Sample positions are determined by the seed and the file's id and length. Each task computes
    which of them fall in its spans, so sampling needs no shuffle and is reproducible.
    """

    def sample_batch(batch: SpanBatch) -> Columns:
        samples = _sample_positions_by_span(
            batch.keys["seed"],
            batch.keys["records"],
            batch.first_idx,
            batch.counts,
            sample_size,
        )
        counts = np.array([len(positions) for positions in samples])
        indices = np.concatenate(samples) + np.repeat(
            batch.starts() - batch.first_idx, counts
        )
        sample = SpanBatch(batch.keys, batch.first_idx, counts, batch.values[indices])
        return {
            **batch.keys,
            "record_count": counts,
            "total": sample.sum(sample.values),
        }

    keys = ["file_id", "records", "seed"]
    schema = "record_count bigint, total bigint"
    return _extrapolate_totals(
        map_spans(_with_file_seeds(spans, seed), keys, sample_batch, schema)
    )


def sampled_spans(
    blocks: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return the spans of only the blocks that :func:`estimate_totals` samples from."""

    @F.arrow_udf("boolean")
    def is_sampled(
        seeds: pa.Array, file_records: pa.Array, first_idx: pa.Array, counts: pa.Array
    ) -> pa.Array:
        samples = _sample_positions_by_span(
            seeds, file_records, first_idx.to_numpy(), counts.to_numpy(), sample_size
        )
        return pa.array([len(positions) > 0 for positions in samples], pa.bool_())

    block_ranges = locate_block_records(blocks)
    sampled = _with_file_seeds(block_ranges, seed).filter(
        is_sampled("seed", "records", "first_idx", "record_count")
    )
    return fetch_spans(blocks, sampled.select(*block_ranges.columns))


def estimate_file_totals(
    files: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Compute :func:`estimate_totals` for located files, reading only the sampled records."""

    @F.arrow_udf("array<bigint>")
    def sample_positions_udf(seeds: pa.Array, file_records: pa.Array) -> pa.Array:
        pairs = zip(seeds.to_pylist(), file_records.to_pylist())
        return pa.array([_sample_positions(*pair, sample_size) for pair in pairs])

    start_byte = F.col("first_idx") * RECORD_BYTES
    record_spans = (
        _with_file_seeds(files, seed)
        .withColumn("sample", sample_positions_udf("seed", "records"))
        .withColumn("first_idx", F.explode("sample"))
        .withColumns({"start_byte": start_byte, "end_byte": start_byte + RECORD_BYTES})
    )
    return _extrapolate_totals(summarize_spans(record_spans, ["file_id", "records"]))


def distinct_sketches(spans: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Return ``record_count`` and a mergeable HyperLogLog ``sketch`` of each key's values."""
    return (
        span_values(spans, [key], with_index=False)
        .groupBy(key, _merge_bucket())
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"),
        )
        .groupBy(key)
        .agg(
            F.sum("records").alias("record_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its ``distinct_estimate`` and the merged ``overall_estimate``."""
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).scalar()
    estimates = {
        "distinct_estimate": F.hll_sketch_estimate("sketch"),
        "overall_estimate": overall,
    }
    return sketches.withColumns(estimates).drop("sketch")


def approx_quantiles(
    spans: DataFrame, percents: Sequence[int], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate percentiles of all records, with a relative rank error of at most ``rank_error``.

    Each batch is sorted and downsampled to every k-th record, weighted by the number of records it
    represents. The rank error per batch is below k, so the bound is deterministic.
    """

    def downsample(batch: SpanBatch) -> Columns:
        size = len(batch.values)
        ranks = np.arange(size, 0, -max(1, int(size * rank_error)))[::-1]
        return {
            "value": np.sort(batch.values)[ranks - 1],
            "weight": np.diff(ranks, prepend=0),
        }

    samples = materialize(
        map_spans(spans, [], downsample, "value bigint, weight bigint")
    )
    quantiles = weighted_quantiles(
        samples.withColumn("pool", F.lit("all")), "pool", percents
    )
    return quantiles.select("pct", F.col("size").alias("record_count"), "value")


def frequent_values(df: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Find the values that make up at least ``min_support`` of their dataset, in a single pass.

    Values below half of ``min_support`` are never reported. Spark's frequent-items sketch is sized
    to keep its error under a tenth of ``min_support``, and the cutoff lies midway between
    ``min_support / 2`` and ``min_support``.
    """
    max_items_tracked = F.lit(int(30 / min_support))
    top_k = F.lit(int(2 / min_support))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    dataset_sketches = (
        filter_valid_values(df)
        .groupBy("dataset_id", _merge_bucket())
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("dataset_id")
        .agg(F.sum("values").alias("dataset_count"), merged_sketch.alias("sketch"))
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return dataset_sketches.select(
        "dataset_id",
        F.inline(top_items).alias("value", "count_estimate"),
        "dataset_count",
    ).filter(F.col("count_estimate") >= F.col("dataset_count") * (0.75 * min_support))
