"""Rank chunks (byte ranges) by how anomalous they are within their dataset.

Each chunk is described by a few features sensitive to corruption. A dataset's *profile* is the
median and a robust spread of each feature, and a chunk's score is its largest deviation from that
profile. A run of zeros is therefore an outlier in random data, but not in a dataset of zeros.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BITS, RECORD_BYTES, bytes_to_record_count
from quadbyte.functions.integers import quotient
from quadbyte.operators.layouts import is_text
from quadbyte.operators.neighbours import (
    SPAN_BOUNDARIES_SCHEMA,
    compute_absolute_diffs,
    get_span_boundaries,
    sum_adjacent_pairs,
    with_previous_value,
)
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.prefix import SUM, bucket_by_range, with_prefix_aggregates
from quadbyte.sources.spans import Columns, SpanBatch, map_spans

CHUNK_BYTES = 1024

# Each feature is normalized to [0, 1].
#   magnitude: bit length of the values; detects wrong byte order and wrong units
#   set_bits: fraction of bits set; detects fill patterns and stuck bits
#   text: fraction of records made of text characters; detects foreign content
#   repeats: fraction of records equal to the previous one; detects holes and stuck sources
#   step: bit length of the delta from the previous record; detects noise and misaligned bytes
CHUNK_FEATURES = ("magnitude", "set_bits", "text", "repeats", "step")

# Histogram resolution for each feature, and the lower bound on its spread.
_HISTOGRAM_BINS = 2000
_MIN_SPREAD = 0.01

# The distance from the median to a quartile of the normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _feature_sums(batch: SpanBatch, chunk_records: int) -> Columns:
    batch = batch.cut(chunk_records)
    diffs = compute_absolute_diffs(batch.values)
    return {
        **get_span_boundaries(batch),
        "magnitude": batch.sum(_bit_length(batch.values)),
        "set_bits": batch.sum(np.bitwise_count(batch.values)),
        "text": batch.sum(is_text(batch.values)),
        "repeats": sum_adjacent_pairs(batch, diffs == 0),
        "step": sum_adjacent_pairs(batch, _bit_length(diffs)),
    }


def extract_chunk_features(
    spans: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute features per file and chunk. ``fullness`` is below 1 for a partial last chunk."""
    chunk_records = bytes_to_record_count(chunk_bytes, "chunk_bytes")
    sums = map_spans(
        spans,
        ["dataset_id", "file_id"],
        partial(_feature_sums, chunk_records=chunk_records),
        ", ".join(
            [
                SPAN_BOUNDARIES_SCHEMA,
                *(f"{feature} bigint" for feature in CHUNK_FEATURES),
            ]
        ),
    )
    partials = with_previous_value(sums.filter(F.col("record_count") > 0), ["file_id"])

    boundary_diff = F.abs(F.col("first_value") - F.col("previous_value"))
    boundary_diff_bits = F.when(
        boundary_diff > 0, F.length(F.bin(boundary_diff))
    ).otherwise(0)
    record_count = F.sum("record_count")
    pair_count = F.greatest(record_count - F.count_if(boundary_diff.isNull()), F.lit(1))
    start_byte = quotient(F.col("first_idx"), chunk_records) * chunk_bytes
    return partials.groupBy(
        "dataset_id", "file_id", start_byte.alias("start_byte")
    ).agg(
        ((F.min("first_idx") + record_count) * RECORD_BYTES).alias("end_byte"),
        (record_count / chunk_records).alias("fullness"),
        (F.sum("magnitude") / record_count / RECORD_BITS).alias("magnitude"),
        (F.sum("set_bits") / record_count / RECORD_BITS).alias("set_bits"),
        (F.sum("text") / record_count).alias("text"),
        ((F.sum("repeats") + F.count_if(boundary_diff == 0)) / pair_count).alias(
            "repeats"
        ),
        (F.sum(F.col("step") + boundary_diff_bits) / pair_count / RECORD_BITS).alias(
            "step"
        ),
    )


def fit_profiles(chunks: DataFrame) -> DataFrame:
    """Return the median (``usual``) and ``spread`` of each feature (``trait``) per dataset.

    Quartiles come from a histogram of bounded size, weighted by bytes. The spread uses the quartile
    closer to the median, since corruption skews a feature one way and inflates that side.
    """
    size = (F.col("end_byte") - F.col("start_byte")).alias("size")
    quartiles = F.percentile("level", [0.25, 0.5, 0.75], F.col("size"))
    profiles = (
        chunks.unpivot(["dataset_id", size], list(CHUNK_FEATURES), "trait", "measure")
        .groupBy(
            "dataset_id",
            "trait",
            F.rint(F.col("measure") * _HISTOGRAM_BINS).alias("level"),
        )
        .agg(F.sum("size").alias("size"))
        .groupBy("dataset_id", "trait")
        .agg(quartiles.alias("quartiles"))
    )
    q1, median, q3 = (F.col("quartiles")[i] / _HISTOGRAM_BINS for i in range(3))
    spread = F.least(median - q1, q3 - median) / _QUARTILE_Z_SCORE
    return profiles.select(
        "dataset_id",
        "trait",
        median.alias("usual"),
        F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
    )


def score_chunks(chunks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each chunk by its most anomalous feature, with ``trait``, ``observed`` and ``usual``.

    Short chunks have higher sampling variance, so their scores are scaled down.
    """
    pivoted_profiles = (
        profiles.groupBy("dataset_id")
        .pivot("trait", list(CHUNK_FEATURES))
        .agg(F.max("usual").alias("usual"), F.max("spread").alias("spread"))
    )

    def score_feature(feature: str) -> Column:
        observed = F.col(feature)
        median = F.col(f"{feature}_usual")
        score = (
            F.abs(observed - median) / F.col(f"{feature}_spread") * F.sqrt("fullness")
        )
        return F.struct(
            score.alias("score"),
            F.lit(feature).alias("trait"),
            observed.alias("observed"),
            median.alias("usual"),
        )

    return (
        LookupTable(pivoted_profiles, ["dataset_id"])
        .join_to(chunks)
        .withColumn("worst", F.greatest(*map(score_feature, CHUNK_FEATURES)))
        .select("dataset_id", "file_id", "start_byte", "end_byte", "worst.*")
    )


def rank_chunks(scores: DataFrame) -> DataFrame:
    """Add ``place``, each chunk's 1-based rank within its dataset by descending score."""
    rows = scores.withColumns({"lead": -F.col("score"), "one": F.lit(1)})
    bucketed = bucket_by_range(rows, ["dataset_id"], ["lead", "file_id", "start_byte"])
    rank = (F.col("ahead") + 1).alias("place")
    ranked = with_prefix_aggregates(bucketed, ahead=(SUM, "one"))
    return ranked.select("dataset_id", rank, *scores.drop("dataset_id").columns)
