"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Scaling from ``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the rows, all to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.llm.columns import unwrap_row, wrap_row
from quadbyte.parallel.prefix import SUM, BucketedRows, with_prefix_aggregates
from quadbyte.sources.versions import replacing
from quadbyte.workspace import qualify_path, task_count

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, using about ``ln(num_shards)`` jumps per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> 33) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is treated as a regular key.

    Keys are hashed as strings, so widening an id column's type does not change shard assignments.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of the whole row. This shuffles each shard deterministically and lets
    tasks number it in parallel, even if all its rows have the same key. Rows with equal keys share
    a shard, and duplicate rows get separate slots. Existing ``shard`` and ``slot`` columns are
    overwritten. Empty input produces an empty result.
    """
    sharded_df = df.select(wrap_row(), shard_of(F.col(key), num_shards).alias("shard"))
    sharded_df = sharded_df.withColumns(
        {"draw": F.xxhash64(F.col("row").cast("string")), "one": F.lit(1)}
    )
    sharded_df = sharded_df.withColumn(
        "part", F.pmod("draw", F.lit(task_count(df.sparkSession)))
    )
    numbered_df = with_prefix_aggregates(
        BucketedRows(sharded_df, ["shard"], ["draw"], ["part"]), slot=(SUM, "one")
    )
    return unwrap_row(numbered_df, "shard", "slot")


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when the shard count increases."""
    assignments_df = df.select(
        wrap_row(),
        shard_of(F.col(key), num_shards).alias("shard"),
        shard_of(F.col(key), new_num_shards).alias("grown_shard"),
    )
    return unwrap_row(
        assignments_df.filter("shard != grown_shard"), "shard", "grown_shard"
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Publish the result of :func:`assign_shards` as a Parquet table partitioned by shard."""
    sharded_df = assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    )
    with replacing(qualify_path(df.sparkSession, output_dir)) as version_path:
        sharded_df.write.partitionBy("shard").parquet(version_path)
