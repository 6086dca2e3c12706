"""Split rows with skewed workloads into slices distributed evenly across partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.integers import ceil_div, quotient
from quadbyte.workspace import task_count


def distribute_slices(
    df: DataFrame,
    start: str,
    end: str,
    slice_size: int,
    num_partitions: int | None = None,
    base_partition: Column | None = None,
) -> DataFrame:
    """Split each row's interval ``[start, end)`` at multiples of ``slice_size``, one row per slice.

    ``start`` and ``end`` name non-negative columns, which are replaced with each slice's bounds.
    An empty interval yields one empty slice. Long intervals are distributed across partitions
    before being exploded, so no single task has to generate all of their slices. Partitions are
    assigned consecutively from ``base_partition``, which defaults to a hash of the row.

    Rows are sorted within each partition so that task retries are deterministic.
    """
    num_partitions = num_partitions or task_count(df.sparkSession)
    base_partition = F.hash(*df.columns) if base_partition is None else base_partition
    first_slice = quotient(F.col(start), slice_size)
    num_slices = F.greatest(ceil_div(F.col(end), slice_size) - first_slice, F.lit(1))
    fanout = F.least(num_slices, F.lit(num_partitions))
    partition_offset = F.col("_lane")
    slice_idx = F.col("_slice")
    partition_slices = F.sequence(
        first_slice + quotient(num_slices * partition_offset, fanout),
        first_slice + quotient(num_slices * (partition_offset + 1), fanout) - 1,
    )
    slice_bounds = {
        start: F.greatest(start, slice_idx * slice_size),
        end: F.least(end, (slice_idx + 1) * slice_size),
    }
    return (
        df.withColumn("_lane", F.explode(F.sequence(F.lit(0).cast("long"), fanout - 1)))
        .repartitionById(
            num_partitions,
            F.pmod(base_partition + partition_offset, F.lit(num_partitions)).cast(
                "int"
            ),
        )
        .sortWithinPartitions(*df.columns)
        .withColumn("_slice", F.explode(partition_slices))
        .select(
            *(slice_bounds.get(name, F.col(name)).alias(name) for name in df.columns)
        )
    )
