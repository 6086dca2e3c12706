"""Running aggregates over groups that are too large for a single window partition.

``sum(x) OVER (PARTITION BY key ORDER BY position)`` processes all rows of a key in one task. This
module splits each key into buckets of adjacent positions, windows each bucket independently, and
combines the result with the carry (the aggregate of all preceding buckets). Carries are computed
recursively from one row per bucket.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadbyte.functions.integers import to_exact_decimal
from quadbyte.workspace import materialize, task_count


class PrefixAggregate(NamedTuple):
    """An associative aggregate, in the three forms that :func:`with_prefix_aggregates` needs."""

    total: Callable[[str, Sequence[str]], Column]
    """Aggregate a column over a whole bucket, given the ordering columns."""

    before: Callable[[str, WindowSpec], Column]
    """Aggregate a column over the preceding rows of an ordered window."""

    combine: Callable[[Column, Column], Column]
    """Combine the result of the preceding buckets with the result within a bucket."""


def _over_preceding_rows(aggregate: Column, window: WindowSpec) -> Column:
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


SUM = PrefixAggregate(
    total=lambda name, _: F.sum(name),
    before=lambda name, window: F.coalesce(
        _over_preceding_rows(F.sum(name), window), F.lit(0)
    ),
    combine=lambda carry, local: carry + local,
)

# For sums that fit in 64 bits within a bucket but may overflow across buckets.
DECIMAL_SUM = SUM._replace(total=lambda name, _: to_exact_decimal(F.sum(name)))

MIN = PrefixAggregate(
    total=lambda name, _: F.min(name),
    before=lambda name, window: _over_preceding_rows(F.min(name), window),
    combine=F.least,
)

MAX = PrefixAggregate(
    total=lambda name, _: F.max(name),
    before=lambda name, window: _over_preceding_rows(F.max(name), window),
    combine=F.greatest,
)

# The next non-null value in the following rows. The column must increase with the sort order.
NEXT = MIN._replace(
    before=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window)
)

# The sum over all rows of a key, repeated on each row.
KEY_TOTAL = SUM._replace(
    before=lambda name, window: F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ),
    combine=lambda carry, _: carry,
)


class BucketedRows(NamedTuple):
    """A DataFrame with its key, ordering and nested bucket columns (finest level first)."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    buckets: Sequence[str]

    @property
    def group(self) -> list[str]:
        """The columns that identify one bucket of one key."""
        return [*self.keys, *self.buckets]

    def window(self) -> WindowSpec:
        """Return the ordered window over one bucket."""
        return Window.partitionBy(*self.group).orderBy(*self.order)


def bucket_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    bits: int,
    bounds: tuple[int | None, int | None] | None = None,
    upper_level_bits: int | None = None,
) -> BucketedRows:
    """Bucket rows by the high bits of an integer column that is unique within each key.

    Levels are added until the top level also fits, so no window partition exceeds ``2**bits`` rows
    regardless of how the positions are distributed. ``upper_level_bits`` overrides ``bits`` for the
    levels that contain only bucket totals. ``bounds`` are the minimum and maximum position; if
    omitted, they are computed by scanning the column.
    """
    low, high = bounds or df.agg(F.min(position_col), F.max(position_col)).first()
    bucket_cols = {}
    shift = 0
    while low is not None and (high >> shift) - (low >> shift) >= 1 << bits:
        shift += bits
        bits = upper_level_bits or bits
        bucket_cols[f"_bucket_{shift}"] = F.shiftright(
            F.col(position_col).cast("long"), shift
        )
    return BucketedRows(
        df.withColumns(bucket_cols), keys, [position_col], list(bucket_cols)
    )


def bucket_by_range(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> BucketedRows:
    """Bucket rows with Spark's range partitioner, for sort keys such as names or sparse offsets.

    Partition boundaries can change between evaluations, so the bucket assignment is materialized.
    """
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), *keys, *order_cols
    )
    bucketed_df = materialize(
        partitioned_df.withColumn("_bucket", F.spark_partition_id())
    )
    return BucketedRows(bucketed_df, keys, order_cols, ["_bucket"])


def with_prefix_aggregates(
    source: BucketedRows,
    lookup_df: DataFrame | None = None,
    /,
    **outputs: tuple[PrefixAggregate, str],
) -> DataFrame:
    """Add columns that aggregate the preceding rows with the same key.

    Each keyword argument maps an output column to its aggregate and input column, for example
    ``start_byte=(SUM, "size")``. The bucket columns and their partitioning are preserved.

    ``lookup_df`` must have at most one row per key and is inner-joined to filter the keys and add
    its columns. It is joined through the carries to avoid reshuffling the rows by key alone.
    """
    window = source.window()
    local_df = source.rows.withColumns(
        {name: agg.before(column, window) for name, (agg, column) in outputs.items()}
    )

    # The window already partitions and sorts the rows as a sort-merge join requires.
    if not source.buckets:
        return (
            local_df
            if lookup_df is None
            else local_df.join(lookup_df.hint("merge"), source.group)
        )

    totals_df = source.rows.groupBy(*source.group).agg(
        *(
            agg.total(column, source.order).alias(name)
            for name, (agg, column) in outputs.items()
        )
    )
    carry_names = {name: f"_carry_{name}" for name in outputs}
    carry_df = with_prefix_aggregates(
        BucketedRows(totals_df, source.keys, source.buckets[:1], source.buckets[1:]),
        lookup_df,
        **{name: (agg, name) for name, (agg, _) in outputs.items()},
    )
    joined_df = local_df.join(
        carry_df.withColumnsRenamed(carry_names).hint("merge"), source.group
    )
    combined_cols = {
        name: agg.combine(F.col(carry_names[name]), F.col(name))
        for name, (agg, _) in outputs.items()
    }
    return joined_df.withColumns(combined_cols).drop(*carry_names.values())
