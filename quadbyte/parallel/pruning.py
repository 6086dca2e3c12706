"""Prune scans of a sorted Parquet table to the ranges that may contain the given keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.parallel.joins import LookupTable

# Limits the number of covering ranges to roughly 2**_RANGE_BITS.
_RANGE_BITS = 6


def covering_ranges(
    rows: DataFrame, column: str, bounds: tuple[int | None, int | None] | None = None
) -> list[tuple[int, int]]:
    """Return a small set of tight, inclusive ranges covering all values of an integer column.

    ``bounds`` are the column's minimum and maximum; omitting them costs an extra scan.
    """
    low, high = bounds or rows.agg(F.min(column), F.max(column)).first()
    if low is None or high - low < 2**_RANGE_BITS:
        return [] if low is None else [(low, high)]
    bucket = F.shiftright(column, (high - low).bit_length() - _RANGE_BITS)
    ranges_df = rows.groupBy(bucket).agg(
        F.array(F.min(column), F.max(column)).alias("ends")
    )
    return sorted(map(tuple, ranges_df.agg(F.collect_list("ends")).first()[0]))


def build_range_filter(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Return a range predicate that Parquet can check against row group and page statistics."""
    return reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )


class KeyFilter:
    """Filters a DataFrame to the rows that match ``keys``, whose columns must be integers.

    Range predicates covering the keys are pushed down to the scan, and a semi join removes the
    false positives.
    """

    def __init__(self, keys: DataFrame):
        self.keys = LookupTable(keys.distinct(), keys.columns)
        self._near = [
            build_range_filter(name, covering_ranges(self.keys.rows, name))
            for name in keys.columns
        ]

    def __call__(self, rows: DataFrame) -> DataFrame:
        for range_filter in self._near:
            rows = rows.filter(range_filter)
        return self.keys.join_to(rows, "semi")
