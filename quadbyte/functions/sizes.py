"""Conversions between GiB, bytes and records."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BYTES
from quadbyte.functions.integers import quotient

MIB = 2**20
GIB = 2**30
RECORDS_PER_GIB = GIB // RECORD_BYTES


def is_valid_size(size_gib: Column) -> Column:
    """Tell whether a size is finite and not negative. Spark orders NaN above infinity."""
    return (size_gib >= 0) & (size_gib < math.inf)


def require_valid_size(size_gib: float) -> None:
    """Raise ``ValueError`` if the size is negative or not finite."""
    if not 0 <= size_gib < math.inf:
        raise ValueError(f"The size must be finite and not negative, not {size_gib}")


def records_for_gib(size_gib: Column) -> Column:
    """Convert a size in GiB to a count of complete records."""
    return F.floor(size_gib * RECORDS_PER_GIB)


def records_for_bytes(size_bytes: Column) -> Column:
    """Convert a size in bytes to a count of complete records."""
    return quotient(size_bytes, RECORD_BYTES)


def bytes_to_gib(size_bytes: Column) -> Column:
    """Convert bytes to GiB, rounded half-even to two decimal places."""
    return F.bround(size_bytes / GIB, 2)
