"""Record codec: each record is an unsigned 32-bit integer stored as four big-endian bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format constants: record width, NumPy dtype, number of possible values and maximum value.
RECORD_BYTES = 4
RECORD_BITS = 32
RECORD_DTYPE = ">u4"
DOMAIN_SIZE = 4294967296
U32_MAX = 4294967295


def is_u32(value: Column) -> Column:
    """Check whether an integer is in the unsigned 32-bit range."""
    return value.between(0, U32_MAX)


def is_whole_record(record: Column) -> Column:
    """Check whether a binary value is exactly one record long."""
    return F.length(record) == RECORD_BYTES


def try_decode(record: Column) -> Column:
    """Decode a record to an integer, or return null if it is not four bytes long."""
    return F.when(is_whole_record(record), F.conv(F.hex(record), 16, 10).cast("long"))


def try_encode(value: Column) -> Column:
    """Encode an integer as a record, or return null if it is out of range."""
    return F.when(is_u32(value), F.unhex(F.lpad(F.hex(value), 2 * RECORD_BYTES, "0")))


def swap_bytes(value: Column) -> Column:
    """Reverse the byte order of an unsigned 32-bit value."""
    record = try_encode(value)
    return try_decode(
        F.concat(*(F.substring(record, i, 1) for i in range(RECORD_BYTES, 0, -1)))
    )


def bytes_to_record_count(size_bytes: int, name: str) -> int:
    """Convert the size argument ``name`` to a record count; it must be a positive multiple of 4."""
    if size_bytes <= 0 or size_bytes % RECORD_BYTES:
        raise ValueError(
            f"{name} must be a positive multiple of {RECORD_BYTES}, not {size_bytes}"
        )
    return size_bytes // RECORD_BYTES
