"""Convert between a column of integers and a column of four-byte records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import is_u32, is_whole_record, try_decode, try_encode


def decode_u32be(
    df: DataFrame, col: str = "record", on_invalid: str = "error"
) -> DataFrame:
    """Replace the binary column ``col`` with its decoded ``value``, preserving nulls.

    A record that is not exactly four bytes long fails the job. With ``on_invalid="flag"`` it
    becomes null instead, and a new ``status`` column holds ``ok``, ``absent`` or ``bad_length``.
    """
    record = F.col(col)
    status = record_status(record)
    error_message = F.format_string(
        "A record has %d bytes instead of 4", F.length(record)
    )
    return _convert(
        df, col, "value", try_decode(record), status, error_message, on_invalid
    )


def encode_u32be(
    df: DataFrame, col: str = "value", on_invalid: str = "error"
) -> DataFrame:
    """Replace the integer column ``col`` with its encoded ``record``, preserving nulls.

    A value outside the unsigned 32-bit range fails the job. With ``on_invalid="flag"`` it becomes
    null instead, and a new ``status`` column holds ``ok``, ``absent`` or ``out_of_range``.
    """
    value = F.col(col)
    status = _status(value, is_u32(value), "out_of_range")
    error_message = F.format_string("%d does not fit 32 unsigned bits", value)
    return _convert(
        df, col, "record", try_encode(value), status, error_message, on_invalid
    )


def drop_partial_records(df: DataFrame, col: str = "record") -> DataFrame:
    """Keep the rows whose ``col`` is exactly one record."""
    return df.filter(is_whole_record(F.col(col)))


def filter_valid_values(df: DataFrame, col: str = "value") -> DataFrame:
    """Keep the rows whose ``col`` is in the unsigned 32-bit range."""
    return df.filter(is_u32(F.col(col)))


def record_status(record: Column) -> Column:
    """Return a record's validation status: ``ok``, ``absent`` or ``bad_length``."""
    return _status(record, is_whole_record(record), "bad_length")


def _status(source: Column, is_valid: Column, invalid_status: str) -> Column:
    return (
        F.when(source.isNull(), "absent").when(is_valid, "ok").otherwise(invalid_status)
    )


def _convert(
    df: DataFrame,
    source_col: str,
    target_col: str,
    converted: Column,
    status: Column,
    error_message: Column,
    on_invalid: str,
) -> DataFrame:
    other_cols = [name for name in df.columns if name != source_col]
    if on_invalid == "flag":
        return df.select(
            *other_cols, status.alias("status"), converted.alias(target_col)
        )
    if on_invalid == "error":
        error_expr = F.when(F.col(source_col).isNotNull(), F.raise_error(error_message))
        return df.select(
            *other_cols, F.coalesce(converted, error_expr).alias(target_col)
        )
    raise ValueError(f"on_invalid must be 'error' or 'flag', not {on_invalid!r}")
