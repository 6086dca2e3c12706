"""Column expressions shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.sources.arrow import byte_lengths, get_data_buffer, list_column

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def seeded_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def wrap_row() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`wrap_row` and append ``extra_cols``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    row_cols = [
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in extra_cols
    ]
    return df.select(*row_cols, *extra_cols) if extra_cols else df.select("row.*")


def id_list(ids: Column | str) -> Column:
    """Convert packed token ids to an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        packed = packed.fill_null(b"")
        flat_ids = np.frombuffer(get_data_buffer(packed), TOKEN_ID_DTYPE).astype(
            np.int32
        )
        return list_column(flat_ids, byte_lengths(packed) // TOKEN_ID_DTYPE.itemsize)

    return unpack(ids)
