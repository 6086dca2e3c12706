"""Shared job helpers for loading input and formatting results, and reference SQL fragments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quadbyte.sources.blocks import block_spans
from quadbyte.sources.tables import load_table


def cast_totals_to_string(df: DataFrame) -> DataFrame:
    """Cast decimal totals to strings, since many clients read high-precision decimals as floats."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.col(name).cast("string") for name in decimal_cols})


def load_all_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Load the record spans of every file in ``file_blocks``."""
    return block_spans(load_table(spark, tables, "file_blocks"))


# CTE ``valid``: the rows of int_values whose value is in the unsigned 32-bit range.
VALID_SQL = "valid AS (SELECT * FROM int_values WHERE value BETWEEN 0 AND 4294967295)"

# CTEs ``files`` (file_id, digits, size_bytes) and ``records`` (file_id, idx, value).
RECORDS_SQL = """
files AS (
    SELECT file_id, string_agg(hex(payload), '' ORDER BY block_no) AS digits,
           sum(octet_length(payload))::BIGINT AS size_bytes
    FROM (SELECT DISTINCT file_id, block_no, payload FROM file_blocks)
    GROUP BY file_id
),
records AS (
    SELECT file_id, generate_subscripts(words, 1) - 1 AS idx,
           ('0x' || unnest(words))::BIGINT AS value
    FROM (SELECT file_id, regexp_extract_all(digits, '.{8}') AS words FROM files)
)"""

# Adds the CTEs ``members`` (each dataset's files) and ``sequences`` (their records, in order).
DATASETS_SQL = f"""{RECORDS_SQL},
members AS (SELECT * FROM data_files WHERE left(file_name, 1) NOT IN ('_', '.')),
sequences AS (
    SELECT dataset_id, file_id, value,
           row_number() OVER (
               PARTITION BY dataset_id ORDER BY encode(file_name), file_id, records.idx
           ) - 1 AS idx
    FROM members JOIN records USING (file_id)
)"""

# CTE ``feed``: feed_records deduplicated to one row per position, with a null ``value`` for
# records that are not exactly 4 bytes.
FEED_SQL = """
feed AS (
    SELECT DISTINCT *,
           CASE WHEN octet_length(record) = 4 THEN ('0x' || hex(record))::BIGINT END AS value
    FROM feed_records
)"""

# Computes the sum, minimum and maximum of ``value``.
SUMMARY_SQL = """
    coalesce(sum(value), 0)::VARCHAR AS total,
    coalesce(min(value), 4294967296) AS min_value,
    coalesce(max(value), 0) AS max_value"""

# Computes the MD5 of the packed bytes of ``value``, ordered by ``idx``.
PACKED_MD5_SQL = (
    "upper(md5(unhex(string_agg(lpad(hex(value), 8, '0'), '' ORDER BY idx))))"
)
