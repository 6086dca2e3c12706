"""Jobs that encode, decode and summarize the integers and records stored in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.operators import aggregates, records
from quadbyte.plans.common import (
    FEED_SQL,
    SUMMARY_SQL,
    VALID_SQL,
    cast_totals_to_string,
)
from quadbyte.sources.tables import load_table
from quadbyte.sources.versions import write_table
from quadbyte.workspace import output_folder

CHUNK_BYTES = 1024


def decode_u32be(spark: SparkSession, tables: str) -> DataFrame:
    """Decode and deduplicate feed records, flagging any that are not four bytes long."""
    feed = load_table(spark, tables, "feed_records").select("idx", "record")
    return records.decode_u32be(feed, on_invalid="flag").distinct()


DECODED_RECORDS_SQL = f"""
WITH {FEED_SQL}
SELECT idx,
       CASE WHEN record IS NULL THEN 'absent' WHEN value IS NULL THEN 'bad_length'
            ELSE 'ok' END AS status,
       value
FROM feed
"""


def encode_u32be(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each integer as a record, flagging null and out-of-range values."""
    encoded = records.encode_u32be(
        load_table(spark, tables, "int_values"), on_invalid="flag"
    )
    return encoded.select("idx", "status", F.hex("record").alias("record_hex"))


ENCODED_VALUES_SQL = """
SELECT idx,
       CASE WHEN value IS NULL THEN 'absent' WHEN value BETWEEN 0 AND 4294967295 THEN 'ok'
            ELSE 'out_of_range' END AS status,
       CASE WHEN status = 'ok' THEN lpad(hex(value), 8, '0') END AS record_hex
FROM int_values
"""


def drop_partial_records(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the feed's complete records and silently drop the rest."""
    complete_records = records.drop_partial_records(
        load_table(spark, tables, "feed_records")
    )
    return complete_records.select(
        "idx", "dataset_id", F.hex("record").alias("record_hex")
    )


WHOLE_RECORDS_SQL = """
SELECT idx, dataset_id, hex(record) AS record_hex FROM feed_records WHERE octet_length(record) = 4
"""


def exact_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Sum all integers, of any size or sign, without overflow."""
    return cast_totals_to_string(
        aggregates.exact_sum(load_table(spark, tables, "int_values"))
    )


EXACT_SUM_SQL = """
SELECT count(value) AS value_count, coalesce(sum(value), 0)::VARCHAR AS total FROM int_values
"""


def global_min(spark: SparkSession, tables: str) -> DataFrame:
    """Find the minimum unsigned 32-bit value."""
    return aggregates.global_min(load_table(spark, tables, "int_values"))


GLOBAL_MIN_SQL = f"WITH {VALID_SQL} SELECT min(value) AS min_value FROM valid"


def global_max(spark: SparkSession, tables: str) -> DataFrame:
    """Find the maximum unsigned 32-bit value."""
    return aggregates.global_max(load_table(spark, tables, "int_values"))


GLOBAL_MAX_SQL = f"WITH {VALID_SQL} SELECT max(value) AS max_value FROM valid"


def summarize(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact sum, minimum and maximum of all unsigned 32-bit values."""
    return cast_totals_to_string(
        aggregates.summarize(load_table(spark, tables, "int_values"))
    )


VALUE_SUMMARY_SQL = f"""
WITH {VALID_SQL}
SELECT count(*) AS value_count, (SELECT count(*) FROM int_values) - count(*) AS ignored_count,
       {SUMMARY_SQL}
FROM valid
"""


def summarize_chunks(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one mergeable summary per fixed-size byte range of the integers."""
    chunks = aggregates.summarize_chunks(
        load_table(spark, tables, "int_values"), chunk_bytes
    )
    stored_chunks = write_table(chunks, output_folder(spark, output, "chunk-summaries"))
    return cast_totals_to_string(stored_chunks.drop("value_count"))


CHUNK_SUMMARIES_SQL = f"""
WITH {VALID_SQL}
SELECT idx >> 8 AS chunk_id, 4 * min(idx) AS start_byte, 4 * max(idx) + 4 AS end_byte,
       {SUMMARY_SQL}
FROM valid
GROUP BY chunk_id
"""


def summary_pyramid(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write hierarchical rollups of the integers, from single chunks up to a global summary."""
    levels = aggregates.summary_pyramid(
        load_table(spark, tables, "int_values"), chunk_bytes
    )
    return cast_totals_to_string(
        write_table(levels, output_folder(spark, output, "pyramid"))
    )


SUMMARY_PYRAMID_SQL = f"""
WITH {VALID_SQL},
nodes AS (
    SELECT level_no::INTEGER AS level_no, idx >> 8 >> (2 * level_no) AS node_id,
           count(*) AS value_count, {SUMMARY_SQL}
    FROM (SELECT *, unnest(range(29)) AS level_no FROM valid WHERE idx >= 0)
    GROUP BY ALL
),
single_node_levels AS (SELECT level_no FROM nodes GROUP BY level_no HAVING count(*) = 1)
SELECT * FROM nodes WHERE level_no <= (SELECT min(level_no) FROM single_node_levels)
"""


def running_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each dataset's running sum, minimum and maximum at every position."""
    return cast_totals_to_string(
        aggregates.running_summary(load_table(spark, tables, "int_values"))
    )


RUNNING_SUMMARY_SQL = f"""
WITH {VALID_SQL}
SELECT idx, dataset_id, (sum(value) OVER so_far)::VARCHAR AS running_total,
       min(value) OVER so_far AS running_min, max(value) OVER so_far AS running_max
FROM valid
WINDOW so_far AS (PARTITION BY dataset_id ORDER BY idx)
"""
