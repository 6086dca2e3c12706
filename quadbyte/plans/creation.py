"""Jobs that generate the random data specified in ``create_requests``."""

from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators.create import create_and_verify, create_files
from quadbyte.operators.generate import generate_requested
from quadbyte.plans.common import SUMMARY_SQL, cast_totals_to_string
from quadbyte.sources.tables import load_table
from quadbyte.workspace import output_folder

_DRAWS_SQL = """
wanted AS (
    SELECT request_id, coalesce(salt, 42) AS salt, floor(size_gib * 268435456)::BIGINT AS size
    FROM create_requests
    WHERE isfinite(size_gib) AND size_gib >= 0
),
draws AS (
    SELECT request_id, idx, ('0x' || left(md5(salt || ':' || idx), 8))::BIGINT AS value
    FROM (SELECT request_id, salt, unnest(range(size)) AS idx FROM wanted)
)"""


def generate_u32(spark: SparkSession, tables: str) -> DataFrame:
    """Generate reproducible random values for each request, one row per value."""
    return generate_requested(load_table(spark, tables, "create_requests"))


GENERATED_VALUES_SQL = f"WITH {_DRAWS_SQL} SELECT * FROM draws"


def create_packed_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create a file of random records for each requested name, and report its size and sum."""
    requests_df = load_table(spark, tables, "create_requests")
    return cast_totals_to_string(
        create_files(requests_df, output_folder(spark, output, "created"))
    )


def create_and_summarize(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create a file per request, summarize it in both modes, and fail on any mismatch."""
    requests_df = load_table(spark, tables, "create_requests")
    return cast_totals_to_string(
        create_and_verify(requests_df, output_folder(spark, output, "verified"))
    )


CREATED_FILE_SUMMARIES_SQL = f"""
WITH {_DRAWS_SQL}
SELECT request_id, 4 * count(value) AS size_bytes, {SUMMARY_SQL}
FROM wanted LEFT JOIN draws USING (request_id)
GROUP BY request_id
"""
