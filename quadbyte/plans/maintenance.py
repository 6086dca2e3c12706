"""Jobs that keep stored tables up to date: daily loads and late-arriving corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators.daily_load import DailyLoad
from quadbyte.operators.fixes import ChunkSummaryTable, ValueTable
from quadbyte.plans.common import FEED_SQL, SUMMARY_SQL, cast_totals_to_string
from quadbyte.plans.values import CHUNK_BYTES
from quadbyte.sources.tables import load_table
from quadbyte.workspace import output_folder

_CORRECTED_SQL = """
latest AS (
    SELECT * FROM value_fixes
    QUALIFY row_number() OVER (PARTITION BY idx ORDER BY fixed_at DESC, fix_id DESC) = 1
),
corrected AS (
    SELECT idx, dataset_id, value, 'kept' AS origin FROM int_values ANTI JOIN latest USING (idx)
    UNION ALL
    SELECT idx, dataset_id, value, if(idx IN (SELECT idx FROM int_values), 'updated', 'inserted')
    FROM latest
    WHERE NOT is_delete
)"""


def load_feed_daily(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the feed incrementally, and return daily counts and running summaries per dataset.

    The feed is landed once, partitioned by day. A backfill run processes all days except the last.
    A second run resumes from the stored state, as a nightly run would, and reads only the last day.
    """
    output_dir = output_folder(spark, output, "daily")
    backfill = DailyLoad(spark, output_dir)
    backfill.land(load_table(spark, tables, "feed_records"))
    if days := backfill.landed_days():
        backfill.run(through=days[-1] - timedelta(1))
    nightly_load = DailyLoad(spark, output_dir)
    nightly_load.run()
    return cast_totals_to_string(nightly_load.summaries())


DAILY_SUMMARIES_SQL = f"""
WITH {FEED_SQL}
SELECT dataset_id, load_date, count(value) AS accepted, count(*) - count(value) AS rejected,
       coalesce(sum(sum(value)) OVER so_far, 0)::VARCHAR AS total,
       coalesce(min(min(value)) OVER so_far, 4294967296) AS min_value,
       coalesce(max(max(value)) OVER so_far, 0) AS max_value
FROM (SELECT *, received_at::DATE AS load_date FROM feed)
GROUP BY dataset_id, load_date
WINDOW so_far AS (PARTITION BY dataset_id ORDER BY load_date)
"""


def apply_value_fixes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the integers into a table and merge in late-arriving updates, inserts and deletes."""
    table = ValueTable(spark, output_folder(spark, output, "values"))
    table.load(load_table(spark, tables, "int_values"))
    table.apply(load_table(spark, tables, "value_fixes"))
    return table.read()


CORRECTED_VALUES_SQL = f"WITH {_CORRECTED_SQL} SELECT * FROM corrected"


def refresh_chunk_summaries(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Store the integers' chunk summaries, then recompute only those affected by corrections."""
    values_df = load_table(spark, tables, "int_values")
    table = ChunkSummaryTable(
        spark, output_folder(spark, output, "chunk-summaries"), chunk_bytes
    )
    table.load(values_df)
    table.refresh(values_df, load_table(spark, tables, "value_fixes"))
    return cast_totals_to_string(table.read())


CORRECTED_CHUNK_SUMMARIES_SQL = f"""
WITH {_CORRECTED_SQL},
chunks AS (
    SELECT idx >> 8 AS chunk_id, count(*) AS value_count, {SUMMARY_SQL}
    FROM corrected
    WHERE value BETWEEN 0 AND 4294967295
    GROUP BY chunk_id
)
SELECT *, chunk_id IN (SELECT idx >> 8 FROM value_fixes) AS touched FROM chunks
"""
