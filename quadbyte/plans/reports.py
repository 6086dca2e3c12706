"""Jobs that merge and validate the byte-range summaries in ``chunk_reports``."""

from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators.reports import audit_coverage, merge_reports, validate_reports
from quadbyte.sources.tables import load_table

_EFFECTIVE_REPORTS_SQL = """
complete AS (
    SELECT * FROM chunk_reports
    WHERE total IS NOT NULL AND min_value IS NOT NULL AND max_value IS NOT NULL
),
counting AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY archive_id, chunk_id ORDER BY reported_at DESC, report_id DESC
    ) = 1
)"""

ARCHIVE_PROGRESS_SQL = f"""
WITH {_EFFECTIVE_REPORTS_SQL}
SELECT archive_id, count(report_id) AS chunk_count, count(*) - count(report_id) AS pending_chunks,
       coalesce(sum(total::VARCHAR::BIGNUM)::VARCHAR, '0') AS total,
       coalesce(min(min_value), 4294967296) AS min_value, coalesce(max(max_value), 0) AS max_value
FROM (SELECT DISTINCT archive_id, chunk_id FROM chunk_reports)
LEFT JOIN counting USING (archive_id, chunk_id)
GROUP BY archive_id
"""


def merge_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Merge worker reports into one summary per archive, deduplicating retried ranges."""
    return merge_reports(load_table(spark, tables, "chunk_reports")).drop(
        "pending_chunks"
    )


ARCHIVE_SUMMARIES_SQL = f"SELECT * EXCLUDE pending_chunks FROM ({ARCHIVE_PROGRESS_SQL})"


def validate_chunk_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Flag reports that are invalid for unsigned 32-bit records, and conflicting retries."""
    return validate_reports(load_table(spark, tables, "chunk_reports"))


REPORT_VERDICTS_SQL = f"""
WITH {_EFFECTIVE_REPORTS_SQL},
reports AS (SELECT DISTINCT *, (end_byte::HUGEINT - start_byte) // 4 AS n FROM chunk_reports),
versions AS (
    SELECT archive_id, chunk_id, count(DISTINCT (total, min_value, max_value)) AS triples
    FROM complete
    GROUP BY ALL
)
SELECT report_id,
       CASE WHEN start_byte < 0 OR start_byte % 4 <> 0 OR start_byte > end_byte THEN 'bad_range'
            WHEN total IS NULL OR min_value IS NULL OR max_value IS NULL THEN 'failed'
            WHEN n = 0 AND total = 0 AND min_value = 4294967296 AND max_value = 0 THEN 'ok'
            WHEN n > 0 AND min_value BETWEEN 0 AND max_value AND max_value <= 4294967295
                 AND total::HUGEINT BETWEEN (n - 1) * min_value + max_value
                                        AND (n - 1) * max_value + min_value THEN 'ok'
            ELSE 'impossible' END AS verdict,
       coalesce(triples > 1, false) AS disputed
FROM reports LEFT JOIN versions USING (archive_id, chunk_id)
"""


def audit_chunk_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Check that the reported ranges cover each archive's bytes exactly once."""
    return audit_coverage(load_table(spark, tables, "chunk_reports"))


ARCHIVE_COVERAGE_SQL = f"""
WITH {_EFFECTIVE_REPORTS_SQL},
usable AS (SELECT * FROM counting WHERE start_byte >= 0 AND start_byte < end_byte),
steps AS (
    SELECT archive_id, start_byte AS byte, 1 AS step FROM usable
    UNION ALL SELECT archive_id, end_byte, -1 FROM usable
    UNION ALL SELECT archive_id, 0, 0 FROM chunk_reports
),
stretches AS (
    SELECT archive_id, byte, lead(byte) OVER onward - byte AS size,
           sum(sum(step)) OVER onward AS depth
    FROM steps
    GROUP BY archive_id, byte
    WINDOW onward AS (PARTITION BY archive_id ORDER BY byte)
)
SELECT archive_id, max(byte) AS extent_bytes,
       coalesce(sum(size) FILTER (depth = 0), 0)::BIGINT AS gap_bytes,
       coalesce(sum(size) FILTER (depth > 1), 0)::BIGINT AS overlap_bytes,
       min(byte) FILTER (depth = 0 AND size > 0) AS first_gap_byte
FROM stretches
GROUP BY archive_id
"""
