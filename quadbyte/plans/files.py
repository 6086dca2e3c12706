"""Jobs that assemble received blocks into files, then list their sizes, summarize or scan them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.functions.sizes import bytes_to_gib
from quadbyte.functions.summary import SUMMARY_COLUMNS
from quadbyte.operators.catalog import (
    scan_datasets,
    store_datasets,
    store_files,
    summarize_datasets,
)
from quadbyte.operators.convert import RecordStore
from quadbyte.operators.files import summarize_files
from quadbyte.operators.ranges import scan_ranges, summarize_ranges
from quadbyte.operators.resume import ResumableSummary
from quadbyte.plans.common import (
    DATASETS_SQL,
    RECORDS_SQL,
    SUMMARY_SQL,
    cast_totals_to_string,
)
from quadbyte.sources.tables import load_table
from quadbyte.sources.versions import write_table
from quadbyte.workspace import output_folder

RESUME_RANGE_BYTES = 4096

_FILE_SUMMARIES_SQL = f"""{RECORDS_SQL},
summaries AS (
    SELECT file_id, size_bytes, count(value) AS record_count, {SUMMARY_SQL}
    FROM files LEFT JOIN records USING (file_id)
    GROUP BY file_id, size_bytes
)"""

_RANGES_SQL = f"""{RECORDS_SQL},
requests AS (
    SELECT *,
           coalesce(start_byte >= 0 AND start_byte % 4 = 0 AND end_byte IS NOT NULL, false) AS ok
    FROM range_requests
),
ranges AS (
    SELECT request_id, idx, value
    FROM requests JOIN records USING (file_id)
    WHERE ok AND 4 * idx >= start_byte AND 4 * idx < end_byte
)"""


def _store_cataloged_files(
    spark: SparkSession, tables: str, output: str | None, in_order: bool = False
) -> DataFrame:
    catalog_df = load_table(spark, tables, "data_files")
    blocks_df = load_table(spark, tables, "file_blocks")
    output_dir = output_folder(spark, output, "datasets")
    return store_datasets(catalog_df, blocks_df, output_dir, in_order=in_order)


def _store_received_files(
    spark: SparkSession, tables: str, output: str | None
) -> DataFrame:
    blocks_df = load_table(spark, tables, "file_blocks")
    return store_files(blocks_df, output_folder(spark, output, "files"))


def summarize_file_strict(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each cataloged file's exact sum, minimum and maximum, rejecting truncated files."""
    summaries_df = summarize_files(
        _store_cataloged_files(spark, tables, output), ["file_id"], "strict"
    )
    return cast_totals_to_string(
        summaries_df.select("file_id", "status", *SUMMARY_COLUMNS)
    )


STRICT_FILE_SUMMARIES_SQL = f"""
WITH {_FILE_SUMMARIES_SQL}
SELECT file_id,
       CASE WHEN files.size_bytes IS NULL THEN 'missing'
            WHEN files.size_bytes % 4 <> 0 THEN 'truncated'
            ELSE 'ok' END AS status,
       total, min_value, max_value
FROM data_files
LEFT JOIN files USING (file_id)
LEFT JOIN (SELECT * FROM summaries WHERE size_bytes % 4 = 0) USING (file_id)
"""


def summarize_file(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each cataloged file's exact sum, min and max, dropping any trailing partial record."""
    summaries_df = summarize_files(
        _store_cataloged_files(spark, tables, output), ["file_id"], "parallel"
    )
    return cast_totals_to_string(summaries_df.drop("size_bytes"))


PARALLEL_FILE_SUMMARIES_SQL = f"""
WITH {_FILE_SUMMARIES_SQL}
SELECT file_id, if(size_bytes IS NULL, 'missing', 'ok') AS status, record_count,
       (size_bytes % 4)::INTEGER AS dropped_bytes, total, min_value, max_value
FROM data_files LEFT JOIN summaries USING (file_id)
"""


def file_sizes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List the size of every stored file, in bytes and GiB, without reading it."""
    size = F.col("size_bytes")
    existing_files_df = _store_cataloged_files(spark, tables, output).filter(
        size.isNotNull()
    )
    return existing_files_df.select(
        "file_id", "file_name", size, bytes_to_gib(size).alias("size_gib")
    )


FILE_SIZES_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_id, file_name, size_bytes, round_even(size_bytes / 1073741824, 2) AS size_gib
FROM data_files JOIN files USING (file_id)
"""


def summarize_dataset_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarize the files in each dataset's directory, and write the ``summaries`` table."""
    output_dir = output_folder(spark, output, "dataset-folders")
    files_df = _store_cataloged_files(spark, tables, f"{output_dir}/files")
    summaries_df = summarize_datasets(load_table(spark, tables, "datasets"), files_df)
    return cast_totals_to_string(write_table(summaries_df, f"{output_dir}/summaries"))


DATASET_SUMMARIES_SQL = f"""
WITH {DATASETS_SQL}
SELECT dataset_id, dataset_name,
       count(DISTINCT file_id) FILTER (size_bytes IS NOT NULL) AS file_count,
       count(DISTINCT file_id) FILTER (size_bytes IS NULL) AS missing_files,
       count(value) AS record_count, {SUMMARY_SQL}
FROM datasets
LEFT JOIN members USING (dataset_id)
LEFT JOIN files USING (file_id)
LEFT JOIN records USING (file_id)
GROUP BY dataset_id, dataset_name
"""


def scan_u32be(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    on_partial: str = "drop",
) -> DataFrame:
    """Read each dataset's directory as one ordered sequence of positions and values."""
    return scan_datasets(
        _store_cataloged_files(spark, tables, output, in_order=True), on_partial
    )


DATASET_SEQUENCES_SQL = (
    f"WITH {DATASETS_SQL} SELECT dataset_id, idx, file_id, value FROM sequences"
)


def scan_u32be_range(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read the records in the byte ranges specified in ``range_requests``."""
    requests_df = load_table(spark, tables, "range_requests")
    return scan_ranges(_store_received_files(spark, tables, output), requests_df)


RANGE_RECORDS_SQL = f"WITH {_RANGES_SQL} SELECT * FROM ranges"


def summarize_byte_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact sum, minimum and maximum of each byte range in ``range_requests``."""
    requests_df = load_table(spark, tables, "range_requests")
    return cast_totals_to_string(
        summarize_ranges(load_table(spark, tables, "file_blocks"), requests_df)
    )


RANGE_SUMMARIES_SQL = f"""
WITH {_RANGES_SQL},
answers AS (
    SELECT request_id, count(value) AS record_count, {SUMMARY_SQL}
    FROM requests JOIN files USING (file_id) LEFT JOIN ranges USING (request_id)
    WHERE ok
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN NOT ok THEN 'invalid' WHEN total IS NULL THEN 'missing' ELSE 'ok' END AS status,
       record_count, total, min_value, max_value
FROM requests LEFT JOIN answers USING (request_id)
"""


def resume_file_summaries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarize all files in two runs: the first stops halfway and the second resumes from there."""
    output_dir = output_folder(spark, output, "resumed")
    files_df = _store_received_files(spark, tables, f"{output_dir}/files")

    def create_job() -> ResumableSummary:
        return ResumableSummary(
            files_df, f"{output_dir}/store", RESUME_RANGE_BYTES, installments=2
        )

    create_job().run(stop_after=1)
    return cast_totals_to_string(create_job().file_summaries())


def convert_packed_to_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load all files into a table of positions and values, quarantining trailing partial records."""
    output_dir = output_folder(spark, output, "converted")
    files_df = _store_received_files(spark, tables, f"{output_dir}/files")
    store = RecordStore(spark, output_dir)
    store.load(files_df)
    return cast_totals_to_string(store.report(files_df))


LOADED_FILES_SQL = f"""
WITH {RECORDS_SQL},
loaded AS (
    SELECT file_id, count(*) AS row_count, sum((idx + 1)::HUGEINT * value) AS weighted
    FROM records
    GROUP BY file_id
)
SELECT file_id, coalesce(row_count, 0) AS row_count,
       coalesce(weighted, 0)::VARCHAR AS weighted_total,
       nullif(right(digits, 2 * (size_bytes % 4)), '') AS fragment_hex
FROM files LEFT JOIN loaded USING (file_id)
"""
