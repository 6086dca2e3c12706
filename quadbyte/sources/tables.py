"""Input tables and their declared schemas.

Timestamps are UTC values stored as ``timestamp_ntz``, so the session time zone has no effect.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "datasets": "dataset_id bigint, dataset_name string",
    "data_files": (
        "file_id bigint, dataset_id bigint, file_name string, copy_of bigint, "
        "modified_at timestamp_ntz"
    ),
    "file_blocks": (
        "file_id bigint, block_no bigint, payload binary, is_last boolean, "
        "received_at timestamp_ntz"
    ),
    "file_labels": "file_id bigint, layout string, held_out boolean",
    "range_requests": "request_id bigint, file_id bigint, start_byte bigint, end_byte bigint",
    "create_requests": "request_id bigint, file_name string, size_gib double, salt bigint",
    "int_values": "idx bigint, dataset_id bigint, value bigint",
    "value_fixes": (
        "fix_id bigint, idx bigint, dataset_id bigint, value bigint, is_delete boolean, "
        "fixed_at timestamp_ntz"
    ),
    "value_lookups": "lookup_id bigint, dataset_id bigint, low_value bigint, high_value bigint",
    "feed_records": (
        "idx bigint, dataset_id bigint, record binary, produced_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "chunk_reports": (
        "report_id bigint, archive_id bigint, chunk_id bigint, start_byte bigint, "
        "end_byte bigint, total decimal(38,0), min_value bigint, max_value bigint, "
        "reported_at timestamp_ntz"
    ),
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the file or directory ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
