"""Jobs that write new packed files: exports, imports, compaction, sorting and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.operators import files
from quadbyte.operators.byte_order import judge_byte_order, reverse_byte_order
from quadbyte.operators.catalog import (
    dataset_folder,
    dataset_sequences,
    file_path,
    store_files,
)
from quadbyte.operators.export import (
    SHARD_RECORDS,
    export_datasets,
    page_digests,
    write_shards,
)
from quadbyte.operators.imports import LAYOUTS, import_files
from quadbyte.operators.records import filter_valid_values
from quadbyte.operators.sorting import sort_spans
from quadbyte.plans.common import (
    DATASETS_SQL,
    PACKED_MD5_SQL,
    RECORDS_SQL,
    SUMMARY_SQL,
    VALID_SQL,
    load_all_spans,
    cast_totals_to_string,
)
from quadbyte.sources.blocks import block_spans, selected_block_spans
from quadbyte.sources.tables import load_table
from quadbyte.sources.versions import replacing
from quadbyte.sources.writer import write_spans
from quadbyte.workspace import materialize, output_folder

CHECK_PAGE_BYTES = 4096


def write_u32be(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export each dataset's integers as a packed file, and return a digest of every page."""
    values_df = load_table(spark, tables, "int_values")
    exported_df = export_datasets(values_df, output_folder(spark, output, "export"))
    return page_digests(exported_df, ["dataset_id"], CHECK_PAGE_BYTES)


EXPORTED_PAGES_SQL = f"""
WITH {VALID_SQL},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset_id ORDER BY idx) - 1) // 1024 AS page_no
    FROM valid
)
SELECT dataset_id, page_no, 4 * count(*) AS size_bytes, {PACKED_MD5_SQL} AS md5_hex
FROM paged
GROUP BY dataset_id, page_no
"""


def export_value_sequence(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all valid integers as one sequence in the ``u32be`` format, and read it back."""
    output_dir = output_folder(spark, output, "sequence")
    files.write_u32be(
        filter_valid_values(load_table(spark, tables, "int_values")),
        output_dir,
        order_by="idx",
    )
    return files.scan_u32be(spark, output_dir, with_index=True)


VALUE_SEQUENCE_SQL = f"""
WITH {VALID_SQL} SELECT row_number() OVER (ORDER BY valid.idx) - 1 AS idx, value FROM valid
"""


def compact_dataset_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    shard_records: int = SHARD_RECORDS,
) -> DataFrame:
    """Compact each dataset's files into equal-sized shards, with one directory per dataset."""
    sequences = dataset_sequences(
        load_table(spark, tables, "data_files"),
        load_table(spark, tables, "file_blocks"),
    )
    with replacing(output_folder(spark, output, "compacted")) as version_dir:
        shards_df = write_shards(
            sequences, ["dataset_id"], dataset_folder(version_dir), shard_records
        )
    return cast_totals_to_string(shards_df)


DATASET_SHARDS_SQL = f"""
WITH {DATASETS_SQL}
SELECT dataset_id, idx // 16384 AS shard_no, count(*) AS record_count,
       {PACKED_MD5_SQL} AS md5_hex, {SUMMARY_SQL}
FROM sequences
GROUP BY dataset_id, shard_no
"""


def sort_packed_values(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    shard_records: int = SHARD_RECORDS,
) -> DataFrame:
    """Globally sort all records in ascending order and write them as equal-sized shards."""
    sorted_spans = sort_spans(load_all_spans(spark, tables))
    with replacing(output_folder(spark, output, "sorted")) as version_dir:
        shards_df = write_shards(
            sorted_spans, [], F.lit(f"{version_dir}/"), shard_records
        )
    return cast_totals_to_string(shards_df)


SORTED_SHARDS_SQL = f"""
WITH {RECORDS_SQL}
SELECT idx // 16384 AS shard_no, count(*) AS record_count, {PACKED_MD5_SQL} AS md5_hex,
       {SUMMARY_SQL}
FROM (SELECT value, row_number() OVER (ORDER BY value) - 1 AS idx FROM records)
GROUP BY shard_no
"""


def repair_byte_order(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect little-endian files and write big-endian copies of them."""
    blocks_df = load_table(spark, tables, "file_blocks")
    byte_order_df = materialize(judge_byte_order(block_spans(blocks_df)))
    swapped_spans_df = selected_block_spans(
        blocks_df, byte_order_df.filter("swapped").select("file_id")
    )
    with replacing(output_folder(spark, output, "repaired")) as version_dir:
        write_spans(
            reverse_byte_order(swapped_spans_df), ["file_id"], file_path(version_dir)
        )
    return cast_totals_to_string(byte_order_df)


BYTE_ORDER_SQL = f"""
WITH {RECORDS_SQL},
readings AS (
    SELECT file_id, idx, value AS big,
           value % 256 * 16777216 + value // 256 % 256 * 65536
               + value // 65536 % 256 * 256 + value // 16777216 AS little
    FROM files LEFT JOIN records USING (file_id)
),
steps AS (
    SELECT file_id, abs(big - lag(big) OVER in_file) AS big_step,
           abs(little - lag(little) OVER in_file) AS little_step
    FROM readings
    WINDOW in_file AS (PARTITION BY file_id ORDER BY idx)
),
verdicts AS (
    SELECT file_id, count(*) >= 16 AND sum(big_step) > 4 * sum(little_step) AS swapped
    FROM steps
    GROUP BY file_id
)
SELECT file_id, swapped, count(value) AS record_count, {SUMMARY_SQL}
FROM (SELECT *, if(swapped, little, big) AS value FROM readings JOIN verdicts USING (file_id))
GROUP BY file_id, swapped
"""


def convert_layouts_to_packed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Import files labelled as text or other integer layouts, rejecting invalid uint32 values."""
    output_dir = output_folder(spark, output, "imported")
    labels_df = load_table(spark, tables, "file_labels").filter(
        F.col("layout").isin(*LAYOUTS)
    )
    blocks_df = load_table(spark, tables, "file_blocks")
    received_df = store_files(
        blocks_df, f"{output_dir}/received", files=labels_df.select("file_id", "layout")
    )
    return cast_totals_to_string(import_files(received_df, output_dir))


IMPORTED_FILES_SQL = rf"""
WITH {RECORDS_SQL},
labelled AS (
    SELECT * FROM files JOIN file_labels USING (file_id)
    WHERE layout IN ('u32be', 'u32le', 'u64be', 'text')
),
split AS (
    SELECT file_id, layout,
           CASE layout
               WHEN 'text' THEN regexp_split_to_array(
                   regexp_replace(digits, '..', ':\0', 'g'), ':(2C|20|09|0D|0A)')
               WHEN 'u64be' THEN regexp_extract_all(digits, '.{{1,16}}')
               ELSE regexp_extract_all(digits, '.{{1,8}}') END AS items
    FROM labelled
),
items AS (
    SELECT file_id, place,
           CASE WHEN layout = 'text' THEN
                    if(regexp_full_match(item, '(:3[0-9])+'), replace(item, ':3', ''), NULL)
                WHEN length(item) <> if(layout = 'u64be', 16, 8) THEN NULL
                WHEN layout = 'u32le' THEN '0x' || item[7:8] || item[5:6] || item[3:4] || item[1:2]
                ELSE '0x' || item END AS number
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM split)
    WHERE item <> ''
),
judged AS (
    SELECT file_id, value, count(value) OVER (PARTITION BY file_id ORDER BY place) AS position
    FROM (SELECT *, TRY_CAST(number AS UINTEGER)::BIGINT AS value FROM items)
)
SELECT file_id, count(value) AS record_count, count(position) - count(value) AS rejected_count,
       {SUMMARY_SQL}, coalesce(sum(position::HUGEINT * value), 0)::VARCHAR AS weighted_total
FROM labelled LEFT JOIN judged USING (file_id)
GROUP BY file_id
"""
