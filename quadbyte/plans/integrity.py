"""Jobs that detect missing, corrupt and mislabelled files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadbyte.operators import anomalies, layouts, sequences
from quadbyte.operators.catalog import audit_blocks, dataset_spans, store_files
from quadbyte.operators.copies import get_copy_and_source_ids, verify_copies
from quadbyte.operators.repeats import find_repeated_ranges
from quadbyte.plans.common import RECORDS_SQL, SUMMARY_SQL, load_all_spans
from quadbyte.sources.blocks import selected_block_spans
from quadbyte.sources.tables import load_table
from quadbyte.sources.versions import write_table
from quadbyte.workspace import materialize, output_folder

_log = logging.getLogger(__name__)


def audit_file_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Report which files are missing, unlisted, incomplete, truncated or empty."""
    return audit_blocks(
        load_table(spark, tables, "data_files"),
        load_table(spark, tables, "file_blocks"),
    )


FILE_AUDIT_SQL = """
WITH blocks AS (
    SELECT file_id, block_no, octet_length(payload) AS size, is_last, count(*) AS copies
    FROM file_blocks
    GROUP BY ALL
),
received AS (
    SELECT file_id, count(*) AS block_count, sum(copies - 1) AS repeats, sum(size) AS size,
           list(block_no ORDER BY block_no) AS numbers, last(is_last ORDER BY block_no) AS closed
    FROM blocks
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN numbers IS NULL THEN 'missing'
            WHEN file_name IS NULL THEN 'unlisted'
            WHEN numbers <> range(received.block_count) THEN 'gap'
            WHEN NOT closed THEN 'unclosed'
            WHEN size % 4 <> 0 THEN 'truncated'
            WHEN size = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(received.block_count, 0) AS block_count,
       coalesce(repeats, 0)::BIGINT AS repeated_rows, coalesce(size, 0)::BIGINT AS size_bytes
FROM data_files FULL JOIN received USING (file_id)
"""


def verify_file_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each copied file with its source, record by record."""
    catalog_df = load_table(spark, tables, "data_files")
    spans_df = selected_block_spans(
        load_table(spark, tables, "file_blocks"), get_copy_and_source_ids(catalog_df)
    )
    return verify_copies(catalog_df, spans_df)


COPY_DIFFERENCES_SQL = f"""
WITH {RECORDS_SQL},
copies AS (SELECT file_id, copy_of FROM data_files WHERE copy_of IS NOT NULL),
summaries AS (
    SELECT file_id, (total, min_value, max_value) AS summary
    FROM (SELECT file_id, {SUMMARY_SQL} FROM files LEFT JOIN records USING (file_id) GROUP BY ALL)
),
differences AS (
    SELECT file_id, count(*) AS differing, min(idx) AS first_idx
    FROM (SELECT file_id, idx, value FROM copies JOIN records USING (file_id))
    FULL JOIN (
        SELECT copies.file_id, idx, value AS original
        FROM copies JOIN records ON records.file_id = copy_of
    ) USING (file_id, idx)
    WHERE value IS DISTINCT FROM original
    GROUP BY file_id
),
compared AS (
    SELECT copies.file_id, coalesce(differing, 0) AS differing_records,
           first_idx AS first_difference, own.summary = source.summary AS same_summary
    FROM copies
    JOIN summaries AS own USING (file_id)
    LEFT JOIN differences USING (file_id)
    JOIN summaries AS source ON source.file_id = copy_of
)
SELECT file_id,
       CASE WHEN differing_records = 0 THEN 'same' WHEN differing_records > 0 THEN 'different'
            ELSE 'missing' END AS status,
       differing_records, first_difference, same_summary
FROM copies LEFT JOIN compared USING (file_id)
"""


def constant_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of identical values, which indicate zero-filled regions or stuck sources."""
    return sequences.constant_runs(load_all_spans(spark, tables))


CONSTANT_RUNS_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_id, min(idx) AS start_idx, count(*) AS run_length, value
FROM (
    SELECT *, idx - row_number() OVER (PARTITION BY file_id, value ORDER BY idx) AS run
    FROM records
)
GROUP BY file_id, value, run
HAVING count(*) >= 8
"""


def find_repeated_sequences(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find sequences of eight or more records that duplicate an earlier sequence in any file."""
    blocks_df = load_table(spark, tables, "file_blocks")
    return find_repeated_ranges(
        store_files(blocks_df, output_folder(spark, output, "files"))
    )


REPEATED_RANGES_SQL = f"""
WITH {RECORDS_SQL},
sequences AS (
    SELECT file_id, idx,
           list(value) OVER (
               PARTITION BY file_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
           ) AS sequence
    FROM records
    QUALIFY len(sequence) = 8
),
repeats AS (
    SELECT file_id, idx, first(file_id) OVER same AS origin_file_id,
           first(idx) OVER same AS origin_idx
    FROM sequences
    WINDOW same AS (PARTITION BY sequence ORDER BY file_id, idx)
    QUALIFY row_number() OVER same > 1
),
openings AS (
    SELECT *, coalesce(idx - lag(idx) OVER (PARTITION BY file_id ORDER BY idx) > 8, true) AS opens
    FROM repeats
)
SELECT file_id, min(idx) AS start_idx, max(idx) - min(idx) + 8 AS record_count,
       arg_min(origin_file_id, idx) AS origin_file_id, arg_min(origin_idx, idx) AS origin_idx
FROM (SELECT *, count_if(opens) OVER (PARTITION BY file_id ORDER BY idx) AS stretch FROM openings)
GROUP BY file_id, stretch
"""


def classify_file_layout(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on ``file_labels`` and predict each file's layout from its bytes.

    Writes the ``model``, its ``predictions`` and its ``accuracy`` on the held-out labels.
    """
    output_dir = output_folder(spark, output, "layouts")
    labels_df = load_table(spark, tables, "file_labels")
    features_df = materialize(layouts.layout_features(load_all_spans(spark, tables)))
    if not layouts.train_layout_model(features_df, labels_df, f"{output_dir}/model"):
        _log.warning("No labelled file is long enough to learn from")
        return layouts.with_null_predictions(features_df)

    predictions_df = layouts.predict_layouts(features_df, f"{output_dir}/model")
    predictions_df = write_table(predictions_df, f"{output_dir}/predictions")
    accuracy_df = write_table(
        layouts.held_out_accuracy(predictions_df, labels_df), f"{output_dir}/accuracy"
    )
    if overall := accuracy_df.filter(F.col("label").isNull()).first():
        _log.info(
            "Accuracy on %d held-out files: %.3f", overall.files, overall.accuracy
        )
    return predictions_df


def score_unusual_chunks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's byte ranges by likelihood of corruption, with a reason for each.

    Writes the fitted ``profiles`` and the anomaly ``scores`` of all ranges.
    """
    output_dir = output_folder(spark, output, "unusual-chunks")
    spans_df = dataset_spans(
        load_table(spark, tables, "data_files"),
        load_table(spark, tables, "file_blocks"),
    )
    features_df = materialize(anomalies.extract_chunk_features(spans_df))
    profiles_df = write_table(
        anomalies.fit_profiles(features_df), f"{output_dir}/profiles"
    )
    scores_df = write_table(
        anomalies.score_chunks(features_df, profiles_df), f"{output_dir}/scores"
    )
    return anomalies.rank_chunks(scores_df)
