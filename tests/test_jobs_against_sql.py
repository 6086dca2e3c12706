"""Check that every deterministic job matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quadbyte.plans import (
    creation,
    exports,
    file_statistics,
    files,
    integrity,
    maintenance,
    reports,
    streams,
    value_statistics,
    values,
)
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    creation.generate_u32: creation.GENERATED_VALUES_SQL,
    creation.create_and_summarize: creation.CREATED_FILE_SUMMARIES_SQL,
    files.summarize_file_strict: files.STRICT_FILE_SUMMARIES_SQL,
    files.summarize_file: files.PARALLEL_FILE_SUMMARIES_SQL,
    files.file_sizes: files.FILE_SIZES_SQL,
    files.summarize_dataset_folders: files.DATASET_SUMMARIES_SQL,
    files.scan_u32be: files.DATASET_SEQUENCES_SQL,
    files.scan_u32be_range: files.RANGE_RECORDS_SQL,
    files.summarize_byte_ranges: files.RANGE_SUMMARIES_SQL,
    files.convert_packed_to_table: files.LOADED_FILES_SQL,
    values.decode_u32be: values.DECODED_RECORDS_SQL,
    values.encode_u32be: values.ENCODED_VALUES_SQL,
    values.drop_partial_records: values.WHOLE_RECORDS_SQL,
    values.exact_sum: values.EXACT_SUM_SQL,
    values.global_min: values.GLOBAL_MIN_SQL,
    values.global_max: values.GLOBAL_MAX_SQL,
    values.summarize: values.VALUE_SUMMARY_SQL,
    values.summarize_chunks: values.CHUNK_SUMMARIES_SQL,
    values.summary_pyramid: values.SUMMARY_PYRAMID_SQL,
    values.running_summary: values.RUNNING_SUMMARY_SQL,
    exports.write_u32be: exports.EXPORTED_PAGES_SQL,
    exports.export_value_sequence: exports.VALUE_SEQUENCE_SQL,
    exports.compact_dataset_files: exports.DATASET_SHARDS_SQL,
    exports.sort_packed_values: exports.SORTED_SHARDS_SQL,
    exports.repair_byte_order: exports.BYTE_ORDER_SQL,
    exports.convert_layouts_to_packed: exports.IMPORTED_FILES_SQL,
    maintenance.load_feed_daily: maintenance.DAILY_SUMMARIES_SQL,
    maintenance.apply_value_fixes: maintenance.CORRECTED_VALUES_SQL,
    maintenance.refresh_chunk_summaries: maintenance.CORRECTED_CHUNK_SUMMARIES_SQL,
    reports.merge_summaries: reports.ARCHIVE_SUMMARIES_SQL,
    reports.validate_chunk_reports: reports.REPORT_VERDICTS_SQL,
    reports.audit_chunk_coverage: reports.ARCHIVE_COVERAGE_SQL,
    integrity.audit_file_blocks: integrity.FILE_AUDIT_SQL,
    integrity.verify_file_copies: integrity.COPY_DIFFERENCES_SQL,
    integrity.constant_runs: integrity.CONSTANT_RUNS_SQL,
    integrity.find_repeated_sequences: integrity.REPEATED_RANGES_SQL,
    file_statistics.locate_extremes: file_statistics.FILE_EXTREMES_SQL,
    file_statistics.value_histogram: file_statistics.VALUE_HISTOGRAM_SQL,
    file_statistics.uniformity_chi_square: file_statistics.CHI_SQUARE_SQL,
    file_statistics.bit_balance: file_statistics.BIT_BALANCE_SQL,
    file_statistics.serial_correlation: file_statistics.SERIAL_CORRELATION_SQL,
    file_statistics.unused_value_ranges: file_statistics.UNUSED_RANGES_SQL,
    value_statistics.value_moments: value_statistics.VALUE_MOMENTS_SQL,
    value_statistics.clipped_summary: value_statistics.CLIPPED_SUMMARY_SQL,
    value_statistics.uniformity_distance: value_statistics.UNIFORMITY_DISTANCE_SQL,
    value_statistics.value_collisions: value_statistics.VALUE_COLLISIONS_SQL,
    value_statistics.top_values: value_statistics.TOP_VALUES_SQL,
    value_statistics.exact_quantiles: value_statistics.EXACT_QUANTILES_SQL,
    value_statistics.value_band_summaries: value_statistics.BAND_SUMMARIES_SQL,
    streams.stream_running_summary: streams.FEED_SUMMARIES_SQL,
    streams.stream_hourly_summary: streams.HOURLY_SUMMARIES_SQL,
    streams.stream_pack_records: streams.PACKED_DAYS_SQL,
    streams.stream_folder_summary: streams.FILE_DATE_SUMMARIES_SQL,
    streams.stream_completed_files: streams.COMPLETED_FILES_SQL,
    streams.stream_merge_summaries: reports.ARCHIVE_PROGRESS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons in a thread pool, since jobs on small tables mostly wait."""
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_jobs = {test.callspec.params["job"] for test in module_tests}

    def compare(job):
        assert_matches_sql(job(spark, tables), tables, SQL_BY_JOB[job])

    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(compare, job) for job in SQL_BY_JOB if job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
