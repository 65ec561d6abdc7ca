"""Each job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from curata import jobs, jobs_sql
from tests.compare import assert_same, duck

CASES = {
    "clean_and_split_first_line": jobs_sql.CURATED_ROWS_FIRST_LINE_SQL,
    "require_columns": jobs_sql.PRESENT_RECORDS_SQL,
    "lenient_cast": jobs_sql.LENIENT_CASTS_SQL,
    "threshold_filter": jobs_sql.LARGE_RECORDS_SQL,
    "non_empty_sources_job": jobs_sql.NON_EMPTY_SOURCES_SQL,
    "split_by_category": jobs_sql.ROUTED_RECORDS_SQL,
    "union_all_sources": jobs_sql.READABLE_RECORDS_RAW_SQL,
    "dedup_across_sources": jobs_sql.CURATED_ROWS_ACROSS_SOURCES_SQL,
    "file_inventory": jobs_sql.FILE_INVENTORY_SQL,
    "classify_files": jobs_sql.FILE_KINDS_SQL,
    "csv_scan": jobs_sql.READABLE_RECORDS_SQL,
    "tolerant_csv_scan": jobs_sql.LOAD_REPORT_SQL,
    "schema_consistency": jobs_sql.HEADER_AGREEMENT_SQL,
    "header_variants": jobs_sql.HEADER_VARIANTS_SQL,
    "bucket_inventory_summary": jobs_sql.BUCKET_CAPACITY_SQL,
    "identical_object_copies": jobs_sql.IDENTICAL_COPIES_SQL,
    "late_uploaded_objects": jobs_sql.LATE_UPLOADS_SQL,
    "objects_since_last_success": jobs_sql.OBJECTS_SINCE_LAST_SUCCESS_SQL,
    "repeated_lines_per_source": jobs_sql.REPEATED_LINES_SQL,
    "rejected_rows_report": jobs_sql.REJECTED_ROWS_SQL,
    "cast_failure_profile": jobs_sql.CAST_FAILURES_SQL,
    "load_audit_per_object": jobs_sql.LOAD_AUDIT_SQL,
    "property_type_profile": jobs_sql.PROPERTY_TYPE_PROFILE_SQL,
    "cross_source_duplicates": jobs_sql.CROSS_SOURCE_DUPLICATES_SQL,
    "latest_certificate_per_uprn": jobs_sql.LATEST_PER_UPRN_SQL,
    "late_lodgements": jobs_sql.LATE_LODGEMENTS_SQL,
    "area_type_summary": jobs_sql.AREA_TYPE_SUMMARY_SQL,
    "top_areas_by_records": jobs_sql.TOP_AREAS_SQL,
    "column_profile": jobs_sql.COLUMN_PROFILE_SQL,
    "uprn_format_profile": jobs_sql.UPRN_FORMS_SQL,
    "run_history_summary": jobs_sql.RUN_SUMMARY_SQL,
    "monthly_lodgements_by_area": jobs_sql.MONTHLY_LODGEMENTS_SQL,
    "rejections_per_object": jobs_sql.REJECTIONS_PER_OBJECT_SQL,
    "energy_rating_mix": jobs_sql.ENERGY_RATING_MIX_SQL,
    "reused_certificates": jobs_sql.REUSED_CERTIFICATES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), CASES[name])


TIME_JOBS = [
    "late_uploaded_objects", "objects_since_last_success", "latest_certificate_per_uprn",
    "late_lodgements", "run_history_summary", "monthly_lodgements_by_area",
]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_time_jobs_ignore_session_time_zone(spark, small_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/New_York", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same(getattr(jobs, name)(spark, small_dir), duck(small_dir), CASES[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
