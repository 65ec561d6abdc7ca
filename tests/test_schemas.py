"""Output columns and types of the read-only jobs, so a change to a job's shape is caught."""

from __future__ import annotations

import pytest

from curata import jobs

SCHEMAS = {
    "clean_and_split": (
        "route string, object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area float, total_floor_area_known int, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "clean_and_split_first_line": (
        "route string, object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area float, total_floor_area_known int, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "require_columns": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area string, total_floor_area_known string, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "lenient_cast": (
        "object_key string, row_no bigint, total_floor_area float, total_floor_area_known int"
    ),
    "threshold_filter": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area float, total_floor_area_known int, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "non_empty_sources_job": (
        "object_key string, rows bigint"
    ),
    "dedup_per_source": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area float, total_floor_area_known int, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "split_by_category": (
        "object_key string, row_no bigint, route string"
    ),
    "union_all_sources": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area string, total_floor_area_known string, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "dedup_across_sources": (
        "route string, object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area float, total_floor_area_known int, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "file_inventory": (
        "object_key string, size_bytes bigint, last_modified timestamp_ntz"
    ),
    "classify_files": (
        "object_key string, kind string"
    ),
    "csv_scan": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area string, total_floor_area_known string, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "schema_consistency": (
        "object_key string, header string, matches_first boolean, all_agree boolean"
    ),
    "header_variants": (
        "header string, objects bigint, first_key string, is_expected boolean"
    ),
    "bucket_inventory_summary": (
        "kind string, storage_class string, objects bigint, bytes bigint, empty_objects bigint"
    ),
    "identical_object_copies": (
        "etag string, size_bytes bigint, objects bigint, keys array<string>"
    ),
    "late_uploaded_objects": (
        "object_key string, batch_end timestamp_ntz, last_modified timestamp_ntz, days_late int"
    ),
    "objects_since_last_success": (
        "object_key string, last_modified timestamp_ntz, size_bytes bigint"
    ),
    "repeated_lines_per_source": (
        "object_key string, records bigint, distinct_records bigint, repeated_records bigint"
    ),
    "rejected_rows_report": (
        "object_key string, row_no bigint, reason string"
    ),
    "cast_failure_profile": (
        "object_key string, column_name string, failed_rows bigint, distinct_failed_values bigint"
    ),
    "load_audit_per_object": (
        "object_key string, records bigint, present bigint, large bigint, uprn_groups bigint, flats bigint, houses bigint"
    ),
    "property_type_profile": (
        "property_type string, records bigint, routed_to string"
    ),
    "cross_source_duplicates": (
        "uprn string, objects bigint, records bigint"
    ),
    "latest_certificate_per_uprn": (
        "uprn string, object_key string, row_no bigint, certificate_id string, lodged timestamp_ntz, property_type string, total_floor_area string"
    ),
    "late_lodgements": (
        "object_key string, row_no bigint, batch_month date, lodged timestamp_ntz, months_late int"
    ),
    "area_type_summary": (
        "route string, administrative_area string, records bigint, finite_records bigint, mean_floor_area double, max_floor_area float"
    ),
    "top_areas_by_records": (
        "rank int, administrative_area string, records bigint, share double"
    ),
    "column_profile": (
        "column_name string, nulls bigint, blanks bigint, distinct_values bigint, max_chars int"
    ),
    "uprn_format_profile": (
        "form string, records bigint, distinct_values bigint, objects bigint"
    ),
    "run_history_summary": (
        "job_name string, status string, runs bigint, retries bigint, mean_minutes double, last_started timestamp_ntz"
    ),
    "monthly_lodgements_by_area": (
        "month date, administrative_area string, route string, records bigint"
    ),
    "approx_floor_area_quantiles": (
        "route string, p double, floor_area float"
    ),
    "approx_distinct_uprn_per_area": (
        "administrative_area string, distinct_uprns bigint"
    ),
    "qa_sample_per_source": (
        "object_key string, row_no bigint, certificate_id string, uprn string, address string, postcode string, administrative_area string, property_type string, built_form string, total_floor_area string, total_floor_area_known string, energy_rating string, energy_score string, habitable_rooms string, inspection_date string, lodged_at string, tenure string, notes string"
    ),
    "output_size_plan": (
        "route string, rows bigint, estimated_mb double, files int"
    ),
    "rejections_per_object": (
        "object_key string, reason string, records bigint"
    ),
    "header_differences": (
        "header string, objects bigint, missing_columns array<string>, extra_columns array<string>, has_bom boolean, case_only boolean, reordered boolean"
    ),
    "energy_rating_mix": (
        "route string, administrative_area string, energy_rating string, records bigint"
    ),
    "reused_certificates": (
        "certificate_id string, objects bigint, records bigint"
    ),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
