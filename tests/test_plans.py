"""Physical plans: the curation is one scan and one shuffle, with filters pushed to the scan
and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from curata import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_curation_plan_shape(spark, small_dir):
    plan = _plan(jobs.clean_and_split_first_line(spark, small_dir))
    assert plan.count("Exchange (") == 1 and "hashpartitioning(object_key" in plan
    assert "WindowGroupLimit" in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(total_floor_area)", "IsNotNull(total_floor_area_known)",
              "Not(EqualTo(total_floor_area,))", "Not(EqualTo(total_floor_area_known,))"):
        assert f in pushed
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns(spark, small_dir):
    plan = _plan(jobs.lenient_cast(spark, small_dir))
    assert "ReadSchema: struct<object_key:string,row_no:bigint,total_floor_area:string,total_floor_area_known:string>" in plan


READ_ONLY_JOBS = [
    "clean_and_split", "clean_and_split_first_line", "require_columns", "lenient_cast", "threshold_filter",
    "non_empty_sources_job", "dedup_per_source", "split_by_category", "union_all_sources", "dedup_across_sources",
    "file_inventory", "classify_files", "csv_scan", "schema_consistency", "header_variants",
    "bucket_inventory_summary", "identical_object_copies", "late_uploaded_objects", "objects_since_last_success",
    "repeated_lines_per_source", "rejected_rows_report", "cast_failure_profile", "load_audit_per_object",
    "property_type_profile", "cross_source_duplicates", "latest_certificate_per_uprn", "late_lodgements",
    "area_type_summary", "top_areas_by_records", "column_profile", "uprn_format_profile", "run_history_summary",
    "monthly_lodgements_by_area", "approx_floor_area_quantiles", "approx_distinct_uprn_per_area",
    "qa_sample_per_source", "output_size_plan", "rejections_per_object", "header_differences",
    "energy_rating_mix", "reused_certificates",
]


def test_no_pairwise_joins_or_python_in_read_only_jobs(spark, small_dir):
    for name in READ_ONLY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_reports_aggregate_before_shuffling(spark, small_dir):
    for name in ("latest_certificate_per_uprn", "column_profile", "repeated_lines_per_source", "cross_source_duplicates"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "partial_" in plan, name
    assert "TakeOrderedAndProject" in _plan(jobs.top_areas_by_records(spark, small_dir))
