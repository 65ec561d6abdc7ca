"""Writing, reruns, the catalog step and the directory-to-tables job."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curata import jobs, tables
from curata.plans.curation import clean_and_split
from curata.schema import HEADER_COLUMNS
from curata.sinks import plan_files, read_outputs, write_outputs
from curata.sinks.parquet import files_for
from curata.sources.listing import readable_csv_objects
from tests.records import frame, record


def _rows(df):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def test_file_plan_rule():
    assert [files_for(n) for n in (0, 262_143, 262_144, 600_000)] == [1, 1, 2, 4]
    assert files_for(10_000, row_bytes=1024, target_mb=1) == 9


def test_planned_files_beyond_partitions(spark, small_dir, tmp_path):
    curated = jobs.clean_and_split_first_line(spark, small_dir).coalesce(1)
    summary = write_outputs(curated, str(tmp_path), row_bytes=10_000, target_mb=1)
    for s in summary:
        data = glob.glob(f"{tmp_path}/{s['route']}/*.parquet")
        assert s["files_planned"] > 1 and len(data) == s["files_planned"]


def test_plan_has_every_route(spark):
    routed = spark.createDataFrame([("flats",)] * 3, "route string")
    got = {r.route: (r.rows, r.files) for r in plan_files(routed).collect()}
    assert got == {"flats": (3, 1), "houses": (0, 1)}


def test_sized_write_round_trip_and_file_cap(spark, small_dir, tmp_path):
    curated = jobs.clean_and_split_first_line(spark, small_dir)
    root = str(tmp_path / "out")
    summary = write_outputs(curated, root, row_bytes=1024 * 1024, target_mb=200)
    planned = {s["route"]: s["files_planned"] for s in summary}
    for route, files in planned.items():
        data = glob.glob(f"{root}/{route}/*.parquet")
        assert 1 <= len(data) <= files
        assert all(p.endswith(".snappy.parquet") for p in data)
    back = read_outputs(spark, root)
    assert dict(back.dtypes)["total_floor_area"] == "float"
    assert _rows(back) == _rows(curated.select("route", *HEADER_COLUMNS))


def test_append_accumulates_and_overwrite_replaces(spark, small_dir, tmp_path):
    curated = jobs.clean_and_split_first_line(spark, small_dir)
    once = _rows(curated.select("route", *HEADER_COLUMNS))
    appended, replaced = str(tmp_path / "a"), str(tmp_path / "o")
    for _ in range(2):
        write_outputs(curated, appended)
        write_outputs(curated, replaced, mode="overwrite")
    assert _rows(read_outputs(spark, appended)) == Counter({k: 2 * v for k, v in once.items()})
    assert _rows(read_outputs(spark, replaced)) == once


def test_empty_routes_write_readable_outputs(spark, tmp_path):
    df = frame(spark, [record("a.csv", 1, uprn="1", total_floor_area="44", total_floor_area_known="1", property_type="flat")])
    summary = write_outputs(clean_and_split(df), str(tmp_path))
    assert [s["rows_written"] for s in summary] == [0, 0]
    assert read_outputs(spark, str(tmp_path)).count() == 0


def test_write_error_fails(spark, small_dir, tmp_path):
    blocker = tmp_path / "file"
    blocker.write_text("not a folder")
    with pytest.raises(Exception):
        write_outputs(jobs.clean_and_split_first_line(spark, small_dir), str(blocker))


def test_partitioned_write_groups_areas_as_given(spark, small_dir):
    got = {(r.route, r.administrative_area): r.rows for r in jobs.partitioned_write_by_area(spark, small_dir).collect()}
    curated = jobs.clean_and_split_first_line(spark, small_dir).withColumn(
        "administrative_area", F.nullif("administrative_area", F.lit(""))
    )
    want = {(r.route, r.administrative_area): r["count"] for r in curated.groupBy("route", "administrative_area").count().collect()}
    assert got == want
    parts = spark.sql("SHOW PARTITIONS certs_by_area.flats").count()
    assert parts == len([k for k in want if k[0] == "flats"])


def test_catalog_report(spark, small_dir):
    report = {(r.table_name, r.column_name): (r.data_type, r.change) for r in jobs.crawl_output_catalog(spark, small_dir).collect()}
    assert report[("flats", "total_floor_area")] == ("float", "type_changed")
    assert report[("flats", "notes")] == ("string", "added")
    assert report[("houses", "notes")] == ("string", "unchanged")
    assert report[("bungalows", "uprn")] == ("string", "data_missing")
    assert all(t != "tmp_import" for t, _ in report)
    assert [f.name for f in spark.table("certs_curated.flats").schema.fields] == list(HEADER_COLUMNS)


def test_quarantine_job_summary(spark, small_dir):
    rows = jobs.curate_bucket_with_quarantine(spark, small_dir).collect()
    assert {r.route for r in rows} == {"flats", "houses"}
    assert len({(r.objects_passed, r.objects_quarantined) for r in rows}) == 1
    assert rows[0].objects_quarantined > 0


def test_repeat_runs(spark, tiny_dir):
    append = _rows(jobs.repeat_run_append(spark, tiny_dir))
    overwrite = _rows(jobs.repeat_run_overwrite(spark, tiny_dir))
    assert append == Counter({k: 2 * v for k, v in overwrite.items()})


def test_incremental_and_merge(spark, small_dir):
    inc = jobs.incremental_clean_and_split(spark, small_dir)
    full = jobs.clean_and_split_first_line(spark, small_dir)
    assert _rows(inc) <= _rows(full)
    merged = jobs.merge_rerun_by_source(spark, small_dir)
    assert _rows(merged) == _rows(full)


def test_bucketed_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from curata.sinks.merge import BUCKET, read_table, replace_keys

    table = "merge_test.items"
    cols = "k string, v bigint"
    first = spark.createDataFrame([(f"k{i}", i) for i in range(40)] + [(None, -1)], cols)
    replace_keys(spark, table, first, first.select("k"), ["k"], str(tmp_path / "v0"), buckets=8)
    before = {r[BUCKET]: r["n"] for r in spark.table(table).groupBy(BUCKET).agg(F.count("*").alias("n")).collect()}
    batch = spark.createDataFrame([("k1", 100), ("k2", 200), (None, -2), ("new", 7)], cols)
    keys = spark.createDataFrame([("k1",), ("k2",), ("k3",), (None,), ("new",)], "k string")
    replace_keys(spark, table, batch, keys, ["k"], str(tmp_path / "v1"), buckets=8)
    got = {(r.k, r.v) for r in read_table(spark, table).collect()}
    want = {(f"k{i}", i) for i in range(40) if i not in (1, 2, 3)} | {("k1", 100), ("k2", 200), (None, -2), ("new", 7)}
    assert got == want
    files = spark.table(table).inputFiles()
    assert any("/v0-" in f for f in files) and any("/v1-" in f for f in files)
    # Repeating the merge changes nothing.
    replace_keys(spark, table, batch, keys, ["k"], str(tmp_path / "v1"), buckets=8)
    assert {(r.k, r.v) for r in read_table(spark, table).collect()} == want
    assert sum(before.values()) == 41


def test_restart_point_moves_only_on_success(spark, small_dir, tmp_path):
    import datetime

    from curata.plans import incremental

    runs = tables.runs(spark, small_dir)
    listing = tables.listing(spark, small_dir)
    rows = tables.records(spark, small_dir)
    log = str(tmp_path / "run_log")
    # Pretend the job last succeeded long ago, so earlier uploads are pending.
    old = runs.filter(F.col("status") == "SUCCEEDED").withColumn(
        "started_at", F.lit(datetime.datetime(2020, 1, 1)).cast("timestamp_ntz")
    ).limit(1)
    first = incremental.incremental_run(spark, listing, rows, old, str(tmp_path / "out"), log)
    assert first.count() > 0
    history = incremental.run_history(spark, old, log)
    assert incremental.restart_point(history) > datetime.datetime(2020, 1, 1)
    second = incremental.incremental_run(spark, listing, rows, old, str(tmp_path / "out"), log)
    assert second.count() == 0
    after_success = incremental.restart_point(incremental.run_history(spark, old, log))
    with pytest.raises(Exception):
        incremental.incremental_run(spark, listing, rows.drop("uprn"), old, str(tmp_path / "out"), log)
    statuses = [r.status for r in spark.read.parquet(log).orderBy("started_at").collect()]
    assert statuses == ["SUCCEEDED", "SUCCEEDED", "FAILED"]
    assert incremental.restart_point(incremental.run_history(spark, old, log)) == after_success


def test_adaptive_sizing_measures_and_replans(spark, small_dir, tmp_path):
    from curata.sinks.adaptive import write_adaptive

    curated = jobs.clean_and_split_first_line(spark, small_dir)
    report = write_adaptive(curated, str(tmp_path / "out"), target_mb=0.05, sample_fraction=0.2)
    for r in report:
        data = glob.glob(f"{tmp_path}/out/{r['route']}/*.parquet")
        assert len(data) == r["files"] >= 2
        assert 1 <= r["writes"] <= 3
        assert r["measured_row_bytes"] < r["assumed_row_bytes"]
        assert 0.5 * 0.05 <= r["mean_file_mb"] <= 2 * 0.05
    back = read_outputs(spark, str(tmp_path / "out"))
    assert _rows(back) == _rows(curated.select("route", *HEADER_COLUMNS))
    with pytest.raises(Exception):
        write_adaptive(curated, str(tmp_path / "out"), target_mb=0.05)


def test_size_trial_is_written_by_several_tasks(spark, small_dir, tmp_path, monkeypatch):
    from curata.sinks import adaptive

    monkeypatch.setattr(adaptive, "fresh_dir", lambda spark, label: f"{tmp_path}/{label}")
    curated = jobs.clean_and_split_first_line(spark, small_dir)
    adaptive.write_adaptive(curated, f"{tmp_path}/out", target_mb=0.05, sample_fraction=0.5)
    assert all(len(glob.glob(f"{tmp_path}/size-trial-{route}/*.parquet")) > 1 for route in ("flats", "houses"))


def test_scale_settings():
    from curata.session import scale_settings

    small = scale_settings(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (128 * 1024**2))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_quarantine_rows_equal_curation_of_passing_objects(spark, small_dir):
    from curata.schema import EXPECTED_HEADER

    listing = tables.listing(spark, small_dir)
    passing = readable_csv_objects(listing).filter(F.col("first_line") == EXPECTED_HEADER).select("object_key")
    curated = clean_and_split(tables.records(spark, small_dir).join(passing, "object_key", "left_semi"))
    want = {r.route: r["count"] for r in curated.groupBy("route").count().collect()}
    got = {r.route: r.rows_written for r in jobs.curate_bucket_with_quarantine(spark, small_dir).collect()}
    assert got == {route: want.get(route, 0) for route in ("flats", "houses")}


def test_catalog_report_matches_plain_computation(spark, small_dir):
    import duckdb

    catalog_rows = duckdb.sql(
        f"select distinct table_name, column_name, data_type, table_location from '{small_dir}/catalog_columns.parquet' "
        "where database_name = 'certs_curated'"
    ).fetchall()
    keys = [r[0] for r in duckdb.sql(f"select object_key from '{small_dir}/bucket_objects.parquet'").fetchall()]
    written = {c: ("float" if c == "total_floor_area" else "int" if c == "total_floor_area_known" else "string") for c in HEADER_COLUMNS}
    old = {}
    prefix = {}
    for table, column, dtype, location in catalog_rows:
        old.setdefault(table, {})[column] = dtype
        prefix[table] = location.split("://", 1)[1].split("/", 1)[1]
    want = set()
    for table in set(old) | {"flats", "houses"}:
        has_data = table in ("flats", "houses") or any(k.startswith(prefix[table]) for k in keys)
        before = old.get(table, {})
        if not has_data:
            want |= {(table, c, t, "data_missing") for c, t in before.items()}
            continue
        if table not in ("flats", "houses"):
            want |= {(table, c, t, "unchanged") for c, t in before.items()}
            continue
        for c, t in written.items():
            change = "added" if c not in before else "type_changed" if before[c] != t else "unchanged"
            want.add((table, c, t, change))
        want |= {(table, c, t, "removed") for c, t in before.items() if c not in written}
    got = {tuple(r) for r in jobs.crawl_output_catalog(spark, small_dir).collect()}
    assert got == want
