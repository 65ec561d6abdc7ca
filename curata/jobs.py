"""Ready-made jobs: one function per report or step, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the input tables (``bucket_objects``, ``cert_rows``,
``catalog_columns``, ``job_runs``; see ``curata.tables``).  Jobs that write output take their
output location from the session's shared work folder (``spark.checkpoint.dir``) and return
the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata import catalog as catalog_ops
from curata import sinks, tables
from curata.sinks import adaptive
from curata.sinks.merge import read_table
from curata.sinks.published import read_published
from curata.operators import analytics, clusters, impute, latest, profiles, runs
from curata.operators.clean import cast_columns, non_empty_sources, require_present
from curata.operators.dedup import keep_first
from curata.operators.history import property_history as history_of
from curata.operators.route import ROUTE, route_column
from curata.operators.usage import times_in_use, totals_at
from curata.plans import changes, deliveries as delivery_runs, incremental, job, merged
from curata.plans.curation import CurationSpec, clean_and_split as curate, large_records
from curata.schema import ADMIN_AREA, AREA, AREA_FLAG, CATALOG_TYPE_NAMES, POSITION_COLUMN, RECORD_COLUMNS, ROUTES, SOURCE_COLUMN, UPRN
from curata.session import fresh_dir
from curata.sources import deliveries, headers, listing as listing_ops, records as record_ops, reports


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.records(spark, tables_dir).select(*RECORD_COLUMNS)


# --- the curation transform and its steps -------------------------------------------------


def clean_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curation with an arbitrary survivor per (object, uprn) group, as Spark's
    ``dropDuplicates`` picks it."""
    return curate(_records(spark, tables_dir), CurationSpec(survivor="any"))


def clean_and_split_first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curation with the first line of each (object, uprn) group as its survivor."""
    return curate(_records(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records holding both a floor area and its flag, before any cast."""
    return require_present(_records(spark, tables_dir))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's area and flag, cast leniently (unreadable text becomes null)."""
    rows = _records(spark, tables_dir).select(SOURCE_COLUMN, POSITION_COLUMN, AREA, AREA_FLAG)
    return cast_columns(rows)


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with both cells present and a cast area of at least 80 m2."""
    return large_records(_records(spark, tables_dir))


def non_empty_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects with rows left after the area filter, with their row counts."""
    return non_empty_sources(large_records(_records(spark, tables_dir)))


def dedup_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (object, uprn) among the large records (the first line of the group)."""
    return keep_first(
        large_records(_records(spark, tables_dir)), [SOURCE_COLUMN, UPRN], [SOURCE_COLUMN, POSITION_COLUMN]
    )


def split_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route of every record whose property type is exactly a routed value."""
    rows = _records(spark, tables_dir).select(SOURCE_COLUMN, POSITION_COLUMN, route_column().alias(ROUTE))
    return rows.filter(F.col(ROUTE).isNotNull())


def union_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the readable CSV objects, each occurrence kept, values unchanged.

    Records are combined as one scan restricted to the readable objects, which is the union of
    the per-object row sets without a plan that grows with the object count; ``union_all``
    stays available for combining separately loaded frames.
    """
    listing = tables.listing(spark, tables_dir)
    return record_ops.scan_records(listing, _records(spark, tables_dir), blanks_as_null=False)


def dedup_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curation with one survivor per uprn over all objects."""
    return curate(_records(spark, tables_dir), CurationSpec(scope="all"))


# --- sources ---------------------------------------------------------------------------


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object with its size and upload time."""
    return listing_ops.inventory(tables.listing(spark, tables_dir))


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects classified as 'csv' or 'xlsx' by their key's ending."""
    return listing_ops.classify_files(tables.listing(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the readable CSV objects as text, blank fields read as null."""
    return record_ops.scan_records(tables.listing(spark, tables_dir), _records(spark, tables_dir))


def tolerant_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report per CSV object (loaded or skipped, with records); fails if none loads."""
    report = record_ops.tolerant_scan(tables.listing(spark, tables_dir), _records(spark, tables_dir))
    return record_ops.require_some_loaded(report)


def schema_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable object's header compared with the first object's header."""
    return headers.schema_report(tables.listing(spark, tables_dir))


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct header lines among readable objects, with counts and first keys."""
    return headers.header_variants(tables.listing(spark, tables_dir))


def bucket_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object counts and bytes per kind and storage class."""
    return reports.inventory_summary(tables.listing(spark, tables_dir))


def identical_object_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable CSV objects stored more than once under different keys."""
    return reports.identical_copies(tables.listing(spark, tables_dir))


def late_uploaded_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch objects uploaded more than 30 days after their batch month ended."""
    return reports.late_uploads(tables.listing(spark, tables_dir))


def objects_since_last_success(spark: SparkSession, tables_dir: str, job_name: str = runs.DEFAULT_JOB) -> DataFrame:
    """Readable CSV objects uploaded after the start of the job's last successful run."""
    mark = runs.last_success(tables.runs(spark, tables_dir), job_name)
    return reports.objects_since(tables.listing(spark, tables_dir), mark)


def run_output_history(spark: SparkSession, tables_dir: str, job_name: str = runs.DEFAULT_JOB) -> DataFrame:
    """What each successful run must have written: the objects in the bucket and in use when it started,
    and the flats and houses from them.  Later uploads and notices don't change these numbers."""
    checked = headers.header_check(tables.listing(spark, tables_dir)).where("passes").select(SOURCE_COLUMN)
    objects = tables.listing(spark, tables_dir).select(SOURCE_COLUMN, "last_modified").join(checked, SOURCE_COLUMN, "left_semi")
    routed = curate(_records(spark, tables_dir)).groupBy(SOURCE_COLUMN).pivot(ROUTE, [*ROUTES]).count()
    objects = objects.join(routed, SOURCE_COLUMN, "left").fillna(0, [*ROUTES]).withColumn("objects", F.lit(1))
    succeeded = runs.distinct_runs(tables.runs(spark, tables_dir).where((F.col("job_name") == job_name) & (F.col("status") == "SUCCEEDED")))
    return totals_at(times_in_use(objects, tables.notices(spark, tables_dir)), succeeded.select("run_id", "started_at"), ["objects", *ROUTES])


def publish_output_changes(spark: SparkSession, tables_dir: str, job_name: str = runs.DEFAULT_JOB) -> DataFrame:
    """The properties whose output row was added, changed or removed since the last successful run,
    published beside the outputs (``output/changes/``) and returned as stored."""
    inputs = tables.listing(spark, tables_dir), _records(spark, tables_dir), tables.notices(spark, tables_dir)
    since = incremental.restart_point(tables.runs(spark, tables_dir), job_name)
    now = changes.output_rows(*inputs)
    before = changes.output_rows(*inputs, until=since) if since else now.where("false")
    root = f"{fresh_dir(spark, 'changes')}/output"
    changes.publish_with_changes(now, before, root)
    return read_published(spark, root, changes.CHANGES)


# --- profiles and audits -------------------------------------------------------------------


def repeated_lines_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose records repeat an earlier record in every header column."""
    return profiles.repeated_lines(_records(spark, tables_dir))


def rejected_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the curation drops, with the first rule that drops it, written beside the
    outputs (``output/rejected/``) and returned as stored."""
    path = f"{fresh_dir(spark, 'rejected')}/output/rejected"
    profiles.rejected_rows(_records(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object, present area and flag values the lenient casts cannot read."""
    return profiles.cast_failure_profile(_records(spark, tables_dir))


def load_audit_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable object, records at each step of the curation and per output."""
    listing = tables.listing(spark, tables_dir)
    objects = listing_ops.readable_csv_objects(listing).select(SOURCE_COLUMN)
    rows = _records(spark, tables_dir)
    return profiles.load_audit(objects, rows, curate(rows))


def property_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw property type value with its record count and the route it reaches."""
    return profiles.property_type_profile(_records(spark, tables_dir))


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property references that pass the area filter in more than one object."""
    return profiles.cross_source_duplicates(large_records(_records(spark, tables_dir)))


def latest_certificate_per_uprn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently lodged certificate per property reference."""
    return latest.latest_per_uprn(_records(spark, tables_dir))


def late_lodgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lodged before the month of their batch."""
    return analytics.late_lodgements(_records(spark, tables_dir))


def area_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows per route and area code with mean and largest finite floor area."""
    return profiles.area_type_summary(curate(_records(spark, tables_dir)))


def top_areas_by_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten normalised area codes with most records and their share."""
    return profiles.top_areas(_records(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of each raw text column."""
    return profiles.column_profile(_records(spark, tables_dir))


def uprn_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How property references are written, per form."""
    return profiles.uprn_format_profile(_records(spark, tables_dir))


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run outcomes, retries, durations and last start per job and status."""
    return runs.run_summary(tables.runs(spark, tables_dir))


def monthly_lodgements_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows per lodgement month, area code and route."""
    return analytics.monthly_lodgements(curate(_records(spark, tables_dir)))


def approx_floor_area_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate floor-area percentiles of each curated output."""
    return analytics.floor_area_quantiles(curate(_records(spark, tables_dir)))


def approx_distinct_uprn_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct property references per area code."""
    return analytics.distinct_uprns_per_area(_records(spark, tables_dir))


def qa_sample_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of the records for manual review."""
    return analytics.qa_sample(_records(spark, tables_dir), 0.01)




# --- writing, catalog and reruns ------------------------------------------------------------


def output_size_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned Parquet files per route from its curated row count (1 KB per row, 128 MB per
    file)."""
    return sinks.plan_files(curate(_records(spark, tables_dir)))


def sized_parquet_write(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Write the curated routes as Snappy Parquet in a fresh output folder; return the rows
    read back, labelled with their route."""
    root = fresh_dir(spark, "sized-write")
    sinks.write_outputs(curate(_records(spark, tables_dir)), root, mode)
    return sinks.read_outputs(spark, root)


def partitioned_write_by_area(spark: SparkSession, tables_dir: str, database: str = "certs_by_area") -> DataFrame:
    """Write the curated routes partitioned by area code, register them with their
    partitions, and count the rows per route and partition as read back."""
    root = fresh_dir(spark, "by-area")
    sinks.write_partitioned(curate(_records(spark, tables_dir)), root)
    schemas = catalog_ops.output_tables(("flats", "houses"))
    # Partition columns come last in a partitioned table's schema.
    moved = {
        t: T.StructType([f for f in s.fields if f.name != ADMIN_AREA] + [s[ADMIN_AREA]]) for t, s in schemas.items()
    }
    catalog_ops.apply_changes(
        spark, database, {t: f"{root}/{t}" for t in moved}, moved, {t: (ADMIN_AREA,) for t in moved}
    )
    stored = sinks.read_outputs(spark, root, schema=moved["flats"], partitioned=True)
    return stored.groupBy(ROUTE, ADMIN_AREA).agg(F.count(F.lit(1)).alias("rows"))


def curate_bucket_to_tables(
    spark: SparkSession, tables_dir: str, bucket: str | None = None, job_name: str | None = None
) -> DataFrame:
    """The on-demand job with the strict header check: fails, writing nothing, when any
    readable object's header differs from the first object's; otherwise appends the routes and
    syncs the catalog.  Returns rows written and files planned per route."""
    root = bucket or fresh_dir(spark, job_name or "curation")
    result = job.run_curation(
        spark, tables.listing(spark, tables_dir), _records(spark, tables_dir), f"{root}/output",
        header_policy="strict", catalog_columns=tables.catalog(spark, tables_dir), database="certs_curated",
    )
    return result.summary


def curate_bucket_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job at scale: objects with an unexpected header are quarantined and reported, the
    rest is curated, appended and registered."""
    root = fresh_dir(spark, "curation-quarantine")
    listing = tables.listing(spark, tables_dir)
    result = job.run_curation(
        spark, listing, _records(spark, tables_dir), f"{root}/output", header_policy="quarantine",
        catalog_columns=tables.catalog(spark, tables_dir), database="certs_curated", report_root=f"{root}/reports",
    )
    checked = headers.header_check(listing).agg(
        F.count(F.when(F.col("passes"), 1)).alias("objects_passed"),
        F.count(F.when(~F.col("passes"), 1)).alias("objects_quarantined"),
    )
    return result.summary.select(
        "*",
        checked.select("objects_passed").scalar().alias("objects_passed"),
        checked.select("objects_quarantined").scalar().alias("objects_quarantined"),
    )


def crawl_output_catalog(spark: SparkSession, tables_dir: str, database: str = "certs_curated") -> DataFrame:
    """After writing the routes, compare the catalog with the written schemas, register the
    tables and report each column's change."""
    root = fresh_dir(spark, "crawl")
    sinks.write_outputs(curate(_records(spark, tables_dir)), f"{root}/output")
    written = catalog_ops.output_tables(("flats", "houses"))
    report = catalog_ops.change_report(
        tables.catalog(spark, tables_dir), written, tables.listing(spark, tables_dir), database
    )
    catalog_ops.log_missing(report)
    catalog_ops.apply_changes(spark, database, {t: f"{root}/output/{t}" for t in written}, written)
    return report


def _repeat_runs(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    root = fresh_dir(spark, f"repeat-{mode}")
    listing = tables.listing(spark, tables_dir)
    rows = _records(spark, tables_dir)
    for _ in range(2):
        job.run_curation(spark, listing, rows, f"{root}/output", mode=mode, header_policy="quarantine")
    return sinks.read_outputs(spark, f"{root}/output")


def repeat_run_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs in append mode into one output: every curated row is stored twice."""
    return _repeat_runs(spark, tables_dir, "append")


def repeat_run_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs in overwrite mode into one output: the stored rows are one run's rows."""
    return _repeat_runs(spark, tables_dir, "overwrite")


def incremental_clean_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate only the objects uploaded since the last successful run, append their routes to
    their batch folder and record the run; returns this run's curated rows."""
    root = fresh_dir(spark, "incremental")
    return incremental.incremental_run(
        spark, tables.listing(spark, tables_dir), _records(spark, tables_dir), tables.runs(spark, tables_dir),
        f"{root}/output", f"{root}/run_log",
    )


def merge_rerun_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert by object: merge the batch of objects uploaded up to the last success, then the
    batch of all objects, then that batch again; the target ends equal to one curation of all
    objects."""
    root = fresh_dir(spark, "merge")
    table = f"{root.rsplit('/', 1)[-1].replace('-', '_')}.curated"
    listing = tables.listing(spark, tables_dir)
    rows = _records(spark, tables_dir)
    since = incremental.restart_point(tables.runs(spark, tables_dir))
    readable = listing_ops.readable_csv_objects(listing)
    early = readable if since is None else readable.filter(F.col("last_modified") <= incremental.wall_time(since))
    batches = [early.select(SOURCE_COLUMN), readable.select(SOURCE_COLUMN), readable.select(SOURCE_COLUMN)]
    for i, objects in enumerate(batches):
        batch = curate(rows.join(objects, SOURCE_COLUMN, "left_semi"))
        incremental.merge_by_source(spark, table, batch, objects, f"{root}/v{i:04d}")
    return read_table(spark, table)


def uprn_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of records linked by property reference or by address and postcode."""
    return clusters.address_clusters(_records(spark, tables_dir))


def impute_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted property type for every record, from a model trained on the labelled ones."""
    rows = _records(spark, tables_dir)
    return impute.predict_property_type(impute.fit_property_type(rows), rows)


def impute_floor_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated floor area for every record whose area is missing or unreadable."""
    rows = _records(spark, tables_dir)
    return impute.predict_floor_area(impute.fit_floor_area(rows), rows)


def adaptive_output_file_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated routes with file counts planned from measured bytes per row; report
    the measured sizes and the files written per route."""
    root = fresh_dir(spark, "adaptive")
    report = adaptive.write_adaptive(curate(_records(spark, tables_dir)), f"{root}/output")
    return spark.createDataFrame(report, adaptive.REPORT_SCHEMA)


def rejections_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object and reason, the number of records the curation drops."""
    return profiles.rejections_per_object(_records(spark, tables_dir))


def header_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each header variant among the readable objects differs from the expected header."""
    return headers.header_differences(tables.listing(spark, tables_dir))


def energy_rating_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows per output, area code and energy rating."""
    return profiles.rating_mix(curate(_records(spark, tables_dir)))


def reused_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certificate references found in more than one object."""
    return profiles.reused_certificates(_records(spark, tables_dir))


# --- deliveries whose files bring their own columns ----------------------------------------


def scan_files_by_own_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every delivered CSV file, with the columns that its header names."""
    return deliveries.file_records(deliveries.load_files(tables.load(spark, tables_dir, "delivery_files")))


def failed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered CSV files that could not be loaded, each with the reason."""
    return deliveries.failed_files(deliveries.load_files(tables.load(spark, tables_dir, "delivery_files")))


def curate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate every delivery on its own, store its routes with all its columns, and return the
    routed records.  Reports of failed deliveries and files are stored beside the outputs."""
    root = fresh_dir(spark, "deliveries")
    files = tables.load(spark, tables_dir, "delivery_files")
    result = delivery_runs.curate_deliveries(spark, files, f"{root}/stored", f"{root}/work")
    result.failed_deliveries.write.parquet(f"{root}/reports/deliveries")
    result.failed_files.write.parquet(f"{root}/reports/files")
    return result.curated


def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each property's type, floor area and energy rating stood."""
    return history_of(_records(spark, tables_dir))


def discover_output_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find out from the stored files alone which tables and columns each delivery's outputs have,
    and register them in a database per delivery."""
    root = fresh_dir(spark, "discovery")
    files = tables.load(spark, tables_dir, "delivery_files")
    delivery_runs.curate_deliveries(spark, files, f"{root}/stored", f"{root}/work")
    found = delivery_runs.register_deliveries(spark, f"{root}/stored", root.rsplit("-", 1)[-1])
    rows = [
        (delivery, table, f.name, place, CATALOG_TYPE_NAMES.get(f.dataType, f.dataType.simpleString()))
        for (delivery, table), schema in found.items() for place, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "delivery string, table_name string, column_name string, ordinal int, data_type string")


def merge_deliveries_into_one_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries appended to one flats and one houses table, and what each of their columns holds:
    its type, the table's rows, how many are filled, and how many distinct values there are."""
    root = fresh_dir(spark, "merged-deliveries")
    database = root.rsplit("/", 1)[-1].replace("-", "_")
    merged.merge_deliveries(spark, tables.load(spark, tables_dir, "delivery_files"), f"{root}/output", f"{root}/work", database)
    merged.write_contents(spark, database, f"{root}/contents")
    return spark.read.schema(merged.CONTENTS_SCHEMA).parquet(f"{root}/contents")
