"""Incremental, resumable and idempotent runs of the curation.

* ``incremental_run`` curates only the objects uploaded since the start of the last successful
  run and appends their rows; the run is recorded in a run log so the next run starts after it,
  and a failed run is recorded as failed, which never moves the restart point.
* Resumable output keeps each restart point's rows in their own ``batch-<tag>`` folder under a
  route.  A run rewrites only its own batch folder, so restarting after an interrupted run
  replaces whatever partial output it left, exactly once, and what other runs stored is never
  touched.  ``read_outputs`` and the catalog tables read these folders with the rest.
* ``merge_by_source`` upserts a batch into a catalog table keyed by object: re-processing an
  object replaces its rows, so reruns and re-uploads never double the output.
"""

from __future__ import annotations

import datetime
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from curata.operators.route import ROUTE
from curata.operators.runs import DEFAULT_JOB, last_success
from curata.plans.curation import DEFAULT_SPEC, CurationSpec, clean_and_split
from curata.schema import RECORD_COLUMNS, SOURCE_COLUMN
from curata.sinks.merge import replace_keys
from curata.sinks.parquet import COMPRESSION, files_for, output_columns, to_files
from curata.sources.listing import readable_csv_objects

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_id bigint, job_name string, attempt int, trigger_type string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, status string, bucket string, error_message string, arguments string"
)


def run_history(spark: SparkSession, runs: DataFrame, run_log: str | None) -> DataFrame:
    """The run history: the given runs plus the runs this library recorded in ``run_log``."""
    if not run_log:
        return runs
    try:
        logged = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log)
    except AnalysisException:
        # No run has been recorded yet.
        return runs
    return runs.unionByName(logged.select(*runs.columns))


def record_run(spark: SparkSession, run_log: str, job_name: str, started_at, status: str, error: str | None = None) -> None:
    """Append one run to the run log."""
    row = [(
        uuid.uuid4().int >> 65, job_name, 0, "ON_DEMAND", started_at,
        datetime.datetime.now(datetime.UTC).replace(tzinfo=None), status, None, error, None,
    )]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)


def batch_tag(since) -> str:
    """Folder tag of a restart point: the start time of the last success, or 'all'."""
    return "all" if since is None else "since-" + since.strftime("%Y%m%dT%H%M%S.%f")


def restart_point(history: DataFrame, job_name: str = DEFAULT_JOB):
    """Start time of the job's last successful run (None if it never succeeded)."""
    return last_success(history, job_name).first()["since"]


def wall_time(moment: datetime.datetime) -> Column:
    """A zone-less time as a literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def pending_objects(listing: DataFrame, since, until=None) -> DataFrame:
    """Readable objects uploaded strictly after ``since`` (all of them when it is None) and not
    after ``until``, where given.

    The times are literals, so the filter reaches the listing scan.  They are written as text: a
    Python time would shift with the zones of the machine and the session."""
    objects = readable_csv_objects(listing)
    if since is not None:
        objects = objects.filter(F.col("last_modified") > wall_time(since))
    if until is not None:
        objects = objects.filter(F.col("last_modified") <= wall_time(until))
    return objects.select(SOURCE_COLUMN, "last_modified", "size_bytes")


def batch_folder(output_root: str, route: str, tag: str) -> str:
    """Where a batch's rows of one route are stored."""
    return f"{output_root.rstrip('/')}/{route}/batch-{tag}"


def write_batch(routed: DataFrame, output_root: str, tag: str, routes) -> list[dict]:
    """Write each route's rows into the batch's folder, replacing that folder only, also when
    there are no rows; folders of other batches stay as they are."""
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[ROUTE]: r["n"] for r in routed.groupBy(ROUTE).agg(F.count(F.lit(1)).alias("n")).collect()}
        summary = []
        for route in routes:
            rows = int(counts.get(route, 0))
            files = files_for(rows)
            part = routed.filter(F.col(ROUTE) == route).select(*output_columns(routed))
            (
                to_files(part, files).write.mode("overwrite")
                .option("compression", COMPRESSION)
                .option("maxRecordsPerFile", 0)
                .parquet(batch_folder(output_root, route, tag))
            )
            summary.append({"route": route, "rows_written": rows, "files_planned": files})
        return summary
    finally:
        routed.unpersist()


def incremental_run(
    spark: SparkSession,
    listing: DataFrame,
    records: DataFrame,
    runs: DataFrame,
    output_root: str,
    run_log: str,
    job_name: str = DEFAULT_JOB,
    spec: CurationSpec = DEFAULT_SPEC,
    listed_at: datetime.datetime | None = None,
) -> DataFrame:
    """Curate the objects uploaded between the last success and this run's start into their batch
    folder and record the run.  Returns the curated rows of this run (with object key and position).

    ``listed_at`` is the time in UTC just before ``listing`` was made, where that was earlier than
    this call.  It then counts as the run's start, so that objects which came after the listing are
    left to the next run.

    Re-running after a failure uses the same restart point and so the same batch folder, which
    the rewrite replaces: the stored rows since the last success are each stored once.
    """
    started = listed_at or datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    try:
        since = restart_point(run_history(spark, runs, run_log), job_name)
        objects = pending_objects(listing, since, started)
        loaded = records.select(*RECORD_COLUMNS).join(objects.select(SOURCE_COLUMN), SOURCE_COLUMN, "left_semi")
        curated = clean_and_split(loaded, spec)
        write_batch(curated, output_root, batch_tag(since), tuple(spec.routes))
    except Exception as err:
        record_run(spark, run_log, job_name, started, "FAILED", f"{type(err).__name__}: {err}")
        raise
    record_run(spark, run_log, job_name, started, "SUCCEEDED")
    return curated


def stored_batch(spark: SparkSession, output_root: str, tag: str, routes, schema) -> DataFrame:
    """The rows stored for one batch tag, labelled with their route.

    A route that the batch has not stored contributes nothing.
    """
    frames = []
    for r in routes:
        try:
            stored = spark.read.schema(schema).parquet(batch_folder(output_root, r, tag))
        except AnalysisException:
            stored = spark.createDataFrame([], schema)
        frames.append(stored.select(F.lit(r).alias(ROUTE), *schema.fieldNames()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_by_source(spark: SparkSession, table: str, batch: DataFrame, batch_objects: DataFrame, version_path: str) -> None:
    """Replace the target rows of the batch's objects with the batch's rows.

    ``batch_objects`` lists every object the batch was computed from, including objects that
    now yield no rows, so their old rows go too.
    """
    replace_keys(spark, table, batch, batch_objects.select(SOURCE_COLUMN), [SOURCE_COLUMN], version_path)
