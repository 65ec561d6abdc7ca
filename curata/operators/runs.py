"""The curation job's run history: outcomes, durations and restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.time import wall_micros

DEFAULT_JOB = "cert-curation"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run; an export that repeats a run lists it more than once."""
    return runs.dropDuplicates(["run_id"])


def run_summary(runs: DataFrame) -> DataFrame:
    """Per job and status: runs, retries (attempt 1), mean minutes of finished runs, last
    start."""
    minutes = (wall_micros("finished_at") - wall_micros("started_at")) / 60e6
    return distinct_runs(runs).groupBy("job_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("attempt") == 1, 1)).alias("retries"),
        F.avg(F.when(F.col("finished_at").isNotNull(), minutes)).alias("mean_minutes"),
        F.max("started_at").alias("last_started"),
    )


def last_success(runs: DataFrame, job_name: str = DEFAULT_JOB) -> DataFrame:
    """One row, one column ``since``: the start of the job's last successful run (null if it
    never succeeded).  Runs with any other status never move it."""
    return runs.filter((F.col("job_name") == job_name) & (F.col("status") == "SUCCEEDED")).agg(
        F.max("started_at").alias("since")
    )
