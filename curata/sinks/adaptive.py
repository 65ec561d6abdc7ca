"""File sizing from measured bytes instead of an assumed row size.

The fixed rule assumes 1 KB per row; real rows compress to very different sizes.  Here the
bytes per row are measured: first from a small Bernoulli sample of the route written to a
scratch folder, then from the route's own written files.  When the mean written file is off the
target by more than ``tolerance``, the route is re-planned with the measured size and written
again, up to ``max_rounds`` writes.  File sizes come from a metadata-only listing of the written
folder; no file content is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.route import ROUTE
from curata.schema import ROUTES, ROW_BYTES, TARGET_FILE_MB
from curata.session import fresh_dir
from curata.sinks.parquet import COMPRESSION, output_columns

MB = 1024 * 1024


def written_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """(total bytes, file count) of the Parquet data files under ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("length")
    )
    row = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("b"), F.count(F.lit(1)).alias("n")).first()
    return int(row["b"]), int(row["n"])


def _write(df: DataFrame, files: int, path: str, mode: str = "overwrite") -> None:
    # Only the rows to write are dealt out; merged partitions would each be read whole, with the
    # columns and rows of every route.
    (
        df.repartition(files).write.mode(mode)
        .option("compression", COMPRESSION)
        .option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def _plan(rows: int, row_bytes: float, target_mb: float) -> int:
    return max(1, round(rows * row_bytes / (target_mb * MB)))


def write_adaptive(
    routed: DataFrame,
    output_root: str,
    routes: Sequence[str] = tuple(ROUTES),
    target_mb: float = TARGET_FILE_MB,
    sample_fraction: float = 0.01,
    tolerance: float = 0.25,
    max_rounds: int = 3,
) -> list[dict]:
    """Write each route to a new ``<output_root>/<route>/`` folder with measured file sizing.

    Returns per route: rows, the assumed and the measured bytes per row, files written, mean
    file size in MB and the number of writes.  Re-planning rewrites only the route folder this
    call created.
    """
    spark = routed.sparkSession
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[ROUTE]: r["n"] for r in routed.groupBy(ROUTE).agg(F.count(F.lit(1)).alias("n")).collect()}
        report = []
        for route in routes:
            rows = int(counts.get(route, 0))
            part = routed.filter(F.col(ROUTE) == route).select(*output_columns(routed))
            row_bytes = float(ROW_BYTES)
            if rows:
                trial = fresh_dir(spark, f"size-trial-{route}")
                sample = part.sample(False, sample_fraction, seed=17)
                trial_rows = sample.count()
                _write(sample, _plan(trial_rows, row_bytes, target_mb), trial)
                trial_bytes, _ = written_bytes(spark, trial)
                if trial_rows:
                    row_bytes = trial_bytes / trial_rows
            path = f"{output_root.rstrip('/')}/{route}"
            files = _plan(rows, row_bytes, target_mb)
            rounds = 0
            while True:
                # The first write must find the folder absent; re-plans replace only that write.
                _write(part, files, path, "errorifexists" if rounds == 0 else "overwrite")
                rounds += 1
                total, n_files = written_bytes(spark, path)
                mean_mb = total / max(1, n_files) / MB
                measured = total / rows if rows else row_bytes
                replanned = _plan(rows, measured, target_mb)
                off_target = abs(mean_mb - target_mb) > tolerance * target_mb
                if rounds >= max_rounds or replanned == files or not off_target:
                    break
                files = replanned
            report.append(
                {
                    "route": route, "rows": rows, "assumed_row_bytes": float(ROW_BYTES),
                    "measured_row_bytes": float(measured), "files": n_files,
                    "mean_file_mb": float(mean_mb), "writes": rounds,
                }
            )
        return report
    finally:
        routed.unpersist()


REPORT_SCHEMA = (
    "route string, rows bigint, assumed_row_bytes double, measured_row_bytes double, files int, "
    "mean_file_mb double, writes int"
)
