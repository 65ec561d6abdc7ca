"""Writing routed rows as Parquet, one folder per route, in a planned number of files.

The file count follows the sizing rule: an assumed ``row_bytes`` per row and ``target_mb`` per
file give ``max(1, floor(rows * row_bytes / 2**20 / target_mb))`` files.  The routed rows are
persisted once, counted per route with one small aggregation, and each route is then written
with ``coalesce(files)``: the persisted partitions merge without another shuffle, and the
upstream de-duplication keeps its full parallelism.  Records per file are not capped, so the
writer never opens more files than planned.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.text import quoted
from curata.operators.route import ROUTE
from curata.schema import POSITION_COLUMN, ROUTES, ROW_BYTES, SOURCE_COLUMN, TARGET_FILE_MB, curated_output_schema

log = logging.getLogger(__name__)

COMPRESSION = "snappy"


def files_for(rows: int, row_bytes: int = ROW_BYTES, target_mb: int = TARGET_FILE_MB) -> int:
    """Planned file count for ``rows`` rows."""
    return max(1, int((rows * row_bytes / 1024 / 1024) // target_mb))


def plan_files(
    routed: DataFrame,
    routes: Sequence[str] = tuple(ROUTES),
    row_bytes: int = ROW_BYTES,
    target_mb: int = TARGET_FILE_MB,
) -> DataFrame:
    """One row per route, empty routes included: rows, estimated_mb and planned files."""
    spark = routed.sparkSession
    names = spark.createDataFrame([(r,) for r in routes], T.StructType([T.StructField(ROUTE, T.StringType())]))
    counts = routed.groupBy(ROUTE).agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    mb = rows * F.lit(row_bytes) / F.lit(1024 * 1024)
    return names.join(counts, ROUTE, "left").select(
        ROUTE,
        rows.alias("rows"),
        mb.alias("estimated_mb"),
        F.greatest(F.lit(1), F.floor(mb / F.lit(target_mb))).cast("int").alias("files"),
    )


def output_columns(df: DataFrame) -> list[str]:
    """The columns a route's output keeps, as identifiers: all but those that say where a row came
    from and goes to."""
    return [quoted(c) for c in df.columns if c not in (ROUTE, SOURCE_COLUMN, POSITION_COLUMN)]


def write_outputs(
    routed: DataFrame,
    output_root: str,
    mode: str = "append",
    routes: Sequence[str] = tuple(ROUTES),
    row_bytes: int = ROW_BYTES,
    target_mb: int = TARGET_FILE_MB,
    partition_by: Sequence[str] = (),
) -> list[dict]:
    """Write each route of ``routed`` to ``<output_root>/<route>/`` as Snappy Parquet.

    Returns per route: route, rows_written and files_planned.  ``mode`` is 'append' (the
    default: reruns add rows) or 'overwrite' (each route folder is replaced).  Any write error
    propagates, so a failed write fails the run.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[ROUTE]: r["n"] for r in routed.groupBy(ROUTE).agg(F.count(F.lit(1)).alias("n")).collect()}
        summary = []
        for route in routes:
            rows = int(counts.get(route, 0))
            files = files_for(rows, row_bytes, target_mb)
            part = routed.filter(F.col(ROUTE) == route).select(*output_columns(routed))
            writer = _writer(part, files, partition_by).mode(mode)
            writer.parquet(f"{output_root.rstrip('/')}/{route}")
            log.info("wrote %d rows of %s in at most %d files", rows, route, files)
            summary.append({"route": route, "rows_written": rows, "files_planned": files})
        return summary
    finally:
        routed.unpersist()


def to_files(df: DataFrame, files: int) -> DataFrame:
    """``df`` laid out as ``files`` output files.

    Merging partitions (``coalesce``) costs no shuffle and keeps the upstream parallelism; when
    the plan asks for more files than there are partitions, a round-robin ``repartition``
    spreads the rows evenly instead, so files stay near the target size.
    """
    files = max(1, files)
    if files > df.rdd.getNumPartitions():
        return df.repartition(files)
    return df.coalesce(files)


def _writer(df: DataFrame, files: int, partition_by: Sequence[str]):
    if partition_by:
        # Group rows by partition value so each folder is written by few tasks; adaptive
        # execution splits a value that holds a large share of the rows across several.
        df = df.hint("rebalance", *partition_by)
    else:
        df = to_files(df, files)
    writer = df.write.option("compression", COMPRESSION).option("maxRecordsPerFile", 0)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def write_partitioned(
    routed: DataFrame,
    output_root: str,
    partition_column: str = "administrative_area",
    mode: str = "append",
    routes: Sequence[str] = tuple(ROUTES),
) -> list[dict]:
    """Write each route partitioned by ``partition_column``, values taken as given (null and
    '' share the default partition)."""
    return write_outputs(routed, output_root, mode, routes, partition_by=(partition_column,))


def read_outputs(
    spark: SparkSession,
    output_root: str,
    routes: Sequence[str] = tuple(ROUTES),
    schema: T.StructType | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """The rows stored under ``<output_root>/<route>/``, labelled with their route.

    Rows that incremental runs put into folders of their own are included.  With ``partitioned``,
    folder names give the values of partition columns; reading uses the known output schema, so
    these keep their text type.
    """
    schema = schema or curated_output_schema()
    frames = [
        spark.read.schema(schema).option("recursiveFileLookup", not partitioned).parquet(f"{output_root.rstrip('/')}/{route}").select(
            F.lit(route).alias(ROUTE), *schema.fieldNames()
        )
        for route in routes
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
