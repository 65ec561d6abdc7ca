"""Outputs whose files count only once their run is published, all routes at the same moment.

A run writes its files of every route straight into the route folders, each file named after the
run.  Publishing appends one small file to the log in ``_published``: it names what the run adds and
which earlier files it replaces.  As that is a single file, it is there completely or not at all.
Until then readers see what was published before, and what a run wrote that broke off is never read.

Files that other jobs appended without a log count as published until a run replaces them.  Any
number of runs may append at the same time; of those that replace or compact, one at a time may run.

Replaced files stay where they are unless this session wrote them: ``unused_files`` lists them for
whoever may delete them.  Until they are gone, ``read_published`` and ``register_published`` give
the output's rows; a plain read of a route folder gives the replaced rows too.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators.route import ROUTE
from curata.schema import ROUTES, curated_output_schema
from curata.sinks.parquet import COMPRESSION, files_for, to_files

log = logging.getLogger(__name__)

LOG = "_published"
LOG_SCHEMA = "run string, table_name string, source string, valid boolean"
_RUN_FILE = "^(run-[0-9a-f]{32})-"

#: Runs that this session wrote, so that it may remove their files once they are replaced.
_written_here: set[str] = set()


def source_of(file_name: Column) -> Column:
    """What a file belongs to: its run, or for other jobs' files the file itself."""
    return F.when(file_name.rlike(_RUN_FILE), F.regexp_extract(file_name, _RUN_FILE, 1)).otherwise(file_name)


def _log_of(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except AnalysisException:  # nothing was published yet
        return spark.createDataFrame([], LOG_SCHEMA)


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """The data files in the folders directly under ``root``: table_name, path, size_bytes, source,
    and whether the file is valid now.  Only names and sizes are read."""
    root = root.rstrip("/")
    try:
        found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{root}/*")
    except AnalysisException:  # no folder yet
        found = spark.createDataFrame([], "path string, modificationTime timestamp, length long, content binary")
    steps = F.split("path", "/")
    files = found.select(F.get(steps, F.size(steps) - 2).alias("table_name"), "path", F.col("length").alias("size_bytes"),
                         source_of(F.get(steps, F.size(steps) - 1)).alias("source"))
    files = files.where(~F.col("table_name").rlike("^[_.]"))
    # A source is valid from when it is added until it is replaced, for good.
    state = _log_of(spark, root).groupBy("table_name", "source").agg(F.min("valid").alias("valid"))
    known = files.join(state, ["table_name", "source"], "left")
    return known.withColumn("valid", F.coalesce("valid", ~F.col("source").startswith("run-")))


class Run:
    """One run's files under an output root; nothing of it is read before ``publish``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.name = spark, root.rstrip("/"), f"run-{uuid.uuid4().hex}"
        self.tables: list[str] = []
        _written_here.add(self.name)

    def write(self, table: str, rows: DataFrame, files: int | None = None) -> None:
        """Store ``rows`` in the table's folder, in ``files`` files or as many as there are tasks."""
        rows = rows if files is None else to_files(rows, files)
        writer = rows.write.mode("append").option("compression", COMPRESSION).option("mapreduce.output.basename", self.name)
        writer.parquet(f"{self.root}/{table}")
        self.tables.append(table)

    def publish(self, replaced: DataFrame | None = None) -> None:
        """Make this run's files valid, and at the same moment those in ``replaced`` (table_name,
        source) invalid."""
        added = self.spark.createDataFrame([(self.name, t, self.name, True) for t in self.tables], LOG_SCHEMA)
        if replaced is not None:
            gone = replaced.select("table_name", "source").distinct()
            added = added.unionByName(gone.select(F.lit(self.name).alias("run"), "*", F.lit(False).alias("valid")))
        added.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        log.info("published %s of %s", self.name, ", ".join(self.tables))


def publish_routes(
    routed: DataFrame, root: str, routes: Sequence[str] = tuple(ROUTES), replace: bool = True, beside: Mapping[str, DataFrame] | None = None
) -> Run:
    """Write each route of ``routed``, and the tables in ``beside``, and publish them together, in place
    of all that was valid before or, without ``replace``, in addition to it."""
    spark = routed.sparkSession
    before = _snapshot(stored_files(spark, root).where("valid"), root) if replace else None
    run = write_routes(routed, root, routes, beside)
    run.publish(before)
    remove_own_unused(spark, root)
    return run


def write_routes(routed: DataFrame, root: str, routes: Sequence[str] = tuple(ROUTES), beside: Mapping[str, DataFrame] | None = None) -> Run:
    """Write each route of ``routed``, and the tables in ``beside``, without publishing them yet.

    Tables that are derived from ``routed`` use the rows kept for the routes.
    """
    run = Run(routed.sparkSession, root)
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[ROUTE]: r["count"] for r in routed.groupBy(ROUTE).count().collect()}
        for route in routes:
            run.write(route, routed.where(F.col(ROUTE) == route).drop(ROUTE), files_for(counts.get(route, 0)))
        for table, rows in (beside or {}).items():
            run.write(table, rows)
    finally:
        routed.unpersist()
    return run


def _snapshot(files: DataFrame, root: str) -> DataFrame:
    """The files as they are now; later ones don't appear."""
    rows = files.select("table_name", "source").distinct().collect()
    return files.sparkSession.createDataFrame(rows, "table_name string, source string")


def read_published(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The valid rows of one table.

    The condition is on file names alone, so replaced files are not opened.
    """
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", "true")
    rows = reader.parquet(f"{root.rstrip('/')}/{table}")
    return rows.where(_valid_files(spark, root, table))


def _valid_files(spark: SparkSession, root: str, table: str) -> Column:
    state = stored_files(spark, root).where(F.col("table_name") == table).groupBy("source").agg(F.min("valid").alias("valid"))
    valid = [r.source for r in state.where("valid").collect()]
    return source_of(F.col("_metadata.file_name")).isin(valid) if valid else F.lit(False)


def read_routes(spark: SparkSession, root: str, routes: Sequence[str] = tuple(ROUTES), schema: T.StructType | None = None) -> DataFrame:
    """The valid rows of all routes, labelled with their route."""
    schema = schema or curated_output_schema()
    out = None
    for route in routes:
        part = read_published(spark, root, route, schema).select(F.lit(route).alias(ROUTE), *(f"`{c}`" for c in schema.names))
        out = part if out is None else out.unionByName(part)
    return out


def unused_files(spark: SparkSession, root: str) -> DataFrame:
    """The files under ``root`` that are not valid: replaced ones, and those of runs that broke off
    or have not published yet."""
    return stored_files(spark, root).where(~F.col("valid")).select("table_name", "source", "path", "size_bytes")


def remove_own_unused(spark: SparkSession, root: str) -> int:
    """Delete the replaced files that this session wrote; returns how many."""
    replaced = _log_of(spark, root.rstrip("/")).where(~F.col("valid")).select("table_name", "source").distinct()
    own = unused_files(spark, root).join(replaced, ["table_name", "source"], "left_semi").where(F.col("source").isin([*_written_here]))
    removed = 0
    for row in own.toLocalIterator():
        path = spark._jvm.org.apache.hadoop.fs.Path(row.path)
        removed += bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False))
    return removed


def compaction_plan(spark: SparkSession, root: str) -> DataFrame:
    """For each table under ``root``: its rows, its files, how many files it should have, and whether
    it needs compaction.  Rows are counted from the files' footers."""
    files = stored_files(spark, root).where("valid")
    counts = files.groupBy("table_name").agg(F.count("*").alias("files")).orderBy("table_name").collect()
    rows = [(t, read_published(spark, root, t).count(), n) for t, n in counts]
    planned = [(t, n_rows, n_files, files_for(n_rows), n_files > files_for(n_rows)) for t, n_rows, n_files in rows]
    return spark.createDataFrame(planned, "table_name string, rows long, files long, planned_files int, needs_compaction boolean")


def compact(spark: SparkSession, root: str) -> Mapping[str, int]:
    """Rewrite each table that has more files than planned, in as many as planned; gives the new
    number of files by table.

    The new files become valid at the moment when the old ones cease to be, so a compaction that
    breaks off changes nothing and can be repeated.  Files appended meanwhile stay valid.
    """
    todo = {r.table_name: r.planned_files for r in compaction_plan(spark, root).where("needs_compaction").collect()}
    if not todo:
        return {}
    before = _snapshot(stored_files(spark, root).where("valid").where(F.col("table_name").isin([*todo])), root)
    sources: dict[str, list[str]] = {}
    for table, source in before.collect():
        sources.setdefault(table, []).append(source)
    run = Run(spark, root)
    for table, files in todo.items():
        stored = spark.read.option("mergeSchema", "true").parquet(f"{run.root}/{table}")
        run.write(table, stored.where(source_of(F.col("_metadata.file_name")).isin(sources[table])), files)
    run.publish(before)
    remove_own_unused(spark, root)
    return todo
