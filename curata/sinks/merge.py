"""Keyed upserts into a catalog table stored as bucketed Parquet.

A merge replaces every target row whose key appears among the given keys with the new rows and
keeps the rest.  Rows are spread over ``buckets`` partitions by a hash of their key, so a merge
reads and rewrites only the buckets its keys fall in: the new content of those buckets is
written to a new version folder, and each touched partition of the catalog table is then
pointed at its new folder (or dropped when it ended up empty).  Untouched buckets keep their
files, so the cost of a merge follows the size of the batch's buckets, not of the table.

Every merge attempt writes a new folder (the given version path plus a unique suffix), so it
never overwrites data the table reads or an earlier attempt left; re-applying a batch gives
the same table, which makes merges driven by a retried streaming micro-batch idempotent.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.catalog import ensure_database
from curata.session import cut_lineage

log = logging.getLogger(__name__)

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key_columns: Sequence[str], buckets: int) -> Column:
    """The bucket of a key: a 64-bit hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_columns]), F.lit(buckets)).cast("int")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A merged table's rows, without its bucket column."""
    return spark.table(table).drop(BUCKET)


def _buckets_in(spark: SparkSession, path: str) -> set[int]:
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        # Nothing was written: every touched bucket ended up empty.
        return set()
    return {int(m.group(1)) for f in files if (m := re.search(rf"/{BUCKET}=(\d+)/", f))}


def _create(spark: SparkSession, table: str, rows: DataFrame, path: str) -> None:
    rows.repartition(BUCKET).write.mode("errorifexists").option("compression", "snappy").partitionBy(BUCKET).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)


def replace_keys(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    keys: DataFrame,
    key_columns: Sequence[str],
    version_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Make ``table`` hold its old rows whose key is not in ``keys``, plus ``rows``.

    Keys match null-safely.  The touched buckets (at most ``buckets`` numbers) are the only
    values brought to the driver.
    """
    version_path = f"{version_path.rstrip('/')}-{uuid.uuid4().hex[:8]}"
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    staged = rows.withColumn(BUCKET, bucket_of(key_columns, buckets))
    if not spark.catalog.tableExists(table):
        _create(spark, table, staged, version_path)
        return
    current = spark.table(table)
    key_set = keys.select(*key_columns).distinct()
    touched = sorted(r[0] for r in key_set.select(bucket_of(key_columns, buckets)).distinct().collect())
    if not touched:
        return
    # The table stays registered throughout: a merge that stops halfway leaves every bucket with
    # either its old or its new rows, and a retry brings the rest up to date.
    old = current.filter(F.col(BUCKET).isin(touched))
    matches = None
    for c in key_columns:
        cond = old[c].eqNullSafe(key_set[c])
        matches = cond if matches is None else matches & cond
    kept = old.join(key_set, matches, "left_anti")
    merged = kept.unionByName(staged.select(*current.columns))
    merged.repartition(BUCKET).write.mode("errorifexists").option("compression", "snappy").partitionBy(BUCKET).parquet(version_path)
    written = _buckets_in(spark, version_path)
    existing = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for b in touched:
        location = f"{version_path}/{BUCKET}={b}"
        if b not in written:
            if b in existing:
                spark.sql(f"ALTER TABLE {table} DROP PARTITION ({BUCKET}={b})")
        elif b in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET}={b}) SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({BUCKET}={b}) LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    log.info("merged into %s: %d of %d buckets rewritten", table, len(touched), buckets)


def upsert_batch(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    key_columns: Sequence[str],
    version_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert ``rows`` into ``table`` by ``key_columns``: each key's row replaces the old one.

    The rows are checkpointed to the shared work folder first: they feed both the key set and
    the insert, and a streaming micro-batch must not be recomputed from its source.
    """
    rows = cut_lineage(rows)
    replace_keys(spark, table, rows, rows.select(*key_columns), key_columns, version_path, buckets)
