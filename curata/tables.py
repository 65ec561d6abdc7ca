"""Loading the input tables: the bucket listing, the landed records, the catalog and run history.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder.  Records are the rows of
the landed CSV objects, one row per CSV record, tagged with the object key and the record's
position in the object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING = "bucket_objects"
RECORDS = "cert_rows"
CATALOG = "catalog_columns"
RUNS = "job_runs"
NOTICES = "object_notices"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing bucket listing: object_key, size_bytes, last_modified, etag, storage_class,
    first_line."""
    return load(spark, tables_dir, LISTING)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed CSV records with their object key and row number."""
    return load(spark, tables_dir, RECORDS)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog entries before the run, one row per table column."""
    return load(spark, tables_dir, CATALOG)


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curation job's run history."""
    return load(spark, tables_dir, RUNS)


def notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notices that take objects out of use or bring them back."""
    return load(spark, tables_dir, NOTICES)
