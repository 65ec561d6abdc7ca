"""The landing listing: every object with its size and upload time, classified by kind.

A listing is a DataFrame with at least ``object_key``, ``size_bytes`` and ``last_modified``; a
bucket export adds ``etag``, ``storage_class`` and ``first_line``.  ``list_directory`` builds one
from any path Spark can read, so the same operators run on a real landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.files import OUTPUT_PREFIX, file_kind, is_readable_csv
from curata.sources.folders import read_first_lines, walk


def list_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as object_key (path relative to root), size_bytes and
    last_modified in UTC; empty files and all names are included.

    A missing root raises instead of looking like an empty bucket.
    """
    return walk(spark, root)


def _literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in text)


def key_from_file_path(path, root: str):
    """Object key (path relative to ``root``) of a URL-encoded ``_metadata.file_path``."""
    base = root.rstrip("/").split("://", 1)[-1].lstrip("/")
    relative = F.regexp_extract(path, "^.*?" + _literal(base) + "/(.*)$", 1)
    # File paths are URL-encoded; a literal '+' must survive the decoding.
    return F.url_decode(F.regexp_replace(relative, r"\+", "%2B"))


def landing_listing(spark: SparkSession, root: str, storage_class: str = "STANDARD") -> DataFrame:
    """A bucket-style listing of a folder: every file with size, upload time and first line.

    The first line is null for empty files, for those that can't be opened, and for names that
    start with '_' or '.', which Spark's CSV reader passes over.  ``storage_class`` is the same for
    all; ``etag`` is unknown (null).
    """
    hidden = F.col("object_key").rlike("(^|/)[_.]")
    return read_first_lines(list_directory(spark, root), root).select(
        "object_key", "size_bytes", "last_modified", F.lit(None).cast("string").alias("etag"),
        F.lit(storage_class).alias("storage_class"), F.when(~hidden, F.col("first_line")).alias("first_line"),
    )


def inventory(listing: DataFrame) -> DataFrame:
    """The job's first step: every listed object, nothing filtered, with size and upload time."""
    return listing.select("object_key", "size_bytes", "last_modified")


def classify_files(listing: DataFrame) -> DataFrame:
    """Objects whose key ends in '.csv' (kind 'csv') or '.xlsx' (kind 'xlsx'), case-sensitive;
    everything else is left out."""
    kind = file_kind("object_key")
    return listing.select("object_key", kind.alias("kind")).filter(F.col("kind").isNotNull())


def readable_csv_objects(listing: DataFrame, output_prefix: str = OUTPUT_PREFIX) -> DataFrame:
    """Listed CSV objects the job loads: '.csv' keys outside the output root, non-empty and not
    archived."""
    return listing.filter(
        is_readable_csv("object_key", "first_line", "storage_class", output_prefix)
    )


def bucket_kind(key: str = "object_key"):
    """Capacity-planning kind of a key: folder, output, csv, xlsx or other (first rule wins)."""
    k = F.col(key)
    return (
        F.when(k.endswith("/"), "folder")
        .when(k.startswith(OUTPUT_PREFIX), "output")
        .when(k.endswith(".csv"), "csv")
        .when(k.endswith(".xlsx"), "xlsx")
        .otherwise("other")
    )
