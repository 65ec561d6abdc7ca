"""Reports over the landing listing: capacity, copies, late uploads and restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.files import BATCH_KEY
from curata.functions.time import wall_micros
from curata.sources.listing import bucket_kind, readable_csv_objects


def inventory_summary(listing: DataFrame) -> DataFrame:
    """Object counts, bytes and empty objects per kind and storage class."""
    return listing.groupBy(bucket_kind().alias("kind"), "storage_class").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_objects"),
    )


def identical_copies(listing: DataFrame) -> DataFrame:
    """Readable CSV objects stored more than once: groups of equal etag and size with their
    sorted keys.  Only groups of two or more keys are kept, and a group holds one row per
    copy of a single upload."""
    return (
        readable_csv_objects(listing)
        .groupBy("etag", "size_bytes")
        .agg(F.count(F.lit(1)).alias("objects"), F.sort_array(F.collect_list("object_key")).alias("keys"))
        .filter(F.col("objects") >= 2)
    )


def late_uploads(listing: DataFrame, grace_days: int = 30) -> DataFrame:
    """Readable batch objects uploaded more than ``grace_days`` after the end of their batch
    month, with the whole days late."""
    objects = readable_csv_objects(listing).filter(F.col("object_key").rlike(BATCH_KEY))
    month_start = F.make_date(
        F.regexp_extract("object_key", BATCH_KEY, 1).cast("int"),
        F.regexp_extract("object_key", BATCH_KEY, 2).cast("int"),
        F.lit(1),
    )
    batch_end = F.add_months(month_start, 1).cast("timestamp_ntz")
    # Wall-clock difference of the two zone-less times; the session time zone plays no part.
    late, day = wall_micros("last_modified") - wall_micros("batch_end"), 86_400_000_000
    return (
        objects.select("object_key", batch_end.alias("batch_end"), "last_modified")
        .filter(late > grace_days * day)
        .withColumn("days_late", F.floor(late / day).cast("int"))
    )


def objects_since(listing: DataFrame, since: DataFrame) -> DataFrame:
    """Readable CSV objects uploaded strictly after the time in the one-row DataFrame ``since``;
    all of them when that time is null.

    The time enters as a scalar subquery, so the comparison is a plain filter on the listing.
    """
    mark = since.select(F.max(since.columns[0])).scalar()
    return (
        readable_csv_objects(listing)
        .filter(mark.isNull() | (F.col("last_modified") > mark))
        .select("object_key", "last_modified", "size_bytes")
    )
