"""Outputs with one row per property over all objects, while objects arrive, are withdrawn and return.

Two streams are followed together: records and notices (see ``curata.operators.usage``).  What may
ever be a property's row is kept: the first large record of each object that names it.  So when an
object is withdrawn, the property's next row takes its place, and when the object returns, so does its
row.  Each micro-batch adds its candidates and notices to the store, then works out anew the rows of
the properties they concern, from everything stored so far.

A micro-batch that is repeated stores its candidates and notices twice, which changes no result.
Candidates lie in folders by a hash of their property, and a micro-batch reads and rewrites only the
folders that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.operators.dedup import keep_first
from curata.operators.usage import in_use
from curata.plans.curation import CurationSpec, large_records, route_survivors
from curata.schema import POSITION_COLUMN, SOURCE_COLUMN
from curata.session import cut_lineage
from curata.sinks.merge import BUCKET, DEFAULT_BUCKETS, bucket_of, replace_keys

NOTICE_SCHEMA = "notice_id bigint, issued_at timestamp_ntz, object_key string, status string"
ACROSS_OBJECTS = CurationSpec(scope="all")


def update_outputs(batch: DataFrame, table: str, store: str, spec: CurationSpec = ACROSS_OBJECTS, buckets: int = DEFAULT_BUCKETS) -> None:
    """Take in records (``notice`` is null) and notices, and bring ``table`` up to date."""
    spark, store, key = batch.sparkSession, store.rstrip("/"), spec.dedup_key
    # Each use reads only its columns from the source again, which is less than storing whole records.
    notices = batch.where("notice is not null").select("notice.*")
    records = batch.where("notice is null").drop("notice")
    notices.write.mode("append").parquet(f"{store}/notices")
    arrived = keep_first(large_records(records, spec), [SOURCE_COLUMN, key], [POSITION_COLUMN]).withColumn(BUCKET, bucket_of([key], buckets))
    arrived.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(f"{store}/candidates")

    candidates = spark.read.schema(arrived.schema).parquet(f"{store}/candidates")
    concerned = candidates.join(batch.select(SOURCE_COLUMN).distinct(), SOURCE_COLUMN, "left_semi")
    concerned = cut_lineage(concerned.select(key, BUCKET).distinct())
    touched = [r[0] for r in concerned.select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
    properties = concerned.select(F.col(key).alias("_key"))
    rivals = candidates.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    rivals = rivals.join(properties, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    standing = in_use(rivals, spark.read.schema(NOTICE_SCHEMA).parquet(f"{store}/notices"))
    replace_keys(spark, table, route_survivors(standing, spec), concerned, [key], f"{store}/versions/v", buckets)


def start_dedup_with_withdrawals(
    records: DataFrame, notices: DataFrame, table: str, store: str, checkpoint: str,
    spec: CurationSpec = ACROSS_OBJECTS, available_now: bool = True,
) -> StreamingQuery:
    """Keep catalog table ``table`` equal to the curation of all objects in use, from a stream of
    records and one of notices, in whatever order they arrive.

    ``store`` and ``checkpoint`` are folders of this query alone.  ``read_table`` of
    ``curata.sinks.merge`` gives the table's rows.
    """
    notice = F.struct("notice_id", "issued_at", SOURCE_COLUMN, "status")
    told = notices.select(SOURCE_COLUMN, notice.alias("notice"))
    rows = records.withColumn("notice", F.lit(None).cast(told.schema["notice"].dataType))
    both = rows.unionByName(told, allowMissingColumns=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        update_outputs(batch, table, store, spec)

    writer = both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
