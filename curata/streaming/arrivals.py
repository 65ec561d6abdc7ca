"""Monitoring arrivals in the landing bucket: objects, bytes and records per hour of upload.

The stream holds one event per landed object (object_key, last_modified, size_bytes, records).
Counts per tumbling hour window are a streaming aggregation whose state (one row per hour)
lives in the checkpoint.  Without a watermark every object is counted however late it lands;
the state then grows with the number of hours covered, not with the data.  With
``late_limit`` set, state for windows older than the watermark is dropped and objects later
than that are no longer counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.functions.time import from_wall_micros, wall_micros
from curata.sinks.merge import upsert_batch

#: Partitions of the state.  It has one row per hour, and every micro-batch commits each partition.
STATE_PARTITIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def arrival_counts(objects: DataFrame, window: str = "1 hour", late_limit: str | None = None) -> DataFrame:
    """Objects, bytes and records per upload-time window.

    The zone-less upload time is mapped to an instant by reading its wall clock as UTC (the
    streaming watermark needs an instant), and window starts are mapped back the same way, so
    windows are whole wall-clock hours whatever the session time zone.
    """
    events = objects.withColumn("event_time", F.timestamp_micros(wall_micros("last_modified")))
    if late_limit:
        events = events.withWatermark("event_time", late_limit)
    counts = events.groupBy(F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("records"),
    )
    start = from_wall_micros(F.unix_micros(F.col("w.start")))
    return counts.select(start.alias("window_start"), "objects", "bytes", "records")


def start_arrival_counts(
    objects: DataFrame,
    target: str,
    checkpoint: str,
    window: str = "1 hour",
    available_now: bool = True,
    late_limit: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Keep the counts of every window up to date as objects arrive.

    Without ``late_limit`` each micro-batch replaces ``target``, a folder that belongs to this
    query, with the complete result table (one row per window; every object is counted however
    late).  With ``late_limit`` the state
    of windows older than the watermark is dropped, and each micro-batch upserts the windows it
    changed into catalog table ``table`` (versions under ``target``).
    """
    spark = objects.sparkSession
    counts = arrival_counts(objects, window, late_limit)
    if late_limit:
        if not table:
            raise ValueError("a lateness limit needs a table to upsert the windows into")

        def upsert(batch: DataFrame, batch_id: int) -> None:
            upsert_batch(spark, table, batch, ["window_start"], f"{target.rstrip('/')}/v{batch_id:08d}")

        writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    else:

        def publish(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(target)

        writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings that it starts with.
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
