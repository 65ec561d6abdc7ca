"""Continuous ingestion: clean and split each landed object as it arrives.

The source is a stream of records in which every object arrives whole in one micro-batch (a
file source over landed files, each file holding whole objects, gives exactly that).  The
de-duplication is within an object, so each micro-batch is curated on its own with the batch
plan and no state is kept across objects.  Each micro-batch writes its rows into its own
``batch_id=<n>`` folder under ``<output_root>/<route>/``, replacing that folder only: a
micro-batch replayed after a restart rewrites the same folder, so every object's rows are
stored exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.operators.route import ROUTE
from curata.plans.curation import DEFAULT_SPEC, CurationSpec, clean_and_split
from curata.schema import CURATED_TYPES, HEADER_COLUMNS, POSITION_COLUMN, ROUTES, SOURCE_COLUMN
from curata.session import cut_lineage
from curata.sinks.parquet import COMPRESSION
from curata.sources.records import csv_options, number_rows, tag_rows

BATCH_ID = "batch_id"


def write_micro_batch(output_root: str, spec: CurationSpec, prepare=None):
    """A function that curates one micro-batch into its own folders; given the same batch again, it
    replaces them."""

    def process(batch: DataFrame, batch_id: int) -> None:
        records = prepare(batch) if prepare else batch
        curated = clean_and_split(records, spec).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        curated = curated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for route in spec.routes:
                (
                    curated.filter(F.col(ROUTE) == route).drop(ROUTE)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .option("compression", COMPRESSION)
                    .partitionBy(BATCH_ID)
                    .parquet(f"{output_root.rstrip('/')}/{route}")
                )
        finally:
            curated.unpersist()

    return process


def start_clean_and_split(
    records: DataFrame,
    output_root: str,
    checkpoint: str,
    spec: CurationSpec = DEFAULT_SPEC,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start curating a record stream into ``<output_root>/<route>/batch_id=<n>/``."""
    writer = (
        records.writeStream.foreachBatch(write_micro_batch(output_root, spec))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_clean_and_split_csv(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    spec: CurationSpec = DEFAULT_SPEC,
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Curate CSV objects as they land under ``landing_root``.

    The file stream hands each new file to exactly one micro-batch, whole; inside the batch the
    records are numbered by position in their file, as the batch reader does, and curated.
    Files under the output root are never input.
    """
    reader = csv_options(spark.readStream).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = tag_rows(reader.csv(landing_root.rstrip("/")), sequence=False)

    def prepare(batch: DataFrame) -> DataFrame:
        # Sequence numbers follow the micro-batch's scan; checkpointing freezes them.
        tagged = cut_lineage(batch.withColumn("_seq", F.monotonically_increasing_id()))
        return number_rows(tagged, landing_root)

    writer = (
        raw.writeStream.foreachBatch(write_micro_batch(output_root, spec, prepare))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_outputs(spark: SparkSession, output_root: str, routes=tuple(ROUTES)) -> DataFrame:
    """All curated rows the stream has stored, with route, object key and position."""
    schema = ", ".join(
        [f"{SOURCE_COLUMN} string", f"{POSITION_COLUMN} bigint"]
        + [f"{c} {CURATED_TYPES[c].simpleString()}" for c in HEADER_COLUMNS]
        + [f"{BATCH_ID} bigint"]
    )
    frames = []
    for route in routes:
        try:
            stored = spark.read.schema(schema).parquet(f"{output_root.rstrip('/')}/{route}")
        except AnalysisException:
            # No micro-batch has routed a row here yet.
            continue
        frames.append(stored.select(F.lit(route).alias(ROUTE), SOURCE_COLUMN, POSITION_COLUMN, *HEADER_COLUMNS))
    if not frames:
        return spark.createDataFrame([], f"{ROUTE} string, {schema.rsplit(', ', 1)[0]}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
