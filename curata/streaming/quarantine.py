"""A stream that sets objects with an unexpected header aside instead of stopping, and their replay.

The stream's rows are records with their object's key and first line; an object without records is one
row whose position is null.  As in ``curata.streaming.ingest``, each object arrives whole in one
micro-batch, and a micro-batch that runs again replaces what it stored, so nothing is stored twice.

Below ``<quarantine_root>`` lie ``objects`` (what arrived and whether it was held), ``held`` (the
records set aside) and ``released`` (the keys of objects that a replay took in).  A held object stays
in quarantine until it is in ``released``; nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.operators.route import ROUTE
from curata.plans.curation import DEFAULT_SPEC, CurationSpec, clean_and_split
from curata.schema import EXPECTED_HEADER, POSITION_COLUMN, RAW_RECORD_SCHEMA, ROUTES, SOURCE_COLUMN
from curata.sinks.parquet import COMPRESSION
from curata.streaming.ingest import BATCH_ID, read_stream_outputs, write_micro_batch

ARRIVING_SCHEMA = ", ".join(["first_line string", *(f"{f.name} {f.dataType.simpleString()}" for f in RAW_RECORD_SCHEMA)])
_OBJECTS = f"{SOURCE_COLUMN} string, first_line string, records long, held boolean, {BATCH_ID} long"


def _replace_batches(rows: DataFrame, path: str) -> None:
    """Store rows by micro-batch, in place of what the same micro-batches stored before."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    writer.partitionBy(BATCH_ID).parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing is stored there yet
        return spark.createDataFrame([], schema)


def start_with_quarantine(
    arriving: DataFrame, output_root: str, quarantine_root: str, checkpoint: str,
    expected: str = EXPECTED_HEADER, spec: CurationSpec = DEFAULT_SPEC, available_now: bool = False,
) -> StreamingQuery:
    """Curate arriving objects whose first line is ``expected``, and hold all others."""
    held = ~F.col("first_line").eqNullSafe(expected)
    curate = write_micro_batch(output_root, spec, lambda batch: batch.where(~held & F.col(POSITION_COLUMN).isNotNull()).drop("first_line"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            curate(batch, batch_id)
            marked = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
            _replace_batches(marked.where(held & F.col(POSITION_COLUMN).isNotNull()), f"{quarantine_root}/held")
            objects = marked.groupBy(SOURCE_COLUMN, "first_line", BATCH_ID).agg(F.count(POSITION_COLUMN).alias("records")).withColumn("held", held)
            _replace_batches(objects, f"{quarantine_root}/objects")
        finally:
            batch.unpersist()

    writer = arriving.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _has_columns(first_line: Column, needed: Sequence[str]) -> Column:
    """Whether a header names all these columns, in any order and case."""
    names = F.split(F.lower(F.regexp_replace(first_line, "^\ufeff", "")), ",")
    return F.coalesce(F.size(F.array_except(F.array(*(F.lit(n.lower()) for n in needed)), names)) == 0, F.lit(False))


def quarantined(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """The objects in quarantine now: object_key, first_line, records and the micro-batch of each."""
    released = _stored(spark, f"{quarantine_root}/released", f"{SOURCE_COLUMN} string, {BATCH_ID} long")
    return _stored(spark, f"{quarantine_root}/objects", _OBJECTS).where("held").drop("held").join(released, [SOURCE_COLUMN, BATCH_ID], "left_anti")


def replay_quarantine(spark: SparkSession, output_root: str, quarantine_root: str, spec: CurationSpec = DEFAULT_SPEC) -> None:
    """Curate the objects in quarantine whose header has all columns that the curation needs, and
    release them.

    What is released of a micro-batch goes to one folder of its own in each output.  A replay that
    stops before the release is recorded writes the same folders again, so no row is stored twice,
    and one with nothing left to release writes nothing.
    """
    needed = (*spec.required, spec.dedup_key, spec.route_column)
    fit = quarantined(spark, quarantine_root).where(_has_columns(F.col("first_line"), needed))
    batches = [r[BATCH_ID] for r in fit.select(BATCH_ID).distinct().collect()]
    if not batches:
        return
    # All of a micro-batch's objects that fit are released together, in one folder.
    together = F.col(BATCH_ID).isin(batches) & _has_columns(F.col("first_line"), needed)
    records = _stored(spark, f"{quarantine_root}/held", f"{ARRIVING_SCHEMA}, {BATCH_ID} long").where(together)
    curated = clean_and_split(records.drop("first_line"), spec).withColumn(BATCH_ID, -1 - F.col(BATCH_ID))
    for route in spec.routes:
        _replace_batches(curated.where(F.col(ROUTE) == route).drop(ROUTE), f"{output_root.rstrip('/')}/{route}")
    objects = _stored(spark, f"{quarantine_root}/objects", _OBJECTS).where("held").where(together)
    _replace_batches(objects.select(SOURCE_COLUMN, BATCH_ID), f"{quarantine_root}/released")


def object_states(spark: SparkSession, output_root: str, quarantine_root: str, routes: Sequence[str] = tuple(ROUTES)) -> DataFrame:
    """Each object that arrived: its state ('streamed', 'released' or 'quarantined'), its records, and
    its rows in each output."""
    still = quarantined(spark, quarantine_root).select(SOURCE_COLUMN, F.lit("quarantined").alias("now"))
    counts = read_stream_outputs(spark, output_root, routes).groupBy(SOURCE_COLUMN).pivot(ROUTE, list(routes)).count()
    objects = _stored(spark, f"{quarantine_root}/objects", _OBJECTS).join(still, SOURCE_COLUMN, "left").join(counts, SOURCE_COLUMN, "left")
    state = F.coalesce("now", F.when(F.col("held"), "released").otherwise("streamed"))
    return objects.select(SOURCE_COLUMN, state.alias("state"), "records", *(F.coalesce(r, F.lit(0)).cast("long").alias(r) for r in routes))
