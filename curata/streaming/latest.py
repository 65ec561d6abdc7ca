"""A current-state table of the latest certificate per property, kept up to date from a stream.

Each micro-batch is reduced to its best record per uprn (the minimum of the ranking key: latest
lodged time, then smallest object key, then smallest position), ranked against the stored rows of
the same uprns, and upserted by uprn.  The table itself is the state, so nothing is kept twice.
Replaying records cannot change a minimum, so replays change nothing, also under a new checkpoint,
and the final table is independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curata.operators.latest import latest_per_uprn, pick_latest
from curata.schema import UPRN
from curata.session import cut_lineage
from curata.sinks.merge import read_table, upsert_batch


def latest_updates(records: DataFrame) -> DataFrame:
    """Per uprn, the best of these records."""
    return latest_per_uprn(records)


def start_latest_per_uprn(
    spark: SparkSession,
    records: DataFrame,
    table: str,
    versions_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start upserting the latest record per uprn into catalog table ``table``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = latest_updates(batch)
        if session.catalog.tableExists(table):
            batch = cut_lineage(batch)
            stored = read_table(session, table).join(batch.select(UPRN), UPRN, "left_semi")
            batch = pick_latest(batch.unionByName(stored))
        upsert_batch(spark, table, batch, [UPRN], f"{versions_root.rstrip('/')}/v{batch_id:08d}")

    writer = records.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
