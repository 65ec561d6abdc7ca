"""What changed in the outputs since an earlier moment, published together with the outputs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.operators.usage import in_use
from curata.plans.curation import CurationSpec, clean_and_split
from curata.plans.incremental import wall_time
from curata.schema import POSITION_COLUMN, SOURCE_COLUMN
from curata.sinks.published import publish_routes
from curata.sources.listing import readable_csv_objects

CHANGES = "changes"
ACROSS_OBJECTS = CurationSpec(scope="all")


def output_rows(listing: DataFrame, records: DataFrame, notices: DataFrame, until: datetime.datetime | None = None, spec: CurationSpec = ACROSS_OBJECTS) -> DataFrame:
    """The outputs' rows from the readable objects in use now or, with ``until``, at that time."""
    objects = readable_csv_objects(listing)
    if until is not None:
        objects = objects.where(F.col("last_modified") <= wall_time(until))
        notices = notices.where(F.col("issued_at") <= wall_time(until))
    counted = records.join(in_use(objects.select(SOURCE_COLUMN), notices), SOURCE_COLUMN, "left_semi")
    return clean_and_split(counted, spec).drop(SOURCE_COLUMN, POSITION_COLUMN)


def row_changes(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """``change`` ('added', 'changed' or 'removed') and the row, for each key whose row differs.

    Both have one row per key.  Values compare exactly; null equals null and NaN equals NaN.  A removed
    row is given as it was before.
    """
    new, old = (df.select(F.struct(*(F.col(f"`{c}`") for c in now.columns)).alias(name)) for df, name in ((now, "new"), (before, "old")))
    pairs = new.withColumn("new_key", F.col(f"new.{key}")).join(
        old.withColumn("old_key", F.col(f"old.{key}")), F.col("new_key").eqNullSafe(F.col("old_key")), "full_outer"
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = pairs.where(~F.col("new").eqNullSafe(F.col("old")))
    return differing.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def publish_with_changes(now: DataFrame, before: DataFrame, root: str, spec: CurationSpec = ACROSS_OBJECTS) -> None:
    """Replace the outputs under ``root`` by ``now``, and at the same moment the table ``changes`` there
    by what differs from ``before``."""
    publish_routes(now, root, tuple(spec.routes), beside={CHANGES: row_changes(now, before, spec.dedup_key)})
