"""Which landed objects are in use: notices take objects out of use and bring them back.

Objects are never deleted, so a notice is the only sign that an object's records no longer count.  The
latest notice of an object stands: the greatest ``issued_at``, then the greatest ``notice_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.time import wall_micros
from curata.schema import SOURCE_COLUMN

WITHDRAWN = "withdrawn"
_HOUR = 3_600_000_000


def withdrawn_objects(notices: DataFrame) -> DataFrame:
    """The objects whose latest notice withdraws them, whether they have landed or not."""
    latest = notices.groupBy(SOURCE_COLUMN).agg(F.max_by("status", F.struct("issued_at", "notice_id")).alias("status"))
    return latest.where(F.col("status") == WITHDRAWN).select(SOURCE_COLUMN)


def in_use(rows: DataFrame, notices: DataFrame) -> DataFrame:
    """``rows`` (with an object_key) without those of withdrawn objects."""
    return rows.join(withdrawn_objects(notices), SOURCE_COLUMN, "left_anti")


def times_in_use(objects: DataFrame, notices: DataFrame) -> DataFrame:
    """Each stretch of time in which an object was in use: the columns of ``objects``, ``since``, and
    ``until`` (exclusive; null if it still is).

    An object is in use from its upload on, unless a notice says otherwise.
    """
    uploads = objects.select(SOURCE_COLUMN, F.lit(None).cast("timestamp_ntz").alias("issued_at"), F.lit(None).cast("long").alias("notice_id"),
                             F.lit(None).cast("string").alias("status"))
    steps = uploads.unionByName(notices.select(*uploads.columns))
    following = Window.partitionBy(SOURCE_COLUMN).orderBy("issued_at", "notice_id")
    steps = steps.withColumn("until", F.lead("issued_at").over(following)).where(~F.col("status").eqNullSafe(WITHDRAWN))
    stretches = objects.join(steps.drop("notice_id", "status"), SOURCE_COLUMN)
    stretches = stretches.withColumn("since", F.greatest("issued_at", "last_modified")).drop("issued_at")
    return stretches.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def totals_at(stretches: DataFrame, moments: DataFrame, measures: Sequence[str], at: str = "started_at") -> DataFrame:
    """``moments`` with the sums of ``measures`` over the stretches that hold each moment ``at``.

    Every stretch adds its measures when it starts and takes them away when it ends, so the sums are
    running totals, and no moment is paired with the stretches.  They run over whole hours first, one
    row for each hour with a change, and then within each hour.
    """
    ends = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = stretches.select(ends.alias("end"), *measures).where("end.at is not null")
    changes = changes.groupBy(wall_micros("end.at").alias("_at")).agg(*(F.sum(F.col("end.sign") * F.col(m)).alias(m) for m in measures))
    asked = moments.select(wall_micros(at).alias("_at"), F.struct("*").alias("_moment"), *(F.lit(0).cast("long").alias(m) for m in measures))
    steps = changes.withColumn("_moment", F.lit(None).cast(asked.schema["_moment"].dataType)).unionByName(asked)
    steps = steps.withColumn("_hour", F.floor(F.col("_at") / _HOUR))

    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("_hour").agg(*(F.sum(m).alias(m) for m in measures))
    hours = hours.select("_hour", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_{m}") for m in measures))
    # A change at the very moment counts, so all steps of equal time are summed.
    so_far = Window.partitionBy("_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = steps.select("_hour", "_moment", *(F.sum(m).over(so_far).alias(m) for m in measures)).where("_moment is not null")
    return within.join(hours, "_hour").select("_moment.*", *((F.col(m) + F.col(f"_{m}")).cast("long").alias(m) for m in measures))
