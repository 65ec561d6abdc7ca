"""The history of each property: from when to when its certified values stood."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.text import is_present
from curata.functions.time import parse_lodged
from curata.schema import AREA, LODGED_AT, POSITION_COLUMN, PROPERTY_TYPE, SOURCE_COLUMN, UPRN

VALUES = (PROPERTY_TYPE, AREA, "energy_rating")


def _join_equal(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join periods that follow each other with equal values, within ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    values = F.struct(*VALUES)
    marked = periods.select(
        "*",
        F.lag(values).over(in_time).eqNullSafe(values).alias("goes_on"),
        (F.sum("certificates").over(in_time) - F.col("certificates")).alias("before"),
        F.sum("certificates").over(Window.partitionBy(*keys)).alias("total"),
    )
    until = F.coalesce(F.lead("before").over(in_time), "total")
    return marked.where("not goes_on").withColumn("certificates", until - F.col("before")).drop("goes_on", "before", "total")


def property_history(records: DataFrame) -> DataFrame:
    """One row per period in which a property's type, floor area and energy rating stood.

    Records without a property reference or a lodgement time don't count, and of several with one
    time only the first by object key and position does.  The last period has no end.
    """
    dated = records.where(is_present(UPRN)).withColumn("valid_from", parse_lodged(LODGED_AT)).where("valid_from is not null")
    first = F.min(F.struct(SOURCE_COLUMN, POSITION_COLUMN, *VALUES)).alias("first")
    rows = dated.groupBy(UPRN, "valid_from").agg(first).select(UPRN, "valid_from", *(f"first.{c}" for c in VALUES), F.lit(1).cast("long").alias("certificates"))
    # A reference with very many records is first shortened month by month, in separate tasks.
    monthly = _join_equal(rows.withColumn("month", F.year("valid_from") * 12 + F.month("valid_from")), [UPRN, "month"]).drop("month")
    periods = _join_equal(monthly, [UPRN])
    valid_to = F.lead("valid_from").over(Window.partitionBy(UPRN).orderBy("valid_from"))
    return periods.select(UPRN, "valid_from", valid_to.alias("valid_to"), *VALUES, "certificates")
