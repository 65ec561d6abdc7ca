"""Comparing stored rows with the rows that should be there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row that is not stored as often as expected, with both numbers.

    Rows are compared by all columns of ``expected``; nulls are equal, and so are NaNs.
    """
    columns = expected.columns
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = expected.select("*", one.alias("expected"), none.alias("stored")).unionByName(
        stored.select(*columns, none.alias("expected"), one.alias("stored"))
    )
    return both.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored")).where("expected <> stored")
