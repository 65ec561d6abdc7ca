"""Expressions over object keys: file kinds, readability and batch months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_PREFIX = "output/"
ARCHIVED_CLASS = "GLACIER"
BATCH_KEY = r"^incoming/([0-9]{4})/(0[1-9]|1[0-2])/"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_kind(key: Column | str) -> Column:
    """'csv' or 'xlsx' by the case-sensitive end of the whole key, else null."""
    k = _c(key)
    return F.when(k.endswith(".csv"), "csv").when(k.endswith(".xlsx"), "xlsx")


def is_readable_csv(
    key: Column | str = "object_key",
    first_line: Column | str = "first_line",
    storage_class: Column | str = "storage_class",
    output_prefix: str = OUTPUT_PREFIX,
) -> Column:
    """A listed object the job can load: a .csv key outside the output root, with content,
    not archived."""
    k = _c(key)
    return (
        k.endswith(".csv")
        & ~k.startswith(output_prefix)
        & _c(first_line).isNotNull()
        & (_c(storage_class) != ARCHIVED_CLASS)
    )


def batch_month_from_key(key: Column | str) -> Column:
    """First day of the batch month named by an 'incoming/YYYY/MM/' key, else null."""
    k = _c(key)
    return F.when(
        k.rlike(BATCH_KEY),
        F.make_date(
            F.regexp_extract(k, BATCH_KEY, 1).cast("int"),
            F.regexp_extract(k, BATCH_KEY, 2).cast("int"),
            F.lit(1),
        ),
    )
