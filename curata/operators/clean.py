"""Row filters and casts of the curation: required cells, lenient casts, the area threshold."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.casts import lenient_float, lenient_int
from curata.functions.text import is_present
from curata.schema import AREA, AREA_FLAG, SOURCE_COLUMN


def require_present(df: DataFrame, columns: Iterable[str] = (AREA, AREA_FLAG)) -> DataFrame:
    """Keep rows where every named column holds text; null and '' (a blank field) are missing.

    Runs before any cast, so a present but unreadable value such as 'n/a' keeps its row.  Both
    tests reach the Parquet scan as pushed filters.
    """
    cond = None
    for c in columns:
        test = is_present(c)
        cond = test if cond is None else cond & test
    return df if cond is None else df.filter(cond)


_CASTS = {T.FloatType(): lenient_float, T.IntegerType(): lenient_int}


def cast_columns(
    df: DataFrame,
    types: Mapping[str, T.DataType] | None = None,
) -> DataFrame:
    """Cast text columns in place with the lenient rules; unreadable text becomes null.

    By default the floor area becomes a 32-bit float and its flag a 32-bit integer.
    """
    types = types or {AREA: T.FloatType(), AREA_FLAG: T.IntegerType()}
    exprs = {}
    for name, dtype in types.items():
        if dtype not in _CASTS:
            raise ValueError(f"no lenient cast to {dtype.simpleString()}")
        exprs[name] = _CASTS[dtype](name)
    return df.withColumns(exprs)


def at_least(df: DataFrame, column: str = AREA, minimum: float = 80.0) -> DataFrame:
    """Keep rows whose value is at least ``minimum``, inclusive.

    NaN and positive infinity count as above every number and are kept; null is dropped.  A text
    column is cast with the lenient float rule first, so the threshold never fails on bad text.
    """
    if isinstance(df.schema[column].dataType, T.StringType):
        df = df.withColumn(column, lenient_float(column))
    # Spark orders NaN above every number, so NaN passes ``>=`` like positive infinity.
    return df.filter(F.col(column) >= F.lit(minimum))


def non_empty_sources(df: DataFrame, source: str = SOURCE_COLUMN) -> DataFrame:
    """One row per input object that still has rows, with ``rows``; empty inputs do not appear.

    A map-side partial count means only one row per object and task crosses the shuffle.
    """
    return df.groupBy(source).agg(F.count(F.lit(1)).alias("rows"))
