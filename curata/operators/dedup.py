"""Keyed de-duplication: one row per key group.

Both forms shuffle once on the group keys.  ``keep_first`` fixes the survivor by an ordering, and
Spark plans its ``row_number() = 1`` filter as a group limit that already runs before the
shuffle, so each task sends at most one row per group; a hot group (one key holding a large share
of the rows) therefore never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__curata_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One whole row per ``keys`` group: the first by ``order_by`` (make the order total).

    Keys compare by exact value; null forms one group of its own.
    """
    order = [F.col(o).asc() if isinstance(o, str) else o for o in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def keep_one(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per ``keys`` group, any of the group's rows (Spark's ``dropDuplicates``)."""
    return df.dropDuplicates(list(keys))
