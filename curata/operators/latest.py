"""Current state per key: the latest record of each property reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import is_present
from curata.functions.time import parse_lodged, wall_micros
from curata.schema import AREA, LODGED_AT, POSITION_COLUMN, PROPERTY_TYPE, SOURCE_COLUMN, UPRN

LATEST_COLUMNS = (UPRN, SOURCE_COLUMN, POSITION_COLUMN, "certificate_id", "lodged", PROPERTY_TYPE, AREA)


def rank_key() -> Column:
    """Sort key whose minimum is the winning record: a lodged time first (latest wins, records
    without one rank last), then the smallest object key by bytes, then the smallest position."""
    lodged = F.col("lodged")
    return F.struct(
        lodged.isNull().alias("no_time"),
        (-wall_micros(lodged)).alias("neg_time"),
        F.col(SOURCE_COLUMN).alias("k"),
        F.col(POSITION_COLUMN).alias("r"),
    )


def with_lodged(records: DataFrame) -> DataFrame:
    """Records of a present uprn with their parsed lodgement time, in the current-state layout."""
    return records.filter(is_present(UPRN)).select(
        UPRN, SOURCE_COLUMN, POSITION_COLUMN, "certificate_id",
        parse_lodged(LODGED_AT).alias("lodged"), PROPERTY_TYPE, AREA,
    )


def pick_latest(candidates: DataFrame) -> DataFrame:
    """One row per uprn out of rows in the current-state layout, by ``rank_key``.

    A min over (rank key, row) is an ordinary aggregate, so each task reduces its rows per
    uprn before the shuffle; a uprn with a huge share of rows never lands whole on one task.
    """
    payload = [c for c in LATEST_COLUMNS if c != UPRN]
    best = candidates.groupBy(UPRN).agg(
        F.min(F.struct(rank_key().alias("rank"), F.struct(*payload).alias("row"))).alias("best")
    )
    return best.select(UPRN, *[F.col(f"best.row.{c}").alias(c) for c in payload])


def latest_per_uprn(records: DataFrame) -> DataFrame:
    """The most recently lodged record of every present property reference."""
    return pick_latest(with_lodged(records))
