"""Analytics over raw and curated records: time series, lateness, sketches and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.files import batch_month_from_key
from curata.functions.text import is_present, normalise_code
from curata.functions.time import parse_lodged
from curata.operators.route import ROUTE
from curata.plans.curation import area_is_finite
from curata.schema import ADMIN_AREA, AREA, LODGED_AT, POSITION_COLUMN, SOURCE_COLUMN, UPRN

PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def monthly_lodgements(curated: DataFrame) -> DataFrame:
    """Curated rows per lodgement month, normalised area code and route.

    Rows without a readable lodgement time take no part; blank area codes form one null group.
    """
    lodged = parse_lodged(LODGED_AT)
    return (
        curated.select(
            F.trunc(lodged.cast("date"), "month").alias("month"),
            normalise_code(ADMIN_AREA).alias(ADMIN_AREA),
            ROUTE,
        )
        .filter(F.col("month").isNotNull())
        .groupBy("month", ADMIN_AREA, ROUTE)
        .agg(F.count(F.lit(1)).alias("records"))
    )


def late_lodgements(records: DataFrame) -> DataFrame:
    """Records lodged before the month of the batch that delivered them, with months late."""
    batch_month = batch_month_from_key(SOURCE_COLUMN)
    lodged = parse_lodged(LODGED_AT)
    rows = records.select(
        SOURCE_COLUMN, POSITION_COLUMN, batch_month.alias("batch_month"), lodged.alias("lodged")
    ).filter(F.col("batch_month").isNotNull() & (F.col("lodged") < F.col("batch_month").cast("timestamp_ntz")))
    lodged_month = F.trunc(F.col("lodged").cast("date"), "month")
    months = (F.year("batch_month") - F.year(lodged_month)) * 12 + (
        F.month("batch_month") - F.month(lodged_month)
    )
    return rows.withColumn("months_late", months.cast("int"))


def floor_area_quantiles(
    curated: DataFrame, percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of the finite floor areas per route.

    ``percentile_approx`` keeps a mergeable quantile summary per task and merges them, so its
    memory is fixed by ``accuracy`` (rank error at most 1/accuracy of the count), not by the
    data.  Each answer is an actual area value.
    """
    summary = curated.filter(area_is_finite(AREA)).groupBy(ROUTE).agg(
        F.percentile_approx(F.col(AREA), list(percentiles), accuracy).alias("q")
    )
    return summary.select(
        ROUTE,
        F.posexplode("q").alias("i", AREA),
    ).select(
        ROUTE,
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("p"),
        F.col(AREA).cast("float").alias("floor_area"),
    )


def distinct_uprns_per_area(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct property references per exact area code (present references only).

    An HLL sketch per group is built on each task and merged; at lg_config_k 14 a sketch is a
    few kB and the relative error about 0.8%.  Small groups are counted exactly: the sketch
    keeps the values' hashes in a list until it grows past a few hundred.
    """
    return (
        records.filter(is_present(UPRN))
        .groupBy(ADMIN_AREA)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(UPRN, lg_config_k)).alias("distinct_uprns"))
    )


def qa_sample(records: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each record independently with probability ``fraction`` (Bernoulli sampling per
    task, no shuffle)."""
    return records.sample(withReplacement=False, fraction=fraction, seed=seed)
