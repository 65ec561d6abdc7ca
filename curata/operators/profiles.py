"""Profiles and audits of raw and curated records.

Each report is one aggregation over the records with map-side partial aggregation, so a task
sends at most one row per group across the shuffle whatever the skew of the group keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.casts import lenient_float, lenient_int
from curata.functions.text import is_present, normalise_code, uprn_form
from curata.operators.route import ROUTE, ROUTES, route_column
from curata.plans.curation import area_is_finite
from curata.schema import (
    ADMIN_AREA,
    AREA,
    AREA_FLAG,
    HEADER_COLUMNS,
    POSITION_COLUMN,
    PROPERTY_TYPE,
    SOURCE_COLUMN,
    UPRN,
)


def column_profile(records: DataFrame, columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """Per text column: nulls, blanks (''), distinct non-null values and longest value.

    The columns are unpivoted into (column_name, value) pairs so one aggregation handles all of
    them: the distinct count is a two-level aggregation (group by column and value, then by
    column), which partitions by value and so never funnels a column's values into one task.
    """
    pairs = records.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.coalesce(F.max(F.char_length("value")), F.lit(0)).cast("int").alias("max_chars"),
    )
    names = records.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # Columns that are null on every row still get their row.
    return names.join(profile, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("blanks", F.lit(0)).cast("bigint").alias("blanks"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("max_chars", F.lit(0)).cast("int").alias("max_chars"),
    )


def cast_failure_profile(records: DataFrame) -> DataFrame:
    """Per object and cast column: present values the lenient cast turns into null."""
    failures = records.select(
        SOURCE_COLUMN,
        F.explode(
            F.array(
                F.struct(
                    F.lit(AREA).alias("column_name"),
                    F.when(is_present(AREA) & lenient_float(AREA).isNull(), F.col(AREA)).alias("raw"),
                ),
                F.struct(
                    F.lit(AREA_FLAG).alias("column_name"),
                    F.when(is_present(AREA_FLAG) & lenient_int(AREA_FLAG).isNull(), F.col(AREA_FLAG)).alias("raw"),
                ),
            )
        ).alias("f"),
    ).select(SOURCE_COLUMN, "f.column_name", "f.raw").filter(F.col("raw").isNotNull())
    per_value = failures.groupBy(SOURCE_COLUMN, "column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(SOURCE_COLUMN, "column_name").agg(
        F.sum("n").cast("bigint").alias("failed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_failed_values"),
    )


def uprn_format_profile(records: DataFrame) -> DataFrame:
    """How property references are written: records, distinct texts and objects per form."""
    forms = records.select(uprn_form(UPRN).alias("form"), UPRN, SOURCE_COLUMN)
    return forms.groupBy("form").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(UPRN).alias("distinct_values"),
        F.count_distinct(SOURCE_COLUMN).alias("objects"),
    )


def property_type_profile(records: DataFrame) -> DataFrame:
    """Each exact raw property type with its record count and the route it reaches, if any."""
    return records.groupBy(PROPERTY_TYPE).agg(F.count(F.lit(1)).alias("records")).select(
        PROPERTY_TYPE, "records", route_column(PROPERTY_TYPE).alias("routed_to")
    )


def repeated_lines(records: DataFrame, columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """Objects holding records that repeat an earlier record in every header column.

    Equal tuples are counted with one aggregation on (object, all columns), nulls matching
    nulls; a second, small aggregation per object sums them up.
    """
    tuples = records.groupBy(SOURCE_COLUMN, *columns).agg(F.count(F.lit(1)).alias("n"))
    per_object = tuples.groupBy(SOURCE_COLUMN).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
    )
    return per_object.withColumn(
        "repeated_records", F.col("records") - F.col("distinct_records")
    ).filter(F.col("repeated_records") > 0)


def cross_source_duplicates(large: DataFrame) -> DataFrame:
    """Property references (not null, not blank) found in two or more objects after the area
    filter, with the object and record counts."""
    per_object = (
        large.filter(is_present(UPRN))
        .groupBy(UPRN, SOURCE_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_object.groupBy(UPRN)
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("n").cast("bigint").alias("records"))
        .filter(F.col("objects") >= 2)
    )


def top_areas(records: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` area codes with most records (trimmed, upper-cased, blanks left out), with
    their share of the counted rows.  Ties rank by code.

    The top rows come from Spark's take-ordered plan (a top-k per task, then a merge of those),
    so only ``limit`` rows per task leave the aggregation; the total is a scalar subquery.
    """
    counts = (
        records.select(normalise_code(ADMIN_AREA).alias(ADMIN_AREA))
        .filter(F.col(ADMIN_AREA).isNotNull())
        .groupBy(ADMIN_AREA)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    total = counts.agg(F.sum("records")).scalar()
    top = counts.orderBy(F.desc("records"), F.asc(ADMIN_AREA)).limit(limit)
    # The rank window runs over the ``limit`` rows that are left.
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc(ADMIN_AREA)))
    return top.select(
        rank.cast("int").alias("rank"), ADMIN_AREA, "records", (F.col("records") / total).alias("share")
    )


def area_type_summary(curated: DataFrame) -> DataFrame:
    """Per route and exact area code: records, finite areas, their mean and largest value."""
    finite = area_is_finite(AREA)
    return curated.groupBy(ROUTE, ADMIN_AREA).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(finite, 1)).alias("finite_records"),
        F.avg(F.when(finite, F.col(AREA).cast("double"))).alias("mean_floor_area"),
        F.max(F.when(finite, F.col(AREA))).alias("max_floor_area"),
    )


def load_audit(listing_objects: DataFrame, records: DataFrame, curated: DataFrame) -> DataFrame:
    """Per object: records read, present, large, distinct uprn groups and rows per route.

    ``listing_objects`` holds one row per object to report (object_key).  Step counts come from
    one aggregation over the records and one over the curated rows; both are per-object tables
    joined to the object list.
    """
    area = lenient_float(AREA)
    present = is_present(AREA) & is_present(AREA_FLAG)
    large = present & ((area >= 80) | F.isnan(area))
    steps = (
        records.select(
            SOURCE_COLUMN,
            UPRN,
            present.alias("present"),
            large.alias("large"),
        )
        .groupBy(SOURCE_COLUMN, UPRN)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("present"), 1)).alias("present"),
            F.count(F.when(F.col("large"), 1)).alias("large"),
        )
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.sum("records").alias("records"),
            F.sum("present").alias("present"),
            F.sum("large").alias("large"),
            F.count(F.when(F.col("large") > 0, 1)).alias("uprn_groups"),
        )
    )
    routed = curated.groupBy(SOURCE_COLUMN).agg(
        F.count(F.when(F.col(ROUTE) == "flats", 1)).alias("flats"),
        F.count(F.when(F.col(ROUTE) == "houses", 1)).alias("houses"),
    )
    out = listing_objects.select(SOURCE_COLUMN).join(steps, SOURCE_COLUMN, "left").join(routed, SOURCE_COLUMN, "left")
    return out.select(
        SOURCE_COLUMN,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "present", "large", "uprn_groups", "flats", "houses")],
    )


def rejected_rows(records: DataFrame, minimum: float = 80.0, routes: Mapping[str, str] = ROUTES, across: bool = False) -> DataFrame:
    """Every record the curation drops, with the first rule that drops it.

    ``minimum`` and ``routes`` are the curation's; with ``across`` it keeps one row per property
    over all objects instead of one in each.

    Reasons in order: missing_required, area_unparseable, below_threshold, duplicate_in_object,
    unrouted_type.  The first line of each (object, uprn) group among the large records is a
    ``min(row_no)`` aggregation, combined on each task before the shuffle, so a group holding a
    large share of the rows never lands whole on one task; it is joined back null-safely on the
    group key (one row per group on that side, which adaptive execution splits if skewed).
    """
    area = lenient_float(AREA)
    present = is_present(AREA) & is_present(AREA_FLAG)
    flagged = records.select(
        SOURCE_COLUMN, POSITION_COLUMN, UPRN, PROPERTY_TYPE,
        present.alias("_present"), area.alias("_area"),
    )
    large_test = F.col("_present") & (F.col("_area") >= minimum)
    small = flagged.filter(~F.coalesce(large_test, F.lit(False))).select(
        SOURCE_COLUMN, POSITION_COLUMN,
        F.when(~F.col("_present"), "missing_required")
        .when(F.col("_area").isNull(), "area_unparseable")
        .otherwise("below_threshold")
        .alias("reason"),
    )
    large = flagged.filter(large_test)
    place = F.struct(SOURCE_COLUMN, POSITION_COLUMN)
    firsts = large.groupBy(*([] if across else [SOURCE_COLUMN]), UPRN).agg(F.min(place).alias("_first"))
    same = F.col(f"l.{UPRN}").eqNullSafe(F.col(f"f.{UPRN}"))
    if not across:
        same = (F.col(f"l.{SOURCE_COLUMN}") == F.col(f"f.{SOURCE_COLUMN}")) & same
    joined = large.alias("l").join(firsts.alias("f"), same)
    dup = joined.select(
        F.col(f"l.{SOURCE_COLUMN}").alias(SOURCE_COLUMN),
        F.col(f"l.{POSITION_COLUMN}").alias(POSITION_COLUMN),
        F.when(F.struct(f"l.{SOURCE_COLUMN}", f"l.{POSITION_COLUMN}") > F.col("_first"), "duplicate_in_object")
        .when(route_column(f"l.{PROPERTY_TYPE}", routes).isNull(), "unrouted_type")
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return small.unionByName(dup)


def rejections_per_object(records: DataFrame) -> DataFrame:
    """Per object and reason, how many records the curation drops (from ``rejected_rows``)."""
    return rejected_rows(records).groupBy(SOURCE_COLUMN, "reason").agg(F.count(F.lit(1)).alias("records"))


# Energy rating letters, best to worst.
ENERGY_RATINGS = ("A", "B", "C", "D", "E", "F", "G")


def rating_mix(curated: DataFrame) -> DataFrame:
    """Curated rows per route, normalised area code and energy rating; ratings that are not a
    single letter A to G after trimming and upper-casing count as 'invalid'."""
    rating = F.upper(F.trim(F.col("energy_rating")))
    return curated.groupBy(
        ROUTE,
        normalise_code(ADMIN_AREA).alias(ADMIN_AREA),
        F.when(rating.isin(*ENERGY_RATINGS), rating).otherwise(F.lit("invalid")).alias("energy_rating"),
    ).agg(F.count(F.lit(1)).alias("records"))


def reused_certificates(records: DataFrame) -> DataFrame:
    """Certificate references (present, exact text) found in two or more objects, with the
    number of objects and records; a re-sent batch or a reused reference shows up here."""
    per_object = (
        records.filter(is_present("certificate_id"))
        .groupBy("certificate_id", SOURCE_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_object.groupBy("certificate_id")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("n").cast("bigint").alias("records"))
        .filter(F.col("objects") >= 2)
    )
