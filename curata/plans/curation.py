"""The curation transform: require, cast, threshold, de-duplicate per object, route.

Order matters and is kept exactly: the area filter runs before the de-duplication (a too-small
duplicate can never win), and routing runs after it (a survivor of another type removes its
group from every output).  The whole transform is one scan and one shuffle on
(object_key, uprn), with every filter below the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.text import quoted
from curata.operators.clean import at_least, cast_columns, require_present
from curata.operators.dedup import keep_first, keep_one
from curata.operators.route import ROUTE, split_by
from curata.schema import (
    AREA,
    AREA_FLAG,
    HEADER_COLUMNS,
    POSITION_COLUMN,
    PROPERTY_TYPE,
    ROUTES,
    SOURCE_COLUMN,
    UPRN,
)


@dataclass(frozen=True)
class CurationSpec:
    """Parameters of the curation; the defaults are the property-certificate job.

    ``survivor`` picks which row of a duplicate group is kept: ``"first_line"`` keeps the
    row that comes first in its object (smallest position), so reruns and both outputs agree;
    ``"any"`` keeps an arbitrary row of the group.  ``scope`` is ``"object"`` to
    de-duplicate within each input object, or ``"all"`` to keep one row per key overall (then the
    first row is the one from the smallest object key, then the smallest position).
    """

    required: Sequence[str] = (AREA, AREA_FLAG)
    area_column: str = AREA
    minimum_area: float = 80.0
    dedup_key: str = UPRN
    scope: str = "object"
    survivor: str = "first_line"
    route_column: str = PROPERTY_TYPE
    routes: Mapping[str, str] = field(default_factory=lambda: dict(ROUTES))


DEFAULT_SPEC = CurationSpec()


def curated_columns(df: DataFrame) -> list[str]:
    """Output column order: route, object key and position, then the remaining columns."""
    lead = [c for c in (ROUTE, SOURCE_COLUMN, POSITION_COLUMN) if c in df.columns]
    header = [c for c in HEADER_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in lead and c not in header]
    return lead + header + rest


def large_records(records: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """Records with both required cells present, cast, at or above the area threshold."""
    present = require_present(records, spec.required)
    return at_least(cast_columns(present), spec.area_column, spec.minimum_area)


def deduplicate(large: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per key group of the cast, filtered records, within objects or overall."""
    if spec.scope not in ("object", "all"):
        raise ValueError(f"unknown de-duplication scope {spec.scope!r}")
    keys = [SOURCE_COLUMN, spec.dedup_key] if spec.scope == "object" else [spec.dedup_key]
    if spec.survivor == "any":
        return keep_one(large, keys)
    if spec.survivor != "first_line":
        raise ValueError(f"unknown survivor rule {spec.survivor!r}")
    return keep_first(large, keys, [SOURCE_COLUMN, POSITION_COLUMN])


def clean_and_split(records: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """The curated, routed rows: ``route`` first, then the record's columns with area and flag
    cast.  Rows whose survivor has no route are dropped; an empty input gives an empty result
    with the same columns."""
    return route_survivors(large_records(records, spec), spec)


def route_survivors(large: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """The last two steps: de-duplicate cast, filtered records and route what is left."""
    routed = split_by(deduplicate(large, spec), spec.route_column, spec.routes)
    return routed.select(*map(quoted, curated_columns(routed)))


def area_is_finite(column: str = AREA):
    """True for a finite area (not NaN, not infinite, not null)."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
