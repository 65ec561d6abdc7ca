"""Routing rows to named outputs by an exact category value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.schema import PROPERTY_TYPE, ROUTES

ROUTE = "route"


def route_column(column: str = PROPERTY_TYPE, routes: Mapping[str, str] = ROUTES) -> Column:
    """The route name whose value equals ``column`` exactly (case and spaces count), else null."""
    expr = None
    for name, value in routes.items():
        expr = (F.when if expr is None else expr.when)(F.col(column) == value, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def split_by(
    df: DataFrame,
    column: str = PROPERTY_TYPE,
    routes: Mapping[str, str] = ROUTES,
) -> DataFrame:
    """Label each row with its route in a leading ``route`` column and drop unrouted rows.

    Routes are disjoint.  One labelled DataFrame serves every output, so the upstream work runs
    once; ``outputs`` below gives the per-route views.
    """
    labelled = df.select(route_column(column, routes).alias(ROUTE), "*")
    return labelled.filter(F.col(ROUTE).isNotNull())


def outputs(routed: DataFrame, routes: Mapping[str, str] = ROUTES) -> dict[str, DataFrame]:
    """Per-route DataFrames of a routed table, without the route column."""
    return {
        name: routed.filter(F.col(ROUTE) == name).drop(ROUTE) for name in routes
    }
