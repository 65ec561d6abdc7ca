"""Deliveries with different columns, appended to one table for each route.

A table has every column that any delivery brought, by its exact name; rows of deliveries without it
are null there.  Names that differ only in case are different columns, so the tables are written and
read inside ``exact_names``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.catalog import apply_changes
from curata.functions.text import quoted
from curata.operators.route import ROUTE
from curata.plans.curation import DEFAULT_SPEC, CurationSpec
from curata.plans.deliveries import curate_files
from curata.schema import AREA, AREA_FLAG
from curata.sinks.parquet import COMPRESSION, files_for, to_files

CONTENTS_SCHEMA = "route string, column_name string, data_type string, rows long, filled long, distinct_values long"
CASE_SENSITIVE = "spark.sql.caseSensitive"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Within it, the session tells column names apart that differ only in case."""
    before = spark.conf.get(CASE_SENSITIVE)
    spark.conf.set(CASE_SENSITIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(CASE_SENSITIVE, before)


def merge_deliveries(
    spark: SparkSession, files: DataFrame, output_root: str, work: str, database: str, spec: CurationSpec = DEFAULT_SPEC
) -> None:
    """Curate the deliveries in ``files`` (delivery, object_key, content) and append their rows to
    ``<output_root>/<route>/``, registered as one table for each route in ``database``.

    Columns that are new are added to the existing entries.  A delivery that fails takes no part (see
    ``curate_deliveries``); without any other, nothing is written.  ``work`` is an unused folder.
    """
    _, headers, curated = curate_files(spark, files, work, spec)
    # One short row for each distinct column name.
    named = {r[0] for r in headers.where("cause is null").select(F.explode("column_names")).distinct().collect()}
    if not named:
        return
    counts = {r[ROUTE]: r["count"] for r in curated.groupBy(ROUTE).count().collect()}
    locations = {route: f"{output_root.rstrip('/')}/{route}" for route in spec.routes}
    schemas = {}
    with exact_names(spark):
        for route, location in locations.items():
            table = f"{quoted(database)}.{quoted(route)}"
            known = spark.table(table).columns if spark.catalog.tableExists(table) else []
            columns = [*known, *sorted(named.difference(known))]
            cells = {c: F.get("cells", F.array_position("column_names", F.lit(c)) - 1) for c in columns} | {c: F.col(c) for c in (AREA, AREA_FLAG)}
            rows = curated.where(F.col(ROUTE) == route).select(*(cells[c].alias(c) for c in columns))
            to_files(rows, files_for(counts.get(route, 0))).write.mode("append").option("compression", COMPRESSION).parquet(location)
            schemas[route] = rows.schema
        apply_changes(spark, database, locations, schemas)


def column_contents(rows: DataFrame) -> DataFrame:
    """For each column: column_name, data_type, rows, how many of them are filled, and how many
    distinct values there are."""
    kinds = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())])
    names = rows.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in rows.schema.fields], kinds)
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("string").alias("value")) for c in rows.columns)))
    values = rows.select(cells.alias("cell")).select("cell.*").where("value is not null").groupBy("column_name", "value").count()
    found = values.groupBy("column_name").agg(F.sum("count").alias("filled"), F.count("*").alias("distinct_values"))
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "distinct_values"))
    return names.join(found, "column_name", "left").select("column_name", "data_type", rows.agg(F.count("*")).scalar().alias("rows"), *counts)


def write_contents(spark: SparkSession, database: str, path: str, spec: CurationSpec = DEFAULT_SPEC) -> None:
    """Store the ``column_contents`` of each route's table, if there is one, under ``path``."""
    spark.createDataFrame([], CONTENTS_SCHEMA).write.parquet(path)
    with exact_names(spark):
        for route in spec.routes:
            table = f"{quoted(database)}.{quoted(route)}"
            if spark.catalog.tableExists(table):
                column_contents(spark.table(table)).select(F.lit(route).alias(ROUTE), "*").write.mode("append").parquet(path)
