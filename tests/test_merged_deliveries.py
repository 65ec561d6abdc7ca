"""Deliveries with different columns in one table for each route."""

from __future__ import annotations

from collections import Counter

from curata import jobs
from curata.plans.merged import exact_names, merge_deliveries

NEEDED = "uprn,property_type,total_floor_area,total_floor_area_known"


def test_new_columns_reach_the_tables_and_old_rows_stay(spark, scratch):
    runs = [
        [("d1", "a.csv", f"{NEEDED},Note\n1,flat,90,1,x\n2,house,95,1,\n")],
        [
            ("d2", "a.csv", f"note,{NEEDED},a.b c\ny,3,flat,90,1,z\n"),
            ("d3", "a.csv", f"{NEEDED},uprn\n4,flat,90,1,4\n"),
            ("d4", "a.csv", "other\n1\n"),
        ],
    ]
    for number, files in enumerate(runs):
        merge_deliveries(spark, spark.createDataFrame(files, "delivery string, object_key string, content string"), f"{scratch}/out", f"{scratch}/{number}", "merged_test")
    with exact_names(spark):
        flats = spark.table("merged_test.flats")
        assert flats.columns == sorted([*NEEDED.split(","), "Note"]) + ["a.b c", "note"]
        rows = {r["uprn"]: (r["Note"], r["note"], r["a.b c"], r["total_floor_area"]) for r in flats.collect()}
        assert rows == {"1": ("x", None, None, 90.0), "3": (None, "y", "z", 90.0)}
        assert spark.table("merged_test.houses").count() == 1


def test_contents_equal_those_of_the_curated_deliveries(spark, tiny_dir):
    cells, totals, columns = {}, Counter(), set()
    for r in jobs.curate_deliveries(spark, tiny_dir).collect():
        totals[r.route] += 1
        for name, value in {**dict(zip(r.column_names, r.cells, strict=True)), "total_floor_area": r.total_floor_area, "total_floor_area_known": r.total_floor_area_known}.items():
            columns.add(name)
            if value is not None:
                cells.setdefault((r.route, name), []).append(str(value))
    found = {(r.route, r.column_name): (r.rows, r.filled, r.distinct_values) for r in jobs.merge_deliveries_into_one_table(spark, tiny_dir).collect()}
    assert {c for _, c in found} >= columns and len(found) == 2 * len({c for _, c in found})
    for (route, name), got in found.items():
        values = cells.get((route, name), [])
        assert got == (totals[route], len(values), len(set(values)))
