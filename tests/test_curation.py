"""The curation steps and their order, on small hand-made record tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from curata.operators import at_least, cast_columns, keep_first, keep_one, non_empty_sources, require_present, split_by, union_all
from curata.operators.route import outputs
from curata.plans.curation import CurationSpec, clean_and_split, large_records
from tests.records import frame, record


def _rows(df) -> set:
    """Whole rows as a set, NaN made comparable."""
    return {tuple("NaN" if v != v else v for v in r) for r in df.collect()}


def _area(key, row, uprn, area, flag="1", ptype="flat", **more):
    return record(key, row, uprn=uprn, total_floor_area=area, total_floor_area_known=flag, property_type=ptype, **more)


def test_require_drops_null_and_blank_only(spark):
    df = frame(spark, [
        _area("a.csv", 1, "1", "100"),
        _area("a.csv", 2, "1", None),
        _area("a.csv", 3, "1", ""),
        _area("a.csv", 4, "1", "100", flag=None),
        _area("a.csv", 5, "1", " ", flag="yes"),
        _area("a.csv", 6, "1", "n/a"),
    ])
    assert sorted(r.row_no for r in require_present(df).collect()) == [1, 5, 6]


def test_cast_types_are_int_and_float(spark):
    df = cast_columns(frame(spark, [_area("a.csv", 1, "1", "100", flag="1")]))
    types = dict(df.dtypes)
    assert types["total_floor_area"] == "float" and types["total_floor_area_known"] == "int"


def test_threshold_is_inclusive_and_on_32_bit_values(spark):
    areas = ["80", "79.99", "79.999999", "NaN", "inf", "-inf", "n/a", "-12", "100"]
    df = cast_columns(frame(spark, [_area("a.csv", i, "1", a) for i, a in enumerate(areas)]))
    kept = sorted(areas[r.row_no] for r in at_least(df).collect())
    assert kept == sorted(["80", "79.999999", "NaN", "inf", "100"])


def test_threshold_casts_text_first(spark):
    # The threshold applied to uncast text, as on a raw frame.
    df = frame(spark, [_area("a.csv", 1, "1", "100"), _area("b.csv", 1, "2", "44"), _area("a.csv", 2, "3", "80.5")])
    out = at_least(df)
    assert sorted((r.object_key, r.row_no) for r in out.collect()) == [("a.csv", 1), ("a.csv", 2)]
    assert [(r.object_key, r.rows) for r in non_empty_sources(out).collect()] == [("a.csv", 2)]


def test_flag_that_fails_keeps_row(spark):
    df = frame(spark, [_area("a.csv", 1, "1", "100", flag="yes")])
    rows = clean_and_split(df).collect()
    assert len(rows) == 1 and rows[0].total_floor_area_known is None


def test_dedup_is_per_object_with_null_and_exact_keys(spark):
    df = cast_columns(frame(spark, [
        _area("a.csv", 1, "123", "100"),
        _area("a.csv", 2, "123", "120"),
        _area("a.csv", 3, None, "100"),
        _area("a.csv", 4, None, "100"),
        _area("a.csv", 5, "", "100"),
        _area("a.csv", 6, "0123", "100"),
        _area("a.csv", 7, " 123 ", "100"),
        _area("b.csv", 1, "123", "100"),
    ]))
    out = keep_first(df, ["object_key", "uprn"], ["object_key", "row_no"])
    assert sorted((r.object_key, r.row_no) for r in out.collect()) == [
        ("a.csv", 1), ("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 1)
    ]


def test_dedup_laws(spark, small_dir):
    from curata import tables

    large = large_records(tables.records(spark, small_dir))
    once = keep_one(large, ["object_key", "uprn"])
    groups = large.select("object_key", "uprn").distinct().count()
    assert once.count() == groups
    assert keep_one(once, ["object_key", "uprn"]).count() == groups
    first = keep_first(large, ["object_key", "uprn"], ["object_key", "row_no"])
    spread = keep_first(large.repartition(13), ["object_key", "uprn"], ["object_key", "row_no"])
    assert first.exceptAll(spread).count() == 0 and spread.exceptAll(first).count() == 0
    # Every survivor is a whole row of its group.
    assert _rows(once) <= _rows(large)


def test_order_threshold_then_dedup_then_route(spark):
    df = frame(spark, [
        # A too-small first line never wins: the 100 m2 row survives.
        _area("a.csv", 1, "1", "44"),
        _area("a.csv", 2, "1", "100"),
        # A bungalow first line removes its group from every output.
        _area("a.csv", 3, "2", "100", ptype="bungalow"),
        _area("a.csv", 4, "2", "100", ptype="flat"),
        # Misspelt or missing types go nowhere.
        _area("a.csv", 5, "3", "100", ptype="Flat"),
        _area("a.csv", 6, "4", "100", ptype=None),
        _area("a.csv", 7, "5", "100", ptype="house"),
    ])
    got = sorted((r.route, r.row_no) for r in clean_and_split(df).collect())
    assert got == [("flats", 2), ("houses", 7)]


def test_empty_result_keeps_columns(spark):
    df = frame(spark, [_area("a.csv", 1, "1", "44")])
    out = clean_and_split(df)
    assert out.count() == 0
    assert out.columns[:3] == ["route", "object_key", "row_no"]


def test_dedup_across_objects_option(spark):
    df = frame(spark, [_area("b.csv", 1, "1", "100"), _area("a.csv", 9, "1", "100", ptype="house")])
    got = [(r.route, r.object_key) for r in clean_and_split(df, CurationSpec(scope="all")).collect()]
    assert got == [("houses", "a.csv")]
    assert clean_and_split(df).count() == 2


def test_small_property_frames(spark):
    # One object repeats a property; the other holds only small ones.
    df1 = frame(spark, [_area("df1", 1, "7001", "92.5"), _area("df1", 2, "7001", "133", ptype="house")])
    df2 = frame(spark, [_area("df2", 1, "8110", "31"), _area("df2", 2, "8111", "62.75", ptype="house")])
    both = union_all([df1, df2])
    assert both.count() == 4 and both.columns == df1.columns
    routed = split_by(both)
    parts = outputs(routed)
    assert parts["flats"].count() == 2 and parts["houses"].count() == 2
    assert keep_one(df1, ["uprn"]).count() == 1 and keep_one(df2, ["uprn"]).count() == 2
    large = at_least(cast_columns(both))
    assert [(r.object_key, r.rows) for r in non_empty_sources(large).collect()] == [("df1", 2)]
    out = clean_and_split(both).collect()
    assert [(r.route, r.object_key, r.row_no) for r in out] == [("flats", "df1", 1)]
    assert clean_and_split(df2).count() == 0


def test_any_survivor_is_a_group_row(spark, small_dir):
    from curata import jobs

    anyone = jobs.clean_and_split(spark, small_dir)
    first = jobs.clean_and_split_first_line(spark, small_dir)
    assert anyone.groupBy("object_key", "uprn").count().filter(F.col("count") > 1).count() == 0
    large = large_records(jobs._records(spark, small_dir))
    assert _rows(anyone.drop("route")) <= _rows(large.select(*anyone.drop("route").columns))
    assert abs(anyone.count() - first.count()) <= first.count()


def test_custom_spec_routes_and_threshold(spark, tmp_path):
    from curata.sinks import read_outputs, write_outputs

    spec = CurationSpec(minimum_area=50.0, routes={"bungalows": "bungalow", "flats": "flat"})
    df = frame(spark, [
        _area("a.csv", 1, "1", "60", ptype="bungalow"),
        _area("a.csv", 2, "2", "45", ptype="bungalow"),
        _area("a.csv", 3, "3", "55", ptype="flat"),
        _area("a.csv", 4, "4", "90", ptype="house"),
    ])
    routed = clean_and_split(df, spec)
    assert sorted((r.route, r.row_no) for r in routed.collect()) == [("bungalows", 1), ("flats", 3)]
    summary = write_outputs(routed, str(tmp_path), routes=tuple(spec.routes))
    assert {s["route"]: s["rows_written"] for s in summary} == {"bungalows": 1, "flats": 1}
    back = read_outputs(spark, str(tmp_path), routes=tuple(spec.routes))
    assert sorted(r.route for r in back.collect()) == ["bungalows", "flats"]
