"""Values at the edges of the rules, with results written out by hand."""

from __future__ import annotations

import datetime

import pytest

from curata.functions.casts import lenient_float
from curata.functions.text import normalise_code
from curata.functions.time import parse_lodged
from curata.operators.profiles import rejected_rows
from curata.sinks.merge import read_table, replace_keys
from curata.sources.reports import late_uploads
from tests.records import frame, record


def test_not_a_number_with_a_sign(spark):
    df = spark.createDataFrame([("-nan",), ("+NaN",), ("nan",), ("-inf",), ("-1e1",)], "t string")
    got = [r[0] for r in df.select(lenient_float("t")).collect()]
    assert [x != x for x in got] == [True, True, True, False, False]
    assert got[3:] == [float("-inf"), -10.0]


def test_codes_lose_all_white_space_at_their_ends(spark):
    df = spark.createDataFrame([("\tar0142 \n",), (" \t ",)], "t string")
    assert [r[0] for r in df.select(normalise_code("t")).collect()] == ["AR0142", None]


def test_a_trailing_line_break_makes_no_time(spark):
    df = spark.createDataFrame([("2020-01-02 03:04:05",), ("2020-01-02 03:04:05\n",), ("02/01/2020 03:04\n",)], "t string")
    assert [r[0] for r in df.select(parse_lodged("t")).collect()] == [datetime.datetime(2020, 1, 2, 3, 4, 5), None, None]


def test_late_by_half_a_second(spark):
    rows = [
        ("incoming/2020/01/batch-001/a.csv", datetime.datetime(2020, 3, 2, 0, 0, 0, 500_000)),
        ("incoming/2020/01/batch-001/b.csv", datetime.datetime(2020, 3, 2)),
    ]
    listing = spark.createDataFrame(
        [(k, 9, t, "e", "STANDARD", "uprn") for k, t in rows],
        "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, storage_class string, first_line string",
    )
    assert [(r.object_key[-5:], r.days_late) for r in late_uploads(listing).collect()] == [("a.csv", 30)]


def test_rejections_follow_the_curation_s_own_rules(spark):
    df = frame(spark, [record("a.csv", i, uprn="7", property_type="flat", total_floor_area=a, total_floor_area_known="1") for i, a in ((1, "60"), (2, "45"))])
    assert [(r.row_no, r.reason) for r in rejected_rows(df, minimum=50.0).collect()] == [(2, "below_threshold")]


def _write_csv(path, header, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(header), *(",".join(r.get(c, "") for c in header) for r in rows)]) + "\n")


FLAT = {"uprn": "7001", "property_type": "flat", "total_floor_area": "92.5", "total_floor_area_known": "1"}


def test_a_merge_never_drops_its_table(spark, tmp_path, monkeypatch):
    table, rows = "default.merge_in_place", spark.range(200).selectExpr("id", "0 AS version")
    replace_keys(spark, table, rows, rows.select("id"), ["id"], f"{tmp_path}/v")
    asked, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: asked.append(text) or sql(self, text, *a, **k))
    new = spark.range(100, 300).selectExpr("id", "1 AS version")
    replace_keys(spark, table, new, new.select("id"), ["id"], f"{tmp_path}/v")
    assert not [text for text in asked if "DROP TABLE" in text]
    assert {(r.version, r["count"]) for r in read_table(spark, table).groupBy("version").count().collect()} == {(0, 100), (1, 200)}
