"""Lenient casts, text tests and time parsing on hand-made values, dirty ones included."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from curata.functions import (
    batch_month_from_key,
    file_kind,
    is_missing,
    lenient_float,
    lenient_int,
    normalise_code,
    parse_lodged,
    uprn_form,
)

# text, lenient int, lenient float (None = null)
CASTS = [
    ("80", 80, 80.0),
    ("79.99", 79, 79.99),
    ("79.999999", 79, 80.0),
    (" 1 ", 1, 1.0),
    ("1.9", 1, 1.9),
    (".5", 0, 0.5),
    ("-.5", 0, -0.5),
    ("1e2", None, 100.0),
    ("80f", None, 80.0),
    ("12D", None, 12.0),
    ("NaN", None, math.nan),
    ("-inf", None, -math.inf),
    ("Infinity", None, math.inf),
    ("2147483648", None, 2147483648.0),
    ("-12", -12, -12.0),
    ("", None, None),
    ("abc", None, None),
    ("true", None, None),
    ("yes", None, None),
    ("1,200", None, None),
    ("n/a", None, None),
    ("0x10", None, None),
    (".", None, None),
    ("\t7\r\n", 7, 7.0),
    (None, None, None),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(b, float) and math.isnan(b):
        return math.isnan(a)
    return a == pytest.approx(b, rel=1e-6) if isinstance(b, float) else a == b


def test_lenient_casts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASTS], "t string")
    rows = df.select("t", lenient_int("t").alias("i"), lenient_float("t").alias("f")).collect()
    got = {r["t"]: (r["i"], r["f"]) for r in rows}
    for text, want_int, want_float in CASTS:
        i, f = got[text]
        assert _same(i, want_int), (text, i, want_int)
        assert _same(f, want_float), (text, f, want_float)
    types = dict(df.select(lenient_int("t").alias("i"), lenient_float("t").alias("f")).dtypes)
    assert types == {"i": "int", "f": "float"}


def test_float_rounds_to_32_bits(spark):
    row = spark.range(1).select(lenient_float(F.lit("79.999999")).alias("f")).first()
    assert row["f"] == 80.0


def test_missing_and_present(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("n/a",)], "t string")
    got = [r[0] for r in df.select(is_missing("t")).collect()]
    assert got == [True, True, False, False]


def test_parse_lodged(spark):
    values = [
        ("2021-03-31 10:11:12", datetime.datetime(2021, 3, 31, 10, 11, 12)),
        ("31/03/2021 10:11", datetime.datetime(2021, 3, 31, 10, 11)),
        ("2021-02-30 10:00:00", None),
        ("2021-3-3 10:00:00", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "t string")
    got = [r[0] for r in df.select(parse_lodged("t")).collect()]
    assert got == [w for _, w in values]
    assert dict(df.select(parse_lodged("t").alias("x")).dtypes)["x"] == "timestamp_ntz"


def test_file_kind_is_case_sensitive_suffix(spark):
    keys = ["a.csv", "b.xlsx", "c.CSV", "d.csv.gz", "e.txt", "f/", "g b.csv"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(file_kind("k")).collect()]
    assert got == ["csv", "xlsx", None, None, None, None, "csv"]


def test_batch_month(spark):
    keys = ["incoming/2021/05/batch-000/x.csv", "incoming/2021/13/x.csv", "incoming/resend/x.csv"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(batch_month_from_key("k")).collect()]
    assert got == [datetime.date(2021, 5, 1), None, None]


def test_uprn_forms_and_codes(spark):
    vals = [None, "", " 12", "123", "0123", "12a"]
    df = spark.createDataFrame([(v,) for v in vals], "u string")
    assert [r[0] for r in df.select(uprn_form("u")).collect()] == [
        "null", "blank", "padded", "digits", "zero_led", "other"
    ]
    codes = spark.createDataFrame([(" ar0142 ",), ("",), (None,)], "c string")
    assert [r[0] for r in codes.select(normalise_code("c")).collect()] == ["AR0142", None, None]


def test_wall_clock_micros_ignore_zone_gaps(spark):
    from curata.functions.time import from_wall_micros, wall_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 01:05 on that night does not exist in London: clocks jump from 01:00 to 02:00.
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame([(datetime.datetime(2021, 3, 28, 1, 5, 0, 250),)], "t timestamp_ntz")
        row = df.select(wall_micros("t").alias("m"), from_wall_micros(wall_micros("t")).alias("back")).first()
        assert row.m == 1616893500000250
        assert row.back == datetime.datetime(2021, 3, 28, 1, 5, 0, 250)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
