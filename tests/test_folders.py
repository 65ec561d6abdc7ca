"""Real landing folders: complete listings, files that can't be read, and the account of a run."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from curata.plans import incremental
from curata.sources.folders import read_first_lines, read_texts, walk
from curata.sources.listing import list_directory

HEADER = "uprn,property_type,total_floor_area,total_floor_area_known,Own Column"
NAMES = ["a b.csv", "a%20b.csv", "p+q=1.csv", "#[x]{y}*?.csv", "_hidden.csv", ".dot", "é/ü.CSV", "_f/.g/deep.txt", "x=1/part.csv"]


def write(root, name: str, data: bytes = b"") -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as file:
        file.write(data)


def test_every_file_is_listed_under_its_own_name(spark, tmp_path):
    for i, name in enumerate(NAMES):
        write(tmp_path, name, b"x" * i)
    os.makedirs(tmp_path / "empty folder")
    for root in (str(tmp_path), f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}"):
        assert {r.object_key: r.size_bytes for r in walk(spark, root).collect()} == {n: i for i, n in enumerate(NAMES)}
    assert walk(spark, str(tmp_path / "empty folder")).count() == 0
    with pytest.raises(Exception, match="No such file|not exist|not found"):
        walk(spark, str(tmp_path / "missing"))


def test_files_that_can_t_be_read_are_null(spark, tmp_path):
    write(tmp_path, "_a.csv", "é\r\n".encode())
    write(tmp_path, "b.csv", b"\xff\xfe\x00")
    keys = spark.createDataFrame([("_a.csv", 1), ("b.csv", 2), ("gone.csv", 3)], "object_key string, n int")
    assert sorted(map(tuple, read_texts(keys, str(tmp_path)).collect())) == [("_a.csv", 1, "é\r\n"), ("b.csv", 2, None), ("gone.csv", 3, None)]
    assert {r.object_key: r.first_line for r in read_first_lines(keys, str(tmp_path)).collect()} == {"_a.csv": "é", "b.csv": "\ufffd\ufffd\0", "gone.csv": None}


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def zone(request):
    return request.param


@pytest.mark.parametrize("machine", ["UTC", "America/Los_Angeles"])
def test_each_new_file_is_pending_exactly_once_in_any_zone(spark, tmp_path, monkeypatch, zone, machine):
    session = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", machine)
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        now = datetime.datetime.now(datetime.UTC)
        for i, seconds in enumerate((-7200, -2, 2, 7200)):
            write(tmp_path, f"{i}.csv", b"x")
            moment = (now + datetime.timedelta(seconds=seconds)).timestamp()
            os.utime(tmp_path / f"{i}.csv", (moment, moment))
        listing = list_directory(spark, str(tmp_path)).withColumns({"first_line": F.lit("x"), "storage_class": F.lit("STANDARD")})
        start = now.replace(tzinfo=None)
        keys = lambda *times: sorted(r.object_key for r in incremental.pending_objects(listing, *times).collect())
        assert keys(None, start) == ["0.csv", "1.csv"] and keys(start) == ["2.csv", "3.csv"]
        incremental.record_run(spark, f"{tmp_path}/log", "job", start, "SUCCEEDED")
        history = spark.read.schema(incremental.RUN_LOG_SCHEMA).parquet(f"{tmp_path}/log")
        assert incremental.restart_point(history, "job") == start
    finally:
        spark.conf.set("spark.sql.session.timeZone", session)
        monkeypatch.undo()
        time.tzset()
