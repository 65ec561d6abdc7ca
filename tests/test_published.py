"""Outputs that are published as a whole: runs that break off, replacing, appending, compacting."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curata.sinks import published
from curata.sinks.published import Run, compact, compaction_plan, publish_routes, read_routes, stored_files, unused_files, write_routes

SCHEMA = "route string, uprn string, `Band (A.B)` float"


@pytest.fixture()
def rows(spark):
    data = [("flats", "1", 1.5), ("flats", "1", 1.5), ("flats", None, float("nan")), ("houses", "é", None)]
    return spark.createDataFrame(data, SCHEMA)


def stored(spark, root, schema) -> Counter:
    return Counter(tuple(map(str, r)) for r in read_routes(spark, root, schema=schema).collect())


def test_both_routes_change_at_the_same_moment(spark, scratch, rows):
    schema = rows.drop("route").schema
    every = Counter(tuple(map(str, r)) for r in rows.collect())
    publish_routes(rows, scratch)
    assert stored(spark, scratch, schema) == every
    broken = write_routes(rows.withColumn("uprn", F.lit("new")), scratch, ["flats"])
    assert stored(spark, scratch, schema) == every
    complete = publish_routes(rows.where("route = 'houses'"), scratch)
    assert stored(spark, scratch, schema) == Counter([("houses", "é", "None")])
    # What this session replaced is gone; what broke off is known.
    assert {r.source for r in unused_files(spark, scratch).collect()} == {broken.name}
    assert {r.source for r in stored_files(spark, scratch).where("valid").collect()} == {complete.name}


def test_only_own_files_are_removed(spark, scratch, rows, monkeypatch):
    schema = rows.drop("route").schema
    publish_routes(rows, scratch)
    rows.where("route = 'flats'").drop("route").coalesce(1).write.mode("append").parquet(f"{scratch}/flats")  # another job's file
    assert stored(spark, scratch, schema)["flats", "1", "1.5"] == 4
    monkeypatch.setattr(published, "_written_here", set())  # as in a later session
    publish_routes(rows, scratch)
    assert stored(spark, scratch, schema)["flats", "1", "1.5"] == 2
    assert unused_files(spark, scratch).count() == 3


def test_a_column_of_a_later_run_is_read(spark, scratch, rows):
    publish_routes(rows, scratch)
    publish_routes(rows.withColumn("extra", F.lit(1)), scratch, replace=False)
    compact(spark, scratch)
    assert Counter(r.extra for r in published.read_published(spark, scratch, "flats").collect()) == {None: 3, 1: 3}


@pytest.mark.parametrize("stop_at", ["write", "publish", "remove", None])
def test_compaction_can_stop_anywhere_and_keeps_rows_that_arrive_meanwhile(spark, scratch, rows, monkeypatch, stop_at):
    schema = rows.drop("route").schema
    for _ in range(3):
        publish_routes(rows, scratch, replace=False)
    before, write = stored(spark, scratch, schema), Run.write
    late = Counter([("flats", "late", "None")])

    def write_meanwhile(run, table, part, files=None):
        write(run, table, part, files)
        if table == "flats":  # another job appends to the folder that is being compacted
            other = Run(spark, scratch)
            write(other, "flats", spark.createDataFrame([("late", None)], schema))
            other.publish()
        if stop_at == "write":
            raise KeyboardInterrupt

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Run, "write", write_meanwhile)
        if stop_at == "publish":
            patch.setattr(Run, "publish", lambda run, replaced=None, publish=Run.publish: stop() if replaced is not None else publish(run))
        if stop_at == "remove":
            patch.setattr(published, "remove_own_unused", stop)
        if stop_at:
            with pytest.raises(KeyboardInterrupt):
                compact(spark, scratch)
        else:
            compact(spark, scratch)
    assert stored(spark, scratch, schema) == before + late
    compact(spark, scratch)
    assert stored(spark, scratch, schema) == before + late
    plan = {r.table_name: (r.rows, r.files, r.planned_files, r.needs_compaction) for r in compaction_plan(spark, scratch).collect()}
    assert plan == {"flats": (10, 1, 1, False), "houses": (3, 1, 1, False)}
    assert compact(spark, scratch) == {}


def test_nothing_is_stored_yet(spark, scratch):
    assert compaction_plan(spark, f"{scratch}/none").count() == 0
    assert compact(spark, f"{scratch}/none") == {}
