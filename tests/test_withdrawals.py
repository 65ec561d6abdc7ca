"""Objects that notices take out of use: running totals, changes and the streamed outputs."""

from __future__ import annotations

import datetime
import itertools
import random

from pyspark.sql import functions as F

from curata.operators.usage import in_use, times_in_use, totals_at
from curata.plans.changes import output_rows, publish_with_changes, row_changes
from curata.plans.curation import CurationSpec, clean_and_split
from curata.schema import RAW_RECORD_SCHEMA
from curata.session import cut_lineage
from curata.sinks.merge import read_table
from curata.sinks.published import read_published, read_routes
from curata.streaming import start_dedup_with_withdrawals, withdrawals
from curata.streaming.withdrawals import NOTICE_SCHEMA
from tests.records import frame, record


def _day(n: int) -> datetime.datetime:
    return datetime.datetime(2021, 3, 1) + datetime.timedelta(hours=7 * n)


def _home(object_key, row_no, uprn, area="90", kind="house"):
    return record(object_key, row_no, uprn=uprn, total_floor_area=area, total_floor_area_known="1", property_type=kind)


def test_totals_equal_a_count_at_each_moment(spark):
    pick = random.Random(3)
    objects = [(f"o{i}", _day(pick.randrange(12)), pick.randrange(5)) for i in range(40)]
    notices = [(i, _day(pick.randrange(12)), f"o{pick.randrange(45)}", pick.choice(["withdrawn", "reinstated"])) for i in range(90)]
    moments = [(i, _day(i - 1)) for i in range(15)]
    found = totals_at(
        times_in_use(spark.createDataFrame(objects, "object_key string, last_modified timestamp_ntz, size int"), spark.createDataFrame(notices + notices[:20], NOTICE_SCHEMA)),
        spark.createDataFrame(moments, "run_id long, started_at timestamp_ntz"), ["size"],
    )
    want = set()
    for run, at in moments:
        latest = {}
        for number, issued, key, status in sorted(notices, key=lambda n: (n[1], n[0])):
            if issued <= at:
                latest[key] = status
        want.add((run, at, sum(size for key, landed, size in objects if landed <= at and latest.get(key) != "withdrawn")))
    assert {tuple(r) for r in found.collect()} == want


def test_changes_name_each_differing_property_once(spark, scratch):
    schema = "route string, uprn string, total_floor_area float"
    before = spark.createDataFrame([("flats", "same", float("nan")), ("flats", "moved", 90.0), ("flats", "gone", 90.0), ("flats", None, 90.0)], schema)
    now = spark.createDataFrame([("flats", "same", float("nan")), ("houses", "moved", 90.0), ("flats", "new", None), ("flats", None, 90.0)], schema)
    want = {("changed", "houses", "moved", 90.0), ("removed", "flats", "gone", 90.0), ("added", "flats", "new", None)}
    assert {tuple(r) for r in row_changes(now, before, "uprn").collect()} == want
    for earlier, expected in ((before, want), (now, set())):
        publish_with_changes(now, earlier, scratch)
        assert {tuple(r) for r in read_published(spark, scratch, "changes").collect()} == expected
        assert read_routes(spark, scratch, schema=now.drop("route").schema).count() == 4


def test_a_row_from_another_object_is_no_change(spark):
    listing = spark.createDataFrame(
        [("a.csv", "uprn", _day(0), "STANDARD"), ("b.csv", "uprn", _day(0), "STANDARD")], "object_key string, first_line string, last_modified timestamp_ntz, storage_class string"
    )
    records = frame(spark, [_home("a.csv", 1, "1"), _home("b.csv", 1, "1"), _home("a.csv", 2, "2")])
    notices = spark.createDataFrame([(1, _day(5), "a.csv", "withdrawn")], NOTICE_SCHEMA)
    changed = row_changes(output_rows(listing, records, notices), output_rows(listing, records, notices, until=_day(4)), "uprn")
    assert [(r.change, r.uprn) for r in changed.collect()] == [("removed", "2")]


def test_streamed_outputs_follow_withdrawals_in_any_order(spark, scratch):
    objects = {
        "a": [_home("a", 1, "1"), _home("a", 2, "2", kind="flat"), _home("a", 3, None), _home("a", 4, "1", "100")],
        "b": [_home("b", 1, "1", kind="flat"), _home("b", 2, "2", kind="bungalow"), _home("b", 3, None, "85")],
        "c": [_home("c", 1, "1", "79"), _home("c", 2, "3")],
    }
    notices = [(1, _day(1), "a", "withdrawn"), (2, _day(2), "c", "withdrawn"), (3, _day(3), "c", "reinstated"), (4, _day(1), "never", "withdrawn")]
    # Each step lands objects and notices, then the stream runs from its checkpoint to the end.
    orders = [
        [("abc", []), ("", [0]), ("", [1, 3]), ("", [2, 0])],
        [("", [0, 2]), ("cb", [1]), ("a", [3])],
    ]
    for number, order in enumerate(orders):
        root, table = f"{scratch}/{number}", f"withdrawals_{number}.outputs"
        landed, told = [], []
        for keys, numbers in order:
            rows, new = list(itertools.chain.from_iterable(objects[k] for k in keys)), [notices[i] for i in numbers]
            frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/records")
            spark.createDataFrame(new, NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/notices")
            landed, told = landed + rows, told + new
            start_dedup_with_withdrawals(
                spark.readStream.schema(RAW_RECORD_SCHEMA).parquet(f"{root}/records"), spark.readStream.schema(NOTICE_SCHEMA).parquet(f"{root}/notices"),
                table, f"{root}/store", f"{root}/checkpoint",
            ).awaitTermination()
            want = clean_and_split(in_use(frame(spark, landed), spark.createDataFrame(told, NOTICE_SCHEMA)), CurationSpec(scope="all"))
            stored = read_table(spark, table)
            assert stored.columns == want.columns
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, want.collect()))
        assert {(r.object_key, r.uprn) for r in stored.collect()} == {("b", "1"), ("b", None), ("c", "3")}


def test_a_micro_batch_stores_whole_records_only_as_candidates(spark, scratch, monkeypatch):
    cut = []
    monkeypatch.setattr(withdrawals, "cut_lineage", lambda df: cut.append(set(df.columns)) or cut_lineage(df))
    batch = frame(spark, [_home("a", 1, "1"), _home("a", 2, "2")]).withColumn("notice", F.lit(None).cast(f"struct<{NOTICE_SCHEMA.replace(' ', ':').replace(',:', ',')}>"))
    withdrawals.update_outputs(batch, "withdrawals_stored.outputs", f"{scratch}/store")
    assert {r.uprn for r in read_table(spark, "withdrawals_stored.outputs").collect()} == {"1", "2"}
    assert cut and not any("address" in columns for columns in cut)
