"""Histories, comparisons with stored rows, and runs that add to what is stored."""

from __future__ import annotations

import datetime
import random
from itertools import groupby

from curata.operators.history import property_history
from curata.operators.reconcile import differing_rows
from curata.plans.incremental import incremental_run
from curata.sinks import read_outputs, write_outputs
from curata.plans.curation import clean_and_split
from curata.streaming.latest import start_latest_per_uprn
from curata.sinks.merge import read_table
from tests.records import frame, record


def test_property_history_equals_a_plain_walk(spark):
    rng = random.Random(5)
    rows = []
    for n in range(400):
        time = datetime.datetime(2020, 1, 1) + datetime.timedelta(days=rng.randrange(150))
        rows.append(record(
            f"k{rng.randrange(3)}", n, uprn=rng.choice(["1", "1", "2", "", None]), lodged_at=rng.choice([f"{time}", f"{time}", "soon"]),
            property_type=rng.choice(["flat", None]), total_floor_area="80", energy_rating=rng.choice(["", None, "C", "C", "C"]),
        ))
    df = frame(spark, rows)
    records = [r for r in df.collect() if r.uprn and r.lodged_at != "soon"]
    want = []
    for uprn, of_one in groupby(sorted(records, key=lambda r: r.uprn), key=lambda r: r.uprn):
        in_time = sorted(of_one, key=lambda r: (r.lodged_at, r.object_key, r.row_no))
        counted = [next(same) for _, same in groupby(in_time, key=lambda r: r.lodged_at)]
        periods = [[*p] for _, p in groupby(counted, key=lambda r: (r.property_type, r.total_floor_area, r.energy_rating))]
        for p, after in zip(periods, [*periods[1:], None], strict=True):
            want.append((uprn, p[0].lodged_at, after and after[0].lodged_at, p[0].property_type, p[0].total_floor_area, p[0].energy_rating, len(p)))
    got = [(r[0], str(r[1]), r[2] and str(r[2]), *r[3:]) for r in property_history(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_differing_rows(spark):
    nan = float("nan")
    expected = spark.createDataFrame([("a", nan), ("a", nan), ("b", None), ("c", 1.0)], "k string, v float")
    stored = spark.createDataFrame([("a", nan), ("b", None), ("d", 1.0), ("d", 1.0)], "k string, v float")
    got = {(r.k, r.expected, r.stored) for r in differing_rows(expected, stored).collect()}
    assert got == {("a", 2, 1), ("c", 1, 0), ("d", 0, 2)}
    assert differing_rows(expected, expected).count() == 0


def _listing(spark, *objects):
    rows = [(k, 10, at, "e", "STANDARD", "uprn") for k, at in objects]
    return spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp_ntz, etag string, storage_class string, first_line string")


def test_incremental_rows_add_to_those_of_a_full_run(spark, tmp_path):
    cells = {"total_floor_area": "90", "total_floor_area_known": "1", "property_type": "flat"}
    records = frame(spark, [record(k, 1, uprn=k, **cells) for k in ("old.csv", "new.csv", "later.csv")])
    out, log = str(tmp_path / "output"), str(tmp_path / "log")
    write_outputs(clean_and_split(records.where("object_key = 'old.csv'")), out)
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    runs = spark.createDataFrame([], "run_id bigint, job_name string, attempt int, trigger_type string, started_at timestamp_ntz, "
                                 "finished_at timestamp_ntz, status string, bucket string, error_message string, arguments string")
    # An object that arrives after the run's start is left to the next run.
    listing = _listing(spark, ("new.csv", now - datetime.timedelta(days=1)), ("later.csv", now + datetime.timedelta(days=1)))
    incremental_run(spark, listing, records, runs, out, log)
    assert sorted(r.uprn for r in read_outputs(spark, out).collect()) == ["new.csv", "old.csv"]
    incremental_run(spark, listing, records, runs, out, log)
    assert sorted(r.uprn for r in read_outputs(spark, out).collect()) == ["new.csv", "old.csv"]


def test_replayed_old_records_do_not_replace_newer_ones(spark, tmp_path):
    for n, year in enumerate((2022, 2020)):
        landing = str(tmp_path / f"in{n}")
        df = frame(spark, [record(f"k{n}", 1, uprn="1", lodged_at=f"{year}-01-01 00:00:00")])
        df.write.parquet(landing)
        stream = spark.readStream.schema(df.schema).parquet(landing)
        start_latest_per_uprn(spark, stream, "replays.latest", str(tmp_path / "versions"), str(tmp_path / f"checkpoint{n}")).awaitTermination()
    assert [r.lodged.year for r in read_table(spark, "replays.latest").collect()] == [2022]
