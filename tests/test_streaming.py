"""Continuous ingestion of CSV files landing in a folder."""

from __future__ import annotations

import datetime
import os

from curata.plans.curation import clean_and_split


def test_arrival_windows_with_and_without_watermark(spark, tmp_path):
    import datetime

    from curata.streaming.arrivals import arrival_counts

    schema = "object_key string, last_modified timestamp_ntz, size_bytes bigint, records bigint"
    rows = [
        ("a", datetime.datetime(2021, 3, 28, 1, 5), 10, 3),
        ("b", datetime.datetime(2021, 3, 28, 1, 50), 5, None),
        ("c", datetime.datetime(2021, 3, 28, 3, 1), 7, 2),
    ]
    landing = str(tmp_path / "in")
    spark.createDataFrame(rows, schema).write.parquet(landing)
    want = {
        (datetime.datetime(2021, 3, 28, 1), 2, 15, 3),
        (datetime.datetime(2021, 3, 28, 3), 1, 7, 2),
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone whose clocks jump on that night must not shift the hours.
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert {tuple(r) for r in arrival_counts(spark.read.parquet(landing)).collect()} == want
        stream = spark.readStream.schema(schema).parquet(landing)
        seen = []

        def keep(batch, batch_id):
            seen.extend(tuple(r) for r in batch.collect())

        checkpoint = str(tmp_path / "ckpt")

        def run():
            query = (
                arrival_counts(stream, late_limit="2 hours").writeStream.outputMode("update")
                .foreachBatch(keep).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()

        run()
        assert set(seen) == want
        # Later files: one record 3 hours late (past the 2-hour limit) and one on time.
        late = [("d", datetime.datetime(2021, 3, 28, 0, 10), 1, 1), ("e", datetime.datetime(2021, 3, 28, 3, 30), 2, 4)]
        spark.createDataFrame(late, schema).write.mode("append").parquet(landing)
        seen.clear()
        run()
        assert set(seen) == {(datetime.datetime(2021, 3, 28, 3), 2, 9, 6)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_arrival_counts_upserted_with_lateness_limit(spark, tmp_path):
    import datetime

    from curata.sinks.merge import read_table
    from curata.streaming import start_arrival_counts

    schema = "object_key string, last_modified timestamp_ntz, size_bytes bigint, records bigint"
    landing = str(tmp_path / "in")
    first = [("a", datetime.datetime(2022, 5, 1, 9, 5), 10, 3), ("b", datetime.datetime(2022, 5, 1, 11, 0), 4, 1)]
    spark.createDataFrame(first, schema).write.parquet(landing)
    stream = spark.readStream.schema(schema).parquet(landing)
    args = dict(target=str(tmp_path / "counts"), checkpoint=str(tmp_path / "ckpt"), late_limit="1 hour", table="arrivals_db.hourly")
    start_arrival_counts(stream, **args).awaitTermination()
    # Then one object on time for the 11:00 window and one four hours late.
    later = [("c", datetime.datetime(2022, 5, 1, 11, 30), 6, 2), ("d", datetime.datetime(2022, 5, 1, 7, 0), 1, 1)]
    spark.createDataFrame(later, schema).write.mode("append").parquet(landing)
    start_arrival_counts(stream, **args).awaitTermination()
    got = {tuple(r) for r in read_table(spark, "arrivals_db.hourly").collect()}
    assert got == {
        (datetime.datetime(2022, 5, 1, 9), 1, 10, 3),
        (datetime.datetime(2022, 5, 1, 11), 2, 10, 3),
    }


def test_arrival_counts_keep_few_state_partitions(spark, tmp_path):
    from curata.streaming import start_arrival_counts

    rows = [("a", datetime.datetime(2022, 5, 1, 9, 5), 10, 3), ("b", datetime.datetime(2022, 5, 1, 11, 0), 4, 1)]
    spark.createDataFrame(rows, "object_key string, last_modified timestamp_ntz, size_bytes bigint, records bigint").write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        stream = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/in").schema).parquet(f"{tmp_path}/in")
        start_arrival_counts(stream, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 2
    assert len([p for p in os.listdir(f"{tmp_path}/checkpoint/state/0") if p.isdigit()]) <= 8


def test_latest_per_uprn_keeps_its_state_in_the_table_only(spark, tmp_path):
    from curata.operators.latest import latest_per_uprn
    from curata.schema import RAW_RECORD_SCHEMA
    from curata.sinks.merge import read_table
    from curata.streaming import start_latest_per_uprn
    from tests.records import frame, record

    days = ["2021-03-01 10:00:00", "2021-05-01 10:00:00", None, "2021-04-01 10:00:00"]
    rows = [record(f"{k}.csv", i, uprn=str(i % 3), lodged_at=day) for k in "ab" for i, day in enumerate(days)]
    for wave in (rows[:5], rows[5:], rows[:5]):  # the last wave comes a second time
        frame(spark, wave).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(RAW_RECORD_SCHEMA).parquet(f"{tmp_path}/in")
        start_latest_per_uprn(spark, stream, "latest_db.latest", f"{tmp_path}/versions", f"{tmp_path}/checkpoint").awaitTermination()
    want = {tuple(r) for r in latest_per_uprn(frame(spark, rows)).collect()}
    got = [tuple(r) for r in read_table(spark, "latest_db.latest").collect()]
    assert set(got) == want and len(got) == 3
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
