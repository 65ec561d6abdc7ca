"""A stream sets objects with another header aside, and a replay takes them in."""

from __future__ import annotations

import pytest

from curata.schema import EXPECTED_HEADER, HEADER_COLUMNS, RECORD_COLUMNS
from curata.streaming import quarantine
from curata.streaming.ingest import read_stream_outputs
from curata.streaming.quarantine import ARRIVING_SCHEMA, object_states, quarantined, replay_quarantine, start_with_quarantine

REORDERED = "﻿" + ",".join(reversed(HEADER_COLUMNS)).upper()


def arriving(key: str, first_line: str | None, records: int) -> list[tuple]:
    cells = {"property_type": "flat", "total_floor_area": "90", "total_floor_area_known": "1"}
    rows = [{"object_key": key, "row_no": i + 1, "uprn": str(i), **cells} for i in range(records)] or [{"object_key": key}]
    return [(first_line, *(row.get(c) for c in RECORD_COLUMNS)) for row in rows]


def test_held_objects_are_taken_in_once(spark, scratch, monkeypatch):
    landing, output, held = f"{scratch}/landing", f"{scratch}/output", f"{scratch}/quarantine"

    def run(*objects: tuple) -> None:
        rows = [row for o in objects for row in arriving(*o)]
        spark.createDataFrame(rows, ARRIVING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(ARRIVING_SCHEMA).parquet(landing)
        start_with_quarantine(stream, output, held, f"{scratch}/checkpoint", available_now=True).awaitTermination()

    def states() -> dict:
        return {r.object_key: tuple(r)[1:] for r in object_states(spark, output, held).collect()}

    replay_quarantine(spark, output, held)  # nothing has arrived yet
    run(("a", EXPECTED_HEADER, 2), ("b", REORDERED, 3), ("c", "uprn,notes", 1), ("d", None, 0))
    run(("e", REORDERED, 0), ("f", EXPECTED_HEADER, 0))
    before = {"a": ("streamed", 2, 2, 0), "b": ("quarantined", 3, 0, 0), "c": ("quarantined", 1, 0, 0), "d": ("quarantined", 0, 0, 0),
              "e": ("quarantined", 0, 0, 0), "f": ("streamed", 0, 0, 0)}
    assert states() == before

    # A replay that stops after it wrote rows, and is run again.
    store = quarantine._replace_batches

    def stop(rows, path):
        if path.endswith("released"):
            raise KeyboardInterrupt
        store(rows, path)

    with monkeypatch.context() as patch:
        patch.setattr(quarantine, "_replace_batches", stop)
        with pytest.raises(KeyboardInterrupt):
            replay_quarantine(spark, output, held)
    for _ in range(2):
        replay_quarantine(spark, output, held)
        assert states() == before | {"b": ("released", 3, 3, 0), "e": ("released", 0, 0, 0)}
        assert read_stream_outputs(spark, output).count() == 5
    assert {r.object_key for r in quarantined(spark, held).collect()} == {"c", "d"}
