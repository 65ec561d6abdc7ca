"""Builders of small record tables for tests."""

from __future__ import annotations

from curata.schema import HEADER_COLUMNS, RAW_RECORD_SCHEMA


def record(object_key, row_no, **values):
    """One raw record; header columns not given are null."""
    return (object_key, row_no, *[values.get(c) for c in HEADER_COLUMNS])


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
