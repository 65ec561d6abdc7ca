"""Combining row sets."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """UNION ALL of several DataFrames, duplicates kept.

    By default columns are matched by name, so a frame whose columns come in another order
    still lines up; ``by_name=False`` matches by position.  For files, prefer one multi-file
    scan, which is already this union and keeps the plan size independent of the file count.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    if by_name:
        return functools.reduce(lambda a, b: a.unionByName(b), frames)
    return functools.reduce(lambda a, b: a.union(b), frames)
