"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from curata.llm.repetitions import collapse_repetitions

RNG = np.random.default_rng(8)


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic(words: int, period: int, kinds: int) -> str:
    unit = RNG.choice(["na", "ba", "é", "Na", "x,"][:kinds], period).tolist()
    return " ".join((unit * (words // period + 1))[:words])


TEXTS = [
    None, "", " \t\n ", "word", "no " * 11, "no " * 12, "No no " * 8, "\ta b\n" * 9 + "a", "one two three four five six " * 2,
    periodic(5000, 1, 1), periodic(700, 3, 3) + " end " + periodic(700, 3, 3), periodic(2500, 611, 5), periodic(1300, 90, 4) + " " + periodic(900, 33, 2),
    *(periodic(int(RNG.integers(1, 150)), int(RNG.integers(1, 40)), 3) + " " + periodic(int(RNG.integers(1, 60)), 50, 2) for _ in range(60)),
]


@pytest.mark.parametrize("tile_words", [4096, 40])
def test_runs_equal_a_search_of_every_period(spark, tile_words):
    rows = [(i, t, "kept", 1) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tiles string, row int")
    got = collapse_repetitions(df, tile_words=tile_words).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        assert [tuple(x) for x in r.runs] == runs_of(words)
        assert r.collapsed == collapsed(words)


def test_rows_with_equal_or_missing_ids_are_documents_of_their_own(spark):
    df = spark.createDataFrame([("a", "x y " * 10), ("a", "x y " * 10), (None, "x " * 20), (None, None)], "doc_id string, text string")
    got = sorted((r.doc_id or "", r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_repetitions(df).collect())
    assert got == [("", "", []), ("", "x", [(0, 20, 1)]), ("a", "x y", [(0, 20, 2)]), ("a", "x y", [(0, 20, 2)])]
    assert collapse_repetitions(df.where("false")).count() == 0
