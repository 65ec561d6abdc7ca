"""Find stretches in which words repeat periodically, and keep one period of each.

A run is a stretch of consecutive words in which words one period apart are equal; it holds at least
two periods and can't be extended.  Periods are searched an octave at a time: from 1, 2, 4, 8 words
and so on up to just below the double.  For each octave, the parts of a document that can hold such
a run are cut into overlapping tiles, a few times as long as its periods.  Tiles are dealt out and
solved one by one: the words after each of some boundaries in a tile are compared with those one
period later, for all periods of the octave (the boundary's Z-function), and so are the words before
it.  What a tile finds of a run are fragments, which are brought together by document and period and
joined where they overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curata.llm.words import SPACED, Words, parts, split_words
from curata.session import fresh_dir

#: Least number of words in a tile; tiles of long periods hold TILE_PERIODS times the octave's first.
TILE_WORDS, TILE_PERIODS = 4096, 16

_TILES = "array<struct<octave: int, at: long, words: array<int>>>"
_FRAGMENTS = "row long, period long, start long, stop long"
_SPACE = r"[\x20\x09-\x0D]+"


def _room(octave: int, shortest: int) -> int:
    """The least number of words of a run that have their like one period later, for the periods
    from ``octave`` to just below the double."""
    periods = np.arange(octave, 2 * octave)
    return int(np.maximum(shortest - periods, periods).min())


def _ranks(words: np.ndarray, levels: int) -> list[np.ndarray]:
    """Numbers for all stretches of 1, 2, 4, 8 ... words; equal stretches have equal numbers."""
    ranks = [words.astype(np.int64)]
    while len(ranks) < levels and len(ranks[-1]) > (half := 1 << (len(ranks) - 1)):
        last = ranks[-1]
        pairs = last[:-half] * (last.max() + 1) + last[half:]
        ranks.append(np.unique(pairs, return_inverse=True)[1])
    return ranks


def _agreement(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from the places a and b on, or before them; b is the later place."""
    total = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        size, rank = 1 << k, ranks[k]
        x, y = (a + total, b + total) if forward else (a - total - size, b - total - size)
        inside = (y < len(rank)) if forward else (x >= 0)
        total += size * (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]))
    return total


def tile_runs(words: np.ndarray, octave: int, shortest: int) -> np.ndarray:
    """Rows of period, start and stop: the runs in one tile of at least ``shortest`` words whose
    period is in the octave.  Where several periods fit the same stretch, the least is given."""
    room = _room(octave, shortest)
    level = ((room + 1) // 2).bit_length() - 1
    # Each run has a boundary from which on 2 ** level words have their like one period later.
    ranks = _ranks(words, level + 1)
    boundaries, periods = np.arange(0, len(words), room - (1 << level) + 1), np.arange(octave, 2 * octave)
    at, period = np.repeat(boundaries, len(periods)), np.tile(periods, len(boundaries))
    fits = at + period + (1 << level) <= len(words)
    at, period = at[fits], period[fits]
    same = ranks[-1][at] == ranks[-1][at + period]
    at, period = at[same], period[same]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    ranks = _ranks(words, len(words).bit_length())
    start = at - _agreement(ranks, at, at + period, forward=False)
    stop = at + period + _agreement(ranks, at, at + period, forward=True)
    order = np.lexsort((period, stop, start))
    found = np.column_stack([period, start, stop])[order[(stop - start >= np.maximum(shortest, 2 * period))[order]]]
    return found[np.r_[True, (found[1:, 1:] != found[:-1, 1:]).any(axis=1)]] if len(found) else found


def _numbered(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and how far on the same word comes next in the
    text; a distance beyond the end if it doesn't."""
    n, text = len(words.hashes), words.text_of()
    numbers = np.unique(words.hashes, return_inverse=True)[1]
    order = np.lexsort((numbers, text))
    again = (numbers[order][1:] == numbers[order][:-1]) & (text[order][1:] == text[order][:-1])
    gap = np.full(n, 2 * n + 2, np.int64)
    gap[order[:-1][again]] = np.diff(order)[again]
    return numbers.astype(np.int32), gap


def _tiles(words: Words, gap: np.ndarray, shortest: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """The tiles that can hold a run: text, octave, and first and last place in all words."""
    octave = 1
    while octave <= words.counts.max(initial=0) // 2:
        # All words of a run but those of its last period have their like within a period.
        edges = np.flatnonzero(np.diff(np.r_[False, gap < 2 * octave, False].astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        long = last - first >= _room(octave, shortest)
        texts = np.searchsorted(words.first, first[long], side="right") - 1
        size, shared = max(tile_words, TILE_PERIODS * octave), max(shortest, 4 * octave)
        for text, a, b in zip(texts.tolist(), first[long].tolist(), last[long].tolist(), strict=True):
            b = min(b + 2 * octave - 1, int(words.first[text + 1]))
            for start in range(a, max(a + 1, b - shared), size - shared):
                yield text, octave, start, min(b, start + size)
        octave *= 2


def _with_tiles(documents: DataFrame, shortest: int, tile_words: int) -> DataFrame:
    """The columns doc_id and text with each document's tiles; a document without runs has none or
    a few."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            words = split_words(part.column("text"), SPACED, lower=False)
            numbers, gap = _numbered(words)
            text, octave, start, stop = np.array(sorted(_tiles(words, gap, shortest, tile_words)), dtype=np.int64).reshape(-1, 4).T
            held = [numbers[:0], *(numbers[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True))]
            held = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(stop - start)]), pa.int32()), pa.array(np.concatenate(held)))
            tiles = pa.StructArray.from_arrays([pa.array(octave, pa.int32()), pa.array(start - words.first[text]), held], ["octave", "at", "words"])
            tiles = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32()), tiles)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), tiles], ["doc_id", "text", "tiles"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, text string, tiles {_TILES}")


def _fragments(tiles: DataFrame, shortest: int) -> DataFrame:
    """The runs inside each tile, by places in the document."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, octaves, at = (batch.column(c).to_numpy() for c in ("row", "octave", "at"))
            found = [tile_runs(words.values.to_numpy(), int(o), shortest) for words, o in zip(batch.column("words"), octaves, strict=True)]
            counts = [len(f) for f in found]
            period, start, stop = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
            at = np.repeat(at, counts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.repeat(rows, counts), period, start + at, stop + at)], ["row", "period", "start", "stop"])

    return tiles.mapInArrow(solve, _FRAGMENTS)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Each document's runs.  Fragments of one run share at least a period; two runs never do."""
    along = Window.partitionBy("row", "period").orderBy("start", "stop")
    begins = F.coalesce(F.col("start") > F.lag("stop").over(along) - F.col("period"), F.lit(True)).cast("int")
    pieces = fragments.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = pieces.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    # The multiples of a period fit the same stretch.
    least = runs.groupBy("row", "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return least.groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))


@F.pandas_udf(StringType())
def _without_repeats(texts: pd.Series, starts: pd.Series, lengths: pd.Series, periods: pd.Series) -> pd.Series:
    def collapse(text: str, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
        words = [w for w in re.split(_SPACE, text) if w]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        return " ".join([w for w, c in zip(words, np.cumsum(cover).tolist(), strict=False) if not c])

    return pd.Series([collapse(*row) for row in zip(texts, starts, lengths, periods, strict=True)], dtype=object)


def collapse_repetitions(documents: DataFrame, shortest: int = 12, tile_words: int = TILE_WORDS) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), its runs of at least ``shortest`` words, and
    its text without their repeats: doc_id, runs and collapsed.

    A run has its first word's number from 0, its length and its least period; runs are sorted.  Of
    each run, only words in its first period are kept, unless another run drops them; the kept words
    are joined by one space.  Words are separated by ASCII white space; equal ones have the
    same letters in the same case.

    A null or empty text has no runs and an empty collapsed text.  Each row is a document of its
    own, also where doc_ids repeat or are missing.  Very long texts are searched whole, and their
    tiles by many tasks.  Other columns are ignored; an empty table gives no rows.  Documents that
    may hold a run are stored in the shared work folder first.
    """
    spark, marked = documents.sparkSession, _with_tiles(documents, shortest, tile_words)
    path = fresh_dir(spark, "repetitions")
    marked.where("size(tiles) > 0").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    held = spark.read.parquet(path)
    tiles = held.select("row", F.inline("tiles")).repartition("row", "octave", "at")
    runs = _stitched(_fragments(tiles, shortest))
    found = held.drop("tiles").join(runs, "row", "left")

    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, " "))
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")
    calm = marked.where("size(tiles) = 0").select("doc_id", none.alias("runs"), plain.alias("collapsed"))
    quiet = found.where("runs is null").select("doc_id", none, plain)
    repeats = found.where("runs is not null").select("doc_id", "runs", _without_repeats("text", "runs.start", "runs.length", "runs.period"))
    return calm.union(quiet).union(repeats)
