"""Finding benchmark passages in training documents with an FM-index for each shard of them.

A passage is a window of consecutive words of a benchmark item.  Each task indexes its documents a
few megabytes at a time: the suffix array of their words gives the Burrows-Wheeler transform, a
wavelet tree answers how often a word comes before a place in it, and backward search narrows all
windows at once, last word first.  Places in the text follow from sampled suffix positions.  Words
that no item holds break every window, so only stretches of benchmark words enter the index.

The benchmark is sent to the tasks, in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.words import LETTERS_AND_DIGITS, parts, split_words
from curata.session import cut_lineage

WINDOW_WORDS = 13
#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 16 << 20
#: Every so many places of the text, the suffix array keeps its entry.
SAMPLE_EVERY = 8

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_FOUND = "doc_id long, text string, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


class WaveletTree:
    """Counts of a symbol before any place in a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.bits = max(1, int(size - 1).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        s = symbols
        for level in range(self.bits - 1, -1, -1):
            bit = (s >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(int(len(bit) - self.ones[-1][-1]))
            s = np.concatenate([s[bit == 0], s[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        low = np.zeros_like(place)
        for i, level in enumerate(range(self.bits - 1, -1, -1)):
            one = ((symbol >> level) & 1).astype(bool)
            ones = self.ones[i]
            low = np.where(one, self.zeros[i] + ones[low], low - ones[low])
            place = np.where(one, self.zeros[i] + ones[place], place - ones[place])
        return place - low


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on prefixes that double in length."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 2) + following
        order = np.argsort(key)
        new = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """An index of a word sequence; word numbers start at 1, and 0 separates stretches."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        symbols, size = np.append(symbols + 1, 0), size + 1  # the end sorts before all else
        order = suffix_array(symbols)
        self.transform = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        self.tree = WaveletTree(self.transform, size)
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of phrases, one per row, filled up with -1 at the front."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.transform))
        for word in phrases.T[::-1]:
            on = (word >= 0) & (low < high)
            w = word[on] + 1
            low[on] = self.before[w] + self.tree.rank(w, low[on])
            high[on] = self.before[w] + self.tree.rank(w, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the text of suffixes, by walking back to the nearest sampled ones."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            word = self.transform[rows[walking]]
            rows[walking] = self.before[word] + self.tree.rank(word, rows[walking])
            steps[walking] += 1
        return self.samples[self.sample_rank[rows]] + steps


@dataclass
class Passages:
    """Windows of benchmark items: word numbers by row, and the items that hold each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Passages:
        found = split_words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
        vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        holders: dict[tuple, set[str]] = defaultdict(set)
        for (item_id, _), a, b in zip(items, found.first[:-1], found.first[1:], strict=True):
            own = (numbers[a:b] + 1).tolist()
            for i in range(max(min(1, len(own)), len(own) - window + 1)):
                holders[tuple(own[i : i + window])].update([] if item_id is None else [item_id])
        rows = np.array([(-1,) * (window - len(w)) + w for w in holders], dtype=np.int64).reshape(-1, window)
        return cls(vocabulary, rows, (rows >= 0).sum(axis=1), [sorted(h) for h in holders.values()])

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and their places among the words of texts that begin at ``first``."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.windows) or not len(hashes):
            return none, none
        number = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[number] == hashes, [False]])
        begins = known[1:-1] & ~known[:-2]
        cuts = first[:-1][np.diff(first) > 0]
        begins[cuts] = known[1:-1][cuts]
        starts = np.flatnonzero(begins)
        breaks = np.unique(np.concatenate([np.flatnonzero(~known[1:-1]), cuts, [len(hashes)]]))
        stops = breaks[np.searchsorted(breaks, starts, side="right")]
        long = stops - starts >= self.lengths.min()
        starts, sizes = starts[long], (stops - starts)[long]
        if not len(starts):
            return none, none
        # The stretches end to end, each followed by a separator.
        at = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(int((sizes + 1).sum())) - np.repeat(at - starts, sizes + 1)
        symbols = number[place.clip(max=len(hashes) - 1)] + 1
        symbols[at + sizes] = 0
        index = FMIndex(symbols, len(self.vocabulary) + 1)
        low, high = index.search(self.windows)
        times = (high - low).clip(min=0)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
        return np.repeat(np.arange(len(times)), times), place[index.locate(rows)]


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int, last: bool) -> DataFrame:
    """Add what a block of items finds to the spans and items that ``docs`` has so far."""
    passages = Passages.of(items, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            words = split_words(part.column("text"), LETTERS_AND_DIGITS)
            which, place = passages.occurrences(words.hashes, words.first)
            text = np.searchsorted(words.first, place, side="right") - 1
            spans, held = part.column("spans").to_pylist(), [set(x) for x in part.column("items").to_pylist()]
            depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(depth, place, 1)
            np.add.at(depth, place + passages.lengths[which], -1)
            hit = np.cumsum(depth)[:-1] > 0
            for i, w in np.unique(np.stack([text, which]), axis=1).T.tolist():
                held[i].update(passages.items[w])
            for i in np.unique(text).tolist():
                own = np.concatenate([[False], hit[words.first[i] : words.first[i + 1]], [False]])
                for span in spans[i]:
                    own[span["start"] + 1 : span["stop"] + 1] = True
                spans[i] = [{"start": a, "stop": b} for a, b in np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()]
            columns = [
                part.column("doc_id"), pa.nulls(part.num_rows, pa.string()) if last else part.column("text"),
                pa.array(words.counts, pa.int64()), pa.array(spans, _SPANS), pa.array(map(sorted, held), pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return docs.select("doc_id", "text", "spans", "items").mapInArrow(find, _FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The benchmark passages in each document of ``docs`` (doc_id, text): n_words, the merged
    ``spans`` of words that passages cover, and the ``items`` (item_id, text) that occur.

    A word is a run of letters, digits and non-ASCII characters, A-Z in lower case.  An item with
    fewer words than a window is a window itself; one without words, or without text, never
    occurs.  The words of an item without an id are found, but not the item.  Documents with a
    null text have no words; repeated rows are searched each for themselves.
    """
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if held > block_chars:
            found, block, held = cut_lineage(_search(found, block, window, last=False)), [], 0
        block.append(tuple(row))
        held += len(row.text or "")
    return _search(found, block, window, last=True).drop("text")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages cover at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def n_covered(spans: Column) -> Column:
    """The number of words in spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
