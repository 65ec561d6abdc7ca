"""Finding licence texts and notices with a generalised suffix automaton of known ones.

The automaton holds every run of words in any notice or whole licence text, all called notices here.
Reading a text's words through it gives the matching statistics: at each word, the longest run
ending there that some notice holds.  Long runs are chained where they follow each other in both the
text and one notice, and a notice counts as found once a chain covers enough of it, which in a long
one is a long enough part at any place.  A licence's name is a notice that must occur whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.words import LETTERS_AND_DIGITS, parts, sequence_hashes, split_words

#: Names of licences, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short public licence notices, by label.
SHORT_NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)


def _whole_texts() -> Iterator[tuple[str, str]]:
    """Label and text of each stored licence; a version follows the label in the file's name."""
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt").split("-")[0], file.read_text("utf-8")


#: Short notices and whole licence texts, by label.
NOTICES = (*SHORT_NOTICES, *_whole_texts())

#: Words in a row that a match needs to enter a chain.
LONG_MATCH = 3
#: Words that may stand between two matches of a chain, in the text and in the notice.
CHAIN_GAP = 10
#: Share of a notice that a chain must cover; of a longer notice, the share of this many words.
COVERED_SHARE = 0.8
ENOUGH_WORDS = 25


@dataclass
class _State:
    length: int
    link: int = -1
    after: dict[int, int] = field(default_factory=dict)
    #: Notices that hold the state's words, and the place after their last word.
    places: list[tuple[int, int]] = field(default_factory=list)


class NoticeAutomaton:
    """The suffix automaton of some notices, given as lists of word numbers."""

    def __init__(self, notices: list[list[int]]) -> None:
        self.states = [_State(0)]
        ends = []
        for t, words in enumerate(notices):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                ends.append((last, t, i + 1))
        for state, t, stop in ends:
            while state > 0:
                self.states[state].places.append((t, stop))
                state = self.states[state].link

    def _split(self, before: int, word: int) -> int:
        """The state reached by ``word``, made to hold just what ``before`` holds and that word."""
        states = self.states
        old = states[before].after[word]
        if states[old].length == states[before].length + 1:
            return old
        new = len(states)
        states.append(_State(states[before].length + 1, states[old].link, dict(states[old].after)))
        states[old].link = new
        while before >= 0 and states[before].after.get(word) == old:
            states[before].after[word] = new
            before = states[before].link
        return new

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].after:
            return self._split(last, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last >= 0 and word not in states[last].after:
            states[last].after[word] = new
            last = states[last].link
        states[new].link = self._split(last, word) if last >= 0 else 0
        return new

    def ending_with(self, wanted: dict[int, list[int]]) -> list[list[int]]:
        """For each state, which of the ``wanted`` word lists its words can end with."""
        found: list[list[int]] = [[] for _ in self.states]
        for k, words in wanted.items():
            for state, _ in self.read(words):
                pass
            found[state].append(k)
        for i in sorted(range(1, len(found)), key=lambda i: self.states[i].length):
            found[i] = found[i] + found[self.states[i].link]
        return found

    def read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """At each word, the state and length of the longest run ending there that a notice holds."""
        states, at, length = self.states, 0, 0
        for word in words:
            while at and word not in states[at].after:
                at = states[at].link
                length = states[at].length
            if word in states[at].after:
                at, length = states[at].after[word], length + 1
            yield at, length


class NoticeFinder:
    """Licence names and notices, ready to be looked for."""

    def __init__(self, names: dict[str, str], notices: tuple[tuple[str, str], ...]) -> None:
        self.labels = [*names.values(), *(label for label, _ in notices)]
        self.n_names = len(names)
        found = split_words(pa.array([*names, *(text for _, text in notices)], pa.string()), LETTERS_AND_DIGITS)
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        self.notices = [numbers[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.automaton = NoticeAutomaton(self.notices)
        # A run of words matters only if it holds a name or the shortest match that can be chained.
        bounds = [*zip(found.first[:-1], found.first[1:], strict=True)]
        self.seeds: dict[int, list[np.ndarray]] = defaultdict(list)
        for k, (a, b) in enumerate(bounds):
            size = min(LONG_MATCH, b - a) if k < self.n_names else LONG_MATCH
            self.seeds[int(size)].append(sequence_hashes(found.hashes[a:b], int(size)))
        self.seeds = {size: np.unique(np.concatenate(of)) for size, of in self.seeds.items()}
        self.names_at = self.automaton.ending_with(dict(enumerate(self.notices[: self.n_names])))

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Runs of words that names or matches may be in: text, place in it, and word numbers."""
        number = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        # Texts are set apart by a place that holds no word.
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        place = np.arange(len(hashes)) + text + 1
        known = np.zeros(len(hashes) + len(first) + 1, dtype=bool)
        held = np.zeros(len(hashes), dtype=bool)
        for size, seeds in self.seeds.items():
            if len(seeds):
                found = sequence_hashes(hashes, size)
                at = np.flatnonzero(seeds[np.searchsorted(seeds, found).clip(max=len(seeds) - 1)] == found)
                for k in range(size):
                    held[at + k] = True
        known[place] = held
        edges = np.flatnonzero(np.diff(known)).reshape(-1, 2) + 1
        for a, b in edges.tolist():
            i = int(np.searchsorted(place, a))
            yield int(text[i]), int(i - first[text[i]]), number[i : i + b - a].tolist()

    def look(self, stretches: list[tuple[int, list[int]]]) -> dict:
        """What one text holds, given its stretches in order."""
        places, found, named, best = [], [], set(), 0.0
        # By notice, the chains that may go on: start and end in the text, end in the notice, words covered.
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for at, words in stretches:
            runs = [*self.automaton.read(words), (0, 0)]
            for i, (state, length) in enumerate(runs[:-1]):
                if not length:
                    continue
                for t in self.names_at[state]:
                    if (size := len(self.notices[t])) <= length:
                        places.append(at + i + 1 - size)
                        named.add(self.labels[t])
                        best = 1.0
                if length < LONG_MATCH or runs[i + 1][1] == length + 1:
                    continue  # too short, or it goes on
                start, end = at + i + 1 - length, at + i + 1
                for t, stop in self.automaton.states[state].places:
                    if t < self.n_names:
                        continue
                    chains[t] = [c for c in chains[t] if start - c[1] <= CHAIN_GAP]
                    chain = start, end, stop, length
                    for first, last, reached, covered in chains[t]:
                        new = end - max(start, last)  # matches may overlap
                        if new > 0 and 0 <= stop - new - reached <= CHAIN_GAP and covered + new > chain[3]:
                            chain = first, end, stop, covered + new
                    chains[t].append(chain)
                    share = min(1.0, chain[3] / min(len(self.notices[t]), ENOUGH_WORDS))
                    if share >= COVERED_SHARE:
                        found.append((chain[0], -end, self.labels[t]))
                    best = max(best, share)
        # What lies inside a longer span is part of that notice.
        spans, reached = [], (0, 0)
        for start, end, label in sorted(set(found)):
            if -end > reached[1] or (start, -end) == reached:
                spans.append({"label": label, "start": start, "stop": -end})
                reached = start, -end
        labels = named | {s["label"] for s in spans}
        return {"names": places, "named": sorted(named), "labels": sorted(labels), "spans": spans, "score": best}


@lru_cache(maxsize=2)
def _finder(names: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(dict(names), notices)


_RESULT = pa.struct([
    ("names", pa.list_(pa.int64())), ("named", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))), ("score", pa.float64()),
])
_FOUND = "doc_id long, n_words long, found struct<names: array<long>, named: array<string>, labels: array<string>, spans: array<struct<label: string, start: long, stop: long>>, score: double>"


def find_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The licences in each text of ``docs`` (doc_id, text).

    Returns doc_id, n_words and ``found``: the places of licence ``names``, the labels
    of those ``named`` and all ``labels``, the
    ``spans`` of words that notices or parts of them cover, and the largest covered share of a notice,
    or of as many words of it as are enough, as ``score``, which is 1 where a name stands.  Words are runs of letters, digits and non-ASCII characters,
    A-Z in lower case.  A null or empty text has no words and nothing is found in it; repeated rows
    are read each for themselves.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(tuple(names.items()), notices)
        nothing = finder.look([])
        for part in parts(batches, "text"):
            words = split_words(part.column("text"), LETTERS_AND_DIGITS)
            by_text = defaultdict(list)
            for text, place, numbers in finder.stretches(words.hashes, words.first):
                by_text[text].append((place, numbers))
            found = [finder.look(by_text[i]) if i in by_text else nothing for i in range(part.num_rows)]
            columns = [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(found, _RESULT)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)
