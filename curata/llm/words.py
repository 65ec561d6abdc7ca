"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are handled as UTF-8 bytes, with A-Z in lower case unless asked otherwise.  A word is a run of word bytes inside one
text; its hash depends on its bytes alone, so equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are held at a time; a longer single text is still taken whole.  Hashing
#: takes about a hundred times as much memory.
BYTES_AT_ONCE = 1 << 18

_ALL = np.arange(256)
#: Everything but ASCII white space makes words.
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Letters, digits and all characters beyond ASCII make words.
LETTERS_AND_DIGITS = (_ALL >= 0x80) | ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash's base and of its inverse, modulo 2**64."""
    bases = np.array([_BASE, pow(_BASE, -1, 1 << 64)], dtype=np.uint64)
    table = np.repeat(bases[:, None], 1 << bits, axis=1)
    table[:, 0] = 1
    np.cumprod(table, axis=1, out=table)
    return table[0], table[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class ByteHashes:
    """Hashes of any stretches of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        self.powers, self.inverses = _powers(max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


@dataclass
class Words:
    """Words of some texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts, with the end as last entry;
    a null text is empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[places[0] : places[-1]], places - places[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The words of each text, where ``word_bytes`` says which lower-case bytes make words."""
    data, places = text_bytes(texts)
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    # A word also ends where its text does.
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = places[:-1][np.diff(places) > 0]
    starts_here[cuts] = inside[1:-1][cuts]
    before = cuts[cuts > 0] - 1
    ends_here[before] = inside[1:-1][before]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return Words(np.searchsorted(starts, places), ByteHashes(data).of(starts, ends), data, starts, ends, places)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the words from each place on, ``length`` words long; the array gets shorter by
    ``length - 1``."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        total += hashes[j : j + n] * np.uint64(pow(_BASE, j + 1, 1 << 64))
    return mix(total + np.uint64(length))


def parts(batches: Iterator[pa.RecordBatch], column: str, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of one text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, places = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(places, places[at] + size, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
