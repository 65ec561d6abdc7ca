"""Elias-Fano coding of ascending integers: near-minimal space with direct access to any of them.

A sequence of n values up to u keeps the low ``log2(u / n)`` bits of each value as they are, and
the high parts as gaps in unary, about two more bits a value.  Every 256th one of the unary part
has its place stored, so ``select`` reads a few bytes instead of a table of 64-bit offsets.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_EVERY = 256
_HEADER = struct.Struct("<QBQ")


def encode(values: np.ndarray) -> bytes:
    """The coded form of non-negative integers in ascending order; repeated values are fine."""
    v = np.asarray(values, dtype=np.uint64)
    n = len(v)
    if not n:
        return _HEADER.pack(0, 0, 0)
    low_bits = max(0, (int(v[-1]) // n).bit_length() - 1)
    low = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    places = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    high[places] = 1
    high_bytes = np.packbits(high, bitorder="little").tobytes()
    samples = places[::SAMPLE_EVERY].astype("<u4").tobytes()
    low_bytes = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return _HEADER.pack(n, low_bits, len(high_bytes)) + samples + high_bytes + low_bytes


class EliasFano:
    """Reads a coded sequence."""

    def __init__(self, data: bytes) -> None:
        self.n, self.low_bits, high_size = _HEADER.unpack_from(data)
        at = _HEADER.size
        n_samples = -(-self.n // SAMPLE_EVERY)
        self.samples = np.frombuffer(data, "<u4", n_samples, at)
        at += 4 * n_samples
        self.high = np.frombuffer(data, np.uint8, high_size, at)
        self.low = np.frombuffer(data, np.uint8, offset=at + high_size)

    def __len__(self) -> int:
        return self.n

    def _low(self, i: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        ones = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        return (ones.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        first, left = int(self.samples[i // SAMPLE_EVERY]), i % SAMPLE_EVERY
        byte = first >> 3
        left += int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: first & 7].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if left < len(ones):
                place = byte * 8 + int(ones[left])
                return (place - i << self.low_bits) + int(self._low(np.array([i]))[0])
            left -= len(ones)
            byte += 64

    def values(self) -> np.ndarray:
        """All values."""
        i = np.arange(self.n)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return (places - i << self.low_bits) + self._low(i)
