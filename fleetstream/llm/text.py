"""Whole texts inside Spark tasks: as UTF-8 bytes, in slices of bounded size, and as hashed tokens.

Texts reach Python as Arrow batches. Working on their UTF-8 bytes keeps the ASCII rules used here
(white space, A-Z) exact, since no byte of a multi-byte character is below 0x80.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: A-Z in lower case, digits, a-z and all of non-ASCII as they are, anything else a space.
WORDS_ONLY = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in LOWER)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null gives an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes each; one longer text is a range alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class KeyTable:
    """Positions of distinct non-zero 64-bit keys, looked up for a whole array at a time."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = np.int64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.full(1 << bits, -1, np.int32)
        keys, rows = keys.astype(np.uint64), np.arange(len(keys), dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.rows[slot[placed]] = rows[placed]
            keys, rows, slot = keys[~placed], rows[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for those that are absent."""
        slot = self._slot(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.rows[slot], np.int32(-1))
        open_ = np.flatnonzero((there != keys) & (there != 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & self.mask
            there, wanted = self.keys[slot], keys[open_]
            hit = there == wanted
            found[open_[hit]] = self.rows[slot[hit]]
            going = ~hit & (there != 0)
            open_, slot = open_[going], slot[going]
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on all of the input's."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte run ``data[start:end]``, in time linear in the data.

    A run's polynomial value is a difference of prefix sums, shifted back to the run's start by the
    inverse power (the base is odd, so it has an inverse modulo 2**64).
    """
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    powers = np.full(len(data) + 1, base, np.uint64)
    back = np.full(len(data) + 1, inverse, np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])
