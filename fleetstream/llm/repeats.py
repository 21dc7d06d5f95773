"""Passages that repeat with a fixed period, as in logs, refrains and text that a model got stuck in.

Block convolution finds them. For each scale L, a power of two, the words are cut into blocks of L.
A run with a period from L to 2L-1 that lasts at least four periods holds a block that occurs again
one period later. The squared differences between a block and every place of the window behind it
are sums of products, so number-theoretic transforms give all of them at once, in whole numbers:
the block occurs where the sum is zero. From there the run is extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetstream.llm.text import as_bytes, mixed, slices

#: A run lasts at least this many periods, and this many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

#: A prime with roots of unity for all lengths up to 2**27, and a generator of its residues.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
#: Numbers transformed at a time.
BLOCK_NUMBERS = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done:2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, its values in bit-reversed order."""
    count, size = rows.shape
    prime, half = np.uint64(PRIME), size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(first + second) % prime,
                         (first + prime - second) * _roots(half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(count, size)


def _back(rows: np.ndarray) -> np.ndarray:
    """What :func:`_transform` was given."""
    count, size = rows.shape
    prime, half = np.uint64(PRIME), 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % prime
        rows = np.stack([(first + second) % prime, (first + prime - second) % prime], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % prime


def _occurrences(values: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a block's start and a distance from ``size`` to ``2 * size - 1`` at which it
    occurs again. A sum of differences that is zero only modulo the prime gives a pair too much."""
    prime = np.uint64(PRIME)
    values = np.concatenate([values.astype(np.uint64), np.zeros(2 * size, np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values % prime)])
    starts, distances = [], []
    for at in range(0, len(blocks), max(1, BLOCK_NUMBERS // (2 * size))):
        some = blocks[at:at + max(1, BLOCK_NUMBERS // (2 * size))]
        windows = values[some[:, None] + size + np.arange(2 * size)]
        turned = np.zeros_like(windows)
        turned[:, -np.arange(size)] = values[some[:, None] + np.arange(size)]
        products = _back(_transform(windows) * _transform(turned) % prime)[:, :size]
        places = some[:, None] + size + np.arange(size)
        sums = squares[places + size] - squares[places] + (squares[some + size] - squares[some])[:, None]
        block, step = np.nonzero(sums % prime == 2 * products % prime)
        starts.append(some[block])
        distances.append(step + size)
    return np.concatenate(starts), np.concatenate(distances)


class _Prefixes:
    """Compares any two stretches of a sequence by their hashes."""

    def __init__(self, values: np.ndarray):
        base = np.uint64(0x5851F42D4C957F2D)
        self.powers = np.full(len(values) + 1, base)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values.astype(np.uint64)) * self.powers[:-1], out=self.sums[1:])

    def same(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) * self.powers[distance]
                == self.sums[end + distance] - self.sums[start + distance])

    def extended(self, start: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around ``start`` that equals the one ``distance`` further on."""
        left, right = start.copy(), start.copy()
        last = len(self.powers) - 1 - distance
        step = 1 << (len(self.powers) - 1).bit_length()
        while step:
            further = np.minimum(right + step, last)
            right = np.where(self.same(right, further, distance), further, right)
            further = np.maximum(left - step, 0)
            left = np.where(self.same(further, left, distance), further, left)
            step //= 2
        return left, right


def _covered(runs: dict, blocks: np.ndarray, width: int) -> np.ndarray:
    """Which stretches of ``width`` from ``blocks`` on lie in one of ``runs``."""
    if not runs:
        return np.zeros(len(blocks), bool)
    known = np.array(sorted(runs), np.int64)
    reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
    return reach[np.searchsorted(known[:, 0], blocks, "right")] >= blocks + width


def find_runs(values: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of whole numbers below 2**31.

    A run is a stretch with this smallest period that no neighbour extends, at least
    ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` long. ``longest`` bounds a run's length, if known.
    Sorted by start, then period.
    """
    count, runs = len(values), {}
    if count < LEAST_WORDS:
        return []
    order = np.argsort(values, kind="stable")
    again = np.full(count, np.iinfo(np.int64).max)
    follows = values[order[1:]] == values[order[:-1]]
    again[order[:-1][follows]] = (order[1:] - order[:-1])[follows]

    prefixes, size = None, 1
    while size * LEAST_PERIODS <= (longest or count):
        # A block can only occur again if each of its values does, within the window.
        blocks = np.flatnonzero(again < 2 * size) * size
        blocks = blocks[~_covered(runs, blocks, 3 * size)]
        if len(blocks):
            prefixes = prefixes or _Prefixes(values)
            starts, distances = _occurrences(values, blocks, size)
            inside = starts + distances < count
            starts, distances = starts[inside], distances[inside]
            left, right = prefixes.extended(starts, distances)
            ends = right + distances
            lasting = ends - left >= np.maximum(LEAST_PERIODS * distances, LEAST_WORDS)
            found = np.unique(np.stack([left, ends, distances], 1)[lasting], axis=0)
            for start, end, period in found.tolist():
                _add(runs, values, start, end, period)
        even = len(again) // 2 * 2
        again = again[:even].reshape(-1, 2).max(axis=1)
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _add(runs: dict, values: np.ndarray, start: int, end: int, period: int) -> None:
    """Adds what truly repeats between ``start`` and ``end``, unless known with a smaller period."""
    if (start, end) in runs:
        return
    broken = np.flatnonzero(values[start:end - period] != values[start + period:end]) + start
    for first, last in zip([start, *(broken + 1)], [*broken, end - period]):
        if last + period - first >= max(LEAST_PERIODS * period, LEAST_WORDS):
            runs.setdefault((int(first), int(last) + period), period)


def _numbered(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, one sequence of their numbers, and where each text starts in it.
    A number that occurs nowhere else follows each text."""
    numbers, sequence, starts, words = {}, [], [0], [text.split() for text in texts]
    for place, text in enumerate(words):
        sequence.extend([numbers.setdefault(word, len(numbers) + 1) for word in text])
        sequence.append(numbers.setdefault(place, len(numbers) + 1))
        starts.append(len(sequence))
    return words, np.array(sequence, np.int64), np.array(starts, np.int64)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` lists each run's start,
    length and period, by start, then period. ``collapsed`` is the text with each run cut down to its
    first period, words joined by one space. Null and blank texts have no words and an empty
    ``collapsed``; repeated rows each give a row. Nothing is shuffled; a very long text is searched
    in one piece, in time that grows with its length times the square of the length's logarithm.
    """
    of_runs = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for first, last in slices(texts):
                words, sequence, starts = _numbered(texts[first:last])
                runs, kept = [[] for _ in words], [None] * len(words)
                for start, length, period in find_runs(sequence, int(np.diff(starts).max())):
                    at = int(np.searchsorted(starts, start, "right")) - 1
                    start -= int(starts[at])
                    runs[at].append({"start": start, "length": length, "period": period})
                    if kept[at] is None:
                        kept[at] = np.ones(len(words[at]), bool)
                    kept[at][start + period:start + length] = False
                collapsed = [b" ".join(text if keep is None else
                                       [text[i] for i in np.flatnonzero(keep)])
                             for text, keep in zip(words, kept)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(map(len, words), pa.int64()),
                     pa.array(runs, of_runs), pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words bigint, runs {RUNS}, collapsed string")
