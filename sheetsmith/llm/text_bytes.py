"""Whole Arrow columns of text as byte arrays: words, lines and hashes without a Python loop per word.

Texts are handled in slices of about a quarter of a megabyte (a longer text is a slice of its own), so the working
arrays, up to eight bytes for each byte of text, stay small whatever a batch holds.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: The white space that separates words: blank and the controls from tab to carriage return.
WORD_GAPS = b" \t\n\x0b\x0c\r"
IS_GAP = np.zeros(256, bool)
IS_GAP[list(WORD_GAPS)] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
#: Texts are hashed modulo this prime, twice.  Modulo a power of two, texts that repeat themselves in a pattern clash.
PRIME = (1 << 31) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit value per byte value, the same for a seed on every machine."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(seed))


def _folded(x: np.ndarray) -> np.ndarray:
    """Smaller numbers that agree with ``x`` modulo ``PRIME``."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo ``PRIME``; the last table of each base is kept while it is of slice size."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.ones(1, np.uint64)
        while len(table) <= max(n, SLICE_BYTES):
            table = np.concatenate([table, _folded(_folded(table * np.uint64(pow(base, len(table), PRIME))))])
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


@dataclass
class Texts:
    """Some texts end to end: ``data`` their UTF-8 bytes, text i at ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    seed: int = 0

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    @cached_property
    def _prefixes(self) -> list[tuple[int, np.ndarray]]:
        """Two bases, each with the running totals of the bytes weighted by its powers."""
        bytes_from_one = self.data.astype(np.uint64) + np.uint64(1)
        prefixes = []
        for base in (byte_values(self.seed)[:2] % np.uint64(PRIME - 512) + np.uint64(256)).tolist():
            weighted = bytes_from_one * powers(base, len(self.data))[: len(self.data)]
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(weighted if len(self.data) < 1 << 23 else _folded(weighted), out=sums[1:])
            prefixes.append((base, sums))
        return prefixes

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes hash alike wherever they stand."""
        both = np.zeros(len(starts), np.uint64)
        for base, sums in self._prefixes:
            shift = powers(pow(base, -1, PRIME), len(self.data))[starts]
            part = _folded(_folded(_folded(_folded(sums[ends] - sums[starts])) * shift))
            both = both << np.uint64(32) | np.where(part >= PRIME, part - np.uint64(PRIME), part)
        return mixed(both)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the position of each text's first word (one more at the end)."""
        word = ~IS_GAP[self.data]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        first = self.offsets[:-1][np.diff(self.offsets) > 0]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        starts[first] = word[first]
        ends[last] = word[last]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def squeezed(self) -> "Texts":
        """The texts with every run of white space replaced by one blank."""
        gap = IS_GAP[self.data]
        keep = np.ones(len(gap), bool)
        keep[1:] = ~(gap[1:] & gap[:-1])
        keep[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        data = np.where(gap, np.uint8(32), self.data)[keep]
        kept = np.zeros(len(gap) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        return Texts(data, kept[self.offsets], self.seed)

    def lowered(self) -> "Texts":
        """The texts with A-Z in lower case."""
        return Texts(LOWER_ASCII[self.data], self.offsets, self.seed)


def windows(values: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive values within a text, and where each run starts.

    ``first`` holds the position of each text's first value, and one more at the end.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + values[k : k + n]
    last_start = np.repeat(first[1:] - length, np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) <= last_start)
    return mixed(total[at]), at


def slices(column: pa.Array, seed: int = 0, size: int | None = None) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column in slices of about ``size`` bytes (``SLICE_BYTES``), each with the number of its first row."""
    size = size or SLICE_BYTES
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], seed)
        row = end
