"""Re-Pair compression of token ids: frequent pairs of neighbours become symbols of their own, again and again.

Symbols below ``first`` are token ids; symbol ``first + r`` stands for the two symbols of rule r, which are
earlier ones.  With the length that each rule expands to, a reader finds any token without expanding what is
before it.  Many pairs are replaced in one pass; where two overlap, the more frequent one goes first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair must be replaced so often that its rule takes less room than it saves.
LEAST_USES = 6
#: Passes go on while each takes away at least one symbol in so many.
LEAST_GAIN = 16
#: Slots for the pairs that one pass replaces; a pair that finds its slot taken waits for the next pass.
_SLOT_BITS = 13


@dataclass
class Grammar:
    """``symbols`` of several texts end to end, text i at ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    first: int
    rules: np.ndarray
    lengths: np.ndarray

    def spans(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        return np.concatenate([self.lengths, np.ones(1, np.int64)])[np.where(symbols < self.first, -1, symbols.astype(np.int64) - self.first)]

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        spelled: list[bytes] = []
        for left, right in self.rules.tolist():
            spelled.append((spelled[left - self.first] if left >= self.first else left.to_bytes(4, "little"))
                           + (spelled[right - self.first] if right >= self.first else right.to_bytes(4, "little")))
        ids = np.concatenate([np.frombuffer(b"".join(spelled), "<u4"), symbols])
        rule = symbols >= self.first
        start = np.where(rule, 0, len(ids) - len(symbols) + np.arange(len(symbols)))
        start[rule] = (np.cumsum(self.lengths) - self.lengths)[symbols[rule] - self.first]
        spans = self.spans(symbols)
        reached = np.cumsum(spans)
        return ids[np.repeat(start - reached + spans, spans) + np.arange(reached[-1] if len(reached) else 0)]

    def expanded(self) -> np.ndarray:
        """All token ids end to end."""
        return self._expanded(self.symbols)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Token ids ``start`` to ``stop``, counted over all texts; only the symbols that hold them are expanded."""
        ends = np.cumsum(self.spans(self.symbols))
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        skipped = start - (ends[low - 1] if low else 0)
        return self._expanded(self.symbols[low:high])[skipped : skipped + max(0, stop - start)]


def _frequent(codes: np.ndarray) -> np.ndarray:
    """The pairs that occur often enough, the most frequent first."""
    codes = np.sort(codes)
    new = np.flatnonzero(np.concatenate([np.ones(1, bool), codes[1:] != codes[:-1]]))
    counts = np.diff(np.append(new, len(codes)))
    often = np.flatnonzero(counts >= LEAST_USES)
    return codes[new[often[np.argsort(-counts[often], kind="stable")]]]


def _slots(codes: np.ndarray) -> np.ndarray:
    bits = codes.itemsize * 8
    return (codes * codes.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> codes.dtype.type(bits - _SLOT_BITS)


def _codes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Each pair of neighbours as one integer, of 32 bits while there are few symbols."""
    kind, bits = (np.uint32, 16) if size <= 1 << 16 else (np.uint64, 32)
    wide = symbols.astype(kind)
    return (wide[:-1] << kind(bits)) | wide[1:]


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Places whose pair is replaced: those of a lower rank than both neighbours', and every other one of a run of equals."""
    at = np.flatnonzero(rank >= 0)
    mine = rank[at]
    near_before, near_after = np.diff(at, prepend=-2) == 1, np.diff(at, append=len(rank) + 1) == 1
    before, after = np.roll(mine, 1), np.roll(mine, -1)
    same = near_before & (before == mine)
    run = np.flatnonzero(~same)
    place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
    # Within a run of equals the first place decides whether a better pair overlaps it.
    best = ~(near_before & (before < mine)) & ~(near_after & (after < mine)) & (place % 2 == 0)
    return at[best]


def compressed(ids: np.ndarray, bounds: np.ndarray, first: int) -> Grammar:
    """The grammar of texts whose ids, all below ``first``, lie end to end; no rule crosses the end of a text."""
    grammar = Grammar(ids.astype(np.uint32), bounds, first, np.zeros((0, 2), np.uint32), np.zeros(0, np.int64))
    gain = len(ids)
    while gain * LEAST_GAIN >= len(grammar.symbols) > 1:
        symbols, bounds = grammar.symbols, grammar.bounds
        codes = _codes(symbols, first + len(grammar.rules))
        inside = np.ones(len(symbols) + 1, bool)
        inside[bounds] = False
        inside = inside[1:-1]
        pairs = _frequent(codes[inside])
        slot, kept = np.unique(_slots(pairs), return_index=True)
        table, ranks = np.zeros(1 << _SLOT_BITS, codes.dtype), np.full(1 << _SLOT_BITS, -1, np.int32)
        table[slot], ranks[slot] = pairs[kept], kept
        slots = _slots(codes)
        at = _chosen(np.where((table[slots] == codes) & inside, ranks[slots], -1))
        rank = ranks[slots[at]]
        good = np.bincount(rank, minlength=len(pairs)) >= LEAST_USES
        at, rank = at[good[rank]], rank[good[rank]]
        gain = len(at)
        symbols[at] = first + len(grammar.rules) + (np.cumsum(good) - 1)[rank]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        bits = codes.itemsize * 4
        new = np.stack([pairs[good] >> bits, pairs[good] & ((1 << bits) - 1)], axis=1).astype(np.uint32)
        grammar = Grammar(symbols[left], bounds - np.searchsorted(at + 1, bounds), first, np.concatenate([grammar.rules, new]),
                          np.concatenate([grammar.lengths, grammar.spans(new).sum(axis=1)]))
    return grammar
