"""Content-defined chunks: cut points that a rolling hash picks from the bytes just before them.

The same passage is cut at the same places in every text that holds it, whatever stands around it.
"""

from __future__ import annotations

import numpy as np

from sheetsmith.llm.text_bytes import Texts, byte_values

#: Bytes that decide whether a cut follows them.
REACH = 16
_BASE = 0x9E3779B1


def chunk_bounds(texts: Texts, mean_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all chunks, and the position of each text's first chunk (one more at the end).

    Chunks cover their text without gaps; an empty text has none.
    """
    rolling = (byte_values(7) >> np.uint64(32)).astype(np.uint32)[texts.data]
    span = 1
    while span < REACH:
        longer = rolling.copy()
        longer[span:] += rolling[:-span] * np.uint32(pow(_BASE, span, 1 << 32))
        rolling, span = longer, span * 2
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[1:] = rolling < np.uint32((1 << 32) // mean_bytes)
    filled = np.diff(texts.offsets) > 0
    for back in range(1, REACH):
        cut[np.minimum(texts.offsets[:-1][filled] + back, texts.offsets[1:][filled])] = False
    cut[0] = False
    cut[texts.offsets[1:][filled]] = True
    ends = np.flatnonzero(cut)
    starts = np.concatenate([np.zeros(min(1, len(ends)), np.int64), ends[:-1]])
    return starts, ends, np.searchsorted(starts, texts.offsets)
