"""Byte-array words, windows and hashes against plain Python on odd texts."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from sheetsmith.llm import text_bytes as tb

ODD = [None, "", " ", "a", "  a  b\n", "é à\tb", "x" * 50, "a b c d a b c d", "\n\n", "one\x0btwo\x0cthree", "  z", "日本 語"]
GAPS = r"[^\x20\x09-\x0D]+"


def test_words_and_squeezed_text(monkeypatch):
    for size in (1, 10, 1 << 20):
        monkeypatch.setattr(tb, "SLICE_BYTES", size)
        words, squeezed = [], []
        for _, t in tb.slices(pa.array(ODD)):
            starts, ends, first = t.words
            for i in range(len(t)):
                words.append([bytes(t.data[s:e]).decode() for s, e in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])])
            q = t.squeezed()
            squeezed += [bytes(q.data[a:b]).decode() for a, b in zip(q.offsets[:-1], q.offsets[1:])]
        assert words == [re.findall(GAPS, x or "") for x in ODD]
        assert squeezed == [re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for x in ODD]


def test_hashes_depend_on_content_alone():
    (_, t), = tb.slices(pa.array(["ab cd ab", "xx ab"]))
    starts, ends, _ = t.words
    h = t.hashes(starts, ends)
    assert h[0] == h[2] == h[4] and len(set(h.tolist())) == 3


def test_windows_stay_within_texts():
    (_, t), = tb.slices(pa.array(["a b c", "", "a b", "b c a b c"]))
    starts, ends, first = t.words
    h, at = tb.windows(t.hashes(starts, ends), first, 3)
    assert at.tolist() == [0, 5, 6, 7]
    assert h[0] == h[3] and len(np.unique(h)) == 3


def patterned(n_bytes):
    """Two texts of a and b that differ everywhere, built so that sums weighted by powers agree modulo powers of two."""
    text = "a"
    while len(text) < n_bytes:
        text += text.translate({97: 98, 98: 97})
    return text, text.translate({97: 98, 98: 97})


def test_patterned_texts_hash_apart():
    pair = patterned(2048)
    for seed in range(5):
        (_, t), = tb.slices(pa.array(pair), seed)
        a, b = t.hashes(t.offsets[:-1], t.offsets[1:])
        assert a != b


def test_hashes_of_long_texts_and_of_every_length():
    (_, t), = tb.slices(pa.array(["ab" * (5 << 20)]), size=1 << 30)
    starts = np.array([0, 1, 2, (10 << 20) - 9, (10 << 20) - 8])
    h = t.hashes(starts, starts + 8)
    assert h[0] == h[2] == h[4] and h[1] == h[3] != h[0]
    (_, t), = tb.slices(pa.array(["a" * 5000]))
    assert len(np.unique(t.hashes(np.zeros(5000, int), np.arange(1, 5001)))) == 5000


def test_working_memory_does_not_depend_on_the_batch(monkeypatch):
    monkeypatch.setattr(tb, "_powers", {})
    column = pa.array([f"word{i} " * 300 for i in range(4000)])
    tracemalloc.start()
    try:
        for _, t in tb.slices(column):
            t.hashes(*t.words[:2])
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
