"""Sentences of whole texts as hashes: they end after . ! ? and their like in other scripts, or at the end of a line."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sheetsmith.llm.text_bytes import Texts, mixed

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True
_EDGES = np.zeros(256, bool)
_EDGES[list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\")] = True
#: Marks that end a sentence in Chinese, Japanese, Hindi, Arabic and Urdu, by their first three bytes or first two.
_LONG_MARKS = np.array([int.from_bytes(c.encode()) for c in "。！？｡।॥"])
_SHORT_MARKS = np.array([int.from_bytes(c.encode()) for c in "؟۔"])


@dataclass
class Sentences:
    """Sentence i covers the bytes from ``starts[i]`` to before ``ends[i]``; text j's are ``first[j]`` to ``first[j + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _mark_ends(texts: Texts) -> np.ndarray:
    """Where the sentence marks of other scripts end."""
    lead = np.flatnonzero(texts.data >= 0xC0)
    if not len(lead):
        return lead
    a, b, c = (texts.data[np.minimum(lead + k, len(texts.data) - 1)].astype(np.int64) for k in range(3))
    long, short = np.isin(a << 16 | b << 8 | c, _LONG_MARKS), np.isin(a << 8 | b, _SHORT_MARKS)
    return np.sort(np.concatenate([lead[long] + 3, lead[short] + 2]))


def _spaceless_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words each piece between blanks stands for: two Chinese or Japanese characters count as one."""
    wide = np.flatnonzero((texts.data >= 0xE3) & (texts.data <= 0xE9))
    return np.maximum(1, (np.searchsorted(wide, ends) - np.searchsorted(wide, starts)) // 2)


def bare_words(texts: Texts, words: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words without up to four punctuation marks on either side."""
    left, right = (x.copy() for x in words or texts.words[:2])
    for _ in range(4):
        left += (left < right) & _EDGES[texts.data[np.minimum(left, len(texts.data) - 1)]]
        right -= (left < right) & _EDGES[texts.data[right - 1]]
    return left, right


def split_sentences(texts: Texts, at_lines: bool = True) -> Sentences:
    """Equal hashes mean the same words in the same order, letter case, white space and outer punctuation aside.

    Without ``at_lines`` a sentence may run over line ends, as in text that is wrapped by hand.
    """
    starts, ends, first = texts.words
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none.view(np.uint64), first)
    marks = _mark_ends(texts)
    if len(marks):  # no blank need follow these
        word = np.searchsorted(starts, marks) - 1
        inside = marks[marks < ends[word]]
        starts, ends = np.sort(np.concatenate([starts, inside])), np.sort(np.concatenate([ends, inside]))
        first = np.searchsorted(starts, texts.offsets)
    last = _ENDS[texts.data[ends - 1]] | np.isin(ends, marks)
    if at_lines:
        line = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum(texts.data == 10, out=line[1:])
        last[:-1] |= line[starts[1:]] > line[ends[:-1]]
    last[first[1:][first[1:] > 0] - 1] = True
    opening = np.flatnonzero(np.concatenate([[True], last[:-1]]))
    left, right = bare_words(texts, (starts, ends))
    n_words = np.diff(np.append(opening, len(starts)))
    words = texts.lowered().hashes(left, right)
    place = np.arange(len(starts)) - np.repeat(opening, n_words)
    blank = left == right
    place -= np.cumsum(blank) - np.repeat((np.cumsum(blank) - blank)[opening], n_words)
    terms = np.where(blank, np.uint64(0), mixed(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return Sentences(starts[opening], ends[np.flatnonzero(last)], np.add.reduceat(_spaceless_words(texts, starts, ends), opening),
                     mixed(np.add.reduceat(terms, opening)),
                     np.searchsorted(opening, first))
