"""Token ids of whole texts under a byte-level BPE vocabulary, each distinct piece encoded once.

This kind of vocabulary never joins a word with the white space, digits or punctuation after it.  Texts are cut at
such places, so a piece is mostly one word with the blank before it, and its ids do not depend on its neighbours.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetsmith.llm.text_bytes import IS_GAP, Texts

#: Pieces that a worker remembers: up to twice this many, the recently used ones.
REMEMBERED_PIECES = 200_000
#: Longer pieces are encoded each time, so that the memory stays small.
LONGEST_REMEMBERED = 64

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_ASCII_LETTER
#: First bytes of two-byte characters that are all letters: Latin and Cyrillic.
_LETTER_LEAD = np.isin(_BYTES, [0xC4, 0xC5, 0xC6, 0xC7, 0xC8, 0xC9, 0xD0, 0xD1])
#: A word of ASCII and Latin letters up to U+024F, with or without the blank before it.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf]|\xc9[\x80-\x8f])+")
#: How byte-level vocabularies spell a byte: printable characters as themselves, the others from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = np.arange(256, dtype="<u4")
_SPELLING[np.setdiff1d(_BYTES, _PRINTABLE)] = np.arange(256, 512 - len(_PRINTABLE))
#: This byte is in no UTF-8 text, so it can stand between pieces; it is spelled as a line feed, as no other byte is.
_BETWEEN = b"\xff"
_SPELLING[_BETWEEN[0]] = 10


def piece_starts(texts: Texts) -> np.ndarray:
    """Where pieces start: at each text's first byte, and where white space, digits or punctuation follow a letter,
    or white space follows punctuation or digits."""
    data = texts.data
    start = np.zeros(len(data), bool)
    letter = _ASCII_LETTER[data]
    letter[1:] |= (data[1:] >= 128) & (_LETTER_LEAD[data[:-1]] | ((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)))
    gap, mark = IS_GAP[data], _MARK[data]
    start[1:] = (letter[:-1] & (gap | mark)[1:]) | (mark[:-1] & gap[1:])
    start[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(start)


def _spelled(pieces: list[bytes]) -> list[str]:
    """The pieces as the vocabulary spells them."""
    return _SPELLING[np.frombuffer(_BETWEEN.join(pieces), np.uint8)].tobytes().decode("utf-32-le").split("\n") if pieces else []


def _as_bytes(values: pa.LargeBinaryArray) -> list[bytes]:
    """The values of an array that has no nulls; several times faster than its own conversion."""
    ends = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8).tolist()
    raw = values.buffers()[2].to_pybytes() if ends[-1] else b""
    return [raw[start:end] for start, end in zip(ends, ends[1:])]


def _taken(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many ids from each start on, end to end."""
    reached = np.cumsum(counts)
    return ids[np.repeat(starts - reached + counts, counts) + np.arange(reached[-1] if len(reached) else 0)]


class PieceEncoder:
    """Token ids of texts.  Pieces and their ids are remembered as arrays, which are small and quick to look up."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.pieces = pa.array([], pa.large_binary())
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.last_use, self.n_uses = np.zeros(0, np.int64), 0

    def _learn(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Remember new pieces and tell where.

        Words of plain letters go straight to the merges, other pieces through the whole tokenizer.
        """
        spelling = _as_bytes(pieces)
        is_word = np.fromiter((_WORD.fullmatch(p) is not None for p in spelling), bool, len(spelling))
        words, others = np.flatnonzero(is_word), np.flatnonzero(~is_word)
        merge, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in _spelled([spelling[i] for i in words.tolist()]):
            ids += [token.id for token in merge(word)]
            ends.append(len(ids))
        texts = [spelling[i].decode("utf-8", "replace") for i in others.tolist()]
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids += encoding.ids
            ends.append(len(ids))
        order = np.concatenate([words, others])
        place = np.empty(len(order), np.int64)
        place[order] = len(self.pieces) + np.arange(len(order))
        starts = np.array([0, *ends], np.int64)
        self.pieces = pa.concat_arrays([self.pieces, pieces.take(pa.array(order))])
        self.starts, self.counts = np.append(self.starts, len(self.ids) + starts[:-1]), np.append(self.counts, np.diff(starts))
        self.ids = np.append(self.ids, np.array(ids, np.uint32))
        self.last_use = np.append(self.last_use, np.zeros(len(order), np.int64))
        return place

    def _forget(self) -> None:
        """Drop long pieces and, of too many, those not used for longest."""
        kept = np.flatnonzero(pc.binary_length(self.pieces).to_numpy() <= LONGEST_REMEMBERED)
        if len(kept) > 2 * REMEMBERED_PIECES:
            kept = kept[np.argsort(self.last_use[kept], kind="stable")[-REMEMBERED_PIECES:]]
        if len(kept) < len(self.pieces):
            self.ids, self.counts = _taken(self.ids, self.starts[kept], self.counts[kept]), self.counts[kept]
            self.starts = np.cumsum(self.counts) - self.counts
            self.pieces, self.last_use = self.pieces.take(pa.array(kept)), self.last_use[kept]

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text's ids start (one more at the end)."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.ascontiguousarray(texts.data)
        raw = data.tobytes()
        # A cut might run through the name of an added token; such rare slices are encoded text by text.
        named = any(name in raw for name in self.added)
        starts = texts.offsets[:-1][np.diff(texts.offsets) > 0] if named else piece_starts(texts)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        distinct = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        found = pc.index_in(distinct.dictionary, self.pieces)
        place = found.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = self._learn(distinct.dictionary.filter(found.is_null()))
        self.n_uses += 1
        self.last_use[place] = self.n_uses
        place = place[distinct.indices.to_numpy()]
        counts = self.counts[place]
        ids = _taken(self.ids, self.starts[place], counts)
        self._forget()
        return ids, np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this vocabulary, kept for the next task of the same worker."""
    return PieceEncoder(vocabulary)
