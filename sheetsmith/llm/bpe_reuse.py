"""BPE token ids of whole texts, with shared passages encoded once.

Texts are cut into content-defined chunks, so a passage that several texts share gives the same chunks in
each.  A repeated chunk takes the tokens of its first occurrence.  Words that a cut runs through come out
wrong that way; every reused word is compared with the word it stands for, and where they differ it is
encoded anew, until the text and its tokens agree everywhere.  What is encoded at all goes through a
memory of recent words that lasts for a task.  No text leaves the machine that reads it.

White space ends a token in this kind of vocabulary, which is why words can be joined at will.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sheetsmith.llm.chunks import chunk_bounds
from sheetsmith.llm.text_bytes import Texts, slices

MEAN_CHUNK_BYTES = 512
#: Words that a task remembers: up to twice this many, the recently used ones.
REMEMBERED_WORDS = 100_000
VOCABULARY = "word_bpe_49k.json"
#: Punctuation after a letter is always a piece of its own.
_MARKS_AT_END = re.compile(rb"(.*[a-z])([.,;:!?]+)", re.DOTALL)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of single words, remembered, and the spelling of token ids."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.spelling = pa.array([f"{self.tokenizer.id_to_token(i) or ''} ".encode() for i in range(size)], pa.large_binary())

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._recalled([words[i] for i in missing])):
            found[i] = ids
        return found

    def forget(self) -> None:
        """Drop all words; the vocabulary stays."""
        self.recent, self.older = {}, {}

    def _recalled(self, words: list[bytes]) -> list[bytes]:
        """Words that were not used lately: from the older memory, or put together from their stem and marks."""
        keys = [w.lower() if w.isascii() and b"<|" not in w else w for w in words]
        new = {k for k in keys if k not in self.recent}
        known = {k: self.older[k] for k in new if k in self.older}
        parts = {k: m.groups() if (m := _MARKS_AT_END.fullmatch(k)) else (k,) for k in new - known.keys()}
        self.recent.update(known)
        self._learn({part for pair in parts.values() for part in pair if part not in self.recent})
        self.recent.update({k: self.recent[pair[0]] + self.recent[pair[1]] for k, pair in parts.items() if len(pair) > 1})
        found = [self.recent[k] for k in keys]
        self.recent.update(zip(words, found))
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; plain letters are one piece already and go straight to the merges."""
        rest = []
        for word in words:
            if word.isalpha() and word.islower() and word.isascii():
                self.recent[word] = _packed([t.id for t in self.tokenizer.model.tokenize(word.decode())])
            else:
                rest.append(word)
        texts = [w.decode("utf-8", "replace") for w in rest]
        for word, encoding in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.recent[word] = _packed(encoding.ids)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def _reused(texts: Texts, mean_bytes: int) -> np.ndarray:
    """For each word the earlier word whose tokens it takes: the one at its place in the first equal chunk."""
    words, word_ends, _ = texts.words
    starts, ends, _ = chunk_bounds(texts, mean_bytes)
    itself = np.arange(len(words))
    if not len(words):
        return itself
    _, leader, group = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
    chunk = np.searchsorted(starts, words, "right") - 1
    place = words - starts[chunk] + starts[leader[group[chunk]]]
    word_at = np.full(len(texts.data), -1, np.int64)
    word_at[words] = itself
    model = word_at[place]
    spelling = texts.hashes(words, word_ends)
    agrees = (model >= 0) & (spelling[model] == spelling)
    return np.where(agrees, model, itself)


def encode_slice(texts: Texts, encoder: WordEncoder, mean_bytes: int = MEAN_CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts end to end, and where each text's ids start (one more at the end)."""
    starts, ends, first = texts.words
    source = _reused(texts, mean_bytes)
    own = np.flatnonzero(source == np.arange(len(source)))
    if not len(own):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    bounds = np.stack([starts[own], ends[own]], axis=1).ravel()
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(texts.data))])
    distinct = pieces.take(pa.array(np.arange(0, len(bounds), 2))).dictionary_encode()
    coded = encoder.encode(distinct.dictionary.to_pylist())
    ids = np.frombuffer(b"".join(coded), "<u4")
    lengths = np.array(list(map(len, coded)), np.int64) // 4
    at = np.cumsum(lengths) - lengths
    entry = np.empty(len(source), np.int64)
    entry[own] = distinct.indices.to_numpy()
    entry = entry[source]
    counts = lengths[entry]
    reached = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=reached[1:])
    return ids[np.repeat(at[entry] - reached[:-1], counts) + np.arange(reached[-1])], reached[first]


def _digests(ids: np.ndarray, bounds: np.ndarray, encoder: WordEncoder) -> list[pa.Array]:
    spelled = encoder.spelling.take(pa.array(ids.astype(np.int32)))
    letters = memoryview(spelled.buffers()[2] or b"")
    place = np.frombuffer(spelled.buffers()[1], np.int64, len(ids) + 1)[bounds].tolist()
    raw, bounds = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B"), (bounds * 4).tolist()
    return [pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
            pa.array([hashlib.sha256(letters[a : max(a, b - 1)]).hexdigest() for a, b in zip(place, place[1:])], pa.string())]


def _encode_batches(vocabulary: str, mean_bytes: int, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                ids, bounds = encode_slice(texts, encoder, mean_bytes)
                result = _digests(ids, bounds, encoder) if digests else [
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))]
                names = ["ids_sha256", "decoded_sha256"] if digests else ["ids"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(bounds)), *result], ["doc_id", "n_tokens", *names])
        # The worker may go on to other work, which needs the room.
        encoder.forget()

    return run


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None, digests: bool = False,
                 mean_bytes: int = MEAN_CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_tokens`` and the token ``ids``.

    With ``digests`` the last column gives way to ``ids_sha256`` (of the ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (of the text that the ids decode to).  ``vocabulary_file`` is a
    tokenizers file whose tokens end at white space; it defaults to word_bpe_49k.json in TOKENIZER_DIR.
    A null or empty text has no tokens.  Further columns of ``docs`` are ignored.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(
        _encode_batches(vocabulary, mean_bytes, digests), f"doc_id {kind}, n_tokens bigint, {result}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), digests=True)
