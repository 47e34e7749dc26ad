"""Remove passages that other documents already hold, by sliding sentence spans.

From every sentence on, and back from every sentence, a run is extended until it has enough sentences and
words, so that runs cover any longer passage to its ends.  Long sentences are runs by themselves.  The runs
are hashed, and the hashes of all documents are joined.  A run's first occurrence stays; the sentences that
any later occurrence covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.sentences import Sentences, split_sentences
from sheetsmith.llm.tables import saved
from sheetsmith.llm.text_bytes import Texts, mixed, slices

SPAN_SENTENCES = 2
#: Shorter spans repeat by chance.
SPAN_WORDS = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _spans(texts: Texts, length: int, least_words: int) -> tuple[Sentences, np.ndarray, np.ndarray, np.ndarray]:
    """The sentences, and the hash, first sentence and end of every span."""
    sentences = split_sentences(texts)
    each = np.arange(len(sentences.hashes))
    words = np.concatenate([[0], np.cumsum(sentences.n_words)])
    n_sentences = np.diff(sentences.first)
    opening, closing = (np.repeat(x, n_sentences) for x in (sentences.first[:-1], sentences.first[1:]))
    on = np.maximum(np.searchsorted(words, words[:-1] + least_words), each + length)
    back = np.minimum(np.searchsorted(words, words[1:] - least_words, "right") - 1, each + 1 - length)
    alone = (sentences.n_words >= 2 * least_words) | ((closing - opening < length) & (sentences.n_words >= least_words))
    at = np.concatenate([each[on <= closing], back[back >= opening], each[alone]])
    end = np.concatenate([on[on <= closing], each[back >= opening] + 1, each[alone] + 1])
    at, end = np.divmod(np.unique(at * (len(each) + 1) + end), len(each) + 1)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(int((end - at).max(initial=0))):
        more = np.flatnonzero(at + k < end)
        hashes[more] = mixed(hashes[more] * _BASE + sentences.hashes[at[more] + k])
    return sentences, hashes, at, end


def _read_spans(length: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                sentences, hashes, at, _ = _spans(texts, length, least_words)
                owner = np.searchsorted(sentences.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column(0).slice(row, len(texts)).take(pa.array(owner))], ["span", "doc_id"])

    return run


def _remove(length: int, least_words: int):
    """Batches of (doc_id, text, known): drop spans known from elsewhere and all but the first within the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2)
            for row, texts in slices(batch.column(1)):
                sentences, hashes, at, end = _spans(texts, length, least_words)
                owner = np.searchsorted(sentences.first, at, "right") - 1
                order = np.lexsort((at, hashes, owner))
                again = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
                here = known.slice(row, len(texts))
                counts = here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                elsewhere = here.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                of_text = np.repeat(np.arange(len(texts)), counts).astype(np.uint64)
                repeated = np.isin(mixed(hashes + owner.astype(np.uint64) * _BASE), mixed(elsewhere + of_text * _BASE))
                repeated[order[1:][again]] = True
                covers = np.zeros(len(sentences.starts) + 1, np.int64)
                np.add.at(covers, at[repeated], 1)
                np.add.at(covers, end[repeated], -1)
                gone = np.cumsum(covers)[:-1] > 0
                keep = np.ones(len(texts.data) + 1, np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(sentences.first))
                following = np.append(sentences.starts[1:], len(texts.data))[: len(gone)]
                until = np.minimum(following, texts.offsets[1:][owner])
                for a, b in zip(sentences.starts[gone].tolist(), until[gone].tolist()):
                    keep[a:b] = 0
                keep = keep[:-1].astype(bool)
                offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
                left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[keep]))
                removed = np.concatenate([[0], np.cumsum(gone)])[sentences.first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(sentences.first)), pa.array(np.diff(removed)),
                     left.cast(pa.string())], ["doc_id", "n_sentences", "n_removed", "text"])

    return run


def remove_repeated_spans(docs: DataFrame, span_sentences: int = SPAN_SENTENCES, span_words: int = SPAN_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_sentences, n_removed`` and the remaining ``text``.

    A passage goes when it has ``span_sentences`` sentences and ``span_words`` words, or is one sentence of twice
    as many words; a text of fewer sentences goes when another one is the same.  Passages are compared by their
    words, whatever their case, spacing and outer punctuation.  The first occurrence is the one in the document with the smallest
    ``doc_id``, and the earliest there.  A null text counts as empty.  In a row without an id only its own
    repetitions go.  Further columns of ``docs`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    spans = docs.mapInArrow(_read_spans(span_sentences, span_words), f"span bigint, doc_id {id_type}")
    shared = saved(spans.groupBy("span").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other"))
                   .filter("keeper != other").select("span", "keeper"), "shared-spans")
    known = (spans.join(shared, "span").filter("doc_id != keeper")
             .groupBy("doc_id").agg(F.collect_set("span").alias("known")).withColumnRenamed("doc_id", "of_doc"))
    return (docs.join(known, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "known")
            .mapInArrow(_remove(span_sentences, span_words), f"doc_id {id_type}, n_sentences bigint, n_removed bigint, text string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
