"""Languages of texts by unigram pieces, summed over every way to cut a word into pieces.

The pieces are those of a fixed public vocabulary; each language has its own chances for them, learned by
expectation maximisation.  The chance of a word is the sum over all its segmentations, which a forward pass
over its bytes adds up.  Distinct words are scored once and counted into the texts that hold them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.tables import sample_per_label, saved
from sheetsmith.llm.text_bytes import Texts, slices

#: Labelled documents to learn from, and distinct words, at most: both for each language, so that rare ones are learned too.
LABELLED_ROWS = 8_000
WORDS_PER_LANGUAGE = 20_000
#: Longer pieces are not used, and longer words are scored in parts of this many bytes.
PIECE_BYTES = 8
WORD_BYTES = 48
VOCABULARY = "piece_bpe_32k.model"
_LEADING = np.uint64(44)
FOLD = "crc32(cast(doc_id as string)) % 4"


@dataclass
class Model:
    """``pieces``: sorted hashes; ``chances``: one row per piece, then one per byte value, with a column per language."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray


def vocabulary_pieces(path: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces of 2 to PIECE_BYTES bytes, A-Z in lower case and without word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size()) if not model.is_byte(i) and not model.is_control(i)}
    pieces = sorted(p for p in pieces if 2 <= len(p.encode()) <= PIECE_BYTES)
    return np.sort(np.concatenate([t.hashes(t.offsets[:-1], t.offsets[1:]) for _, t in slices(pa.array(pieces))]))


def _word_parts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, long ones in parts, and each text's first part (one more at the end)."""
    starts, ends, first = texts.words
    parts = -(-(ends - starts) // WORD_BYTES)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + number * WORD_BYTES
    return begin, np.minimum(begin + WORD_BYTES, np.repeat(ends, parts)), np.concatenate([[0], np.cumsum(parts)])[first]


def _steps(texts: Texts, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All places of pieces in the words, in order of their end: end, length, the words concerned, the piece rows."""
    leading = np.zeros(1 << 20, bool)  # most names that are no piece already differ from all pieces here
    leading[pieces >> _LEADING] = True
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    for end in range(1, int(lengths.max(initial=0)) + 1):
        longer = order[: np.searchsorted(-lengths[order], -end, "right")]
        yield end, 1, longer, len(pieces) + texts.data[starts[longer] + end - 1].astype(np.int64)
        for length in range(2, min(end, PIECE_BYTES) + 1):
            at = starts[longer] + end - length
            names = texts.hashes(at, at + length)
            likely = np.flatnonzero(leading[names >> _LEADING])
            names = names[likely]
            place = np.minimum(np.searchsorted(pieces, names), len(pieces) - 1)
            known = pieces[place] == names
            if known.any():
                yield end, length, longer[likely[known]], place[known]


def word_scores(texts: Texts, starts: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """Log chance of each word in each language, over all segmentations."""
    reach = np.zeros((int((ends - starts).max(initial=0)) + 1, len(starts), len(model.languages)))
    reach[0] = 1
    for end, length, words, piece in _steps(texts, starts, ends, model.pieces):
        reach[end, words] += reach[end - length, words] * model.chances[piece]
    return np.log(np.maximum(reach[ends - starts, np.arange(len(starts))], 1e-300))


def fit(words: pd.DataFrame, pieces: np.ndarray, rounds: int = 4) -> Model:
    """Piece chances from rows of ``word, lang, n`` by expectation maximisation, from equal chances on."""
    languages = sorted(words["lang"].unique())
    table = words.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)[languages] if languages else words
    chances = np.full((len(pieces) + 256, len(languages)), 1.0 / (len(pieces) + 256))
    if not languages:
        return Model([], pieces, chances)
    seen = [(t, table.to_numpy(float)[row : row + len(t)]) for row, t in slices(pa.array(table.index.to_list(), pa.binary()))]
    for _ in range(rounds):
        expected = np.full(chances.shape, 0.01)
        for texts, counts in seen:
            starts, ends = texts.offsets[:-1], texts.offsets[1:]
            steps = list(_steps(texts, starts, ends, pieces))
            before = np.zeros((WORD_BYTES + 1, len(starts), len(languages)))
            after = np.zeros_like(before)
            before[0] = 1
            for end, length, at, piece in steps:
                before[end, at] += before[end - length, at] * chances[piece]
            whole = before[ends - starts, np.arange(len(starts))]
            after[ends - starts, np.arange(len(starts))] = counts / np.maximum(whole, 1e-300)
            for end, length, at, piece in reversed(steps):
                passed = after[end, at] * chances[piece]
                after[end - length, at] += passed
                np.add.at(expected, piece, before[end - length, at] * passed)
        chances = expected / expected.sum(axis=0)
    return Model(languages, pieces, chances)


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            texts = texts.lowered()
            starts, ends, first = _word_parts(texts)
            words = [bytes(texts.data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            owner = np.repeat(np.arange(row, row + len(texts)), np.diff(first))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), batch.column(1).take(pa.array(owner))], ["word", "lang"])


def learn_languages(docs: DataFrame, fold: str = "true", vocabulary_file: str | None = None, most_rows: int = LABELLED_ROWS) -> Model:
    """Learn from documents with a ``lang`` whose ``doc_id`` meets ``fold``, by their most frequent words."""
    pieces = vocabulary_pieces(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    sample = sample_per_label(docs, "lang", fold, most_rows)
    counted = saved(sample.mapInArrow(_read_words, "word binary, lang string").groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    languages = [r.lang for r in counted.select("lang").distinct().collect()]
    frequent = [counted.filter(F.col("lang") == x).orderBy(F.col("n").desc(), "word").limit(WORDS_PER_LANGUAGE).toPandas() for x in languages]
    return fit(pd.concat(frequent) if frequent else pd.DataFrame({"word": [], "lang": [], "n": []}), pieces)


def _has_letter(texts: Texts) -> np.ndarray:
    ascii_letter = np.zeros(256, bool)
    ascii_letter[97:123] = True
    found = texts.per_text(ascii_letter[texts.data]) > 0
    for i in np.flatnonzero(~found & (texts.per_text(texts.data >= 128) > 0)).tolist():
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                texts = texts.lowered()
                starts, ends, first = _word_parts(texts)
                _, sample, group = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
                scores = word_scores(texts, starts[sample], ends[sample], model)[group]
                sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])
                total = sums[first[1:]] - sums[first[:-1]]
                known = _has_letter(texts) & (total.shape[1] > 0)
                best = total.argmax(axis=1) if total.shape[1] else np.zeros(len(texts), int)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if total.shape[1] else np.zeros(len(texts))
                names = [model.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))],
                                                 ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang_pred`` and its ``score``, the language's share of the chances.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no language was learned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs, f"{FOLD} != 2"))
    return found.select("doc_id", F.expr(f"{FOLD} = 2").alias("held_out"), "lang_pred", "score")
