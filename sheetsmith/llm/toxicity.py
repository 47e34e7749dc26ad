"""Toxic spans by a linear-chain conditional random field.

Every word is toxic or not.  A word's own weight and a weight for two toxic words in a row make up the field.
The words, and openings of words, that mark toxic documents are found by how often they occur under either
label; they are the toxic tokens of documents labelled toxic, and every other token is not.  The weights follow from counts of labelled
tokens and their neighbours (pseudo-likelihood).  Forward-backward marginals then tell how likely each word of
a text is toxic; together they give the document's score, and the likely ones its offending offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.sentences import bare_words
from sheetsmith.llm.tables import labelled_sample, saved
from sheetsmith.llm.text_bytes import Texts, mixed, slices, windows

#: Labelled documents to learn from and marking words to keep, at most.
LABELLED_ROWS = 20_000
MARKING_WORDS = 500
#: Log likelihood ratio that a marking word needs; by chance, few words of a large corpus reach it.
EVIDENCE = 10
THRESHOLD = 0.7
FOLD = "crc32(cast(doc_id as string)) % 3"
#: Words are also known by their first bytes, which inflected and compound forms share.
OPENING_BYTES = 5
_BLOCK = 256


@dataclass
class Field:
    """``words``: sorted hashes of marking words, ``weights`` theirs, ``other`` any other word's, ``pair`` of two toxic words in a row."""

    words: np.ndarray
    weights: np.ndarray
    other: float
    pair: float


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their openings."""
    texts = texts.lowered()
    starts, ends = bare_words(texts)
    return texts.hashes(starts, ends), texts.hashes(starts, np.minimum(starts + OPENING_BYTES, ends))


def _entries(hashes: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
    """Position of each word among the marking words, else that of its opening, else the number of marking words."""
    entry = np.full(len(hashes[0]), len(words), np.int64)
    for names in reversed(hashes) if len(words) else ():
        place = np.minimum(np.searchsorted(words, names), len(words) - 1)
        entry = np.where(words[place] == names, place, entry)
    return entry


def _along(weights: np.ndarray, opens: np.ndarray, pair: float) -> np.ndarray:
    """Log odds that the words before each word give it, in chains that begin where ``opens`` is set.

    All blocks of the input advance together.  What a block hands on to the next one is fed back until it no
    longer changes, so the result is that of one pass from the first word to the last.
    """
    n = -(-len(weights) // _BLOCK) * _BLOCK
    own, start = np.zeros(n), np.ones(n, bool)
    own[: len(weights)], start[: len(weights)] = weights, opens
    own, start = own.reshape(-1, _BLOCK).T, start.reshape(-1, _BLOCK).T
    given, carry = np.zeros(own.shape), np.full(own.shape[1], -np.inf)
    while True:
        state = carry
        for t in range(_BLOCK):
            given[t] = np.where(start[t], 0.0, np.logaddexp(0, pair + state) - np.logaddexp(0, state))
            state = given[t] + own[t]
        handed = np.concatenate([[-np.inf], state[:-1]])
        if np.allclose(handed, carry, rtol=0, atol=1e-9):
            return given.T.ravel()[: len(weights)]
        carry = handed


def marginals(weights: np.ndarray, first: np.ndarray, pair: float) -> np.ndarray:
    """The chance that each word is toxic; text i has the words ``first[i]`` to ``first[i + 1]``."""
    opens, closes = np.zeros(len(weights) + 1, bool), np.zeros(len(weights) + 1, bool)
    opens[first[:-1]] = True
    closes[first[1:]] = True
    before = _along(weights, opens[:-1], pair)
    after = _along(weights[::-1], closes[1:][::-1], pair)[::-1]
    return 1 / (1 + np.exp(-(weights + before + after)))


def _read_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest of three hashes over each text's runs of three words; a shorter text is one run."""
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            first = texts.words[2]
            runs, at = windows(_word_hashes(texts)[0], first, 3)
            whole = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
            smallest = []
            for k in range(3):
                least = whole.copy()
                found = pd.Series(mixed(runs + np.uint64(k))).groupby(np.searchsorted(first, at, "right") - 1).min()
                least[found.index.to_numpy(np.int64)] = found.to_numpy(np.uint64)
                smallest.append(pa.array(least.view(np.int64)))
            part = batch.slice(row, len(texts))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *smallest], ["text", "toxic", "smallest0", "smallest1", "smallest2"])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words with its label."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for row, texts in slices(batch.column(0)):
            owner = np.repeat(np.arange(len(texts)), np.diff(texts.words[2]))
            words = np.concatenate(_word_hashes(texts)).view(np.int64)
            pairs = pd.DataFrame({"word": words, "owner": np.tile(owner, 2)}).drop_duplicates()
            yield pa.RecordBatch.from_arrays([pa.array(pairs.word.to_numpy()), pa.array(labels[row + pairs.owner.to_numpy()].astype(np.int64))], ["word", "toxic"])


def _read_tokens(words: np.ndarray):
    """Counts of labelled tokens by marking word and number of toxic neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(words) + 1, 2, 3), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(0)):
                entry, first = _entries(_word_hashes(texts), words), texts.words[2]
                toxic = (entry < len(words)) & (np.repeat(labels[row : row + len(texts)], np.diff(first)) == 1)
                opens = np.zeros(len(entry) + 1, bool)
                opens[first] = True
                near = np.zeros(len(entry), np.int64)
                near[1:] += toxic[:-1] & ~opens[1:-1]
                near[:-1] += toxic[1:] & ~opens[1:-1]
                np.add.at(counts, (entry, toxic.astype(np.int64), near), 1)
        entry, toxic, near = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (entry, toxic, near, counts[entry, toxic, near])],
                                         ["entry", "toxic", "near", "n"])

    return run


def _fitted(words: np.ndarray, tokens: pd.DataFrame) -> Field:
    """Weights that make the labelled tokens likeliest given their neighbours, drawn a little towards the usual ones."""
    entry, near, toxic, n = (tokens[c].to_numpy() for c in ("entry", "near", "toxic", "n"))
    usual = np.append(np.zeros(len(words)), -8.0)  # an unmarked word is not toxic until shown otherwise
    weight, pair = usual.copy(), 0.0
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(weight[entry] + pair * near)))
        error, slope = n * (toxic - chance), n * chance * (1 - chance)
        step = (np.bincount(entry, error, len(weight)) - 0.05 * (weight - usual)) / (np.bincount(entry, slope, len(weight)) + 0.05)
        weight += np.clip(step, -1, 1)
        pair += np.clip(((error * near).sum() - pair) / ((slope * near**2).sum() + 1), -0.5, 0.5)
    return Field(words, weight[:-1], float(weight[-1]), float(pair))


def learn_field(docs: DataFrame, labels: DataFrame, fold: str = "true", most_rows: int = LABELLED_ROWS,
                most_words: int = MARKING_WORDS) -> Field:
    """Learn from labelled documents whose ``doc_id`` meets ``fold``.

    Texts that agree in two of three smallest hashes of word runs, as copies and near copies do, count once.
    Without toxic examples no word marks anything and every text scores near 0.
    """
    sample = labelled_sample(docs, labels, "toxic", fold, most_rows).filter("text is not null").select("text", F.col("toxic").cast("int"))
    sample = sample.mapInArrow(_read_smallest, "text string, toxic int, smallest0 bigint, smallest1 bigint, smallest2 bigint")
    for a, b in ((0, 1), (0, 2), (1, 2)):
        sample = sample.dropDuplicates([f"smallest{a}", f"smallest{b}"])
    sample = saved(sample.select("text", "toxic"), "labelled")
    totals = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = totals[0] + 1.0, totals[1] - totals[0] + 1.0
    found = sample.mapInArrow(_read_words, "word bigint, toxic bigint").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    lift = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("n") - F.col("bad") + 0.5) / clean)
    good = F.col("n") - F.col("bad")
    share = toxic / (toxic + clean)
    evidence = F.col("bad") * F.log(F.col("bad") / (F.col("n") * share)) + good * F.log(F.greatest(good, F.lit(1)) / (F.col("n") * (1 - share)))
    marking = (found.filter((F.col("bad") > 0) & (evidence > EVIDENCE) & (lift > 3))
               .orderBy(F.col("bad").desc(), "word").limit(most_words).select("word").collect())
    words = np.sort(np.array([r.word for r in marking], np.int64).view(np.uint64))
    tokens = sample.mapInArrow(_read_tokens(words), "entry bigint, toxic bigint, near bigint, n bigint").groupBy("entry", "toxic", "near").agg(F.sum("n").alias("n"))
    return _fitted(words, tokens.toPandas())


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _score(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                starts, ends, first = texts.words
                entry = _entries(_word_hashes(texts), field.words)
                chance = marginals(np.append(field.weights, field.other)[entry], first, field.pair)
                clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(np.where(chance > 0.01, chance, 0), 1 - 1e-9)))])
                scores = 1 - np.exp(clean[first[1:]] - clean[first[:-1]])
                spans: list[list[dict]] = [[] for _ in range(len(texts))]
                for i in np.flatnonzero(chance > 0.5).tolist():
                    text = int(np.searchsorted(first, i, "right")) - 1
                    spans[text].append({"start": int(starts[i] - texts.offsets[text]), "end": int(ends[i] - texts.offsets[text])})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(np.clip(scores, 0, 1)), pa.array(spans, _SPANS)],
                                                 ["doc_id", "score", "spans"])

    return run


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and the toxic words' ``spans`` in its UTF-8 bytes.

    The score is the chance that at least one word is toxic, so 0 for a null or empty text.  Only ``text`` counts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(field), f"doc_id {kind}, score double, spans array<struct<start:bigint,end:bigint>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents from a field that has not seen the held-out third."""
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    scored = score_toxicity(docs, learn_field(docs, labels, f"{FOLD} != 1"))
    return scored.select("doc_id", F.expr(f"{FOLD} = 1").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
