"""Word chances against listing all segmentations; predictions on held-out documents."""

import numpy as np
import pyarrow as pa

from sheetsmith.llm.language_id import Model, document_languages, identify_languages, learn_languages, word_scores
from sheetsmith.llm.text_bytes import slices

PIECES = ["ab", "bc", "abc", "cab", "ca"]


def test_word_chances_sum_over_all_segmentations():
    (_, t), = slices(pa.array(PIECES))
    hashes = t.hashes(t.offsets[:-1], t.offsets[1:])
    order = np.argsort(hashes)
    chances = np.random.default_rng(0).random((len(PIECES) + 256, 2)) / 10
    row = {p: int(np.flatnonzero(order == i)[0]) for i, p in enumerate(PIECES)} | {chr(b): len(PIECES) + b for b in range(97, 123)}

    def plain(word):
        if not word:
            return np.ones(2)
        return sum(chances[row[word[:k]]] * plain(word[k:]) for k in range(1, 4) if word[:k] in row and len(word) >= k)

    words = ["a", "abc", "cabcab", "xyz", "abcabcab"]
    (_, t), = slices(pa.array(words))
    scores = word_scores(t, t.offsets[:-1], t.offsets[1:], Model(["x", "y"], hashes[order], chances))
    assert np.allclose(scores, [np.log(plain(w)) for w in words])


def test_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf01).filter("held_out").join(docs, "doc_id").filter("lang_pred != 'und'").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !? 3", 0), (4, "é", 0), (5, "x" * 9999, 0), (6, "٣ ؟", 0)], "doc_id bigint, text string, lang int")
    found = {r.doc_id: r for r in identify_languages(odd, learn_languages(docs)).collect()}
    assert [found[i].lang_pred == "und" for i in range(1, 7)] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(odd, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the house is near the river", "en") for i in range(3000)] + [(5000, "talo on joen lähellä", "fi"), (5001, "hus ved elven", "no")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = learn_languages(docs, most_rows=20)
    assert model.languages == ["en", "fi", "no"]
    assert [r.lang_pred for r in identify_languages(docs.filter("doc_id >= 5000"), model).orderBy("doc_id").collect()] == ["fi", "no"]
