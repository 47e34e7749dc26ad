"""Text statistics against plain Python; learned rules on held-out labels."""

import re

import numpy as np
import pandas as pd

from sheetsmith.llm.quality_rules import FEATURES, STATISTICS, judge_quality, learn_rules

GAPS = r"[^\x20\x09-\x0D]+"
TEXTS = [None, "", "  \n ", "a b c d e f g h " * 3, "x y\nx y\n\n x y\nx y", "héé # $ WOW!!\nb", "a b c d e f g h i a b c d e f g h", "z " * 25]


def plain(text):
    text = text or ""
    words, lines = re.findall(GAPS, text), [x for x in text.split("\n") if re.search(GAPS, x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(lines), len(re.findall("[A-Z]", text)), text.count("!"))


def test_statistics_and_base_test(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for r in judge_quality(docs, labels).collect():
        assert tuple(r[c] for c in STATISTICS) == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and r.kept != r.base_failed
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_rules_hold_on_unseen_rows():
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({name: rng.random(4000) for name in FEATURES})
    rows["quality"] = 1 - ((rows.symbols_per_word > 0.8) | ((rows.repeated_share > 0.6) & (rows.n_words < 0.3))).astype(int)
    rules, unseen = learn_rules(rows[:3000]), rows[3000:]
    hit = np.any([r.covers(unseen) for r in rules], axis=0)
    assert (hit == (unseen.quality == 0)).mean() > 0.95


def test_held_out_labels(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    judged = judge_quality(docs, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id").toPandas()
    judged = judged[~judged.base_failed]
    assert (judged.kept == (judged.quality == 1)).mean() > 0.95
