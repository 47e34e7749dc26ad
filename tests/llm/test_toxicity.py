"""Marginals against summing over all taggings; scores on held-out labels."""

import itertools

import numpy as np

from sheetsmith.llm.toxicity import document_toxicity, learn_field, marginals, score_toxicity


def test_marginals_equal_summing_over_all_taggings():
    rng = np.random.default_rng(2)
    for pair in (0.0, 2.0, -1.0):
        first = np.array([0, 3, 3, 10, 11])
        weights = rng.normal(size=11)
        expected = np.zeros(11)
        for a, b in zip(first, first[1:]):
            total = 0.0
            for tags in itertools.product((0, 1), repeat=b - a):
                tags = np.array(tags)
                p = np.exp((weights[a:b] * tags).sum() + pair * (tags[1:] * tags[:-1]).sum())
                total += p
                expected[a:b] += p * tags
            expected[a:b] /= total
        assert np.allclose(marginals(weights, first, pair), expected)


def test_long_chain_equals_one_pass():
    rng = np.random.default_rng(3)
    weights, pair = rng.normal(size=1500), 3.0
    chance = marginals(weights, np.array([0, 1500]), pair)
    forward = np.zeros((1500, 2))
    backward = np.ones((1500, 2))
    step, emit = np.array([[1, 1], [1, np.exp(pair)]]), np.stack([np.ones(1500), np.exp(weights)], axis=1)
    for i in range(1500):
        forward[i] = (forward[i - 1] @ step if i else 1) * emit[i]
        forward[i] /= forward[i].sum()
    for i in range(1498, -1, -1):
        backward[i] = step @ (emit[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    assert np.allclose(chance, both[:, 1] / both.sum(axis=1))


def test_held_out_documents(spark):
    import os
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    right = rows.predicted == rows.toxic
    assert right[rows.toxic == 1].mean() > 0.9 and right[rows.toxic == 0].mean() > 0.98


def test_odd_rows(spark):
    # The insult is made up for this test.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 50, 30)) + " grumblefish." * (i % 2), i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, y, None) for i, _, y in rows] + [(900, None, 1)], "doc_id bigint, toxic int, quality int")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "Hello, GRUMBLEFISH!"), (4, "é " * 5000), (3, "fine")], "doc_id bigint, text string")
    scored = [(r.doc_id, round(r.score), len(r.spans)) for r in score_toxicity(odd, learn_field(docs, labels)).collect()]
    assert scored == [(1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 0, 0), (3, 0, 0)]
    assert [r.score for r in score_toxicity(odd, learn_field(docs.limit(0), labels)).collect()] == [0] * 5
