"""Removed bytes against comparing the strings at all positions."""

import hashlib
import random
from collections import Counter

import pytest

from sheetsmith.llm.repeated_strings import documents_without_repeated_strings, remove_repeated_strings


def plain(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[s:s + length] for _, b in data for s in range(len(b) - length + 1))
    result = {}
    for i, b in data:
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[i] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    return result


@pytest.mark.parametrize("bits", [1 << 20, 64])
def test_equals_comparing_all_positions(spark, bits):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [noise(rng.randrange(10, 90)) for _ in range(6)]
    rows = [None, "", "a", "a" * 15, "b" * 16, "b" * 17, "c" * 300, "xyz" * 40, noise(200), "ab" * 8]
    for _ in range(60):
        rows.append("".join(rng.choice([noise(rng.randrange(0, 60)), rng.choice(passages), rng.choice(passages)[5:]]) for _ in range(rng.randrange(1, 6))))
    rows += rows[8:12]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, key int").repartition(4)
    result = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, 16, filter_bits=bits).collect()}
    expected = plain(rows, 16)
    assert {i: r for i, r in result.items() if r != expected[i]} == {} and len(result) == len(rows)
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    expected = plain(rows, 200)
    for r in documents_without_repeated_strings(spark, sf001).collect():
        *counts, kept = expected[r.doc_id]
        assert [r.n_bytes, r.n_removed, r.n_spans] == counts and r.kept_sha256 == hashlib.sha256(kept).hexdigest()
