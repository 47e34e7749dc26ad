"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from sheetsmith.llm.near_duplicates import fine_sketches, near_duplicates


def plain(rows, k, similarity):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("k, similarity", [(4, 85), (5, 80)])
def test_equals_comparing_all_pairs(spark, k, similarity):
    rng = random.Random(k)
    rows = [None, "", " \n", "a b", "A  b", "a b c", "é É"]
    for length in (5, 7, 9, 10, 12, 20, 45, 130, 400):
        for _ in range(3):
            base = [f"w{rng.randrange(5000)}" for _ in range(length)]
            for copy in range(9):
                words = edited(base, rng.randrange(0, max(2, length // 25)), rng)
                rows.append(" ".join(words + ([f"t{copy}"] if copy % 4 == 3 else [])))
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, node string, low int").repartition(4)
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, k, similarity).collect()}
    assert result == plain(rows, k, similarity)


def reworked(words, n, rng):
    """Words replaced, inserted and deleted at random places."""
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.choice([0, 1, 1, 2])] = [f"r{rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 1]))]
    return words


def test_large_groups_of_copies_around_the_threshold(spark, k=4, similarity=85):
    """Copies of a text, of one of its copies and of its parts, most of them nearly or barely similar."""
    rng = random.Random(k + 10)
    base = [f"w{i}" for i in range(300)]
    far = reworked(base, 14, rng)
    rows = []
    for origin in (base, base, far, base[:270], base[40:]):
        rows += [" ".join(reworked(origin, rng.randrange(0, 16), rng)) for _ in range(40)]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    expected = plain(rows, k, similarity)
    assert 10 < len({part for _, part in expected.values()}) < 190
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, k, similarity).collect()} == expected


def test_chain_of_links_and_empty_table(spark):
    words = [f"c{i}" for i in range(300)]
    rows = [(50 - i, " ".join(words[i * 5:i * 5 + 100])) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {21}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    text, other, alone = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    rows = [(5, text), (1, text + " end"), (5, other), (None, text), (None, alone)]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in result.collect())
    assert found == [(0, 56, 0), (0, 56, 1), (1, 57, 1), (5, 56, 1), (5, 56, 5)]


def test_fine_sketches_fold_and_never_overstate_differences():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 700).astype(np.uint64)
    sets = [np.sort(pool[:500]), np.sort(pool[:550]), np.sort(pool[40:500]), pool[:0]]
    rows = fine_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()
    assert [len(r) for r in rows] == [8, 16, 8, 4]
    folded = [a ^ b for a, b in zip(rows[1][:8], rows[1][8:])]

    def differing(a, b):
        return sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))

    assert 0 < differing(rows[0], folded) <= 50
    assert 0 < differing(rows[0], rows[2]) <= 40
    assert not any(rows[3])
