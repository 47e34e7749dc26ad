"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from sheetsmith.llm.spelling_variants import document_words, spelling_variants
from sheetsmith.llm.tries import Stretch, common_length, share_nodes, trie_nodes


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, least_length=5, least_count=3):
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in close.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("alphabet, length", [("ab", 7), ("abcé", 6), ("aZÿÀ", 5), ("a", 9)])
def test_equals_comparing_all_pairs(spark, alphabet, length):
    rng = random.Random(len(alphabet))
    distinct = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(3, length + 1))) for _ in range(300)} | {"x" * 3000, "x" * 3001}
    words = [w for w in sorted(distinct) for _ in range(rng.choice([1, 2, 3, 4, 6, 9, 20, 50]))]
    rng.shuffle(words)
    table = spark.createDataFrame([(w, 1) for w in [*words, None, None, None]], "word string, n int").repartition(3)
    assert {tuple(r) for r in spelling_variants(table).collect()} == plain(words)


def test_chain_of_forms_and_empty_table(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc"]
    table = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 * 2 ** i)], "word string")
    assert {r.root for r in spelling_variants(table).collect()} == {"bbbbc"}
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    texts = [None, "", "Don't ÉTÉ Été×x÷ 12 naïve中文Wort_wort", "AĀb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, document_words(docs).collect())) == sorted(expected)


def test_nodes_agree_where_strings_do(spark):
    """Every stretch of sorted strings gives the same number to the same prefix, however the strings are dealt."""
    rng = random.Random(4)
    keys = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(400)})
    table = spark.createDataFrame(list(enumerate(keys)), "id bigint, key string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        nodes = dict(map(tuple, trie_nodes(table).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    name = {}
    for i, key in enumerate(keys):
        assert len(nodes[i]) == len(key)
        for depth, node in enumerate(nodes[i], 1):
            assert name.setdefault(key[:depth], node) == node
    assert len(set(name.values())) == len(name) and 0 not in name.values()


def test_shared_nodes_over_whole_stretches():
    stretches = [Stretch("a", "abca"), Stretch("abcb", "abcc"), Stretch("abcd", "abd"), Stretch("b", "b")]
    share_nodes(stretches)
    assert [s.tail for s in stretches] == [[-1, -2, -3], [-1, -2, -3], [], []]
    assert common_length("abc", "abd") == 2 and common_length("", "a") == 0 and common_length("ab", "abc") == 2
