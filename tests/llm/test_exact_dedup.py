"""Exact duplicates against grouping by normalised text, also when identifiers clash at first."""

import hashlib
import re

import pytest

from sheetsmith.llm.exact_dedup import exact_duplicates

LONG = "some words that go on and on, number %d. "
ROWS = [(1, None), (2, ""), (3, " "), (4, "a  b"), (5, "a\tb"), (6, "a b "), (7, "A b"), (9, "".join(LONG % i for i in range(400))),
        (8, "\n".join(LONG.strip() % i for i in range(400)) + "\n"), (10, "".join(LONG % i for i in range(399))), (11, "a b")]


@pytest.mark.parametrize("id_bits", [64, 15, 2])
def test_equals_grouping_by_text(spark, id_bits):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in ROWS], "doc_id bigint, text string, keep_id string, ids int")
    result = {r.doc_id: r for r in exact_duplicates(docs, mean_bytes=200, id_bits=id_bits).collect()}
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in ROWS}
    for i in norm:
        same = [j for j in norm if norm[j] == norm[i]]
        r = result[i]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), i == min(same))
        assert r.text_sha256 == hashlib.sha256(norm[i].encode()).hexdigest()


def test_one_of_repeated_rows_stays_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "doc_id bigint, text string")
    assert sorted(r.kept for r in exact_duplicates(docs).collect()) == [False, True, True]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_patterned_texts_are_not_taken_for_copies(spark):
    """Operators that compare texts by hash tell patterned texts apart."""
    from sheetsmith.llm.bpe_reuse import encode_texts
    from sheetsmith.llm.near_duplicates import near_duplicates
    from sheetsmith.llm.quality_rules import text_statistics
    from tests.llm.test_text_bytes import patterned

    a, b = patterned(2048)
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{a}\n{b}\n{a}")], "doc_id bigint, text string").coalesce(1)
    assert {r.keep_id for r in exact_duplicates(docs).collect()} == {1, 2, 3}
    assert {r.component_id for r in near_duplicates(docs, 1).collect()} == {1, 2, 3}
    assert len({tuple(r.ids) for r in encode_texts(docs).collect()}) == 3
    assert [r.lines for r in docs.orderBy("doc_id").select(text_statistics("text").n_dup_lines.alias("lines")).collect()] == [0, 0, 1]
