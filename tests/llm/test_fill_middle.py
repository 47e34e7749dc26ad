"""Fill-in-middle examples against a plain version that works on lists of units."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sheetsmith.llm.fill_middle import fill_in_middle, restored

PARTS = ["a", "Zq", "word", "@", "[", "`", "{", "é", "ß", "中文", "😀", " ", "\n", "7", "\x00", "\x7f", "<P", "<", "S>", "ª"]


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(units), form, len(prefix), len(middle), (
        f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_equals_cutting_lists_of_units(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "é", "abcdefgh", "abcdefg中", "x<M>y", "q" * 70_000 + " é" * 40_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(3000)]
    rows = [(None, "no id"), (5, "twice"), (5, "twice"), *enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, form string, n int").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len({r.form for r in found}) == 3
    key = repr
    assert sorted([(r.doc_id, r.restored, tuple(r)[1:6]) for r in found], key=key) == sorted([(i, t or "", plain(i, t)) for i, t in rows], key=key)


def test_shares_and_an_empty_table(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'some words here' as text")
    forms = {r.form: r["count"] for r in fill_in_middle(docs, seed=9, plain_percent=50, suffix_first_percent=50).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2000) < 200 and abs(forms["spm"] - 1000) < 150
    assert fill_in_middle(docs.limit(0)).count() == 0
