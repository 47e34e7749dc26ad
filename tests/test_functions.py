"""Edge cases of the column repairs and parsers, under ANSI mode on and off."""

import datetime as dt

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetsmith.functions import (clean_email, clean_first_name, clean_last_name, clean_numeric, keep_digits,
                                  null_containing, null_padded, null_sentinel, null_tokens, parse_timestamp,
                                  parse_timestamp_any, recover_surname)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


CASES = [
    (null_sentinel, ["NULL", " NULL", "null", "", None], [None, " NULL", "null", "", None]),
    (lambda c: null_tokens(c, ["NULL", "null", ""]), ["NULL", "null", "", " NULL", "Null"],
     [None, None, None, " NULL", "Null"]),
    (null_padded, ["NULL", " NULL\t", "null", "ANNULLED"], [None, None, "null", "ANNULLED"]),
    (null_containing, [" NULL", "ANNULLED", "null"], [None, None, "null"]),
    (clean_numeric, ["$4.99", "86 min", "-.5", "4,99", "1e3"], [4.99, 86.0, -0.5, 499.0, 13.0]),
    (clean_numeric, ["NULL", "1.2.3", "1-2", "-", "", None], [None] * 6),
    (keep_digits, ["98x", "007", "-7", "98.0", "abc", None], ["98", "007", "7", "980", "", None]),
    (clean_email, ["A.b@c.org", " a b@c.org ", "a+x@c.org", "a@c.org99#"],
     ["A.b@c.org", "ab@c.org", "ax@c.org", "a@c.org"]),
    (clean_email, ["a@c.info", "a@c.co.uk", "a@mail.example.com", "a@c.x.com"],
     ["a@c.inf", "a@c.co", "a@mail.exa", "a@c.x.com"]),
    (clean_email, ["nobody", "a@@c.org", "a@b@c.org", "", None], ["nobody@", "a@", "a@b", "@", "@"]),
    (clean_first_name, [" ANA-SOL ", "JOSÉ", "AN4A", "DE\\LEON"], ["ANA SOL", "JOS", "ANA", "DELEON"]),
    (clean_first_name, ["-ANA", "ANA 3", "\tANA\u00a0", "A\u00a0B", None], [" ANA", "ANA ", "ANA", "A\u00a0B", ""]),
    (clean_last_name, ["DE\\LEON", "O'NEIL", "DE\\3", "\\N", None], ["DE LEON", "ONEIL", "DE", " N", ""]),
    (parse_timestamp, [" 2006-02-15 05:03:42", "2006-2-5 5:03:42", "2006-02-15 05:03:42.9x"],
     [dt.datetime(2006, 2, 15, 5, 3, 42), dt.datetime(2006, 2, 5, 5, 3, 42), dt.datetime(2006, 2, 15, 5, 3, 42)]),
    (parse_timestamp, ["2006-02-15", "2006-02-30 00:00:00", "2006-02-15 24:00:00", "NULL", None], [None] * 5),
    (parse_timestamp_any, ["2006-02-15", " 2006/2/5 ", "2/5/2006", "2006-02-15T05:03:42.25", "2006-02-15 05:03:42x"],
     [dt.datetime(2006, 2, 15), dt.datetime(2006, 2, 5), dt.datetime(2006, 2, 5),
      dt.datetime(2006, 2, 15, 5, 3, 42, 250000), None]),
]


@pytest.mark.parametrize("fn,values,expected", CASES)
def test_edge_cases(spark, ansi, fn, values, expected):
    assert apply(spark, fn, values) == expected


def test_numeric_repair_keeps_numeric_columns(spark, ansi):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,), (1e7,)], "v double")
    got = [r[0] for r in df.select(clean_numeric("v", df.schema["v"].dataType)).collect()]
    assert got == [1.5, None, None, 1e7]


def test_null_markers_on_numeric_columns_do_not_raise(spark, ansi):
    assert apply(spark, null_sentinel, [1, None, 3], "bigint") == [1, None, 3]


def test_recover_surname(spark):
    rows = [("ANA  SOL RUIZ", ""), ("ANA ", ""), ("ANA SOL", "RUIZ"), (" ANA SOL", " ")]
    df = spark.createDataFrame(rows, "f string, l string")
    first, last = recover_surname("f", "l")
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("ANA SOL", "RUIZ"), ("ANA ", ""), ("ANA SOL", "RUIZ"), ("ANA", "SOL")]


text = st.text(alphabet=st.sampled_from(list("aZ09._-+@ \t\u00a0É\\'#$xyz.comorg")), max_size=24)


dates = st.text(alphabet=st.sampled_from(list("0123456789-/: T.x")), max_size=22)


def test_second_sixty_is_impossible(spark):
    texts = ["2005-12-31 23:59:60", "2005-12-31 23:59:59", "2005-1-2 3:4:5xyz", "2005-12-31 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").alias("a"), parse_timestamp_any("t").alias("b"))
    assert [(r.a is None, r.b is None) for r in df.collect()] == [(True, True), (False, False), (False, True), (True, True)]
