"""The run from workbooks to cleaned tables, on workbooks that the tests write."""

import datetime as dt

from pyspark.sql import functions as F

from sheetsmith.operators.quality import broken_rules, n_broken_rules
from sheetsmith.plans.recipes import clean_customer, clean_film
from sheetsmith.plans.workbook_etl import workbook_etl
from sheetsmith.sources.sheets import SHEET_SCHEMAS
from tests.test_sources import grid, write_xlsx

RUN_TIME = dt.datetime(2006, 3, 1)
FILM = [f for f in SHEET_SCHEMAS["film"].names if f != "workbook"]
CUSTOMER = [f for f in SHEET_SCHEMAS["customer"].names if f != "workbook"]


def film(number, title="A", updated="2006-02-15 05:03:42", votes=None):
    return [str(number), title, "NULL", "x2006", 1, " NULL", 5, "$0.99", "86 min", "9.99", votes, " G", None, updated]


def customer(number, email, updated="2006-02-15 05:03:42"):
    return [number, 1, "MARY", "SMITH", email, 5, 1, "2006-02-14 22:04:36", updated, None, None]


def books(folder):
    """Two workbooks with columns in another order, repeated rows, sheets without rows and sheets without a recipe."""
    first = [("cover", grid(["about"])), ("film", grid(FILM, film("F-1"), film("F-1"), film(2, updated="soon"))),
             ("customer", grid(CUSTOMER, customer(1, "a@b.org"), customer(1, "a@b.org"), customer(2, "no address", "pending"))), ("notes", grid(["n"], ["x"]))]
    order = [FILM[-1], *FILM[:-1]]
    moved = [film("F-1")[-1], *film("F-1")[:-1]]
    second = [("cover", grid(["about"])), ("film", grid(order, moved)), ("customer", grid(CUSTOMER)), ("store", "")]
    write_xlsx(f"{folder}/w1.xlsx", first)
    write_xlsx(f"{folder}/w2.xlsx", second)


def test_report_and_tables(spark, scratch):
    books(scratch)
    out = f"{scratch}/out"
    for _ in range(2):  # a rerun leaves the same tables
        report = {(r.source_file, r.sheet_name): tuple(r)[2:] for r in workbook_etl(spark, scratch, out, RUN_TIME).collect()}
        assert report == {
            ("w1.xlsx", "film"): ("written", 2, 1),       # a repeated film goes; "soon" is no timestamp
            ("w1.xlsx", "customer"): ("written", 3, 2),   # repeated customers stay; one email and one timestamp are wrong
            ("w1.xlsx", "notes"): ("skipped", None, None),
            ("w2.xlsx", "film"): ("written", 1, 0),
            ("w2.xlsx", "customer"): ("written", 0, 0),
            ("w2.xlsx", "store"): ("written", 0, 0),
        }
    rows = [(*film(n, updated=u)[:13], u, w) for n, u, w in
            (("F-1", "2006-02-15 05:03:42", "w1.xlsx"), ("2", "soon", "w1.xlsx"), ("F-1", "2006-02-15 05:03:42", "w2.xlsx"))]
    expected = clean_film(spark.createDataFrame(rows, SHEET_SCHEMAS["film"]), RUN_TIME)
    written = spark.read.parquet(f"{out}/film")
    assert dict(written.dtypes) == dict(expected.dtypes)  # num_voted_users is blank in all files and keeps its type
    assert sorted(map(repr, written.select(expected.columns).collect())) == sorted(map(repr, expected.collect()))
    rows = [(*customer(*c), "w1.xlsx") for c in ((1, "a@b.org"), (1, "a@b.org"), (2, "no address", "pending"))]
    expected = clean_customer(spark.createDataFrame(rows, SHEET_SCHEMAS["customer"]), RUN_TIME)
    assert sorted(map(repr, spark.read.parquet(f"{out}/customer").select(expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert spark.read.parquet(f"{out}/store").count() == 0


def test_workbooks_without_known_sheets(spark, scratch):
    write_xlsx(f"{scratch}/n.xlsx", [("cover", grid(["c"])), ("notes", grid(["n"], ["x"]))])
    assert [tuple(r) for r in workbook_etl(spark, scratch, f"{scratch}/out").collect()] == [("n.xlsx", "notes", "skipped", None, None)]


def test_broken_rules_are_counted_without_naming_them(spark):
    # Invented values: padded, impossible and missing dates, and ids that are not plain digits.
    rows = [("1", "  \t2005-01-02 3:04:05 \n"), ("x", "2005-02-30 00:00:00"), (None, None), ("2x", "2005-01-02 03:04:05 later")]
    rules = [("id", "digits"), ("date", "timestamp")]
    counted = spark.createDataFrame(rows, "id string, date string").select(n_broken_rules(rules).alias("n"), F.size(broken_rules(rules)).alias("named"))
    assert [tuple(r) for r in counted.collect()] == [(0, 0), (2, 2), (1, 1), (1, 1)]
