"""Per-sheet profiles against brute-force Python counts over the odd tables (nulls, repeats, NaN)."""

import math
import re

import pytest
from pyspark.sql import functions as F
from sheetsmith.plans import profiles
from sheetsmith.sources.sheets import SHEET_NAMES, read_sheet_table

PADDED = re.compile(r"\s*NULL\s*")


def missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    return isinstance(v, str) and PADDED.fullmatch(v) is not None


@pytest.fixture(scope="module")
def sheets(spark):
    from tests.conftest import data_root
    folder = f"{data_root()}/odd"
    return folder, {s: read_sheet_table(spark, folder, s).collect() for s in SHEET_NAMES}


def test_null_counts_and_overview(spark, sheets):
    folder, rows = sheets
    counts = {(r.table_name, r.column_name): r.n_missing for r in profiles.null_counts_job(spark, folder).collect()}
    overview = {r.table_name: r for r in profiles.sheet_overview_job(spark, folder).collect()}
    for t, rs in rows.items():
        cols = rs[0].__fields__
        per_col = {c: sum(missing(r[c]) for r in rs) for c in cols}
        for c, n in per_col.items():
            assert counts[(t, c)] == n, (t, c)
        distinct = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rs}
        o = overview[t]
        assert (o.n_rows, o.n_columns, o.n_duplicates, o.n_missing_cells) == (
            len(rs), len(cols), len(rs) - len(distinct), sum(per_col.values())), t


def test_table_info(spark, sheets):
    folder, rows = sheets
    info = profiles.table_info_job(spark, folder).collect()
    for r in info:
        rs = rows[r.table_name]
        col = rs[0].__fields__[r.position - 1]
        assert r.column_name == col and r.n_rows == len(rs)
        present = sum(1 for x in rs if x[col] is not None and not (isinstance(x[col], float) and math.isnan(x[col])))
        assert r.n_non_null == present
        assert r.data_type in ("string", "bigint", "double")


def test_cardinality_within_five_percent(spark, sheets):
    folder, _ = sheets
    est = {(r.table_name, r.column_name): r for r in profiles.approx_column_cardinality_job(spark, folder).collect()}
    for t in SHEET_NAMES:
        df = read_sheet_table(spark, folder, t)
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns]).first().asDict()
        for c, n in exact.items():
            got = est[(t, c)].n_distinct_approx
            assert abs(got - n) <= 0.05 * n, (t, c, got, n)


def test_compare_then_promote_repairs(spark):
    from sheetsmith.functions import clean_email
    from sheetsmith.operators.columns import compare_cleaned, promote_cleaned
    # made up for the test: addresses needing repair
    df = spark.createDataFrame([(1, " a b@c.org"), (2, None)], "id long, email string")
    side = compare_cleaned(df, {"email": clean_email}, keys=["id"])
    assert side.columns == ["id", "email", "email_cleaned"]
    promoted = promote_cleaned(side)
    assert promoted.columns == ["id", "email"]
    assert sorted(tuple(r) for r in promoted.collect()) == [(1, "ab@c.org"), (2, "@")]
