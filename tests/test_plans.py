"""Physical-plan checks: no Python in the recipes, no shuffle where none is needed, scans shared and pruned."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from sheetsmith.plans import checks
from sheetsmith.plans.recipes import RECIPES
from sheetsmith.sources.sheets import read_sheet_table


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("sheet", ["film", "inventory", "rental", "customer", "store"])
def test_recipes_run_without_python_workers(spark, sf001, sheet):
    p = plan(RECIPES[sheet](read_sheet_table(spark, sf001, sheet), None))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("sheet", ["inventory", "rental", "customer", "store"])
def test_row_wise_recipes_do_not_shuffle(spark, sf001, sheet):
    p = plan(RECIPES[sheet](read_sheet_table(spark, sf001, sheet), None))
    assert "Exchange" not in p


def test_validation_scans_each_table_once(spark, sf001):
    tables = {t: read_sheet_table(spark, sf001, t) for t in ("film", "inventory", "rental", "customer")}
    cleaned = {t: RECIPES[t](df, None) for t, df in tables.items()}
    p = plan(checks.validate_tables(cleaned))
    assert p.count("FileScan parquet") == 4


def test_workbook_filter_reaches_the_scan(spark, sf001):
    df = read_sheet_table(spark, sf001, "rental").where(F.col("workbook").isin("a.xlsx", "b.xlsx"))
    p = plan(RECIPES["rental"](df, None))
    assert "PushedFilters: [In(workbook" in p or "PushedFilters: [IsNotNull(workbook), In(workbook" in p
    assert "ReadSchema: struct<rental_id:bigint" in p


def test_projection_prunes_columns(spark, sf001):
    p = plan(checks.check_email_strict(spark, sf001))
    assert "ReadSchema: struct<email:string>" in p


def test_unique_rows_are_not_shuffled(spark, sf001):
    from sheetsmith.operators.columns import repeated_rows
    p = plan(repeated_rows(read_sheet_table(spark, sf001, "rental")).unique)
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p
