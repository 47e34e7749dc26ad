"""The monthly run from workbooks to cleaned tables, with a report of every file's sheets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.operators.quality import n_broken_rules
from sheetsmith.plans.checks import VALIDATION_SUITE
from sheetsmith.plans.etl import run_etl
from sheetsmith.plans.recipes import RECIPES
from sheetsmith.sources.sheets import SHEET_SCHEMAS
from sheetsmith.sources.workbook import decoded_workbooks, sheet_tables, sheets_read


def _written_rows(table: DataFrame, sheet: str) -> DataFrame:
    """Rows and broken rules per source file of one written table, in one scan."""
    broken = n_broken_rules(VALIDATION_SUITE.get(sheet, []))
    return table.groupBy("source_file").agg(F.count("*").alias("n_rows"), F.sum(broken).alias("n_violations")).withColumn("sheet_name", F.lit(sheet))


def workbook_etl(spark: SparkSession, path: str, out_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Clean every sheet after the first of the workbooks under ``path`` and write one table per sheet to ``out_dir``.

    Every workbook is decoded once.  Sheets are cleaned by the recipe of their name, share one processing time and
    replace earlier output.  A column that a month leaves blank keeps its usual type; a known sheet that is blank in
    every file is written as an empty table.

    Returns ``source_file, sheet_name, status, n_rows, n_violations``, one row per file and sheet.  ``n_rows`` are the
    rows written from that sheet and ``n_violations`` the rules of the validation suite that they break, counted
    for each row and rule; sheets without a recipe are ``skipped`` and have neither.
    """
    cells = decoded_workbooks(spark, path)
    sheets = sheets_read(cells).select("source_file", "sheet_name")
    tables = sheet_tables(cells, SHEET_SCHEMAS)
    for r in sheets.select("sheet_name").distinct().collect():
        if r.sheet_name in RECIPES and r.sheet_name not in tables:
            tables[r.sheet_name] = spark.createDataFrame([], SHEET_SCHEMAS[r.sheet_name])
    known = {sheet: table for sheet, table in tables.items() if sheet in RECIPES}
    status = F.when(F.col("sheet_name").isin(list(RECIPES)), "written").otherwise("skipped")
    report = sheets.withColumn("status", status)
    if not known:
        return report.selectExpr("*", "cast(null as bigint) as n_rows", "cast(null as bigint) as n_violations")
    run_etl(spark, known, out_dir, run_time)
    written = reduce(DataFrame.unionByName, [_written_rows(spark.read.parquet(f"{out_dir.rstrip('/')}/{sheet}"), sheet) for sheet in known])
    counts = [F.when(F.col("status") == "written", F.coalesce(n, F.lit(0))).cast("bigint").alias(n) for n in ("n_rows", "n_violations")]
    return report.join(written, ["source_file", "sheet_name"], "left").select("source_file", "sheet_name", "status", *counts)
