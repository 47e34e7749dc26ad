"""The ETL run: clean every sheet with its recipe, stamp one run time, write one table per sheet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sheetsmith.plans.cleaning import run_time_now
from sheetsmith.plans.concurrent import run_all
from sheetsmith.plans.recipes import RECIPES, Recipe
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_parquet
from sheetsmith.sources.sheets import read_sheet_tables

ETL_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("n_rows", LongType(), True),
])

# Column every written table must hold.
REQUIRED_COLUMN = {
    "film": "title",
    "inventory": "inventory_id",
    "rental": "rental_id",
    "customer": "customer_id",
    "store": "store_id",
}


def run_etl(spark: SparkSession, sheets: Mapping[str, DataFrame], out_dir: str,
            run_time: dt.datetime | None = None, recipes: Mapping[str, Recipe] = RECIPES) -> DataFrame:
    """Clean each sheet by the recipe of its exact name and write it to ``<out_dir>/<sheet>``.

    All tables share one processing time.  Each table is replaced as a whole through Spark's commit
    protocol, so rerunning after a stop part-way leaves the same tables as one clean run.  Sheets
    without a recipe are reported as ``skipped``.  Returns ``(table_name, status, n_rows)``, where
    ``n_rows`` counts the written rows (read from the Parquet footers).
    """
    run_time = run_time or run_time_now()

    def job(name: str, raw: DataFrame):
        recipe = recipes.get(name)
        if recipe is None:
            return name, "skipped", None
        path = f"{out_dir.rstrip('/')}/{name}"
        write_parquet(recipe(raw, run_time, None), path)
        return name, "written", spark.read.parquet(path).count()

    report = run_all([lambda n=n, r=r: job(n, r) for n, r in sheets.items()])
    return spark.createDataFrame(report, ETL_REPORT)


def run_etl_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every sheet of a sheet store with its declared schema and run :func:`run_etl`."""
    out = out_dir or new_work_dir(spark, "etl")
    return run_etl(spark, read_sheet_tables(spark, store_dir), out)


CHECK_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("passed", BooleanType(), False),
])


def check_output(spark: SparkSession, out_dir: str, required: Mapping[str, str] = REQUIRED_COLUMN) -> DataFrame:
    """Check that each written table exists, has rows and has its required column.

    A table that cannot be read fails all three checks instead of raising.  Only footers and schemas
    are read.
    """
    rows = []
    for table, column in required.items():
        try:
            df = spark.read.parquet(f"{out_dir.rstrip('/')}/{table}")
            has_columns = column in df.columns
            has_rows = len(df.select(F.lit(1)).take(1)) > 0
            rows += [(table, "exists", True), (table, "has_rows", has_rows), (table, "has_columns", has_columns)]
        except AnalysisException:
            rows += [(table, "exists", False), (table, "has_rows", False), (table, "has_columns", False)]
    return spark.createDataFrame(rows, CHECK_REPORT)


def check_output_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ETL into a fresh folder, then check the written tables."""
    out = out_dir or new_work_dir(spark, "etl")
    run_etl(spark, read_sheet_tables(spark, store_dir), out)
    return check_output(spark, out)
