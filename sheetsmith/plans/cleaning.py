"""Jobs that clean one raw sheet of a sheet store and write it as its own table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sheetsmith.plans.recipes import RECIPES
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_and_reload
from sheetsmith.sources.sheets import read_sheet_table


def run_time_now() -> dt.datetime:
    """One processing time for a whole run, taken once on the driver."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def cleaned_sheet(spark: SparkSession, store_dir: str, sheet: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The lazily cleaned sheet: the raw sheet of the store passed through its recipe."""
    return RECIPES[sheet](read_sheet_table(spark, store_dir, sheet), run_time or run_time_now())


def clean_and_write(spark: SparkSession, store_dir: str, sheet: str, out_dir: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Clean one sheet, write it to ``<out_dir>/<sheet>`` replacing earlier output, return the written table."""
    out = out_dir or new_work_dir(spark, f"clean-{sheet}")
    return write_and_reload(spark, cleaned_sheet(spark, store_dir, sheet, run_time), f"{out}/{sheet}")


def clean_film_table(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the film sheet (null tokens, numeric text, digit ids, distinct rows) and write it."""
    return clean_and_write(spark, store_dir, "film", out_dir)


def clean_inventory_table(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the inventory sheet (digits of the store number) and write it."""
    return clean_and_write(spark, store_dir, "inventory", out_dir)


def clean_rental_table(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the rental sheet (exact null tokens of the return date) and write it."""
    return clean_and_write(spark, store_dir, "rental", out_dir)


def clean_customer_table(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the customer sheet (emails and names) and write it."""
    return clean_and_write(spark, store_dir, "customer", out_dir)


def clean_store_table(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the store sheet (headers, lineage) and write it."""
    return clean_and_write(spark, store_dir, "store", out_dir)
