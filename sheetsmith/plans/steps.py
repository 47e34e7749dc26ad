"""Single cleaning or checking steps applied to a whole raw sheet of a store.

Each job shows one building block on real rows: the repair or rule applied to every row of the sheet
it was made for, with nothing else changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions import (clean_email, clean_first_name, clean_last_name, clean_numeric, keep_digits,
                                  null_sentinel, null_tokens, parse_timestamp)
from sheetsmith.operators.columns import add_lineage, drop_columns, drop_duplicates, rename_columns
from sheetsmith.operators.quality import Rule, check_rules
from sheetsmith.plans.cleaning import cleaned_sheet, run_time_now
from sheetsmith.plans.checks import RAW_DATE_COLUMNS, RAW_ID_COLUMNS
from sheetsmith.plans.recipes import FILM_MEASURES, FILM_TEXT, RENTAL_NULL_TOKENS
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import read_parquet, write_parquet
from sheetsmith.sources.sheets import read_sheet_table


def trimmed_headers(spark: SparkSession, store_dir: str) -> DataFrame:
    """The customer sheet with whitespace around every header removed."""
    return rename_columns(read_sheet_table(spark, store_dir, "customer"))


def film_without_dead_column(spark: SparkSession, store_dir: str) -> DataFrame:
    """The film sheet without ``original_language_id``."""
    return drop_columns(read_sheet_table(spark, store_dir, "film"), "original_language_id")


def store_with_lineage(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store sheet with source workbook, sheet name and one processing time."""
    df = read_sheet_table(spark, store_dir, "store")
    return add_lineage(df, "store", run_time_now(), F.col("workbook")).drop("workbook")


def film_null_sentinels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Exact ``NULL`` texts of the film id and text columns turned into nulls."""
    df = read_sheet_table(spark, store_dir, "film")
    return df.withColumns({c: null_sentinel(c) for c in ("film_id",) + FILM_TEXT})


def rental_null_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """``rental_id`` and the return date with the exact tokens ``NULL``, ``null`` and empty turned into nulls."""
    df = read_sheet_table(spark, store_dir, "rental")
    return df.select("rental_id", "return_date", null_tokens("return_date", RENTAL_NULL_TOKENS).alias("cleaned"))


def film_numeric_text(spark: SparkSession, store_dir: str) -> DataFrame:
    """The film measures stored as text, read as numbers after deleting other characters."""
    df = read_sheet_table(spark, store_dir, "film")
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select("film_id", *[clean_numeric(c, types[c]).alias(c) for c in FILM_MEASURES])


def digit_only_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    """Film ids and inventory store numbers with every non-digit deleted."""
    films = read_sheet_table(spark, store_dir, "film").select(
        F.lit("film").alias("table_name"), F.col("film_id").alias("stored"), keep_digits("film_id").alias("digits"))
    stores = read_sheet_table(spark, store_dir, "inventory").select(
        F.lit("inventory").alias("table_name"), F.col("store_id").alias("stored"), keep_digits("store_id").alias("digits"))
    return films.unionByName(stores)


def repaired_emails(spark: SparkSession, store_dir: str) -> DataFrame:
    df = read_sheet_table(spark, store_dir, "customer")
    return df.select("customer_id", "email", clean_email("email").alias("email_cleaned"))


def repaired_first_names(spark: SparkSession, store_dir: str) -> DataFrame:
    df = read_sheet_table(spark, store_dir, "customer")
    return df.select("customer_id", "first_name", clean_first_name("first_name").alias("first_name_cleaned"))


def repaired_last_names(spark: SparkSession, store_dir: str) -> DataFrame:
    df = read_sheet_table(spark, store_dir, "customer")
    return df.select("customer_id", "last_name", clean_last_name("last_name").alias("last_name_cleaned"))


def customer_dates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customer creation and update texts under the timestamp rule."""
    df = read_sheet_table(spark, store_dir, "customer")
    return df.select("customer_id", parse_timestamp("create_date").alias("create_date"),
                     parse_timestamp("last_update").alias("last_update"))


def distinct_film_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whole-row distinct raw film rows."""
    return drop_duplicates(read_sheet_table(spark, store_dir, "film"))


def parquet_round_trip(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned inventory table as Parquet (twice, replacing) and read it back."""
    path = f"{out_dir or new_work_dir(spark, 'parquet')}/inventory"
    df = cleaned_sheet(spark, store_dir, "inventory")
    write_parquet(df, path)
    write_parquet(df, path)
    return read_parquet(spark, path)


def cleaned_digit_checks(spark: SparkSession, store_dir: str) -> DataFrame:
    """The digits rule over the id columns of the cleaned sheets (null passes)."""
    parts = []
    for table, cols in RAW_ID_COLUMNS.items():
        parts.append(check_rules(cleaned_sheet(spark, store_dir, table), [Rule(c, "digits") for c in cols], table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_timestamp_checks(spark: SparkSession, store_dir: str) -> DataFrame:
    """The timestamp rule over the date columns of the cleaned sheets (null violates)."""
    parts = [check_rules(cleaned_sheet(spark, store_dir, t), [Rule(c, "timestamp") for c in cols], t)
             for t, cols in RAW_DATE_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_email_check(spark: SparkSession, store_dir: str) -> DataFrame:
    """The loose email shape over cleaned customer emails."""
    return check_rules(cleaned_sheet(spark, store_dir, "customer"), [Rule("email", "email")], "customer")


def cleaned_name_checks(spark: SparkSession, store_dir: str) -> DataFrame:
    """The name rule over cleaned first and last names."""
    return check_rules(cleaned_sheet(spark, store_dir, "customer"),
                       [Rule("first_name", "name"), Rule("last_name", "name")], "customer")
