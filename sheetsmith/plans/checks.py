"""Data-quality jobs over the raw sheets and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions import clean_email, clean_first_name, clean_last_name, recover_surname
from sheetsmith.operators.quality import Rule, check_rules, check_tables, split_by_rules, violating_rows
from sheetsmith.plans.cleaning import cleaned_sheet, run_time_now
from sheetsmith.plans.concurrent import run_all
from sheetsmith.plans.etl import run_etl
from sheetsmith.plans.recipes import RECIPES
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_parquet
from sheetsmith.sources.sheets import SHEET_NAMES, read_sheet_table, read_sheet_tables

# The validation suite of the cleaned tables: nineteen column rules over four tables.
VALIDATION_SUITE: dict[str, list[tuple[str, str]]] = {
    "film": [("last_update", "timestamp")],
    "inventory": [("inventory_id", "digits"), ("film_id", "digits"), ("store_id", "digits")],
    "rental": [("inventory_id", "digits"), ("customer_id", "digits"), ("staff_id", "digits"),
               ("rental_date", "timestamp"), ("return_date", "timestamp"), ("last_update", "timestamp")],
    "customer": [("customer_id", "digits"), ("store_id", "digits"), ("address_id", "digits"), ("active", "digits"),
                 ("create_date", "timestamp"), ("last_update", "timestamp"), ("email", "email"),
                 ("first_name", "name"), ("last_name", "name")],
    "store": [],
}

# Id columns of the raw sheets; a null id counts against the sheet here.
RAW_ID_COLUMNS: dict[str, list[str]] = {
    "film": ["film_id"],
    "inventory": ["inventory_id", "film_id", "store_id"],
    "rental": ["inventory_id", "customer_id", "staff_id"],
    "customer": ["customer_id", "store_id", "address_id", "active"],
}

# Date columns of the raw sheets.
RAW_DATE_COLUMNS: dict[str, list[str]] = {
    "film": ["last_update"],
    "inventory": ["last_update"],
    "rental": ["rental_date", "return_date", "last_update"],
    "customer": ["create_date", "last_update"],
    "store": ["last_update"],
}


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The validation suite over cleaned tables: one row per rule with its violation count."""
    return check_tables(tables, VALIDATION_SUITE)


def validate_tables_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ETL, read the written tables back and run the validation suite on them."""
    out = out_dir or new_work_dir(spark, "etl")
    run_etl(spark, read_sheet_tables(spark, store_dir, ("film", "inventory", "rental", "customer")), out)
    tables = {t: spark.read.parquet(f"{out}/{t}") for t in ("film", "inventory", "rental", "customer")}
    return validate_tables(tables)


def check_raw_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    """How many raw id values are not plain digits, per sheet and column; null counts as a violation."""
    suite = {t: [Rule(c, "digits", allow_null=False) for c in cols] for t, cols in RAW_ID_COLUMNS.items()}
    return check_tables(read_sheet_tables(spark, store_dir, suite.keys()), suite)


def check_dates_any(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whether every raw date column parses in one of the accepted formats; null counts as a violation."""
    suite = {t: [Rule(c, "dates_any", allow_null=False) for c in cols] for t, cols in RAW_DATE_COLUMNS.items()}
    return check_tables(read_sheet_tables(spark, store_dir, suite.keys()), suite)


def check_email_strict(spark: SparkSession, store_dir: str) -> DataFrame:
    """Strict-shape email violations before (``raw``) and after (``cleaned``) the email repair, in one scan."""
    raw = read_sheet_table(spark, store_dir, "customer").select(
        F.col("email").alias("raw"), clean_email("email").alias("cleaned"))
    rules = [Rule("raw", "email_strict", allow_null=False), Rule("cleaned", "email_strict", allow_null=False)]
    return check_rules(raw, rules).select(
        F.col("column_name").alias("stage"), "n_rows", "n_violations", "passed")


def check_names_stages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Name-rule violations of first and last names, raw and after repair (null violates)."""
    df = read_sheet_table(spark, store_dir, "customer").select(
        F.col("first_name").alias("first_name|raw"), clean_first_name("first_name").alias("first_name|cleaned"),
        F.col("last_name").alias("last_name|raw"), clean_last_name("last_name").alias("last_name|cleaned"))
    rules = [Rule(c, "name", allow_null=False) for c in df.columns]
    out = check_rules(df, rules)
    parts = F.split(F.col("column_name"), r"\|")
    return out.select(parts[0].alias("column_name"), parts[1].alias("stage"), "n_rows", "n_violations", "passed")


def recovered_names(customers: DataFrame) -> DataFrame:
    """``customer_id`` and the names after surname recovery of cleaned customer rows."""
    first, last = recover_surname("first_name", "last_name")
    return customers.select("customer_id", first.alias("first_name"), last.alias("last_name"))


def recover_surname_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Surname recovery over the cleaned customer sheet."""
    return recovered_names(cleaned_sheet(spark, store_dir, "customer"))


def check_full_name(spark: SparkSession, store_dir: str) -> DataFrame:
    """After repair and surname recovery: first names must be valid, surnames valid or empty."""
    names = recover_surname_job(spark, store_dir).select(
        F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"))
    bad = Rule("first_name", "name").violates() | Rule("last_name", "name_or_empty").violates()
    return names.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_violations")).withColumn(
        "passed", F.col("n_violations") == 0)


def violating_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cleaned customer rows breaking a customer rule of the suite, with the sorted rules they break."""
    df = violating_rows(cleaned_sheet(spark, store_dir, "customer"), VALIDATION_SUITE["customer"])
    return df.select("customer_id", "email", "first_name", "last_name", "create_date", "last_update", "broken")


def quarantine_bad_rows(spark: SparkSession, sheets: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split each cleaned table into valid rows and a quarantine with the rules each row breaks.

    Each table is written once, partitioned by ``status`` (``valid`` or ``quarantined``), so every row
    lands in exactly one output and a rerun replaces both together.  Returns per table the counts of
    valid and quarantined rows, read back from what was written; an empty sheet counts none of either.
    """
    run_time = run_time_now()

    def job(name: str, raw: DataFrame) -> DataFrame:
        tagged = split_by_rules(RECIPES[name](raw, run_time, None), VALIDATION_SUITE.get(name, []))
        path = f"{out_dir.rstrip('/')}/{name}"
        write_parquet(tagged, path, partition_by=["status"])
        return (spark.read.schema(tagged.schema).parquet(path)
                .agg(F.count_if(F.col("status") == "valid").alias("n_valid"),
                     F.count_if(F.col("status") == "quarantined").alias("n_quarantined"))
                .select(F.lit(name).alias("table_name"), "n_valid", "n_quarantined"))

    counts = run_all([lambda n=n, r=r: job(n, r) for n, r in sheets.items()])
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarantine_job(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the rows of every cleaned sheet of a store that break a validation rule."""
    out = out_dir or new_work_dir(spark, "quarantine")
    return quarantine_bad_rows(spark, read_sheet_tables(spark, store_dir, SHEET_NAMES), out)
