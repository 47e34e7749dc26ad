"""Per-sheet cleaning recipes.

Each recipe is ``DataFrame -> DataFrame`` over one raw sheet and takes the run time shared by all tables
of a run.  Rows keep their source: ``source_file`` is the row's ``workbook`` (or a given path when the
input has no workbook column).  All steps are native expressions fused into one projection; only the
film recipe shuffles, to remove repeated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions import (clean_email, clean_first_name, clean_last_name, clean_numeric, keep_digits,
                                  nan_to_null, null_sentinel, null_tokens)
from sheetsmith.operators.columns import add_lineage, rename_columns

WORKBOOK = "workbook"

FILM_TEXT = ("title", "description", "rating", "special_features")
FILM_MEASURES = ("release_year", "rental_duration", "rental_rate", "length", "replacement_cost")
# Numeric measures of the cleaned film table, in column order.
FILM_NUMERIC = ("release_year", "language_id", "rental_duration", "rental_rate", "length", "replacement_cost",
                "num_voted_users")
RENTAL_NULL_TOKENS = ("NULL", "null", "")


def _with_source(df: DataFrame, sheet: str, run_time: dt.datetime | None, source_file: str | None) -> DataFrame:
    if WORKBOOK in df.columns and source_file is None:
        return add_lineage(df, sheet, run_time, F.col(WORKBOOK)).drop(WORKBOOK)
    return add_lineage(df.drop(WORKBOOK), sheet, run_time, source_file or "")


def _types(df: DataFrame) -> dict[str, object]:
    return {f.name: f.dataType for f in df.schema.fields}


def clean_film(df: DataFrame, run_time: dt.datetime | None, source_file: str | None = None) -> DataFrame:
    """Null tokens, numeric text, digit-only ids, drop ``original_language_id``, distinct rows, lineage.

    Rows are made distinct over every cleaned column and the workbook, so repeats within one workbook go
    and rows of different workbooks stay.
    """
    df = rename_columns(df)
    types = _types(df)
    cleaned: dict[str, Column] = {"film_id": keep_digits(null_sentinel("film_id"))}
    cleaned.update({c: null_sentinel(c) for c in FILM_TEXT if c in types})
    cleaned.update({c: clean_numeric(c, types[c]) for c in FILM_MEASURES if c in types})
    if "num_voted_users" in types:
        cleaned["num_voted_users"] = nan_to_null(clean_numeric("num_voted_users", types["num_voted_users"]).cast("double"))
    df = df.withColumns(cleaned).drop("original_language_id").dropDuplicates()
    return _with_source(df, "film", run_time, source_file)


def clean_inventory(df: DataFrame, run_time: dt.datetime | None, source_file: str | None = None) -> DataFrame:
    """Keep only the digits of ``store_id`` (as text; null stays null), then lineage."""
    df = rename_columns(df)
    df = df.withColumn("store_id", keep_digits("store_id"))
    return _with_source(df, "inventory", run_time, source_file)


def clean_rental(df: DataFrame, run_time: dt.datetime | None, source_file: str | None = None) -> DataFrame:
    """Exact ``NULL``, ``null`` and empty return dates become null (case-sensitive, untrimmed), then lineage."""
    df = rename_columns(df)
    df = df.withColumn("return_date", null_tokens("return_date", RENTAL_NULL_TOKENS))
    return _with_source(df, "rental", run_time, source_file)


def clean_customer(df: DataFrame, run_time: dt.datetime | None, source_file: str | None = None) -> DataFrame:
    """Repair ``email``, ``first_name`` and ``last_name`` (never null afterwards), then lineage."""
    df = rename_columns(df)
    df = df.withColumns({
        "email": clean_email("email"),
        "first_name": clean_first_name("first_name"),
        "last_name": clean_last_name("last_name"),
    })
    return _with_source(df, "customer", run_time, source_file)


def clean_store(df: DataFrame, run_time: dt.datetime | None, source_file: str | None = None) -> DataFrame:
    """Trim headers and add lineage; values unchanged."""
    return _with_source(rename_columns(df), "store", run_time, source_file)


Recipe = Callable[[DataFrame, dt.datetime, "str | None"], DataFrame]

# Recipe of each sheet, by exact sheet name.
RECIPES: dict[str, Recipe] = {
    "film": clean_film,
    "inventory": clean_inventory,
    "rental": clean_rental,
    "customer": clean_customer,
    "store": clean_store,
}
