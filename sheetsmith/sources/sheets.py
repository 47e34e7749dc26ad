"""The raw sheet store: one Parquet table per sheet type, rows of many export workbooks stacked.

A store is a folder holding ``film_sheet.parquet``, ``inventory_sheet.parquet``, ``rental_sheet.parquet``,
``customer_sheet.parquet`` and ``store_sheet.parquet``.  Each row carries the ``workbook`` it was exported
in.  The declared schemas below are passed to the reader, so no schema is inferred or merged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D = StringType(), LongType(), DoubleType()

SHEET_SCHEMAS: dict[str, StructType] = {
    "film": _schema(
        ("film_id", S), ("title", S), ("description", S), ("release_year", S), ("language_id", L),
        ("original_language_id", S), ("rental_duration", L), ("rental_rate", S), ("length", S),
        ("replacement_cost", S), ("num_voted_users", D), ("rating", S), ("special_features", S),
        ("last_update", S), ("workbook", S)),
    "inventory": _schema(
        ("inventory_id", L), ("film_id", L), ("store_id", S), ("last_update", S), ("workbook", S)),
    "rental": _schema(
        ("rental_id", L), ("rental_date", S), ("inventory_id", L), ("customer_id", L), ("return_date", S),
        ("staff_id", L), ("last_update", S), ("workbook", S)),
    "customer": _schema(
        ("customer_id", L), ("store_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("address_id", L), ("active", L), ("create_date", S), ("last_update", S), ("customer_id_old", S),
        ("segment", S), ("workbook", S)),
    "store": _schema(("store_id", L), ("address_id", L), ("last_update", S), ("workbook", S)),
}

SHEET_NAMES: tuple[str, ...] = ("film", "inventory", "rental", "customer", "store")


def sheet_path(folder: str, sheet: str) -> str:
    return f"{folder.rstrip('/')}/{sheet}_sheet.parquet"


def read_sheet_table(spark: SparkSession, folder: str, sheet: str, declared: bool = True) -> DataFrame:
    """Read one raw sheet of the store, with its declared schema unless ``declared`` is false."""
    reader = spark.read.schema(SHEET_SCHEMAS[sheet]) if declared else spark.read
    return reader.parquet(sheet_path(folder, sheet))


def read_sheet_tables(spark: SparkSession, folder: str, sheets: Iterable[str] = SHEET_NAMES,
                      declared: bool = True) -> dict[str, DataFrame]:
    """Read several raw sheets of the store as ``{sheet: DataFrame}``."""
    return {s: read_sheet_table(spark, folder, s, declared) for s in sheets}
