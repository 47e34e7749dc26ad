"""Exploration jobs over a sheet store: per-sheet profiles, film statistics, repairs side by side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetsmith.functions import (clean_email, clean_first_name, clean_last_name, null_containing, null_padded,
                                  parse_timestamp, parse_timestamp_any)
from sheetsmith.operators import profiling
from sheetsmith.operators.columns import (compare_cleaned, filter_equals, filter_null, rename_columns,
                                         select_by_type, text_columns)
from sheetsmith.plans.cleaning import cleaned_sheet
from sheetsmith.plans.recipes import FILM_NUMERIC
from sheetsmith.sources.sheets import SHEET_NAMES, read_sheet_table, read_sheet_tables


def _per_sheet(spark: SparkSession, store_dir: str, profile: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    parts = [profile(df, name) for name, df in read_sheet_tables(spark, store_dir, SHEET_NAMES).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_count_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each raw sheet."""
    return _per_sheet(spark, store_dir, profiling.duplicate_count)


def table_info_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Row count and every column's position, name, type and present values, per raw sheet."""
    return _per_sheet(spark, store_dir, profiling.table_info)


def null_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Missing values (null, NaN, padded NULL text) per column of each raw sheet."""
    return _per_sheet(spark, store_dir, profiling.null_counts)


def sheet_overview_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Size, width, repeated rows and missing cells of each raw sheet."""
    return _per_sheet(spark, store_dir, profiling.sheet_overview)


def approx_column_cardinality_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every raw sheet."""
    return _per_sheet(spark, store_dir, profiling.approx_column_cardinality)


def distinct_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct stored values of the customer segment, null included."""
    return profiling.distinct_values(read_sheet_table(spark, store_dir, "customer"), "segment")


def _films(spark: SparkSession, store_dir: str) -> DataFrame:
    return cleaned_sheet(spark, store_dir, "film")


def film_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fifteen equal-width bins per numeric film measure."""
    return profiling.histogram(_films(spark, store_dir), FILM_NUMERIC, 15)


def film_box_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts per numeric film measure."""
    return profiling.box_stats(_films(spark, store_dir), FILM_NUMERIC)


def film_box_stats_approx(spark: SparkSession, store_dir: str) -> DataFrame:
    """Box-plot statistics per film measure from approximate quartiles, for very large tables."""
    return profiling.box_stats(_films(spark, store_dir), FILM_NUMERIC, approximate=True)


def film_outliers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Film values beyond their measure's box-plot fences, with the film id."""
    return profiling.outlier_rows(_films(spark, store_dir), FILM_NUMERIC, ["film_id"])


def film_correlations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric film measures."""
    return profiling.correlation_matrix(_films(spark, store_dir), FILM_NUMERIC)


def votes_by_rating(spark: SparkSession, store_dir: str) -> DataFrame:
    """Joint distribution of vote count and rating over the cleaned films."""
    return profiling.pair_counts(_films(spark, store_dir), "num_voted_users", "rating")


def film_measures(spark: SparkSession, store_dir: str) -> DataFrame:
    """The numeric columns of the cleaned film table."""
    return select_by_type(_films(spark, store_dir), "numeric")


def films_with_id(spark: SparkSession, store_dir: str, film_id: str = "1") -> DataFrame:
    """Cleaned film rows whose film id equals ``film_id`` exactly."""
    return filter_equals(_films(spark, store_dir), "film_id", film_id)


def open_rentals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cleaned rentals without a return date."""
    return filter_null(cleaned_sheet(spark, store_dir, "rental"), "return_date")


def rental_preview(spark: SparkSession, store_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the raw rental sheet in a fixed order."""
    order = ["rental_id", "workbook", "last_update", "return_date", "rental_date"]
    return profiling.preview(read_sheet_table(spark, store_dir, "rental"), order, n)


def film_word_frequencies(spark: SparkSession, store_dir: str, top: int = 200) -> DataFrame:
    """Most frequent words per text column of the raw film sheet (the workbook column excluded)."""
    films = read_sheet_table(spark, store_dir, "film")
    cols = [c for c in text_columns(films) if c != "workbook"]
    return profiling.word_frequencies(films, cols, top)


def customers_padded_nulls(spark: SparkSession, store_dir: str) -> DataFrame:
    """The customer sheet with padded NULL markers in every text column turned into nulls."""
    df = rename_columns(read_sheet_table(spark, store_dir, "customer"))
    return df.withColumns({c: null_padded(c) for c in text_columns(df)})


def films_null_containing(spark: SparkSession, store_dir: str) -> DataFrame:
    """The film sheet with every text value containing NULL blanked out."""
    df = rename_columns(read_sheet_table(spark, store_dir, "film"))
    return df.withColumns({c: null_containing(c) for c in text_columns(df)})


def customer_repairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each customer's stored email and names beside their repaired values."""
    repairs = {"email": clean_email, "first_name": clean_first_name, "last_name": clean_last_name}
    return compare_cleaned(read_sheet_table(spark, store_dir, "customer"), repairs, keys=["customer_id"])


RENTAL_DATES = ("rental_date", "return_date", "last_update")


def rental_dates_any(spark: SparkSession, store_dir: str) -> DataFrame:
    """The raw rental date texts parsed with the list of accepted formats."""
    df = read_sheet_table(spark, store_dir, "rental")
    return df.select("rental_id", *[parse_timestamp_any(c).alias(c) for c in RENTAL_DATES])


def typed_rental_dates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cleaned rental date texts as timestamps under the timestamp rule."""
    df = cleaned_sheet(spark, store_dir, "rental")
    return df.select("rental_id", *[parse_timestamp(c).alias(c) for c in RENTAL_DATES])


