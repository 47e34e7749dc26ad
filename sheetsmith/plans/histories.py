"""What customers and copies did over time, and the table of rentals that analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.functions import parse_timestamp
from sheetsmith.operators.current import latest_per_key
from sheetsmith.plans.analytics import _as_id, _current_rentals, current_rows, film_rates, segment_label
from sheetsmith.plans.cleaning import cleaned_sheet
from sheetsmith.plans.merge import CUSTOMER_COLUMNS
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_and_reload


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every version of each customer, with the workbook that begins it and the one that ends it.

    A customer's state in a workbook is their row there with the latest valid ``last_update``.  A state equal to
    the one before continues its version; any other begins a new one.  ``valid_to`` is null for the last version.
    """
    state = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "last_update", "source_file")]
    rest = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "source_file")]
    states = latest_per_key(customers.select(F.struct("customer_id", "source_file").alias("at"), *rest), "at",
                            [("last_update", parse_timestamp("last_update"))])
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    return (states.select("at.customer_id", F.col("at.source_file").alias("valid_from"), F.struct(*state).alias("state"))
            .withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "state.*"))


def retention(rentals: DataFrame) -> DataFrame:
    """Customers by the month of their first rental, and how many of them rented in each later month.

    Over current rental rows with a customer and a valid date.  Each customer counts once a month.
    """
    at = parse_timestamp("rental_date")
    months = (_current_rentals(rentals, "customer_id", "rental_date")
              .select("customer_id", (F.year(at) * 12 + F.month(at) - 1).alias("month"))
              .where("customer_id is not null and month is not null").distinct())
    first = months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = first.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("n_active"))
    started = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return counts.select(F.format_string("%04d-%02d", F.expr("first div 12"), F.expr("first % 12 + 1")).alias("first_month"),
                         "months_since", started.alias("n_customers"), "n_active")


def overlaps(rentals: DataFrame) -> DataFrame:
    """Rentals that began while other rentals still kept the same copy out, and how many did.

    Over current rental rows.  A copy is out from its rental date to before its return date; without a later, valid
    return date a rental keeps nothing out.  Copies out are counted as a running total of rentals minus returns:
    over days first and then within each day, so a copy with very many rentals is spread over its days.
    """
    timed = (_current_rentals(rentals.withColumn("rental", F.col("rental_id")), "rental", "inventory_id", "rental_date", "return_date")
             .select("rental", "inventory_id", parse_timestamp("rental_date").alias("start"), parse_timestamp("return_date").alias("end"))
             .where("inventory_id is not null and start is not null")
             .withColumn("own", F.when(F.col("end") > F.col("start"), 1).otherwise(0)))
    begun = F.struct("rental", F.col("start").alias("at"), F.col("own").alias("change"))
    ended = F.struct(F.lit(None).cast("bigint").alias("rental"), F.col("end").alias("at"), F.lit(-1).alias("change"))
    moments = (timed.select("inventory_id", F.explode(F.when(F.col("own") == 1, F.array(begun, ended)).otherwise(F.array(begun))).alias("m"))
               .select("inventory_id", "m.*").withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("inventory_id", "day").agg(F.sum("change").alias("change"))
            .select("inventory_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("out_before")))
    so_far = Window.partitionBy("inventory_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (moments.withColumn("out_today", F.sum("change").over(so_far)).where("rental is not null").join(days, ["inventory_id", "day"])
            .select(F.col("rental").alias("rental_id"), "inventory_id", F.col("at").alias("rented_at"),
                    (F.col("out_before") + F.col("out_today") - F.col("change")).alias("n_overlaps"))
            .where("n_overlaps > 0"))


def rentals_with_details(rentals: DataFrame, inventory: DataFrame, films: DataFrame, customers: DataFrame) -> DataFrame:
    """Every rental once, with typed dates, its copy's store and film, and its customer's segment.

    What a rental refers to is looked up in tables with one row per id, so none is lost or doubled; whatever is
    missing there is null.
    """
    title = F.max(F.struct("source_file", parse_timestamp("last_update").alias("at"), "title", "rating")).alias("latest")
    titles = (films.withColumn("film_id", _as_id("film_id")).where("film_id is not null").groupBy("film_id").agg(title)
              .select("film_id", "latest.title", "latest.rating"))
    rates = film_rates(films).select("film_id", F.col("rate").cast("double").alias("rental_rate"))
    copies = (current_rows(inventory.select("inventory_id", "film_id", "store_id", "last_update", "source_file"), "inventory_id")
              .select("inventory_id", "film_id", _as_id("store_id").alias("store_id"))
              .join(titles, "film_id", "left").join(rates, "film_id", "left"))
    segments = current_rows(customers.drop("processed_timestamp", "sheet_name"), "customer_id").select(
        "customer_id", segment_label(F.col("segment")).alias("segment"))
    current = _current_rentals(rentals.withColumn("rental", F.col("rental_id")), "rental", "rental_date", "return_date",
                               "staff_id", "customer_id", "inventory_id")
    return (current.join(copies, "inventory_id", "left").join(segments, "customer_id", "left")
            .select(F.col("rental").alias("rental_id"), parse_timestamp("rental_date").alias("rented_at"),
                    parse_timestamp("return_date").alias("returned_at"), "staff_id", "customer_id", "segment", "inventory_id",
                    "store_id", "film_id", "title", "rating", "rental_rate"))


def customer_history(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each customer of a sheet store, replacing earlier output."""
    out = out_dir or new_work_dir(spark, "customer-history")
    return write_and_reload(spark, customer_versions(cleaned_sheet(spark, store_dir, "customer")), f"{out}/customer_history")


def customer_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers who came back, by the month of their first rental."""
    return retention(cleaned_sheet(spark, store_dir, "rental"))


def overlapping_rentals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rentals of copies that had not come back yet."""
    return overlaps(cleaned_sheet(spark, store_dir, "rental"))


def rental_mart(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of rentals with film, store and segment, replacing earlier output."""
    out = out_dir or new_work_dir(spark, "rental-mart")
    tables = (cleaned_sheet(spark, store_dir, s) for s in ("rental", "inventory", "film", "customer"))
    return write_and_reload(spark, rentals_with_details(*tables), f"{out}/rental_mart")
