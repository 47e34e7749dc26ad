"""Business questions over the cleaned tables, and cross-table reference checks.

All joins aggregate the large side on its join key first (partial aggregation absorbs hot keys such as
a customer with a tenth of all rentals), so the joins that follow see at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions import parse_timestamp, strip_ws
from sheetsmith.operators.current import latest_per_key
from sheetsmith.plans.cleaning import cleaned_sheet


def current_rows(cleaned: DataFrame, key: str) -> DataFrame:
    """The current row per ``key`` of a cleaned table: greatest source workbook, then greatest
    ``last_update`` under the timestamp rule (null lowest), then the remaining columns."""
    return latest_per_key(cleaned, key, [("source_file", F.col("source_file")),
                                         ("last_update", parse_timestamp("last_update"))])


def _current_rentals(rentals: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each rental's current row; no other column is read or moved."""
    return current_rows(rentals.select("rental_id", *columns, "last_update", "source_file"), "rental_id").select(*columns)


def segment_label(c) -> F.Column:
    """Segment trimmed of whitespace; ``NULL`` and the empty text become null; case kept."""
    s = strip_ws(c)
    return F.when(s.isin("NULL", ""), F.lit(None)).otherwise(s)


def segment_behaviour(customers: DataFrame, rentals: DataFrame) -> DataFrame:
    """Rental behaviour per customer segment (null segment included).

    Customers and rentals count once per id, through their current rows.  Rentals of customers with no
    customer row are ignored.  ``n_unreturned`` counts rentals whose return date fails the timestamp
    rule; ``avg_rental_days`` averages return minus rental time over rentals with both dates valid.
    """
    cust = current_rows(customers.drop("processed_timestamp", "sheet_name"), "customer_id").select(
        "customer_id", segment_label(F.col("segment")).alias("segment"))
    rent = current_rows(rentals.drop("processed_timestamp", "sheet_name"), "rental_id")
    start, end = parse_timestamp("rental_date"), parse_timestamp("return_date")
    both = start.isNotNull() & end.isNotNull()
    per_customer = rent.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rentals"),
        F.count_if(end.isNull()).alias("n_unreturned"),
        F.sum(F.when(both, F.timestamp_diff("SECOND", start, end))).alias("secs"),
        F.count_if(both).alias("n_timed"))
    joined = cust.join(per_customer, "customer_id", "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum("n_rentals"), F.lit(0)).cast("bigint").alias("n_rentals"),
        F.coalesce(F.sum("n_unreturned"), F.lit(0)).cast("bigint").alias("n_unreturned"),
        (F.sum("secs") / F.sum("n_timed") / 86400.0).alias("avg_rental_days"))


def _as_id(c) -> F.Column:
    """Id text read as a whole number; empty, malformed or too large gives null."""
    return F.col(c).cast("string").try_cast("bigint")


def film_rates(films: DataFrame) -> DataFrame:
    """The rate of each numeric film id: the greatest cleaned ``rental_rate`` of its rows, to the cent.

    A rate too large for a price column counts as none.
    """
    return (films.select(_as_id("film_id").alias("film_id"), "rental_rate").where(F.col("film_id").isNotNull())
            .groupBy("film_id").agg(F.max(F.col("rental_rate").try_cast("decimal(18,2)")).alias("rate")))


def copy_rates(inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Per copy: the store its ``store_id`` text names and its film's rate (null when unknown)."""
    return (inventory.select("inventory_id", "film_id", _as_id("store_id").alias("store_key"))
            .join(film_rates(films), "film_id", "left").select("inventory_id", "store_key", "rate"))


def _revenue(n: str, rate: str) -> F.Column:
    """Rentals times rate, exact to the cent; an unknown rate earns nothing."""
    return F.col(n).cast("decimal(18,0)") * F.coalesce(F.col(rate), F.lit(0).cast("decimal(18,2)"))


def store_inventory_sales(stores: DataFrame, inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Copies held, rentals of those copies and rental revenue per store, stores without copies included.

    A copy belongs to the store its cleaned ``store_id`` text names.  Each rental counts once through its
    current row.  Revenue is the rented film's rate (the greatest cleaned ``rental_rate`` of its film id)
    summed over rentals, exact to the cent.
    """
    rent = _current_rentals(rentals, "inventory_id")
    per_copy = rent.where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n_rentals"))
    copies = inventory.select("inventory_id", "film_id", _as_id("store_id").alias("store_key"))
    per_copy = copies.join(per_copy, "inventory_id", "left").join(film_rates(films), "film_id", "left").select(
        "store_key", F.coalesce("n_rentals", F.lit(0)).alias("n_rentals"),
        (F.coalesce("n_rentals", F.lit(0)).cast("decimal(18,0)") * F.coalesce("rate", F.lit(0).cast("decimal(18,2)")))
        .alias("revenue"))
    per_store = per_copy.where(F.col("store_key").isNotNull()).groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n_copies"), F.sum("n_rentals").alias("n_rentals"), F.sum("revenue").alias("revenue"))
    return stores.select("store_id").join(per_store, F.col("store_id") == F.col("store_key"), "left").select(
        "store_id",
        F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies"),
        F.coalesce("n_rentals", F.lit(0)).cast("bigint").alias("n_rentals"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


# Relations between the cleaned tables: (label, referring table, reference column, target table, target id).
RELATIONS = (
    ("rental.inventory_id->inventory", "rental", "inventory_id", "inventory", "inventory_id"),
    ("rental.customer_id->customer", "rental", "customer_id", "customer", "customer_id"),
    ("inventory.film_id->film", "inventory", "film_id", "film", "film_id"),
    ("inventory.store_id->store", "inventory", "store_id", "store", "store_id"),
    ("customer.store_id->store", "customer", "store_id", "store", "store_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: referring rows, null references, and references that name no target row.

    References are first counted per distinct value (so a hot key is one row per task), then anti-joined
    against the target ids; text ids (film ids, inventory store ids) are read as whole numbers and an
    empty text counts as null.
    """
    parts = []
    for label, src, ref, dst, tid in RELATIONS:
        ref_text = F.col(ref).cast("string")
        is_null = F.col(ref).isNull() | (ref_text == "")
        refs = tables[src].select(F.when(is_null, F.lit(None)).otherwise(_as_id(ref)).alias("ref"),
                                  is_null.alias("is_null"))
        per_ref = refs.groupBy("ref", "is_null").agg(F.count(F.lit(1)).alias("n"))
        targets = tables[dst].select(_as_id(tid).alias("ref")).where(F.col("ref").isNotNull())
        orphans = per_ref.where(~F.col("is_null")).join(targets, "ref", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphans"))
        totals = per_ref.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                             F.coalesce(F.sum(F.when(F.col("is_null"), F.col("n"))), F.lit(0)).alias("n_null"))
        parts.append(totals.crossJoin(orphans).select(
            F.lit(label).alias("relation"), F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
            F.col("n_orphans").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_film_ids(films: DataFrame) -> DataFrame:
    """Non-null film ids held by two or more distinct cleaned rows, with their count of distinct titles."""
    return (films.where(F.col("film_id").isNotNull()).groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("title").alias("n_titles"))
            .where(F.col("n_rows") >= 2)
            .select("film_id", F.col("n_rows").cast("bigint"), F.col("n_titles").cast("bigint")))


def segment_behaviour_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rental behaviour per customer segment over the cleaned customer and rental sheets."""
    return segment_behaviour(cleaned_sheet(spark, store_dir, "customer"), cleaned_sheet(spark, store_dir, "rental"))


def store_inventory_sales_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stock and sales per store over the cleaned sheets."""
    return store_inventory_sales(*(cleaned_sheet(spark, store_dir, s) for s in ("store", "inventory", "rental", "film")))


def orphan_references_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Missing and dangling references between the cleaned sheets."""
    names = ("film", "inventory", "rental", "customer", "store")
    return orphan_references({s: cleaned_sheet(spark, store_dir, s) for s in names})


def conflicting_film_ids_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Film ids that still have several distinct rows after cleaning."""
    return conflicting_film_ids(cleaned_sheet(spark, store_dir, "film"))


def current_films(films: DataFrame) -> DataFrame:
    """One cleaned film row per numeric film id: the latest workbook, then the latest update."""
    keyed = films.withColumn("film_key", _as_id("film_id")).where(F.col("film_key").isNotNull())
    return latest_per_key(keyed.drop("processed_timestamp", "sheet_name"), "film_key",
                          [("source_file", F.col("source_file")), ("last_update", parse_timestamp("last_update"))])


def rentals_per_film(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Current rentals counted per film id: rentals per copy first, then copies joined to their film."""
    rent = _current_rentals(rentals, "inventory_id")
    per_copy = rent.where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (inventory.select("inventory_id", F.col("film_id").alias("film_key")).join(per_copy, "inventory_id")
            .groupBy("film_key").agg(F.sum("n").cast("bigint").alias("n_rentals")))


def top_rented_films(films: DataFrame, inventory: DataFrame, rentals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-rented films with their attributes; ties go to the smaller film id."""
    counts = rentals_per_film(inventory, rentals)
    current = current_films(films)
    return (current.join(counts, "film_key")
            .orderBy(F.col("n_rentals").desc(), F.col("film_key").asc())
            .limit(n)
            .select(F.col("film_key").alias("film_id"), "title", "rating", "length", "rental_rate", "n_rentals"))


def length_popularity(films: DataFrame, inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Pearson correlation of film length with rental count over films with a length (unrented count 0)."""
    counts = rentals_per_film(inventory, rentals)
    per_film = current_films(films).where(F.col("length").isNotNull()).join(counts, "film_key", "left").select(
        F.col("length").cast("double").alias("x"), F.coalesce("n_rentals", F.lit(0)).cast("double").alias("y"))
    sxx, syy, sxy = F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.regr_sxy("y", "x")
    return per_film.agg(F.count(F.lit(1)).alias("n_films"),
                        F.when((F.count(F.lit(1)) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
                        .alias("pearson_r"))


def customer_lifetime(customers: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """First and last rental, rentals and rental revenue per customer, customers without rentals included.

    Customers and rentals count once per id, through their current rows.  Rentals are first counted per
    (customer, copy), so the join to copy rates sees one row per pair however often a customer rents a
    copy.  Rental times follow the timestamp rule; a rental with an invalid date still counts and earns.
    Revenue is the rented film's rate summed over rentals (see :func:`store_inventory_sales`).
    """
    start = parse_timestamp("rental_date")
    rent = current_rows(rentals.drop("processed_timestamp", "sheet_name"), "rental_id")
    per_pair = rent.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(start).alias("first"), F.max(start).alias("last"))
    per_customer = (per_pair.join(copy_rates(inventory, films).select("inventory_id", "rate"), "inventory_id", "left")
                    .groupBy("customer_id").agg(
                        F.min("first").alias("first_rental"), F.max("last").alias("last_rental"),
                        F.sum("n").alias("n_rentals"), F.sum(_revenue("n", "rate")).alias("revenue")))
    cust = current_rows(customers.drop("processed_timestamp", "sheet_name"), "customer_id").select("customer_id")
    return cust.join(per_customer, "customer_id", "left").select(
        "customer_id", "first_rental", "last_rental",
        F.coalesce("n_rentals", F.lit(0)).cast("bigint").alias("n_rentals"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def store_monthly_revenue(stores: DataFrame, inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Rentals and rental revenue per store and rental month (``yyyy-MM``), over current rental rows.

    Rentals whose date fails the timestamp rule, or whose copy names no store of the store sheet, are
    left out.  Rentals are counted per (copy, month) before the join to copy rates, so a hot copy is one
    row per month.
    """
    month = F.date_format(parse_timestamp("rental_date"), "yyyy-MM")
    rent = _current_rentals(rentals, "inventory_id", "rental_date").select("inventory_id", month.alias("month"))
    per_copy = rent.where(F.col("inventory_id").isNotNull() & F.col("month").isNotNull()).groupBy(
        "inventory_id", "month").agg(F.count(F.lit(1)).alias("n"))
    copies = copy_rates(inventory, films).where(F.col("store_key").isNotNull())
    per_store = per_copy.join(copies, "inventory_id").groupBy("store_key", "month").agg(
        F.sum("n").alias("n_rentals"), F.sum(_revenue("n", "rate")).alias("revenue"))
    known = stores.select(F.col("store_id").alias("store_key")).where(F.col("store_key").isNotNull())
    return per_store.join(known, "store_key", "left_semi").select(
        F.col("store_key").alias("store_id"), "month", F.col("n_rentals").cast("bigint"),
        F.col("revenue").cast("decimal(20,2)"))


def overdue_returns(stores: DataFrame, inventory: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Returned rentals and those kept longer than their film's rental duration, per store and rental month.

    Over current rental rows whose rental and return dates both pass the timestamp rule.  A rental is
    overdue when it was held more than ``rental_duration`` days (the greatest cleaned duration of its film
    id); rentals of films without a duration are returned but never overdue.  Only stores of the store
    sheet are reported.
    """
    start, end = parse_timestamp("rental_date"), parse_timestamp("return_date")
    rent = _current_rentals(rentals, "inventory_id", "rental_date", "return_date").select(
        "inventory_id", start.alias("t0"), end.alias("t1"))
    timed = rent.where(F.col("inventory_id").isNotNull() & F.col("t0").isNotNull() & F.col("t1").isNotNull())
    durations = (films.select(_as_id("film_id").alias("film_id"), "rental_duration")
                 .where(F.col("film_id").isNotNull()).groupBy("film_id")
                 .agg(F.max("rental_duration").alias("days")))
    copies = (inventory.select("inventory_id", "film_id", _as_id("store_id").alias("store_key"))
              .where(F.col("store_key").isNotNull()).join(durations, "film_id", "left")
              .select("inventory_id", "store_key", "days"))
    held = F.timestamp_diff("SECOND", F.col("t0"), F.col("t1"))
    per_store = timed.join(copies, "inventory_id").groupBy(
        "store_key", F.date_format("t0", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_returned"),
        F.count_if(held > F.col("days") * F.lit(86400)).alias("n_overdue"))
    known = stores.select(F.col("store_id").alias("store_key")).where(F.col("store_key").isNotNull())
    return per_store.join(known, "store_key", "left_semi").select(
        F.col("store_key").alias("store_id"), "month", F.col("n_returned").cast("bigint"),
        F.col("n_overdue").cast("bigint"))


def overdue_returns_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Overdue returns per store and month over a sheet store."""
    return overdue_returns(*(cleaned_sheet(spark, store_dir, s) for s in ("store", "inventory", "rental", "film")))


def customer_lifetime_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-customer rental lifetime over a sheet store."""
    return customer_lifetime(*(cleaned_sheet(spark, store_dir, s) for s in ("customer", "rental", "inventory", "film")))


def store_monthly_revenue_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rentals and revenue per store and month over a sheet store."""
    return store_monthly_revenue(*(cleaned_sheet(spark, store_dir, s) for s in ("store", "inventory", "rental", "film")))


def top_rented_films_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ten most-rented films of a sheet store."""
    return top_rented_films(*(cleaned_sheet(spark, store_dir, s) for s in ("film", "inventory", "rental")))


def length_popularity_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Correlation of film length with rentals over a sheet store."""
    return length_popularity(*(cleaned_sheet(spark, store_dir, s) for s in ("film", "inventory", "rental")))


def staff_monthly_rentals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rentals per staff member and rental month (``yyyy-MM``), over current rental rows.

    Rentals without a staff member have rows of their own; those whose date fails the timestamp rule are left out.
    """
    rentals = cleaned_sheet(spark, store_dir, "rental")
    month = F.date_format(parse_timestamp("rental_date"), "yyyy-MM").alias("month")
    return (_current_rentals(rentals, "staff_id", "rental_date").select("staff_id", month).where(F.col("month").isNotNull())
            .groupBy("staff_id", "month").agg(F.count(F.lit(1)).alias("n_rentals")))
