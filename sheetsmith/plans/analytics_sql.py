"""DuckDB SQL stating what the business questions and reference checks return, over the raw sheets."""

from sheetsmith.plans.quality_sql import CURRENT_CUSTOMERS, CURRENT_RENTALS, SEGMENT_TEXT, ts_rule

# References between the cleaned tables that are null or name no row.
ORPHAN_REFERENCES_SQL = r"""
WITH inv AS (
  SELECT inventory_id, film_id,
         NULLIF(regexp_replace(store_id, '[^0-9]', '', 'g'), '') AS store_text
  FROM inventory_sheet
),
film_ids AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(film_id, '[^0-9]', '', 'g') AS BIGINT) AS id
  FROM film_sheet WHERE film_id <> 'NULL'
),
refs AS (
  SELECT 'rental.inventory_id->inventory' AS relation, inventory_id IS NULL AS is_null,
         coalesce(inventory_id IN (SELECT inventory_id FROM inventory_sheet WHERE inventory_id IS NOT NULL), false) AS found
  FROM rental_sheet
  UNION ALL
  SELECT 'rental.customer_id->customer', customer_id IS NULL,
         coalesce(customer_id IN (SELECT customer_id FROM customer_sheet WHERE customer_id IS NOT NULL), false)
  FROM rental_sheet
  UNION ALL
  SELECT 'inventory.film_id->film', film_id IS NULL,
         coalesce(film_id IN (SELECT id FROM film_ids WHERE id IS NOT NULL), false)
  FROM inv
  UNION ALL
  SELECT 'inventory.store_id->store', store_text IS NULL,
         coalesce(TRY_CAST(store_text AS BIGINT) IN (SELECT store_id FROM store_sheet WHERE store_id IS NOT NULL), false)
  FROM inv
  UNION ALL
  SELECT 'customer.store_id->store', store_id IS NULL,
         coalesce(store_id IN (SELECT store_id FROM store_sheet WHERE store_id IS NOT NULL), false)
  FROM customer_sheet
)
SELECT relation, count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null,
       count(*) FILTER (WHERE NOT is_null AND NOT found) AS n_orphans
FROM refs GROUP BY relation
"""

# Rental behaviour per customer segment over current customer and rental rows.
SEGMENT_BEHAVIOUR_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n" + CURRENT_CUSTOMERS + ",\n"
    "cust AS (SELECT customer_id, " + SEGMENT_TEXT + " AS segment FROM current_customers),\n"
    "timed AS (SELECT customer_id, " + ts_rule("rental_date") + " AS t0, " + ts_rule("return_date") + " AS t1 "
    "FROM current_rentals WHERE customer_id IS NOT NULL),\n"
    "per_customer AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE t1 IS NULL) AS nu, "
    "sum(epoch(t1) - epoch(t0)) FILTER (WHERE t0 IS NOT NULL AND t1 IS NOT NULL) AS secs, "
    "count(*) FILTER (WHERE t0 IS NOT NULL AND t1 IS NOT NULL) AS nt FROM timed GROUP BY customer_id)\n"
    "SELECT segment, count(*) AS n_customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rentals, "
    "CAST(coalesce(sum(nu), 0) AS BIGINT) AS n_unreturned, sum(secs) / sum(nt) / 86400.0 AS avg_rental_days "
    "FROM cust LEFT JOIN per_customer USING (customer_id) GROUP BY segment")

# Copies, rentals and rental revenue per store over current rental rows.
STORE_SALES_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n"
    "per_copy AS (SELECT inventory_id, count(*) AS n FROM current_rentals WHERE inventory_id IS NOT NULL "
    "GROUP BY inventory_id),\n"
    "rate AS (SELECT id, max(r) AS rate FROM (SELECT TRY_CAST(regexp_replace(film_id, '[^0-9]', '', 'g') AS BIGINT) "
    "AS id, TRY_CAST(NULLIF(regexp_replace(rental_rate, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS r FROM film_sheet "
    "WHERE film_id <> 'NULL') WHERE id IS NOT NULL GROUP BY id),\n"
    "inv AS (SELECT inventory_id, film_id, TRY_CAST(NULLIF(regexp_replace(store_id, '[^0-9]', '', 'g'), '') AS BIGINT) "
    "AS store_key FROM inventory_sheet),\n"
    "copies AS (SELECT inv.store_key, coalesce(p.n, 0) AS n, coalesce(p.n, 0) * "
    "coalesce(CAST(rate.rate AS DECIMAL(18, 2)), 0) AS rev FROM inv LEFT JOIN per_copy p USING (inventory_id) "
    "LEFT JOIN rate ON rate.id = inv.film_id),\n"
    "per_store AS (SELECT store_key, count(*) AS nc, sum(n) AS nr, sum(rev) AS rev FROM copies "
    "WHERE store_key IS NOT NULL GROUP BY store_key)\n"
    "SELECT s.store_id, CAST(coalesce(nc, 0) AS BIGINT) AS n_copies, CAST(coalesce(nr, 0) AS BIGINT) AS n_rentals, "
    "CAST(coalesce(rev, 0) AS DECIMAL(20, 2)) AS revenue FROM store_sheet s "
    "LEFT JOIN per_store ON per_store.store_key = s.store_id")

_FILM_KEY = "TRY_CAST(regexp_replace(film_id, '[^0-9]', '', 'g') AS BIGINT)"

_CURRENT_FILMS = (
    "cleaned_films AS (SELECT regexp_replace(CASE WHEN film_id = 'NULL' THEN NULL ELSE film_id END, '[^0-9]', '', 'g') "
    "AS film_id, CASE WHEN title = 'NULL' THEN NULL ELSE title END AS title, "
    "CASE WHEN description = 'NULL' THEN NULL ELSE description END AS description, "
    "TRY_CAST(NULLIF(regexp_replace(release_year, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS release_year, language_id, "
    "CAST(rental_duration AS DOUBLE) AS rental_duration, "
    "TRY_CAST(NULLIF(regexp_replace(rental_rate, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS rental_rate, "
    "TRY_CAST(NULLIF(regexp_replace(length, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS length, "
    "TRY_CAST(NULLIF(regexp_replace(replacement_cost, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS replacement_cost, "
    "CASE WHEN isnan(num_voted_users) THEN NULL ELSE num_voted_users END AS num_voted_users, "
    "CASE WHEN rating = 'NULL' THEN NULL ELSE rating END AS rating, "
    "CASE WHEN special_features = 'NULL' THEN NULL ELSE special_features END AS special_features, "
    "last_update, workbook AS source_file FROM film_sheet),\n"
    "keyed_films AS (SELECT DISTINCT *, TRY_CAST(film_id AS BIGINT) AS film_key FROM cleaned_films),\n"
    "current_films AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_key ORDER BY source_file DESC, "
    + ts_rule("last_update") + " DESC NULLS LAST, " + ", ".join(
        f"{c} DESC NULLS LAST" for c in ("film_id", "title", "description", "release_year", "language_id",
                                         "rental_duration", "rental_rate", "length", "replacement_cost",
                                         "num_voted_users", "rating", "special_features", "last_update"))
    + ") AS rn FROM keyed_films WHERE film_key IS NOT NULL) WHERE rn = 1)")

_RENTALS_PER_FILM = (
    "per_copy AS (SELECT inventory_id, count(*) AS n FROM current_rentals WHERE inventory_id IS NOT NULL "
    "GROUP BY inventory_id),\n"
    "per_film AS (SELECT i.film_id AS film_key, sum(p.n) AS n_rentals FROM inventory_sheet i "
    "JOIN per_copy p USING (inventory_id) GROUP BY i.film_id)")

# The ten most-rented films with their attributes, ties to the smaller film id.
TOP_RENTED_FILMS_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n" + _CURRENT_FILMS + ",\n" + _RENTALS_PER_FILM + "\n"
    "SELECT f.film_key AS film_id, f.title, f.rating, f.length, f.rental_rate, CAST(p.n_rentals AS BIGINT) AS n_rentals "
    "FROM current_films f JOIN per_film p USING (film_key) ORDER BY p.n_rentals DESC, f.film_key ASC LIMIT 10")

# Correlation of film length with rental count (unrented films count 0).
LENGTH_POPULARITY_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n" + _CURRENT_FILMS + ",\n" + _RENTALS_PER_FILM + ",\n"
    "xy AS (SELECT f.length AS x, CAST(coalesce(p.n_rentals, 0) AS DOUBLE) AS y FROM current_films f "
    "LEFT JOIN per_film p USING (film_key) WHERE f.length IS NOT NULL)\n"
    "SELECT count(*) AS n_films, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END "
    "AS pearson_r FROM xy")

# One current row per rental, the latest version winning.
CURRENT_RENTALS_SQL = ("WITH " + CURRENT_RENTALS + "\nSELECT rental_id, rental_date, inventory_id, customer_id, "
                       "return_date, staff_id, last_update, source_file FROM current_rentals")

# One current row per customer, the latest version winning.
CURRENT_CUSTOMERS_SQL = ("WITH " + CURRENT_CUSTOMERS + "\nSELECT customer_id, store_id, first_name, last_name, email, "
                         "address_id, active, create_date, last_update, customer_id_old, segment, source_file "
                         "FROM current_customers")

_COPY_RATES = (
    "rate AS (SELECT id, max(r) AS rate FROM (SELECT TRY_CAST(regexp_replace(film_id, '[^0-9]', '', 'g') AS BIGINT) "
    "AS id, TRY_CAST(NULLIF(regexp_replace(rental_rate, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS r FROM film_sheet "
    "WHERE film_id <> 'NULL') WHERE id IS NOT NULL GROUP BY id),\n"
    "copy_rates AS (SELECT i.inventory_id, TRY_CAST(NULLIF(regexp_replace(i.store_id, '[^0-9]', '', 'g'), '') AS BIGINT) "
    "AS store_key, CAST(rate.rate AS DECIMAL(18, 2)) AS rate FROM inventory_sheet i LEFT JOIN rate ON rate.id = i.film_id)")

# First and last rental, rentals and revenue per current customer (customers without rentals included).
CUSTOMER_LIFETIME_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n" + CURRENT_CUSTOMERS + ",\n" + _COPY_RATES + ",\n"
    "rated AS (SELECT r.customer_id, " + ts_rule("r.rental_date") + " AS t, c.rate FROM current_rentals r "
    "LEFT JOIN copy_rates c USING (inventory_id) WHERE r.customer_id IS NOT NULL),\n"
    "per_customer AS (SELECT customer_id, min(t) AS f, max(t) AS l, count(*) AS n, sum(coalesce(rate, 0)) AS rev "
    "FROM rated GROUP BY customer_id)\n"
    "SELECT c.customer_id, p.f AS first_rental, p.l AS last_rental, CAST(coalesce(p.n, 0) AS BIGINT) AS n_rentals, "
    "CAST(coalesce(p.rev, 0) AS DECIMAL(20, 2)) AS revenue FROM current_customers c "
    "LEFT JOIN per_customer p USING (customer_id)")

# Rentals and revenue per store of the store sheet and rental month, over current rental rows with a valid date.
STORE_MONTHLY_REVENUE_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n" + _COPY_RATES + ",\n"
    "dated AS (SELECT inventory_id, strftime(" + ts_rule("rental_date") + ", '%Y-%m') AS month FROM current_rentals)\n"
    "SELECT c.store_key AS store_id, d.month, CAST(count(*) AS BIGINT) AS n_rentals, "
    "CAST(sum(coalesce(c.rate, 0)) AS DECIMAL(20, 2)) AS revenue FROM dated d JOIN copy_rates c USING (inventory_id) "
    "WHERE d.month IS NOT NULL AND c.store_key IN (SELECT store_id FROM store_sheet WHERE store_id IS NOT NULL) "
    "GROUP BY c.store_key, d.month")

# Returned rentals and rentals held longer than their film's duration, per store of the store sheet and month.
OVERDUE_RETURNS_SQL = (
    "WITH " + CURRENT_RENTALS + ",\n"
    "durations AS (SELECT id, max(d) AS days FROM (SELECT TRY_CAST(regexp_replace(film_id, '[^0-9]', '', 'g') AS BIGINT) "
    "AS id, CAST(rental_duration AS DOUBLE) AS d FROM film_sheet WHERE film_id <> 'NULL') WHERE id IS NOT NULL "
    "GROUP BY id),\n"
    "copies AS (SELECT i.inventory_id, TRY_CAST(NULLIF(regexp_replace(i.store_id, '[^0-9]', '', 'g'), '') AS BIGINT) "
    "AS store_key, d.days FROM inventory_sheet i LEFT JOIN durations d ON d.id = i.film_id),\n"
    "timed AS (SELECT inventory_id, " + ts_rule("rental_date") + " AS t0, " + ts_rule("return_date") + " AS t1 "
    "FROM current_rentals)\n"
    "SELECT c.store_key AS store_id, strftime(t.t0, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_returned, "
    "CAST(count(*) FILTER (WHERE epoch(t.t1) - epoch(t.t0) > c.days * 86400) AS BIGINT) AS n_overdue "
    "FROM timed t JOIN copies c USING (inventory_id) WHERE t.t0 IS NOT NULL AND t.t1 IS NOT NULL "
    "AND c.store_key IS NOT NULL AND c.store_key IN (SELECT store_id FROM store_sheet WHERE store_id IS NOT NULL) "
    "GROUP BY c.store_key, month")
