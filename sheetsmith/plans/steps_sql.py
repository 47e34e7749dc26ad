"""DuckDB SQL stating what the single-step jobs return, over the raw sheets."""

from sheetsmith.plans.quality_sql import EMAIL_SQL, FIRST_NAME_SQL, LAST_NAME_SQL, VALIDATION_RULES, ts_rule

TRIMMED_HEADERS_SQL = "SELECT * FROM customer_sheet"

FILM_WITHOUT_DEAD_COLUMN_SQL = "SELECT * EXCLUDE (original_language_id) FROM film_sheet"

FILM_NULL_SENTINELS_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"CASE WHEN {c} = 'NULL' THEN NULL ELSE {c} END AS {c}"
                                      for c in ("film_id", "title", "description", "rating", "special_features"))
    + ") FROM film_sheet")

RENTAL_NULL_TOKENS_SQL = ("SELECT rental_id, return_date, CASE WHEN return_date IN ('NULL', 'null', '') THEN NULL "
                          "ELSE return_date END AS cleaned FROM rental_sheet")

FILM_NUMERIC_TEXT_SQL = (
    "SELECT film_id, " + ", ".join(
        f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS {c}"
        for c in ("release_year",)) + ", CAST(rental_duration AS DOUBLE) AS rental_duration, " + ", ".join(
        f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.-]', '', 'g'), '') AS DOUBLE) AS {c}"
        for c in ("rental_rate", "length", "replacement_cost")) + " FROM film_sheet")

DIGIT_ONLY_IDS_SQL = ("SELECT 'film' AS table_name, film_id AS stored, regexp_replace(film_id, '[^0-9]', '', 'g') "
                      "AS digits FROM film_sheet UNION ALL SELECT 'inventory', store_id, "
                      "regexp_replace(store_id, '[^0-9]', '', 'g') FROM inventory_sheet")

REPAIRED_EMAILS_SQL = f"SELECT customer_id, email, {EMAIL_SQL} AS email_cleaned FROM customer_sheet"
REPAIRED_FIRST_NAMES_SQL = f"SELECT customer_id, first_name, {FIRST_NAME_SQL} AS first_name_cleaned FROM customer_sheet"
REPAIRED_LAST_NAMES_SQL = f"SELECT customer_id, last_name, {LAST_NAME_SQL} AS last_name_cleaned FROM customer_sheet"

CUSTOMER_DATES_SQL = (f"SELECT customer_id, {ts_rule('create_date')} AS create_date, "
                      f"{ts_rule('last_update')} AS last_update FROM customer_sheet")

DISTINCT_FILM_ROWS_SQL = "SELECT DISTINCT * FROM film_sheet"


def _subset(rule: str, tables=None) -> str:
    parts = [r for r in VALIDATION_RULES if r[2] == rule and (tables is None or r[0] in tables)]
    return ("SELECT *, n_violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {bad}) AS n_violations FROM {src}" for t, c, r, bad, src in parts) + "\n)")


_DIGITS = r"(CAST({c} AS VARCHAR) IS NOT NULL AND NOT regexp_full_match(CAST({c} AS VARCHAR), '[0-9]+'))"

# The digits rule over the id columns of the cleaned sheets, film ids included.
CLEANED_DIGIT_CHECKS_SQL = (
    "SELECT *, n_violations = 0 AS passed FROM (\n"
    "SELECT 'film' AS table_name, 'film_id' AS column_name, 'digits' AS rule, count(*) AS n_rows, "
    "count(*) FILTER (WHERE " + _DIGITS.format(c="fid") + ") AS n_violations FROM (SELECT DISTINCT * FROM "
    "(SELECT regexp_replace(CASE WHEN film_id = 'NULL' THEN NULL ELSE film_id END, '[^0-9]', '', 'g') AS fid, * "
    "EXCLUDE (film_id) FROM film_sheet))\nUNION ALL\n" + _subset("digits")[len("SELECT *, n_violations = 0 AS passed FROM (\n"):])

_TS_RULES = [r for r in VALIDATION_RULES if r[2] == "timestamp"]
_INVENTORY_TS = ("inventory", "last_update", "timestamp", f"{ts_rule('last_update')} IS NULL", "inventory_sheet")
_STORE_TS = ("store", "last_update", "timestamp", f"{ts_rule('last_update')} IS NULL", "store_sheet")

# The timestamp rule over the date columns of every cleaned sheet.
CLEANED_TIMESTAMP_CHECKS_SQL = ("SELECT *, n_violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {bad}) AS n_violations FROM {src}"
    for t, c, r, bad, src in _TS_RULES + [_INVENTORY_TS, _STORE_TS]) + "\n)")

CLEANED_EMAIL_CHECK_SQL = _subset("email")
CLEANED_NAME_CHECKS_SQL = _subset("name")

