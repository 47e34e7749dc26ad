"""DuckDB SQL stating what the validation suite and the typed rental dates return, over the raw sheets.

``WS`` below is the class of Unicode whitespace characters (the characters Python's ``str.isspace``
accepts), written out for RE2, whose ``\\s`` is ASCII only.
"""

from sheetsmith.plans.film_sql import CLEANED_FILM_CTE

WS = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The timestamp rule: trimmed text beginning with yyyy-M-d H:m:s, later text ignored.
_TS = (r"try_strptime(regexp_extract(regexp_replace(@COL@, '^" + WS + r"+|" + WS + r"+$', '', 'g'), "
       r"'^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}'), '%Y-%m-%d %H:%M:%S')")


def ts_rule(column: str) -> str:
    return _TS.replace("@COL@", column)


def _strip(column: str) -> str:
    return r"regexp_replace(coalesce(" + column + r", ''), '^" + WS + r"+|" + WS + r"+$', '', 'g')"


def _name_clean(step: str) -> str:
    return r"regexp_replace(" + step + r", '[^a-zA-Z" + WS[1:-1] + r"]', '', 'g')"


FIRST_NAME_SQL = _name_clean("replace(" + _strip("first_name") + ", '-', ' ')")
LAST_NAME_SQL = _name_clean(
    r"regexp_replace(replace(" + _strip("last_name") + r", '-', ' '), '\\([a-zA-Z])', ' \1', 'g')")
EMAIL_SQL = (r"concat(regexp_replace(split_part(coalesce(email, ''), '@', 1), '[^a-zA-Z0-9._-]', '', 'g'), '@', "
             r"regexp_replace(regexp_replace(split_part(coalesce(email, ''), '@', 2), '[^a-zA-Z0-9.-]', '', 'g'), "
             r"'^(.*?\.[a-zA-Z]{2,3}).*$', '\1'))")

_DIGITS = r"(CAST({c} AS VARCHAR) IS NOT NULL AND NOT regexp_full_match(CAST({c} AS VARCHAR), '[0-9]+'))"
_NAME_BAD = r"NOT regexp_full_match({c}, '[a-zA-Z \t\n\v\f\r]+')"
_EMAIL_BAD = r"(email IS NOT NULL AND NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+'))"


def _rule(table: str, column: str, rule: str, bad: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {bad}) AS n_violations FROM {source}")


_FILM = "(" + CLEANED_FILM_CTE + " SELECT * FROM f)"
_RENTAL = ("(SELECT * REPLACE (CASE WHEN return_date IN ('NULL', 'null', '') THEN NULL ELSE return_date END "
           "AS return_date) FROM rental_sheet)")
_CUSTOMER = (f"(SELECT * REPLACE ({EMAIL_SQL} AS email, {FIRST_NAME_SQL} AS first_name, "
             f"{LAST_NAME_SQL} AS last_name) FROM customer_sheet)")

VALIDATION_RULES = [
    ("film", "last_update", "timestamp", f"{ts_rule('last_update')} IS NULL", _FILM),
    ("inventory", "inventory_id", "digits", _DIGITS.format(c="inventory_id"), "inventory_sheet"),
    ("inventory", "film_id", "digits", _DIGITS.format(c="film_id"), "inventory_sheet"),
    ("inventory", "store_id", "digits", _DIGITS.format(c="regexp_replace(store_id, '[^0-9]', '', 'g')"),
     "inventory_sheet"),
    ("rental", "inventory_id", "digits", _DIGITS.format(c="inventory_id"), _RENTAL),
    ("rental", "customer_id", "digits", _DIGITS.format(c="customer_id"), _RENTAL),
    ("rental", "staff_id", "digits", _DIGITS.format(c="staff_id"), _RENTAL),
    ("rental", "rental_date", "timestamp", f"{ts_rule('rental_date')} IS NULL", _RENTAL),
    ("rental", "return_date", "timestamp", f"{ts_rule('return_date')} IS NULL", _RENTAL),
    ("rental", "last_update", "timestamp", f"{ts_rule('last_update')} IS NULL", _RENTAL),
    ("customer", "customer_id", "digits", _DIGITS.format(c="customer_id"), _CUSTOMER),
    ("customer", "store_id", "digits", _DIGITS.format(c="store_id"), _CUSTOMER),
    ("customer", "address_id", "digits", _DIGITS.format(c="address_id"), _CUSTOMER),
    ("customer", "active", "digits", _DIGITS.format(c="active"), _CUSTOMER),
    ("customer", "create_date", "timestamp", f"{ts_rule('create_date')} IS NULL", _CUSTOMER),
    ("customer", "last_update", "timestamp", f"{ts_rule('last_update')} IS NULL", _CUSTOMER),
    ("customer", "email", "email", _EMAIL_BAD, _CUSTOMER),
    ("customer", "first_name", "name", _NAME_BAD.format(c="first_name"), _CUSTOMER),
    ("customer", "last_name", "name", _NAME_BAD.format(c="last_name"), _CUSTOMER),
]

# The nineteen rules of the validation suite over the cleaned tables.
VALIDATION_SUITE_SQL = ("SELECT *, n_violations = 0 AS passed FROM (\n"
                        + "\nUNION ALL\n".join(_rule(*r) for r in VALIDATION_RULES) + "\n)")

# The cleaned rental dates as wall-clock timestamps under the timestamp rule.
TYPED_RENTAL_DATES_SQL = (f"SELECT rental_id, {ts_rule('rental_date')} AS rental_date, {ts_rule('return_date')} AS return_date, "
                          f"{ts_rule('last_update')} AS last_update FROM {_RENTAL}")

# Each customer's stored email and names beside their repairs.
CUSTOMER_REPAIRS_SQL = (f"SELECT customer_id, email, {EMAIL_SQL} AS email_cleaned, first_name, "
                        f"{FIRST_NAME_SQL} AS first_name_cleaned, last_name, {LAST_NAME_SQL} AS last_name_cleaned "
                        f"FROM customer_sheet")

_NAME_RAW_BAD = r"({c} IS NULL OR NOT regexp_full_match({c}, '[a-zA-Z \t\n\v\f\r]+'))"

# Name-rule violations of stored and repaired names (null violates).
NAME_STAGES_SQL = (
    "SELECT column_name, stage, n_rows, n_violations, n_violations = 0 AS passed FROM (\n"
    f"SELECT 'first_name' AS column_name, 'raw' AS stage, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_NAME_RAW_BAD.format(c='first_name')}) AS n_violations FROM customer_sheet\n"
    f"UNION ALL SELECT 'first_name', 'cleaned', count(*), "
    f"count(*) FILTER (WHERE {_NAME_RAW_BAD.format(c=FIRST_NAME_SQL)}) FROM customer_sheet\n"
    f"UNION ALL SELECT 'last_name', 'raw', count(*), "
    f"count(*) FILTER (WHERE {_NAME_RAW_BAD.format(c='last_name')}) FROM customer_sheet\n"
    f"UNION ALL SELECT 'last_name', 'cleaned', count(*), "
    f"count(*) FILTER (WHERE {_NAME_RAW_BAD.format(c=LAST_NAME_SQL)}) FROM customer_sheet\n)")

_RECOVERED = (
    "WITH c AS (SELECT customer_id, " + FIRST_NAME_SQL + " AS first_name, " + LAST_NAME_SQL + " AS last_name "
    "FROM customer_sheet),\n"
    "s AS (SELECT *, " + _strip("first_name") + " AS fs, " + _strip("last_name") + " AS ls FROM c),\n"
    "w AS (SELECT *, regexp_split_to_array(fs, '" + WS + "+') AS words, "
    "ls = '' AND regexp_matches(fs, '" + WS + "') AS fire FROM s)\n"
    "SELECT customer_id, CASE WHEN fire THEN array_to_string(words[1:len(words) - 1], ' ') ELSE first_name END "
    "AS first_name, CASE WHEN fire THEN words[len(words)] ELSE last_name END AS last_name FROM w")

# Repaired names after moving the last word of a multi-word first name into an empty surname.
RECOVERED_NAMES_SQL = _RECOVERED

# Customers whose first name is invalid or whose surname is invalid and not empty, after recovery.
FULL_NAME_CHECK_SQL = (
    "SELECT n_rows, n_violations, n_violations = 0 AS passed FROM (SELECT count(*) AS n_rows, "
    "count(*) FILTER (WHERE NOT regexp_full_match(coalesce(first_name, ''), '[a-zA-Z \\t\\n\\v\\f\\r]+') "
    "OR NOT regexp_full_match(coalesce(last_name, ''), '[a-zA-Z \\t\\n\\v\\f\\r]*')) AS n_violations "
    "FROM (" + _RECOVERED + "))")

_CUSTOMER_RULES = [r for r in VALIDATION_RULES if r[0] == "customer"]

# Cleaned customer rows breaking a customer rule, with the sorted list of broken rules.
VIOLATING_CUSTOMERS_SQL = (
    "SELECT customer_id, email, first_name, last_name, create_date, last_update, broken FROM (SELECT *, "
    "list_sort(list_filter([" + ", ".join(f"CASE WHEN {bad} THEN '{col}:{rule}' END"
                                          for _, col, rule, bad, _ in _CUSTOMER_RULES)
    + "], lambda x: x IS NOT NULL)) AS broken FROM " + _CUSTOMER + ") WHERE len(broken) > 0")

_PADDED = "regexp_full_match(@C@, '" + WS + "*NULL" + WS + "*')"


def _null_padded(c: str) -> str:
    return f"CASE WHEN {_PADDED.replace('@C@', c)} THEN NULL ELSE {c} END AS {c}"


# The customer sheet with padded NULL markers in every text column turned into nulls.
CUSTOMER_PADDED_NULLS_SQL = (
    "SELECT customer_id, store_id, " + ", ".join(_null_padded(c) for c in ("first_name", "last_name", "email"))
    + ", address_id, active, " + ", ".join(_null_padded(c) for c in (
        "create_date", "last_update", "customer_id_old", "segment", "workbook")) + " FROM customer_sheet")


def _null_containing(c: str) -> str:
    return f"CASE WHEN contains({c}, 'NULL') THEN NULL ELSE {c} END AS {c}"


# The film sheet with every text value containing NULL blanked out.
FILM_NULL_CONTAINING_SQL = (
    "SELECT " + ", ".join(_null_containing(c) for c in ("film_id", "title", "description", "release_year"))
    + ", language_id, " + _null_containing("original_language_id") + ", rental_duration, "
    + ", ".join(_null_containing(c) for c in ("rental_rate", "length", "replacement_cost"))
    + ", num_voted_users, " + ", ".join(_null_containing(c) for c in (
        "rating", "special_features", "last_update", "workbook")) + " FROM film_sheet")

CURRENT_RENTALS = (
    "cleaned_rentals AS (SELECT rental_id, rental_date, inventory_id, customer_id, "
    "CASE WHEN return_date IN ('NULL', 'null', '') THEN NULL ELSE return_date END AS return_date, staff_id, "
    "last_update, workbook AS source_file FROM rental_sheet),\n"
    "current_rentals AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY "
    "source_file DESC, " + ts_rule("last_update") + " DESC NULLS LAST, rental_date DESC NULLS LAST, "
    "inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST, return_date DESC NULLS LAST, "
    "staff_id DESC NULLS LAST, last_update DESC NULLS LAST) AS rn FROM cleaned_rentals) WHERE rn = 1)")

CURRENT_CUSTOMERS = (
    "cleaned_customers AS (SELECT customer_id, store_id, " + FIRST_NAME_SQL + " AS first_name, " + LAST_NAME_SQL
    + " AS last_name, " + EMAIL_SQL + " AS email, address_id, active, create_date, last_update, customer_id_old, "
    "segment, workbook AS source_file FROM customer_sheet),\n"
    "current_customers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "
    "source_file DESC, " + ts_rule("last_update") + " DESC NULLS LAST, store_id DESC NULLS LAST, "
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, address_id DESC NULLS LAST, "
    "active DESC NULLS LAST, create_date DESC NULLS LAST, last_update DESC NULLS LAST, "
    "customer_id_old DESC NULLS LAST, segment DESC NULLS LAST) AS rn FROM cleaned_customers) WHERE rn = 1)")

SEGMENT_TEXT = ("CASE WHEN regexp_replace(segment, '^" + WS + "+|" + WS + "+$', '', 'g') IN ('NULL', '') THEN NULL "
            "ELSE regexp_replace(segment, '^" + WS + "+|" + WS + "+$', '', 'g') END")

# Rows written per table by the ETL run.
ETL_REPORT_SQL = (
    "SELECT 'film' AS table_name, 'written' AS status, (SELECT count(*) FROM " + _FILM + ") AS n_rows\n"
    "UNION ALL SELECT 'inventory', 'written', (SELECT count(*) FROM inventory_sheet)\n"
    "UNION ALL SELECT 'rental', 'written', (SELECT count(*) FROM rental_sheet)\n"
    "UNION ALL SELECT 'customer', 'written', (SELECT count(*) FROM customer_sheet)\n"
    "UNION ALL SELECT 'store', 'written', (SELECT count(*) FROM store_sheet)")

# Every check of the written tables passes.
OUTPUT_CHECKS_SQL = ("SELECT t AS table_name, c AS check_name, true AS passed FROM "
                     "(VALUES ('film'), ('inventory'), ('rental'), ('customer'), ('store')) a(t) CROSS JOIN "
                     "(VALUES ('exists'), ('has_rows'), ('has_columns')) b(c)")


def _any_broken(table: str) -> str:
    rules = [r for r in VALIDATION_RULES if r[0] == table]
    return " OR ".join(f"({bad})" for _, _, _, bad, _ in rules) if rules else "false"


_SOURCES = {"film": _FILM, "inventory": "inventory_sheet", "rental": _RENTAL, "customer": _CUSTOMER,
            "store": "store_sheet"}

# Valid and quarantined rows per cleaned table.
QUARANTINE_SPLIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT ({_any_broken(t)})) AS n_valid, "
    f"count(*) FILTER (WHERE {_any_broken(t)}) AS n_quarantined FROM {src}" for t, src in _SOURCES.items())

# Rows per table and source workbook once every workbook is loaded.
LOADED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, workbook AS source_file, count(*) AS n_rows FROM {src} GROUP BY workbook"
    for t, src in _SOURCES.items())

_ANY_SHAPES = [
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}", "%Y-%m-%d %H:%M:%S.%f"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}", "%Y-%m-%dT%H:%M:%S.%f"),
    (r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
]


def any_date(column: str) -> str:
    """The accepted-formats parse: trimmed text in the first matching shape, read with its format."""
    t = "regexp_replace(" + column + ", '^" + WS + "+|" + WS + "+$', '', 'g')"
    return "CASE " + " ".join(f"WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({t}, '{fmt}')"
                              for shape, fmt in _ANY_SHAPES) + " END"


# The raw rental date texts read with the accepted formats.
RENTAL_DATES_ANY_SQL = (f"SELECT rental_id, {any_date('rental_date')} AS rental_date, "
                        f"{any_date('return_date')} AS return_date, {any_date('last_update')} AS last_update "
                        f"FROM rental_sheet")

_DATE_COLUMNS = [("film", "last_update"), ("inventory", "last_update"), ("rental", "rental_date"),
                 ("rental", "return_date"), ("rental", "last_update"), ("customer", "create_date"),
                 ("customer", "last_update"), ("store", "last_update")]

# Raw date values that no accepted format reads (null counts as a violation).
DATES_ANY_CHECK_SQL = ("SELECT *, n_violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'dates_any' AS rule, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE ({any_date(c)}) IS NULL) AS n_violations FROM {t}_sheet" for t, c in _DATE_COLUMNS)
    + "\n)")
