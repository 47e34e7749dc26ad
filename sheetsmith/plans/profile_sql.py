"""DuckDB SQL stating what the sheet profiles return, over the raw sheet tables as views."""

# Surplus copies of whole rows per sheet.
DUPLICATE_ROWS_PER_SHEET_SQL = r"""
SELECT 'film' AS table_name, (SELECT count(*) FROM film_sheet) AS n_rows,
       (SELECT count(*) FROM film_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_sheet)) AS n_duplicates
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory_sheet),
       (SELECT count(*) FROM inventory_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_sheet))
UNION ALL
SELECT 'rental', (SELECT count(*) FROM rental_sheet),
       (SELECT count(*) FROM rental_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental_sheet))
UNION ALL
SELECT 'customer', (SELECT count(*) FROM customer_sheet),
       (SELECT count(*) FROM customer_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_sheet))
UNION ALL
SELECT 'store', (SELECT count(*) FROM store_sheet),
       (SELECT count(*) FROM store_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sheet))
"""

# Distinct stored segments, null included.
DISTINCT_SEGMENTS_SQL = r"""
SELECT DISTINCT segment FROM customer_sheet
"""

# First five raw rental rows in the fixed order.
RENTAL_PREVIEW_SQL = r"""
SELECT * FROM rental_sheet
ORDER BY rental_id ASC NULLS FIRST, workbook ASC NULLS FIRST, last_update ASC NULLS FIRST,
         return_date ASC NULLS FIRST, rental_date ASC NULLS FIRST
LIMIT 5
"""

# Customer emails failing the strict shape, stored and after the email repair.
EMAIL_STRICT_STAGES_SQL = r"""
WITH c AS (
  SELECT email AS raw,
         concat(regexp_replace(split_part(coalesce(email, ''), '@', 1), '[^a-zA-Z0-9._-]', '', 'g'), '@',
                regexp_replace(regexp_replace(split_part(coalesce(email, ''), '@', 2), '[^a-zA-Z0-9.-]', '', 'g'),
                               '^(.*?\.[a-zA-Z]{2,3}).*$', '\1')) AS cleaned
  FROM customer_sheet
)
SELECT stage, n_rows, n_violations, n_violations = 0 AS passed FROM (
  SELECT 'raw' AS stage, count(*) AS n_rows,
         count(*) FILTER (WHERE raw IS NULL OR NOT regexp_full_match(raw, '[a-zA-Z0-9._-]+@[a-zA-Z0-9-]+\.[a-zA-Z]{2,3}'))
           AS n_violations
  FROM c
  UNION ALL
  SELECT 'cleaned', count(*),
         count(*) FILTER (WHERE NOT regexp_full_match(cleaned, '[a-zA-Z0-9._-]+@[a-zA-Z0-9-]+\.[a-zA-Z]{2,3}'))
  FROM c
)
"""

# Raw id values that are not plain digits (null counts as a violation).
RAW_ID_DIGIT_CHECKS_SQL = r"""
WITH ids AS (
  SELECT 'film' AS table_name, 'film_id' AS column_name, CAST(film_id AS VARCHAR) AS v FROM film_sheet
  UNION ALL SELECT 'inventory', 'inventory_id', CAST(inventory_id AS VARCHAR) FROM inventory_sheet
  UNION ALL SELECT 'inventory', 'film_id', CAST(film_id AS VARCHAR) FROM inventory_sheet
  UNION ALL SELECT 'inventory', 'store_id', CAST(store_id AS VARCHAR) FROM inventory_sheet
  UNION ALL SELECT 'rental', 'inventory_id', CAST(inventory_id AS VARCHAR) FROM rental_sheet
  UNION ALL SELECT 'rental', 'customer_id', CAST(customer_id AS VARCHAR) FROM rental_sheet
  UNION ALL SELECT 'rental', 'staff_id', CAST(staff_id AS VARCHAR) FROM rental_sheet
  UNION ALL SELECT 'customer', 'customer_id', CAST(customer_id AS VARCHAR) FROM customer_sheet
  UNION ALL SELECT 'customer', 'store_id', CAST(store_id AS VARCHAR) FROM customer_sheet
  UNION ALL SELECT 'customer', 'address_id', CAST(address_id AS VARCHAR) FROM customer_sheet
  UNION ALL SELECT 'customer', 'active', CAST(active AS VARCHAR) FROM customer_sheet
)
SELECT table_name, column_name, 'digits' AS rule, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR NOT regexp_full_match(v, '[0-9]+')) AS n_violations,
       count(*) FILTER (WHERE v IS NULL OR NOT regexp_full_match(v, '[0-9]+')) = 0 AS passed
FROM ids GROUP BY table_name, column_name
"""


def _sheet_columns():
    from sheetsmith.sources.sheets import SHEET_NAMES, SHEET_SCHEMAS
    return [(s, [(f.name, f.dataType.simpleString()) for f in SHEET_SCHEMAS[s].fields]) for s in SHEET_NAMES]


_WS = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _missing(name: str, dtype: str) -> str:
    if dtype == "double":
        return f"({name} IS NULL OR isnan({name}))"
    if dtype == "string":
        return f"({name} IS NULL OR regexp_full_match({name}, '{_WS}*NULL{_WS}*'))"
    return f"({name} IS NULL)"


def _present(name: str, dtype: str) -> str:
    return f"({name} IS NOT NULL AND NOT isnan({name}))" if dtype == "double" else f"({name} IS NOT NULL)"


# Missing values (null, NaN, padded NULL text) per sheet and column.
MISSING_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, t)}) AS n_missing "
    f"FROM {s}_sheet" for s, cols in _sheet_columns() for c, t in cols)

# Position, name, type and present values of every column of every sheet.
COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_present(c, t)}) AS n_non_null, count(*) AS n_rows FROM {s}_sheet"
    for s, cols in _sheet_columns() for i, (c, t) in enumerate(cols))

# Rows, columns, surplus repeats and missing cells per sheet.
SHEET_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_name, count(*) AS n_rows, {len(cols)} AS n_columns, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s}_sheet)) AS n_duplicates, "
    f"sum({' + '.join(f'CAST({_missing(c, t)} AS BIGINT)' for c, t in cols)}) AS n_missing_cells FROM {s}_sheet"
    for s, cols in _sheet_columns())

_FILM_TEXT = [c for s, cols in _sheet_columns() if s == "film" for c, t in cols if t == "string" and c != "workbook"]

# The 200 most frequent lower-cased words per text column of the raw film sheet.
FILM_WORDS_SQL = (
    "WITH words AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, unnest(regexp_extract_all(lower({c}), '[\\pL\\pN_][\\pL\\pN_'']*')) AS word "
        f"FROM film_sheet WHERE {c} IS NOT NULL" for c in _FILM_TEXT)
    + "\n), counts AS (SELECT column_name, word, count(*) AS n FROM words "
      "WHERE NOT regexp_full_match(word, '\\p{Nd}+') GROUP BY column_name, word)\n"
      "SELECT column_name, word, n, CAST(word_rank AS INTEGER) AS word_rank FROM (SELECT *, row_number() OVER "
      "(PARTITION BY column_name ORDER BY n DESC, word ASC) AS word_rank FROM counts) WHERE word_rank <= 200")
