"""``Column -> Column`` repairs, parsers and patterns."""

from sheetsmith.functions.nulls import is_missing, null_containing, null_padded, null_sentinel, null_tokens
from sheetsmith.functions.numbers import clean_numeric, keep_digits, nan_to_null
from sheetsmith.functions.people import clean_email, clean_first_name, clean_last_name, recover_surname
from sheetsmith.functions.text import as_text, matches, strip_ws
from sheetsmith.functions.timestamps import DATE_FORMATS, parse_timestamp, parse_timestamp_any

__all__ = [
    "DATE_FORMATS", "as_text", "clean_email", "clean_first_name", "clean_last_name", "clean_numeric",
    "is_missing", "keep_digits", "matches", "nan_to_null", "null_containing", "null_padded",
    "null_sentinel", "null_tokens", "parse_timestamp", "parse_timestamp_any", "recover_surname", "strip_ws",
]
