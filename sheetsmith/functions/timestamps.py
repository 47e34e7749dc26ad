"""Timestamp parsing of date texts into wall-clock ``timestamp_ntz`` values.

Both parsers check the text's shape with a regular expression and cast it with ``try_cast``, so they never raise
under ANSI mode, reject impossible dates and times (``02-30``, month 13, hour 24, second 60) and do not depend on
the session time zone or parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetsmith.functions.patterns import TS_PREFIX, WS_CHARS
from sheetsmith.functions.text import as_text, strip_ws


def parse_timestamp(c: Column | str) -> Column:
    """The TS rule: trimmed text that begins with ``yyyy-M-d H:m:s``; later text is ignored.

    Date-only, slashed, impossible or junk text, and null, give null.
    """
    # Only the start is trimmed: that is quick, and white space at the end is later text.
    return F.nullif(F.regexp_extract(F.ltrim(as_text(c), F.lit(WS_CHARS)), TS_PREFIX, 0), F.lit("")).try_cast("timestamp_ntz")


# Accepted whole-text formats of parse_timestamp_any, in the order they are tried.
DATE_FORMATS = (
    "yyyy-M-d H:m:s[.SSSSSS]",
    "yyyy-M-d'T'H:m:s[.SSSSSS]",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
)

_DASHED = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?\z"
_SLASHED = r"^\d{4}/\d{1,2}/\d{1,2}\z"
_MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def parse_timestamp_any(c: Column | str) -> Column:
    """Trim, then read with the first of :data:`DATE_FORMATS` that matches the whole text.

    Month, day, hour, minute and second take one or two digits; the fraction up to six.  Date-only
    values give midnight.  Impossible dates, extra text or no match give null.  The first format whose
    shape matches decides: a matching text with an impossible date does not fall through to the next.
    """
    text = strip_ws(c)
    dashed = (F.when(text.rlike(_DASHED), text).when(text.rlike(_SLASHED), F.translate(text, "/", "-"))
              .when(text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")))
    return dashed.try_cast("timestamp_ntz")
