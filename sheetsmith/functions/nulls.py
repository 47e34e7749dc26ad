"""Turn null markers written as text into SQL nulls.

Each function compares the text form of the column and returns the original column, so it is safe on
numeric columns under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetsmith.functions.patterns import PADDED_NULL
from sheetsmith.functions.text import as_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: Column | str, token: str = "NULL") -> Column:
    """Exactly ``token`` (case-sensitive, untrimmed) becomes null."""
    return F.when(as_text(c) == F.lit(token), F.lit(None)).otherwise(_col(c))


def null_tokens(c: Column | str, tokens: Sequence[str] = ("NULL",)) -> Column:
    """Any of ``tokens``, matched exactly, becomes null."""
    return F.when(as_text(c).isin(list(tokens)), F.lit(None)).otherwise(_col(c))


def null_padded(c: Column | str) -> Column:
    """``NULL`` with optional Unicode whitespace around it becomes null; ``null`` stays."""
    return F.when(as_text(c).rlike(PADDED_NULL), F.lit(None)).otherwise(_col(c))


def null_containing(c: Column | str, marker: str = "NULL") -> Column:
    """Any text containing ``marker`` anywhere becomes null (``ANNULLED`` too)."""
    return F.when(as_text(c).contains(marker), F.lit(None)).otherwise(_col(c))


def is_missing(c: Column | str, is_floating: bool = False) -> Column:
    """Null, NaN (for floating columns) or a padded ``NULL`` text: never null itself."""
    cond = _col(c).isNull() | F.coalesce(as_text(c).rlike(PADDED_NULL), F.lit(False))
    if is_floating:
        cond = cond | F.coalesce(F.isnan(_col(c)), F.lit(False))
    return cond
