"""Numeric repairs that delete characters rather than parse them.

``'$4.99'`` gives 4.99 and ``'86 min'`` 86, but a decimal comma or an exponent changes the value
(``'4,99'`` gives 499, ``'1e3'`` gives 13), and malformed leftovers such as ``'1.2.3'`` give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, DoubleType, NumericType

from sheetsmith.functions.text import as_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_numeric(c: Column | str, dtype: DataType | None = None) -> Column:
    """Keep digits, ``.`` and ``-``, then read as a double; empty or malformed gives null.

    A column that is already numeric is cast straight to double (NaN becomes null), so that a double
    printed with an exponent is not mangled by the text route.
    """
    if isinstance(dtype, NumericType):
        x = _col(c).cast("double")
        if isinstance(dtype, (FloatType, DoubleType)):
            x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
        return x
    kept = F.regexp_replace(as_text(c), r"[^0-9.-]", "")
    return F.when(kept == "", F.lit(None).cast("double")).otherwise(kept.try_cast("double"))


def keep_digits(c: Column | str) -> Column:
    """Keep ASCII digits only; the result is text and may be empty. Null stays null."""
    return F.regexp_replace(as_text(c), r"[^0-9]", "")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values unchanged."""
    return F.when(F.isnan(_col(c)), F.lit(None)).otherwise(_col(c))
