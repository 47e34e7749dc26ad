"""Whitespace-aware text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetsmith.functions.patterns import WS_CHARS


def as_text(c: Column | str) -> Column:
    """The column as a string, whatever its type."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (Spark's one-argument ``trim`` removes only spaces)."""
    return F.trim(as_text(c), F.lit(WS_CHARS))


def matches(c: Column | str, pattern: str) -> Column:
    """True when the text form of ``c`` matches ``pattern``; null when ``c`` is null."""
    return as_text(c).rlike(pattern)
