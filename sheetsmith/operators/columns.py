"""Table-level projections and filters: header repair, lineage, type selection, comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sheetsmith.sources.files import write_aside


def trimmed_header_map(df: DataFrame) -> dict[str, str]:
    """Mapping from every header to the header with surrounding whitespace removed."""
    return {c: c.strip() for c in df.columns if c != c.strip()}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename by ``mapping``, ignoring absent names; by default strip whitespace around every header."""
    mapping = trimmed_header_map(df) if mapping is None else {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; absent names are ignored."""
    return df.drop(*names)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric columns (``kind='numeric'``) or the text columns (``kind='text'``), in order."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*[F.col(f"`{c}`") for c in keep])


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def add_lineage(df: DataFrame, sheet_name: str, run_time: dt.datetime | None, source_file: Column | str) -> DataFrame:
    """Append ``source_file``, ``sheet_name`` and ``processed_timestamp``.

    ``source_file`` is either a literal path or a column holding each row's file; ``run_time`` is one
    time shared by every table of a run, so that all tables of a run carry the same stamp.  With no
    ``run_time`` the query's own start time is used (per micro-batch in a stream).
    """
    src = source_file if isinstance(source_file, Column) else F.lit(source_file)
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    return df.withColumns({
        "source_file": src.cast("string"),
        "sheet_name": F.lit(sheet_name),
        "processed_timestamp": stamp,
    })


def compare_cleaned(df: DataFrame, repairs: Mapping[str, Callable[[Column], Column]],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Each repaired column beside its ``<name>_cleaned`` value, after the key columns."""
    cols: list[Column] = [F.col(k) for k in keys]
    for name, fn in repairs.items():
        cols += [F.col(name), fn(F.col(name)).alias(f"{name}_cleaned")]
    return df.select(*cols)


def promote_cleaned(df: DataFrame) -> DataFrame:
    """Replace each column by its ``<name>_cleaned`` partner and drop the partner."""
    pairs = {c[: -len("_cleaned")]: c for c in df.columns if c.endswith("_cleaned") and c[: -len("_cleaned")] in df.columns}
    return df.withColumns({k: F.col(v) for k, v in pairs.items()}).drop(*pairs.values())


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_null(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    """Rows where ``column`` is null (or, with ``is_null=False``, is not)."""
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


@dataclass
class RepeatedRows:
    """How often each 64-bit fingerprint occurs (``__fingerprint, __n``), the rows whose fingerprint repeats, and the rest."""

    fingerprints: DataFrame
    rows: DataFrame
    unique: DataFrame


def repeated_rows(df: DataFrame) -> RepeatedRows:
    """Tell the rows of ``df`` that may have copies from those that surely have none.

    Only fingerprints are shuffled for it.  Those that repeat are written aside, so Spark knows how few they are and
    can send them to the rows; with too many of them for that, it joins by shuffling.
    """
    fingerprint = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    counted = write_aside(df.groupBy(fingerprint.alias("__fingerprint")).agg(F.count(F.lit(1)).alias("__n")), "fingerprints")
    again = write_aside(counted.where("__n > 1").select("__fingerprint"), "repeated")
    same = fingerprint == again["__fingerprint"]
    return RepeatedRows(counted, df.join(again, same, "left_semi"), df.join(again, same, "left_anti"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal.  Rows without a copy are not shuffled."""
    repeated = repeated_rows(df)
    return repeated.unique.unionAll(repeated.rows.dropDuplicates())
